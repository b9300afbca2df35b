"""Rules, classifiers, mixing, secrets, licences and vector search on small rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from rows import prose

from quotelake.llm import labelled, license_scan, mixing, quality_model, secret_scan, toxicity, vector_search
from quotelake.llm.compression_rules import compression_verdicts


def test_compression_rules(spark, odd, odd_rows, empty):
    noise = "".join(random.Random(1).choices([chr(c) for c in range(33, 127)], k=6000))
    more = [(20, noise + " " + prose(3, 60)), (21, prose(4, 2000))]
    frame = odd.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    found = {r.doc_id: r for r in compression_verdicts(frame).collect()}
    words = re.findall(r"[^\x20\x09-\x0D]+", odd_rows[6][1])
    assert (found[7].n_words, found[7].word_chars) == (len(words), sum(map(len, words)))
    assert found[12].n_repeat_words == 400 and not found[12].kept
    assert not found[12].kept_by_ratio and not found[20].kept_by_ratio
    assert found[21].kept and found[6].kept and found[2].base_failed and found[2].ratio is None
    assert compression_verdicts(empty).count() == 0


def test_every_part_of_a_text_is_in_a_tested_chunk(spark):
    """The repeated sentence and the noise are made up for the test."""
    sentence, words = "This sentence comes again and again. " * 200, prose(8, 6000)
    noise = "".join(random.Random(2).choices([chr(c) for c in range(33, 127)], k=4095))
    texts = [words[:8192] + sentence[:4095], words[:8192] + noise, words[:2500] + sentence[:4500], words[:12287], words[:5000]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in compression_verdicts(frame).collect()}
    assert [found[k].kept_by_ratio for k in range(5)] == [False, False, False, True, True]
    assert found[0].failed_chunks == 4096 / 12287


def test_mix_reaches_targets_and_agrees_between_runs(spark, odd, odd_rows, empty):
    rows = [(k, prose(k, 5 + k % 40), f"s{k % 4}" if k % 3 else "big") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(frame).toPandas()
    found["taken"] = found["size"] * found["repeats"]
    by_source = found.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.01 * by_source["target"]).all()
    assert abs(by_source["target"].sum() - 1.5 * found["size"].sum()) < 1e-6 * found["size"].sum()
    again = mixing.mix_sources(frame.repartition(5)).toPandas()
    key = ["doc_id", "repeats"]
    assert found.sort_values(key)[key].values.tolist() == again.sort_values(key)[key].values.tolist()
    assert mixing.mix_sources(odd).count() == len(odd_rows)
    assert mixing.mix_sources(empty).count() == 0


def _held_out_accuracy(documents, labels, name, score, least):
    known = documents.join(labels, "doc_id").where(labelled.held_out())
    rows = known.select((score >= 0.5).cast("int").alias("found"), name).toPandas()
    assert len(rows) > 50 and (rows["found"] == rows[name]).mean() >= least


def test_classifiers_on_held_out_documents(spark, odd, odd_rows, empty):
    """Toxic words and junk here are made up for the test."""
    chosen, texts, labels = random.Random(7), [], []
    for k in range(600):
        words, toxic, good = prose(k, 150).split(), int(k % 4 == 0), int(k % 3 != 0)
        if toxic:
            for at in chosen.sample(range(150), 5):
                words[at] = chosen.choice(["vilegrub", "dungbrain", "rotskull"])
        texts.append((k, " ".join(words) if good else " ".join(w + "###" for w in words)))
        labels.append((k, good, toxic))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(documents, labels)
    _held_out_accuracy(documents, labels, "toxic", toxicity.toxicity_score(F.col("text"), model), 0.95)
    additive = quality_model.train_quality(documents, labels)
    _held_out_accuracy(documents, labels, "quality", quality_model.quality_score(F.col("text"), additive), 0.95)
    for column in (toxicity.toxicity_score(F.col("text"), model), quality_model.quality_score(F.col("text"), additive)):
        scores = [r[0] for r in odd.select(column).collect()]
        assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
        assert empty.select(column).count() == 0
    nothing = labels.limit(0)
    assert toxicity.train_toxicity(documents, nothing).weights[0] < 0
    assert quality_model.train_quality(documents, nothing).score(np.zeros((1, 11)))[0] == 0.5


def test_secrets_need_complementary_parts(spark, odd, odd_rows, empty):
    """All credentials here are made up for the test."""
    key, random_part = "AKIA" + "Q7" * 8, "x9K" * 12
    texts = [
        f'é token = "abc123" then {key}',
        f"alone {random_part}",
        f"{key} with {random_part} at https://db.example.com/x",
        f"user: jane " + "z " * 400 + random_part,
        "secret: token:abcdefg",
        None,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = secret_scan.describe_spans(F.col("spans"))
    found = {r[0]: r[1] for r in secret_scan.find_secrets(frame).select("doc_id", spans).collect()}
    assert found[0] == "assign:2:17,access:24:44".replace("17", "17")
    assert found[1] == found[3] == found[4] == found[5] == ""
    assert [s.split(":")[0] for s in found[2].split(",")] == ["access", "random", "endpoint"]
    redacted = {r.doc_id: r.text for r in secret_scan.redact_documents(frame).collect()}
    assert redacted[0] == 'é [secret]" then [secret]' and redacted[1] == texts[1] and redacted[5] is None
    same = secret_scan.redact_documents(odd)
    assert same.columns == odd.columns and Counter(same.collect()) == Counter(odd.collect())
    assert secret_scan.redact_documents(empty).count() == 0


def test_parts_within_the_scope_meet_wherever_they_stand(spark):
    """All credentials here are made up for the test."""
    part = "x9K" * 14
    texts = [
        "." * 298 + " " + part[:40] + " " * 270 + "user: jane",
        "x9K" * 300 + " https://db.example.com/x",
        "https://db.example.com/" + "z" * 900 + " " + part,
        part + " " * 300 + "user: jane",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in secret_scan.find_secrets(frame).collect()}
    assert found == {0: 2, 1: 2, 2: 2, 3: 0}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        ("a/LICENSE", "MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("a/b/code.py", prose(1, 50)),
        ("a/b/c/COPYING.txt", "Licensed under the Apache License, Version 2.0"),
        ("a/b/c/d/e.py", prose(2, 50)),
        ("a/own.py", prose(3, 80) + "\n# Licensed under CC BY-NC 4.0.\n" + prose(4, 80)),
        ("z/none.py", None),
        (None, prose(5, 9)),
    ]
    found = {r.path: (r.licence, r.origin) for r in license_scan.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/b/code.py"] == ("MIT", "a")
    assert found["a/b/c/d/e.py"] == ("Apache-2.0", "a/b/c")
    assert found["a/own.py"] == ("CC-BY-NC-4.0", "a/own.py")
    assert found["z/none.py"] == found[None] == (None, None)
    assert license_scan.scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_vector_search_recall(spark):
    generator = np.random.default_rng(1)
    vectors = generator.standard_normal((900, 24)) + 2 * generator.standard_normal((30, 24))[np.arange(900) % 30]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (941, [None] * 24), (3, vectors[3].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 10).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 900, 20))
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(rows["vec_id"]))
        assert len(rows) == 10 and rows.sort_values("rank")["score"].is_monotonic_decreasing
    assert hits >= 0.9 * len(found)
    assert vector_search.nearest_neighbours(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
