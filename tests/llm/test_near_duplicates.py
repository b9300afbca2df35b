"""The n-gram join against all pairs compared directly."""

import itertools
import os
import random
import re

from pyspark.sql import DataFrameWriter

from quotelake.llm import ngram_join
from rows import prose


def expected_groups(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((row[0], len(s), smallest[g]) for row, s, g in zip(rows, sets, group, strict=True))


def test_groups_match_all_pairs(spark, monkeypatch):
    """Near copies of one text, many texts around one passage, and odd texts."""
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 20)
    chosen, base, passage = random.Random(3), prose(1, 120).split(), prose(2, 60)
    rows = [(1000, None), (1001, ""), (1002, "a b c"), (1003, "A b  c"), (1004, "a b")]
    for k in range(90):
        words = list(base)
        for at in chosen.sample(range(len(words)), chosen.randint(1, 7)):
            words[at] = f"w{k}x{at}"
        rows.append((k, " ".join(words)))
    rows += [(200 + k, f"{passage} {prose(100 + k, 10 + k % 30)}") for k in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.near_duplicate_groups(frame).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected_groups(rows)


def test_odd_and_empty_tables(odd, odd_rows, empty):
    found = ngram_join.near_duplicate_groups(odd).collect()
    assert len(found) == len(odd_rows)
    assert {r.component_id for r in found if r.doc_id in (1, 5, 10)} == {1}
    assert {r.component_id for r in found if r.doc_id in (8, 9)} == {8}
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert ngram_join.near_duplicate_groups(empty).count() == 0


def test_index_entries_do_not_stay_on_disk(spark, scratch, monkeypatch):
    """Entries of all texts take much space, and only shared ones are read again."""
    number = itertools.count()
    monkeypatch.setattr(ngram_join, "new_work_dir", lambda _, label: f"{scratch}/{label}-{next(number)}")
    base = prose(1, 120)
    frame = spark.createDataFrame([(1, base), (2, f"{base} more"), (3, prose(2, 50))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(frame).collect()} == {1: 1, 2: 1, 3: 3}
    [folder] = (p for p in os.listdir(scratch) if p.startswith("ngram-join"))
    assert spark.read.parquet(f"{scratch}/{folder}/index").isEmpty()
    assert not spark.read.parquet(f"{scratch}/{folder}/shared").isEmpty()


def test_each_table_is_written_with_one_python_step(spark, monkeypatch, capsys):
    """A second Python step in one task would need a second worker and its memory."""
    write, steps = DataFrameWriter.parquet, []

    def planned(writer, path, *args, **kwargs):
        capsys.readouterr()
        writer._df.explain()
        steps.append((re.sub(r".*/", "", path), len(re.findall("ArrowEvalPython", capsys.readouterr().out))))
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    base = prose(1, 120)
    frame = spark.createDataFrame([(1, base), (2, f"{base} more"), (3, prose(2, 50))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(frame).collect()} == {1: 1, 2: 1, 3: 3}
    assert any(count for _, count in steps)
    assert [step for step in steps if step[1] > 1] == []
