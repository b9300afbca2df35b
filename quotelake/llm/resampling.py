"""Importance resampling towards a target distribution of hashed word n-grams.

Words and pairs of words are hashed to a fixed number of buckets.  A bucket gains by how
much more frequent it is in the target texts than in the documents; a document's weight
is its mean gain.  Adding noise to the weights and keeping the highest sums draws
documents without replacement, each with a chance that follows its weight.

Features of many texts are found together: the texts are joined with separators that
can't be in a word, one pass of a regular expression finds all words, and the texts'
offsets tell which pairs of neighbours lie in one text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.text_blocks import text_blocks
from quotelake.session import new_work_dir

# Digits, letters in lower case, and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
SHARE = (25, 100)
# Words that are held as Python objects at a time, also within one long text.
WORDS_AT_ONCE = 1 << 17


def _crc_table() -> np.ndarray:
    """What each byte value adds to a running CRC-32."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1)
    return value


_CRC = _crc_table()


def _with_space(checksums: np.ndarray) -> np.ndarray:
    """CRC-32 of each text after a space was appended to it."""
    inner = ~checksums
    return ~(_CRC[(inner ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ (inner >> np.uint32(8)))


def hashed_features(texts: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text number and the bucket of every word and every pair of neighbours, some
    texts or a part of a long text at a time."""
    joined = SEPARATOR.join(texts).lower()
    starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    found = WORD.finditer(joined)
    last, last_text = np.zeros(0, dtype=np.uint32), -1
    while matches := list(islice(found, WORDS_AT_ONCE)):
        words = [match[0] for match in matches]
        owner = np.searchsorted(starts, [match.start() for match in matches], "right") - 1
        single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        # A pair's checksum goes on from that of its first word and a space.
        before = _with_space(np.concatenate([last, single[:-1]]))
        second = words[len(words) - len(before) :]
        pairs = np.fromiter(map(zlib.crc32, second, before.tolist()), np.uint32, len(before))
        previous = np.concatenate([[last_text], owner[:-1]])[len(words) - len(before) :]
        own = owner[len(words) - len(before) :]
        within = previous == own
        yield (
            np.concatenate([owner, own[within]]),
            np.concatenate([single, pairs[within]]).astype(np.int64) % buckets,
        )
        last, last_text = single[-1:], int(owner[-1])


def _texts(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    for row, block in text_blocks(column):
        data, bounds = block.data.tobytes(), block.bounds.tolist()
        yield row, [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (column `text`) fall in each bucket.

    Tasks add up their own texts, so each sends one row per bucket at most."""

    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, part in _texts(batch.column(0)):
                for _, found in hashed_features(part, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "features"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, features long")
    summed = counted.groupBy("bucket").agg(F.sum("features").alias("features")).toPandas()
    total = np.zeros(buckets, dtype=np.int64)
    total[summed["bucket"].to_numpy(np.int64)] = summed["features"].to_numpy(np.int64)
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's shares in the target and in the
    documents, rounded down; every bucket counts once more than it occurs."""
    buckets = len(documents)
    ratio = ((target + 1) * float(documents.sum() + buckets)) / ((documents + 1) * float(target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weights(gains: np.ndarray):
    """A function that gives each text's number of features and its mean gain."""

    def weigh(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), dtype=np.int64)
        totals = np.zeros(len(texts), dtype=np.int64)
        for row, part in _texts(texts):
            for owner, found in hashed_features(part, len(gains)):
                own = slice(row, row + len(part))
                counts[own] += np.bincount(owner, minlength=len(part))
                # Sums of whole numbers far below 2^53 are exact in doubles.
                totals[own] += np.bincount(owner, gains[found], minlength=len(part)).astype(np.int64)
        means = totals // np.maximum(counts, 1)
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(means)], ["n_features", "weight"])

    return F.arrow_udf(weigh, "n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends on the seed and the id alone, rounded down."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(2.0**32)))).cast("long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    share: tuple[int, int] = SHARE,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """`doc_id`, `n_features`, `weight`, `score` and `rank` of every document; `rank`
    counts the drawn ones from the highest score on and is null for all others.

    Of the documents with at least `least_words` words, the part `share` (numerator and
    denominator) is drawn, rounded down; equal scores go by the smaller id, null last.
    Null and empty texts have no features and weigh 0.  Repeated rows take part one by
    one.  Only `doc_id` and `text` are read, of the target only `text`; an empty target
    prefers no document but for the smoothing, and no documents give an empty result.

    Scores are whole numbers in thousandths within some tens of thousands, so the number
    of documents at each score is a short list, whatever the size of the corpus.  It
    gives the place where the draw ends and each score's first rank, and no sort of the
    whole table is needed."""
    spark = documents.sparkSession
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    path = new_work_dir(spark, "importance")
    documents.select(
        "doc_id", _weights(gains)(F.col("text").cast("string")).alias("found")
    ).select("doc_id", "found.*").withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"))).write.parquet(path)
    scored = spark.read.parquet(path)
    # n words make n single features and n - 1 pairs.
    eligible = F.col("n_features") >= max(2 * least_words - 1, 0)
    counts = scored.where(eligible).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    through = counts["count"].cumsum()
    drawn = int(counts["count"].sum()) * share[0] // share[1]
    above = counts.assign(above=through - counts["count"])[["score", "above"]]
    above = above[above["above"] < drawn]
    columns = ["doc_id", "n_features", "weight", "score"]
    if above.empty:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    reached = eligible & (F.col("score") >= int(above["score"].min()))
    place = F.row_number().over(
        Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features")
    )
    first = spark.createDataFrame(above.astype("int64"), "score long, above long")
    rank = F.col("above") + place
    ranked = scored.where(reached).join(F.broadcast(first), "score")
    ranked = ranked.select(*columns, F.when(rank <= drawn, rank).cast("long").alias("rank"))
    return ranked.union(scored.where(~reached).select(*columns, F.lit(None).cast("long")))
