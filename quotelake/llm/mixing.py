"""Mix sources to target weights by hash thresholds.

Each document has a fixed hash.  Where a source's target is above its size, every
document is taken once for each whole multiple; for the rest of the target, those
below a threshold are taken once more, so larger budgets contain smaller ones.  The
threshold comes from histograms of words by source and hash bucket: find the bucket
in which the budget runs out, then split only that bucket again.  Nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.text_blocks import text_blocks
from quotelake.session import new_work_dir

LEVELS = 4
DIGIT_BITS = 10
HASH_BITS = LEVELS * DIGIT_BITS


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.diff(block.words()[2]) for _, block in text_blocks(batch.column(2))]
        size = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
        names = ["doc_id", "source", "place", "size"]
        yield pa.record_batch([batch.column(0), batch.column(1), batch.column(3), size], names=names)


def document_place() -> Column:
    """A document's hash.  It covers id and text, so rows that differ get places of
    their own."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def document_sizes(documents: DataFrame) -> DataFrame:
    """`doc_id`, `source`, number of words (`size`), and the document's hash `place`."""
    rows = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), "text", document_place().alias("place")
    )
    return rows.mapInArrow(_count_words, "doc_id long, source string, place long, size long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float
) -> DataFrame:
    """`source`, `source_size` and `target` for each source.

    Sources in code point order, null last, get the weights in turn and share
    `share` times all words by weight.  A target stops at `most_repeats` times its
    source's size and the others share the excess: with sources in order of limit by
    weight, the words each unit of weight gets is the largest level found when all
    sources before are at their limit."""
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "*", weight.cast("double").alias("weight"), (F.col("source_size") * most_repeats).alias("limit")
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    unfilled = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(whole) - spent) / unfilled
    highest = F.max("level").over(whole)
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.col("weight") * highest).alias("target")
    )


def _next_digit(sizes: DataFrame, state: DataFrame, level: int) -> DataFrame:
    """Split each source's boundary bucket and step to the part in which its budget
    runs out.  At the last level the threshold includes that part if this comes nearer."""
    bits = HASH_BITS - DIGIT_BITS * (level + 1)
    bucket = F.shiftright("place", bits)
    inside = F.shiftright("place", bits + DIGIT_BITS) == F.col("threshold")
    histogram = (
        sizes.withColumnRenamed("source", "from")
        .join(state, F.col("from").eqNullSafe(F.col("source")))
        .where(inside)
        .groupBy("from", bucket.alias("bucket"))
        .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    )
    reached = F.sum("words").over(Window.partitionBy("from").orderBy("bucket"))
    fits = F.col("reached") <= F.col("budget")
    step = (
        histogram.withColumn("reached", reached)
        .groupBy("from")
        .agg(
            F.min(F.when(~fits, F.struct("bucket", "words"))).alias("boundary"),
            F.coalesce(F.max(F.when(fits, F.col("reached"))), F.lit(0)).alias("spent"),
        )
    )
    budget = F.col("budget") - F.coalesce("spent", F.lit(0))
    past_all = (F.col("threshold") + F.when(F.col("from_rows"), 1).otherwise(0)) * (1 << DIGIT_BITS)
    threshold = F.coalesce("boundary.bucket", past_all)
    if level == LEVELS - 1:
        threshold += F.when(F.col("boundary.words") < 2 * budget, 1).otherwise(0)
    return (
        state.join(step.withColumn("from_rows", F.lit(True)), F.col("from").eqNullSafe(F.col("source")), "left")
        .select("source", "source_size", "target", "copies", threshold.alias("threshold"), budget.alias("budget"))
    )


def extra_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source `copies`, the whole multiples of its size in its target, and
    `threshold`, below which a document is taken once more.

    Every level's table has one row for each source and is written, so that no level
    repeats the work of those before."""
    spark = sizes.sparkSession
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("copies", copies.cast("long")).select(
        "*",
        F.lit(0).cast("long").alias("threshold"),
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"),
    )
    folder = new_work_dir(spark, "mixing-thresholds")
    for level in range(LEVELS):
        state.write.parquet(f"{folder}/{level}")
        state = _next_digit(sizes, spark.read.parquet(f"{folder}/{level}"), level)
    state.write.parquet(f"{folder}/{LEVELS}")
    return spark.read.parquet(f"{folder}/{LEVELS}").drop("budget")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2,
) -> DataFrame:
    """How often the mix takes each document: `doc_id`, `source`, `place`, `size`,
    `source_size`, `target` and `repeats`.

    A null or empty text has size 0; documents with a null source are a source of
    their own, last in order.  Rows equal in id and text are taken alike.  The result
    depends on the rows only, not on their order or partitions.  Only `doc_id`, `text`
    and `source` are read; an empty table gives an empty result."""
    spark = documents.sparkSession
    path = new_work_dir(spark, "document-sizes")
    document_sizes(documents).write.parquet(path)
    sizes = spark.read.parquet(path)
    sources = extra_thresholds(sizes, source_targets(sizes, weights, share, most_repeats))
    repeats = F.col("copies") + (F.col("place") < F.col("threshold")).cast("long")
    return sizes.join(
        sources.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from"))
    ).select("doc_id", "source", "place", "size", "source_size", "target", repeats.alias("repeats"))
