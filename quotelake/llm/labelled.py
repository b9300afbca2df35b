"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int
) -> DataFrame:
    """`text`, `label` and `weight` of at most `rows_per_class` documents of each class.

    Held-out documents and null labels take no part; a document with several labels
    counts as 1 if any says so.  Documents are chosen by the hash of their ids.
    `weight` restores the share that the class has among all usable labels.  The ids
    sent to all tasks are bounded by twice `rows_per_class`."""
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max(label).cast("int").alias("label"))
    )
    chosen = None
    for value in (0, 1):
        of_class = known.where(F.col("label") == value)
        part = of_class.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    sizes = known.groupBy(F.col("label").alias("of")).agg(F.count(F.lit(1)).alias("size"))
    weighted = chosen.join(F.broadcast(sizes), F.col("of") == F.col("label")).select(
        "labelled_id", "label", (F.col("size") / F.least("size", F.lit(rows_per_class))).alias("weight")
    )
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(weighted), F.col("doc_id") == F.col("labelled_id")).select(
        "text", "label", "weight"
    )
