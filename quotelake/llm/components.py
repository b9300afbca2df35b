"""Connected components of a link table, by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for the ends of `links`
    (`a`, `b`).

    Every round gives each node the smallest label around it and then that label's own
    label, so long chains shorten by halves.  Rounds are written, which keeps plans
    short and survives lost executors."""
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges").toDF("node", "other")
    edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).write.parquet(
        f"{folder}/0"
    )
    level = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{level}")
        around = labels.select(F.col("node").alias("other"), F.col("component").alias("near"))
        nearest = edges.join(around, "other").groupBy("node").agg(F.min("near").alias("near"))
        closer = labels.join(nearest, "node").select(
            "node", "component", F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jumped"))
        level += 1
        closer.join(jump, "next", "left").select(
            "node",
            F.least("next", F.coalesce("jumped", "next")).alias("component"),
            (F.least("next", F.coalesce("jumped", "next")) != F.col("component")).alias("changed"),
        ).write.parquet(f"{folder}/{level}")
        written = spark.read.parquet(f"{folder}/{level}")
        if written.where("changed").isEmpty():
            return written.select("node", "component")
