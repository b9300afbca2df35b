"""Curate a past period again and replace it in the curated zone and the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.cleaning import curate
from quotelake.operators.upsert import dedupe_ticks, symbol_too_long
from quotelake.schemas import CURATED, PARTITION_COLUMNS
from quotelake.session import PARQUET_WRITE_CONF, new_work_dir, session_conf
from quotelake.sources.changes import finish_pending, partition_folder
from quotelake.sources.curated_zone import data_files, read_curated
from quotelake.sources.raw_zone import read_raw_zone
from quotelake.sources.warehouse import Warehouse, distinct_partitions, rewrite_partitions


def reprocess_period(
    spark: SparkSession, raw_root: str, curated_root: str, wh: Warehouse, start: dt.datetime, end: dt.datetime
) -> int:
    """Replace all ticks from `start` up to, not including, `end` by what the raw zone
    gives for that time now.  Returns the number of ticks curated.

    A tick belongs to the period by its timestamp, whatever folder or date parts it is
    stored under.  Only date partitions that hold such ticks are rewritten.  The fact
    table takes the new ticks by the rules of the incremental load, together with the
    ledger entries of the new curated files, so that no later load brings them again.  A
    stopped run is completed by running it again.

    Raises ValueError before either zone is changed if the raw zone has no tick in the
    period."""
    inside = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    path = new_work_dir(spark, "reprocessed")
    with session_conf(spark, PARQUET_WRITE_CONF):
        curate(read_raw_zone(spark, raw_root)).where(inside).write.parquet(path)
    ticks = spark.read.schema(CURATED).parquet(path)
    if ticks.isEmpty():
        raise ValueError(f"The raw zone has no ticks from {start} to {end}")
    wh.recover(spark)
    finish_pending(spark, curated_root)

    def outside(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("timestamp").isNull() | ~inside)

    def touched(stored: DataFrame, added: DataFrame) -> list:
        return sorted({*distinct_partitions(stored.where(inside)), *distinct_partitions(added)}, key=str)

    days = touched(read_curated(spark, curated_root), ticks)
    rewrite_partitions(spark, curated_root, days, keep=outside, additions=ticks)

    too_long = ticks.where(symbol_too_long())
    if not too_long.isEmpty():
        wh.set_aside(too_long, "symbol_too_long")
    added = dedupe_ticks(ticks.where(~symbol_too_long()))
    folders = {partition_folder(day, PARTITION_COLUMNS) for day in days}
    files = [(file,) for file in data_files(spark, curated_root) if file.rsplit("/", 1)[0] in folders]
    rewrite_partitions(
        spark,
        wh.fact,
        touched(wh.read_fact(spark), added),
        keep=outside,
        additions=added,
        loaded=spark.createDataFrame(files, "partition_path string"),
        ledger=wh.ledger,
    )
    return ticks.count()
