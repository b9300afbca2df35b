"""A stored mart of daily price bars that follows the fact table.

The mart keeps its own record of the loads it accounts for.  A refresh looks up the
paths that the warehouse ledger has gained since, takes the dates of the ticks in them
and recalculates only these.  A keyed load changes no other date: each row it removes
has the timestamp of a row it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.time import utc_date
from quotelake.operators.marts import daily_ohlc
from quotelake.operators.upsert import has_key, symbol_too_long
from quotelake.schemas import LEDGER
from quotelake.session import PARQUET_WRITE_CONF, session_conf
from quotelake.sources.changes import apply_change, finish_pending, partition_folder
from quotelake.sources.curated_zone import read_files
from quotelake.sources.warehouse import Warehouse

# `changed_in` is the number of the refresh that gave a bar its values, null for the first build.
BARS_SCHEMA = (
    "symbol string, open double, high double, low double, close double, ticks bigint, changed_in bigint, tick_date date"
)
VALUES = ["open", "high", "low", "close", "ticks"]


def _accounted(mart: str) -> str:
    return f"{mart}_loads"


def _refreshes(spark: SparkSession, mart: str) -> int:
    """Number of refreshes so far, the first build included: each has one time of its own."""
    return spark.read.schema(LEDGER).parquet(_accounted(mart)).select("loaded_at").distinct().count()


def build_daily_bars(spark: SparkSession, wh: Warehouse, mart: str) -> None:
    """Store the bars of the whole fact table at `mart`, which must not exist yet."""
    wh.recover(spark)
    loads = wh.read_ledger(spark).select("partition_path").distinct()
    bars = daily_ohlc(wh.read_fact(spark)).withColumn("changed_in", F.lit(None).cast("long"))
    with session_conf(spark, PARQUET_WRITE_CONF):
        loads.withColumn("loaded_at", F.current_timestamp()).write.parquet(_accounted(mart))
        bars.hint("rebalance", "tick_date").write.partitionBy("tick_date").parquet(mart)


def refresh_daily_bars(spark: SparkSession, curated_root: str, wh: Warehouse, mart: str) -> int:
    """Bring the mart up to date with the loads since its last refresh.

    Bars and the record of loads form one recoverable change.  Returns the number of
    dates recalculated; without a new load nothing is written."""
    wh.recover(spark)
    finish_pending(spark, mart)
    accounted = spark.read.schema(LEDGER).parquet(_accounted(mart)).select("partition_path")
    new = wh.read_ledger(spark).select("partition_path").distinct().join(accounted, "partition_path", "left_anti")
    paths = [row["partition_path"] for row in new.collect()]
    if not paths:
        return 0
    loaded = read_files(spark, curated_root, paths).where(has_key() & ~symbol_too_long())
    # Bounded by the calendar.
    dates = sorted(row[0] for row in loaded.select(utc_date("timestamp")).distinct().collect())
    tick_date, number = F.col("tick_date"), _refreshes(spark, mart) + 1
    facts = wh.read_fact(spark).where(utc_date("timestamp").isin(dates))
    if dates:
        # A plain range on the timestamp lets the scan skip files and row groups.
        # It has a day to spare on both sides for the session's time zone.
        low, high = F.date_add(F.lit(dates[0]), -1), F.date_add(F.lit(dates[-1]), 2)
        facts = facts.where(F.col("timestamp").between(low.cast("timestamp"), high.cast("timestamp")))
    before = spark.read.schema(BARS_SCHEMA).parquet(mart).where(tick_date.isin(dates)).select(
        "symbol", "tick_date", F.struct(*VALUES).alias("before"), F.col("changed_in").alias("changed_before")
    )
    same = F.col("before").eqNullSafe(F.struct(*VALUES))
    bars = daily_ohlc(facts).join(before, ["symbol", "tick_date"], "left").select(
        "symbol", *VALUES, F.when(same, F.col("changed_before")).otherwise(F.lit(number)).alias("changed_in"), "tick_date"
    )
    apply_change(
        spark,
        mart,
        bars,
        partition_by=["tick_date"],
        replaced=[partition_folder([date], ["tick_date"]) for date in dates],
        loaded=new,
        ledger=_accounted(mart),
    )
    return len(dates)


def read_daily_bars(spark: SparkSession, mart: str) -> DataFrame:
    """The mart's bars; `changed` marks those that the last refresh added or altered."""
    changed = F.coalesce(F.col("changed_in") == _refreshes(spark, mart), F.lit(False))
    return spark.read.schema(BARS_SCHEMA).parquet(mart).select("symbol", "tick_date", *VALUES, changed.alias("changed"))
