"""Streams that keep keyed tables up to date.

Each micro-batch is merged with what is stored of its dates and replaces just those
dates, so a late tick still counts and no state grows with the ticks seen.  The latest
prices are merged with their table as a whole, which has one row per symbol.  Replaying a
batch after a failure merges the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.time import utc_date, utc_hour_start
from quotelake.operators.marts import bars_of_instants, keyed_finite
from quotelake.operators.upsert import best_per_key, dedupe_ticks, delete_matched, has_key, symbol_too_long
from quotelake.schemas import CURATED, KEY_COLUMNS, TICK_COLUMNS
from quotelake.session import PARQUET_WRITE_CONF, new_work_dir, session_conf, table_exists
from quotelake.plans.load import partitions_holding
from quotelake.sources.changes import apply_change, finish_pending, was_applied
from quotelake.sources.warehouse import Warehouse, distinct_partitions, rewrite_partitions


def tick_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Curated ticks arriving as Parquet files in `source`."""
    reader = spark.readStream.schema(CURATED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def merge_dates(spark: SparkSession, path: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Combine `rows` with what a table holds of their dates, replace those dates by the
    result and return it.  The table is partitioned by `tick_date`; only these dates are
    read and written."""
    finish_pending(spark, path)
    dates = [r[0] for r in rows.select("tick_date").distinct().collect()]  # bounded by the calendar
    touched = F.col("tick_date").isin(dates)
    stored = spark.read.schema(rows.schema).parquet(path).where(touched)
    apply_change(spark, path, combine(stored.unionByName(rows)), partition_by=["tick_date"])
    return spark.read.schema(rows.schema).parquet(path).where(touched)


def written(rows: DataFrame, label: str) -> DataFrame:
    """Rows stored once and read back, for steps that each need them."""
    path = new_work_dir(rows.sparkSession, label)
    with session_conf(rows.sparkSession, PARQUET_WRITE_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_table(spark: SparkSession, path: str, schema: str, partition: str | None) -> None:
    """Create an empty result table; fails if something exists at `path`."""
    with session_conf(spark, PARQUET_WRITE_CONF):
        writer = spark.createDataFrame([], schema).write.mode("errorifexists")
        (writer.partitionBy(partition) if partition else writer).parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


INSTANTS_SCHEMA = "symbol string, timestamp timestamp, top double, bottom double, tick_date date"
BARS_SCHEMA = (
    "symbol string, hour_start timestamp, open double, high double, low double, close double, "
    "ticks bigint, tick_date date"
)


def _instants(ticks: DataFrame, top: str, bottom: str) -> DataFrame:
    """Highest and lowest price of each symbol at each instant."""
    return ticks.groupBy("symbol", "timestamp", "tick_date").agg(F.max(top).alias("top"), F.min(bottom).alias("bottom"))


def run_hourly_bars(spark: SparkSession, ticks: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain hourly bars at `table`, partitioned by UTC date, late ticks included.

    The prices seen at each instant are stored beside the checkpoint.  A batch adds its
    own to those of its dates, and the bars of these dates are calculated anew."""
    instants = f"{checkpoint}/instants"
    for path, schema in (table, BARS_SCHEMA), (instants, INSTANTS_SCHEMA):
        finish_pending(spark, path)
        if not table_exists(spark, path, schema):
            create_table(spark, path, schema, "tick_date")

    def handler(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        dated = keyed_finite(batch).withColumn("tick_date", utc_date("timestamp"))
        new = written(_instants(dated, "price", "price"), f"bars-batch-{batch_id}")
        merged = merge_dates(session, instants, new, lambda rows: _instants(rows, "top", "bottom"))
        hourly = merged.withColumn("hour_start", utc_hour_start("timestamp"))
        finish_pending(session, table)
        apply_change(
            session, table, bars_of_instants(hourly, "symbol", "hour_start", "tick_date"), partition_by=["tick_date"]
        )

    _run(ticks, handler, f"{checkpoint}/bars")


LATEST_SCHEMA = "symbol string, timestamp timestamp, price double"


def latest_updates(ticks: DataFrame) -> DataFrame:
    """Running latest tick per symbol (highest price at the latest instant, NaN highest)."""
    return (
        ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("symbol")
        .agg(F.max(F.struct("timestamp", "price")).alias("last"))
        .select("symbol", "last.timestamp", "last.price")
    )


def run_latest_prices(spark: SparkSession, ticks: DataFrame, table: str, checkpoint: str) -> None:
    """Keep a table of each symbol's latest tick, upserted per micro-batch.

    The table itself is what is remembered of earlier batches."""
    finish_pending(spark, table)
    if not table_exists(spark, table, LATEST_SCHEMA):
        create_table(spark, table, LATEST_SCHEMA, None)

    def handler(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        finish_pending(session, table)
        stored = session.read.schema(LATEST_SCHEMA).parquet(table)
        apply_change(session, table, latest_updates(stored.unionByName(batch.select(*stored.columns))))

    _run(ticks, handler, checkpoint)


BEST_SCHEMA = "symbol string, timestamp timestamp, price double, year int, month int, day int, tick_date date"


def run_fact_upsert(spark: SparkSession, ticks: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Load streamed ticks into the fact table by keyed replace per micro-batch.

    Of each key the highest price streamed counts, whichever batch brought it; these
    rows are stored by date beside the checkpoint, and a batch is compared with those of
    its own dates.  Symbols over the warehouse limit are set aside by a separate query
    into the rejects table.  Each batch rewrites only the date partitions holding
    its rows or the fact rows they replace.
    """
    long_rows = ticks.where(symbol_too_long()).select(*TICK_COLUMNS, F.lit("symbol_too_long").alias("reason"))
    with session_conf(spark, PARQUET_WRITE_CONF):
        rejects = (
            long_rows.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/rejects")
            .trigger(availableNow=True)
            .start(f"{wh.rejects}_stream")
        )
        rejects.awaitTermination()

    best = f"{checkpoint}/best"
    finish_pending(spark, best)
    if not table_exists(spark, best, BEST_SCHEMA):
        create_table(spark, best, BEST_SCHEMA, "tick_date")

    def handler(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        change_id = f"{checkpoint}#{batch_id}"
        wh.recover(session)
        # A batch replayed after its change was complete would add null-key rows again.
        if was_applied(session, wh.fact, change_id):
            return
        rows = written(dedupe_ticks(batch), f"fact-batch-{batch_id}")
        if rows.isEmpty():
            return
        keyed = rows.where(has_key()).withColumn("tick_date", utc_date("timestamp"))
        keys = keyed.select(*KEY_COLUMNS)
        streamed = merge_dates(session, best, keyed, lambda rows: best_per_key(rows, [*KEY_COLUMNS, "tick_date"]))
        inserted = written(
            streamed.join(keys, KEY_COLUMNS, "left_semi").select(*TICK_COLUMNS)
            .unionByName(rows.where(~has_key()).select(*TICK_COLUMNS)),
            f"fact-rows-{batch_id}",
        )
        holders = partitions_holding(session, wh, keys)
        touched = sorted(set(holders) | set(distinct_partitions(inserted)), key=str)
        rewrite_partitions(
            session,
            wh.fact,
            touched,
            keep=lambda old: delete_matched(old, keys),
            additions=inserted,
            change_id=change_id,
        )

    _run(ticks.where(~symbol_too_long()).select(*TICK_COLUMNS), handler, f"{checkpoint}/upserts")
