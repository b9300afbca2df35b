"""Warehouse tables stored as Parquet folders: fact, staging, ledger and rejects.

The fact table is partitioned by ``year, month, day`` and sorted by `timestamp`
within each file.  Keyed changes rewrite only the partitions they touch, through
dynamic partition overwrite from a stored copy, so every other date's files stay
untouched and the next run finishes a rewrite that was stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import CURATED, LEDGER, NULL_PARTITION, PARTITION_COLUMNS, TICK_COLUMNS
from quotelake.session import PARQUET_WRITE_CONF, session_conf
from quotelake.sources.changes import apply_change, finish_pending, partition_folder

PartitionValue = tuple  # (year, month, day), any part may be None


def partition_key(cols: Iterable[str] = PARTITION_COLUMNS) -> Column:
    """A text key of a row's partition values; evaluates on partition columns only,
    so filters on it prune partitions before any file is opened."""
    return F.concat_ws(
        "/", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_PARTITION)) for c in cols]
    )


def _key_text(values: PartitionValue) -> str:
    return "/".join(NULL_PARTITION if v is None else str(v) for v in values)


def sorted_for_write(df: DataFrame, sort_col: str = "timestamp") -> DataFrame:
    """Deal rows to tasks by ranges of date and time and sort each task's, so every
    written file is ordered by `sort_col` (nulls first).

    A date far larger than the rest, such as the null partition of three-column loads,
    is dealt to several tasks, and each of its files covers a stretch of time of its own:
    a filter on time then skips the others.
    """
    order = [*PARTITION_COLUMNS, sort_col]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write six-column ticks partitioned by date, sorted by timestamp within files."""
    writer = sorted_for_write(df.select(*TICK_COLUMNS)).write.mode(mode).partitionBy(*PARTITION_COLUMNS)
    with session_conf(df.sparkSession, PARQUET_WRITE_CONF):
        writer.parquet(path)


def read_ticks_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURATED).parquet(path)


def distinct_partitions(df: DataFrame) -> list[PartitionValue]:
    """Distinct (year, month, day) values of a frame.  Bounded by the calendar, so
    collecting them is safe whatever the row count."""
    return [tuple(r) for r in df.select(*PARTITION_COLUMNS).distinct().collect()]


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    touched: list[PartitionValue],
    keep: Callable[[DataFrame], DataFrame],
    additions: DataFrame | None,
    change_id: str | None = None,
    loaded: DataFrame | None = None,
    ledger: str | None = None,
) -> None:
    """Replace the rows of the touched partitions by ``keep(old rows) ∪ additions``.

    The change can be finished after a stop at any point, together with the ledger
    entries for `loaded` (see `quotelake.sources.changes`).  A touched partition left
    with no rows is overwritten by an empty file.  `additions` must only hold rows of
    touched partitions.
    """
    if not touched and loaded is None:
        return
    keys = sorted({_key_text(t) for t in touched})
    old = read_ticks_table(spark, path).where(partition_key().isin(keys))
    new = keep(old).select(*TICK_COLUMNS)
    if additions is not None:
        new = new.unionByName(additions.select(*TICK_COLUMNS))
    apply_change(
        spark,
        path,
        new,
        partition_by=PARTITION_COLUMNS,
        sort_by=["timestamp"],
        replaced=[partition_folder(t, PARTITION_COLUMNS) for t in touched],
        change_id=change_id,
        loaded=loaded,
        ledger=ledger,
    )


@dataclass(frozen=True)
class Warehouse:
    """Locations of the warehouse tables under one root folder."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_prices"

    @property
    def staging(self) -> str:
        return f"{self.root}/stg_prices"

    @property
    def ledger(self) -> str:
        return f"{self.root}/load_ledger"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejected_rows"

    # -- creation -----------------------------------------------------------------
    def create(
        self,
        spark: SparkSession,
        fact: DataFrame | None = None,
        staging: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ) -> "Warehouse":
        """Create the three tables (empty unless rows are given).  Fails if any of
        them already exists, so creating never replaces existing data."""
        empty = spark.createDataFrame([], CURATED)
        write_table(fact if fact is not None else empty, self.fact, mode="errorifexists")
        with session_conf(spark, PARQUET_WRITE_CONF):
            empty.write.mode("errorifexists").parquet(self.staging)
        if staging is not None:
            self.append_staging(staging)
        ledger_rows = ledger if ledger is not None else spark.createDataFrame([], LEDGER)
        with session_conf(spark, PARQUET_WRITE_CONF):
            ledger_rows.select("partition_path", "loaded_at").write.mode("errorifexists").parquet(self.ledger)
        return self

    def recover(self, spark: SparkSession) -> int:
        """Finish fact table changes that a stopped run left; loads do this first."""
        return finish_pending(spark, self.fact)

    # -- reads ----------------------------------------------------------------------
    def read_fact(self, spark: SparkSession) -> DataFrame:
        return read_ticks_table(spark, self.fact)

    def read_staging(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CURATED).parquet(self.staging)

    def read_ledger(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LEDGER).parquet(self.ledger)

    # -- staging --------------------------------------------------------------------
    def truncate_staging(self, spark: SparkSession) -> None:
        """Remove every staged row; the table and its six columns remain."""
        with session_conf(spark, PARQUET_WRITE_CONF):
            spark.createDataFrame([], CURATED).write.mode("overwrite").parquet(self.staging)

    def append_staging(self, rows: DataFrame) -> None:
        with session_conf(rows.sparkSession, PARQUET_WRITE_CONF):
            rows.select(*TICK_COLUMNS).write.mode("append").parquet(self.staging)

    # -- ledger ---------------------------------------------------------------------
    def record_loads(self, paths: DataFrame) -> None:
        """Append loaded paths, each stamped with the time of the append."""
        stamped = paths.select(
            F.col("partition_path").cast("string"), F.current_timestamp().alias("loaded_at")
        )
        with session_conf(paths.sparkSession, PARQUET_WRITE_CONF):
            stamped.write.mode("append").parquet(self.ledger)

    # -- rejects --------------------------------------------------------------------
    def set_aside(self, rows: DataFrame, reason: str) -> None:
        with session_conf(rows.sparkSession, PARQUET_WRITE_CONF):
            rows.select(*TICK_COLUMNS, F.lit(reason).alias("reason")).write.mode("append").parquet(
                self.rejects
            )


# Reference SQL (DuckDB) for table writes built from the given tables.
_SIX = '"symbol", price, "timestamp", "year", "month", "day"'
FACT_TABLE_SQL = f"SELECT {_SIX} FROM fact_prices"
STAGE_MARCH_2024_SQL = f"""
SELECT {_SIX} FROM staged_prices
UNION ALL
SELECT {_SIX} FROM curated_ticks WHERE "year" = 2024 AND "month" = 3
"""
CLEAR_STAGING_SQL = "SELECT count(*) AS rows_before, 0::BIGINT AS rows_after FROM staged_prices"
