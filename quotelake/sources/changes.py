"""Recoverable rewrites of stored tables.

Replacing files of a Parquet table is not atomic: a run that stops midway can leave
partitions missing or half of them changed.  Each rewrite therefore stores its whole
new content first, records it as pending in a journal, moves it in, and marks it done.
`finish_pending` completes what an earlier run left.  A move replaces whole partitions
by stored content, so doing it again gives the same table.

Journal and content lie in ``<table>_changes`` beside the table.  One writer at a time
may change a table, and each writer calls `finish_pending` before it reads the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import LEDGER, NULL_PARTITION
from quotelake.session import PARQUET_WRITE_CONF, session_conf, table_exists

_JOURNAL_SCHEMA = (
    "change_id string, rows string, partition_by array<string>, sort_by array<string>, "
    "emptied array<string>, loaded string, ledger string, done boolean"
)


@dataclass(frozen=True)
class Change:
    """New content of some partitions of a table, or of a whole unpartitioned table.

    `rows` and `loaded` are folders: the content, and the paths that go into the
    ledger with it.  `emptied` names partition folders left without rows.
    """

    change_id: str
    rows: str
    partition_by: list[str]
    sort_by: list[str]
    emptied: list[str]
    loaded: str | None
    ledger: str | None


def partition_folder(values: Sequence, cols: Sequence[str]) -> str:
    return "/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(cols, values))


def apply_change(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    replaced: Sequence[str] = (),
    change_id: str | None = None,
    loaded: DataFrame | None = None,
    ledger: str | None = None,
) -> None:
    """Replace every partition that `rows` touches, and those in `replaced`, by `rows`.

    Paths in `loaded` are recorded in `ledger` as part of the same change, so a restart
    never finds rows in the table whose source still counts as unloaded.
    """
    base = f"{path}_changes/{uuid.uuid4().hex}"
    with session_conf(spark, PARQUET_WRITE_CONF):
        rows.write.mode("errorifexists").parquet(f"{base}/rows")
        if loaded is not None:
            loaded.select("partition_path").write.mode("errorifexists").parquet(f"{base}/loaded")
    emptied = set(replaced)
    if emptied:
        present = spark.read.parquet(f"{base}/rows").select(*partition_by).distinct().collect()
        emptied -= {partition_folder(values, partition_by) for values in present}
    change = Change(
        change_id or uuid.uuid4().hex,
        f"{base}/rows",
        list(partition_by),
        list(sort_by),
        sorted(emptied),
        f"{base}/loaded" if loaded is not None else None,
        ledger,
    )
    _record(spark, path, change, done=False)
    _finish(spark, path, change)
    # The content is in the table now; an empty copy frees its space.
    _write_empty(spark, spark.read.parquet(change.rows), change.rows)


def finish_pending(spark: SparkSession, path: str) -> int:
    """Complete the changes that a stopped run left pending; returns their number."""
    if not table_exists(spark, _journal(path), _JOURNAL_SCHEMA):
        return 0
    journal = spark.read.schema(_JOURNAL_SCHEMA).parquet(_journal(path))
    done = journal.where("done").select("change_id")
    pending = journal.where("NOT done").join(done, "change_id", "left_anti").drop("done").collect()
    for row in pending:
        _finish(spark, path, Change(**row.asDict()))
    return len(pending)


def was_applied(spark: SparkSession, path: str, change_id: str) -> bool:
    """Whether a change of this id is complete."""
    if not table_exists(spark, _journal(path), _JOURNAL_SCHEMA):
        return False
    journal = spark.read.schema(_JOURNAL_SCHEMA).parquet(_journal(path))
    return not journal.where(F.col("done") & (F.col("change_id") == change_id)).isEmpty()


def move_in(spark: SparkSession, path: str, change: Change) -> None:
    """Write a change's stored content over the partitions it replaces."""
    rows = spark.read.parquet(change.rows)
    with session_conf(spark, PARQUET_WRITE_CONF):
        if not change.partition_by:
            rows.write.mode("overwrite").parquet(path)
            return
        (
            rows.repartitionByRange(*change.partition_by, *change.sort_by)
            .sortWithinPartitions(*change.partition_by, *change.sort_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*change.partition_by)
            .parquet(path)
        )
    for folder in change.emptied:
        _write_empty(spark, rows.drop(*change.partition_by), f"{path}/{folder}")


def _finish(spark: SparkSession, path: str, change: Change) -> None:
    move_in(spark, path, change)
    if change.loaded:
        _record_loaded(spark, change.loaded, change.ledger)
    _record(spark, path, change, done=True)


def _record_loaded(spark: SparkSession, loaded: str, ledger: str) -> None:
    """Append the paths that the ledger lacks, so that doing it again adds none."""
    recorded = spark.read.schema(LEDGER).parquet(ledger).select("partition_path")
    fresh = spark.read.parquet(loaded).distinct().join(recorded, "partition_path", "left_anti")
    with session_conf(spark, PARQUET_WRITE_CONF):
        fresh.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(ledger)


def _journal(path: str) -> str:
    return f"{path}_changes/journal"


def _record(spark: SparkSession, path: str, change: Change, done: bool) -> None:
    entry = spark.createDataFrame([(*vars(change).values(), done)], _JOURNAL_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_journal(path))


def _write_empty(spark: SparkSession, like: DataFrame, path: str) -> None:
    with session_conf(spark, PARQUET_WRITE_CONF):
        spark.createDataFrame([], like.schema).write.mode("overwrite").parquet(path)
