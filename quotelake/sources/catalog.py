"""Warehouse tables in the catalog, whose own definitions hold their rules.

Writers that go through the catalog can't break them: a symbol or path longer than its
column allows is refused, and a ledger row inserted without a time gets the current one.
Spark cuts spaces from the end of a text that is too long only because of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import PARTITION_COLUMNS, SYMBOL_MAX_CHARS
from quotelake.session import PARQUET_WRITE_CONF, session_conf, table_exists

PATH_MAX_CHARS = 500
_TICKS = f"symbol VARCHAR({SYMBOL_MAX_CHARS}), price DOUBLE, timestamp TIMESTAMP, year INT, month INT, day INT"


@dataclass(frozen=True)
class CatalogTable:
    """A table's columns, how it is partitioned, and its column of limited length."""

    columns: str
    limited: str
    limit: int
    partitioned_by: tuple[str, ...] = ()


TABLES = {
    "staging": CatalogTable(_TICKS, "symbol", SYMBOL_MAX_CHARS),
    "fact": CatalogTable(_TICKS, "symbol", SYMBOL_MAX_CHARS, tuple(PARTITION_COLUMNS)),
    "ledger": CatalogTable(
        f"partition_path VARCHAR({PATH_MAX_CHARS}), loaded_at TIMESTAMP DEFAULT current_timestamp()",
        "partition_path",
        PATH_MAX_CHARS,
    ),
}


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the tables of `TABLES` in a database, with their files under `location`.

    Tables that exist keep their rows, also where only their files do and the catalog
    is new."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in TABLES.items():
        partitions = f"PARTITIONED BY ({', '.join(table.partitioned_by)})" if table.partitioned_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({table.columns}) USING parquet {partitions} "
            f"LOCATION '{location}/{name}'"
        )
        if table.partitioned_by and table_exists(spark, f"{location}/{name}", "price double"):
            spark.catalog.recoverPartitions(f"{database}.{name}")


def move_in(spark: SparkSession, database: str, name: str, rows: DataFrame, set_aside: str) -> tuple[int, int, int]:
    """Insert rows into a table; those over its limit are written to `set_aside` instead.

    Length counts characters, spaces at the end included.  Returns how many rows were
    offered, stored and refused."""
    table = TABLES[name]
    rows = rows.select(*spark.table(f"{database}.{name}").columns)
    fits = F.coalesce(F.char_length(table.limited) <= table.limit, F.lit(True))
    count = F.count(F.lit(1)).alias("rows")
    stored, refused = Observation(), Observation()
    kept = rows.where(fits).observe(stored, count)
    if table.partitioned_by:
        kept = kept.hint("rebalance", *table.partitioned_by)
    with session_conf(spark, PARQUET_WRITE_CONF):
        kept.write.insertInto(f"{database}.{name}")
        rows.where(~fits).observe(refused, count).write.mode("append").parquet(set_aside)
    counts = stored.get["rows"], refused.get["rows"]
    return sum(counts), *counts
