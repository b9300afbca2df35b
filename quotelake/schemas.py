"""Fixed schemas of the zones and warehouse tables (no schema evolution)."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw zone record as read from JSON; `year, month, day` come from folder names.
RAW_RECORD = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("price", DoubleType(), True),
        StructField("timestamp", StringType(), True),
    ]
)

DATE_PARTS = StructType(
    [
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("day", IntegerType(), True),
    ]
)

RAW_ZONE = StructType(RAW_RECORD.fields + DATE_PARTS.fields)

# Normalised tick, before and after the date parts are added.
TICK = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("price", DoubleType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

# Curated zone, staging and fact tables share these six columns.
CURATED = StructType(TICK.fields + DATE_PARTS.fields)

PARTITION_COLUMNS = ["year", "month", "day"]
KEY_COLUMNS = ["symbol", "timestamp"]
TICK_COLUMNS = [f.name for f in CURATED.fields]

LEDGER = StructType(
    [
        StructField("partition_path", StringType(), True),
        StructField("loaded_at", TimestampType(), True),
    ]
)

# Warehouse column limit on symbols (a VARCHAR(20) column in the warehouse).
SYMBOL_MAX_CHARS = 20

# Folder value Hive-style partitioning uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
