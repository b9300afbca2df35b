"""The curated zone: Parquet partitioned by ``year, month, day`` (UTC date parts).

Writes only ever append.  Rows with null date parts land in Hive's null partition
``year=__HIVE_DEFAULT_PARTITION__/...``.  Timestamps are stored as INT64
microseconds so Parquet statistics allow time-range pruning.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.time import day_path
from quotelake.schemas import CURATED, NULL_PARTITION, PARTITION_COLUMNS, TICK_COLUMNS
from quotelake.session import PARQUET_WRITE_CONF, new_work_dir, session_conf

# Root-relative path of a data file inside a year/month/day layout.
RELATIVE_FILE = r"(year=[^/]*/month=[^/]*/day=[^/]*/[^/]+)$"


def append_curated(df: DataFrame, root: str) -> str:
    """Append six-column ticks to the curated zone, never overwriting or deduplicating.

    The rebalance groups rows of a date into few files while letting adaptive
    execution split a date that is much larger than the rest.
    """
    spark = df.sparkSession
    with session_conf(spark, PARQUET_WRITE_CONF):
        (
            df.select(*TICK_COLUMNS)
            .hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("append")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(root)
        )
    return root


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """All six columns; partition values read back as integers, null folders as null."""
    return spark.read.schema(CURATED).parquet(root)


def curated_zone_from_table(spark: SparkSession, ticks: DataFrame, label: str = "curated") -> str:
    """Append a six-column tick table into a fresh curated zone under the work root."""
    return append_curated(ticks, new_work_dir(spark, label))


def relative_file(path_col: str = "_metadata.file_path"):
    """Root-relative data file path ``year=Y/month=M/day=D/<file>`` of each row."""
    return F.regexp_extract(F.col(path_col), RELATIVE_FILE, 1)


def data_files(spark: SparkSession, root: str) -> list[str]:
    """Root-relative paths of the zone's data files, from the file listing that Spark
    makes to plan a scan; no file is opened."""
    found = (re.search(RELATIVE_FILE, path) for path in read_curated(spark, root).inputFiles())
    return sorted({match.group(1) for match in found if match})


def read_files(spark: SparkSession, root: str, files: list[str]) -> DataFrame:
    """All six columns of the named data files only."""
    paths = [f"{root}/{file}" for file in files]
    return spark.read.schema(CURATED).option("basePath", root).parquet(*paths)


def curated_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file: its root-relative path, day folder, rows and size.

    The listing runs on executors from the `_metadata` column, so no file list
    passes through the Spark driver beyond its own planning.
    """
    return (
        read_curated(spark, root)
        .select(
            relative_file().alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
            *PARTITION_COLUMNS,
        )
        .groupBy("file_path", *PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
        .select(
            "file_path",
            day_path("year", "month", "day").alias("partition_path"),
            *PARTITION_COLUMNS,
            "rows",
            "bytes",
        )
    )


GRAINS = ("year", "month", "day")


def partition_folders(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Distinct folders holding data at year, month or day grain, unpadded, with '/'.

    Names come from the file listing, so their number is bounded by the calendar and
    no data is read.

    Raises ValueError('No partitions found') when the zone holds no data.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    names = PARTITION_COLUMNS[: GRAINS.index(grain) + 1]
    folders = {tuple(file.split("/")[: len(names)]) for file in data_files(spark, root)}
    if not folders:
        raise ValueError("No partitions found")
    texts = [[level.split("=", 1)[1] for level in folder] for folder in folders]
    rows = [
        ("/".join(folder) + "/", *[None if text == NULL_PARTITION else int(text) for text in values])
        for folder, values in zip(folders, texts)
    ]
    return spark.createDataFrame(rows, ", ".join(["partition_path string", *[f"{name} int" for name in names]]))


def register_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Register the zone as an external table with partition columns and recover them.

    Dropping the table later leaves the files in place.  Fails if a table of that
    name exists already.
    """
    if "'" in root or "\\" in root or not name.replace("_", "").isalnum():
        raise ValueError("table names must be identifiers and locations must not hold quotes")
    spark.sql(
        f"""CREATE TABLE {name} (symbol STRING, price DOUBLE, `timestamp` TIMESTAMP,
                                 year INT, month INT, day INT)
            USING parquet PARTITIONED BY (year, month, day) LOCATION '{root}'"""
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def compact_curated(spark: SparkSession, source_root: str, target_root: str) -> str:
    """Rewrite a curated zone under a new root with exactly one file per partition.

    Every row is kept (repeats included).  Each date is hash-partitioned into one
    task, which writes that date's single file; the source zone is not modified,
    so its readers never see a partition empty or doubled while compaction runs.
    """
    rows = read_curated(spark, source_root)
    with session_conf(spark, PARQUET_WRITE_CONF):
        (
            rows.repartition(*PARTITION_COLUMNS)
            .sortWithinPartitions(*PARTITION_COLUMNS, "timestamp")
            .write.mode("errorifexists")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(target_root)
        )
    return target_root


def null_partition_path(levels: int = 3) -> str:
    names = PARTITION_COLUMNS[:levels]
    return "".join(f"{n}={NULL_PARTITION}/" for n in names)


# Reference SQL (DuckDB): what the curated zone built from `curated_ticks` holds.
_SIX = '"symbol", price, "timestamp", "year", "month", "day"'
_NULL = "'__HIVE_DEFAULT_PARTITION__'"


def _folder(col: str) -> str:
    return f"'{col}=' || coalesce(CAST(\"{col}\" AS VARCHAR), {_NULL}) || '/'"


CURATED_ZONE_SQL = f"SELECT {_SIX} FROM curated_ticks"
WRITTEN_TWICE_SQL = f"{CURATED_ZONE_SQL} UNION ALL {CURATED_ZONE_SQL}"
MONTH_FOLDERS_SQL = f"SELECT DISTINCT {_folder('year')} || {_folder('month')} AS partition_path FROM curated_ticks"
LATEST_YEAR_FOLDER_SQL = f"SELECT max({_folder('year')}) AS partition_path FROM curated_ticks"
LATEST_MONTH_FOLDER_SQL = """
SELECT 'year=' || "year" || '/month=' || "month" || '/' AS partition_path FROM curated_ticks
WHERE "year" IS NOT NULL AND "month" IS NOT NULL
ORDER BY "year" DESC, "month" DESC LIMIT 1
"""
