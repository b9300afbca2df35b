"""The raw zone: JSON-lines files under unpadded ``year=Y/month=M/day=D/`` folders.

Reading uses the fixed three-field schema with Spark's default permissive,
line-delimited JSON parsing: a line holding one object gives one record, a line
holding an array of objects gives one record per element, an empty line gives
none, and any other line gives one record whose fields are all null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import PARTITION_COLUMNS, RAW_ZONE
from quotelake.session import new_work_dir

FOLDER_PART = r"(?:^|/){name}=(\d+)/"


def folder_part(path: str, name: str):
    """Integer value of a `name=N/` folder inside a path column."""
    return F.regexp_extract(F.col(path), FOLDER_PART.format(name=name), 1).try_cast("int")


def folder_date_parts(path: str = "file_path") -> list:
    return [folder_part(path, p).alias(p) for p in PARTITION_COLUMNS]


def land_raw_lines(lines: DataFrame, root: str, files_per_task_hint: str = "file_path") -> str:
    """Write a line-level capture ``(file_path, line_no, line)`` as raw-zone files.

    Each captured file's lines are written in `line_no` order into the day folder
    named in its path.  Spark chooses the file names (the original names carry ':'
    which Hadoop's local file system cannot read), so several captured files of
    one day may share a written file; the records are unchanged.  Range
    partitioning on (file_path, line_no) keeps a file's lines together and in
    order while splitting an oversized file over several tasks.
    """
    (
        lines.select(
            files_per_task_hint, "line_no", "line", *folder_date_parts(files_per_task_hint)
        )
        .repartitionByRange(files_per_task_hint, "line_no")
        .sortWithinPartitions(*PARTITION_COLUMNS, files_per_task_hint, "line_no")
        .select("line", *PARTITION_COLUMNS)
        .write.mode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .text(root)
    )
    return root


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Records of the whole raw zone with the fixed schema plus folder date parts."""
    return spark.read.schema(RAW_ZONE).json(root)


def land_raw_records(records: DataFrame, root: str) -> str:
    """Append tick records ``symbol, price, timestamp`` as JSON lines under their day folder.

    `records` carries `year, month, day` of the folder.  Nulls are written as JSON
    null; existing files are never overwritten.  Records of a day are brought together
    first, and split again where they are many, so files follow the size of the data and
    not the number of tasks.
    """
    _write_records(records.hint("rebalance", *PARTITION_COLUMNS), root)
    return root


def _write_records(records: DataFrame, root: str) -> None:
    (
        records.select("symbol", "price", "timestamp", *PARTITION_COLUMNS)
        .write.mode("append")
        .option("ignoreNullFields", False)
        .partitionBy(*PARTITION_COLUMNS)
        .json(root)
    )


def compact_raw_zone(spark: SparkSession, source_root: str, target_root: str) -> str:
    """Rewrite a raw zone under a new root with exactly one file per day folder.

    Every record keeps its folder; malformed lines, which read as all-null
    records, are written as all-null records and read back the same way.  The
    source files are left unchanged, so readers of the old root are unaffected.
    """
    records = read_raw_zone(spark, source_root)
    _write_records(records.repartition(*PARTITION_COLUMNS), target_root)
    return target_root


def raw_zone_from_lines(spark: SparkSession, lines: DataFrame, label: str = "raw") -> str:
    """Land a line capture into a fresh raw zone under the work root and return its path."""
    return land_raw_lines(lines, new_work_dir(spark, label))
