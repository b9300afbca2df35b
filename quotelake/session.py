"""Session-level helpers: scratch locations and writer settings.

Jobs that materialise intermediate tables (zones built from capture tables,
rewritten partitions, stream checkpoints) put them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private folder of its own, which is then registered as the
session's checkpoint folder so later calls reuse it.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="quotelake-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the work root (created by the first write)."""
    return f"{work_root(spark)}/quotelake/{label}-{uuid.uuid4().hex[:12]}"


def free_work_table(spark: SparkSession, path: str) -> None:
    """Replace an intermediate table that its job no longer reads by an empty one, which
    frees its space.  Only for folders that `new_work_dir` named in the same run."""
    # No rows from Python: executors would start workers for them, which stay in memory.
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in spark.read.parquet(path).schema]
    spark.range(0).select(columns).write.mode("overwrite").parquet(path)


# Shuffle files go as soon as their query ends, not when the driver next collects garbage.
# For jobs of many steps that each store their result and read it back.
SHUFFLE_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Parquet timestamps are written as INT64 microseconds so that min/max statistics
# exist and range filters on `timestamp` can skip row groups and files.
PARQUET_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Temporarily apply SQL settings around an eager action (a write)."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table_exists(spark: SparkSession, path: str, schema: str) -> bool:
    """Whether a Parquet folder exists; any error but a missing path is raised."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
