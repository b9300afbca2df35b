"""Load-ledger checks: which curated partitions or files a load has recorded.

Ledger paths compare as exact text: zero-padded months, a missing trailing slash
or trailing spaces make a different path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import day_path, month_path, utc_date, utc_date_parts, year_path
from quotelake.sources.curated_zone import null_partition_path

GRAIN_ORDER = ["year", "month", "day", "file"]


def day_candidates(ticks: DataFrame, include_null: bool = True) -> DataFrame:
    """Day partitions 'year=Y/month=M/day=D/' named from each tick's UTC date,
    plus the null partition when a timestamp is null."""
    y, m, d = utc_date_parts("timestamp")
    paths = ticks.select(
        F.when(F.col("timestamp").isNull(), F.lit(null_partition_path())).otherwise(day_path(y, m, d)).alias(
            "partition_path"
        )
    )
    if not include_null:
        paths = paths.where(F.col("partition_path") != null_partition_path())
    return paths.distinct()


def unloaded_partitions(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate paths equal to no ledger path."""
    return candidates.join(ledger.select("partition_path").distinct(), "partition_path", "left_anti")


def ledger_lookup(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per candidate: recorded at all, and how many ledger rows record it."""
    times = ledger.groupBy("partition_path").agg(F.count(F.lit(1)).alias("times"))
    return candidates.join(times, "partition_path", "left").select(
        "partition_path",
        F.coalesce(F.col("times") > 0, F.lit(False)).alias("loaded"),
        F.coalesce(F.col("times"), F.lit(0)).cast("long").alias("times"),
    )


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Paths recorded at least twice, with first and last recording times."""
    return (
        ledger.groupBy("partition_path")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("times") >= 2)
    )


def ledger_coverage(ticks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per curated UTC date: whether a ledger path covers it and at which grain.

    A date 'year=Y/month=M/day=D/' is covered by that exact text (day), its month
    or year prefix, or that path followed by a '.parquet' file name.  `grain` is
    the coarsest covering entry.
    """
    dates = ticks.where(F.col("timestamp").isNotNull()).select(utc_date("timestamp").alias("d")).distinct()
    y, m, d = F.year("d"), F.month("d"), F.dayofmonth("d")
    candidates = dates.select(
        day_path(y, m, d).alias("partition_path"),
        F.array(
            F.struct(F.lit(0).alias("rank"), year_path(y).alias("key")),
            F.struct(F.lit(1).alias("rank"), month_path(y, m).alias("key")),
            F.struct(F.lit(2).alias("rank"), day_path(y, m, d).alias("key")),
            F.struct(F.lit(3).alias("rank"), day_path(y, m, d).alias("key")),
        ).alias("probes"),
    ).select("partition_path", F.explode("probes").alias("p")).select("partition_path", "p.rank", "p.key")
    paths = ledger.select("partition_path").distinct()
    folder_entries = paths.select(
        F.col("partition_path").alias("key"), F.lit(True).alias("folder_entry")
    )
    file_entries = (
        paths.select(F.regexp_extract("partition_path", r"^(.*/)[^/]+\.parquet$", 1).alias("key"))
        .where(F.col("key") != "")
        .distinct()
        .select("key", F.lit(True).alias("file_entry"))
    )
    matched = (
        candidates.join(folder_entries, "key", "left")
        .join(file_entries, "key", "left")
        .where(
            ((F.col("rank") < 3) & F.col("folder_entry").isNotNull())
            | ((F.col("rank") == 3) & F.col("file_entry").isNotNull())
        )
        .groupBy("partition_path")
        .agg(F.min("rank").alias("rank"))
    )
    grains = F.array(*[F.lit(g) for g in GRAIN_ORDER])
    return (
        dates.select(day_path(y, m, d).alias("partition_path"))
        .join(matched, "partition_path", "left")
        .select(
            "partition_path",
            F.col("rank").isNotNull().alias("covered"),
            F.when(F.col("rank").isNotNull(), F.element_at(grains, F.col("rank") + 1)).alias("grain"),
        )
    )


# Reference SQL (DuckDB).  Day folder names of curated UTC dates, null partition included.
_UTC = "timezone('UTC', \"timestamp\")"
DAY_CANDIDATES_SQL = f"""
SELECT DISTINCT CASE WHEN "timestamp" IS NULL
    THEN 'year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__/day=__HIVE_DEFAULT_PARTITION__/'
    ELSE 'year=' || year({_UTC}) || '/month=' || month({_UTC}) || '/day=' || day({_UTC}) || '/' END
  AS partition_path
FROM curated_ticks
"""

UNLOADED_PARTITIONS_SQL = f"""
SELECT partition_path FROM ({DAY_CANDIDATES_SQL}) c
WHERE partition_path NOT IN (SELECT partition_path FROM load_ledger)
"""

LEDGER_LOOKUP_SQL = f"""
SELECT c.partition_path, coalesce(l.times, 0) > 0 AS loaded, coalesce(l.times, 0)::BIGINT AS times
FROM ({DAY_CANDIDATES_SQL}) c
LEFT JOIN (SELECT partition_path, count(*) AS times FROM load_ledger GROUP BY 1) l USING (partition_path)
"""

LEDGER_DUPLICATES_SQL = """
SELECT partition_path, count(*) AS times, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM load_ledger GROUP BY partition_path HAVING count(*) >= 2
"""

LEDGER_COVERAGE_SQL = f"""
WITH d AS (SELECT DISTINCT year({_UTC}) AS y, month({_UTC}) AS m, day({_UTC}) AS dd
           FROM curated_ticks WHERE "timestamp" IS NOT NULL),
c AS (SELECT 'year=' || y || '/month=' || m || '/day=' || dd || '/' AS path,
             'year=' || y || '/month=' || m || '/' AS month_prefix,
             'year=' || y || '/' AS year_prefix FROM d),
hits AS (
  SELECT c.path,
         min(CASE WHEN l.partition_path = c.year_prefix THEN 0
                  WHEN l.partition_path = c.month_prefix THEN 1
                  WHEN l.partition_path = c.path THEN 2
                  WHEN starts_with(l.partition_path, c.path)
                       AND regexp_matches(substr(l.partition_path, length(c.path) + 1), '^[^/]+\\.parquet$') THEN 3
             END) AS rank
  FROM c, load_ledger l GROUP BY c.path)
SELECT c.path AS partition_path, h.rank IS NOT NULL AS covered,
       CASE h.rank WHEN 0 THEN 'year' WHEN 1 THEN 'month' WHEN 2 THEN 'day' WHEN 3 THEN 'file' END AS grain
FROM c LEFT JOIN hits h USING (path)
"""

RECORD_LOADED_PATHS_SQL = f"""
SELECT partition_path FROM load_ledger
UNION ALL
SELECT partition_path FROM ({DAY_CANDIDATES_SQL}) c
WHERE partition_path NOT LIKE 'year=\\_\\_HIVE%' ESCAPE '\\'
"""
