"""Compaction keeps every row and leaves exactly one data file per folder."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from oracle_compare import spark_rows
from quotelake.schemas import CURATED, TICK_COLUMNS
from quotelake.sources import curated_zone, raw_zone


def data_files_per_folder(root, pattern):
    counts = Counter()
    for path in glob.glob(os.path.join(root, "**", pattern), recursive=True):
        counts[os.path.dirname(path)] += 1
    return counts


def test_curated_compaction(spark, small, scratch):
    ticks = spark.read.parquet(os.path.join(small, "curated_ticks.parquet")).select(*TICK_COLUMNS)
    source = f"{scratch}/curated"
    part = F.pmod(F.xxhash64(*TICK_COLUMNS), F.lit(3))
    for b in range(3):
        curated_zone.append_curated(ticks.where(part == b), source)
    assert max(data_files_per_folder(source, "*.parquet").values()) > 1
    target = curated_zone.compact_curated(spark, source, f"{scratch}/compact")
    per_folder = data_files_per_folder(target, "*.parquet")
    assert per_folder and set(per_folder.values()) == {1}
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in per_folder)
    before = spark_rows(spark.read.schema(CURATED).parquet(source))
    assert spark_rows(spark.read.schema(CURATED).parquet(target)) == before == spark_rows(ticks)


def test_raw_compaction(spark, small, scratch):
    lines = spark.read.parquet(os.path.join(small, "raw_quote_lines.parquet"))
    source = raw_zone.land_raw_lines(lines, f"{scratch}/raw")
    before = spark_rows(raw_zone.read_raw_zone(spark, source))
    source_files = sorted(glob.glob(f"{source}/**/*.txt", recursive=True))
    target = raw_zone.compact_raw_zone(spark, source, f"{scratch}/raw-compact")
    per_folder = data_files_per_folder(target, "*.json")
    assert per_folder and set(per_folder.values()) == {1}
    assert spark_rows(raw_zone.read_raw_zone(spark, target)) == before
    assert sorted(glob.glob(f"{source}/**/*.txt", recursive=True)) == source_files
