"""Ledger path matching and latest-folder picks on small made-up zones."""

import datetime as dt

from quotelake.operators import ledger
from quotelake.schemas import CURATED
from quotelake.sources import curated_zone

UTC = dt.timezone.utc


def ticks(spark, instants):
    rows = [("A", 1.0, t, t.year, t.month, t.day) if t else ("A", 1.0, None, None, None, None) for t in instants]
    return spark.createDataFrame(rows, CURATED)


def ledger_rows(spark, paths):
    now = dt.datetime(2024, 6, 1, tzinfo=UTC)
    return spark.createDataFrame([(p, now) for p in paths], "partition_path string, loaded_at timestamp")


def test_exact_text_matching_and_grains(spark):
    days = [dt.datetime(2024, 1, d, 12, tzinfo=UTC) for d in (5, 6, 7, 8, 9)] + [
        dt.datetime(2023, 3, 1, tzinfo=UTC), dt.datetime(2024, 2, 2, tzinfo=UTC), None
    ]
    # Made-up ledger entries, including dirty spellings that must not match.
    entries = [
        "year=2023/",
        "year=2024/month=2/",
        "year=2024/month=1/day=5/",
        "year=2024/month=1/day=6/part-00000-abc.c000.snappy.parquet",
        "year=2024/month=01/day=07/",
        "year=2024/month=1/day=8",
        "year=2024/month=1/day=9/ ",
        "year=2024/month=1/day=9/.parquet",
    ]
    t = ticks(spark, days)
    lg = ledger_rows(spark, entries)
    coverage = {r.partition_path: (r.covered, r.grain) for r in ledger.ledger_coverage(t, lg).collect()}
    assert coverage == {
        "year=2023/month=3/day=1/": (True, "year"),
        "year=2024/month=2/day=2/": (True, "month"),
        "year=2024/month=1/day=5/": (True, "day"),
        "year=2024/month=1/day=6/": (True, "file"),
        "year=2024/month=1/day=7/": (False, None),
        "year=2024/month=1/day=8/": (False, None),
        "year=2024/month=1/day=9/": (False, None),
    }
    unloaded = {r.partition_path for r in ledger.unloaded_partitions(ledger.day_candidates(t), lg).collect()}
    assert "year=2024/month=1/day=5/" not in unloaded
    assert {"year=2024/month=1/day=7/", "year=2024/month=1/day=8/", "year=2023/month=3/day=1/"} <= unloaded
    assert curated_zone.null_partition_path() in unloaded


def test_latest_folder_text_order_versus_calendar(spark, scratch):
    root = f"{scratch}/curated"
    instants = [dt.datetime(2000, m, 1, tzinfo=UTC) for m in (7, 9, 10)] + [dt.datetime(1999, 12, 1, tzinfo=UTC)]
    curated_zone.append_curated(ticks(spark, instants), root)
    months = curated_zone.partition_folders(spark, root, "month")
    by_text = months.agg({"partition_path": "max"}).first()[0]
    by_calendar = max((r.year, r.month) for r in months.collect())
    assert by_text == "year=2000/month=9/"
    assert by_calendar == (2000, 10)
    years = curated_zone.partition_folders(spark, root, "year")
    assert sorted(r.partition_path for r in years.collect()) == ["year=1999/", "year=2000/"]
    curated_zone.append_curated(ticks(spark, [None]), root)
    latest = curated_zone.partition_folders(spark, root, "year").agg({"partition_path": "max"}).first()[0]
    assert latest == "year=__HIVE_DEFAULT_PARTITION__/"
