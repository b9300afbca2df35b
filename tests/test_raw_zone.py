"""Raw zone and curation against plain-Python statements of the rules."""

import os

import pytest
from pyspark.sql import functions as F

import brute
from quotelake import jobs
from quotelake.sources import raw_zone
from oracle_compare import spark_rows


def spark_bag(df):
    return brute.bag(spark_rows(df).elements())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scan_raw_json_matches_line_rules(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = brute.bag(brute.raw_records(folder))
    assert spark_bag(jobs.scan_raw_json(spark, folder)) == expected


def test_counts_and_cleaning(spark, small):
    records = brute.raw_records(small)
    kept = [r for r in records if r[1] is not None]
    counts = jobs.count_raw_records(spark, small).first()
    assert (counts.raw_records, counts.kept_records) == (len(records), len(kept))
    assert spark_bag(jobs.drop_null_prices(spark, small)) == brute.bag(kept)
    assert jobs.require_non_empty(spark, small).first().cleaned_rows == len(kept)
    normalized = [(s, p, brute.micros(brute.parse_iso(t))) for s, p, t, *_ in kept]
    assert spark_bag(jobs.normalize_ticks(spark, small)) == brute.bag(normalized)


def test_curation_batch_stream_restart_and_compaction_agree(spark, small):
    expected = brute.bag(brute.curated_from_raw(brute.raw_records(small)))
    assert spark_bag(jobs.curate_raw_quotes(spark, small)) == expected
    assert spark_bag(jobs.curate_raw_stream(spark, small)) == expected
    assert spark_bag(jobs.curate_stream_restart(spark, small)) == expected
    assert spark_bag(jobs.compact_raw_files(spark, small)) == brute.bag(brute.raw_records(small))


def test_ingest_outcomes_and_landing(spark, small):
    responses = brute.table(small, "quote_responses", "response_id, status, body, fetched_at")
    expected, landed = [], []
    for rid, status, body, fetched in responses:
        kind, quote = brute.outcome(status, body)
        if quote:
            t = fetched.astimezone(brute.dt.timezone.utc)
            iso = t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
            part = f"year={t.year}/month={t.month}/day={t.day}/"
            expected.append((rid, kind, quote[0], quote[1], iso, part))
            landed.append((quote[0], quote[1], iso, t.year, t.month, t.day))
        else:
            expected.append((rid, kind, None, None, None, None))
    assert spark_bag(jobs.ingest_quotes(spark, small)) == brute.bag(expected)
    assert spark_bag(jobs.land_raw_json(spark, small)) == brute.bag(landed)
    streamed = jobs.ingest_quotes_stream(spark, small)
    assert spark_bag(streamed) == brute.bag(expected)
    assert streamed.groupBy("response_id").count().where(F.col("count") > 1).isEmpty()


def test_landing_appends_and_keeps_existing_files(spark, scratch):
    import glob

    # Made-up tick records with a null symbol and non-finite prices.
    rows = [("A", 1.5, "2024-01-01T00:00:00.000000+00:00", 2024, 1, 1),
            (None, float("nan"), "2024-01-01T00:05:00.000000+00:00", 2024, 1, 1),
            ("B", float("-inf"), "2024-01-02T00:00:00.000000+00:00", 2024, 1, 2)]
    df = spark.createDataFrame(rows, "symbol string, price double, timestamp string, year int, month int, day int")
    root = f"{scratch}/raw"
    raw_zone.land_raw_records(df, root)
    first = sorted(glob.glob(f"{root}/**/*.json", recursive=True))
    raw_zone.land_raw_records(df, root)
    second = sorted(glob.glob(f"{root}/**/*.json", recursive=True))
    assert set(first) < set(second)
    back = spark_bag(raw_zone.read_raw_zone(spark, root))
    assert back == brute.bag(rows + rows)
    written = "".join(open(path).read() for path in first)
    assert '"symbol":null' in written


def test_landing_writes_few_files_whatever_the_number_of_tasks(spark, scratch):
    rows = [("A", float(k), "2024-05-01T00:00:00", 2024, 5, 1 + k % 3) for k in range(600)]
    frame = spark.createDataFrame(rows, "symbol string, price double, timestamp string, year int, month int, day int")
    raw_zone.land_raw_records(frame.repartition(16), f"{scratch}/raw")
    landed = raw_zone.read_raw_zone(spark, f"{scratch}/raw")
    assert landed.count() == 600 and len(landed.inputFiles()) == 3
