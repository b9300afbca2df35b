"""Results do not depend on the session time zone."""

from oracle_compare import spark_rows
from quotelake import jobs


def test_jobs_are_zone_independent(spark, small):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results[zone] = [
                spark_rows(jobs.curate_raw_quotes(spark, small)),
                spark_rows(jobs.daily_ohlc(spark, small)),
                spark_rows(jobs.stamp_ingest_time(spark, small)),
                spark_rows(jobs.unloaded_partitions(spark, small)),
            ]
        finally:
            spark.conf.set("spark.sql.session.timeZone", previous)
    assert results["UTC"] == results["America/Los_Angeles"]
