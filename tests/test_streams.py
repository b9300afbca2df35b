"""Streams converge to the batch answers whatever the batch split, and restart."""

import os
import shutil

import brute
from oracle_compare import diff, spark_rows
from quotelake import jobs
from quotelake.session import session_conf
from quotelake.streaming import upserts


def test_fact_upsert_skips_a_replayed_batch(spark, small, scratch):
    from quotelake.schemas import CURATED
    from quotelake.sources import changes
    from quotelake.sources.warehouse import Warehouse

    # Made-up ticks: one keyed row and one row without a timestamp.
    import datetime as dt

    t = dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc)
    source = f"{scratch}/source"
    spark.createDataFrame([("A", 1.0, t, 2024, 2, 2), ("N", 2.0, None, None, None, None)], CURATED).write.parquet(source)
    wh = Warehouse(f"{scratch}/wh").create(spark)
    upserts.run_fact_upsert(spark, upserts.tick_stream(spark, source), wh, f"{scratch}/cp")
    assert wh.read_fact(spark).count() == 2
    assert changes.was_applied(spark, wh.fact, f"{scratch}/cp#0")
    assert not changes.was_applied(spark, wh.fact, f"{scratch}/other#0")
    # The stream's own record of the finished batch is lost, so it runs the batch again.
    shutil.rmtree(f"{scratch}/cp/upserts/commits")
    upserts.run_fact_upsert(spark, upserts.tick_stream(spark, source), wh, f"{scratch}/cp")
    assert wh.read_fact(spark).count() == 2


def test_late_ticks_change_only_their_own_date(spark, scratch):
    """Made-up ticks in two runs: the second brings a late one for an hour seen before."""
    import datetime as dt

    from quotelake.schemas import CURATED
    from quotelake.sources.warehouse import Warehouse

    def tick(price, day, minute):
        return ("A", price, dt.datetime(2024, 2, day, 9, minute, tzinfo=dt.timezone.utc), 2024, 2, day)

    source, wh = f"{scratch}/source", Warehouse(f"{scratch}/wh").create(spark)
    files = {}
    for run, rows in enumerate([[tick(5.0, 1, 10), tick(7.0, 2, 10)], [tick(4.0, 1, 10), tick(9.0, 1, 5)]]):
        spark.createDataFrame(rows, CURATED).write.mode("append").parquet(source)
        upserts.run_hourly_bars(spark, upserts.tick_stream(spark, source), f"{scratch}/bars", f"{scratch}/cp-bars")
        upserts.run_fact_upsert(spark, upserts.tick_stream(spark, source), wh, f"{scratch}/cp-fact")
        files[run] = set(os.listdir(f"{scratch}/bars/tick_date=2024-02-02"))
    bars = spark.read.parquet(f"{scratch}/bars").orderBy("hour_start").collect()
    assert [(b.open, b.high, b.low, b.close, b.ticks) for b in bars] == [(9.0, 9.0, 4.0, 5.0, 2), (7.0, 7.0, 7.0, 7.0, 1)]
    assert files[0] == files[1]
    # The lower price that came later does not replace the higher one.
    assert sorted(r.price for r in wh.read_fact(spark).collect()) == [5.0, 7.0, 9.0]
    assert not os.path.exists(f"{scratch}/cp-bars/bars/state")


def test_batches_do_not_grow_with_the_number_of_files(spark, small, scratch):
    """Ticks stored in many files arrive in as many batches as ticks in one file."""
    ticks = spark.read.parquet(f"{small}/curated_ticks.parquet")
    batches = []
    for files in (1, 12):
        folder = f"{scratch}/{files}"
        ticks.repartition(files).write.parquet(f"{folder}/curated_ticks.parquet")
        with session_conf(spark, {"spark.sql.files.openCostInBytes": "1g"}):
            for number, stream in enumerate(jobs._tick_arrivals(spark, folder, f"{folder}/source")):
                upserts.run_latest_prices(spark, stream, f"{folder}/latest", f"{folder}/checkpoint")
                batches.append((number, len([n for n in os.listdir(f"{folder}/checkpoint/commits") if n.isdigit()])))
    assert batches == [(n, n + 1) for n in range(5)] * 2
    latest = [spark_rows(spark.read.parquet(f"{scratch}/{files}/latest")) for files in (1, 12)]
    assert latest[0] == latest[1]
