"""A run that stops while it changes a table loses and repeats nothing once restarted."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F
from quotelake.schemas import CURATED
from quotelake.sources import changes
from quotelake.sources.warehouse import Warehouse
from quotelake.streaming import upserts


class Stopped(Exception):
    """Stands for a lost Spark application."""


def day(n):
    return dt.datetime(2024, 3, n, 6, tzinfo=dt.timezone.utc)


def ticks(spark, rows):
    return spark.createDataFrame(
        [(s, float(p), t, *((t.year, t.month, t.day) if t else (None, None, None))) for s, p, t in rows], CURATED
    )


def stop_before(*_args, **_kwargs):
    raise Stopped


def stop_midway(spark, path, change):
    """Move in the first two days only, as if the application was lost between partitions."""
    part = f"{change.rows}-part"
    rows = spark.read.parquet(change.rows)
    instant = "hour_start" if "hour_start" in rows.columns else "timestamp"
    rows.where(F.col(instant) <= F.lit(day(2))).write.parquet(part)
    MOVE(spark, path, dataclasses.replace(change, rows=part, emptied=[]))
    raise Stopped


def stop_after(spark, path, change):
    MOVE(spark, path, change)
    raise Stopped


MOVE = changes.move_in
STOPS = [stop_before, stop_midway, stop_after]


def content(df):
    return sorted(df.collect(), key=str)


@pytest.mark.parametrize(
    "kind, stop",
    [("latest", stop_before), ("latest", stop_midway), ("bars", stop_midway), ("fact", stop_midway), ("fact", stop_after)],
)
def test_stopped_stream_ends_like_an_uninterrupted_one(spark, scratch, monkeypatch, kind, stop):
    source = f"{scratch}/source"
    ticks(spark, [("A", 1, day(1)), ("B", 2, day(3)), ("N", 3, None)]).write.parquet(source)

    def run(name):
        stream = upserts.tick_stream(spark, source)
        table, checkpoint = f"{scratch}/{name}", f"{scratch}/{name}-checkpoint"
        if kind == "latest":
            upserts.run_latest_prices(spark, stream, table, checkpoint)
        elif kind == "bars":
            upserts.run_hourly_bars(spark, stream, table, checkpoint)
        else:
            upserts.run_fact_upsert(spark, stream, warehouses[name], checkpoint)
            table = warehouses[name].fact
        return content(spark.read.parquet(table))

    warehouses = {n: Warehouse(f"{scratch}/{n}").create(spark) for n in ("plain", "stopped")} if kind == "fact" else {}
    run("plain")
    run("stopped")
    ticks(spark, [("A", 5, day(2)), ("C", 6, day(3)), ("M", 7, None)]).write.mode("append").parquet(source)
    expected = run("plain")
    with monkeypatch.context() as patched:
        patched.setattr(changes, "move_in", stop)
        with pytest.raises(Exception, match="Stopped"):
            run("stopped")
    assert run("stopped") == expected
