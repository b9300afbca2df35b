"""Warehouse load behaviour on small made-up tick tables."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quotelake.schemas import CURATED
from quotelake.session import session_conf
from quotelake.sources.warehouse import Warehouse, read_ticks_table, write_table

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def ticks(spark, rows):
    out = []
    for sym, price, t in rows:
        parts = (t.year, t.month, t.day) if t else (None, None, None)
        out.append((sym, float(price), t) + parts)
    return spark.createDataFrame(out, CURATED)


def fact_rows(wh, spark):
    return sorted(
        (r.symbol or "", r.price, r.timestamp.timestamp() if r.timestamp else 0, r.year or 0)
        for r in wh.read_fact(spark).collect()
    )


def test_write_table_round_trip(spark, scratch):
    rows = ticks(spark, [("A", float("nan"), ts(2024, 1, 1)), (None, float("inf"), None)])
    write_table(rows, f"{scratch}/t", mode="overwrite")
    back = spark.read.schema(CURATED).parquet(f"{scratch}/t").collect()
    assert len(back) == 2


def test_files_of_the_null_partition_cover_apart_times(spark, scratch):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("A", float(k), start + dt.timedelta(hours=k), None, None, None) for k in range(4000)]
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_table(spark.createDataFrame(rows, CURATED).repartition(5), f"{scratch}/fact", mode="errorifexists")
    files = read_ticks_table(spark, f"{scratch}/fact").groupBy(F.input_file_name()).agg(F.min("price"), F.max("price"))
    bounds = sorted((low, high) for _, low, high in files.collect())
    assert len(bounds) > 4 and all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))
