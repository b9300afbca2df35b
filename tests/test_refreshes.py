"""Daily bars that follow loads, and periods curated again."""

import datetime as dt
import json
import math
import os

import pytest

import brute
from oracle_compare import spark_rows
from quotelake import jobs
from quotelake.operators.marts import daily_ohlc
from quotelake.plans.reprocess import reprocess_period
from quotelake.sources.curated_zone import append_curated, read_curated

UTC = dt.timezone.utc


def tick(symbol, price, month, day, hour=9, parts=True):
    """A tick made up for the tests."""
    return (symbol, price, dt.datetime(2024, month, day, hour, tzinfo=UTC), *((2024, month, day) if parts else (None,) * 3))


def test_reprocessed_half_year_matches_plain_python(spark, small):
    start, end = (brute.micros(t) for t in jobs.REPROCESSED)
    inside = lambda row: row[2] is not None and start <= row[2] < end
    best, expected = {}, []
    for row in filter(inside, brute.curated_from_raw(brute.raw_records(small))):
        if row[0] is None:
            expected.append(row)
        elif len(row[0]) <= 20:
            rank = (math.isnan(row[1]), 0 if math.isnan(row[1]) else row[1])
            best[row[0], row[2]] = max(best.get((row[0], row[2]), (rank, row)), (rank, row), key=lambda pair: pair[0])
    expected += [row for _, row in best.values()]
    stored = 'symbol, price, epoch_us("timestamp"), "year", "month", "day"'
    expected += [row for row in brute.table(small, "fact_prices", stored) if not inside(row)]
    assert brute.bag(spark_rows(jobs.reprocess_period(spark, small)).elements()) == brute.bag(expected)
