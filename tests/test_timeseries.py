"""Bucketed time-series lookups equal a plain scan, including across empty buckets."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions.time import MICROS_PER_HOUR
from quotelake.operators.timeseries import asof_latest, with_previous
from quotelake.operators.upsert import upsert_dedupe
from quotelake.schemas import CURATED

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_previous_tick_carries_over_empty_buckets(spark):
    # Made-up ticks: gaps of several hours, two symbols, a tick exactly on a bucket edge.
    minutes = {"A": [5, 70, 61 * 60, 62 * 60, 62 * 60 + 1], "B": [0, 24 * 60 * 3]}
    rows = [(s, at(m), float(i + 1)) for s, ms in minutes.items() for i, m in enumerate(ms)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double")
    got = {
        (r.symbol, r.timestamp): (r.prev_timestamp, r.prev_price)
        for r in with_previous(df, bucket_micros=MICROS_PER_HOUR).collect()
    }
    for s, ms in minutes.items():
        for i, m in enumerate(ms):
            expect = (None, None) if i == 0 else (at(ms[i - 1]), float(i))
            key = (s, at(m).replace(tzinfo=None))
            prev = got[key]
            prev = (prev[0].replace(tzinfo=None) if prev[0] else None, prev[1])
            assert prev == ((expect[0].replace(tzinfo=None), expect[1]) if expect[0] else expect)


@settings(max_examples=4, deadline=None)
@given(
    ticks=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 5000), st.floats(1, 100)), min_size=1, max_size=25),
    events=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 5000)), min_size=1, max_size=10),
)
def test_asof_matches_brute_force(spark, ticks, events):
    best = {}
    for s, m, p in ticks:
        best[(s, m)] = max(p, best.get((s, m), p))
    tick_df = spark.createDataFrame(
        [(s, at(m), p) for (s, m), p in best.items()], "symbol string, timestamp timestamp, price double"
    )
    event_df = spark.createDataFrame(
        [(i, s, at(m)) for i, (s, m) in enumerate(events)], "response_id long, symbol string, fetched_at timestamp"
    )
    got = {r.response_id: (r.tick_timestamp, r.tick_price) for r in asof_latest(event_df, tick_df).collect()}
    for i, (s, m) in enumerate(events):
        earlier = [(tm, p) for (ts, tm), p in best.items() if ts == s and tm <= m]
        if not earlier:
            assert got[i] == (None, None)
        else:
            tm, p = max(earlier)
            assert got[i][1] == p and got[i][0].replace(tzinfo=None) == at(tm).replace(tzinfo=None)


@settings(max_examples=4, deadline=None)
@given(
    fact=st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 6), st.floats(0, 9)), max_size=12),
    staged=st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 6), st.floats(0, 9)), max_size=12),
)
def test_deduplicating_upsert_is_idempotent_for_keyed_rows(spark, fact, staged):
    def frame(rows):
        out = [(s, p, at(m * 60), 2024, 1, 1) for s, m, p in rows]
        return spark.createDataFrame(out, CURATED)

    once = upsert_dedupe(frame(fact), frame(staged))
    twice = upsert_dedupe(once, frame(staged))
    keyed = F.col("symbol").isNotNull()

    def bag(df):
        return sorted(tuple(r) for r in df.where(keyed).collect())

    assert bag(once) == bag(twice)
    assert twice.where(~keyed).count() == once.where(~keyed).count() + sum(1 for s, _, _ in staged if s is None)
