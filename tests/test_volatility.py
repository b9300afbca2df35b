"""Trailing volatility against a direct calculation of every window."""

import datetime as dt
import random
import statistics

import pytest

from quotelake.operators.marts import rolling_volatility

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _volatility(spark, rows):
    found = rolling_volatility(spark.createDataFrame(rows, "symbol string, timestamp timestamp, log_return double"))
    return {(r.symbol, r.timestamp.astimezone(dt.timezone.utc)): (r.returns, r.volatility) for r in found.collect()}


def test_every_window_matches_a_direct_calculation(spark):
    # Made-up returns at uneven times, dense on one day and with a gap of several days.
    rng = random.Random(3)
    minutes = sorted({*rng.sample(range(1440), 150), *rng.sample(range(1440, 9 * 1440), 150), 1440, 2880, 4320})
    rows = [
        (symbol, START + dt.timedelta(minutes=m), rng.gauss(0, 0.01) + (5 if m % 97 == 0 else 0))
        for symbol in ("A", "B")
        for m in minutes
    ]
    found = _volatility(spark, rows)
    assert len(found) == len(rows)
    for symbol, t, _ in rows:
        window = [r for s, u, r in rows if s == symbol and t - dt.timedelta(days=1) < u <= t]
        returns, volatility = found[symbol, t]
        assert returns == len(window)
        if len(window) < 2:
            assert volatility is None
        else:
            assert volatility == pytest.approx(statistics.stdev(window), rel=1e-9)


def test_a_return_exactly_one_day_old_is_outside(spark):
    day = dt.timedelta(days=1)
    found = _volatility(spark, [("A", START, 0.1), ("A", START + day, 0.2), ("A", START + 2 * day - dt.timedelta(microseconds=1), 0.2)])
    assert [found[key] for key in sorted(found)] == [(1, None), (1, None), (2, 0.0)]
