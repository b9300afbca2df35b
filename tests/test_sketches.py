"""Approximate aggregates stay within their error bounds of exact answers."""

import math
import os
from collections import Counter, defaultdict

import pytest

import brute
from quotelake import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def ticks(folder):
    return brute.table(folder, "curated_ticks", "symbol, price, \"timestamp\"")


def test_distinct_symbols_daily(spark, folder, ticks):
    exact = defaultdict(set)
    for s, _, t in ticks:
        if t is not None:
            exact[t.astimezone(brute.dt.timezone.utc).date()].add(s)
    exact = {d: len({x for x in v if x is not None}) for d, v in exact.items()}
    got = {r.tick_date: r.symbols_estimate for r in jobs.approx_distinct_symbols_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.1 * n, (d, got[d], n)


def test_price_quantiles_within_rank_band(spark, folder, ticks):
    prices = defaultdict(list)
    for s, p, _ in ticks:
        if s is not None and math.isfinite(p):
            prices[s].append(p)
    rows = {r.symbol: r for r in jobs.approx_price_quantiles(spark, folder).collect()}
    assert set(rows) == set(prices)
    for s, values in prices.items():
        values.sort()
        n = len(values)
        band = max(1, math.floor(0.01 * n))
        assert rows[s].n == n
        for q, got in ((0.5, rows[s].p50), (0.95, rows[s].p95), (0.99, rows[s].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= band, (s, q)


def test_top_symbols(spark, folder, ticks):
    counts = Counter(s for s, _, _ in ticks if s is not None)
    total = sum(counts.values())
    ordered = sorted(counts.values(), reverse=True) + [0, 0]
    tenth, eleventh = ordered[9], ordered[10]
    got = {r.symbol: r.ticks_estimate for r in jobs.approx_top_symbols(spark, folder).collect()}
    assert len(got) == 10
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * total
    for s, n in counts.items():
        if n > eleventh + 0.002 * total:
            assert s in got
        if tenth > n + 0.002 * total:
            assert s not in got
