"""Flags for bad quotes, learned from earlier reviews."""

import datetime as dt
import random

from quotelake.operators import reviews

SINCE = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
SCHEMA = "review_id long, symbol string, price double, timestamp timestamp, verdict string, reviewed_at timestamp"


def test_flags_follow_earlier_reviews_only(spark):
    """Quotes and verdicts are made up for the test."""
    pick, ticks, reviewed = random.Random(6), [], []
    for k in range(1200):
        symbol, time = f"S{k % 6}", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=7 * k)
        price = 10.0 ** (k % 6) * pick.uniform(0.9, 1.1)
        ticks.append((symbol, price, time))
        bad = k % 10 == 0
        quoted = pick.choice([price * 10, price / 10, float("nan"), -1.0]) if bad else price
        reviewed.append((k, f" {symbol.lower()}", quoted, time, "bad" if bad else "good", time))
    reviewed += [(2000, "NEW", 5.0, SINCE, "good", SINCE), (2001, "S1", 10.0, SINCE, None, SINCE)]
    frame = spark.createDataFrame(ticks, "symbol string, price double, timestamp timestamp")
    flags = reviews.flag_reviewed(spark.createDataFrame(reviewed, SCHEMA), frame, SINCE).toPandas().sort_values("review_id")
    assert len(flags) == sum(r[5] >= SINCE and r[4] is not None for r in reviewed)
    assert (flags["flagged"] == flags["bad"]).all() and flags["score"].notna().all()
    turned = [(*r[:4], "bad" if r[5] >= SINCE else r[4], r[5]) for r in reviewed if r[4]]
    again = reviews.flag_reviewed(spark.createDataFrame(turned, SCHEMA), frame, SINCE).toPandas().sort_values("review_id")
    assert again[["score", "flagged"]].values.tolist() == flags[["score", "flagged"]].values.tolist()
    grades = reviews.flag_grades(spark.createDataFrame([(True, True), (True, False), (False, True)], "bad boolean, flagged boolean"))
    assert tuple(grades.first()) == (0.5, 0.5, 3, 2, 2)
