"""Flag bad quotes by what people decided about earlier ones.

A quote is compared with what its symbol usually costs in the same week, by the curated
ticks, or over all weeks where that week has none.  How far a quote may lie from it is
learned from reviewed quotes; the flags are then graded on later reviews.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import canonical_symbol
from quotelake.operators.marts import is_finite

SECONDS_PER_WEEK = 7 * 86_400
# Score of a price that is missing, not finite or not above zero: no distance between
# the logarithms of two numbers is as large.
UNUSABLE = 10_000.0


def _week() -> Column:
    return F.floor(F.unix_seconds("timestamp") / SECONDS_PER_WEEK)


def _named(quotes: DataFrame) -> DataFrame:
    """Quotes with the canonical spelling of their symbols as `name`."""
    names = quotes.select("symbol").distinct().select("symbol", canonical_symbol("symbol").alias("name"))
    return quotes.join(names, "symbol", "left")


def usual_prices(ticks: DataFrame) -> DataFrame:
    """Median log price for each symbol `name` and `week`, and for all weeks (null)."""
    usable = _named(ticks).where(is_finite() & (F.col("price") > 0) & F.col("name").isNotNull())
    logs = usable.select("name", _week().alias("week"), F.ln("price").alias("log"))
    median = F.percentile_approx("log", 0.5).alias("usual")
    weekly = logs.where("week is not null").groupBy("name", "week").agg(median)
    return weekly.unionByName(logs.groupBy("name").agg(median).withColumn("week", F.lit(None).cast("long")))


def anomaly_scores(quotes: DataFrame, ticks: DataFrame, trusted: DataFrame | None = None) -> DataFrame:
    """`quotes` with a `score`: the distance between the logarithms of its price and the
    usual one, which comes from `trusted` quotes for symbols without ticks.  A symbol in
    neither scores 0, an unusable price `UNUSABLE`."""
    usual = usual_prices(ticks)
    weekly = usual.where("week is not null").withColumnRenamed("usual", "weekly")
    overall = usual.where("week is null").select("name", F.col("usual").alias("overall"))
    other = usual_prices(ticks.limit(0) if trusted is None else trusted).where("week is null")
    usable = F.coalesce(is_finite() & (F.col("price") > 0), F.lit(False))
    distance = F.abs(F.ln("price") - F.coalesce("weekly", "overall", "trusted"))
    return (
        _named(quotes)
        .withColumn("week", _week())
        .join(weekly, ["name", "week"], "left")
        .join(overall, "name", "left")
        .join(other.select("name", F.col("usual").alias("trusted")), "name", "left")
        .select(*quotes.columns, F.when(usable, F.coalesce(distance, F.lit(0.0))).otherwise(UNUSABLE).alias("score"))
    )


def best_threshold(scored: DataFrame) -> float:
    """The least score to flag, for which flags agree best (F1) with `bad`.

    Scores are counted in hundredths, so the list that comes together stays short."""
    counts = (
        scored.groupBy(F.floor(F.least("score", F.lit(20.0)) * 100).alias("step"))
        .agg(F.count_if("bad").alias("bad"), F.count(F.lit(1)).alias("all"))
        .orderBy(F.desc("step"))
        .collect()
    )
    every, found, flagged, best = sum(row["bad"] for row in counts), 0, 0, (0.0, UNUSABLE)
    for row in counts:
        found, flagged = found + row["bad"], flagged + row["all"]
        # A quote of an unknown symbol has no distance and is never flagged.
        if row["step"] > 0 and every:
            best = max(best, (2 * found / (every + flagged), row["step"] / 100))
    return best[1]


def flag_reviewed(reviews: DataFrame, ticks: DataFrame, since: dt.datetime) -> DataFrame:
    """`review_id`, `bad`, `score` and `flagged` for each decided review from `since` on.

    Only earlier reviews decide what is flagged: they give the threshold, and the usual
    price of symbols that have no ticks."""
    decided = reviews.where(F.col("verdict").isin("good", "bad")).withColumn("bad", F.col("verdict") == "bad")
    later = F.col("reviewed_at") >= F.lit(since)
    # A good quote would lie close to a usual price that it gave itself, so the threshold
    # is learned from ticks alone.
    threshold = best_threshold(anomaly_scores(decided.where(~later), ticks))
    return anomaly_scores(decided.where(later), ticks, decided.where(~later & ~F.col("bad"))).select(
        "review_id", "bad", "score", (F.col("score") >= threshold).alias("flagged")
    )


def flag_grades(flags: DataFrame) -> DataFrame:
    """One row with `precision`, `recall` and the numbers of `reviews`, `flagged` and
    `bad` ones; a share of nothing is null."""
    both, flagged, bad = F.count_if(F.col("bad") & F.col("flagged")), F.count_if("flagged"), F.count_if("bad")
    return flags.agg(
        F.try_divide(both, flagged).alias("precision"),
        F.try_divide(both, bad).alias("recall"),
        F.count(F.lit(1)).alias("reviews"),
        flagged.alias("flagged"),
        bad.alias("bad"),
    )
