"""Tick anomaly scores: how far each quote lies from the price level around it.

The level at a tick is the median of its symbol's hourly median prices over the
nearest hours with ticks, so one bad quote hardly moves it and a good tick after a bad
one is not blamed.  What distance is normal is learned for each symbol, and for all
symbols together; a symbol with few ticks leans on the latter.  Both come from
mergeable quantile summaries, so no task holds all ticks of a busy symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import MICROS_PER_HOUR
from quotelake.operators.marts import is_finite
from quotelake.operators.timeseries import bucket_of

MAD_TO_SIGMA = 1.4826
# Distances below one hundredth of a percent are never unusual.
LEAST_SPREAD = 1e-4


def price_levels(ticks: DataFrame, hours_around: int = 3, accuracy: int = 10_000) -> DataFrame:
    """`symbol`, `_hour` and log price `level` for each hour in which a symbol has ticks."""
    hourly = ticks.groupBy("symbol", "_hour").agg(F.percentile_approx("_log", 0.5, accuracy).alias("median"))
    around = Window.partitionBy("symbol").orderBy("_hour").rowsBetween(-hours_around, hours_around)
    medians = F.sort_array(F.collect_list("median").over(around))
    return hourly.select("symbol", "_hour", medians.alias("medians")).select(
        "symbol", "_hour", F.element_at("medians", F.floor((F.size("medians") + 1) / 2).cast("int")).alias("level")
    )


def usual_distances(distances: DataFrame, pooled_ticks: int = 20, accuracy: int = 10_000) -> DataFrame:
    """Each symbol's usual distance from its level, with the median over all symbols
    counted in as if it came from `pooled_ticks` more ticks."""
    own = distances.groupBy("symbol").agg(
        F.percentile_approx("distance", 0.5, accuracy).alias("own"), F.count(F.lit(1)).alias("n")
    )
    pooled = distances.select(F.percentile_approx("distance", 0.5, accuracy)).scalar()
    usual = (F.col("own") * F.col("n") + pooled * pooled_ticks) / (F.col("n") + pooled_ticks)
    return own.select("symbol", F.greatest(MAD_TO_SIGMA * usual, F.lit(LEAST_SPREAD)).alias("usual"))


def tick_anomaly_scores(ticks: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Score every curated tick.

    Columns: symbol, timestamp, price, level (typical price around the tick), score
    (distance from it in usual distances), anomalous, reason.  The reason is
    'missing_key' without a symbol or timestamp, 'invalid_price' for a price that is
    null, not finite or not above zero (neither has a score), 'price_outlier' for a
    score above `threshold`, else null.
    """
    keyed = F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
    valid = F.coalesce(is_finite() & (F.col("price") > 0), F.lit(False))
    usable = (
        ticks.where(keyed & valid)
        .select("symbol", "timestamp", "price", F.ln("price").alias("_log"))
        .withColumn("_hour", bucket_of("timestamp", MICROS_PER_HOUR))
    )
    distance = F.abs(F.col("_log") - F.col("level"))
    placed = usable.join(price_levels(usable), ["symbol", "_hour"]).withColumn("distance", distance)
    scored = placed.join(usual_distances(placed.select("symbol", "distance")), "symbol").select(
        "symbol", "timestamp", "price", F.exp("level").alias("level"), (F.col("distance") / F.col("usual")).alias("score")
    )
    unusable = ticks.where(~(keyed & valid)).select(
        "symbol",
        "timestamp",
        "price",
        F.lit(None).cast("double").alias("level"),
        F.lit(None).cast("double").alias("score"),
        F.when(keyed, "invalid_price").otherwise("missing_key").alias("reason"),
    )
    outlier = F.when(F.col("score") > threshold, "price_outlier")
    return (
        scored.withColumn("reason", outlier)
        .unionByName(unusable)
        .select("symbol", "timestamp", "price", "level", "score", F.col("reason").isNotNull().alias("anomalous"), "reason")
    )
