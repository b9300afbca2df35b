"""Approximate monitoring aggregates that stay cheap at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import utc_date
from quotelake.operators.marts import is_finite


def approx_distinct_symbols_daily(ticks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per UTC day."""
    return (
        ticks.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("tick_date"))
        .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_estimate"))
    )


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile price per symbol from mergeable quantile
    summaries (relative rank error about 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.95, 0.99], accuracy)
    return (
        ticks.where(F.col("symbol").isNotNull() & is_finite())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("symbol", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def approx_top_symbols(ticks: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The `k` symbols with the most ticks and their estimated counts, from a mergeable
    frequent-items sketch.  Tracking 10,000 items keeps the error well below a
    thousandth of all ticks, however many symbols there are."""
    top = F.expr(f"approx_top_k(symbol, {int(k)}, {int(tracked)})")
    return (
        ticks.where(F.col("symbol").isNotNull())
        .agg(top.alias("top"))
        .select(F.inline("top"))
        .select(F.col("item").alias("symbol"), F.col("count").cast("double").alias("ticks_estimate"))
    )
