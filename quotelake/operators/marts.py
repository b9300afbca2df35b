"""Price marts and monitoring views over curated ticks and the fact table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import (
    MICROS_PER_HOUR,
    floor_div,
    utc_date,
    utc_hour_start,
    utc_slot,
)
from quotelake.operators.timeseries import asof_latest, with_previous

SLOTS_PER_DAY = 288  # five-minute schedule


def is_finite(col: str = "price"):
    c = F.col(col)
    return ~F.isnan(c) & (c != F.lit(math.inf)) & (c != F.lit(-math.inf))


def keyed_finite(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & is_finite())


def ohlc(ticks: DataFrame, bucket_col: str, bucket) -> DataFrame:
    """Open/high/low/close per (symbol, bucket) over finite prices.

    Open is the price at the earliest timestamp, close at the latest, the highest
    price where several rows share that instant; `ticks` counts distinct instants.
    Two hash aggregations with fixed-width buffers: first per instant (which also
    makes instants distinct), then per bucket with `min_by` / `max_by`.  Both
    combine partially before their shuffle, so a hot symbol is pre-reduced in
    every task.
    """
    per_instant = (
        keyed_finite(ticks)
        .withColumn(bucket_col, bucket)
        .groupBy("symbol", bucket_col, "timestamp")
        .agg(F.max("price").alias("top"), F.min("price").alias("bottom"))
    )
    return bars_of_instants(per_instant, "symbol", bucket_col)


def bars_of_instants(per_instant: DataFrame, *keys: str) -> DataFrame:
    """Bars from one row per symbol and instant with its highest and lowest price."""
    return per_instant.groupBy(*keys).agg(
        F.min_by("top", "timestamp").alias("open"),
        F.max("top").alias("high"),
        F.min("bottom").alias("low"),
        F.max_by("top", "timestamp").alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )


def daily_ohlc(ticks: DataFrame) -> DataFrame:
    return ohlc(ticks, "tick_date", utc_date("timestamp"))


def hourly_bars(ticks: DataFrame) -> DataFrame:
    return ohlc(ticks, "hour_start", utc_hour_start("timestamp"))


def daily_close_returns(ticks: DataFrame) -> DataFrame:
    """Close-to-close log return per symbol between consecutive trading days.

    Built on the daily bars, so the window over a symbol holds one row per day
    (bounded by the calendar, not by tick volume); the first day gives no row.
    Closes that are not above zero give a null return.
    """
    bars = daily_ohlc(ticks).select("symbol", "tick_date", "close")
    w = Window.partitionBy("symbol").orderBy("tick_date")
    prev = bars.withColumns({"prev_date": F.lag("tick_date").over(w), "prev_close": F.lag("close").over(w)})
    positive = (F.col("close") > 0) & (F.col("prev_close") > 0)
    return prev.where(F.col("prev_date").isNotNull()).select(
        "symbol",
        "tick_date",
        "close",
        "prev_date",
        "prev_close",
        F.when(positive, F.ln(F.col("close") / F.col("prev_close"))).alias("log_return"),
    )


def latest_per_symbol(ticks: DataFrame) -> DataFrame:
    """Most recent tick per symbol; the highest price at that instant (NaN highest)."""
    return (
        ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("symbol")
        .agg(F.max(F.struct("timestamp", "price")).alias("last"))
        .select("symbol", "last.timestamp", "last.price")
    )


def tick_returns(ticks: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Log return between each tick and the previous one of its symbol.

    Finite prices above zero only, one row per (symbol, timestamp) with the
    highest price; a symbol's first tick gives no row.
    """
    positive = keyed_finite(ticks).where(F.col("price") > 0)
    one_per_key = positive.groupBy("symbol", "timestamp").agg(F.max("price").alias("price"))
    return (
        with_previous(one_per_key, bucket_micros=bucket_micros)
        .where(F.col("prev_timestamp").isNotNull())
        .select(
            "symbol",
            "timestamp",
            "price",
            "prev_timestamp",
            "prev_price",
            F.ln(F.col("price") / F.col("prev_price")).alias("log_return"),
        )
    )


def rolling_volatility(returns: DataFrame, hours: int = 24) -> DataFrame:
    """Sample standard deviation of log returns over the trailing window (t - hours, t].

    `returns` holds one row per (symbol, timestamp).  Time is cut into blocks as long as
    the window, so a window is the start of its own block up to t and the end of the
    block before, after t - hours.  Both are running statistics, and each row is read
    a fixed number of times however many rows a block has.
    """
    span = hours * MICROS_PER_HOUR
    block = Window.partitionBy("symbol", "_block")
    up_to_here = block.orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    from_here = block.orderBy(F.desc("_t")).rowsBetween(Window.unboundedPreceding, 0)
    in_blocks = (
        returns.select("symbol", "timestamp", "log_return", F.unix_micros("timestamp").alias("_t"))
        .withColumn("_block", floor_div(F.col("_t"), span))
        .select("*", _moments(up_to_here).alias("_start"), _moments(from_here).alias("_rest"))
    )
    # Each row also goes to the next block, one window later, to offer the rest of its own.
    own = F.struct(F.col("_block"), F.col("_t"), F.lit(True).alias("own"))
    later = F.struct((F.col("_block") + 1).alias("_block"), (F.col("_t") + span).alias("_t"), F.lit(False).alias("own"))
    placed = in_blocks.withColumn("_at", F.explode(F.array(own, later))).select(
        "symbol", "timestamp", "_start", "_at.*", F.when(~F.col("_at.own"), F.col("_rest")).alias("_rest")
    )
    after = block.orderBy(F.desc("_t"), F.desc("own")).rowsBetween(Window.unboundedPreceding, 0)
    start, end = F.col("_start"), F.col("_end")
    n = start["n"] + F.coalesce(end["n"], F.lit(0))
    apart = F.coalesce(end["mean"] - start["mean"], F.lit(0.0))
    squares = (
        start["n"] * start["variance"]
        + F.coalesce(end["n"] * end["variance"], F.lit(0.0))
        + apart * apart * start["n"] * F.coalesce(end["n"], F.lit(0)) / n
    )
    return (
        placed.withColumn("_end", F.last("_rest", ignorenulls=True).over(after))
        .where("own")
        .select(
            "symbol",
            "timestamp",
            n.cast("long").alias("returns"),
            F.when(n >= 2, F.sqrt(squares / (n - 1))).alias("volatility"),
        )
    )


def _moments(window) -> Column:
    return F.struct(
        F.count("log_return").over(window).alias("n"),
        F.avg("log_return").over(window).alias("mean"),
        F.var_pop("log_return").over(window).alias("variance"),
    )


def price_spikes(returns: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Ticks whose price moved by more than `threshold` from the previous tick, either way."""
    ratio = F.col("price") / F.col("prev_price")
    return returns.where((ratio > 1 + threshold) | (ratio < 1 / (1 + threshold))).select(
        "symbol", "timestamp", "prev_price", "price", (ratio - 1).alias("change")
    )


def stale_symbols(endpoints: DataFrame, ticks: DataFrame, max_age_hours: float = 24.0) -> DataFrame:
    """Configured symbols whose last tick is older than the newest tick overall by more
    than `max_age_hours`, or that have none.  The overall newest tick is a scalar
    subquery, evaluated once."""
    now = ticks.select(F.max("timestamp")).scalar()
    symbols = endpoints.where(F.col("enabled") & F.col("symbol").isNotNull()).select("symbol").distinct()
    last = ticks.where(F.col("timestamp").isNotNull()).groupBy("symbol").agg(F.max("timestamp").alias("last_tick"))
    behind = (F.unix_micros(now) - F.unix_micros("last_tick")) / F.lit(MICROS_PER_HOUR)
    return (
        symbols.join(last, "symbol", "left")
        .withColumn("hours_behind", behind.cast("double"))
        .where(F.col("last_tick").isNull() | (F.col("hours_behind") > max_age_hours))
        .select("symbol", "last_tick", "hours_behind")
    )


def asof_response_prices(responses: DataFrame, endpoints: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each fetch of a single-symbol endpoint, that symbol's latest curated
    price at or before the fetch time."""
    single = endpoints.where(F.col("symbol").isNotNull()).select("endpoint_id", "symbol")
    fetches = responses.select("response_id", "endpoint_id", "fetched_at").join(single, "endpoint_id")
    one_per_key = (
        ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("symbol", "timestamp")
        .agg(F.max("price").alias("price"))
    )
    return asof_latest(fetches.select("response_id", "symbol", "fetched_at"), one_per_key).select(
        "response_id", "symbol", "tick_timestamp", "tick_price"
    )


def symbol_coverage_by_day(ticks: DataFrame) -> DataFrame:
    """Per UTC day: exact distinct symbols and ticks."""
    return (
        ticks.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("tick_date"))
        .agg(F.count_distinct("symbol").alias("symbols"), F.count(F.lit(1)).alias("ticks"))
    )


def tick_counts_by_symbol_day(ticks: DataFrame) -> DataFrame:
    """Ticks and distinct instants per (symbol, UTC day); nulls form their own groups."""
    return ticks.groupBy("symbol", utc_date("timestamp").alias("tick_date")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count_distinct("timestamp").alias("distinct_ticks")
    )


def schedule_gaps(ticks: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Filled and empty five-minute slots per (symbol, UTC day)."""
    slots = (24 * 60) // slot_minutes
    return (
        ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("symbol", utc_date("timestamp").alias("tick_date"))
        .agg(F.count_distinct(utc_slot("timestamp", slot_minutes)).cast("int").alias("filled_slots"))
        .withColumn("missing_slots", (F.lit(slots) - F.col("filled_slots")).cast("int"))
    )


# Reference SQL (DuckDB, tables as views under their names) stating the results.
_UTC = "timezone('UTC', \"timestamp\")"
_UTC_DATE = f"CAST({_UTC} AS DATE)"
_FINITE_KEYED = 'symbol IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(price)'


def ohlc_sql(table: str, bucket_expr: str, bucket_name: str) -> str:
    return f"""
SELECT symbol, {bucket_expr} AS {bucket_name},
       first(price ORDER BY "timestamp" ASC, price DESC) AS open,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY "timestamp" DESC, price DESC) AS close,
       count(DISTINCT "timestamp") AS ticks
FROM {table} WHERE {_FINITE_KEYED}
GROUP BY ALL
"""


DAILY_OHLC_SQL = ohlc_sql("curated_ticks", _UTC_DATE, "tick_date")
_HOUR = f"timezone('UTC', date_trunc('hour', {_UTC}))"
HOURLY_PRICE_BARS_SQL = ohlc_sql("fact_prices", _HOUR, "hour_start")


def latest_sql(table: str) -> str:
    return f"""
SELECT symbol, "timestamp", price FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, price DESC) AS rn
  FROM {table} WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rn = 1
"""


LATEST_PRICE_PER_SYMBOL_SQL = latest_sql("fact_prices")

TICK_RETURNS_SQL = f"""
WITH t AS (SELECT symbol, "timestamp", max(price) AS price FROM curated_ticks
           WHERE {_FINITE_KEYED} AND price > 0 GROUP BY ALL),
w AS (SELECT *, lag("timestamp") OVER (PARTITION BY symbol ORDER BY "timestamp") AS prev_timestamp,
                lag(price) OVER (PARTITION BY symbol ORDER BY "timestamp") AS prev_price FROM t)
SELECT symbol, "timestamp", price, prev_timestamp, prev_price, ln(price / prev_price) AS log_return
FROM w WHERE prev_timestamp IS NOT NULL
"""

ROLLING_VOLATILITY_24H_SQL = f"""
WITH r AS ({TICK_RETURNS_SQL}),
w AS (SELECT symbol, "timestamp",
             count(log_return) OVER win AS returns,
             stddev_samp(log_return) OVER win AS sd
      FROM r
      WINDOW win AS (PARTITION BY symbol ORDER BY epoch_us("timestamp")
                     RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW))
SELECT symbol, "timestamp", returns::BIGINT AS returns, CASE WHEN returns >= 2 THEN sd END AS volatility FROM w
"""

PRICE_SPIKES_SQL = f"""
SELECT symbol, "timestamp", prev_price, price, price / prev_price - 1 AS change
FROM ({TICK_RETURNS_SQL}) r
WHERE price / prev_price > 1.2 OR price / prev_price < 1 / 1.2
"""

STALE_SYMBOLS_SQL = """
WITH s AS (SELECT DISTINCT symbol FROM feed_endpoints WHERE enabled AND symbol IS NOT NULL),
now AS (SELECT max("timestamp") AS now FROM curated_ticks),
last AS (SELECT symbol, max("timestamp") AS last_tick FROM curated_ticks GROUP BY symbol)
SELECT s.symbol, l.last_tick, (epoch_us(now.now) - epoch_us(l.last_tick)) / 3600000000.0 AS hours_behind
FROM s CROSS JOIN now LEFT JOIN last l USING (symbol)
WHERE l.last_tick IS NULL OR epoch_us(now.now) - epoch_us(l.last_tick) > 24 * 3600000000
"""

ASOF_RESPONSE_PRICES_SQL = """
WITH t AS (SELECT symbol, "timestamp", max(price) AS price FROM curated_ticks
           WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
r AS (SELECT q.response_id, e.symbol, q.fetched_at FROM quote_responses q
      JOIN feed_endpoints e USING (endpoint_id) WHERE e.symbol IS NOT NULL)
SELECT r.response_id, r.symbol, t."timestamp" AS tick_timestamp, t.price AS tick_price
FROM r ASOF LEFT JOIN t ON r.symbol = t.symbol AND r.fetched_at >= t."timestamp"
"""

SYMBOL_COVERAGE_BY_DAY_SQL = f"""
SELECT {_UTC_DATE} AS tick_date, count(DISTINCT symbol) AS symbols, count(*) AS ticks
FROM curated_ticks WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

TICK_COUNTS_BY_SYMBOL_DAY_SQL = f"""
SELECT symbol, {_UTC_DATE} AS tick_date, count(*) AS ticks, count(DISTINCT "timestamp") AS distinct_ticks
FROM curated_ticks GROUP BY ALL
"""

SCHEDULE_GAPS_SQL = f"""
SELECT symbol, {_UTC_DATE} AS tick_date,
       count(DISTINCT epoch_us("timestamp") // 300000000)::INTEGER AS filled_slots,
       (288 - count(DISTINCT epoch_us("timestamp") // 300000000))::INTEGER AS missing_slots
FROM curated_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

DAILY_CLOSE_RETURNS_SQL = f"""
WITH bars AS ({DAILY_OHLC_SQL}),
w AS (SELECT symbol, tick_date, close,
             lag(tick_date) OVER (PARTITION BY symbol ORDER BY tick_date) AS prev_date,
             lag(close) OVER (PARTITION BY symbol ORDER BY tick_date) AS prev_close FROM bars)
SELECT symbol, tick_date, close, prev_date, prev_close,
       CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return
FROM w WHERE prev_date IS NOT NULL
"""

# The live views of the streaming jobs converge to these batch results.
STREAM_HOURLY_BARS_SQL = ohlc_sql("curated_ticks", _HOUR, "hour_start")
STREAM_LATEST_PRICES_SQL = latest_sql("curated_ticks")
