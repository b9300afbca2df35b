"""Per-symbol time-ordered lookups that stay parallel when one symbol is hot.

A window partitioned by symbol alone puts every tick of a symbol into one task;
with one symbol holding a large share of all ticks that task becomes the whole
job.  The helpers here partition by ``(symbol, time bucket)`` instead and carry
the last tick of earlier buckets forward through a small per-bucket summary,
whose size is bounded by symbols x buckets, not by the number of ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import MICROS_PER_HOUR, floor_div


def bucket_of(ts: str, bucket_micros: int):
    return floor_div(F.unix_micros(F.col(ts)), bucket_micros)


def with_previous(
    rows: DataFrame,
    key: str = "symbol",
    ts: str = "timestamp",
    value: str = "price",
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add `prev_<ts>` and `prev_<value>`: the row before in time for the same key.

    `rows` must hold one row per (key, ts).  The first row of a key gets nulls.
    """
    bucketed = rows.withColumn("_bucket", bucket_of(ts, bucket_micros))
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    inside = bucketed.withColumns(
        {"_prev_ts": F.lag(ts).over(w), "_prev_value": F.lag(value).over(w)}
    )
    lasts = bucketed.groupBy(key, "_bucket").agg(F.max(F.struct(ts, value)).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    carried = lasts.select(key, "_bucket", F.lag("_last").over(across).alias("_carry"))
    return (
        inside.join(carried, [key, "_bucket"], "left")
        .withColumns(
            {
                f"prev_{ts}": F.coalesce(F.col("_prev_ts"), F.col(f"_carry.{ts}")),
                f"prev_{value}": F.when(F.col("_prev_ts").isNotNull(), F.col("_prev_value")).otherwise(
                    F.col(f"_carry.{value}")
                ),
            }
        )
        .drop("_bucket", "_prev_ts", "_prev_value", "_carry")
    )


def asof_latest(
    events: DataFrame,
    ticks: DataFrame,
    key: str = "symbol",
    event_ts: str = "fetched_at",
    ts: str = "timestamp",
    value: str = "price",
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """As-of join: for each event, the latest tick of its key at or before the event.

    `ticks` holds one row per (key, ts).  Adds `tick_<ts>` and `tick_<value>`,
    null when no tick precedes the event.  Ticks and events are unioned and
    scanned in time order per (key, bucket), ticks sorting before events at the
    same instant; events with no tick earlier in their bucket take the last tick
    of the nearest earlier bucket.
    """
    event_cols = events.columns
    tagged_events = events.select(
        *event_cols,
        F.col(key).alias("_key"),
        F.col(event_ts).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(f"struct<{ts}:timestamp,{value}:double>").alias("_tick"),
    )
    tagged_ticks = ticks.select(
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in event_cols],
        F.col(key).alias("_key"),
        F.col(ts).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(F.col(ts).alias(ts), F.col(value).alias(value)).alias("_tick"),
    )
    both = tagged_events.unionByName(tagged_ticks).withColumn("_bucket", bucket_of("_t", bucket_micros))
    w = (
        Window.partitionBy("_key", "_bucket")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = both.withColumn("_found", F.last("_tick", ignorenulls=True).over(w)).where("_kind = 1")
    lasts = (
        both.groupBy("_key", "_bucket")
        .agg(F.max("_tick").alias("_last"))
    )
    earlier = Window.partitionBy("_key").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_key", "_bucket", F.max("_last").over(earlier).alias("_carry"))
    found = F.coalesce(F.col("_found"), F.col("_carry"))
    return scanned.join(carried, ["_key", "_bucket"], "left").select(
        *event_cols,
        found[ts].alias(f"tick_{ts}"),
        found[value].alias(f"tick_{value}"),
    )
