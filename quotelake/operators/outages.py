"""Outages of price feeds: unbroken runs of failed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import MICROS_PER_DAY, floor_div
from quotelake.operators import ingest

# Day of responses without a fetch time, which come before all others.
_NO_DAY = -(1 << 40)


def feed_outages(responses: DataFrame) -> DataFrame:
    """One row for each longest run of responses of an endpoint that did not land a quote.

    An outage lies between two landed responses, so these name it.  They are looked up
    within (endpoint, UTC day), and from a summary of one row per day where that day has
    none; a busy endpoint is thereby spread over as many tasks as it has days.
    """
    at = F.struct("fetched_at", "response_id")
    day = F.coalesce(floor_div(F.unix_micros("fetched_at"), MICROS_PER_DAY), F.lit(_NO_DAY))
    rows = ingest.ingest_outcomes(responses, keep=["endpoint_id", "fetched_at"]).select(
        "endpoint_id",
        day.alias("_day"),
        at.alias("at"),
        F.when(F.col("outcome") == ingest.LANDED, at).alias("landed"),
    )
    in_day = Window.partitionBy("endpoint_id", "_day").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        rows.withColumns(
            {
                "before": F.last("landed", ignorenulls=True).over(in_day.orderBy("at")),
                "after": F.last("landed", ignorenulls=True).over(in_day.orderBy(F.desc("at"))),
            }
        )
        .where("landed IS NULL")
        .groupBy("endpoint_id", "_day", "before", "after")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("failures"))
    )
    other_days = Window.partitionBy("endpoint_id").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rows.groupBy("endpoint_id", "_day")
        .agg(F.min("landed").alias("first_landed"), F.max("landed").alias("last_landed"))
        .select(
            F.col("endpoint_id").alias("_endpoint"),
            F.col("_day").alias("_of_day"),
            F.last("last_landed", ignorenulls=True).over(other_days.orderBy("_day")).alias("earlier"),
            F.last("first_landed", ignorenulls=True).over(other_days.orderBy(F.desc("_day"))).alias("later"),
        )
    )
    same = F.col("endpoint_id").eqNullSafe(F.col("_endpoint")) & (F.col("_day") == F.col("_of_day"))
    return (
        runs.join(days, same)
        .groupBy("endpoint_id", F.coalesce("before", "earlier").alias("_from"), F.coalesce("after", "later").alias("_to"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("failures").alias("failures"))
        .select(
            "endpoint_id",
            F.col("first.response_id").alias("first_response_id"),
            F.col("first.fetched_at").alias("started_at"),
            F.col("last.fetched_at").alias("last_failed_at"),
            F.col("_to.fetched_at").alias("recovered_at"),
            "failures",
        )
    )
