"""Take up quarantined responses that hold their quotes deeper down or in a list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import json_values as J
from quotelake.functions.time import iso_utc_text, utc_date_parts, utc_day_path
from quotelake.operators.ingest import BAD_PRICE
from quotelake.schemas import PARTITION_COLUMNS
from quotelake.session import PARQUET_WRITE_CONF, new_work_dir, session_conf
from quotelake.sources.changes import apply_change, finish_pending
from quotelake.sources.raw_zone import land_raw_records

QUOTE_COLUMNS = ["response_id", "position", "symbol", "price", "timestamp", "raw_partition"]


@dataclass(frozen=True)
class ReplayReport:
    quotes_path: str
    recovered: int
    remaining: int


def nested_quotes(rejected: DataFrame) -> DataFrame:
    """Quotes in a body that is an array, or in its top-level member `data`.

    `position` counts every element of an array from 1.  An element is a quote if it is an
    object whose own price ingestion would take; nothing deeper is searched.  A repeated
    member takes its last value, which needs `spark.sql.variant.allowDuplicateKeys`."""
    body = J.json_variant("body")
    holder = F.when(F.col("body").rlike(r"^\s*\["), body).otherwise(F.try_variant_get(body, "$.data", "variant"))
    elements = F.coalesce(F.try_variant_get("holder", "$", "array<variant>"), F.array("holder"))
    price = J.price_from_text(F.try_variant_get("quote", "$.price", "string"))
    year, month, day = utc_date_parts("fetched_at")
    return (
        rejected.where(F.col("outcome").isin(J.NOT_OBJECT, BAD_PRICE) & J.is_json("body"))
        .select("response_id", "fetched_at", holder.alias("holder"))
        .select("response_id", "fetched_at", F.posexplode(elements).alias("place", "quote"))
        .select(
            "response_id",
            (F.col("place") + 1).alias("position"),
            F.try_variant_get("quote", "$.symbol", "string").alias("symbol"),
            price.alias("price"),
            iso_utc_text("fetched_at").alias("timestamp"),
            utc_day_path("fetched_at").alias("raw_partition"),
            year.alias("year"),
            month.alias("month"),
            day.alias("day"),
        )
        .where("price is not null")
    )


def replay_rejected(spark: SparkSession, quarantine_root: str, raw_root: str) -> ReplayReport:
    """Land the quotes found in quarantined responses and take these out of the quarantine.

    Responses without such a quote stay with their outcome, so a second replay adds
    nothing.  A run stopped between the two steps lands its quotes again when it is
    repeated; the warehouse load keeps one of such copies."""
    finish_pending(spark, quarantine_root)
    rejected, path = spark.read.parquet(quarantine_root), new_work_dir(spark, "replayed-quotes")
    with session_conf(spark, PARQUET_WRITE_CONF | {"spark.sql.variant.allowDuplicateKeys": "true"}):
        nested_quotes(rejected).write.parquet(path)
    quotes = spark.read.parquet(path)
    recovered = quotes.select("response_id").distinct()
    count = recovered.count()
    if count:
        land_raw_records(quotes.select("symbol", "price", "timestamp", *PARTITION_COLUMNS), raw_root)
        apply_change(spark, quarantine_root, rejected.join(recovered, "response_id", "left_anti").select(*rejected.columns))
    return ReplayReport(path, count, spark.read.parquet(quarantine_root).count())
