"""Runnable jobs over a folder of source tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(`quote_responses`, `feed_endpoints`, `raw_quote_lines`, `curated_ticks`,
`fact_prices`, `staged_prices`, `load_ledger`) and returns a DataFrame.  Jobs
that need zones or warehouse tables build them from those tables in a fresh
folder under the session's work root, run the pipeline step, and return what the
step produced, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import (
    anomaly, cleaning, ingest, ledger, marts, outages, quality, returns, reviews, sketches, upsert,
)
from quotelake.plans import curate as curate_plan
from quotelake.plans import ingest as ingest_plan
from quotelake.plans import load as load_plan
from quotelake.plans import publish as publish_plan
from quotelake.plans import replay as replay_plan
from quotelake.plans import reprocess as reprocess_plan
from quotelake.functions.time import utc_date
from quotelake.schemas import TICK_COLUMNS
from quotelake.session import PARQUET_WRITE_CONF, new_work_dir, read_table, session_conf
from quotelake.sources import catalog, curated_zone, http, raw_zone
from quotelake.sources.warehouse import Warehouse, read_ticks_table, write_table
from quotelake.streaming import curate as curate_stream
from quotelake.streaming import ingest as ingest_stream
from quotelake.streaming import upserts as stream_upserts

# Date rebuilt by `rebuild_fact_partition` and prefix staged by `stage_curated_partition`.
REBUILD_DATE = dt.date(2024, 3, 5)
STAGE_PREFIX = "year=2024/month=3/"
# Reviews given since then grade what was learned from earlier ones.
REVIEWS_HELD_OUT_SINCE = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
# Period that `reprocess_period` curates again.
REPROCESSED = (dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
# Folder date splitting the two arrival waves of `curate_stream_restart`.
FIRST_WAVE_LAST_DATE = dt.date(2024, 6, 30)


# -- table access -------------------------------------------------------------------
def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _ticks(spark, folder, name):
    return _t(spark, folder, name).select(*TICK_COLUMNS)


def _raw_root(spark, folder) -> str:
    return raw_zone.raw_zone_from_lines(spark, _t(spark, folder, "raw_quote_lines"))


def _curated_root(spark, folder) -> str:
    return curated_zone.curated_zone_from_table(spark, _ticks(spark, folder, "curated_ticks"))


def _warehouse(spark, folder, fact=True, staging=False, ledger_rows=True) -> Warehouse:
    wh = Warehouse(new_work_dir(spark, "warehouse"))
    return wh.create(
        spark,
        fact=_ticks(spark, folder, "fact_prices") if fact else None,
        staging=_ticks(spark, folder, "staged_prices") if staging else None,
        ledger=_t(spark, folder, "load_ledger") if ledger_rows else None,
    )


# -- ingest -------------------------------------------------------------------------
def ingest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Land accepted responses as raw JSON lines, quarantine the rest; per-response outcomes."""
    base = new_work_dir(spark, "ingest")
    report = ingest_plan.ingest_responses(
        spark, _t(spark, folder, "quote_responses"), f"{base}/raw", f"{base}/quarantine"
    )
    return ingest_plan.read_outcomes(spark, report)


def replay_rejected_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes recovered from responses that ingestion had put into quarantine."""
    base = new_work_dir(spark, "replay")
    ingest_plan.ingest_responses(spark, _t(spark, folder, "quote_responses"), f"{base}/raw", f"{base}/quarantine")
    report = replay_plan.replay_rejected(spark, f"{base}/quarantine", f"{base}/raw")
    logging.getLogger(__name__).info("Responses recovered: %d, still rejected: %d", report.recovered, report.remaining)
    return spark.read.parquet(report.quotes_path).select(*replay_plan.QUOTE_COLUMNS)


def ingest_quotes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest responses as a stream arriving in six batches, restarted for each."""
    base = new_work_dir(spark, "ingest-stream")
    responses = _t(spark, folder, "quote_responses").select(*ingest_stream.RESPONSE_COLUMNS)
    batch = F.pmod(F.xxhash64("response_id"), F.lit(6))
    source = f"{base}/source"
    for arrival in range(6):
        with session_conf(spark, PARQUET_WRITE_CONF):
            responses.where(batch == arrival).write.mode("append").parquet(source)
        ingest_stream.run_ingest(
            spark,
            ingest_stream.response_stream(spark, source),
            f"{base}/raw",
            f"{base}/quarantine",
            f"{base}/outcomes",
            f"{base}/checkpoints",
        )
    return spark.read.parquet(f"{base}/outcomes").select(*ingest.OUTCOME_COLUMNS)


def fetch_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every enabled endpoint in parallel; one row per response (materialised once)."""
    fetched = http.fetch_quotes(spark, _t(spark, folder, "feed_endpoints"))
    path = new_work_dir(spark, "fetch")
    with session_conf(spark, PARQUET_WRITE_CONF):
        fetched.write.parquet(path)
    return spark.read.parquet(path)


def extract_quote(spark, folder):
    return ingest.extract_quote(_t(spark, folder, "quote_responses"))


def validate_payloads(spark, folder):
    return ingest.validate_payloads(_t(spark, folder, "quote_responses"))


def stamp_ingest_time(spark, folder):
    return ingest.stamp_ingest_time(_t(spark, folder, "quote_responses"))


def raw_partition_path(spark, folder):
    return ingest.raw_partition_path(_t(spark, folder, "quote_responses"))


def land_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records of the responses written as raw JSON lines and read back."""
    landed = ingest.ingest_outcomes(_t(spark, folder, "quote_responses")).where(
        F.col("outcome") == ingest.LANDED
    )
    root = raw_zone.land_raw_records(landed, new_work_dir(spark, "landed"))
    return raw_zone.read_raw_zone(spark, root)


# -- raw zone and curation ----------------------------------------------------------
def scan_raw_json(spark, folder):
    return raw_zone.read_raw_zone(spark, _raw_root(spark, folder))


def count_raw_records(spark, folder):
    return cleaning.record_counts(raw_zone.read_raw_zone(spark, _raw_root(spark, folder)))


def drop_null_prices(spark, folder):
    return cleaning.drop_null_prices(raw_zone.read_raw_zone(spark, _raw_root(spark, folder)))


def normalize_ticks(spark, folder):
    return cleaning.normalize_ticks(
        cleaning.drop_null_prices(raw_zone.read_raw_zone(spark, _raw_root(spark, folder)))
    )


def require_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw records with a price; fails with 'DataFrame is empty' when none."""
    kept = cleaning.drop_null_prices(raw_zone.read_raw_zone(spark, _raw_root(spark, folder)))
    cleaning.require_non_empty(kept)
    return kept.agg(F.count(F.lit(1)).alias("cleaned_rows"))


def curate_raw_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Batch curation of the whole raw zone; the curated zone read back."""
    out = new_work_dir(spark, "curated")
    curate_plan.curate_raw_zone(spark, _raw_root(spark, folder), out)
    return curated_zone.read_curated(spark, out)


def curate_raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream curation over the raw zone, run twice: the second run adds nothing."""
    base = new_work_dir(spark, "curate-stream")
    raw = _raw_root(spark, folder)
    for _ in range(2):
        curate_stream.run_curation(spark, raw, f"{base}/curated", f"{base}/checkpoint")
    return curated_zone.read_curated(spark, f"{base}/curated")


def curate_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stream curation stopped after a first wave of raw files and restarted from its
    checkpoint after the remaining files land."""
    base = new_work_dir(spark, "curate-restart")
    lines = _t(spark, folder, "raw_quote_lines")
    folder_date = F.make_date(*raw_zone.folder_date_parts())
    first = folder_date <= F.lit(FIRST_WAVE_LAST_DATE)
    raw = f"{base}/raw"
    raw_zone.land_raw_lines(lines.where(first), raw)
    curate_stream.run_curation(spark, raw, f"{base}/curated", f"{base}/checkpoint")
    raw_zone.land_raw_lines(lines.where(~first | folder_date.isNull()), raw)
    curate_stream.run_curation(spark, raw, f"{base}/curated", f"{base}/checkpoint")
    return curated_zone.read_curated(spark, f"{base}/curated")


def compact_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    target = raw_zone.compact_raw_zone(spark, _raw_root(spark, folder), new_work_dir(spark, "raw-compact"))
    return raw_zone.read_raw_zone(spark, target)


def raw_quality_report(spark, folder):
    return quality.raw_quality_report(_t(spark, folder, "raw_quote_lines"))


def raw_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed raw lines, written to a quarantine folder and read back."""
    path = new_work_dir(spark, "raw-quarantine")
    quality.raw_malformed_lines(_t(spark, folder, "raw_quote_lines")).write.parquet(path)
    return spark.read.parquet(path)


def late_raw_records(spark, folder):
    return quality.late_raw_records(_t(spark, folder, "raw_quote_lines"))


def parse_tick_timestamps(spark, folder):
    return quality.parse_tick_timestamps(_t(spark, folder, "raw_quote_lines"))


def duplicate_raw_files(spark, folder):
    return quality.duplicate_raw_files(_t(spark, folder, "raw_quote_lines"))


# -- curated zone -------------------------------------------------------------------
def write_curated_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Append the curated ticks twice to an empty zone; read it back."""
    root = new_work_dir(spark, "curated-append")
    ticks = _ticks(spark, folder, "curated_ticks")
    curated_zone.append_curated(ticks, root)
    curated_zone.append_curated(ticks, root)
    return curated_zone.read_curated(spark, root)


def register_curated_table(spark: SparkSession, folder: str) -> DataFrame:
    root = _curated_root(spark, folder)
    name = "curated_ticks_" + root.rsplit("-", 1)[-1]
    return curated_zone.register_table(spark, name, root).select(*TICK_COLUMNS)


def list_curated_files(spark, folder):
    return curated_zone.curated_files(spark, _curated_root(spark, folder))


def list_curated_partitions(spark, folder):
    return curated_zone.partition_folders(spark, _curated_root(spark, folder), "month").select("partition_path")


def latest_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest first-level folder in plain text order (the legacy load rules' pick)."""
    years = curated_zone.partition_folders(spark, _curated_root(spark, folder), "year")
    return years.agg(F.max("partition_path").alias("partition_path"))


def latest_partition_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Latest month folder by numeric (year, month), ignoring the null partition."""
    months = curated_zone.partition_folders(spark, _curated_root(spark, folder), "month").where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    if months.isEmpty():
        raise ValueError("No partitions found")
    best = months.agg(F.max(F.struct("year", "month", "partition_path")).alias("m"))
    return best.select(F.col("m.partition_path").alias("partition_path"))


def compact_curated_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Curated zone appended in three batches, compacted to one file per partition."""
    source = new_work_dir(spark, "curated-batches")
    ticks = _ticks(spark, folder, "curated_ticks")
    batch = F.pmod(F.xxhash64(*TICK_COLUMNS), F.lit(3))
    for b in range(3):
        curated_zone.append_curated(ticks.where(batch == b), source)
    target = curated_zone.compact_curated(spark, source, new_work_dir(spark, "curated-compact"))
    return curated_zone.read_curated(spark, target)


def add_date_parts(spark, folder):
    return cleaning.add_date_parts(_ticks(spark, folder, "curated_ticks"))


def publish_clean_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted ticks, one per canonical symbol and instant."""
    published = new_work_dir(spark, "clean-ticks")
    publish_plan.publish_clean_ticks(
        spark, _ticks(spark, folder, "curated_ticks"), published, new_work_dir(spark, "unusable-ticks")
    )
    return spark.read.parquet(published).select("symbol", "timestamp", "price", "rows")


def daily_return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the daily returns of each pair of symbols move together."""
    closes = returns.daily_closes(publish_clean_ticks(spark, folder))
    return returns.return_correlations(returns.next_day_returns(closes))


def symbol_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of daily returns and deepest fall of each symbol."""
    return returns.symbol_risk(returns.daily_closes(publish_clean_ticks(spark, folder)))


def even_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """A price every five minutes for each symbol, gaps of up to an hour filled."""
    return returns.even_series(publish_clean_ticks(spark, folder))


def tick_anomaly_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Flags for quotes reviewed since October 2024, learned from earlier reviews; their
    precision and recall are logged."""
    path = new_work_dir(spark, "review-flags")
    flags = reviews.flag_reviewed(
        _t(spark, folder, "reviewed_ticks"), _ticks(spark, folder, "curated_ticks"), REVIEWS_HELD_OUT_SINCE
    )
    flags.write.parquet(path)
    written = spark.read.parquet(path)
    logging.getLogger(__name__).info("Flags of reviewed quotes: %s", reviews.flag_grades(written).first().asDict())
    return written


# -- warehouse ----------------------------------------------------------------------
def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create catalog tables that enforce their own limits, and move the rows in."""
    location = new_work_dir(spark, "catalog")
    database = "warehouse_" + location.rsplit("-", 1)[-1]
    catalog.create_tables(spark, database, location)
    moved = [
        (name, *catalog.move_in(spark, database, name, _t(spark, folder, source), f"{location}/refused/{name}"))
        for name, source in (("staging", "staged_prices"), ("fact", "fact_prices"), ("ledger", "load_ledger"))
    ]
    return spark.createDataFrame(moved, "table_name string, offered long, stored long, refused long")


def load_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, staging=True)
    load_plan.load_incremental(spark, _curated_root(spark, folder), wh)
    return wh.read_fact(spark)


def load_fact_rerun(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, staging=True)
    root = _curated_root(spark, folder)
    load_plan.load_incremental(spark, root, wh)
    load_plan.load_incremental(spark, root, wh)
    return wh.read_fact(spark)


def load_fact_compat(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder)
    load_plan.load_compat(spark, _curated_root(spark, folder), wh)
    return wh.read_fact(spark)


def backfill_fact_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day catch-up, a month of day folders per run."""
    wh = _warehouse(spark, folder)
    load_plan.backfill(spark, _curated_root(spark, folder), wh, units_per_run=31)
    return wh.read_fact(spark)


def rebuild_fact_partition(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, ledger_rows=False)
    load_plan.rebuild_fact_partition(spark, _curated_root(spark, folder), wh, REBUILD_DATE)
    return wh.read_fact(spark)


def reprocess_period(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after half a year was curated again from the raw zone."""
    wh = _warehouse(spark, folder)
    reprocess_plan.reprocess_period(spark, _raw_root(spark, folder), _curated_root(spark, folder), wh, *REPROCESSED)
    return wh.read_fact(spark)


def repair_fact_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, ledger_rows=False)
    load_plan.repair_date_parts(spark, wh)
    return wh.read_fact(spark)


def write_fact_sorted(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "fact-sorted")
    write_table(_ticks(spark, folder, "fact_prices"), path, mode="errorifexists")
    return read_ticks_table(spark, path)


def upsert_dedupe_facts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, ledger_rows=False)
    load_plan.keyed_replace(spark, wh, _ticks(spark, folder, "staged_prices"), set_aside_long=False)
    return wh.read_fact(spark)


def upsert_replace_facts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, ledger_rows=False)
    load_plan.keyed_replace(
        spark, wh, _ticks(spark, folder, "staged_prices"), dedupe=False, columns=3, set_aside_long=False
    )
    return wh.read_fact(spark)


def stage_curated_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-append every curated row under one folder prefix to staging."""
    wh = _warehouse(spark, folder, fact=False, staging=True, ledger_rows=False)
    root = _curated_root(spark, folder)
    rows = curated_zone.read_curated(spark, root).where(
        F.concat(F.lit("year="), F.col("year"), F.lit("/month="), F.col("month"), F.lit("/")) == STAGE_PREFIX
    )
    wh.append_staging(rows)
    return wh.read_staging(spark)


def clear_staging(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, fact=False, staging=True, ledger_rows=False)
    before = wh.read_staging(spark).count()
    wh.truncate_staging(spark)
    after = wh.read_staging(spark).count()
    return spark.createDataFrame([(before, after)], "rows_before bigint, rows_after bigint")


def record_loaded_paths(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, fact=False)
    days = ledger.day_candidates(_ticks(spark, folder, "curated_ticks"), include_null=False)
    wh.record_loads(days)
    return wh.read_ledger(spark).select("partition_path")


def refresh_all_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then stream curation, then incremental load, each after the last."""
    base = new_work_dir(spark, "refresh")
    raw = _raw_root(spark, folder)
    ingest_plan.ingest_responses(spark, _t(spark, folder, "quote_responses"), raw, f"{base}/quarantine")
    curated = f"{base}/curated"
    curate_stream.run_curation(spark, raw, curated, f"{base}/checkpoint")
    wh = _warehouse(spark, folder)
    load_plan.load_incremental(spark, curated, wh)
    return wh.read_fact(spark)


def delete_matched_facts(spark, folder):
    return upsert.delete_matched(_ticks(spark, folder, "fact_prices"), _ticks(spark, folder, "staged_prices"))


def merge_insert_only_facts(spark, folder):
    return upsert.merge_insert_only(_ticks(spark, folder, "fact_prices"), _ticks(spark, folder, "staged_prices"))


def append_staged_facts(spark, folder):
    return upsert.append_staged(_ticks(spark, folder, "fact_prices"), _ticks(spark, folder, "staged_prices"))


def dedupe_staged_ticks(spark, folder):
    return upsert.dedupe_ticks(_ticks(spark, folder, "staged_prices"))


def dedupe_fact_table(spark, folder):
    return upsert.dedupe_ticks(_ticks(spark, folder, "fact_prices"))


def null_key_fact_rows(spark, folder):
    return quality.null_key_rows(_ticks(spark, folder, "fact_prices"))


def unloaded_partitions(spark, folder):
    return ledger.unloaded_partitions(
        ledger.day_candidates(_ticks(spark, folder, "curated_ticks")), _t(spark, folder, "load_ledger")
    )


def ledger_lookup(spark, folder):
    return ledger.ledger_lookup(
        ledger.day_candidates(_ticks(spark, folder, "curated_ticks")), _t(spark, folder, "load_ledger")
    )


def ledger_coverage(spark, folder):
    return ledger.ledger_coverage(_ticks(spark, folder, "curated_ticks"), _t(spark, folder, "load_ledger"))


def ledger_duplicates(spark, folder):
    return ledger.ledger_duplicates(_t(spark, folder, "load_ledger"))


def fact_curated_reconcile(spark, folder):
    return quality.fact_curated_reconcile(_ticks(spark, folder, "curated_ticks"), _ticks(spark, folder, "fact_prices"))


def check_symbol_length(spark, folder):
    return quality.check_symbol_length(_ticks(spark, folder, "curated_ticks"))


# -- marts and monitoring -----------------------------------------------------------
def latest_price_per_symbol(spark, folder):
    return marts.latest_per_symbol(_ticks(spark, folder, "fact_prices"))


def daily_ohlc(spark, folder):
    return marts.daily_ohlc(_ticks(spark, folder, "curated_ticks"))


def daily_close_returns(spark, folder):
    return marts.daily_close_returns(_ticks(spark, folder, "curated_ticks"))


def hourly_price_bars(spark, folder):
    return marts.hourly_bars(_ticks(spark, folder, "fact_prices"))


def tick_returns(spark, folder):
    return marts.tick_returns(_ticks(spark, folder, "curated_ticks"))


def rolling_volatility_24h(spark, folder):
    return marts.rolling_volatility(marts.tick_returns(_ticks(spark, folder, "curated_ticks")))


def price_spikes(spark, folder):
    return marts.price_spikes(marts.tick_returns(_ticks(spark, folder, "curated_ticks")))


def stale_symbols(spark, folder):
    return marts.stale_symbols(_t(spark, folder, "feed_endpoints"), _ticks(spark, folder, "curated_ticks"))


def asof_response_prices(spark, folder):
    return marts.asof_response_prices(
        _t(spark, folder, "quote_responses"), _t(spark, folder, "feed_endpoints"), _ticks(spark, folder, "curated_ticks")
    )


def symbol_coverage_by_day(spark, folder):
    return marts.symbol_coverage_by_day(_ticks(spark, folder, "curated_ticks"))


def tick_counts_by_symbol_day(spark, folder):
    return marts.tick_counts_by_symbol_day(_ticks(spark, folder, "curated_ticks"))


def schedule_gaps(spark, folder):
    return marts.schedule_gaps(_ticks(spark, folder, "curated_ticks"))


def duplicate_tick_keys(spark, folder):
    return quality.duplicate_tick_keys(_ticks(spark, folder, "curated_ticks"))


def symbol_variants(spark, folder):
    return quality.symbol_variants(_ticks(spark, folder, "curated_ticks"))


def price_sanity_counts(spark, folder):
    return quality.price_sanity_counts(_ticks(spark, folder, "curated_ticks"))


def endpoint_health(spark, folder):
    return quality.endpoint_health(_t(spark, folder, "feed_endpoints"), _t(spark, folder, "quote_responses"))


def feed_outages(spark, folder):
    return outages.feed_outages(_t(spark, folder, "quote_responses"))


def approx_distinct_symbols_daily(spark, folder):
    return sketches.approx_distinct_symbols_daily(_ticks(spark, folder, "curated_ticks"))


def approx_price_quantiles(spark, folder):
    return sketches.approx_price_quantiles(_ticks(spark, folder, "curated_ticks"))


def approx_top_symbols(spark, folder):
    return sketches.approx_top_symbols(_ticks(spark, folder, "curated_ticks"))


def tick_anomaly_scores(spark, folder):
    return anomaly.tick_anomaly_scores(_ticks(spark, folder, "curated_ticks"))


# -- streams over curated ticks -----------------------------------------------------
def _tick_arrivals(spark: SparkSession, folder: str, source: str) -> Iterator[DataFrame]:
    """Curated ticks arriving in the folder `source`: those of each quarter of the year,
    then those without a time.  After each arrival comes the stream of `source`, to be run
    until it has caught up; so the number of batches does not grow with that of files."""
    ticks = _ticks(spark, folder, "curated_ticks")
    quarter = F.coalesce(F.quarter(utc_date("timestamp")), F.lit(0))
    for q in (1, 2, 3, 4, 0):
        with session_conf(spark, PARQUET_WRITE_CONF):
            ticks.where(quarter == q).write.mode("append").parquet(source)
        yield stream_upserts.tick_stream(spark, source)


def stream_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    base = new_work_dir(spark, "bars-stream")
    for ticks in _tick_arrivals(spark, folder, f"{base}/source"):
        stream_upserts.run_hourly_bars(spark, ticks, f"{base}/bars", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/bars").drop("tick_date")


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    base = new_work_dir(spark, "latest-stream")
    for ticks in _tick_arrivals(spark, folder, f"{base}/source"):
        stream_upserts.run_latest_prices(spark, ticks, f"{base}/latest", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/latest")


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    base = new_work_dir(spark, "fact-stream")
    wh = _warehouse(spark, folder, ledger_rows=False)
    for ticks in _tick_arrivals(spark, folder, f"{base}/source"):
        stream_upserts.run_fact_upsert(spark, ticks, wh, f"{base}/checkpoint")
    return wh.read_fact(spark)

