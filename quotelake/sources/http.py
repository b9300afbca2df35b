"""Fetching price API endpoints as a Spark data source.

Each configured endpoint becomes one row ``(endpoint_id, url, status,
content_type, body, error, fetched_at)``.  Endpoints are split over input
partitions so the fetches run in parallel on executors; a failed fetch gives a
row with a null status and the error text instead of failing the job.  A fetch
cannot be replayed, so callers materialise the result before using it twice.
"""

from __future__ import annotations

import datetime as _dt
import json
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = (
    "endpoint_id bigint, url string, status int, content_type string, body string, "
    "error string, fetched_at timestamp"
)


class _Endpoints(InputPartition):
    def __init__(self, endpoints: list[tuple[int, str, int]]):
        self.endpoints = endpoints


def fetch_one(url: str, timeout_s: float):
    """GET one URL; returns (status, content_type, body, error)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as response:
            payload = response.read().decode("utf-8", errors="replace")
            # Non-HTTP schemes (file:// captures) carry no status; a read counts as OK.
            status = response.status if response.status is not None else 200
            return status, response.headers.get_content_type(), payload, None
    except urllib.error.HTTPError as exc:
        payload = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, exc.headers.get_content_type() if exc.headers else None, payload, None
    except Exception as exc:  # transport failure: no response arrived
        return None, None, None, f"{type(exc).__name__}: {exc}"


class QuoteFetchReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.endpoints = json.loads(options["endpoints"])
        self.slices = max(1, int(options.get("slices", "8")))

    def partitions(self):
        groups = [self.endpoints[i :: self.slices] for i in range(self.slices)]
        return [_Endpoints(g) for g in groups if g]

    def read(self, partition: _Endpoints):
        for endpoint_id, url, timeout_s in partition.endpoints:
            status, content_type, body, error = fetch_one(url, float(timeout_s or 30))
            yield (endpoint_id, url, status, content_type, body, error,
                   _dt.datetime.now(tz=_dt.timezone.utc))


class QuoteFetchSource(DataSource):
    """Data source `quote_fetch`; option `endpoints` is a JSON list of
    ``[endpoint_id, url, timeout_s]`` and `slices` the number of partitions."""

    @classmethod
    def name(cls) -> str:
        return "quote_fetch"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema):
        return QuoteFetchReader(self.options)


def fetch_quotes(spark: SparkSession, endpoints: DataFrame, slices: int = 8) -> DataFrame:
    """Fetch every enabled endpoint in parallel; one row per response.

    The endpoint list is configuration of fixed size (one row per configured
    feed), so it is passed to the reader as an option.
    """
    spark.dataSource.register(QuoteFetchSource)
    rows = (
        endpoints.where("enabled")
        .select("endpoint_id", "url", "timeout_s")
        .orderBy("endpoint_id")
        .collect()
    )
    payload = json.dumps([[r.endpoint_id, r.url, r.timeout_s] for r in rows])
    return (
        spark.read.format("quote_fetch")
        .option("endpoints", payload)
        .option("slices", str(slices))
        .load()
    )
