"""The fetch data source runs requests on executors and keeps failures as rows."""

import json

from quotelake.sources.http import fetch_quotes


def test_fetch_reads_bodies_and_reports_failures(spark, scratch):
    # Made-up API payload served from a local file.
    body = json.dumps({"symbol": "BTC-USD", "price": "61234.5"})
    path = f"{scratch}/quote.json"
    with open(path, "w") as f:
        f.write(body)
    endpoints = spark.createDataFrame(
        [
            (1, f"file://{path}", "BTC-USD", True, 30),
            (2, "http://unresolvable.invalid/price", "ETH-USD", True, 2),
            (3, f"file://{path}", None, False, 30),
        ],
        "endpoint_id bigint, url string, symbol string, enabled boolean, timeout_s int",
    )
    rows = {r.endpoint_id: r for r in fetch_quotes(spark, endpoints, slices=2).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].body == body and rows[1].error is None and rows[1].status == 200
    assert rows[2].status is None and rows[2].body is None and rows[2].error
    assert rows[1].fetched_at is not None
