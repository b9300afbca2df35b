"""Quotes recovered from quarantined responses, held against Python's json module."""

import datetime as dt
import json
import os

import pytest

import brute
from oracle_compare import spark_rows
from quotelake import jobs
from quotelake.plans.replay import QUOTE_COLUMNS, replay_rejected
from quotelake.sources.raw_zone import read_raw_zone


def expected_quotes(status, body):
    """(position, symbol, price) of the quotes that a rejected body holds."""
    if brute.outcome(status, body)[0] not in ("not_object", "bad_price"):
        return []
    try:
        value = json.loads(body, parse_float=brute_number, parse_int=brute_number)
    except (TypeError, ValueError):
        return []
    held = value.get("data") if isinstance(value, dict) else value if isinstance(value, list) else None
    quotes = []
    for position, quote in enumerate(held if isinstance(held, list) else [held], 1):
        verdict, found = brute.outcome(200, json.dumps(quote))
        if verdict == "landed":
            quotes.append((position, *found))
    return quotes


def brute_number(text):
    """Numbers keep their text, as the price rule takes numeric text too."""
    return text


BODIES = [  # made up for the test
    '[{"symbol": "A", "price": 1.50}, 7, null, "{\\"price\\": 3}", {"symbol": 1.50, "price": "2e1"}, {"price": true}, [{"price": 1}]]',
    '{"data": {"symbol": "x, NaN, 7", "price": NaN}}',
    '{"data": {"price": 1}, "data": [{"symbol": null, "price": -Infinity}, {"symbol": "B"}]}',
    '{"data": {"data": {"price": 4}}}',
    '{"price": 2, "data": {"price": 4}}',
    '{"price": "1_000", "data": {"symbol": "C", "price": " 4 ", "price": 5}}',
    '[{"price": 1}',
    "[]",
    "3",
    None,
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_captured_responses(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = [
        (number, *quote)
        for number, status, body in brute.table(folder, "quote_responses", "response_id, status, body")
        for quote in expected_quotes(status, body)
    ]
    found = jobs.replay_rejected_quotes(spark, folder).select(*QUOTE_COLUMNS[:4])
    assert expected and brute.bag(spark_rows(found).elements()) == brute.bag(expected)
