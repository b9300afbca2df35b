"""Plain-Python statements of the raw-zone and ingest rules, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter

import duckdb

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$")
FOLDER = re.compile(r"year=(\d+)/month=(\d+)/day=(\d+)/")
DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
NON_FINITE = re.compile(r"^\s*(NaN|[+-]?Infinity)\s*$")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def table(folder: str, name: str, columns: str = "*") -> list[tuple]:
    return duckdb.connect().execute(f"SELECT {columns} FROM '{folder}/{name}.parquet'").fetchall()


def parse_iso(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")),
                        tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def micros(t):
    return None if t is None else (t - EPOCH) // dt.timedelta(microseconds=1)


def folder_parts(path):
    m = FOLDER.search(path)
    return tuple(int(x) for x in m.groups()) if m else (None, None, None)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, str)):
        return str(v)
    return json.dumps(v)


def _price(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def line_records(line):
    """Records one raw line gives: (symbol, price, timestamp text)."""
    if line.strip() == "":
        return []
    try:
        v = json.loads(line)
    except ValueError:
        return [(None, None, None)]
    if isinstance(v, dict):
        items = [v]
    elif isinstance(v, list) and all(isinstance(x, dict) for x in v):
        items = v
    else:
        return [(None, None, None)]
    return [(_text(x.get("symbol")), _price(x.get("price")), _text(x.get("timestamp"))) for x in items]


def is_malformed(line):
    if line.strip() == "":
        return False
    try:
        json.loads(line)
        return False
    except ValueError:
        return True


def raw_records(folder):
    out = []
    for path, _, line in table(folder, "raw_quote_lines", "file_path, line_no, line"):
        for rec in line_records(line):
            out.append(rec + folder_parts(path))
    return out


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def curated_from_raw(records):
    out = []
    for symbol, price, ts_text, *_ in records:
        if price is None:
            continue
        t = parse_iso(ts_text)
        parts = (t.year, t.month, t.day) if t else (None, None, None)
        out.append((symbol, price, micros(t)) + parts)
    return out


def outcome(status, body):
    if status is None:
        return "no_response", None
    if not 200 <= status <= 299:
        return "http_error", None
    try:
        v = json.loads(body) if body is not None else None
    except ValueError:
        v = None
    if not isinstance(v, dict):
        return "not_object", None
    if not v:
        return "empty", None
    p = v.get("price")
    if isinstance(p, bool) or p is None:
        return "bad_price", None
    if isinstance(p, (int, float)):
        return "landed", (_text(v.get("symbol")), float(p))
    if isinstance(p, str) and (DECIMAL.match(p) or NON_FINITE.match(p)):
        return "landed", (_text(v.get("symbol")), float(p.strip()))
    return "bad_price", None
