"""Quality reports over raw lines and ticks against plain-Python statements."""

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

import brute
from oracle_compare import spark_rows
from quotelake import jobs


def spark_bag(df):
    return brute.bag(spark_rows(df).elements())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines(folder):
    return brute.table(folder, "raw_quote_lines", "file_path, line_no, line")


def test_raw_quality_report(spark, folder, lines):
    groups = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for path, _, line in lines:
        g = groups[brute.folder_parts(path)]
        recs = brute.line_records(line)
        g[0].add(path)
        g[1] += 1
        g[2] += len(recs)
        g[3] += brute.is_malformed(line)
        g[4] += sum(r[1] is not None for r in recs)
    expected = [k + (len(v[0]), v[1], v[2], v[3], v[4]) for k, v in groups.items()]
    assert spark_bag(jobs.raw_quality_report(spark, folder)) == brute.bag(expected)


def test_malformed_lines(spark, folder, lines):
    expected = [(p, n, l) for p, n, l in lines if brute.is_malformed(l)]
    assert spark_bag(jobs.raw_malformed_lines(spark, folder)) == brute.bag(expected)


def test_late_records(spark, folder, lines):
    expected = []
    for path, n, line in lines:
        y, m, d = brute.folder_parts(path)
        for _, price, ts in brute.line_records(line):
            t = brute.parse_iso(ts)
            if price is None or t is None or brute.is_malformed(line):
                continue
            folder_date = brute.dt.date(y, m, d)
            if t.date() != folder_date:
                expected.append((path, n, str(folder_date), str(t.date()), (folder_date - t.date()).days))
    assert spark_bag(jobs.late_raw_records(spark, folder)) == brute.bag(expected)


def test_parse_tick_timestamps(spark, folder, lines):
    expected = []
    for path, n, line in lines:
        try:
            v = brute.json.loads(line)
        except ValueError:
            continue
        if isinstance(v, dict) and isinstance(v.get("timestamp"), str):
            expected.append((path, n, v["timestamp"], brute.micros(brute.parse_iso(v["timestamp"]))))
    assert spark_bag(jobs.parse_tick_timestamps(spark, folder)) == brute.bag(expected)


def test_duplicate_raw_files(spark, folder, lines):
    files = defaultdict(dict)
    for path, n, line in lines:
        files[path][n] = line
    content = {p: tuple(sorted(v.items())) for p, v in files.items()}
    by_content = defaultdict(list)
    for p, c in content.items():
        by_content[c].append(p)
    expected = [(p, min(ps), len(files[p])) for ps in by_content.values() if len(ps) > 1 for p in ps]
    assert spark_bag(jobs.duplicate_raw_files(spark, folder)) == brute.bag(expected)


def test_symbol_variants(spark, folder):
    counts = Counter(s for (s,) in brute.table(folder, "curated_ticks", "symbol") if s is not None)
    canon = {s: unicodedata.normalize("NFC", s).strip().upper() for s in counts}
    per = Counter(canon.values())
    expected = [(canon[s], s, n) for s, n in counts.items() if per[canon[s]] >= 2]
    assert spark_bag(jobs.symbol_variants(spark, folder)) == brute.bag(expected)


def test_endpoint_health(spark, folder):
    responses = brute.table(folder, "quote_responses", "endpoint_id, status, body, fetched_at")
    acc = defaultdict(lambda: [0, 0, 0, 0, 0, None])
    for eid, status, body, fetched in responses:
        kind, _ = brute.outcome(status, body)
        a = acc[eid]
        a[0] += 1
        a[1] += kind == "no_response"
        a[2] += kind == "http_error"
        a[3] += kind in ("not_object", "empty", "bad_price")
        a[4] += kind == "landed"
        if kind == "landed":
            us = brute.micros(fetched)
            a[5] = us if a[5] is None else max(a[5], us)
    expected = [
        (eid, url, *acc[eid][:5], acc[eid][5]) if eid in acc else (eid, url, 0, 0, 0, 0, 0, None)
        for eid, url in brute.table(folder, "feed_endpoints", "endpoint_id, url")
    ]
    assert spark_bag(jobs.endpoint_health(spark, folder)) == brute.bag(expected)


def test_feed_outages(spark, folder):
    responses = brute.table(folder, "quote_responses", "endpoint_id, response_id, status, body, fetched_at")
    responses = [(*r[:4], None if r[4] is None else brute.micros(r[4])) for r in responses]
    in_time = sorted(responses, key=lambda r: (r[4] is not None, r[4] or 0, r[1]))
    done, running = [], {}
    for endpoint, response, status, body, fetched in in_time:
        if brute.outcome(status, body)[0] != "landed":
            run = running.setdefault(endpoint, [endpoint, response, fetched, fetched, None, 0])
            run[3], run[5] = fetched, run[5] + 1
        elif endpoint in running:
            running[endpoint][4] = fetched
            done.append(tuple(running.pop(endpoint)))
    assert spark_bag(jobs.feed_outages(spark, folder)) == brute.bag(done + [tuple(run) for run in running.values()])
