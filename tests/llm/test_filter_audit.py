"""The filter audit against running every order of filters on all rows."""

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

from rows import prose

from quotelake.llm import filter_audit


def _failed(rows):
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copied = any((t or "") == text and None not in (i, doc_id) and i < doc_id for i, t, _ in rows)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": copied,
        }
        yield "".join(name for name, fails in checks.items() if fails)


def test_audit_equals_running_every_order(spark, odd, odd_rows, empty):
    more = [(100 + k, prose(k % 9, 150 + 20 * (k % 9)) + ("$" if k % 4 == 0 else ""), "fr" if k % 3 else None) for k in range(40)]
    more += [(200 + k, "WORD word " * (60 + k % 50), "") for k in range(20)]
    rows = [r[:3] for r in odd_rows] + more
    labelled = [(k, k % 2, (k // 2) % 2) for k in range(1, 230, 3)] + [(101, None, 1), (101, 1, 0)]
    labels = spark.createDataFrame(labelled, "doc_id long, quality int, toxic int")
    frame = odd.select("doc_id", "text", "lang").union(spark.createDataFrame(more, "doc_id long, text string, lang string"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(frame, labels).collect()}
    good, toxic = {i for i, q, _ in labelled if q == 1}, {i for i, _, t in labelled if t == 1}
    documents = [(part or "", fails, i in good, i in toxic) for (i, _, part), fails in zip(rows, _failed(rows))]
    expected, summed = {}, Counter()
    for part in {d[0] for d in documents}:
        own = [d for d in documents if d[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, start=1):
                here, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                summed[part, name] += len(here)
                redundant = sum(name in d[1] for d in own) - len(here)
                only = sum(d[1] == name for d in own)
                lost = sum(d[2] for d in here), sum(d[3] for d in here)
                expected[part, order, step] = (len(left), len(here), redundant, only, *lost)
    assert found == {key: (*row, summed[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}
    assert filter_audit.audit_filters(empty, labels).count() == 0


def test_least_squares_give_shapley_values():
    removed = [0, 7, 3, 9, 5, 11, 6, 13]
    orders = list(permutations(range(3)))
    expected = [Fraction(0)] * 3
    for order in orders:
        before = 0
        for own in order:
            expected[own] += Fraction(removed[before | 1 << own] - removed[before], factorial(3))
            before |= 1 << own
    assert filter_audit.shapley_values(removed, 3) == expected
    assert filter_audit.shapley_values([0, 4], 1) == [4]
