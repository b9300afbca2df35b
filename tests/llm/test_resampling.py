"""Importance resampling against a plain calculation."""

import hashlib
import math
import re
import zlib
from collections import Counter

from rows import prose

from quotelake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _noise(doc_id):
    drawn = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _expected(rows, target):
    features = [_features(text) for _, text in rows]
    own, aim = Counter(f for found in features for f in found), Counter(f for t in target for f in _features(t))
    size, aim_size = sum(own.values()) + 10_000, sum(aim.values()) + 10_000
    gain = {f: math.floor(1000 * math.log((aim[f] + 1) * size / ((own[f] + 1) * aim_size))) for f in own}
    scored = []
    for (doc_id, _), found in zip(rows, features):
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        scored.append((doc_id, len(found), weight, weight + _noise(doc_id)))
    able = sorted((r for r in scored if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    drawn = able[: 25 * len(able) // 100]
    ranks = [(*r, k) for k, r in enumerate(drawn, start=1)]
    return ranks + [(*r, None) for r in [*able[len(drawn) :], *(r for r in scored if r[1] < 39)]]


def test_draw_equals_plain_calculation(spark, odd, odd_rows, empty, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 50)
    more = [(100 + k, prose(k % 40, 10 + k % 60)) for k in range(150)]
    rows, target = [r[:2] for r in odd_rows] + more, [prose(3, 40), None, "", prose(9, 25) + " Ünï-1234"]
    frame = odd.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    found = [tuple(r) for r in resampling.resample(frame, aims).collect()]
    order = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(found, key=order) == sorted(_expected(rows, target), key=order)
    assert resampling.resample(empty, aims).count() == 0
    nothing = resampling.resample(odd, aims, share=(0, 100))
    assert nothing.count() == len(odd_rows) and nothing.where("rank is not null").isEmpty()
    assert resampling.resample(odd, empty).where("rank = 1").count() == 1


def test_features_of_a_long_text_are_found_in_parts(monkeypatch):
    texts = [b"one two", b"", b"three", b"a b c d e f g"]
    whole = [tuple(map(list, part)) for part in resampling.hashed_features(texts, 10_000)]
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 2)
    parts = [pair for part in resampling.hashed_features(texts, 10_000) for pair in zip(*map(list, part))]
    assert sorted(parts) == sorted(zip(*whole[0])) and len(parts) == 3 + 1 + 13
