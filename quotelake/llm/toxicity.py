"""Toxicity by compression distance.

Two small zstandard dictionaries are trained, one on toxic and one on ordinary text.
Every text is read in short windows; a window that the toxic dictionary compresses
better than the ordinary one by several bytes repeats something typical of toxic text.
Thresholds on those differences are calibrated on labelled documents.

Toxic texts consist mostly of ordinary words, so a dictionary of their frequent
strings would be much like the other one.  Training keeps the strings that stand out
against the other class: whole words, and beginnings of words that take many endings.
They are counted by the distinct words they stand in and follow; copies of one text then
count once.  Each string is judged by its own two frequencies, so those of a language with
few texts count as much as those of the most frequent one.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.labelled import labelled_sample
from quotelake.llm.text_blocks import text_blocks

# Windows stay below the 64 literals from which zstandard would add a code table.
WINDOW_BYTES = 28
# Both dictionaries and all windows begin with this text, so that every window is
# stored compressed and a single match already shows in its length.
OPENING = b"=-=the-shared-opening-of-all-windows=-="
# Each run of spaces is written so.  A match takes LEAST_MATCH bytes: the beginning of a
# word and the space before it, or else many letters.
SPACE = b" \x01"
LEAST_MATCH = 6
# Stands between a dictionary's strings, so that no match goes from one into the next.
BREAK = b"\x02"
WHITE = re.compile(rb"[\x09-\x0d\x20]+")
# No match begins in the last bytes of a text, so windows end with these.
ENDING = b"\x03\x04\x05\x06\x07\x0e\x0f\x10"
# A typical string is found in this many distinct places, is this many times as frequent
# as in the other class, and stands out by this many standard deviations.
LEAST_PLACES = 5
LEAST_RATIO = 5
LEAST_DEVIATIONS = 6
# Characters of a typical string, and bytes of all in one dictionary.
STRING_LENGTHS = range(4, 17)
DICTIONARY_BYTES = 4096
# Differences, in bytes, at which windows are counted.
MARGINS = (1, 2, 4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the weights that turn window differences into a score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


@functools.lru_cache(maxsize=8)
def _compressor(content: bytes):
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=LEAST_MATCH,
        search_log=3,
        window_log=10,
        chain_log=8,
        hash_log=10,
        write_content_size=False,
        write_dict_id=False,
        write_checksum=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


def text_windows(text: bytes) -> list[bytes]:
    """The whole text in windows that begin with a space where they can, so that a typical
    string and the space before it lie in one window."""
    text = WHITE.sub(SPACE, b" " + text)
    found, start = [], 0
    while start < len(text):
        end = start + WINDOW_BYTES
        if end < len(text):
            end = max(text.rfind(SPACE[:1], start + 1, end), 0) or end
        found.append(OPENING + text[start:end] + ENDING)
        start = end
    return found


def window_features(text: bytes, model: ToxicityModel) -> list[float]:
    """The largest difference from the least margin on, and the number and share of
    windows at each margin."""
    found = text_windows(text.lower())
    toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)
    # Without a match a window takes its own length and this; one that the toxic
    # dictionary leaves near that length can't reach the least margin.
    overhead = len(ordinary(OPENING + bytes(range(128, 128 + WINDOW_BYTES)))) - WINDOW_BYTES
    most = overhead - len(OPENING) - MARGINS[0]
    gains = np.zeros(max(len(found), 1), dtype=np.int64)
    for k, window in enumerate(found):
        length = len(toxic(window))
        if length <= len(window) + most:
            gains[k] = len(ordinary(window)) - length
    counts = [np.count_nonzero(gains >= margin) for margin in MARGINS]
    return [
        1.0,
        min(int(gains.max()) * (gains.max() >= MARGINS[0]), 16) / 8,
        *(float(np.log1p(count)) for count in counts),
        *(10 * count / len(gains) for count in counts),
        float(np.log1p(len(gains))) / 4,
    ]


def _places(texts: list[str]) -> tuple[Counter, int]:
    """Distinct words before each beginning of a word, summed over the words that begin so,
    and the number of distinct pairs of neighbours."""
    pairs: set[tuple[str, str]] = set()
    for text in texts:
        words = text.lower().split()
        pairs.update(zip(words[:-1], words[1:], strict=True))
    places: Counter = Counter()
    for word, count in Counter(word for _, word in pairs).items():
        for length in STRING_LENGTHS:
            places[word[:length]] += count
            if length >= len(word):
                break
    return places, len(pairs)


def _typical(own: Counter, size: int, other: Counter, other_size: int) -> list[str]:
    """Strings that stand in clearly more places than in the other class, the clearest
    first.  Of strings that begin alike only the clearest is kept."""
    scores = {}
    for string, count in own.items():
        rate, other_rate = count / size, (other[string] + 1) / max(other_size, 1)
        if count >= LEAST_PLACES and len(string) >= STRING_LENGTHS[0] and rate > LEAST_RATIO * other_rate:
            pooled = (count + other[string] + 1) / (size + other_size)
            score = (rate - other_rate) / np.sqrt(pooled * (1 / size + 1 / max(other_size, 1)))
            if score >= LEAST_DEVIATIONS:
                scores[string] = score
    kept: list[str] = []
    beginnings: set[str] = set()
    room = DICTIONARY_BYTES
    for string in sorted(scores, key=lambda s: (-scores[s], -len(s), s)):
        own_beginnings = {string[:length] for length in range(STRING_LENGTHS[0], len(string) + 1)}
        if string in beginnings or not own_beginnings.isdisjoint(kept):
            continue
        room -= len(string.encode()) + 1
        if room < 0:
            break
        kept.append(string)
        beginnings |= own_beginnings
    return kept


def _ordinary_strings(like: list[str], own: Counter, ordinary: Counter, size: int, other_size: int) -> list[str]:
    """As many strings of ordinary text, each as long as its counterpart and about as
    frequent, so that neither dictionary matches more by size alone."""
    by_length: dict[int, list[str]] = {}
    for string, count in ordinary.items():
        if count >= LEAST_PLACES and len(string) >= STRING_LENGTHS[0] and count / other_size > own[string] / size / 2:
            by_length.setdefault(len(string.encode()), []).append(string)
    chosen: dict[str, None] = {}
    for string in like:
        rate = own[string] / size * other_size
        same = (s for s in by_length.get(len(string.encode()), []) if s not in chosen)
        if found := min(same, key=lambda s: (abs(np.log(ordinary[s] / rate)), s), default=None):
            chosen[found] = None
    return list(chosen)


def _calibrate(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    found = np.zeros(features.shape[1])
    penalty = np.full(len(found), 1.0)
    penalty[0] = 1e-3
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (weights * (labels - chance)) - penalty * found
        curve = (features.T * (weights * chance * (1 - chance))) @ features + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        found += step
        if np.abs(step).max() < 1e-6:
            break
    return found


def fit_model(sample: pd.DataFrame) -> ToxicityModel:
    """Train on rows of `text`, `label` and `weight`.  Without both classes, or without
    strings that tell them apart, every score is the share of label 1."""
    toxic = sample.loc[sample["label"] == 1, "text"].tolist()
    ordinary = sample.loc[sample["label"] == 0, "text"].tolist()
    weights = sample["weight"].to_numpy(dtype=float)
    share = float(weights @ sample["label"].to_numpy(dtype=float) / weights.sum()) if len(sample) else 0.0
    share = min(max(share, 1e-6), 1 - 1e-6)
    width = 3 + 2 * len(MARGINS)
    constant = ToxicityModel(OPENING, OPENING, (float(np.log(share / (1 - share))), *[0.0] * (width - 1)))
    if not toxic or not ordinary:
        return constant
    (own, size), (other, other_size) = _places(toxic), _places(ordinary)
    strings = _typical(own, size, other, other_size) if size else []
    if not strings:
        return constant
    plain = _ordinary_strings(strings, own, other, size, max(other_size, 1))
    contents = [OPENING + b"".join(BREAK + SPACE + s.encode() for s in [*part, ""]) for part in (strings, plain)]
    model = ToxicityModel(*contents, ())
    features = np.array([window_features(text.encode(), model) for text in sample["text"]])
    return ToxicityModel(*contents, tuple(_calibrate(features, sample["label"].to_numpy(), weights).tolist()))


def train_toxicity(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> ToxicityModel:
    """Train on at most `rows_per_class` labelled documents of each class."""
    return fit_model(labelled_sample(documents, labels, "toxic", rows_per_class).toPandas())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Chance, from 0 to 1, that each whole text is toxic.  Null is read as empty."""
    weights = np.array(model.weights)

    def score(texts: pa.Array) -> pa.Array:
        found = []
        for _, block in text_blocks(texts):
            data, bounds = block.data.tobytes(), block.bounds.tolist()
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                found.append(float(weights @ window_features(data[start:end], model)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(found, dtype=float), -30, 30))), pa.float64())

    return F.arrow_udf(score, "double")(text.cast("string"))
