"""Quality classifier: a generalised additive model with pairwise interactions.

Every text becomes a few measures, each cut into bins.  Boosting goes round the
measures one at a time and adds a shallow tree of that measure alone to its lookup
table; then it does the same for the pairs that explain most of what is left.  A text
is scored by adding one table entry for each measure and each pair, so every part of
a score can be read off.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.compression_rules import repeated_lines
from quotelake.llm.labelled import labelled_sample
from quotelake.llm.text_blocks import FIRST_BYTE, IN_WORD, TextBlock, text_blocks, windows


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


UPPER = _table(bytes(range(ord("A"), ord("Z") + 1)))
DIGIT = _table(b"0123456789")
STOP = _table(b".?,;:")
CALL = _table(b"!")
SYMBOL = _table(b"#$%&*+<=>@[]^_`{}~\\")
BAR = _table(b"|")

MEASURES = (
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "stop_share",
    "call_share",
    "symbol_share",
    "bar_share",
    "distinct_words",
    "distinct_pairs",
    "repeated_lines",
)
BINS = 32
ROUNDS = 150
PAIR_ROUNDS = 60
PAIRS = 6
RATE = 0.15
LEAST_WEIGHT = 2.0
PENALTY = 1.0


def block_measures(block: TextBlock) -> np.ndarray:
    """One row of MEASURES for each text; shares of an empty text are 0."""
    starts, ends, rows = block.words()
    hashes = block.hashes(starts, ends, lower=True)
    words = np.diff(rows)
    characters = np.maximum(block.count(FIRST_BYTE & IN_WORD), 1)
    distinct = np.zeros((2, len(block)))
    for k, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)):
        if b > a:
            distinct[0, k] = len(np.unique(hashes[a:b])) / (b - a)
        if b > a + 1:
            distinct[1, k] = len(np.unique(windows(hashes[a:b], 2))) / (b - a - 1)
    shares = [block.count(t) / characters for t in (UPPER, DIGIT, STOP, CALL, SYMBOL, BAR)]
    lines = np.array(repeated_lines(block), dtype=float) / np.maximum(block.count(_table(b"\n")) + 1, 1)
    return np.column_stack(
        [np.log1p(words), characters / np.maximum(words, 1), *shares, *distinct, lines]
    ).astype(np.float32)


def text_measures(text: Column) -> Column:
    """MEASURES of each whole text as an array.  Null is read as empty."""

    def measure(texts: pa.Array) -> pa.Array:
        parts = [block_measures(block) for _, block in text_blocks(texts)]
        flat = np.concatenate(parts).ravel() if parts else np.zeros(0, dtype=np.float32)
        offsets = np.arange(0, len(flat) + 1, len(MEASURES), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return F.arrow_udf(measure, "array<float>")(text.cast("string"))


@dataclass
class AdditiveModel:
    """Bin edges of each measure, a table for each, and a table for each chosen pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, measures: np.ndarray) -> np.ndarray:
        cut = [np.searchsorted(e, measures[:, k], "right") for k, e in enumerate(self.edges)]
        return np.stack(cut) if cut else np.zeros((0, len(measures)), dtype=np.int64)

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        bins = self.bins(measures)
        total = np.full(len(measures), self.base)
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return _chance(total)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(slope, curve):
    return slope**2 / (curve + PENALTY)


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """Where to cut bins in two, and how much that explains; 0 for no cut."""
    left_s, left_c = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    right_s, right_c = slope.sum() - left_s, curve.sum() - left_c
    gain = _gain(left_s, left_c) + _gain(right_s, right_c) - _gain(slope.sum(), curve.sum())
    gain[(left_c < LEAST_WEIGHT / 4) | (right_c < LEAST_WEIGHT / 4)] = 0
    if not len(gain) or gain.max() <= 1e-9:
        return 0, 0.0
    return int(gain.argmax()) + 1, float(gain.max())


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values, by bin, of a tree on one measure."""
    cut, _ = _best_cut(slope, curve) if depth else (0, 0.0)
    if not cut:
        return np.full(len(slope), slope.sum() / (curve.sum() + PENALTY))
    return np.concatenate(
        [_tree(slope[:cut], curve[:cut], depth - 1), _tree(slope[cut:], curve[cut:], depth - 1)]
    )


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of a tree that cuts one measure and then each side by the other, and
    how much it explains."""
    best, chosen = 0.0, np.zeros(slope.shape)
    for flip in (False, True):
        s, c = (slope.T, curve.T) if flip else (slope, curve)
        for cut in range(1, len(s)):
            values, total = np.zeros(s.shape), -_gain(s.sum(), c.sum())
            for side in (slice(None, cut), slice(cut, None)):
                part_s, part_c = s[side].sum(axis=0), c[side].sum(axis=0)
                values[side] = _tree(part_s, part_c, 1)
                total += _gain(part_s.sum(), part_c.sum()) + _best_cut(part_s, part_c)[1]
            if total > best:
                best, chosen = total, values.T if flip else values
    return chosen, best


def fit_model(measures: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> AdditiveModel:
    """Boost lookup tables on labelled rows.  With one class or no rows, every score is
    the share of label 1, or one half."""
    share = float(weights @ labels / weights.sum()) if len(labels) else 0.5
    base = float(np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1 - 1e-3)))
    if not 0 < share < 1 or not len(labels):
        return AdditiveModel(base, [], [])
    ranks = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, ranks)) for column in measures.T]
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges])
    bins, total = model.bins(measures), np.full(len(labels), base)

    def sums(index, size):
        chance = _chance(total)
        slope = np.bincount(index, weights * (labels - chance), size)
        return slope, np.bincount(index, weights * chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins, strict=True):
            step = RATE * _tree(*sums(own, len(table)))
            table += step
            total += step[own]

    def pair_step(a, b):
        shape = len(model.tables[a]), len(model.tables[b])
        index = bins[a] * shape[1] + bins[b]
        values, gain = _pair_tree(*(part.reshape(shape) for part in sums(index, shape[0] * shape[1])))
        return index, values, gain

    every = itertools.combinations(range(len(edges)), 2)
    ranked = sorted(((pair_step(a, b)[2], a, b) for a, b in every), reverse=True)
    model.pairs = {
        (a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for _, a, b in ranked[:PAIRS]
    }
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            index, values, _ = pair_step(a, b)
            table += RATE * values
            total += RATE * values.ravel()[index]
    return model


def train_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = 5000) -> AdditiveModel:
    """Fit on at most `rows_per_class` labelled documents of each class; only their
    measures reach the driver."""
    sample = labelled_sample(documents, labels, "quality", rows_per_class)
    rows: pd.DataFrame = sample.select(
        text_measures(F.col("text")).alias("measures"), "label", "weight"
    ).toPandas()
    measures = np.array(rows["measures"].tolist(), dtype=np.float32).reshape(-1, len(MEASURES))
    return fit_model(measures, rows["label"].to_numpy(float), rows["weight"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Chance, from 0 to 1, that each whole text is of good quality.  Null is read as
    empty."""

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(block_measures(block)) for _, block in text_blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(score, "double")(text.cast("string"))
