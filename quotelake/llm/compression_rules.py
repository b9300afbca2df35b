"""Quality rules from compression: repetitive text compresses too well, encoded or
random text hardly at all.

How far prose compresses depends on its length, so each band of lengths has its own
limits.  They hold for the zstandard ratio of the whole text and of its fixed chunks:
a text also fails if chunks that make up much of it do, even where the rest evens the
whole out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text_blocks import FIRST_BYTE, IN_LINE, IN_WORD, TextBlock, text_blocks, windows

# Band of lengths in bytes from `at`: lowest and highest ratio of compressed to plain
# size.  Shorter texts than the first band tell too little.
BANDS = (
    # at, lowest, highest
    (256, 0.42, 1.00),
    (512, 0.38, 0.90),
    (1024, 0.32, 0.80),
    (2048, 0.28, 0.74),
    (8192, 0.24, 0.72),
)
CHUNK_BYTES = 4096
# Share of a text's bytes that may lie in failed chunks.
MOST_FAILED_CHUNKS = 0.25

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, failed_chunks double, kept_by_ratio boolean"
)


def repeated_lines(block: TextBlock) -> list[int]:
    """For each row, lines that have a word and equal an earlier line."""
    starts, ends, rows = block.spans(IN_LINE)
    words = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum(IN_WORD[block.data], out=words[1:])
    with_word = words[ends] > words[starts]
    rows = np.concatenate([[0], np.cumsum(with_word)])[rows]
    lines = block.hashes(starts[with_word], ends[with_word])
    return [b - a - len(np.unique(lines[a:b])) if b > a + 1 else 0 for a, b in _pairs(rows)]


def _pairs(bounds: np.ndarray):
    return zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words inside windows of `size` words that the text has twice or more."""
    found = windows(words, size)
    if len(found) < 2:
        return 0
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    covered = np.zeros(len(words), dtype=bool)
    repeats = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(size):
        covered[repeats + k] = True
    return int(np.count_nonzero(covered))


def outside_band(size: int, compressed: int) -> bool:
    """Whether a ratio lies outside the limits for texts of `size` bytes."""
    limits = [band for band in BANDS if size >= band[0]]
    return bool(limits) and not limits[-1][1] <= compressed / size <= limits[-1][2]


def _ratios(text: memoryview, compress) -> tuple[float | None, float, bool]:
    if not len(text):
        return None, 0.0, True
    compressed = len(compress(text))
    failed = failed_to = 0
    if len(text) >= CHUNK_BYTES:
        # The last chunk ends with the text and may overlap the one before it.
        for start in (*range(0, len(text) - CHUNK_BYTES, CHUNK_BYTES), len(text) - CHUNK_BYTES):
            end = start + CHUNK_BYTES
            if outside_band(CHUNK_BYTES, len(compress(text[start:end]))):
                failed += end - max(start, failed_to)
                failed_to = end
    share = failed / len(text)
    kept = not outside_band(len(text), compressed) and share <= MOST_FAILED_CHUNKS
    return compressed / len(text), share, kept


def _measure(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=3).compress
    columns: list[list] = [[] for _ in range(8)]
    for _, block in text_blocks(texts):
        starts, ends, rows = block.words()
        hashes = block.hashes(starts, ends)
        first = np.zeros(len(block.data) + 1, dtype=np.int64)
        np.cumsum(FIRST_BYTE[block.data] & IN_WORD[block.data], out=first[1:])
        data = memoryview(block.data)
        columns[0] += np.diff(rows).tolist()
        columns[1] += np.diff(first[block.bounds]).tolist()
        columns[2] += block.count(SYMBOL).tolist()
        columns[3] += repeated_lines(block)
        columns[4] += [repeated_words(hashes[a:b]) for a, b in _pairs(rows)]
        for a, b in _pairs(block.bounds):
            for column, value in zip(columns[5:], _ratios(data[a:b], compress), strict=True):
                column.append(value)
    names = [field.split()[0] for field in RESULT.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
    return pa.StructArray.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names
    )


def text_measures(text: Column) -> Column:
    """Word, line and compression measures of each whole text, as a struct.

    `kept_by_ratio` is the verdict of the limits.  A null or empty text has no words
    and no ratio, and the limits pass it."""
    return F.arrow_udf(_measure, RESULT)(text.cast("string"))


def compression_verdicts(
    documents: DataFrame, least_words: int = 50, most_repeated: float = 0.5
) -> DataFrame:
    """`doc_id`, the measures, `base_failed` (too few words, or too many in repeated
    three-word windows) and `kept`: neither that nor the compression limits reject the
    text.  One row per row of `documents`, of which only `doc_id` and `text` are read."""
    base_failed = (F.col("n_words") < least_words) | (
        F.col("n_repeat_words") > most_repeated * F.col("n_words")
    )
    return (
        documents.select("doc_id", text_measures(F.col("text")).alias("measures"))
        .select("doc_id", "measures.*")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("kept_by_ratio"))
    )
