import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from rows import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, place string, block string"


@pytest.fixture(scope="session")
def odd_rows():
    """Ordinary, null, empty, blank, repeated and long texts; ids and sources that are
    null; the last columns share names with ones the operators use."""
    long = prose(5, 30_000)
    texts = [
        (1, prose(1, 300)),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (5, prose(1, 300).replace(" ", "\n", 3)),
        (6, long),
        (7, "Ünïcode <|endoftext|> it's Σ 1234 don't\x0b\x0c\x85end"),
        (8, "one two three"),
        (9, "ONE two three"),
        (None, prose(2, 80)),
        (10, prose(1, 280)),
        (10, prose(1, 280)),
        (12, "word " * 400),
    ]
    return [
        (i, t, "en", None if (i or 0) % 5 == 0 else f"s{(i or 0) % 3}", len(t or ""), "x", "y", None)
        for i, t in texts
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
