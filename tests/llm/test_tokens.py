"""Token files and packing against the tokenizers library itself."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm import packing, token_files
from quotelake.llm.tokens import vocabulary_path
from quotelake.session import new_work_dir


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("values", [[], [7], [-5, -5, 0, 3, 3, 10**12], list(range(0, 90_000, 17))])
def test_elias_fano_round_trip(values):
    data = token_files.EliasFano.encode(np.array(values)).to_bytes()
    found, size = token_files.EliasFano.from_bytes(memoryview(data))
    assert size == len(data)
    assert found.decode().tolist() == values
    assert [found.select(k) for k in range(0, len(values), 7)] == values[::7]


def test_token_files_round_trip(spark, odd, odd_rows, encode):
    path = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(odd, path, vocabulary_path(), end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("block", "place").collect()
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    expected = [(row[0], [*encode(row[1]), 2]) for row in odd_rows]
    key = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert [i for i, _ in found] == sorted((i for i, _ in expected), key=lambda i: (i is not None, i or 0))
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_packing_places_every_piece_once(odd, odd_rows, encode):
    rows = packing.pack_documents(odd, vocabulary_path(), capacity=512).toPandas()
    assert rows["length"].sum() == sum(len(encode(row[1])) + 1 for row in odd_rows)
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all()
    assert ends.max() <= 512
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 512) + 1


def test_local_search_empties_bins():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # best fit decreasing alone may leave a bin too many
    bins = packing.improve([[0, 5], [1, 3], [2, 4], [6]], lengths, 10)
    assert sorted(k for b in bins for k in b) == list(range(7))
    assert len(bins) == 3
    assert all(sum(lengths[k] for k in b) <= 10 for b in bins)


def test_empty_tables(spark, empty):
    path = new_work_dir(spark, "test-no-tokens")
    token_files.write_token_files(empty, path, vocabulary_path())
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack_documents(empty, vocabulary_path()).count() == 0
