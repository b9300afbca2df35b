"""Token ids of whole texts by way of their distinct pieces.

The tokenizer splits at white space before it merges, so a text's ids are the ids
of its space-separated pieces in order.  Pieces repeat a lot: each Python worker
keeps the ids of those it has met, found by a 64-bit hash, and sends only new ones
to the tokenizers library.
"""

from __future__ import annotations

import functools
import os
import unicodedata

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from quotelake.llm.text_blocks import TextBlock

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Pieces kept per worker, at some 30 bytes each.
KEPT = 2_000_000
# Punctuation that may follow a word; an apostrophe could start a contraction.
TAIL = '.,;:!?$#*%&|<>)("'
# Pieces per call: the library slows down on longer inputs.
CALL = 50


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class TextEncoder:
    """Encodes texts as unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks
        self._whole = Tokenizer.from_file(path)
        # The same vocabulary and merges for words that are normalised already.
        self._plain = Tokenizer.from_file(path)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        ends = [i for word, i in self._whole.get_vocab().items() if word.endswith(WORD_END)]
        self._ends_word = np.zeros(self._whole.get_vocab_size(), dtype=bool)
        self._ends_word[ends] = True
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)  # in order
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _encode_whole(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._whole.encode_batch_fast(pieces, add_special_tokens=False)]
        flat = np.fromiter((i for ids in found for i in ids), dtype=np.uint32)
        return flat, np.array([len(ids) for ids in found], dtype=np.int64)

    def _encode_plain(self, pieces: list[str], words: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Many lower-case pieces per call, told apart by the ids that end words."""
        calls = [" ".join(pieces[i : i + CALL]) for i in range(0, len(pieces), CALL)]
        found = self._plain.encode_batch_fast(calls, add_special_tokens=False)
        flat = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in found])
        ends = np.flatnonzero(self._ends_word[flat]) + 1
        last = np.cumsum(words)
        if len(ends) != last[-1]:
            return self._encode_whole(pieces)
        return flat, np.diff(ends[last - 1], prepend=0)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces one after another, and how many each has."""
        plain, words, other, place = [], [], [], ([], [])
        for k, piece in enumerate(pieces):
            core = piece.rstrip(TAIL)
            if core.isalpha() and (
                core.isascii() or (unicodedata.is_normalized("NFC", core) and "Σ" not in core)
            ):
                tail = piece[len(core) :]
                plain.append(f"{core.lower()} {tail}" if tail else core.lower())
                words.append(2 if tail else 1)
                place[0].append(k)
            else:
                other.append(piece)
                place[1].append(k)
        flat, lengths = [], np.zeros(len(pieces), dtype=np.int64)
        starts = np.zeros(len(pieces), dtype=np.int64)
        for rows, part in ((place[0], plain), (place[1], other)):
            if rows:
                ids, n = self._encode_plain(part, words) if part is plain else self._encode_whole(part)
                lengths[rows] = n
                starts[rows] = np.cumsum(n) - n + sum(map(len, flat))
                flat.append(ids)
        return starts, lengths, np.concatenate(flat)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        starts, lengths, ids = self._encode(pieces)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, starts + len(self._ids))
        self._lengths = np.insert(self._lengths, at, lengths)
        self._ids = np.concatenate([self._ids, ids])

    def __call__(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts, and the number of ids before each text."""
        starts, ends, rows = block.words()
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(rows), dtype=np.int64)
        hashes, first, piece = np.unique(
            block.hashes(starts, ends), return_index=True, return_inverse=True
        )
        if len(self._hashes) > KEPT:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = at == len(self._hashes)
        new[~new] = self._hashes[at[~new]] != hashes[~new]
        if new.any():
            data = block.data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(hashes[new], [data[a:b].decode() for a, b in spans])
            at = np.searchsorted(self._hashes, hashes)
        lengths = self._lengths[at][piece]
        before = np.zeros(len(piece) + 1, dtype=np.int64)
        np.cumsum(lengths, out=before[1:])
        source = np.repeat(self._starts[at][piece] - before[:-1], lengths)
        source += np.arange(before[-1])
        return self._ids[source], before[rows]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return TextEncoder(path)
