"""Language of whole texts by unigram models over pieces of words.

Each language has a probability for every piece of one fixed vocabulary.  A word can be
cut into pieces in many ways; its probability in a language is the sum over all of them,
which a forward pass along the word gives without listing them.  Training learns how
often each piece occurs in a language, every way to cut a word counted by its share.

Words repeat a lot, so texts are reduced to their distinct words, and those are worked on
together, one position after another.  A worker remembers the words it has scored.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text_blocks import TextBlock, text_blocks

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
# Lower-case letters, and all characters beyond ASCII by their bytes.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[ord("a") : ord("z") + 1] = True
LETTERS[128:] = True
PIECE = re.compile(rb" ?[a-z\x80-\xff]*")
# Longer runs of letters are read as several words.
LONGEST = 40
# Added to each piece's count, so that none is impossible.
SMOOTHING = 0.1
# Words whose ways are held at a time, words counted before they are cut, and words that a
# worker remembers.
WORDS_AT_ONCE = 1 << 15
WORDS_COUNTED = 1 << 18
WORDS_KEPT = 1 << 20
# Expected counts are summed as whole numbers of this fraction, in any order alike.
PARTS = 1 << 10


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Pieces:
    """The vocabulary's pieces that can be in a word, which starts with a space.  Every
    single byte is one, so each word can be cut."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            known = (base64.b64decode(line.split()[0]) for line in lines if line.strip())
            found = [piece for piece in known if piece and PIECE.fullmatch(piece)]
        self.size = len(found)
        self._lengths = np.array([len(piece) for piece in found])
        self._search = ahocorasick.Automaton()
        for number, piece in enumerate(found):
            self._search.add_word(piece.decode("latin-1"), number)
        self._search.make_automaton()

    def ways(self, words: list[bytes]) -> Ways:
        """All pieces found in some words, wherever they start."""
        text = "\n".join([" " + word.decode("latin-1") for word in words])
        found = np.fromiter(chain.from_iterable(self._search.iter(text)), np.int64).reshape(-1, 2)
        lengths = np.array([len(word) + 1 for word in words])
        starts = np.cumsum(lengths + 1) - lengths - 1
        ends = found[:, 0] + 1
        return Ways(starts, starts + lengths, ends - self._lengths[found[:, 1]], ends, found[:, 1], len(text))


@dataclass
class Ways:
    """How words can be cut: places where words start and end in their common text, and
    the same and the number of each piece."""

    word_starts: np.ndarray
    word_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    size: int

    def _sums(self, chances: np.ndarray, origins, sources, targets) -> np.ndarray:
        """Chance, at each place, of all ways that lead there from the `origins`."""
        total = np.zeros((self.size + 1, chances.shape[1]))
        total[origins] = 1
        # The pieces that end at one distance from their word's first place follow each
        # other here, so everything before that place is summed up when they are read.
        word = np.searchsorted(self.word_starts, self.starts, "right") - 1
        distance = np.abs(targets - origins[word])
        order = np.lexsort((targets, distance))
        bounds = np.searchsorted(distance[order], np.arange(1, distance.max(initial=0) + 2))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if a < b:
                part = order[a:b]
                places, first = np.unique(targets[part], return_index=True)
                total[places] = np.add.reduceat(total[sources[part]] * chances[self.pieces[part]], first)
        return total

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Chance of all ways to cut each word's beginning, up to each place, for every
        column of piece `chances`."""
        return self._sums(chances, self.word_starts, self.starts, self.ends)

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """The same for each word's rest, from each place on."""
        return self._sums(chances, self.word_ends, self.ends, self.starts)


@functools.lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """The worker's pieces of a vocabulary file, loaded once."""
    return Pieces(path)


@dataclass(frozen=True)
class LanguageModel:
    """Chances of all pieces (rows) in each language (columns), and of the languages."""

    vocabulary: str
    languages: tuple[str, ...]
    shares: np.ndarray
    chances: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def lower_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a block begin and end, their hashes, and the number of words
    before each text and before the end."""
    starts, ends, rows = block.spans(LETTERS)
    cuts = -(-(ends - starts) // LONGEST)
    if (cuts > 1).any():
        place = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        last = np.repeat(ends, cuts)
        starts = np.repeat(starts, cuts) + place * LONGEST
        ends = np.minimum(starts + LONGEST, last)
        rows = np.searchsorted(starts, block.bounds)
    return starts, ends, block.hashes(starts, ends), rows


def _spelled(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data = block.data.tobytes()
    return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _word_counts(batches, languages: list[str]) -> Iterator[tuple[int, Counter]]:
    """How often each word occurs in texts of a language, in parts of bounded size."""
    counts = [Counter() for _ in languages]
    for batch in batches:
        language = pc.index_in(batch.column(1), pa.array(languages, batch.column(1).type)).to_numpy()
        for row, block in text_blocks(pc.utf8_lower(batch.column(0))):
            starts, ends, hashes, rows = lower_words(block)
            own = np.repeat(language[row : row + len(block)], np.diff(rows))
            for k in np.unique(own):
                _, first, times = np.unique(hashes[own == k], return_index=True, return_counts=True)
                at = np.flatnonzero(own == k)[first]
                counts[k].update(dict(zip(_spelled(block, starts[at], ends[at]), times.tolist(), strict=True)))
                if len(counts[k]) > WORDS_COUNTED:
                    yield k, counts[k]
                    counts[k] = Counter()
    yield from enumerate(counts)


def expected_pieces(known: Pieces, words: list[bytes], times: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur so many times, if all pieces
    were equally likely: ways with fewer pieces then count far more."""
    ways, equal = known.ways(words), np.full((known.size, 1), 1 / known.size)
    forward, backward = ways.forward(equal)[:, 0], ways.backward(equal)[:, 0]
    owner = np.searchsorted(ways.word_starts, ways.starts, "right") - 1
    share = forward[ways.starts] * backward[ways.ends] / (known.size * forward[ways.word_ends][owner])
    return np.bincount(ways.pieces, share * times[owner], minlength=known.size)


def _language_pieces(batches, path: str, languages: list[str]) -> Iterator[pa.RecordBatch]:
    known = pieces(path)
    total = np.zeros((len(languages), known.size))
    for k, counts in _word_counts(batches, languages):
        words, times = list(counts), np.array(list(counts.values()))
        for first in range(0, len(words), WORDS_AT_ONCE):
            part = slice(first, first + WORDS_AT_ONCE)
            total[k] += expected_pieces(known, words[part], times[part])
    parts = np.rint(total * PARTS).astype(np.int64)
    language, piece = np.nonzero(parts)
    yield pa.record_batch(
        [pa.array(language), pa.array(piece), pa.array(parts[language, piece])], names=["language", "piece", "parts"]
    )


def train_languages(documents: DataFrame, vocabulary: str) -> LanguageModel:
    """Learn from `text` and `lang` of all documents that aren't held out.

    Null texts and languages take no part, nor do rows without an id.  Tasks add up
    their own texts; one number for each language and piece comes together."""
    usable = documents.where("lang is not null and text is not null and doc_id is not null").where(~held_out())
    usable = usable.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = sorted((row["lang"], row["count"]) for row in usable.groupBy("lang").count().collect())
    languages = [language for language, _ in counts]
    found = usable.mapInArrow(
        lambda batches: _language_pieces(batches, vocabulary, languages), "language long, piece long, parts long"
    )
    summed = found.groupBy("language", "piece").agg(F.sum("parts").alias("parts")).toPandas()
    expected = np.full((pieces(vocabulary).size, len(languages)), SMOOTHING)
    expected[summed["piece"], summed["language"]] += summed["parts"] / PARTS
    shares = np.array([count for _, count in counts], dtype=float)
    return LanguageModel(
        vocabulary, tuple(languages), shares / max(shares.sum(), 1), expected / expected.sum(axis=0)
    )


class WordScores:
    """Log chances of words in every language of a model, remembered by their hashes."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)  # in order
        self._scores = np.zeros((0, len(self._model.languages)))

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = []
        for first in range(0, len(words), WORDS_AT_ONCE):
            ways = pieces(self._model.vocabulary).ways(words[first : first + WORDS_AT_ONCE])
            found.append(np.log(ways.forward(self._model.chances)[ways.word_ends]))
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._scores = np.insert(self._scores, at, np.concatenate(found), axis=0)

    def __call__(self, block: TextBlock) -> np.ndarray:
        """Chance of each language (columns) for each text of a block in lower case."""
        starts, ends, hashes, rows = lower_words(block)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > WORDS_KEPT:
            self._forget()
        new = ~np.isin(distinct, self._hashes, assume_unique=True)
        if new.any():
            self._learn(distinct[new], _spelled(block, starts[first[new]], ends[first[new]]))
        scores = self._scores[np.searchsorted(self._hashes, distinct)]
        texts = np.repeat(np.arange(len(block)), np.diff(rows))
        total = np.tile(np.log(self._model.shares), (len(block), 1))
        for k in range(total.shape[1]):
            total[:, k] += np.bincount(texts, scores[word, k], minlength=len(block))
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def text_language(text: Column, model: LanguageModel) -> Column:
    """The likeliest language `lang_pred` of each whole text and its chance `score`, as a
    struct.  Texts that are null or have no letter, and all texts if nothing was learned,
    are `und` with a score of 0."""
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model)
        for texts in batches:
            found = [np.zeros((0, len(model.languages)))]
            found += [scores(block) for _, block in text_blocks(pc.utf8_lower(texts))]
            chances = np.concatenate(found)
            best = pa.array(model.languages).take(pa.array(chances.argmax(axis=1)))
            yield pa.StructArray.from_arrays([best, pa.array(chances.max(axis=1))], ["lang_pred", "score"])

    predicted = F.arrow_udf(predict, "lang_pred string, score double")(text.cast("string"))
    return F.when(text.cast("string").rlike(r"\p{L}"), predicted).otherwise(none)
