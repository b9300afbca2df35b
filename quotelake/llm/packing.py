"""Pack documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces are
dealt at random into groups of some thousands; each group is packed by best fit,
largest first, and then improved by local search: moving a piece, or exchanging one
for one, two for one or one for two between underfull bins, as long as that raises
the sum of squared fills, until the emptiest bins are empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text_blocks import text_blocks
from quotelake.llm.tokens import encoder
from quotelake.session import new_work_dir

GROUP_PIECES = 8192
# Bins that local search may fail to empty, one after another, before it ends.
PATIENCE = 25


def _pieces(batches, vocabulary: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(vocabulary), np.array([end_id], dtype="<u4").tobytes()
    deal = TaskContext.get().partitionId() << 33
    for batch in batches:
        for row, block in text_blocks(batch.column(1)):
            ids, bounds = encode(block)
            data, at = ids.astype("<u4").tobytes(), (bounds * 4).tolist()
            rows = []
            for k, (begin, stop) in enumerate(zip(at[:-1], at[1:], strict=True)):
                text = data[begin:stop] + end
                for piece, start in enumerate(range(0, len(text), capacity * 4)):
                    part = text[start : start + capacity * 4]
                    rows.append((row + k, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            owner, *columns = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
            number = pa.array(np.arange(deal, deal + len(rows)))
            deal += len(rows)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "number"]
            yield pa.record_batch([batch.column(0).take(owner), *columns, number], names=names)


def split_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most `capacity` ids of every whole text and its end id: `doc_id`,
    `piece`, `start`, `length`, `ids_crc32`, and a `number` of the piece's own."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _pieces(batches, vocabulary, capacity, end_id),
        "doc_id long, piece long, start long, length long, ids_crc32 long, number long",
    )


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, largest first, goes where it leaves least."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where a bin with room r exists
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        length = lengths[k]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(k)
        else:
            room, chosen = capacity, len(bins)
            bins.append([k])
        room -= length
        by_room[room].append(chosen)
        rooms |= 1 << room
    return bins


def _exchange(donor: list[int], target: list[int], lengths: np.ndarray, room: int) -> int:
    """Make the one exchange that fills `target` most; returns the ids it gained."""
    give, take = np.array(donor), np.array(target)
    g, t = lengths[give], lengths[take]
    pair_g = np.triu_indices(len(g), 1)
    pair_t = np.triu_indices(len(t), 1)
    choices = [
        (g[:, None], [[k] for k in donor], [[]]),
        (g[:, None] - t, [[k] for k in donor], [[k] for k in target]),
        ((g[pair_g[0]] + g[pair_g[1]])[:, None] - t, pair_g, [[k] for k in target]),
        (g[:, None] - t[pair_t[0]] - t[pair_t[1]], [[k] for k in donor], pair_t),
    ]
    best, chosen = 0, None
    for gain, givers, takers in choices:
        if gain.size:
            fits = np.where(gain <= room, gain, 0)
            at = int(fits.argmax())
            if fits.flat[at] > best:
                best, chosen = int(fits.flat[at]), (givers, takers, *divmod(at, gain.shape[1]))
    if chosen:
        givers, takers, i, j = chosen
        out = [int(give[givers[0][i]]), int(give[givers[1][i]])] if givers is pair_g else givers[i]
        back = [int(take[takers[0][j]]), int(take[takers[1][j]])] if takers is pair_t else takers[j]
        for k in out:
            donor.remove(k)
        for k in back:
            target.remove(k)
        donor.extend(back)
        target.extend(out)
    return best


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: give the pieces of the emptiest bin to fuller underfull bins.

    Every exchange moves ids from a bin to one at least as full, which raises the sum
    of squared fills, so the search ends.  It stops early when no packing can have
    fewer bins."""
    sizes = np.array(lengths, dtype=np.int64)
    fills = [int(sizes[b].sum()) for b in bins]
    fewest = -(-int(sizes.sum()) // capacity)
    open_bins = {k for k, fill in enumerate(fills) if fill < capacity}
    count, failed, tried = len(bins), 0, set()
    while count > fewest and len(open_bins) > 1 and open_bins - tried and failed < PATIENCE:
        donor, before = min(open_bins - tried, key=lambda k: (fills[k], k)), count
        start = fills[donor]
        for target in sorted(open_bins - {donor}, key=lambda k: (-fills[k], k)):
            while bins[donor] and fills[donor] <= fills[target] < capacity:
                gain = _exchange(bins[donor], bins[target], sizes, capacity - fills[target])
                if not gain:
                    break
                fills[target] += gain
                fills[donor] -= gain
            if fills[target] == capacity:
                open_bins.discard(target)
            if not bins[donor]:
                open_bins.discard(donor)
                count -= 1
                break
        # After a change, bins that could not be emptied before get another try.
        tried = {donor} if fills[donor] < start else tried | {donor}
        failed = 0 if count < before else failed + 1
    return [b for b in bins if b]


def _pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values("number", ignore_index=True)
    lengths = pieces["length"].tolist()
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    for number, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
        at = 0
        for k in sorted(members):
            sequence[k], offset[k] = number, at
            at += lengths[k]
    sequence += pieces["packing_group"].to_numpy(dtype=np.int64) << 32
    return pieces.assign(sequence_id=sequence, offset=offset).drop(columns=["packing_group", "number"])


def pack_documents(
    documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Where each piece of each document goes: `sequence_id` and `offset` there.

    A null or empty text is its end id only; repeated rows are packed as often as they
    come, and rows with a null id too.  Only `doc_id` and `text` are read.  An empty
    table gives an empty result."""
    spark = documents.sparkSession
    path = new_work_dir(spark, "pieces")
    split_pieces(documents, vocabulary, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = max(1, pieces.count() // GROUP_PIECES)
    group = F.pmod(F.xxhash64("number"), F.lit(groups)).alias("packing_group")
    return (
        pieces.select("*", group)
        .groupBy("packing_group")
        .applyInPandas(
            lambda rows: _pack_group(rows, capacity),
            "doc_id long, piece int, start long, length long, ids_crc32 long, "
            "sequence_id long, offset long",
        )
    )
