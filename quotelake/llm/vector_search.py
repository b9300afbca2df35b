"""Approximate nearest neighbours by multi-index hashing.

A rotation learned on a bounded sample turns vectors into 64-bit codes that keep
their angles.  Each block of vectors indexes its codes once for each of eight parts.
Two codes within a Hamming radius agree closely in at least one part, so probing every
part near the query's own finds all codes within the radius; their vectors are then
ranked by inner product.  Queries meet the rows in blocks, never as single pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
PARTS = 8
ROUNDS = 30
SAMPLE_QUERIES = 256
# Share of true neighbours in the sample that the radius must take in.
COVER = 0.99
QUERY_BLOCK = 2048
ROW_BLOCK = 16384

_SET_BITS = np.array([bin(k).count("1") for k in range(256)], dtype=np.uint8)
_BY_DISTANCE = [np.flatnonzero(_SET_BITS <= near).astype(np.uint8) for near in range(PARTS + 1)]


@dataclass
class BinaryCodes:
    """A learned rotation, the largest norm it allows for, and the search radius."""

    rotation: np.ndarray
    norm: float
    radius: int = BITS

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as eight bytes each.  One more coordinate evens out the norms of rows, so
        that the smallest angle to a query means the largest inner product."""
        squares = np.einsum("ij,ij->i", vectors, vectors)
        extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - squares, 0))
        return np.packbits(np.column_stack([vectors, extra]) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, norm: float, neighbours: int) -> BinaryCodes:
    """Rotate principal directions until codes lose least, then choose the radius."""
    squares = np.einsum("ij,ij->i", sample, sample)
    points = np.column_stack([sample, np.sqrt(np.maximum(norm**2 - squares, 0))])
    generator = np.random.default_rng(0)
    _, _, directions = np.linalg.svd(points, full_matrices=False)
    directions = directions[:BITS].T
    if directions.shape[1] < BITS:
        more = generator.standard_normal((points.shape[1], BITS - directions.shape[1]))
        directions = np.column_stack([directions, more / np.linalg.norm(more, axis=0)])
    projected = points @ directions
    turn, _ = np.linalg.qr(generator.standard_normal((BITS, BITS)))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0))
        turn = left @ right
    codes = BinaryCodes(directions @ turn, norm)
    queries = sample[:SAMPLE_QUERIES]
    distance = _SET_BITS[codes.encode(queries, True)[:, None] ^ codes.encode(sample)].sum(axis=2)
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :neighbours]
    codes.radius = int(np.quantile(np.take_along_axis(distance, nearest, 1), COVER, method="higher"))
    return codes


def _within(codes: np.ndarray, index, query: np.ndarray, radius: int) -> np.ndarray:
    """Rows of a block whose codes lie within the radius, found through its index."""
    near = _BY_DISTANCE[min(radius // PARTS, PARTS)]
    found = np.zeros(len(codes), dtype=bool)
    for part, (order, starts) in enumerate(index):
        for value in (near ^ query[part]).tolist():
            found[order[starts[value] : starts[value + 1]]] = True
    rows = np.flatnonzero(found)
    return rows[_SET_BITS[codes[rows] ^ query].sum(axis=1) <= radius]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def search_block(
    queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], codes: BinaryCodes, k: int
) -> tuple[list, list, list]:
    """The best `k` rows of a block for each query.  Where fewer lie within the radius,
    it grows until there are enough or all rows are in."""
    (query_ids, wanted), (ids, vectors) = queries, rows
    encoded, query_codes = codes.encode(vectors), codes.encode(wanted, True)
    index = []
    for part in encoded.T:
        order = np.argsort(part, kind="stable")
        index.append((order, np.searchsorted(part[order], np.arange(257))))
    found: tuple[list, list, list] = ([], [], [])
    for query_id, vector, code in zip(query_ids.tolist(), wanted, query_codes, strict=True):
        radius = codes.radius
        while True:
            near = _within(encoded, index, code, radius)
            near = near[ids[near] != query_id]
            if len(near) >= k or radius >= BITS:
                break
            radius = min(BITS, radius + PARTS)
        scores = (vectors[near] * vector).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found[0].extend([query_id] * len(best))
        found[1].extend(ids[near][best].tolist())
        found[2].extend(scores[best].tolist())
    return found


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int = 20, sample_rows: int = 10_000
) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of the `k` rows with the largest inner
    product found for each query, ties to the smaller `vec_id`.

    Every usable row is indexed; codes are learned on at most `sample_rows` of them.
    Rows with a null id, or whose vector is null, zero, of another length than the most
    common one or has null or non-finite components, take no part.  A row never finds
    rows with its own id, and repeated rows are found once.  No usable row or query
    gives an empty result."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), values.alias("embedding"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    rows = rows.dropDuplicates(["vec_id", "embedding"])
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    length = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    result = "query_id long, vec_id long, score double"
    if not length:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == length)
    most, count, queries = rows.agg(
        F.sqrt(F.max(squares)), F.count(F.lit(1)), F.count_if(F.coalesce("is_query", F.lit(False)))
    ).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toPandas()
    codes = learn_codes(np.array(sample["embedding"].tolist()), most, k)
    row_blocks, query_blocks = -(-count // ROW_BLOCK), max(1, -(-queries // QUERY_BLOCK))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return frame.select("vec_id", "embedding", number.alias(own)).withColumn(other, every)

    keys = ["query_block", "row_block"]
    asked = dealt(rows.where("is_query"), "query_block", query_blocks, "row_block", row_blocks)
    searched = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [(t["vec_id"].to_numpy(), _vectors(t["embedding"])) for t in (left, right) if len(t)]
        columns = search_block(*sides, codes, k) if len(sides) == 2 else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        names = ("query_id", "vec_id", "score")
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, kinds, strict=True)})

    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInArrow(search, result)
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))
    )
