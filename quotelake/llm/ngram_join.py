"""Exact Jaccard join on word n-grams with token-combination prefixes.

Two texts link if the sets of their five-word shingles are similar enough.  Take all
shingles in one order, rare ones first.  Texts that link share a shingle among the
first few of each, unless those are frequent: a line found in thousands of texts says
little.  So where a prefix reaches frequent shingles it is extended, and those are
indexed in pairs within small classes; a text has one more shingle in its prefix for
each class, so that no link is lost.  Candidates are then verified on whole sets.

Texts with equal sets are one class, and classes are what is indexed and compared.
Groups of near copies need only enough links to connect them: each index entry is
first compared with its most central member, and only members that are still apart
afterwards are compared with one another, large entries in blocks of sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.text_blocks import TextBlock, mix, text_blocks, windows
from quotelake.session import SHUFFLE_CLEANUP_CONF, free_work_table, new_work_dir, session_conf

SHINGLE_WORDS = 5
# A shingle in this many texts is frequent.  The list of frequent shingles goes to all
# tasks; if it were longer than FREQUENT_LIST, only the most frequent of them count.
FREQUENT = 16
FREQUENT_LIST = 1 << 20
CELL_BITS = 32
# Frequent shingles of a text that share a class, on average over its whole set.
CLASS_SIZE = 16
BROADCAST_IDS = 1 << 21
# Index entries are brought together in so many parts, one after another: most entries
# belong to one text alone, and so only a part of them takes up disk and memory at a time.
ENTRY_PARTS = 4
# Members of an index entry are compared pair by pair up to this number, and in blocks
# of sets beyond it.
FEW_MEMBERS = 16
BLOCK_SETS = 200
MATRIX_COLUMNS = 1 << 14
# Rows and bytes that a Python worker gets at a time; whole texts and sets can be large.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def shingle_sets(block: TextBlock) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as hashes in order; a text with fewer words
    has one shingle, its whole sequence, and one without words has none."""
    starts, ends, rows = block.words()
    words = block.hashes(starts, ends, lower=True)
    shingles = windows(words, SHINGLE_WORDS)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
        else:
            yield windows(words[a:b], b - a) + np.uint64(b - a) if b > a else words[:0]


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, block in text_blocks(texts):
        yield from shingle_sets(block)


def _cells(batches, range_bits: int) -> Iterator[pa.RecordBatch]:
    """Shingles of many texts by range of their first bits, the next 32 bits of each."""
    for batch in batches:
        for _, block in text_blocks(batch.column(0)):
            found = np.sort(np.concatenate(list(shingle_sets(block))))
            ranges = np.searchsorted(found >> np.uint64(64 - range_bits), np.arange((1 << range_bits) + 1))
            cells = (found >> np.uint64(64 - range_bits - CELL_BITS)).astype(np.uint32)
            parts = [cells[a:b].tobytes() for a, b in zip(ranges[:-1], ranges[1:], strict=True)]
            yield pa.record_batch(
                [pa.array(np.arange(len(parts))), pa.array(parts, pa.binary())], names=["range", "cells"]
            )


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """First bits of all frequent shingles in order, the number of texts that have each,
    and how many bits those are.  Every shingle of every text is counted."""
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(6, min(16, (partitions - 1).bit_length()))

    def count(table: pa.Table) -> pa.Table:
        cells = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in table["cells"].combine_chunks()])
        cells, counts = np.unique(cells, return_counts=True)
        cells, counts = cells[counts >= FREQUENT].astype(np.int64), counts[counts >= FREQUENT]
        return pa.table({"cell": (table["range"][0].as_py() << CELL_BITS) + cells, "texts": counts})

    counted = (
        documents.select(F.col("text").cast("string"))
        .mapInArrow(lambda batches: _cells(batches, range_bits), "range long, cells binary")
        .groupBy("range")
        .applyInArrow(count, "cell long, texts long")
    )
    path = new_work_dir(spark, "frequent-shingles")
    counted.write.parquet(path)
    top = spark.read.parquet(path).orderBy(F.desc("texts"), "cell").limit(FREQUENT_LIST).toPandas()
    top = top.sort_values("cell")
    return top["cell"].to_numpy(np.uint64), top["texts"].to_numpy(np.int64), range_bits + CELL_BITS


def _size_classes() -> np.ndarray:
    """Sizes at which classes begin; sizes of linked sets lie in one class or in two
    neighbouring ones, as they differ by a third at most."""
    found = [1]
    while found[-1] < 1 << 40:
        found.append(found[-1] * 4 // 3 + 1)
    return np.array(found)


SIZE_CLASSES = _size_classes()


def _pair_entries(frequent: np.ndarray, needed: int, size_class: int) -> np.ndarray:
    """Index entries for pairs of frequent shingles, given in order, for one size class.

    Shingles are dealt to classes by hash.  The first of each class adds nothing to the
    prefix, since two texts may share one without sharing a pair."""
    classes = max(1, int(SIZE_CLASSES[size_class]) // CLASS_SIZE)
    own = mix(frequent) % np.uint64(classes)
    adds = np.ones(len(own), dtype=np.int64)
    adds[np.unique(own, return_index=True)[1]] = 0
    length = int(np.searchsorted(np.cumsum(adds), needed)) + 1
    own, frequent = own[:length], frequent[:length]
    a, b = np.triu_indices(len(own), 1)
    same = own[a] == own[b]
    low, high = np.minimum(frequent[a], frequent[b]), np.maximum(frequent[a], frequent[b])
    return mix(mix(low[same]) + high[same] + np.uint64(size_class))


def index_entries(shingles: np.ndarray, cells: np.ndarray, texts: np.ndarray, bits: int) -> np.ndarray:
    """Entries under which one set is indexed, for a similarity of three quarters."""
    size = len(shingles)
    if size < 2:
        return shingles[:0]  # only an equal set can link
    needed = size - -(-3 * size // 4) + 1
    own = shingles >> np.uint64(64 - bits)
    at = np.minimum(np.searchsorted(cells, own), max(len(cells) - 1, 0))
    common = cells[at] == own if len(cells) else np.zeros(size, dtype=bool)
    rare = shingles[~common][:needed]
    if len(rare) == needed:
        return rare
    frequent = shingles[common][np.argsort(texts[at[common]], kind="stable")]
    first = int(np.searchsorted(SIZE_CLASSES, size, "right")) - 1
    pairs = [_pair_entries(frequent, needed - len(rare), first + k) for k in (0, 1)]
    return np.concatenate([rare, *pairs])


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit hash of a whole set."""
    return int(mix(np.array([mix(shingles).sum(), np.bitwise_xor.reduce(shingles)])).sum().astype(np.int64))


def _cell_counts(shingles: np.ndarray) -> bytes | None:
    """How many shingles fall in each of about half as many cells, one byte each."""
    cells = 1 << max(4, (len(shingles) // 2).bit_length())
    counts = np.bincount((mix(shingles) % np.uint64(cells)).astype(np.int64), minlength=cells)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def _most_shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """The most shingles that two sets can share, from their cell counts.  The finer
    counts are added up to as many cells as the others have."""
    found = []
    for pair in zip(left, right, strict=True):
        if not (pair[0].is_valid and pair[1].is_valid):
            found.append(None)
            continue
        a, b = sorted((np.frombuffer(x.as_buffer(), np.uint8).astype(np.int64) for x in pair), key=len)
        found.append(int(np.minimum(a, b.reshape(-1, len(a)).sum(axis=0)).sum()))
    return pa.array(found, pa.int64())


def _index(batches, cells, texts, bits: int) -> Iterator[pa.RecordBatch]:
    """The set of each text and what it is indexed under.  Of copies within a partition
    only the first is indexed, so that many copies don't meet in one task later."""
    indexed: set[int] = set()
    for batch in batches:
        for row, block in text_blocks(batch.column(1)):
            sizes, ids, counts, entries = [], [], [], []
            named = batch.column(0).slice(row, len(block)).is_valid().to_pylist()
            for shingles, has_id in zip(shingle_sets(block), named, strict=True):
                set_id = _set_id(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                ids.append(set_id)
                counts.append(_cell_counts(shingles) if len(shingles) else None)
                if has_id and set_id not in indexed:
                    entries.append(index_entries(shingles, cells, texts, bits).view(np.int64))
                    indexed.add(set_id)
                else:
                    entries.append(np.zeros(0, dtype=np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(entries)))
            yield pa.record_batch(
                [
                    batch.column(0).slice(row, len(block)),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(counts, pa.binary()),
                    lists,
                ],
                names=["doc_id", "n_shingles", "set_id", "cells", "entries"],
            )


def _shared(batches) -> Iterator[pa.RecordBatch]:
    """Index entries that several sets have, from a partition that holds all rows of
    its entries."""
    columns = [[np.zeros(0, np.int64)] for _ in range(3)]
    for batch in batches:
        for column, part in zip(columns, batch.columns, strict=True):
            column.append(part.to_numpy())
    entry, set_id, size = map(np.concatenate, columns)
    order = np.lexsort((set_id, entry))
    entry, set_id, size = entry[order], set_id[order], size[order]
    new = np.ones(len(entry), dtype=bool)
    new[1:] = (entry[1:] != entry[:-1]) | (set_id[1:] != set_id[:-1])
    entry, set_id, size = entry[new], set_id[new], size[new]
    _, run, members = np.unique(entry, return_inverse=True, return_counts=True)
    members = members[run] if len(entry) else members
    keep = members > 1
    yield pa.record_batch(
        [pa.array(c[keep]) for c in (entry, set_id, size, members)],
        names=["entry", "set_id", "size", "members"],
    )


def _intersection(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(left, right, strict=True):
        both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)])
        both.sort()
        found.append(int(np.count_nonzero(both[1:] == both[:-1])))
    return pa.array(found, pa.int64())


def _similar_sizes(a: str, b: str) -> Column:
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def _stored_sets(wanted: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """`set_id` and `shingles` of the wanted sets, built again from one text each.

    The ids that pick those texts are sent to all tasks where they are few, and joined
    by a shuffle otherwise."""
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "compared-sets")
    chosen = sets.join(wanted.distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("chosen"))
    chosen.write.parquet(f"{path}/ids")
    chosen = spark.read.parquet(f"{path}/ids")
    if chosen.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)

    def build(ids: pa.Array, texts: pa.Array) -> pa.Array:
        # An id may have several texts; only the one with this set counts.
        found = zip(ids.to_pylist(), _sets(texts), strict=True)
        return pa.array([s.tobytes() if len(s) and _set_id(s) == i else None for i, s in found], pa.binary())

    texts = documents.join(chosen, F.col("doc_id") == F.col("chosen"))
    built = texts.select("set_id", F.arrow_udf(build, "binary")("set_id", "text").alias("shingles"))
    # Filtered only when read: a filter on `built` would build every set a second time, in
    # a second Python worker of the same task.
    built.write.parquet(f"{path}/sets")
    stored = spark.read.parquet(f"{path}/sets").where("shingles is not null")
    repeated = stored.groupBy("set_id").count().where("count > 1")
    return stored if repeated.isEmpty() else stored.dropDuplicates(["set_id"])


def verified_links(pairs: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the `pairs` (`a`, `b`) of set ids whose sets are similar enough.

    Most candidates share a few shingles and no more.  Small counts, which bound what two
    sets can share, rule those out before whole sets are built and moved."""
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "compared-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    counts = sets.join(wanted, "set_id").groupBy("set_id").agg(
        F.first("cells").alias("cells"), F.first("n_shingles").alias("size")
    )
    for side in ("a", "b"):
        own = counts.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("cells", "size")))
        pairs = pairs.join(own, side)
    most = F.arrow_udf(_most_shared, "long")("cells_a", "cells_b")
    union = F.col("size_a") + F.col("size_b") - F.col("most")
    possible = F.col("most").isNull() | (100 * F.col("most") >= 75 * union)
    pairs.withColumn("most", most).where(possible).select("a", "b").write.parquet(path)
    pairs = spark.read.parquet(path)
    found = _stored_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), documents, sets)
    left = found.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = found.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    both = F.arrow_udf(_intersection, "long")("left", "right")
    union = (F.length("left") + F.length("right")) / 8 - F.col("both")
    return (
        pairs.join(left, "a").join(right, "b").withColumn("both", both).where(100 * F.col("both") >= 75 * union)
    ).select("a", "b")


def _links_between(table: pa.Table) -> pa.Table:
    """Links among the sets of two blocks, as few as connect what they connect."""
    ids = table["set_id"].to_numpy()
    order = np.argsort(ids)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
    sizes = np.array([len(s) for s in sets])
    owner, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    kept = counts[column] > 1
    _, column = np.unique(column[kept], return_inverse=True)
    owner, both = owner[kept], np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, MATRIX_COLUMNS):
        part = (column >= first) & (column < first + MATRIX_COLUMNS)
        has = np.zeros((len(sets), MATRIX_COLUMNS), dtype=np.float32)
        has[owner[part], column[part] - first] = 1
        both += has @ has.T
    linked = 100 * both >= 75 * (sizes[:, None] + sizes - both)
    links, left = [], set(order.tolist())
    while left:
        start = next(k for k in order.tolist() if k in left)
        left.discard(start)
        reached = [start]
        for node in reached:
            for other in np.flatnonzero(linked[node]).tolist():
                if other in left:
                    left.discard(other)
                    reached.append(other)
                    links.append((min(ids[node], ids[other]), max(ids[node], ids[other])))
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_in_crowds(
    shared: DataFrame, components: DataFrame, documents: DataFrame, sets: DataFrame
) -> DataFrame:
    """Links within index entries of many members that are not all connected yet.

    Entries with common members form a crowd, such as the near copies of one text.
    Its sets are dealt to blocks in order of their components, and blocks are compared
    with each other unless one component holds both.  So there is a row for each set
    and block, never one for each pair of sets."""
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "crowds")
    apart = _apart(shared, components)
    star = F.min("set_id").over(Window.partitionBy("entry"))
    apart.select("set_id", "part", star.alias("star")).distinct().write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    crowds = connected_components(members.select(F.col("star").alias("a"), F.col("set_id").alias("b")))
    place = F.row_number().over(Window.partitionBy("crowd").orderBy("part", "set_id")) - 1
    members.select("set_id", "part").distinct().join(
        crowds.select(F.col("node").alias("set_id"), F.col("component").alias("crowd")), "set_id"
    ).withColumn("block", F.floor(place / BLOCK_SETS)).write.parquet(f"{path}/blocks")
    dealt = spark.read.parquet(f"{path}/blocks")
    blocks = dealt.groupBy("crowd", "block").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    other = blocks.select("crowd", *(F.col(c).alias(f"other_{c}") for c in ("block", "low", "high")))
    compared = (
        blocks.join(other, "crowd")
        .where("block <= other_block and least(low, other_low) != greatest(high, other_high)")
        .select(
            "crowd",
            F.struct("block", "other_block").alias("blocks"),
            F.explode(F.array_distinct(F.array("block", "other_block"))).alias("block"),
        )
    )
    return (
        compared.join(dealt, ["crowd", "block"])
        .join(_stored_sets(dealt.select("set_id"), documents, sets), "set_id")
        .select("crowd", "blocks", "set_id", "shingles")
        .groupBy("crowd", "blocks")
        .applyInArrow(_links_between, "a long, b long")
    )


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Each member of an index entry with the most central one, whose entries have the
    most members on average."""
    weights = shared.groupBy("set_id").agg(F.avg("members").alias("weight"))
    entry = Window.partitionBy("entry")
    central = F.max(F.struct("weight", "set_id", "size")).over(entry)
    return (
        shared.join(weights, "set_id")
        .withColumn("central", central)
        .where((F.col("central.set_id") != F.col("set_id")) & _similar_sizes("size", "central.size"))
        .select(F.least("set_id", "central.set_id").alias("a"), F.greatest("set_id", "central.set_id").alias("b"))
        .distinct()
    )


def _apart(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Members, with their component as `part`, of entries that have several."""
    entry = Window.partitionBy("entry")
    return (
        shared.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("entry", "set_id", "size", F.coalesce("component", "set_id").alias("part"))
        .withColumn("apart", F.min("part").over(entry) != F.max("part").over(entry))
        .where("apart")
    )


def _pairs_apart(shared: DataFrame, components: DataFrame) -> DataFrame:
    """All pairs of members of an index entry that are still in different components."""
    labelled = _apart(shared, components)
    other = labelled.select("entry", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "size", "part")))
    return (
        labelled.join(other, "entry")
        .where((F.col("set_id") < F.col("other_set_id")) & (F.col("part") != F.col("other_part")))
        .where(_similar_sizes("size", "other_size"))
        .select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` reachable over
    links of similarity 0.75 or more, for every row.

    Texts without words link with nothing and are components of their own, as are rows
    with a null id.  Repeated rows get equal results.  Only `doc_id` and `text` are
    read; an empty table gives an empty result."""
    with session_conf(documents.sparkSession, SMALL_BATCHES | SHUFFLE_CLEANUP_CONF):
        return _groups(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))


def _groups(documents: DataFrame) -> DataFrame:
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "ngram-join")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    frequent = spark.sparkContext.broadcast(frequent_shingles(documents))
    indexed = stored(
        documents.mapInArrow(
            lambda batches: _index(batches, *frequent.value),
            "doc_id long, n_shingles long, set_id long, cells binary, entries array<long>",
        ),
        "index",
    )
    sets = stored(indexed.select("doc_id", "n_shingles", "set_id", "cells"), "sets")
    entries = indexed.where("doc_id is not null").select(F.explode("entries").alias("entry"), "set_id", "n_shingles")
    for part in range(ENTRY_PARTS):
        stored(
            entries.where(F.pmod("entry", F.lit(ENTRY_PARTS)) == part)
            .repartition("entry")
            .mapInArrow(_shared, "entry long, set_id long, size long, members long"),
            f"shared/part={part}",
        )
    free_work_table(spark, f"{folder}/index")
    shared = spark.read.parquet(f"{folder}/shared").drop("part")
    first = stored(_central_pairs(shared), "central-pairs")
    links = stored(verified_links(first, documents, sets), "central-links")
    few, connected = F.col("members") <= FEW_MEMBERS, connected_components(links)
    apart = _pairs_apart(shared.where(few), connected).join(first, ["a", "b"], "left_anti")
    links = links.union(stored(verified_links(stored(apart, "other-pairs"), documents, sets), "other-links"))
    crowded = links_in_crowds(shared.where(~few), connected_components(links), documents, sets)
    links = links.union(stored(crowded, "crowd-links"))
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    grouped = stored(
        sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "grouped"
    )
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
