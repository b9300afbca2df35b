"""How filters that run one after another share the documents they remove.

What a filter removes depends on the filters before it.  A document is removed by a set
of filters if it fails any of them, so the counts of documents by the filters they fail
give the removals of every set, and those give every order and step without running it.
Each filter's fair share of all removals, its Shapley value, is the solution of a least
squares problem over the sets of filters, solved here in exact fractions.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import new_work_dir

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: few words, few distinct words, many capital
    letters, symbols."""
    words = F.filter(F.split(text, WORD_BREAK), lambda word: word != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def removals(fails: np.ndarray, filters: int) -> np.ndarray:
    """Documents removed by each set of filters, sets numbered by their bits, from the
    documents that fail exactly each set."""
    sets = np.arange(1 << filters)
    return np.array([fails[(sets & chosen) != 0].sum() for chosen in sets], dtype=np.int64)


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations, in fractions."""
    rows = [[*row, value] for row, value in zip(matrix, right, strict=True)]
    for k in range(len(rows)):
        pivot = next(i for i in range(k, len(rows)) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [value / rows[k][k] for value in rows[k]]
        for i, row in enumerate(rows):
            if i != k and row[k]:
                rows[i] = [a - row[k] * b for a, b in zip(row, rows[k], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(removed: Sequence[int], filters: int) -> list[Fraction]:
    """The share of each filter in what all remove together.

    Shares are the additive values closest to the removals of all sets of filters, under
    the weights for which that solution is the Shapley value, and add up to the removals
    of all.  The last row and column of the equations hold that condition."""
    everything = (1 << filters) - 1
    if filters == 1:
        return [Fraction(int(removed[1]))]
    matrix = [[Fraction(0)] * filters + [Fraction(1)] for _ in range(filters)]
    matrix.append([Fraction(1)] * filters + [Fraction(0)])
    right = [Fraction(0)] * filters + [Fraction(int(removed[everything]))]
    for chosen in range(1, everything):
        size = chosen.bit_count()
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        members = [i for i in range(filters) if chosen >> i & 1]
        for i in members:
            right[i] += weight * int(removed[chosen])
            for j in members:
                matrix[i][j] += weight
    return solve(matrix, right)[:filters]


def audit_steps(names: str, fails: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """One row for each order and step: order, step number, and the `COUNTS`."""
    n = len(names)
    everything, total = (1 << n) - 1, int(fails.sum())
    removed, lost_good, lost_toxic = (removals(counts, n).tolist() for counts in (fails, good, toxic))
    summed = [int(share * factorial(n)) for share in shapley_values(removed, n)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, own in enumerate(order, start=1):
            after = before | 1 << own
            here = removed[after] - removed[before]
            rows.append(
                (
                    "".join(names[i] for i in order),
                    step,
                    total - removed[after],
                    here,
                    removed[1 << own] - here,
                    removed[everything] - removed[everything ^ 1 << own],
                    lost_good[after] - lost_good[before],
                    lost_toxic[after] - lost_toxic[before],
                    summed[own],
                )
            )
            before = after
    return rows


def failed_filters(documents: DataFrame, part: str, copies: str = "E") -> tuple[DataFrame, str]:
    """`doc_id`, `part` and `fails`, the filters that each document fails as bits, and
    the filters' names.

    The last filter, `copies`, fails texts that a smaller `doc_id` has too; rows without
    an id are never copies and have none.  The smallest id of each text is found by its
    hash, and rows meet it by hash and id, so copies of one text don't meet in one task."""
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "filtered")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    filters = text_filters(F.col("text"))
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", bits.alias("fails"), F.unhex(F.sha2("text", 256)).alias("hash")
    ).write.parquet(path)
    checked = spark.read.parquet(path)
    first = checked.where("doc_id is not null").groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (
        checked.join(first.withColumn("first", F.lit(True)), ["hash", "doc_id"], "left")
        .select("doc_id", "part", (F.col("fails") + F.when(copied, 1 << len(filters)).otherwise(0)).alias("fails")),
        "".join(filters) + copies,
    )


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes at each step of every order, for each value of `part`:
    `part`, `filter_order`, `step` and the `COUNTS`.

    `kept` and `removed` hold after and at this step.  `redundant` counts documents that
    fail its filter but were removed earlier, `unique_fails` those that fail no other.
    `good_lost` and `toxic_lost` count removed documents labelled so.  `shapley` is the
    filter's share of all removals times the number of orders, a whole number.

    Null texts are empty and a null part is the empty string.  Repeated rows count one by
    one; a document with several labels has each that any of them gives.  Without
    documents the result is empty."""
    failed, names = failed_filters(documents, part)
    known = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    one = lambda condition: F.sum(F.when(condition, 1).otherwise(0)).alias
    counted = (
        failed.join(known, "doc_id", "left")
        .groupBy("part", "fails")
        .agg(F.count(F.lit(1)).alias("documents"), one(F.col("good"))("good"), one(F.col("toxic"))("toxic"))
    )

    def steps(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 1 << len(names)), dtype=np.int64)
        counts[:, group["fails"]] = group[["documents", "good", "toxic"]].to_numpy().T
        found = pd.DataFrame(audit_steps(names, *counts), columns=["filter_order", "step", *COUNTS])
        found.insert(0, "part", group["part"].iloc[0])
        return found

    columns = ", ".join(f"{name} long" for name in COUNTS)
    return counted.groupBy("part").applyInPandas(steps, f"part string, filter_order string, step int, {columns}")
