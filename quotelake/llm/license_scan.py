"""Licences of files: stated in the file, or inherited from the nearest directory.

Lines of a file, and passages of neighbouring lines, are compared with licence notices
by the cosine of their TF-IDF vectors.  Notices of related licences differ in few words,
such as a version, so a text must also hold the words that set a notice apart from
similar ones.  A file without a notice takes the licence of the nearest directory above
it that has a licence file, found by joining paths.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text_blocks import IN_LINE, TextBlock, text_blocks
from quotelake.session import new_work_dir

# Name, version and date of the GNU licences.
GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
GNU_NOTICES = (
    "This work is licensed under the {name}, version {version}",
    "{name} Version {version}, {date}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version",
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Notices as files carry them, by licence.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "MIT": (
        "MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "ISC": (
        "ISC License",
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "Licensed under the Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "BSD-2-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        "contributors may be used to endorse or promote products derived from",
    ),
    **{
        licence: tuple(notice.format(name=name, version=version, date=date) for notice in GNU_NOTICES)
        for licence, (name, version, date) in GNU_LICENCES.items()
    },
    **{
        f"CC-{short}-4.0": (f"Licensed under CC {short} 4.0", f"Creative Commons {long} 4.0 International")
        for short, long in CREATIVE_COMMONS.items()
    },
    "all-rights-reserved": ("All rights reserved",),
}
# A file that states both has the second licence: it adds terms to the first.
EXTENDED_BY = {"BSD-2-Clause": "BSD-3-Clause"}
# Says nothing about use, so any licence in the same file decides.
RESERVED = "all-rights-reserved"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([._-].*)?$"
LEAST_COSINE = 0.7
# Lines belong to a passage if terms of notices make up this share of their weight.
NOTICE_SHARE = 0.4
# Line frequencies are counted for groups of terms, so their number has a bound.
TERM_GROUPS = 1 << 18
# Terms found in fewer than one of so many lines weigh alike.  A notice beside a rare
# name then has the same cosine in a small and in a large corpus.
RAREST = 1000

_TERM = np.zeros(256, dtype=bool)
_TERM[list(b"0123456789")] = True
_TERM[ord("A") : ord("Z") + 1] = _TERM[ord("a") : ord("z") + 1] = _TERM[0x80:] = True


class Notices:
    """The notices' terms, how often each notice has them, and which it can't do without.

    Every licence also has the notice that names it by its SPDX identifier."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]]):
        self.licences = list(notices)
        texts = [(k, text) for k, name in enumerate(notices) for text in (*notices[name], f"SPDX-License-Identifier: {name}")]
        self.licence = np.array([k for k, _ in texts])
        parts = [term_hashes(block) for _, block in text_blocks(pa.array([text for _, text in texts]))]
        self.terms = np.unique(np.concatenate([terms for terms, _, _ in parts]))
        self.counts = np.zeros((len(texts), len(self.terms)))
        row = 0
        for terms, _, bounds in parts:
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                np.add.at(self.counts[row], np.searchsorted(self.terms, terms[a:b]), 1)
                row += 1
        units = self.counts / np.linalg.norm(self.counts, axis=1)[:, None]
        rivals = (units @ units.T >= LEAST_COSINE) & (self.licence[:, None] != self.licence)
        has = self.counts > 0
        self.telling = np.stack([own & ~has[others].all(axis=0) for own, others in zip(has, rivals, strict=True)])

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Place of each term among the notices' terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)


def term_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case terms (letters and digits), where each begins, and terms before each row."""
    starts, ends, rows = block.spans(_TERM)
    return block.hashes(starts, ends, lower=True), starts, rows


def _group(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(TERM_GROUPS)).astype(np.int64)


def _term_lines(batches) -> Iterator[pa.RecordBatch]:
    """Lines that have a term of each group, and as group -1 all lines, of one task."""
    lines_with, lines = np.zeros(TERM_GROUPS, dtype=np.int64), 0
    for batch in batches:
        for _, block in text_blocks(batch.column(0)):
            terms, starts, _ = term_hashes(block)
            line_starts = block.spans(IN_LINE)[0]
            lines += len(line_starts)
            line = np.searchsorted(line_starts, starts, "right")
            lines_with += np.bincount(np.unique(line * TERM_GROUPS + _group(terms)) % TERM_GROUPS, minlength=TERM_GROUPS)
    found = np.flatnonzero(lines_with)
    yield pa.record_batch([pa.array([-1, *found]), pa.array([lines, *lines_with[found]])], names=["terms", "lines"])


def term_weights(files: DataFrame) -> np.ndarray:
    """Inverse line frequency of each group of terms over all texts."""
    counted = (
        files.select(F.col("text").cast("string"))
        .mapInArrow(_term_lines, "terms long, lines long")
        .groupBy("terms")
        .agg(F.sum("lines").alias("lines"))
        .toPandas()
        .set_index("terms")["lines"]
        .reindex(range(-1, TERM_GROUPS), fill_value=0)
        .to_numpy(dtype=float)
    )
    return 1 + np.log(np.minimum((counted[0] + 2) / (counted[1:] + 1), RAREST))


def _passages(line_starts, line_ends, owner, near) -> np.ndarray:
    """Number of the passage that each line belongs to: neighbouring lines of one file
    that are all near notices."""
    follows = np.zeros(len(near), dtype=bool)
    follows[1:] = near[:-1] & (owner[1:] == owner[:-1]) & (line_starts[1:] == line_ends[:-1] + 1)
    return np.cumsum(near & ~follows) - 1


def _compare(best, terms, units, owner, notices: Notices, weights: np.ndarray) -> None:
    """Raise `best`, the cosine of each file with each licence, to that of its units of
    text.  `units` has the unit of each term, `owner` the file of each unit."""
    distinct, number = np.unique(terms, return_inverse=True)
    pairs, tf = np.unique(units * len(distinct) + number, return_counts=True)
    unit, number = np.divmod(pairs, max(len(distinct), 1))
    value = tf * weights[_group(distinct)][number]
    length = np.sqrt(np.bincount(unit, value**2, len(owner)))
    place = notices.find(distinct)[number]
    known = place >= 0
    unit, value, place = unit[known], value[known], place[known]
    vectors = notices.counts * weights[_group(notices.terms)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    for vector, telling, licence in zip(vectors, notices.telling, notices.licence, strict=True):
        cosine = np.bincount(unit, value * vector[place], len(owner)) / length
        if telling.any():
            cosine[np.bincount(unit, telling[place], len(owner)) < telling.sum()] = 0
        np.maximum.at(best[:, licence], owner, cosine)


def _decide(best: np.ndarray, licences: list[str]) -> None:
    """Leave out licences that another one in the same file extends or replaces."""
    stated = best >= LEAST_COSINE
    for name, longer in EXTENDED_BY.items():
        if name in licences and longer in licences:
            best[stated[:, licences.index(longer)], licences.index(name)] = 0
    if RESERVED in licences:
        reserved = licences.index(RESERVED)
        best[np.delete(stated, reserved, axis=1).any(axis=1), reserved] = 0


def _own_licences(batches, notices: Notices, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block in text_blocks(batch.column(1)):
            terms, starts, _ = term_hashes(block)
            line_starts, line_ends, line_rows = block.spans(IN_LINE)
            owner = np.repeat(np.arange(len(block)), np.diff(line_rows))
            line = np.searchsorted(line_starts, starts, "right") - 1
            weight = weights[_group(terms)] ** 2
            total = np.bincount(line, weight, len(line_starts))
            near = np.bincount(line, weight * (notices.find(terms) >= 0), len(line_starts)) >= NOTICE_SHARE * total
            near &= total > 0
            best = np.zeros((len(block), len(notices.licences)))
            kept = near[line]
            for units in np.cumsum(near) - 1, _passages(line_starts, line_ends, owner, near):
                first = np.unique(units[near], return_index=True)[1]
                _compare(best, terms[kept], units[line[kept]], owner[near][first], notices, weights)
            _decide(best, notices.licences)
            score, chosen = best.max(axis=1), best.argmax(axis=1)
            names = [notices.licences[n] if c >= LEAST_COSINE else None for n, c in zip(chosen, score, strict=True)]
            yield pa.record_batch(
                [batch.column(0).slice(row, len(block)), pa.array(names, pa.string()), pa.array(np.round(score, 6))],
                names=["path", "own_licence", "cosine"],
            )


def scan_licences(files: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """`path`, `licence`, `origin`, `own_licence` and `cosine` for every row of `files`.

    `origin` is the file's own path, the directory whose licence file decides, or null
    where no licence is found.  Where a directory has several licence files the closest
    match decides, then the smallest name.  A null or empty text states no licence; a
    null path inherits none; repeated rows get equal results.  Only `path` and `text`
    are read."""
    spark, known = files.sparkSession, Notices(notices)
    weights, path = term_weights(files), new_work_dir(files.sparkSession, "own-licences")
    files.select(F.col("path").cast("string"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _own_licences(batches, known, weights), "path string, own_licence string, cosine double"
    ).write.parquet(path)
    name, directory = F.regexp_extract("path", r"([^/]*)$", 1), F.regexp_replace("path", r"/?[^/]*$", "")
    own = spark.read.parquet(path).withColumn("directory", directory)
    decided = (
        own.where(name.rlike(LICENCE_FILE) & F.col("own_licence").isNotNull())
        .groupBy(F.col("directory").alias("above"))
        .agg(F.min(F.struct((-F.col("cosine")).alias("less"), "path", "own_licence")).alias("file"))
        .select("above", F.col("file.own_licence").alias("inherited"))
    )
    # Each directory once, with every directory above it; the longest path is nearest.
    parts = F.split("directory", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (
        own.select("directory").where("directory is not null").distinct()
        .select("directory", above.alias("above"))
        .join(decided, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest"))
    )
    stated = F.col("own_licence").isNotNull()
    return own.join(nearest, "directory", "left").select(
        "path",
        F.coalesce("own_licence", "nearest.inherited").alias("licence"),
        F.when(stated, F.col("path")).otherwise(F.col("nearest.above")).alias("origin"),
        "own_licence",
        "cosine",
    )
