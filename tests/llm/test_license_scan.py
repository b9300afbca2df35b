"""The licence scan on common headers, in corpora of different sizes, and against plain Python."""

import math
import random
import re
from collections import Counter

import pytest
from rows import prose

from quotelake.llm import license_scan

GNU = """{comment} This program is free software{mark} you can redistribute it and/or modify
{comment} it under the terms of the GNU {kind}General Public License as published by
{comment} the Free Software Foundation{mark} either version {version} of the License, or
{comment} (at your option) any later version.
{comment}
{comment} This program is distributed in the hope that it will be useful,
{comment} but WITHOUT ANY WARRANTY."""
BSD = """Copyright (c) 2020, Somebody. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice."""
HEADERS = {
    "GPL-2.0": GNU.format(comment="#", mark=";", kind="", version="2"),
    "GPL-3.0": GNU.format(comment=" *", mark=":", kind="", version="3"),
    "LGPL-2.1": GNU.format(comment="//", mark=";", kind="Lesser ", version="2.1"),
    "AGPL-3.0": GNU.format(comment="#", mark=":", kind="Affero ", version="3"),
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used "
    "to endorse or promote products derived from\n   this software without specific prior written permission.",
    "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
    " * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one. */",
    "MIT": "// SPDX-License-Identifier: MIT",
    "Apache-2.0": '# Copyright 2021 Somebody\n#\n# Licensed under the Apache License, Version 2.0 (the "License");',
    "LGPL-3.0": "# SPDX-License-Identifier: LGPL-3.0-or-later",
    "CC-BY-SA-4.0": "This text is licensed under CC BY-SA 4.0.",
    "all-rights-reserved": "All rights reserved.",
}
UNKNOWN = ["SPDX-License-Identifier: Zlib", "Released under the Sample License.", "the terms of the agreement", "", None]


@pytest.mark.parametrize("others", [0, 20_000])
def test_headers_name_the_right_licence(spark, others):
    rows = [(name, f"{prose(n, 40)}\n{text}\n\n{prose(n + 50, 40)}") for n, (name, text) in enumerate(HEADERS.items())]
    rows += [(f"unknown/{n}", text) for n, text in enumerate(UNKNOWN)]
    frame = spark.createDataFrame(rows, "path string, text string")
    words = spark.range(others).selectExpr("concat('other/', id)", "concat_ws(' ', 'the word', hex(id), 'of', hex(id * 7))")
    found = {r.path: r.own_licence for r in license_scan.scan_licences(frame.union(words)).where("path not like 'other/%'").collect()}
    assert found == {name: name for name in HEADERS} | {f"unknown/{n}": None for n in range(len(UNKNOWN))}


def _terms(text):
    return re.findall(r"[a-z0-9]+", text.lower())


def _cosine(a, b):
    return sum(a[t] * b.get(t, 0) for t in a) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))


def test_cosines_equal_those_of_plain_python(spark):
    """Files of one line, made up of words of notices and others."""
    notices = {name: license_scan.NOTICES[name] for name in ("MIT", "ISC", "GPL-2.0", "GPL-3.0", "CC-BY-4.0", "CC-BY-NC-4.0")}
    chosen, texts = random.Random(4), []
    for n in range(300):
        words = chosen.choice([t for group in notices.values() for t in group]).split()
        for _ in range(chosen.randrange(4)):
            words[chosen.randrange(len(words))] = chosen.choice(["sample", "3", "NC", "License", "x7"])
        texts.append(" ".join(words + prose(n, chosen.randrange(1, 4)).split()))
    frame = spark.createDataFrame(list(enumerate(texts)), "path string, text string")
    found = {int(r.path): r for r in license_scan.scan_licences(frame, notices).collect()}

    lines = Counter(t for text in texts for t in set(_terms(text)))
    weight = lambda t: 1 + math.log(min((len(texts) + 2) / (lines[t] + 1), license_scan.RAREST))
    flat = [(name, Counter(_terms(t))) for name, group in notices.items() for t in (*group, f"SPDX-License-Identifier: {name}")]
    weighted = lambda counts: {t: n * weight(t) for t, n in counts.items()}
    near = {
        n: [c for other, c in flat if other != name and _cosine(counts, c) >= license_scan.LEAST_COSINE]
        for n, (name, counts) in enumerate(flat)
    }
    stated = 0
    for n, text in enumerate(texts):
        counts = Counter(_terms(text))
        scores = [
            (_cosine(weighted(counts), weighted(notice)), name)
            for k, (name, notice) in enumerate(flat)
            if all(t in counts for t in notice if any(t not in other for other in near[k]))
        ]
        score, _ = max(scores, default=(0, None))
        best = {name for value, name in scores if abs(value - score) < 1e-9}
        if score >= license_scan.LEAST_COSINE:
            stated += 1
            assert abs(found[n].cosine - score) < 1e-5 and found[n].own_licence in best
        else:
            assert found[n].own_licence is None
    assert stated > 50
