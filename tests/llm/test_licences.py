from __future__ import annotations

import re
import textwrap

import pytest

from sensorfeed.llm.licences import NOTICES, scan_licences
from tests.llm.made_texts import corpus

SCHEMA = "doc_id long, text string"

#: What the published licence texts begin with.
OPENINGS = {
    "MIT": 'MIT License\n\nCopyright (c) <year> <copyright holders>\n\nPermission is hereby granted, free of charge, to any '
           'person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the '
           "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
           "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
           "furnished to do so, subject to the following conditions:",
    "BSD": "Copyright (c) <year>, <owner>\n\nRedistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain "
           "the above copyright notice, this list of conditions and the following disclaimer.",
    "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, "
                  "REPRODUCTION, AND DISTRIBUTION",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc. "
               "<https://fsf.org/>\nEveryone is permitted to copy and distribute verbatim copies of this license document, "
               "but changing it is not allowed.",
}


def split(text):
    return [x for x in re.split(r"[\W_]+", (text or "").lower()) if x]


def pairs(w):
    return set(zip(w, w[1:], strict=False))


def expected_licences(rows, threshold=0.8):
    """Every notice laid over every place of every text."""
    out = {}
    for doc, text in rows:
        w, found = split(text), []
        for licence, notice in NOTICES:
            t = split(notice)
            for start in range(1 - len(t), len(w)):
                a, b = pairs(w[max(start, 0):start + len(t)]), pairs(t)
                if 2 * len(a & b) >= threshold * (len(a) + len(b)) - 1e-9:
                    found.append((2 * len(a & b) / (len(a) + len(b)), licence, max(start, 0), start + len(t)))
        best = {}
        for score, licence, start, end in found:
            for word in range(start, end):
                best[word] = min(best.get(word, (0, "")), (-score, licence))
        for score, licence, start, end in found:
            if sum(best[word] == (-score, licence) for word in range(start, end)) * 2 >= end - start:
                out[doc, licence] = max(out.get((doc, licence), 0), score)
    return out


def test_licences_equal_a_comparison_at_every_place(spark):
    rows = corpus(6, 40)
    for i, (_, notice) in enumerate(NOTICES):
        w, other = notice.split(), NOTICES[i - 3][1]
        rows += [(2000 + 5 * i, f"some text\n{notice.upper()}\nmore of it\n{notice}"), (2001 + 5 * i, " ".join(w[:-1])),
                 (2002 + 5 * i, " ".join(w[: len(w) // 2])), (2003 + 5 * i, f"Note: {notice} {other} Thanks"),
                 (2004 + 5 * i, " ".join([*w[:4], "indeed", *w[4:], "and so on"]))]
    made = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, size int")
    got = {(r["doc_id"], r["licence"]): round(r["similarity"], 9) for r in scan_licences(made.union(made.limit(50))).collect()}
    assert got == {k: round(s, 9) for k, s in expected_licences(rows).items()}
    assert scan_licences(made.limit(0)).count() == 0


@pytest.mark.parametrize("width", [70, 10**6])
def test_published_texts_wrapped_and_on_one_line(spark, width):
    rows = [(i, "Some words before. " * 300 + textwrap.fill(text, width)) for i, text in enumerate(OPENINGS.values())]
    got = {(r["doc_id"], r["licence"], r["first_word"] >= 900) for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(i, licence, True) for i, licence in enumerate(OPENINGS)}


def test_similar_notices_are_told_apart(spark):
    texts = ["Copyright (c) 2024 Jane Doe. All rights reserved.", "This work is licensed under the GNU Lesser General Public License, version 3.",
             "Licensed under CC BY-NC 4.0. Released under the MIT License.", "All rights to the reserved seats", None]
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    assert sorted((r["doc_id"], r["licence"]) for r in found.collect()) == [
        (0, "Proprietary"), (1, "LGPL-3.0"), (2, "CC-BY-NC-4.0"), (2, "MIT")]


def test_rows_without_id_are_reported_together(spark):
    rows = [(None, "Released under the MIT License."), (None, "All rights reserved."), (None, ""), (7, None)]
    found = scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["licence"], r["similarity"]) for r in found) == [(None, "MIT", 1.0), (None, "Proprietary", 1.0)]
