"""Licence scan: passages of text compared with licence notices by the words they share.

Text and notices are normalised to lower-case words without punctuation, so line
ends and typography play no part.  A passage is as long as the notice it is compared with.
Their similarity is the Dice coefficient over the sets of word pairs: twice the common
ones, divided by the sum of both sizes.

A passage can only reach the threshold with most of a notice's pairs, so at least one of
any few is among them.  The most telling ones are those few: where one of them stands in a text, the
notice is laid with that pair in its place, and as far from it as edits can move it.  Texts without such a pair are never compared.

All of it is DataFrame expressions, evaluated by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Notices, titles and opening sentences by which common licences are recognised: (licence, text).
NOTICES = [
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Proprietary", "All rights reserved."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def _places(notices: DataFrame, threshold: float) -> DataFrame:
    """(first, second, place, notice, licence, length, template): the telling word pairs of each notice and where they stand.

    A passage at the threshold has at least ``t / (2 - t)`` of a notice's different pairs; so many are taken that
    it has one of them.  Long words and numbers tell most.
    """
    made = notices.select("licence", "notice", _words(F.col("notice")).alias("words")).where(F.size("words") > 1)
    made = made.select("licence", "notice", F.size("words").alias("length"), _pairs(F.col("words")).alias("all"))
    made = made.withColumn("template", F.array_distinct("all"))
    telling = F.array_sort(F.transform("template", lambda p: F.struct((-F.length(p)).alias("order"), p.alias("pair"))))
    few = F.floor(F.size("template") * (1 - threshold / (2 - threshold)) + 1e-9).cast("int") + 1
    made = made.withColumn("telling", F.slice(telling, 1, few)["pair"])
    placed = made.select("*", F.posexplode("all").alias("place", "pair")).where(F.array_contains("telling", F.col("pair")))
    # with words added or left out before it, also by the start of the text, a pair stands further on or back
    shift = F.floor((1 - threshold / (2 - threshold)) * F.col("length") + 1e-9).cast("int")
    placed = placed.withColumn("place", F.explode(F.sequence(
        F.greatest(F.col("place") - shift, F.lit(0)), F.least(F.col("place") + shift, F.col("length") - 2))))
    return placed.select(F.split("pair", " ")[0].alias("first"), F.split("pair", " ")[1].alias("second"),
                         "place", "notice", "licence", "length", "template").distinct()


def scan_licences(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """(doc_id, licence, similarity, first_word): the licences whose notices a document has.

    ``similarity`` is that of the best passage and ``first_word`` the number of words before it.  A notice that only
    resembles the text of a better one at the same place does not count; ties go to the first licence by name.
    Documents without a notice, and null or empty ones, give no row.  Repeated rows give one result;
    different texts under one doc_id, or without any, are searched one by one and reported together.
    """
    places = _places(documents.sparkSession.createDataFrame(notices, "licence string, notice string"), threshold)
    known = sorted({r["first"] for r in places.select("first").distinct().collect()})

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_id"), _words(F.col("text")).alias("words"))
    found = texts.select("*", F.posexplode("words").alias("at", "first")).where(F.col("first").isin(known))
    found = found.withColumn("second", F.get("words", F.col("at") + 1)).join(F.broadcast(places), ["first", "second"])
    found = found.withColumn("start", F.greatest(F.col("at") - F.col("place"), F.lit(0)))
    length = F.col("length") + F.least(F.col("at") - F.col("place"), F.lit(0))
    found = found.withColumn("passage", F.array_distinct(_pairs(F.slice("words", F.col("start") + 1, length))))
    common = F.size(F.array_intersect("passage", "template"))
    found = found.withColumn("similarity", 2.0 * common / (F.size("passage") + F.size("template")))
    found = found.where(F.col("similarity") >= threshold - 1e-9).select(
        "doc_id", "text_id", "notice", "licence", "start", "length", "similarity").distinct()

    # each word belongs to the best passage around it; a passage counts that has at least half of its own words
    words = found.withColumn("word", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)))
    best = Window.partitionBy("doc_id", "text_id", "word").orderBy(F.desc("similarity"), "licence")
    kept = words.withColumn("own", (F.rank().over(best) == 1).cast("int")).groupBy(*found.columns).agg(F.avg("own").alias("own"))
    return kept.where("own >= 0.5").groupBy("doc_id", "licence").agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), "start")).alias("best")).select(
        "doc_id", "licence", (-F.col("best.order")).alias("similarity"), F.col("best.start").alias("first_word"))
