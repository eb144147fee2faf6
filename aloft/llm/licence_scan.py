"""Licence notices in texts, by Dice coefficient over word bigrams.

Texts and templates become lower-case words without punctuation, so line
breaks and comment marks don't matter.  A stretch of text as long as a template
is compared with it: ``2 * shared / (a + b)`` over sets of word bigrams.  For a
coefficient of at least ``t``, the text must hold ``t / (2 - t)`` of the
template's bigrams, which rules out most texts and templates before any
stretch is compared.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.common import read_table

MIN_DICE = 0.8

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")

# Short notices and texts of common licences.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def words(text: Column) -> Column:
    """Lower-case words and numbers of a text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once; otherwise each mention would repeat the work."""
    return F.element_at(F.transform(F.array(value), use), 1)


def bigrams(words: Column) -> Column:
    """Hashes of a list's word bigrams, in order; empty for less than two words."""
    return let(words, lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))


def known_templates(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> list[tuple[str, int, list[int]]]:
    """Licence, number of bigrams and distinct bigrams of each template that has any, those with the rarest-looking words first."""
    listed = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "i int, licence string, t string")
    rows = listed.select("i", "licence", words(F.col("t")).alias("words")).withColumn("grams", bigrams(F.col("words")))
    known = []
    for r in rows.orderBy("i").collect():
        letters = {g: len(a) + len(b) for g, a, b in zip(r.grams, r.words, r.words[1:])}
        known.append((r.licence, len(r.grams), sorted(letters, key=lambda g: (-letters[g], g))))
    return [k for k in known if k[2]]


def licence_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, doc_id: str = "doc_id",
                    text: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """One row per document and licence found in it: ``doc_id``, ``licence``, ``dice`` and the matching ``notice``.

    Every stretch that begins with a template's bigram and has its length is
    compared with it.  Where stretches overlap, the one that shares most bigrams
    counts, then the higher coefficient, then the earlier template.  ``notice`` is the best
    stretch in lower-case words; ties go to the first in alphabetical order.  Null and empty texts hold none.
    Documents that share an id are reported together.
    """
    known = known_templates(docs.sparkSession, templates)
    if not known:
        return docs.select(F.col(doc_id).alias("doc_id"), F.lit("").alias("licence"), F.lit(0.0).alias("dice"),
                           F.lit("").alias("notice")).where("false")
    least = [math.ceil(min_dice / (2 - min_dice) * len(grams) - 1e-9) for _, _, grams in known]
    # A text without any of these bigrams lacks too many of each template.
    telling = {g for (_, _, grams), n in zip(known, least, strict=True) for g in grams[:len(grams) - n + 1]}
    longest = max(size for _, size, _ in known)
    step = 4 * longest
    texts = docs.where(F.length(text) > 0).select(F.col(doc_id).alias("doc_id"), words(F.col(text)).alias("words")) \
        .where(F.arrays_overlap(bigrams(F.col("words")), F.lit(np.array(sorted(telling)))))
    # Blocks bound the work on a long text; each sees all stretches that overlap its own.
    blocks = texts.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((F.size("words") - 1) / step).cast("int")), lambda b: F.struct(
            F.when(b > 0, longest).otherwise(0).alias("own"),
            F.slice("words", F.greatest(b * step - longest, F.lit(0)) + 1, step + 3 * longest + 1).alias("words")))).alias("b"))
    licences, sizes = F.lit([licence for licence, _, _ in known]), F.lit([size for _, size, _ in known])
    grams_of, least = F.array(*(F.lit(np.array(grams)) for _, _, grams in known)), F.lit(least)

    def stretches(grams: Column, template: Column) -> Column:
        wanted, size = F.get(grams_of, template), F.get(sizes, template)

        def compare(place: Column) -> Column:
            return let(F.slice(grams, place + 1, size), lambda s: let(F.size(F.array_intersect(s, wanted)), lambda shared: F.struct(
                shared.alias("shared"), (2 * shared / (F.size(F.array_distinct(s)) + F.size(wanted))).alias("dice"),
                (-template).alias("order"), place.alias("low"), (place + size).alias("high"),
                F.get(licences, template).alias("licence"))))

        starts = F.filter(F.sequence(F.lit(0), F.size(grams) - 1), lambda i: F.array_contains(wanted, F.get(grams, i)))
        return F.filter(F.transform(starts, compare), lambda m: m.dice >= min_dice)

    def best(found: Column) -> Column:
        return F.filter(found, lambda m: (m.low >= F.col("b.own")) & (m.low < F.col("b.own") + step) & ~F.exists(
            found, lambda o: (o.low <= m.high) & (m.low <= o.high) & (o.licence != m.licence) & (
                F.struct(o.shared, o.dice, o.order) > F.struct(m.shared, m.dice, m.order))))

    def notices_in(grams: Column) -> Column:
        possible = F.filter(F.sequence(F.lit(0), F.lit(len(known) - 1)), lambda t: F.size(
            F.array_intersect(grams, F.get(grams_of, t))) >= F.get(least, t))
        return let(F.flatten(F.transform(possible, lambda t: stretches(grams, t))), best)

    notices = blocks.select("doc_id", "b.words", F.explode(let(bigrams(F.col("b.words")), notices_in)).alias("m")).select(
        "doc_id", "m.licence", "m.dice",
        F.array_join(F.slice("words", F.col("m.low") + 1, F.col("m.high") - F.col("m.low") + 1), " ").alias("notice"))
    return notices.groupBy("doc_id", "licence").agg(
        F.max("dice").alias("dice"), F.min_by("notice", F.struct(-F.col("dice"), "notice")).alias("notice"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents table."""
    return licence_notices(read_table(spark, tables_dir, "documents"))
