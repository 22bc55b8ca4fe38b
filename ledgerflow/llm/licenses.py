"""License notices in documents, found line by line and across the seams of wrapped lines.

A logistic regression over hashed words and word pairs is trained on sentences that notices are made of, on notices of licenses outside the
list, and on ordinary paragraphs. What it takes for a notice must also contain a sentence or name of the family that it names.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Names, tags and sentences of public licenses, by family. None is longer than ``OVERLAP`` words.
PHRASES = {
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "you may not use this file except in compliance with the License", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause", "BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"],
    "Creative Commons": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC BY-NC-SA 3.0", "CC BY-ND 4.0", "CC0 1.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL": ["GNU General Public License, version 2", "GNU General Public License, version 3", "GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3", "it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0", "LGPLv3", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["MIT License", "MIT Licence", "SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software", "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED", "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM"],
    "MPL": ["Mozilla Public License, version 2.0", "Mozilla Public License", "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"],
}
OTHER = ["Example Public License, version 1.0", "a commercial license", "terms of use below", "house rules", "Sample Community License", "written permission only", "same terms as before", "a license of its own"]
#: Sentences that speak of licenses or permission without being notices.
ORDINARY = ["She asked for permission to leave early", "He lost his driving licence last summer", "They gave us permission to park here", "The pilot renewed her license in spring", "Without permission nobody enters the garden", "The museum asked who holds the copyright", "A fishing licence costs more this year", "You need a license to drive a bus"]
#: A notice of a license outside the list has one of these words.
MARKS = ["license", "licence", "licensed", "licenced", "copyright", "permission"]
OPENINGS = ["", "Licensed under", "Licensed under the", "Released under the", "Distributed under the", "Distributed under the terms of the", "This work is licensed under the", "This software is available under the", "Published under", "See the"]
#: Classes after the families: notices of other licenses, and everything else.
CLASSES = [*PHRASES, "unknown", "none"]
#: Ordinary paragraphs to learn from, drawn by hash.
BACKGROUND = 3000
#: Share of held-out notices that the acceptance level, set after training, lets through.
ACCEPTED = 0.95
#: Share of a phrase's word pairs that a paragraph must contain.
CONFIRMED = 0.75
FEATURES = 2**14
#: Long lines are read in windows of this many words, which share ``OVERLAP`` words with the next, so that each phrase is whole in one.
WINDOW, OVERLAP = 100, 25


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _pairs(words: Column) -> Column:
    """Neighbouring words joined by a space; the last word stands alone."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def _marked(words: Column) -> Column:
    return F.arrays_overlap(words, F.array(*map(F.lit, MARKS)))


def _with_features(rows: DataFrame) -> DataFrame:
    counted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    return counted.transform(rows.withColumn("terms", F.concat("words", _pairs(F.col("words")))))


def passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``words`` of every line, long ones in windows, with ``row`` (one number for each document row), ``key`` and ``place`` (line, from 0).

    A line that doesn't end a sentence may be wrapped. It has one more passage, the seam: its last words and the first ones of the two lines
    below. These stand in ``after`` too, which is null for other passages.
    """
    lines = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.split(text, "\n").alias("lines"))

    def below(line: Column, i: Column) -> Column:
        following = F.get("lines", i + 1)
        return F.when(line.rlike(r"[^\s.!?:;]\s*$") & following.rlike(r"\S"), F.concat_ws(" ", following, F.get("lines", i + 2)))

    # The outer forms add no check for empty arrays, which would split all texts once more.
    lines = lines.select("row", "key", F.explode_outer(F.transform("lines", lambda line, i: F.struct(i.alias("place"), line.alias("line"), below(line, i).alias("below")))).alias("l")).where(F.col("l.line").rlike(r"[\p{L}\p{N}]"))
    lines = lines.select("row", "key", "l.place", _words(F.col("l.line")).alias("all"), F.slice(_words(F.col("l.below")), 1, OVERLAP).alias("after"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - OVERLAP - 1, F.lit(0)), F.lit(WINDOW - OVERLAP))
    windows = F.transform(starts, lambda start: F.struct(F.slice("all", start + 1, WINDOW).alias("words"), F.lit(None).cast("array<string>").alias("after")))
    end = F.slice("all", F.greatest(F.size("all") - OVERLAP + 1, F.lit(1)), OVERLAP)
    seams = F.slice(F.array(F.struct(F.concat(end, "after").alias("words"), F.col("after"))), 1, F.when(F.size("after") > 0, 1).otherwise(0))
    return lines.select("row", "key", "place", F.inline_outer(F.concat(windows, seams)))


def _background(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Ordinary windows to learn from, numbered from 1, each with the words of others ``around`` it.

    They are those of lowest hash in a share of the documents that also follows from a hash.
    """
    share = min(1.0, 4 * BACKGROUND / max(documents.count(), 1))
    some = documents.where(F.pmod(F.xxhash64(key, text), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    usual = passages(some, key, text).where(~_marked(F.col("words"))).select("words").distinct()
    lowest = usual.orderBy(F.xxhash64("words"), "words").limit(BACKGROUND)
    order = Window.orderBy(F.xxhash64("words"), "words")
    around = F.flatten(F.collect_list("words").over(order.rowsBetween(1, 8)))
    return lowest.select("words", F.slice(around, 1, WINDOW).alias("around"), F.row_number().over(order).alias("number"))


def train(documents: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the lowest probability at which it is believed.

    Notices are learned alone and amid ordinary words. Every fourth is held out to set that level. The training table has a few thousand
    short rows at any size of the corpus.
    """
    phrases = [(p, i) for i, name in enumerate(PHRASES) for p in PHRASES[name]]
    phrases += [(p, CLASSES.index("unknown")) for p in OTHER]
    rows = [(f"{opening} {phrase}", float(label), (i + j) % 4 == 0) for i, (phrase, label) in enumerate(phrases) for j, opening in enumerate(OPENINGS)]
    rows += [(sentence, float(CLASSES.index("none")), False) for sentence in ORDINARY for _ in OPENINGS]
    notices = documents.sparkSession.createDataFrame([(i + 1, *row) for i, row in enumerate(rows)], "number int, notice string, label double, held_out boolean")
    notices = notices.withColumn("notice", _words(F.col("notice")))
    usual = stored(_background(documents, key, text).coalesce(1), "background")
    before = F.pmod("number", F.lit(5)) * 10
    amid = notices.join(usual, "number").withColumn("notice", F.concat(F.slice("around", F.lit(1), before), "notice", F.slice("around", F.lit(51), before)))
    notices = stored(notices.unionByName(amid.drop("words", "around")).withColumnRenamed("notice", "words").coalesce(1), "notices")
    none = usual.select("words").union(usual.select("around")).select("words", F.lit(float(CLASSES.index("none"))).alias("label"))
    learn = _with_features(notices.where("not held_out").select("words", "label").unionByName(none).coalesce(1)).select("features", "label")
    model = LogisticRegression(regParam=0.001, maxIter=40, family="multinomial").fit(learn)
    tried = model.transform(_with_features(notices.where("held_out"))).where("prediction = label")
    level = tried.select(F.array_max(vector_to_array("probability")).alias("p")).approxQuantile("p", [1 - ACCEPTED], 0.001)
    return model, level[0] if level else 1.0


def _phrase_terms(phrase: str) -> Column:
    single = re.findall(r"[^\W_]+", phrase.lower())
    return F.array(*map(F.lit, sorted({f"{a} {b}" for a, b in pairwise(single)} or set(single))))


def _likeness(terms: str) -> Column:
    """The largest share of a phrase of the family ``class`` that the column ``terms`` of words and pairs of neighbours contains."""
    families = F.array(*(F.array(*map(_phrase_terms, PHRASES[name])) for name in PHRASES))
    shares = F.transform(F.get(families, "class"), lambda phrase: F.size(F.array_intersect(F.col(terms), phrase)) / F.size(phrase))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def find_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each line and family of notices that begin there: ``key``, ``line`` (from 0), ``family``, ``probability`` and ``likeness`` to
    the family's closest phrase.

    ``family`` is ``unknown`` for notices of other licenses and for those that the classifier isn't sure of or no phrase confirms, if they speak
    of a license at all and aren't part of a known notice.
    Documents without a notice, null and empty texts have no row; repeated rows have theirs each.
    """
    model, level = train(documents, key, text)
    found = model.transform(_with_features(passages(documents, key, text))).where(F.col("prediction") < CLASSES.index("none"))
    found = found.select("row", "key", "place", "words", "terms", "after", F.col("prediction").cast("int").alias("class"), F.array_max(vector_to_array("probability")).alias("probability"))
    # Written first, so that only what the classifier takes for a notice is compared with phrases.
    found = stored(found, "notices").withColumn("terms_after", F.concat("after", _pairs(F.col("after")))).withColumn("likeness", _likeness("terms"))
    sure = (F.col("probability") >= level) & (F.col("likeness") >= CONFIRMED)
    seam = F.col("after").isNotNull()
    # A notice that stands whole below the seam begins there, not here.
    found = found.withColumn("sure", sure & ~(seam & (_likeness("terms_after") >= CONFIRMED))).where(F.col("sure") | (~seam & _marked(F.col("words"))))
    # A notice across a seam also explains what the two lines below say of a license.
    family = F.when(F.col("sure"), F.element_at(F.array(*map(F.lit, CLASSES)), F.col("class") + 1))
    reach = F.when(F.col("sure") & seam, F.lit(2)).otherwise(F.lit(0))
    found = found.select("row", "key", "place", family.alias("family"), "probability", "likeness", F.explode(F.sequence(F.lit(0), reach)).alias("below"))
    notice = F.struct(F.coalesce("family", F.lit("unknown")).alias("family"), "probability", "likeness")
    lines = found.groupBy("row", "key", (F.col("place") + F.col("below")).alias("line")).agg(
        F.collect_list(F.when(F.col("below") == 0, notice)).alias("notices"), F.bool_or(F.col("family").isNotNull()).alias("known"))
    notices = lines.select("row", "key", "line", "known", F.inline("notices")).where("not known or family != 'unknown'")
    notices = notices.groupBy("row", "key", "line", "family").agg(F.max("probability").alias("probability"), F.max("likeness").alias("likeness"))
    return notices.select(F.col("key").alias(key), "line", "family", "probability", "likeness")
