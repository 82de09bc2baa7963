"""Licence notices in documents: a paragraph classifier, confirmed against the notices themselves.

A multinomial logistic regression over the word pairs of the notices gives
each paragraph a probability for every licence family and for ``unknown``.  It
is trained on the notices below, whole and in parts, against all paragraphs of
the corpus that share little with any notice.  Paragraphs with the same of
these pairs are alike to it, so they are counted and go in as one weighted row.
The cut between licence and unknown is calibrated on the same paragraphs: one
in a thousand may pass.
A notice may stand anywhere in a longer paragraph: the stretch that holds the
largest share of a notice's word pairs is then classified in its place.
What passes is reported if it agrees with a notice of the predicted family.  Texts that lack the words any such agreement needs are
left out before, which changes no result.

All steps are DataFrame operations of the JVM.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.corpus import kept, read_table

UNKNOWN = "unknown"
#: Short notices by licence family, as projects state them.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS basis"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license", "Released under the BSD License",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "cc": ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0",
           "This work is licensed under a Creative Commons Attribution International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under the GNU Lesser General Public License",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "reserved": ["All rights reserved", "Copyright, all rights reserved", "No part of this work may be reproduced without permission"],
}
_PASS_RATE = 0.001
_CONFIRMED = 0.5
#: Ordinary paragraphs hold no larger share of any notice's word pairs.
_STRANGE = 0.3


def tokens(text: Column) -> Column:
    """Lower-case words of letters, between a start and an end mark."""
    return F.concat(F.array(F.lit("^")), F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)), F.array(F.lit("$")))


def _with_pairs(lines: DataFrame) -> DataFrame:
    """``lines`` with ``pairs``, the adjacent words of ``words`` without its marks, as a stored table."""
    n = F.greatest(F.size("words") - 3, F.lit(0))
    return kept(lines.withColumn("pairs", F.zip_with(F.slice("words", 2, n), F.slice("words", 3, n), lambda a, b: F.concat_ws(" ", a, b))))


def _notice_pairs(notices: list[list[str]]) -> Column:
    return F.lit([[f"{a} {b}" for a, b in zip(n, n[1:])] for n in notices])


def _held(pairs: Column, notice: Column) -> Column:
    """The share of a notice's word pairs that are among ``pairs``."""
    return F.size(F.array_intersect(pairs, notice)) / F.size(F.array_distinct(notice))


def _agreement(notices: list[list[str]]) -> Column:
    """The largest agreement with one of the notices: of words in common, or of the notice's pairs if most are there."""
    own = F.array_except(F.col("words"), F.array(F.lit("^"), F.lit("$")))
    common = F.array_max(F.transform(F.lit(notices), lambda n: F.size(F.array_intersect(own, n)) / F.size(F.array_union(own, n))))
    most = F.array_max(F.transform(_notice_pairs(notices), lambda n: _held(F.col("pairs"), n)))
    return F.greatest(common, F.when(most > _CONFIRMED, most))


def with_stretch(lines: DataFrame, notices: list[list[str]]) -> DataFrame:
    """``lines`` cut to the stretch, as long as a notice, that holds most of that notice's pairs, if any does."""
    def best(n: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("pairs") - F.size(n) + 1, F.lit(1)))
        return F.array_max(F.transform(starts, lambda i: F.struct(
            _held(F.slice("pairs", i, F.size(n)), n).alias("share"), F.size(n).alias("n"), i.alias("i"))))

    there = F.filter(_notice_pairs(notices), lambda n: _held(F.col("pairs"), n) > _CONFIRMED)
    found = kept(_with_pairs(lines).withColumn("best", F.array_max(F.transform(there, best))))
    stretch = F.filter(F.slice("words", F.col("best.i") + 1, F.col("best.n") + 1), lambda w: w != "$")
    inside = F.col("best.share") > _CONFIRMED
    return found.withColumns({
        "words": F.when(inside, F.concat(F.array(F.lit("^")), stretch, F.array(F.lit("$")))).otherwise(F.col("words")),
        "pairs": F.when(inside, F.slice("pairs", F.col("best.i"), F.col("best.n"))).otherwise(F.col("pairs"))}).drop("best")


def _notice_words(spark: SparkSession) -> dict[str, list[list[str]]]:
    rows = spark.createDataFrame(list(NOTICES.items()), "family string, notices array<string>")
    return {r["family"]: r["words"] for r in rows.select("family", F.transform("notices", tokens).alias("words")).collect()}


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, paragraph, line): one row for each non-blank line; paragraphs count from 0."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("paragraph", "line"))
    return lines.where(F.trim("line") != "")


def pair_vectors(pairs: list[str]) -> PipelineModel:
    """Turns ``words`` into ``features``, which tell of each of the given word pairs whether it is there."""
    return PipelineModel([NGram(n=2, inputCol="words", outputCol="grams"),
                          CountVectorizerModel.from_vocabulary(pairs, inputCol="grams", outputCol="features").setBinary(True)])


def alike_lines(lines: DataFrame, pairs: list[str]) -> DataFrame:
    """(features, held, n): how many of ``lines`` (line) hold exactly these of the given word pairs; every line counts."""
    vectors = pair_vectors(pairs).transform(lines.select(tokens(F.col("line")).alias("words")))
    there = vector_to_array("features")
    return vectors.groupBy("features").agg(F.count(F.lit(1)).alias("n")).select(
        "features", F.filter(F.zip_with(F.lit(pairs), there, lambda p, x: F.when(x > 0, p)), lambda p: p.isNotNull()).alias("held"), "n")


class LicenceClassifier:
    """The trained regression with its calibrated cut."""

    def __init__(self, lines: DataFrame):
        """``lines`` (line) is the text that notices have to stand out from; it may hold some notices."""
        spark = lines.sparkSession
        self.notices = _notice_words(spark)
        self.families = [*self.notices, UNKNOWN]
        everything = [n[1:-1] for ns in self.notices.values() for n in ns]
        pairs = sorted({f"{a} {b}" for ns in self.notices.values() for n in ns for a, b in zip(n, n[1:])})
        largest = F.array_max(F.transform(_notice_pairs(everything), lambda n: _held(F.col("held"), n)))
        # Stored first, or every single line would be compared with the notices.
        ordinary = kept(alike_lines(lines, pairs)).where(largest <= _STRANGE)
        parts = [(float(k), n[a:b]) for k, f in enumerate(self.notices) for n in self.notices[f]
                 for a, b in ((0, len(n)), (1, len(n)), (0, len(n) - 1), (0, max(4, len(n) // 2)), (len(n) // 2, len(n)))]
        # An empty line is ordinary in any corpus.
        known = [(label, n, 1.0) for label, n in [*parts, (float(len(self.notices)), [])]]
        total = ordinary.agg(F.sum("n")).first()[0] or 1
        # However many there are, ordinary lines weigh as much as the notices.
        rest = ordinary.select(F.lit(float(len(self.notices))).alias("label"), "features", (F.col("n") * (len(parts) / total)).alias("weight"))
        self.vectors = pair_vectors(pairs)
        known = self.vectors.transform(spark.createDataFrame(known, "label double, words array<string>, weight double").coalesce(1))
        self.model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=15, weightCol="weight").fit(
            known.select(rest.columns).unionByName(rest))
        # Rounded, so that the percentile keeps few values apart.
        strange = self._scored(ordinary).agg(F.percentile(F.round("licence", 4), 1 - _PASS_RATE, F.col("n"))).first()[0]
        self.cut = min(0.9, max(0.5, strange or 0.0))

    def _scored(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(rows).withColumn("p", vector_to_array("probability"))
        return scored.withColumn("licence", 1 - F.element_at("p", -1)).drop("grams", "features", "rawPrediction", "probability", "prediction")

    def licensed(self, words: DataFrame) -> DataFrame:
        """``words`` with ``p``, the probability of each family, and ``licence``, that of any but unknown."""
        return self._scored(self.vectors.transform(words))


def signal_words(notices: dict[str, list[list[str]]]) -> str:
    """A pattern that every text with a confirmed notice matches.

    Agreement of c with a notice of n words takes c * n of them at least, so
    one of any n - c * n + 1 words must be there; and where most pairs are
    there, so is one of any words that take part in half of the pairs.  The
    longest are asked for, as they are rare elsewhere.
    """
    asked = set()
    for n in (n[1:-1] for ns in notices.values() for n in ns):
        longest, pairs = sorted(set(n), key=lambda w: (-len(w), w)), set(zip(n, n[1:]))
        size = len(longest) - math.ceil(_CONFIRMED * len(longest)) + 1
        while sum(not {*p}.isdisjoint(longest[:size]) for p in pairs) < (1 - _CONFIRMED) * len(pairs):
            size += 1
        asked |= set(longest[:size])
    return rf"(?<!\p{{L}})(?:{'|'.join(sorted(asked))})(?!\p{{L}})"


def holds_half_a_notice(notices: list[list[str]]) -> Column:
    """Whether ``words`` has as many of some notice's words as any agreement with it takes.

    Words in common make up that share of the notice at least.  Where most
    pairs are there, so are their words, and m words make at most half as many
    pairs as these words take part in.
    """
    tests = []
    for n in notices:
        words, pairs = set(n), set(zip(n, n[1:]))
        joined = sorted((sum(w == a for a, _ in pairs) + sum(w == b for _, b in pairs) for w in words), reverse=True)
        m = next(m for m in range(len(joined) + 1) if sum(joined[:m]) / 2 >= _CONFIRMED * len(pairs))
        tests.append((sorted(words), min(m, math.ceil(_CONFIRMED * len(words)))))
    # The variable keeps the words from being read from the line again for every notice.
    return F.exists(F.array(F.array_distinct("words")), lambda spoken: reduce(
        or_, [F.size(F.array_intersect(spoken, F.lit(words))) >= least for words, least in tests]))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, paragraph, family, probability, agreement), one row for each paragraph that states a licence.

    Null and empty texts have no paragraphs.  Repeated rows are reported as
    often as they occur.
    """
    classifier = LicenceClassifier(paragraphs(docs, id_col, text_col))
    signal = signal_words(classifier.notices)
    likely = docs.where(F.lower(F.col(text_col)).rlike(signal))
    lines = (paragraphs(likely, id_col, text_col).where(F.lower("line").rlike(signal))
             .select("doc_id", "paragraph", tokens(F.col("line")).alias("words")))
    notices = [n[1:-1] for ns in classifier.notices.values() for n in ns]
    lines = with_stretch(lines.where(holds_half_a_notice(notices)), notices)
    passed = classifier.licensed(lines).where(F.col("licence") >= classifier.cut)
    best = F.array_max(F.slice("p", 1, len(classifier.families) - 1))
    family = F.element_at(F.lit(classifier.families), F.array_position("p", best).cast("int"))
    agreement = F.coalesce(*[F.when(F.col("family") == f, _agreement([n[1:-1] for n in ns])) for f, ns in classifier.notices.items()])
    return (passed.withColumn("family", family).withColumn("agreement", agreement).where(F.col("agreement") >= _CONFIRMED)
            .select("doc_id", "paragraph", "family", F.col("licence").alias("probability"), "agreement"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of every document that states a licence, with its family."""
    return find_licences(read_table(spark, data_dir, "documents"))
