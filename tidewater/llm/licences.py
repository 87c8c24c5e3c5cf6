"""Licence notices in documents: a trained paragraph classifier confirmed by templates.

Paragraphs are lines; a long line that ends inside a sentence goes on in the next one,
as notices are often wrapped.  A multinomial logistic regression over word pairs tells
licence families, other licence-like statements and ordinary text apart.  It is
trained on windows cut from the notices below and on ordinary paragraphs from a
bounded sample of the corpus; an L1 penalty leaves few pairs with a weight.
Probabilities are calibrated by a temperature fitted on whole notices that a first
model hasn't seen, and a family is named only above ``SURE``; the best template of that family must then
share enough of its word pairs with the paragraph.  Every other paragraph that is
more likely a notice than ordinary text is reported as ``unknown``, unless it directly
follows a named one: then it holds further terms of that notice and counts as part of it.

A paragraph without a single weighted pair has the score of an empty one, which is
ordinary text, so only paragraphs that match the small table of weights go on.
All of it is DataFrame code and Spark's own learner; nothing runs in Python on
the executors.

Defined results: null and empty texts have no paragraphs; repeated rows
are scored and reported like a single one, different texts with one id each by itself; rows with a null id are left out, as their notices couldn't
be traced; an empty table has no notices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import stored

ORDINARY, UNKNOWN = "none", "unknown"
SURE = 0.6
CONFIRMED = 0.5  # share of a template's word pairs found in the paragraph
ORDINARY_DOCS = 500  # documents whose paragraphs stand for ordinary text
VOCABULARY = 2000  # word pairs of the notices
LEARNER_TASKS = 2
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
WRAP = r"\n(?<=[^\n]{50}[^\n.!?:]\n)(?=[^\n])"  # a line break inside a sentence; looks back at breaks only
FURTHER = 3  # characters between a notice and its further terms: line breaks
LICENCE_CUE = r"(?i)licen[cs]|copyright|rights reserved"  # not ordinary text

# Short notices by which works declare a licence, by family.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "bsd": ["Use of this source code is governed by a BSD-style license.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0."],
    UNKNOWN: [
        "Licensed under the terms of the agreement between the parties.", "See the license file for the terms of use.", "Copyright the authors. All rights reserved.",
        "This material is proprietary and may not be copied without permission.", "Released under a custom license.", "This work is licensed for personal use only.",
        # The wording of further licences, by which notices of families without an entry are told from ordinary text.
        "This software is provided as is, without any express or implied warranty.", "In no event will the authors be held liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely.",
        "Permission to use, copy, modify and distribute this software and its documentation for any purpose and without fee is hereby granted, provided that the above copyright notice appears in all copies.",
        "Distributed under the Boost Software License, Version 1.0.", "The database is made available under the Open Database License.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License.",
        "The contents of this file are subject to the terms of the Common Development and Distribution License.",
        "You may distribute this software under the terms of the Artistic License.", "Use of this software is subject to the terms of the licence agreement.",
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
        "This work has been released into the public domain by its author.", "This is free software released into the public domain.", "Licensed under the Microsoft Public License.",
        "This software may be used, copied and distributed for non-commercial purposes only.", "Reproduction is authorised provided the source is acknowledged.",
        "No part of this publication may be reproduced or transmitted without the prior written permission of the publisher.",
    ],
}




def _pairs(text: Column) -> Column:
    """Neighbouring words ``{a, b}`` of a text: lower case, letters and digits only."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def pair_keys(text: Column) -> Column:
    """Distinct 64-bit keys of the word pairs of a text."""
    return F.array_distinct(F.transform(_pairs(text), lambda p: F.xxhash64(p["a"], p["b"])))


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(family, text) for family, texts in NOTICES.items() for text in texts], "family string, text string")


def examples(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(family, source, pairs)``: cut notices, ordinary paragraphs of a bounded sample of documents, and empty ones."""
    spark = docs.sparkSession
    terms = lambda text: F.transform(_pairs(text), lambda p: F.concat_ws(" ", p["a"], p["b"]))
    whole = notices(spark).select("family", F.col("text").alias("source"), terms(F.col("text")).alias("all"))
    n = F.size("all")
    cuts = whole.select("family", "source", "all", F.explode(F.sequence(F.lit(1), F.ceil(n * 0.4).cast("int"))).alias("start")).select(
        "family", "source", "all", "start", F.explode(F.sequence(F.ceil(n * 0.6).cast("int"), n)).alias("length")
    )
    cut = cuts.select("family", "source", F.slice("all", F.col("start"), F.col("length")).alias("pairs"))
    # A draw by hash against the number of documents, so that no task has to gather candidates from all others.
    draw = F.pmod(F.xxhash64(id_col, text_col), F.lit(max(1, docs.count()))) < ORDINARY_DOCS
    some = docs.where(F.col(text_col).isNotNull() & draw).select(F.col(text_col).alias("text")).limit(2 * ORDINARY_DOCS)
    lines = some.select(F.explode(F.split("text", "\n")).alias("line")).where(~F.col("line").rlike(LICENCE_CUE))
    ordinary = lines.select(F.lit(ORDINARY).alias("family"), F.lit("").alias("source"), terms(F.col("line")).alias("pairs"))
    empty = spark.range(ORDINARY_DOCS).select(F.lit(ORDINARY).alias("family"), F.lit("").alias("source"), F.array().cast("array<string>").alias("pairs"))
    return cut.unionByName(ordinary).unionByName(empty)


@dataclass
class Classifier:
    """Weights of the word pairs that matter, per class, with a fitted temperature."""

    classes: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    temperature: float


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    classes = sorted([ORDINARY, *NOTICES])
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    rows = stored(examples(docs, id_col, text_col).withColumn("label", label), "licence-examples")
    vocabulary = CountVectorizer(inputCol="pairs", outputCol="features", binary=True, vocabSize=VOCABULARY).fit(rows.where(F.col("family") != ORDINARY))
    # Notices weigh the same however many cuts they have, ordinary text ten times as much.
    share = F.when(F.first("family") == ORDINARY, 10_000).otherwise(1000)
    counts = F.broadcast(rows.groupBy("label", "source").agg((share / F.count(F.lit(1))).alias("weight")))
    # The sample is bounded; a step of the learner takes longer to start its tasks than to run them.
    ready = stored(vocabulary.transform(rows.join(counts, ["label", "source"])).coalesce(LEARNER_TASKS), "licence-vectors").coalesce(LEARNER_TASKS)
    learner = LogisticRegression(family="multinomial", weightCol="weight", elasticNetParam=1.0, regParam=0.0005, maxIter=80, standardization=False)
    # A notice is held out with all its cuts, and only if its family has another one to learn from.
    siblings = [text for texts in NOTICES.values() for text in texts[1::3]]
    held_out = F.when(F.col("family") == ORDINARY, F.pmod(F.xxhash64("pairs"), F.lit(4)) == 0).otherwise(F.col("source").isin(siblings))
    unseen = learner.fit(ready.where(~held_out)).transform(ready.where(held_out & (F.size("pairs") > 0)))
    # The temperature that makes the notices held out most likely.
    scores = vector_to_array("rawPrediction")
    losses = [
        F.avg(F.log(F.aggregate(scores, F.lit(0.0), lambda total, s: total + F.exp((s - F.array_max(scores)) / t))) - (F.element_at(scores, F.col("label").cast("int") + 1) - F.array_max(scores)) / t)
        for t in TEMPERATURES
    ]
    measured = unseen.agg(*losses).first()
    temperature = min(zip(measured, TEMPERATURES))[1] if measured[0] is not None else 1.0
    model = learner.fit(ready)
    matrix = model.coefficientMatrix.toArray()
    weights = {term: matrix[:, k].tolist() for k, term in enumerate(vocabulary.vocabulary) if matrix[:, k].any()}
    return Classifier(classes, weights, model.interceptVector.toArray().tolist(), temperature)


def licence_notices(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, start, end, family, probability, template_share, notice)`` for every notice.

    ``start`` and ``end`` include further terms; ``notice`` is the paragraph that was told.
    """
    spark, classes = docs.sparkSession, classifier.classes
    # A blank for each break inside a sentence leaves all offsets as they are.
    named = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"), F.regexp_replace(text_col, WRAP, " ").alias("text")
    )
    # At most VOCABULARY rows.
    weights = spark.createDataFrame([(*term.split(" "), w) for term, w in classifier.weights.items()], "a string, b string, w array<double>")
    weights = F.broadcast(weights.select(F.xxhash64("a", "b").alias("key"), *[F.col("w")[k].alias(f"w{k}") for k in range(len(classes))]))
    lines = named.select("doc_id", "digest", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    once = F.size(F.collect_set("key")) / F.count(F.lit(1))  # repeated rows bring every pair several times
    scored = (
        lines.select("doc_id", "digest", "line", F.explode(pair_keys(F.col("text"))).alias("key"))
        .join(weights, "key")
        .groupBy("doc_id", "digest", "line")
        .agg(*[(F.sum(f"w{k}") * once + b).alias(f"s{k}") for k, b in enumerate(classifier.intercepts)])
    )
    scores = F.array(*[F.col(f"s{k}") / classifier.temperature for k in range(len(classes))])
    top = F.array_max("scores")
    likely = (
        scored.select("doc_id", "digest", "line", scores.alias("scores"))
        .select(
            "doc_id",
            "digest",
            "line",
            F.element_at(F.array(*map(F.lit, classes)), F.array_position("scores", top).cast("int")).alias("class"),
            (1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - top))).alias("probability"),
        )
        .where(F.col("class") != ORDINARY)
    )
    # Few lines are notices; their texts are fetched again instead of being carried along.
    line_text = F.element_at(F.split("text", "\n"), F.col("line") + 1)
    start = F.when(F.col("line") == 0, 0).otherwise(F.length(F.call_function("substring_index", "text", F.lit("\n"), "line")) + 1)
    found = named.join(likely, ["doc_id", "digest"]).select("doc_id", "digest", start.alias("start"), line_text.alias("notice"), "class", "probability")
    templates = notices(spark).select(F.col("family").alias("class"), pair_keys(F.col("text")).alias("template"))
    by_class = F.broadcast(templates.groupBy("class").agg(F.collect_list("template").alias("templates")))
    share = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, pair_keys(F.col("notice")))) / F.size(t)))
    sure = (F.col("probability") >= SURE) & (F.col("template_share") >= CONFIRMED)
    family = F.when(sure, F.col("class")).otherwise(UNKNOWN)
    told = found.distinct().join(by_class, "class").withColumn("template_share", share).withColumn("family", family).withColumn("end", F.col("start") + F.length("notice"))
    # Further terms join the notice before them.
    in_text = Window.partitionBy("doc_id", "digest").orderBy("start")
    follows = (F.col("family") == UNKNOWN) & (F.col("start") - F.lag("end").over(in_text) <= FURTHER)
    heads = told.withColumn("head", ~F.coalesce(follows, F.lit(False))).withColumn("group", F.sum(F.col("head").cast("int")).over(in_text))
    of_head = lambda c: F.min_by(c, "start").alias(c)
    joined = heads.groupBy("doc_id", "digest", "group").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *map(of_head, ["family", "probability", "template_share", "notice"])
    )
    return joined.select("doc_id", "start", "end", "family", "probability", "template_share", "notice")
