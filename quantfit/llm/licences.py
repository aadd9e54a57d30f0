"""Finding licence notices in documents, paragraph by paragraph.

A logistic regression over word n-grams sorts paragraphs into licence families
or none. It learns from notices spelled out from the names of common licences,
and from all paragraphs of the corpus that name none of them. How sure it must
be is set on the same paragraphs, judged by models that did not see them. A prediction counts only if the
paragraph also shares enough words with a notice of that family.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.llm.tables import stored

log = logging.getLogger(__name__)

#: Names under which each family is cited.
FAMILIES = {
    "AGPL": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"),
    "Apache": ("Apache License, Version 2.0", "Apache-2.0", "Apache 2.0 license"),
    "BSD": ("BSD 3-Clause License", "BSD-3-Clause", "BSD-2-Clause", "New BSD License"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    "CC-BY-ND": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License", "CC-BY-ND-4.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    "CC0": ("CC0 1.0 Universal", "CC0-1.0", "Creative Commons Zero public domain dedication"),
    "GPL": ("GNU General Public License, version 3", "GPL-3.0", "GPLv2", "GNU GPL"),
    "ISC": ("ISC License", "ISC"),
    "LGPL": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPLv3"),
    "MIT": ("MIT License", "MIT", "Expat License"),
    "MPL": ("Mozilla Public License, Version 2.0", "MPL-2.0", "MPL 2.0"),
}
#: Ways to cite a licence.
FRAMES = (
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Released under {}.",
    "This work is licensed under the {}.", "This work is licensed under {}.",
    "This project is distributed under the terms of the {}.", "You may use this file under the {}.",
    "SPDX-License-Identifier: {}", "License: {}", "Copyright the authors. All code is available under the {}.",
)
#: The opening grants of licences that are often pasted whole.
GRANTS = {
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",),
    "GPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation",),
}
UNKNOWN = "none"
#: Numbers of lines judged together, as notices are often wrapped.
JOINED = (1, 2, 3, 4, 6, 8)
#: Words of notices that ordinary text in some language is full of, the least common first.
COMMON = "under mit sa nc nd file free without work use any may with all by you are as or that this for is a to and of the".split()


class LicenceModel(NamedTuple):
    """The classifier, its class names, and how sure it must be of a licence."""

    classifier: PipelineModel
    names: tuple[str, ...]
    least: float


def words(text: Column) -> Column:
    """Lower-case words and version numbers of a paragraph."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")


def telling_words(texts: list[list[str]], least_overlap: float) -> list[str]:
    """Words of which every text that holds ``least_overlap`` of a notice's words has at least one."""
    out = set()
    for text in texts:
        rarest = sorted(set(text), key=lambda w: (COMMON.index(w) if w in COMMON else -1, -len(w), w))
        out.update(rarest[:int((1 - least_overlap) * len(rarest) + 1e-9) + 1])
    return sorted(out)


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed a single time, also within functions over arrays."""
    return F.transform(F.array(value), then)[0]


def paragraphs(docs: DataFrame, known: list[list[str]], least_overlap: float, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Lines, alone and joined with up to seven after them, that hold enough of a notice's words.

    ``known`` are the notices' words; a paragraph has at least a share of ``least_overlap`` of one
    of them. Returns ``doc, doc_id, paragraph, lines, text, words``: ``doc`` tells rows of ``docs``
    apart, ``paragraph`` is the number of the first line (from 0). Joined lines end before a line
    without words. Only words of notices are compared, so most lines drop out early.
    """
    sets = [sorted(set(text)) for text in known]
    vocabulary = F.lit(sorted(set().union(*sets)))
    telling = F.lit(telling_words(known, least_overlap))
    wanted = F.array(*[F.struct(F.lit(list(text)).alias("words"), F.lit(math.ceil(least_overlap * len(text) - 1e-9)).alias("least"))
                       for text in sorted(set(map(tuple, sets)))])
    fewest = min(math.ceil(least_overlap * len(text) - 1e-9) for text in sets)

    def seen(line: Column) -> Column:
        return once(words(line), lambda w: F.struct(F.array_intersect(w, vocabulary).alias("known"), (F.size(w) == 0).alias("blank")))

    def joined(lines: Column, marks: Column, i: Column) -> Column:
        """Numbers of lines to join from line ``i`` on, each of which holds enough of a notice."""
        after = F.slice(marks, i + 2, max(JOINED) - 1)
        stop = F.array_position(F.transform(after, lambda m: m["blank"]), F.lit(True))
        reach = F.when(stop > 0, stop).otherwise(F.size(after) + 1).cast("int")

        def enough(n: Column) -> Column:
            held = F.array_distinct(F.flatten(F.transform(F.slice(marks, i + 1, n), lambda m: m["known"])))
            return once(held, lambda h: (F.size(h) >= fewest) & F.exists(
                wanted, lambda notice: F.size(F.array_intersect(h, notice["words"])) >= notice["least"]))

        def any_of(reach: Column) -> Column:
            # More lines hold more words, so where all of them are too few, no part needs a look.
            sizes = F.array_distinct(F.array(*[F.least(F.lit(n), reach) for n in JOINED]))
            return F.when(enough(reach), F.filter(sizes, enough)).otherwise(F.array().cast("array<int>"))

        return F.transform(once(reach, any_of), lambda n: F.struct(
            i.alias("paragraph"), n.alias("lines"), F.array_join(F.slice(lines, i + 1, n), "\n").alias("text")))

    def found(lines: Column) -> Column:
        def starts(marks: Column) -> Column:
            tells = F.transform(marks, lambda m, i: F.when(F.arrays_overlap(m["known"], telling), i))
            return F.flatten(F.transform(F.array_compact(tells), lambda i: joined(lines, marks, i)))
        return once(F.transform(lines, seen), starts)

    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    texts = rows.select("doc", "doc_id", F.inline(once(F.split("text", r"\R"), found)))
    return texts.withColumn("words", words(F.col("text")))


def notices(spark: SparkSession) -> DataFrame:
    """Typical notices of every family: ``family, text, grant, words``; ``grant`` marks opening grants."""
    def listed(texts: dict[str, tuple[str, ...]]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(k).alias("family"), F.array(*map(F.lit, v)).alias("texts"))
                          for k, v in texts.items()])
        return spark.range(0, 1, 1, 1).select(F.inline(pairs)).select("family", F.explode("texts").alias("text"))

    cited = listed(FAMILIES).withColumn("frame", F.explode(F.array(*map(F.lit, FRAMES)))).select(
        "family", F.replace("frame", F.lit("{}"), "text").alias("text"), F.lit(False).alias("grant"))
    return cited.union(listed(GRANTS).withColumn("grant", F.lit(True))).withColumn("words", words(F.col("text")))


def overlap(words_: Column, notice: Column) -> Column:
    """Share of a notice's distinct words that a paragraph holds."""
    return F.size(F.array_intersect(words_, notice)) / F.size(F.array_distinct(notice))


def notice_terms(known: list[list[str]]) -> list[str]:
    """The words and pairs of neighbouring words of the notices."""
    return sorted({term for text in known for term in (*text, *map(" ".join, zip(text, text[1:])))})


def evidence(words_: Column, terms: list[str]) -> Column:
    """Which of the notices' words and pairs of words a paragraph holds, each once and in order.

    Other words say nothing about a licence. Without them ordinary paragraphs have much in common,
    so those of a whole corpus can be counted.
    """
    def held(w: Column) -> Column:
        pairs = F.transform(w, lambda word, i: F.concat_ws(" ", word, F.get(w, i + 1)))
        return F.array_sort(F.array_distinct(F.filter(F.concat(w, pairs), lambda term: term.isin(terms))))

    return once(words_, held)


def ordinary_paragraphs(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Every line of ``docs`` that has words and names no licence, counted by evidence: ``evidence, held_out, n``.

    ``held_out`` parts the documents into halves.
    """
    def judged(w: Column) -> Column:
        cites = F.exists(w, lambda x: x.rlike("licen[cs]e|^(mit|gpl|cc|bsd|permission|redistribut.*)$"))
        return F.when((F.size(w) > 0) & ~cites, evidence(w, terms))

    found = F.array_compact(F.transform(F.split("text", r"\R"), lambda line: once(words(line), judged)))
    half = F.xxhash64("doc_id", F.substring("text", 1, 100), F.lit(1)) % 2 == 0
    return docs.select(half.alias("held_out"), F.explode(found).alias("evidence")).groupBy("evidence", "held_out").agg(F.count("*").alias("n"))


def alarm_threshold(alarms: DataFrame, total: int, false_alarms: float) -> float:
    """The least probability from 1/2 on that at most a share of ``false_alarms`` of ``total`` paragraphs exceed.

    ``alarms`` has the probability ``p`` that ``n`` paragraphs are notices. Only those above 1/2 are gathered.
    """
    likely = alarms.where("p > 0.5")
    above = likely.agg(F.sum("n")).first()[0] or 0
    if above <= false_alarms * total:
        return 0.5
    return likely.agg(F.percentile("p", F.lit(1 - false_alarms * total / above), F.col("n"))).first()[0]


def fit_licence_model(docs: DataFrame, false_alarms: float = 0.001) -> LicenceModel:
    """Learn the families from spelled-out notices and "none" from all ordinary paragraphs of ``docs``.

    The ordinary paragraphs together weigh as much as the notices. A licence must be more likely
    than 1/2, and than all but ``false_alarms`` of the ordinary paragraphs, each judged by a
    model that learned from the other half of the documents.
    """
    spark = docs.sparkSession
    known = notices(spark).select("family", "words")
    terms = notice_terms([r["words"] for r in known.collect()])
    names = (UNKNOWN, *FAMILIES)
    index = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, float(i))])
    cited = stored(known.select(index[F.col("family")].alias("label"), evidence(F.col("words"), terms).alias("evidence"),
                                F.lit(1.0).alias("weight")).coalesce(1), "notices")
    plain = stored(ordinary_paragraphs(docs, terms), "ordinary-paragraphs")
    sizes = {r["held_out"]: r["n"] for r in plain.groupBy("held_out").agg(F.sum("n").alias("n")).collect()}
    total = sum(sizes.values())
    # A corpus without ordinary paragraphs still needs the class.
    empty = spark.range(0, 1, 1, 1).select(F.lit(0.0).alias("label"), F.array().cast("array<string>").alias("evidence"), F.lit(1.0).alias("weight"))
    vectors = CountVectorizerModel.from_vocabulary(terms, inputCol="evidence", outputCol="features", binary=True)
    regression = LogisticRegression(maxIter=25, regParam=1e-3, family="multinomial", rawPredictionCol="raw", weightCol="weight")
    n_cited = cited.count()

    def learn(ordinary: DataFrame, n: int) -> PipelineModel:
        weighted = ordinary.select(F.lit(0.0).alias("label"), "evidence", (F.col("n") * (n_cited / max(n, 1))).alias("weight"))
        return Pipeline(stages=[vectors, regression]).fit(cited.union(empty).union(weighted))

    def alarms(half: bool) -> DataFrame:
        other = learn(plain.where(F.col("held_out") != half), total - sizes[half])
        return other.transform(plain.where(F.col("held_out") == half)).select(
            (1 - F.get(vector_to_array("probability"), F.lit(0))).alias("p"), "n")

    least = max((alarm_threshold(alarms(half), n, false_alarms) for half, n in sizes.items()), default=0.5)
    if total * false_alarms < 1:
        log.warning("licence model: only %d ordinary paragraphs to calibrate a false-alarm rate of %g", total, false_alarms)
    return LicenceModel(learn(plain, total), names, least)


def find_licences(docs: DataFrame, model: LicenceModel, least_overlap: float = 0.6) -> DataFrame:
    """Every paragraph that is a licence notice: ``doc_id, paragraph, family, probability, overlap, text``.

    ``overlap`` is the largest share of a notice's words that the paragraph holds,
    over the notices of the predicted family. Documents without a notice, and null
    or empty ones, have no row; a paragraph repeated in a document counts each time.
    A notice wrapped over up to eight lines is one paragraph, numbered by its first line;
    a line belongs to one notice at most. Rows may share an id or lack one.
    """
    known = notices(docs.sparkSession)
    texts = [r["words"] for r in known.select("words").collect()]
    some = paragraphs(docs, texts, least_overlap).withColumn("evidence", evidence(F.col("words"), notice_terms(texts)))
    judged = model.classifier.transform(some).withColumn("chances", vector_to_array("probability"))
    best = F.array_position("chances", F.array_max("chances")).cast("int")
    family = F.element_at(F.array(*map(F.lit, model.names)), best)
    likely = judged.select("doc", "doc_id", "paragraph", "lines", "text", "words", family.alias("family"),
                           F.array_max("chances").alias("probability")).where(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= model.least))
    texts = known.groupBy("family").agg(F.collect_set("words").alias("notices"),
                                        F.collect_set(F.when(F.col("grant"), F.col("words"))).alias("grants"))

    def most(texts_: str) -> Column:
        return F.array_max(F.transform(texts_, lambda notice: overlap(F.col("words"), notice)))

    found = (likely.join(F.broadcast(texts), "family").withColumn("overlap", most("notices"))
             .where(F.col("overlap") >= least_overlap))
    # A line of a wrapped grant can pass for a notice of its own, so grants come first.
    granted = F.when(most("grants") >= least_overlap, -most("grants")).otherwise(0.0)
    rank = F.struct(granted.alias("granted"), (F.col("lines") > 1).alias("joined"), (-F.col("overlap")).alias("miss"), "lines", "paragraph", "family",
                    "probability", "overlap", "text")
    ranked = found.groupBy("doc", "doc_id").agg(F.array_sort(F.collect_list(rank)).alias("ranked"))

    def add(kept: Column, one: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["paragraph"] < one["paragraph"] + one["lines"])
                         & (one["paragraph"] < k["paragraph"] + k["lines"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(one)))

    chosen = F.aggregate("ranked", F.filter("ranked", lambda _: F.lit(False)), add)
    return ranked.select("doc_id", F.inline(chosen)).select("doc_id", "paragraph", "family", "probability", "overlap", "text")
