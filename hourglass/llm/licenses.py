"""Licence notices in texts: a trained paragraph classifier, confirmed by known wordings."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Usual wordings of licence notices, by family.
WORDINGS = {
    "apache-1.1": ("Licensed under the Apache Software License, Version 1.1", "This project is released under the Apache 1.1 license"),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache 2.0 license"),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "This project is licensed under the terms of the MIT license"),
    "isc": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "Released under the BSD License"),
    "mpl-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Licensed under the Mozilla Public License 1.1"),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0"),
    "reserved": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher"),
}
#: The licences of two large groups whose notices differ in their names and versions alone.
GNU = {
    "gpl-2.0": ("General", "GPL", "2"), "gpl-3.0": ("General", "GPL", "3"), "lgpl-2.1": ("Lesser General", "LGPL", "2.1"),
    "lgpl-3.0": ("Lesser General", "LGPL", "3"), "agpl-3.0": ("Affero General", "AGPL", "3"),
}
CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
WORDINGS |= {family: (
    f"This work is licensed under the GNU {name} Public License, version {version}",
    f"it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License",
    f"Distributed under the GNU {short} v{version}") for family, (name, short, version) in GNU.items()}
WORDINGS |= {f"cc-{short}-{version}": (
    f"Licensed under CC {short.upper()} {version}",
    f"This work is licensed under a Creative Commons {name} {version} {place} License")
    for short, name in CREATIVE_COMMONS.items() for version, place in (("3.0", "Unported"), ("4.0", "International"))}
FAMILIES = ("unknown", *WORDINGS)
#: Word pairs that turn a notice into its opposite.
DENIALS = tuple(f"{no} {verb}" for no in ("not", "never") for verb in ("licensed", "released", "distributed", "governed", "subject"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _grams(words: Column) -> Column:
    """The words and the pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))


def _split(wording: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in wording.lower()).split()


def _pairs(wording: str) -> list[str]:
    """The different word pairs of a known wording."""
    words = _split(wording)
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def _telling(family: str, wording: str) -> list[str]:
    """The word pairs that set a wording apart from those of other families that share half of its pairs."""
    pairs = _pairs(wording)
    others = (set(_pairs(t)) for f, ts in WORDINGS.items() if f != family for t in ts)
    apart = set().union(*(set(pairs) - other for other in others if 2 * len(other.intersection(pairs)) >= len(pairs)))
    return [p for p in pairs if p in apart]


def _similarity(wording: str, grams: Column) -> Column:
    """The share of a known wording's word pairs that are among ``grams``."""
    pairs = F.array(*map(F.lit, _pairs(wording)))
    return F.size(F.array_intersect(pairs, grams)) / F.lit(len(_pairs(wording)))


def _likeness(family: str, grams: Column) -> Column:
    """The highest similarity to a wording of the family, 0 if its telling pairs are not all there or a denial is."""
    telling = lambda t: F.size(F.array_except(F.array(*map(F.lit, _telling(family, t))).cast("array<string>"), grams)) == 0
    found = [F.when(telling(t), _similarity(t, grams)).otherwise(0.0) for t in WORDINGS[family]]
    return F.when(F.arrays_overlap(F.array(*map(F.lit, DENIALS)), grams), 0.0).otherwise(F.greatest(*found, F.lit(0.0)))


def _wordings(spark: SparkSession) -> DataFrame:
    """(family, words, telling) of :data:`WORDINGS`; the family is a number, its place in :data:`FAMILIES`.

    Each wording that says what something is licensed under also comes denied, as unknown."""
    rows = [(FAMILIES.index(f), t, " ".join(_telling(f, t)).split()) for f, ts in WORDINGS.items() for t in ts]
    rows += [(0, denied, []) for _, t, _ in rows for denied in {re.sub(r"(?i)\b(licensed|released|distributed|governed|subject)\b", r"not \1", t)} - {t}]
    table = F.array(*(F.struct(F.lit(f).alias("family"), F.lit(t).alias("wording"), F.array(*map(F.lit, w)).cast("array<string>").alias("telling"))
                      for f, t, w in rows))
    return spark.range(1).select(F.inline(table)).withColumn("words", _words(F.col("wording")))


@dataclass
class Classifier:
    """A fitted model, its n-grams, and the probability of any family from which a paragraph counts as a notice."""

    grams: CountVectorizerModel
    model: LogisticRegressionModel
    least: float


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, paragraph, text) for each line of a text that has a letter or digit; ``paragraph`` counts lines from 0."""
    split = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("paragraph", "text"))
    return split.where(F.col("text").rlike("[A-Za-z0-9]"))


def fit(docs: DataFrame, text_col: str = "text", sample: int = 6000, copies: int = 60, least_similarity: float = 0.6) -> Classifier:
    """Train on altered copies of the known wordings against paragraphs of the corpus.

    Each wording is copied ``copies`` times with up to a fifth of its words left out, but for those that tell it from
    related licences; half of the copies stand inside a paragraph of the corpus.  At most ``sample`` different
    paragraphs, chosen by a hash of their text, stand for everything else.  Those that are notices themselves are
    left out; others that speak of licences, and denied notices, stay as near misses.  A fifth of these rows are not
    trained on: the probability that a notice needs is set above what 99.5 % of them reach.
    """
    spark = docs.sparkSession
    known = _wordings(spark)
    lines = paragraphs(docs, text_col, text_col).select("text", F.xxhash64("text").alias("hash"))
    # The hash picks a little more than the sample, before repeats are removed.
    part = min(1.0, 1.5 * sample / max(1, lines.agg(F.approx_count_distinct("hash")).first()[0]))
    other = lines.where(F.col("hash").cast("double") <= (2 * part - 1) * 2.0**63).distinct().orderBy("hash").limit(sample)
    other = other.withColumn("words", _words(F.col("text"))).withColumn("grams", _grams(F.col("words")))
    wordings = [t for ts in WORDINGS.values() for t in ts]
    other = other.where(~reduce(or_, (_similarity(t, F.col("grams")) >= least_similarity for t in wordings)))
    other = other.select("words", F.pmod("hash", F.lit(copies)).cast("int").alias("copy")).cache()

    number = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")
    told = lambda w: F.array_contains("telling", w)
    thinned = F.filter("words", lambda w: told(w) | (F.pmod(F.xxhash64(w, F.col("copy")), F.lit(100)) >= F.col("copy") % 5 * 5))
    # A denied notice that lost its "not" would be a plain one.
    thinned = F.when(F.col("family") > 0, thinned).otherwise(F.col("words"))
    around = other.groupBy("copy").agg(F.min("words").alias("around"))
    altered = known.select("family", "words", "telling", number).withColumn("words", thinned).join(around, "copy", "left").select(
        "family", "copy", F.when(F.col("copy") % 2 == 1, F.concat(F.coalesce("around", F.array().cast("array<string>")), "words"))
        .otherwise(F.col("words")).alias("words"))
    rows = altered.unionByName(other.select(F.lit(0).alias("family"), "copy", "words"))
    rows = rows.withColumn("held", (F.col("family") == 0) & (F.pmod(F.xxhash64("words", "copy"), F.lit(5)) == 0))
    vocabulary = [r[0] for r in known.select(F.explode(_grams(F.col("words")))).distinct().orderBy("col").collect()]
    grams = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    grams.setBinary(True)
    rows = grams.transform(rows.select(F.col("family").cast("double"), "held", _grams(F.col("words")).alias("grams")))
    model = LogisticRegression(labelCol="family", family="multinomial", regParam=0.0003, maxIter=60).fit(rows.where("NOT held"))
    chance = model.transform(rows.where("held")).select((1 - vector_to_array("probability")[0]).alias("p"))
    least = chance.agg(F.percentile("p", F.lit(0.995))).first()[0]
    other.unpersist()
    return Classifier(grams, model, max(0.5, least or 0.0))


def _stretches(docs: DataFrame, least_similarity: float) -> DataFrame:
    """(row, id, paragraph, wrapped, grams): each line of ``docs`` (id, text), and each with what follows it.

    A notice may be wrapped over lines, so a line's last words also come joined with the first words of the lines up
    to the next blank one, as many as the longest wording has.  Texts that lack the word pairs of every wording are
    left out first, as none of their stretches can have them.
    """
    wordings = [t for ts in WORDINGS.values() for t in ts]
    known = F.array(*map(F.lit, dict.fromkeys(p for t in wordings for p in _pairs(t))))
    # One-element arrays hold what is used more than once, so that it is worked out once.
    similar = lambda found: reduce(or_, (_similarity(t, found) >= least_similarity for t in wordings))
    able = F.exists(F.array(_words(F.col("text"))), lambda words: F.exists(F.array(F.array_intersect(known, _grams(words))), similar))
    lines = docs.where(able).select(F.monotonically_increasing_id().alias("row"), "id",
                                    F.transform(F.split("text", "\n"), _words).alias("lines"))
    longest = max(len(_split(t)) for t in wordings)
    each = lines.select("row", "id", "lines", F.posexplode("lines").alias("paragraph", "words")).where(F.size("words") > 0)
    after = F.slice("lines", F.col("paragraph") + 2, F.lit(longest))
    each = each.select("row", "id", "paragraph", "words", after.alias("after"))
    blank = F.array_position(F.transform("after", lambda w: F.size(w) == 0), F.lit(True)).cast("int")
    each = each.withColumn("after", F.slice(F.flatten(F.when(blank > 0, F.slice("after", 1, blank - 1)).otherwise(F.col("after"))), 1, longest))
    last = F.slice("words", F.greatest(F.size("words") - longest + 1, F.lit(1)), F.lit(longest))
    alone = F.struct(F.lit(False).alias("wrapped"), F.col("words"))
    joined = F.struct(F.lit(True).alias("wrapped"), F.concat(last, "after").alias("words"))
    both = F.when(F.size("after") > 0, F.array(alone, joined)).otherwise(F.array(alone))
    return each.select("row", "id", "paragraph", F.inline(both)).select(
        "row", "id", "paragraph", "wrapped", _grams(F.col("words")).alias("grams"))


def find_licenses(docs: DataFrame, classifier: Classifier, least_similarity: float = 0.6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The paragraphs that are or hold a licence notice, on one line or wrapped over several.

    A logistic regression over words and word pairs names a family; a paragraph that is no notice with the calibrated
    probability is unknown.  The prediction counts if the paragraph also has at least ``least_similarity`` of the
    word pairs of one of the family's wordings, with all those that tell it from related licences (such as "version
    2" or "gnu lesser"), and does not deny it.  So other versions and variants than the known ones are unknown.
    ``probability`` is that of any licence.  Returns ``id_col``, ``paragraph`` (the line where the notice starts, from 0),
    ``family``, ``probability`` and ``similarity``, one row per notice.  A blank line ends a notice.  NULL and empty
    texts have none; repeated rows are each reported.
    """
    rows = _stretches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), least_similarity)
    scored = classifier.model.transform(classifier.grams.transform(rows)).withColumn("p", vector_to_array("probability"))
    families = F.slice("p", 2, len(FAMILIES) - 1)
    scored = scored.select("row", "id", "paragraph", "wrapped", "grams", (1 - F.col("p")[0]).alias("probability"),
                           F.array_position(families, F.array_max(families)).cast("int").alias("number"))
    likely = scored.where(F.col("probability") >= classifier.least)
    best = F.coalesce(*(F.when(F.col("number") == FAMILIES.index(f), _likeness(f, F.col("grams"))) for f in WORDINGS))
    found = likely.withColumn("similarity", best).where(F.col("similarity") >= least_similarity)
    # A wrapped notice is also seen from the lines before its first, and in part from those after it.
    near = Window.partitionBy("row", "number").orderBy("paragraph")
    single = F.max(~F.col("wrapped")).over(near.rangeBetween(0, 0))
    later = F.coalesce(F.max("similarity").over(near.rangeBetween(1, 1)), F.lit(-1.0))
    earlier = F.coalesce(F.max(F.when(F.col("wrapped"), F.col("similarity"))).over(near.rangeBetween(-1, -1)), F.lit(-1.0))
    found = found.withColumn("starts", ~F.col("wrapped") | ~single & (later < F.col("similarity")) & (earlier <= F.col("similarity")))
    names = F.array(*map(F.lit, FAMILIES))
    return found.where("starts").select(
        F.col("id").alias(id_col), "paragraph", F.get(names, F.col("number")).alias("family"), "probability", "similarity")
