"""Removal of runs of lines that an earlier place holds too."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.quality import SPACE
from hourglass.session import materialize


def _key(id_col: str, text_col: str) -> Column:
    """What tells documents apart and puts them in order: the id, then a hash of the text for repeated ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """``suffixes`` whose ``keys`` occur more than once, with ``rank``: numbers in the order of the keys."""
    names = suffixes.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").orderBy(*keys)
    names = materialize(names.select(*keys, F.monotonically_increasing_id().alias("rank")), "line-ranks")
    return suffixes.join(names, keys).select("doc", "line", "rank")


def repeated_runs(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, start, end): the maximal runs of a document's lines that repeat an earlier place.

    ``start`` and ``end`` number the lines that have a word, from 0, the end excluded.  A line is in such a run
    if it lies in consecutive lines of at least ``least_words`` words together that also stand at an earlier
    place, in a document with a smaller id or further up in the same one.  Lines are compared without
    surrounding white space.  ``doc`` is a pair of the id and a hash of the text; rows that are equal in both
    are one document.

    The lines' suffixes are sorted by prefix doubling: ranks by 1, 2, 4, ... lines follow from pairs of ranks by
    half as many.  Only suffixes that share their prefix with others go on, so the passes soon handle repeats
    alone.  Suffixes with equal ranks over a run form an interval of the suffix array with that common prefix;
    its first place stays and the others are copies.  It is enough to look at the shortest runs with
    ``least_words`` words from each line on and back from each line: longer ones are their unions.
    """
    space = F.lit(" \t\n\x0b\f\r")
    lines = docs.where(F.col(id_col).isNotNull()).select(_key(id_col, text_col).alias("doc"), F.posexplode(F.filter(
        F.split(F.col(text_col), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))).alias("line", "text"))
    lines = lines.withColumn("text", F.btrim("text", space)).select(
        "doc", "line", F.xxhash64("text").alias("id"), F.size(F.split("text", SPACE)).cast("long").alias("words"))
    lines = materialize(lines.dropDuplicates(["doc", "line"]), "lines")

    in_order = Window.partitionBy("doc").orderBy("line")
    before = F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    placed = lines.select("doc", "line", "words", before.alias("first"), (before + F.col("words") - 1).alias("last"),
                          F.sum("words").over(Window.partitionBy("doc")).alias("total"))
    ahead = F.count("*").over(Window.partitionBy("doc").orderBy("first").rangeBetween(0, least_words - 1))
    back = F.count("*").over(Window.partitionBy("doc").orderBy("last").rangeBetween(1 - least_words, 0))
    sized = placed.select("doc", "line", "first", "last", "total", ahead.alias("ahead"), back.alias("back"))
    runs = sized.where(F.col("total") - F.col("first") >= least_words).select("doc", "line", F.col("ahead").alias("size")).unionByName(
        sized.where(F.col("last") + 1 >= least_words).select("doc", (F.col("line") - F.col("back") + 1).cast("int").alias("line"), F.col("back").alias("size")))

    level, ranks = 0, [materialize(_ranked(lines, ["id"]), "suffixes")]
    while 2 ** (level + 1) <= least_words and not ranks[-1].isEmpty():
        half = ranks[-1]
        pairs = half.join(half.select("doc", (F.col("line") - 2 ** level).alias("line"), F.col("rank").alias("next")), ["doc", "line"])
        ranks.append(materialize(_ranked(pairs.withColumnRenamed("rank", "here"), ["here", "next"]), "suffixes"))
        level += 1
    by_level = reduce(DataFrame.unionByName, [r.withColumn("level", F.lit(k)) for k, r in enumerate(ranks)])
    level_of = F.floor(F.log2(F.col("size").cast("double") + 0.5)).cast("int")
    runs = runs.withColumn("level", level_of).distinct()
    heads = runs.join(by_level, ["doc", "line", "level"]).withColumnRenamed("rank", "head").withColumn(
        "tail_line", (F.col("line") + F.col("size") - F.pow(F.lit(2.0), F.col("level"))).cast("int"))
    tails = by_level.select("doc", F.col("line").alias("tail_line"), "level", F.col("rank").alias("tail"))
    intervals = materialize(heads.join(tails, ["doc", "tail_line", "level"]).select("doc", "line", "size", "head", "tail"), "line-runs")
    first = intervals.groupBy("size", "head", "tail").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n"))
    copies = intervals.join(first.where("n > 1"), ["size", "head", "tail"]).where(F.struct("doc", "line") > F.col("first"))

    reach = F.max(F.col("line") + F.col("size")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("line") <= F.coalesce(reach, F.lit(-1)), 0).otherwise(1)
    islands = copies.select("doc", "line", "size", new.alias("new")).withColumn("run", F.sum("new").over(in_order.rangeBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("doc", "run").agg(F.min("line").alias("start"), F.max(F.col("line") + F.col("size")).cast("int").alias("end")).drop("run")


def remove_repeated_lines(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the line runs of :func:`repeated_runs`, with ``n_removed_lines``.

    All rows and columns stay; the other lines stay as they are, blank ones included.  A text that only repeats
    earlier ones keeps its blank lines alone.  NULL texts stay NULL, and rows with a NULL id are left as they
    are.  Rows with the same id and text are one document and are treated alike.
    """
    runs = repeated_runs(docs, least_words, id_col, text_col).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_runs"))
    lines = F.split(F.col(text_col), "\n")
    numbered = F.aggregate(
        lines, F.struct(F.lit(0).alias("n"), F.array().cast("array<string>").alias("kept")),
        lambda s, x: F.struct(
            (s["n"] + x.rlike(r"[^\x20\x09-\x0D]").cast("int")).alias("n"),
            F.when(x.rlike(r"[^\x20\x09-\x0D]") & F.exists("_runs", lambda r: (r["start"] <= s["n"]) & (s["n"] < r["end"])), s["kept"])
            .otherwise(F.concat(s["kept"], F.array(x))).alias("kept")),
        lambda s: F.array_join(s["kept"], "\n"))
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    joined = docs.join(runs.withColumnRenamed("doc", "_doc"), _key(id_col, text_col) == F.col("_doc"), "left")
    return joined.withColumns({text_col: F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(numbered),
                               "n_removed_lines": F.coalesce(removed, F.lit(0))}).drop("_doc", "_runs")
