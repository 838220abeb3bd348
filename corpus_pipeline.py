"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import contamination, lines, packing, quality, simhash
from hourglass.llm.jobs import word_tokenizer
from hourglass.session import materialize
from hourglass.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the fixed rules and those learned from the folder's labels keep."""
    rules = quality.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.judge(rows, rules).where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that earlier ones hold; those that only repeat others go."""
    found = lines.remove_repeated_lines(docs)
    found = found.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return found.withColumn("n_chars", F.when(F.col("n_removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(
        *docs.columns)


def _row_key() -> Column:
    """Tells rows apart by id and text, as an id may come with several texts."""
    return F.xxhash64("doc_id", "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    keyed = docs.withColumn("_key", _row_key())
    rows = keyed.groupBy("_key", "doc_id").agg(F.count("*").alias("n"))
    groups = simhash.near_duplicates(keyed, "_key").select("_key", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key", "n")).alias("first")
    kept = materialize(groups.join(rows, "_key").groupBy("component_id").agg(first).select("first._key", "first.n"), "kept-rows")
    # Only rows that are there several times are compared with each other.
    single = keyed.join(kept.where("n = 1"), "_key", "left_semi")
    repeated = keyed.join(kept.where("n > 1"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    keyed = docs.withColumn("_key", _row_key())
    found = contamination.find_contamination(keyed, read_table(spark, sf_dir, "benchmark"), id_col="_key").select("_key").distinct()
    return keyed.join(found, "_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 4,096."""
    return packing.pack(packing.token_pieces(docs, word_tokenizer()))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the folder's documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
