"""Token totals per source, language and tokenizer, kept current by signed changes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.words import tokenizer

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, source, lang, tokenizer, tokens) of each document; a NULL text has no tokens."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = tokenizer(SparkFiles.get(name)).ids
        for batch in texts:
            yield pd.Series([len(encode(t)) // 4 for t in batch], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("id"), "source", "lang", F.lit(version).alias("tokenizer"), tokens(text).alias("tokens"))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed counts that turn the totals of ``before`` into those of ``after``.

    Both are tables of :func:`count_tokens`; either may be missing.  A new document counts as +1, a
    deleted one as -1, and a revised one as both, under its old and its new source and language.
    So the documents that did not change need not be in either table.
    """
    signed = [x.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
              for x, sign in ((before, -1), (after, 1)) if x is not None]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(spark: SparkSession, table: str, batch: str, delta: DataFrame) -> bool:
    """Add a batch of changes to the totals in the folder ``table``, once.

    The changes are written aside and take the batch's name in one move, so a batch is there as a whole or
    not at all.  A batch that is there already is left alone: False tells that nothing was added.  One writer
    at a time may commit a given batch.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    done = path(f"{table}/batch={batch}")
    files = done.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(done):
        return False
    aside = f"{table}/_aside-{uuid.uuid4().hex}"
    delta.select(*KEYS, "documents", "tokens").coalesce(1).write.parquet(aside)
    if not files.rename(path(aside), done):
        raise OSError(f"batch {batch} could not be committed to {table}")
    return True


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches."""
    deltas = spark.read.schema("source string, lang string, tokenizer string, documents long, tokens long").parquet(table)
    sums = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 OR tokens != 0")
