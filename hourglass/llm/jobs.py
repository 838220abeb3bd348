"""Jobs over the text and vector tables, each a function of (spark, data folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import contamination, digests, licenses, lines, packing, pages, quality, secrets, simhash, whitening, windows
from hourglass.llm.vectors import is_finite
from hourglass.session import materialize, new_table_path
from hourglass.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near copies."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def word_tokenizer() -> str:
    """The lower-case BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, placed in as few sequences of 4,096 as possible."""
    return packing.pack(packing.token_pieces(read_table(spark, sf_dir, "documents"), word_tokenizer()))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and the digest of the others."""
    found = windows.remove_repeats(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), "kept_sha256")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, with its length."""
    found = pages.extract_text(read_table(spark, sf_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document and benchmark item of which the document holds a copy or a slightly edited one."""
    return contamination.find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts, and whether fixed and learned quality rules keep it."""
    docs = read_table(spark, sf_dir, "documents")
    found = quality.judge(docs, quality.fit_rules(docs, read_table(spark, sf_dir, "labels")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, their places, and a digest of those of the basic kinds."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    base = [k.name for k in secrets.BASE]
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, base),
                        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier documents hold."""
    return lines.remove_repeated_lines(read_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph of a document that states a licence, with the licence's family."""
    docs = read_table(spark, sf_dir, "documents")
    return licenses.find_licenses(docs, licenses.fit(docs))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of all equal ones: the longest, white space included.

    A new index takes the longer documents first, so the shorter ones find the text that stays in it already.
    """
    rows = materialize(digests.text_digests(read_table(spark, sf_dir, "documents")), "text-digests")
    name = f"document_digests_{uuid.uuid4().hex[:12]}"
    digests.create_index(spark, name, new_table_path(spark, name))
    longer = F.col("n_chars") > (rows.agg(F.avg("n_chars")).first()[0] or 0)
    digests.add_new(rows.where(longer), name)
    digests.add_new(rows.where(~longer), name)
    return digests.find_copies(rows, name).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding, rounded down to steps of 1/1024, on its eight principal components with variance 1."""
    rows = read_table(spark, sf_dir, "embeddings").where(is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")) + 100_000)
    found = whitening.whiten(rows.select("vec_id", steps.alias("vector")))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("k", "part")
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
