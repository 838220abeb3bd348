"""Exact duplicates, found with a stored index of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.session import materialize


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id``, the SHA-256 ``digest`` of its text without ASCII white space, and ``n_chars`` of the whole text.

    A NULL text counts as empty.  Texts are read once here; everything later works on their digests."""
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256).alias("digest"),
                       F.length(text).alias("n_chars"))


def create_index(spark: SparkSession, index: str, path: str, id_type: str = "bigint", buckets: int | None = None) -> None:
    """An empty index table ``index`` in the folder ``path``, or the one that is stored there already.

    Its rows, one for each distinct text, lie in ``buckets`` buckets by digest, sorted (as many as the session's
    shuffle partitions, if not given).  Joins on the digest then read the index in place and shuffle new rows alone.
    To open a stored index in another session, give the number of buckets that it was made with."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {index} (digest STRING, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")


def add_new(digests: DataFrame, index: str) -> None:
    """Append the texts that the index does not hold yet, each with the id of the row that stays.

    Of equal texts within ``digests``, the row with most characters stays, then the one with the smallest id (NULL
    last).  A text that the index holds keeps its row there, whatever comes later; so adding rows again, also after
    a load that failed, changes nothing."""
    first = F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), "id")).alias("first")
    texts = digests.groupBy("digest").agg(first).select("digest", F.col("first.id").alias("keep_id"))
    known = digests.sparkSession.table(index).select("digest")
    texts.join(known.hint("merge"), "digest", "left_anti").write.insertInto(index)


def find_copies(digests: DataFrame, index: str) -> DataFrame:
    """``digests`` with the id of the row that stays for its text (``keep_id``), the number of rows with that text
    (``group_size``) and ``kept``.

    All texts must be in the index.  If a row is repeated with its id, all its repeats are marked alike."""
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = materialize(sizes.join(digests.sparkSession.table(index), "digest"), "text-groups")
    return digests.join(groups, "digest").withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def mark_copies(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the rows' texts to the index and tell which rows hold a new one.

    Returns ``id``, ``digest``, ``n_chars``, ``keep_id``, ``group_size`` (within ``docs``) and ``kept`` for every
    row; the other columns of ``docs`` don't matter.  Texts are equal if they differ in white space alone; NULL and
    blank ones are equal to the empty text.  An empty table gives no rows."""
    digests = materialize(text_digests(docs, id_col, text_col), "text-digests")
    add_new(digests, index)
    return find_copies(digests, index)
