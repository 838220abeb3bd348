"""Conversation and feedback helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(col: str) -> F.Column:
    return F.regexp_replace(F.col(col), _EDGE_SPACE, "")


def recent_user_statements(conversations: DataFrame, n: int = 15) -> DataFrame:
    """Per conversation, the last ``n`` non-blank user statements in turn order (position 1 is
    the oldest kept).

    The top-n filter over ``row_number`` lets Spark apply a per-group limit before the
    shuffle, so a very long conversation costs at most ``n`` rows per task; the group sizes
    come from a separate count."""
    users = conversations.where(F.lower(F.trim(F.col("role"))) == "user").select(
        "conv_id", "turn", strip_text("text").alias("statement")
    )
    users = users.where(F.col("statement").isNotNull() & (F.col("statement") != ""))
    w = Window.partitionBy("conv_id").orderBy(F.col("turn").desc(), F.col("statement").desc())
    last = users.withColumn("_rd", F.row_number().over(w)).where(F.col("_rd") <= n)
    counts = users.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_cnt"))
    out = last.join(counts, "conv_id")
    position = F.least(F.col("_cnt"), F.lit(n)) - F.col("_rd") + 1
    return out.select("conv_id", position.cast("int").alias("position"), "turn", "statement")
