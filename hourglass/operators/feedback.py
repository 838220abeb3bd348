"""Stored daily feedback: scoped replacement on rerun and the recent-message digest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.replies import MESSAGES_SCHEMA
from hourglass.sources.store import replace_scopes

SLOTS = ("morning", "noon", "night")
FEEDBACK_KEY = ("subject_id", "feedback_date", "slot")


def store_feedback(rows: DataFrame, path: str) -> None:
    """Store generated context and feedback; a rerun of a (subject, date, slot) replaces that
    scope only (delete-then-insert as one partition rewrite, not two statements)."""
    replace_scopes(rows, path, FEEDBACK_KEY, ["feedback_date"])


def recent_feedback(feedback: DataFrame, date, days: int = 5) -> DataFrame:
    """Message texts of the ``days`` days before ``date`` per subject, newest first: by date,
    then from the last slot of the day to the first; rows whose stored messages are not a valid message list are skipped."""
    day = dt.date.fromisoformat(str(date))
    lo = day - dt.timedelta(days=days)
    rows = feedback.where((F.col("feedback_date") >= F.lit(lo)) & (F.col("feedback_date") < F.lit(day)))
    parsed = rows.withColumn("_m", F.from_json("messages", MESSAGES_SCHEMA)).where(F.col("_m").isNotNull())
    out = parsed.select("subject_id", "feedback_date", "slot", F.posexplode("_m").alias("_p", "_e"))
    return out.select(
        "subject_id", "feedback_date", "slot", (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_e.message").alias("message"),
    ).where(F.col("message").isNotNull()).orderBy(
        "subject_id", F.col("feedback_date").desc(), F.array_position(F.array(*map(F.lit, SLOTS)), F.col("slot")).desc(), "slot", "position")
