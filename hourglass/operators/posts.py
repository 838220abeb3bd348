"""Bulletin-board posts: latest fetch per post and the posting time found in free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.intervals import dedupe_best

# A posting time written with dashes or slashes, anywhere in the text.
POSTED_PATTERN = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}|\d{4}/\d{2}/\d{2} \d{2}:\d{2})"


def posting_time(col: Column | str) -> Column:
    """First ``yyyy-MM-dd HH:mm`` or ``yyyy/MM/dd HH:mm`` in the text, as a wall-clock time."""
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract(c, POSTED_PATTERN, 1)
    text = F.when(found != "", F.replace(found, F.lit("/"), F.lit("-")))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz")


def parse_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, errors): one row per post from its latest fetch with a parsed posting time;
    posts without a readable time go to ``errors`` with the raw text."""
    latest = dedupe_best(posts, ["post_id"], [F.col("fetched_at").desc()]).withColumn("posting_time", posting_time("posted_raw"))
    good = latest.where(F.col("posting_time").isNotNull()).select(
        "post_id", "title", "link", "author", "posting_time", "content"
    )
    bad = latest.where(F.col("posting_time").isNull()).select(
        "post_id", "posted_raw", "fetched_at", F.lit("no posting time").alias("error")
    )
    return good, bad
