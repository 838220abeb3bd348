"""Stored model replies: envelope unwrapping and typed message lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGES_SCHEMA = "array<struct<type: string, message: string>>"

FENCE = "```"


def reply_text(envelope: Column | str) -> Column:
    """The generated text inside a reply envelope; NULL when it holds none, such as an error."""
    return F.get_json_object(envelope, "$.outputs[0].outputs[0].results.message.data.text")


def fenced_block(text: Column) -> Column:
    """The first fenced block's body (a leading ``json`` tag dropped), else the whole text."""
    body = F.regexp_extract(text, r"(?s)```[ \t]*(?:json)?[ \t]*\r?\n?(.*?)```", 1)
    return F.trim(F.when(text.contains(FENCE) & (body != ""), body).otherwise(text))


def parse_model_responses(df: DataFrame, col: str = "reply", keys=("reply_id",)) -> DataFrame:
    """One row per message of each reply: ``position``, ``type``, ``message``.  A reply whose
    payload is not a JSON list of {type, message} yields no rows."""
    parsed = df.select(*keys, F.from_json(fenced_block(reply_text(col)), MESSAGES_SCHEMA).alias("_m"))
    return parsed.select(*keys, F.posexplode("_m").alias("position", "_e")).select(
        *keys, (F.col("position") + 1).cast("int").alias("position"), F.col("_e.type").alias("type"),
        F.col("_e.message").alias("message"),
    ).where(F.col("message").isNotNull())
