"""Jobs over the answers of hosted services: model replies with daily feedback, and geocoded places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.replies import fenced_block, parse_model_responses, reply_text
from hourglass.functions.time import analysed_date, day_part
from hourglass.operators import feedback as fb
from hourglass.operators.trading import refresh_lookup_cache
from hourglass.plans import activity as act
from hourglass.plans.signals import daily_context
from hourglass.session import materialize, new_table_path
from hourglass.sources.store import append_table, read_table_at
from hourglass.sources.tables import read_table


def model_reply_parse(spark: SparkSession, base: str) -> DataFrame:
    """The typed messages of every stored reply; broken replies and errors have none."""
    return parse_model_responses(read_table(spark, base, "model_replies"), "body", ("reply_id", "subject_id", "requested_at"))


def feedback_rows(replies: DataFrame, pick=F.max_by) -> DataFrame:
    """One row per person, day and report slot with the messages (JSON text) of its last reply, or of its first with
    ``pick=F.min_by``.  ``analysis_date`` is the day that the report looks at."""
    reply = F.struct("requested_at", fenced_block(reply_text("body")).alias("messages"), analysed_date("requested_at").alias("analysis_date"))
    picked = replies.groupBy("subject_id", F.to_date("requested_at").alias("feedback_date"), day_part("requested_at").alias("slot")).agg(
        pick(reply, F.struct("requested_at", "reply_id")).alias("_r"))
    return picked.select("subject_id", "feedback_date", "slot", F.col("_r.requested_at").alias("generated_at"), "_r.messages", "_r.analysis_date")


def feedback_store(spark: SparkSession, base: str) -> DataFrame:
    """The stored feedback with the context it was generated from.  Reports that were asked for again replace
    the first answer of their person, date and slot."""
    replies = read_table(spark, base, "model_replies")
    context = materialize(daily_context(spark, base).select(
        "subject_id", F.col("target_date").alias("analysis_date"), F.col("context_json").alias("context_summary")), "context")
    first, last = (feedback_rows(replies, pick).join(context, ["subject_id", "analysis_date"], "left") for pick in (F.min_by, F.max_by))
    path = new_table_path(spark, "feedback")
    fb.store_feedback(first, path)
    fb.store_feedback(last.join(first, [*fb.FEEDBACK_KEY, "generated_at"], "left_anti").select(*first.columns), path)
    return read_table_at(spark, path, schema=first.schema).select(*first.columns)


def recent_feedback(spark: SparkSession, base: str, date: str = "2026-05-31") -> DataFrame:
    """Feedback messages of the five days before a date, newest first."""
    return fb.recent_feedback(feedback_rows(read_table(spark, base, "model_replies")), date)


def report_day_figures(spark: SparkSession, base: str) -> DataFrame:
    """For each daily report asked for: its slot, the day it looks at and that day's key figures."""
    reports = feedback_rows(read_table(spark, base, "model_replies")).select(
        "subject_id", F.col("feedback_date").alias("report_date"), "slot", F.col("generated_at").alias("requested_at"), "analysis_date")
    fitness = act.fitness_summary_mart(spark, base).select(
        "subject_id", F.col("target_date").alias("analysis_date"), "steps", "total_minutes_asleep", "calories_in")
    work = act.work_summary_mart(spark, base).select("subject_id", F.col("target_date").alias("analysis_date"), "work_score", "dev_score")
    day = ["subject_id", "analysis_date"]
    return reports.join(fitness, day, "left").join(work, day, "left").select(
        "subject_id", "report_date", "slot", "requested_at", "analysis_date", "steps", "total_minutes_asleep", "calories_in",
        "work_score", "dev_score")


def place_rows(answers: DataFrame) -> DataFrame:
    """The first successful answer of each place, which is valid JSON, as a row of the place cache."""
    body = {"place_name": "$.displayName.text", "formatted_address": "$.formattedAddress", "lat": "$.location.latitude", "lng": "$.location.longitude"}
    found = answers.where((F.col("status") == 200) & F.try_parse_json("body").isNotNull()).groupBy("place_id").agg(
        F.min_by(F.struct("body", "answered_at"), F.struct("answered_at", "answer_id")).alias("_a"))
    text = {name: F.get_json_object("_a.body", path) for name, path in body.items()}
    return found.select("place_id", text["place_name"].alias("place_name"), text["formatted_address"].alias("formatted_address"),
                        text["lat"].try_cast("double").alias("lat"), text["lng"].try_cast("double").alias("lng"),
                        F.col("_a.answered_at").alias("fetched_at"), F.lit(True).alias("added"))


def place_cache_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The place cache with the answers for visited places that it lacked, which are marked as ``added``.  Places
    whose lookups all failed stay out, so the next refresh takes up a later answer."""
    cache = read_table(spark, base, "place_cache").withColumn("added", F.lit(False))
    visits = read_table(spark, base, "timeline_raw").where(F.col("segment_type") == "visit")
    path = new_table_path(spark, "place_cache")
    append_table(cache, path)
    stored = read_table_at(spark, path, schema=cache.schema)
    append_table(refresh_lookup_cache(stored, visits, place_rows(read_table(spark, base, "place_answers")), "place_id"), path)
    return read_table_at(spark, path, schema=cache.schema)
