"""Wearable day payloads: daily metrics, sleep and workout logs, heart-rate samples, and the
timeline events derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.keys import surrogate_key
from hourglass.functions.time import seconds, ts_text
from hourglass.operators.intervals import dedupe_best, next_sample

# Schema of the inner payload of a wearable day (the text inside the outer ``raw_json`` field).
DAY_SCHEMA = """
date STRING,
activities STRUCT<
  summary: STRUCT<steps: BIGINT, caloriesOut: BIGINT, activityCalories: BIGINT, caloriesBMR: BIGINT,
    floors: BIGINT, elevation: DOUBLE, sedentaryMinutes: BIGINT, lightlyActiveMinutes: BIGINT,
    fairlyActiveMinutes: BIGINT, veryActiveMinutes: BIGINT>,
  activities: ARRAY<STRUCT<logId: BIGINT, name: STRING, startDate: STRING, startTime: STRING,
    duration: BIGINT, steps: BIGINT, calories: BIGINT, distance: DOUBLE>>>,
sleep STRUCT<
  summary: STRUCT<totalMinutesAsleep: BIGINT, totalTimeInBed: BIGINT,
    stages: STRUCT<deep: BIGINT, light: BIGINT, rem: BIGINT, wake: BIGINT>>,
  sleep: ARRAY<STRUCT<logId: BIGINT, isMainSleep: BOOLEAN, startTime: STRING, endTime: STRING,
    duration: BIGINT, minutesAsleep: BIGINT, efficiency: BIGINT>>>,
heart STRUCT<
  `activities-heart`: ARRAY<STRUCT<value: STRUCT<restingHeartRate: BIGINT>>>,
  `activities-heart-intraday`: STRUCT<dataset: ARRAY<STRUCT<time: STRING, value: BIGINT>>>>,
body STRUCT<body: STRUCT<weight: DOUBLE, fat: DOUBLE, bmi: DOUBLE>>
"""

POUND_KG = 0.453592

TIMELINE_COLUMNS = [
    "subject_id", "event_pk", "event_date", "source_system", "source_detail", "start_ts", "end_ts",
    "cat_main", "cat_sub", "priority",
]


def _ms_to_whole_sec(ms: Column) -> Column:
    """Milliseconds to whole seconds by integer division (truncated toward zero)."""
    q = ms / 1000
    return F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q)).cast("bigint")


def latest_days(raw: DataFrame) -> DataFrame:
    """The latest poll of each (subject, day), with the doubly encoded payload decoded once."""
    latest = dedupe_best(raw, ["subject_id", "dt"], [F.col("fetched_at").desc()])
    inner = F.get_json_object(F.col("raw_json"), "$.raw_json")
    return latest.select("subject_id", "dt", F.from_json(inner, DAY_SCHEMA).alias("p"))


def daily_summary(days: DataFrame) -> DataFrame:
    """One row per (subject, day) of daily metrics; weight converted from pounds."""
    s = F.col("p.activities.summary")
    sl = F.col("p.sleep.summary")
    rhr = F.try_element_at(F.col("p.heart.`activities-heart`"), F.lit(1))["value"]["restingHeartRate"]
    return days.select(
        "subject_id",
        F.to_date("dt").alias("target_date"),
        s["steps"].alias("steps"),
        s["caloriesOut"].alias("calories_out"),
        s["activityCalories"].alias("activity_calories"),
        s["caloriesBMR"].alias("calories_bmr"),
        s["floors"].alias("floors"),
        s["elevation"].alias("elevation"),
        s["sedentaryMinutes"].alias("sedentary_minutes"),
        s["lightlyActiveMinutes"].alias("lightly_active_minutes"),
        s["fairlyActiveMinutes"].alias("fairly_active_minutes"),
        s["veryActiveMinutes"].alias("very_active_minutes"),
        sl["totalMinutesAsleep"].alias("total_minutes_asleep"),
        sl["totalTimeInBed"].alias("total_time_in_bed"),
        sl["stages"]["deep"].alias("sleep_deep_minutes"),
        sl["stages"]["light"].alias("sleep_light_minutes"),
        sl["stages"]["rem"].alias("sleep_rem_minutes"),
        sl["stages"]["wake"].alias("sleep_wake_minutes"),
        F.when(F.size(F.col("p.heart.`activities-heart`")) > 0, rhr).alias("resting_heart_rate"),
        F.round(F.col("p.body.body.weight") * POUND_KG, 1).alias("weight_kg"),
        F.col("p.body.body.fat").alias("body_fat_pct"),
        F.col("p.body.body.bmi").alias("bmi"),
    )


def latest_log(df: DataFrame, day_col: str) -> DataFrame:
    """One row per log; one seen on several days keeps the latest day."""
    return dedupe_best(df, ["subject_id", "log_id"], [F.col(day_col).desc()])


def sleep_entries(days: DataFrame) -> DataFrame:
    """One row per day and sleep log with an id."""
    df = days.select("subject_id", "dt", F.explode("p.sleep.sleep").alias("e")).where(F.col("e.logId").isNotNull())
    return df.select(
        "subject_id",
        F.col("e.logId").alias("log_id"),
        F.to_date("dt").alias("sleep_date"),
        F.col("e.isMainSleep").alias("is_main_sleep"),
        F.col("e.startTime").try_cast("timestamp_ntz").alias("start_ts"),
        F.col("e.endTime").try_cast("timestamp_ntz").alias("end_ts"),
        _ms_to_whole_sec(F.col("e.duration")).alias("duration_sec"),
        F.col("e.minutesAsleep").alias("minutes_asleep"),
        F.col("e.efficiency").alias("efficiency"),
    )


def sleep_logs(days: DataFrame) -> DataFrame:
    """One row per sleep log with an id; a log seen on several days keeps the latest day."""
    return latest_log(sleep_entries(days), "sleep_date")


def activity_entries(days: DataFrame) -> DataFrame:
    """One row per day and logged workout with an id; start = start date plus ``HH:mm``."""
    df = days.select("subject_id", "dt", F.explode("p.activities.activities").alias("e")).where(
        F.col("e.logId").isNotNull()
    )
    start = F.concat_ws(" ", F.col("e.startDate"), F.col("e.startTime"))
    return df.select(
        "subject_id",
        F.col("e.logId").alias("log_id"),
        F.to_date("dt").alias("activity_date"),
        F.col("e.name").alias("name"),
        F.try_to_timestamp(start, F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz").alias("start_ts"),
        _ms_to_whole_sec(F.col("e.duration")).alias("duration_sec"),
        F.col("e.steps").alias("steps"),
        F.col("e.calories").alias("calories"),
        F.col("e.distance").alias("distance"),
    )


def activity_logs(days: DataFrame) -> DataFrame:
    """One row per logged workout with an id; one seen on several days keeps the latest day."""
    return latest_log(activity_entries(days), "activity_date")


def heart_rate(days: DataFrame) -> DataFrame:
    """One row per intraday sample with a time; repeated samples at one time count once."""
    df = days.select(
        "subject_id", "dt", F.explode(F.col("p.heart.`activities-heart-intraday`.dataset")).alias("e")
    ).where(F.col("e.time").isNotNull())
    stamp = F.concat_ws(" ", F.col("dt"), F.col("e.time"))
    ts = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("ts")
    df = df.select("subject_id", "dt", "e.time", ts, F.col("e.value").alias("bpm")).where(F.col("ts").isNotNull())
    # The key is a digest, which doesn't compress: samples are dealt out without it.
    df = df.repartition("subject_id", "ts").select(
        "subject_id", "ts", "bpm", surrogate_key(F.concat(F.col("dt"), F.lit("T"), F.col("time")), sep="").alias("heartrate_pk"))
    return dedupe_best(df, ["subject_id", "ts"], [F.col("heartrate_pk")])


def _timeline(df: DataFrame, detail: str) -> DataFrame:
    return df.select(
        "subject_id", "event_pk", F.to_date("start_ts").alias("event_date"), F.lit("fitbit").alias("source_system"),
        F.lit(detail).alias("source_detail"), "start_ts", "end_ts", "cat_main", "cat_sub",
        F.col("priority").cast("int").alias("priority"),
    )


def sleep_events(logs: DataFrame) -> DataFrame:
    """Sleep logs as SLEEP timeline events (main sleep or nap), priority 100."""
    df = logs.select(
        "subject_id", "start_ts", "end_ts",
        surrogate_key(F.lit("fitbit_sleep"), F.col("log_id").cast("string")).alias("event_pk"),
        F.lit("SLEEP").alias("cat_main"),
        F.when(F.col("is_main_sleep"), "main sleep").otherwise("nap").alias("cat_sub"),
        F.lit(100).alias("priority"),
    )
    return _timeline(df, "fitbit_sleep")


# Workout names that are not exercise events (compared lower-cased).
WALK_NAMES = ("walk", "walking")


def exercise_events(logs: DataFrame) -> DataFrame:
    """Workouts other than walks as HEALTH events, priority 90 (NULL names dropped)."""
    df = logs.where(F.col("name").isNotNull() & ~F.lower("name").isin(*WALK_NAMES)).select(
        "subject_id", "start_ts",
        (F.col("start_ts") + seconds(F.col("duration_sec"))).alias("end_ts"),
        surrogate_key(F.lit("fitbit_activity"), F.col("log_id").cast("string")).alias("event_pk"),
        F.lit("HEALTH").alias("cat_main"),
        F.col("name").alias("cat_sub"),
        F.lit(90).alias("priority"),
    )
    return _timeline(df, "fitbit_activity")


def heart_rate_gaps(samples: DataFrame, as_of, bath_min: int = 15, unknown_min: int = 300) -> DataFrame:
    """Gaps between heart-rate samples (the last one runs to ``as_of``): at least
    ``unknown_min`` minutes is UNKNOWN (priority 12), at least ``bath_min`` is BATH (15)."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    df = next_sample(samples.where(F.col("ts") <= cutoff).select("subject_id", "ts"), ["subject_id"])
    df = df.withColumn("end_ts", F.coalesce("next_ts", cutoff)).withColumnRenamed("ts", "start_ts")
    gap = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts"))
    minute = 60 * 1_000_000
    df = df.withColumn("_gap", gap).where(F.col("_gap") >= bath_min * minute)
    unknown = F.col("_gap") >= unknown_min * minute
    df = df.select(
        "subject_id", "start_ts", "end_ts",
        surrogate_key(F.lit("fitbit_hr_gap"), ts_text("start_ts"), ts_text("end_ts")).alias("event_pk"),
        F.when(unknown, "UNKNOWN").otherwise("BATH").alias("cat_main"),
        F.when(unknown, "unknown").otherwise("bath").alias("cat_sub"),
        F.when(unknown, 12).otherwise(15).alias("priority"),
    )
    return _timeline(df, "fitbit_hr_gap")
