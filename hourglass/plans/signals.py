"""Daily signal jobs over every subject and date, and the nested daily context record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import devices as dev
from hourglass.operators import signals as sig
from hourglass.operators import timeline as tl
from hourglass.plans import activity as act
from hourglass.session import materialize, work_root
from hourglass.sources.tables import read_table


def _hourly(spark: SparkSession, base: str) -> DataFrame:
    return act.hourly_category_minutes(spark, base)


def _frame(spark: SparkSession, base: str) -> DataFrame:
    return sig.trend_frame(act.fitness_summary_mart(spark, base), act.work_summary_mart(spark, base))


def wake_and_bed_hours(spark: SparkSession, base: str) -> DataFrame:
    """Estimated wake and bedtime hours per subject and date."""
    return sig.wake_and_bed_hours(_hourly(spark, base))


def nap_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Afternoon nap minutes per subject and date."""
    return sig.nap_minutes(_hourly(spark, base))


def late_screen_time(spark: SparkSession, base: str) -> DataFrame:
    """Late-evening screen minutes per subject and date."""
    return sig.late_screen_time(_hourly(spark, base))


def past_midnight_activity(spark: SparkSession, base: str) -> DataFrame:
    """Non-sleep minutes after midnight per subject and date."""
    return sig.past_midnight_activity(_hourly(spark, base))


def sleep_deficit_streak(spark: SparkSession, base: str) -> DataFrame:
    """Trailing run of short-sleep days."""
    return sig.deficit_streak(_frame(spark, base))


def sleep_trend(spark: SparkSession, base: str) -> DataFrame:
    """Three-day sleep direction."""
    return sig.sleep_trend(_frame(spark, base))


def resting_hr_rise(spark: SparkSession, base: str) -> DataFrame:
    """Resting heart-rate rise alert."""
    return sig.resting_hr_rise(_frame(spark, base))


def sleep_work_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Lagged sleep/work and steps/sleep correlations."""
    return sig.lagged_correlations(_frame(spark, base))


def sleep_by_work_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Mean sleep on high- versus low-score work days."""
    return sig.sleep_by_work_cohort(_frame(spark, base))


def work_score_vs_week(spark: SparkSession, base: str) -> DataFrame:
    """Today's work score against the week's mean."""
    return sig.work_score_vs_week(_frame(spark, base))


def work_score_week_over_week(spark: SparkSession, base: str) -> DataFrame:
    """First week of the frame against the second."""
    return sig.work_score_week_over_week(_frame(spark, base))


def _nz(c: str):
    return F.nullif(F.col(c), F.lit(0))


def daily_context(spark: SparkSession, base: str) -> DataFrame:
    """One nested record per subject and day: fitness metrics, sleep efficiency, hours worked,
    meal strings and every daily signal, with its JSON text for downstream generation."""
    # Shared inputs are materialized once (written to the shared work folder) rather than
    # recomputed by every signal branch of the join below.
    work_root(spark)
    activity = act.device_activity(spark, base)
    work = materialize(dev.work_summary(activity, read_table(spark, base, "subjects")))
    timeline = tl.behavior_timeline(act.unified_events(spark, base, act.DEFAULT_AS_OF, activity), act.DEFAULT_AS_OF)
    hourly = materialize(tl.hourly_category_minutes(timeline))
    fitness = materialize(act.fitness_summary_mart(spark, base))
    meals = materialize(act.nutrition_mart(spark, base))
    frame = materialize(sig.trend_frame(fitness, work))
    keys = ["subject_id", "target_date"]

    def by_day(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("slot_date", "target_date")

    hour_signals = (
        by_day(sig.wake_and_bed_hours(hourly))
        .join(by_day(sig.nap_minutes(hourly)), keys, "full")
        .join(by_day(sig.late_screen_time(hourly)).withColumnRenamed("breakdown", "late_breakdown")
              .withColumnRenamed("total_minutes", "late_total_minutes"), keys, "full")
        .join(by_day(sig.past_midnight_activity(hourly)).withColumnRenamed("breakdown", "past_midnight"), keys, "full")
    )
    trends = (
        sig.deficit_streak(frame)
        .join(sig.sleep_trend(frame), keys)
        .join(sig.resting_hr_rise(frame), keys)
        .join(sig.lagged_correlations(frame), keys)
        .join(sig.sleep_by_work_cohort(frame), keys)
        .join(sig.work_score_vs_week(frame).withColumnRenamed("change", "vs_week_change"), keys)
        .join(sig.work_score_week_over_week(frame).withColumnRenamed("change", "wow_change"), keys)
    )
    meal_text = {
        m: F.when(F.col(f"{m}_items") != "", F.concat(F.col(f"{m}_items"), F.lit(" ("),
                  F.round(F.col(f"{m}_calories")).cast("bigint").cast("string"), F.lit("kcal)")))
        for m in ("breakfast", "lunch", "dinner", "snack")
    }
    df = fitness.join(work, keys, "left").join(meals, keys, "left").join(hour_signals, keys, "left").join(trends, keys, "left")
    record = F.struct(
        F.struct(
            _nz("steps").alias("steps"), _nz("calories_out").alias("calories_out"), _nz("calories_in").alias("calories_in"),
            F.col("net_calorie_balance"), _nz("total_minutes_asleep").alias("minutes_asleep"),
            F.try_divide(F.col("total_minutes_asleep"), _nz("total_time_in_bed")).alias("sleep_efficiency"),
            _nz("resting_heart_rate").alias("resting_heart_rate"), F.col("weight_kg"), F.col("activity_logs_str"),
        ).alias("fitness"),
        F.struct(
            F.bround(F.col("work_core_sec") / 3600, 1).alias("work_hours"), F.col("work_score"),
            F.bround(F.col("dev_core_sec") / 3600, 1).alias("dev_hours"), F.col("dev_score"),
        ).alias("work"),
        F.struct(*[v.alias(k) for k, v in meal_text.items()]).alias("meals"),
        F.struct(
            "wake_hour", "bed_hour", "nap_minutes", "late_total_minutes", "late_breakdown", "past_midnight",
            "streak_days", "sleep_trend_3d", "hr_from", "hr_to", "sleep_to_work_r", "steps_to_sleep_r",
            "avg_sleep_high", "avg_sleep_low", "today", "avg_7d", "vs_week_change", "prev7d_avg", "curr7d_avg", "wow_change",
        ).alias("signals"),
    )
    return df.select(*keys, record.alias("context")).withColumn("context_json", F.to_json("context"))
