"""The unified event stream, the dense 15-minute timeline and hourly category minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.time import floor_minutes
from hourglass.operators.devices import EVENT_COLUMNS
from hourglass.operators.intervals import slot_overlaps

SLOT_MINUTES = 15
SLOT_SECONDS = SLOT_MINUTES * 60


def unify_events(device_activity: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Bag union of all interval feeds in one schema; non-device rows are not idle and carry
    no host, app, title or usage."""
    out = device_activity.select(*EVENT_COLUMNS)
    for feed in feeds:
        filled = feed.select(
            *[
                F.col(c)
                if c in feed.columns
                else (F.lit(False) if c == "is_afk" else F.lit(None).cast("string")).alias(c)
                for c in EVENT_COLUMNS
            ]
        )
        out = out.unionByName(filled)
    return out


def slot_spine(events: DataFrame, as_of) -> DataFrame:
    """Every 15-minute slot from midnight of each subject's first event date up to ``as_of``.

    Generated per (subject, day) so no single row carries a long array."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    first = events.groupBy("subject_id").agg(F.min("event_date").alias("_d0"))
    days = first.select(
        "subject_id",
        F.explode(F.sequence(F.col("_d0"), F.to_date(cutoff - F.expr("INTERVAL 0.000001 SECOND")), F.expr("INTERVAL 1 DAY"))).alias("_d"),
    )
    slots = days.select(
        "subject_id",
        F.explode(
            F.sequence(
                F.col("_d").cast("timestamp_ntz"),
                (F.col("_d") + 1).cast("timestamp_ntz") - F.expr(f"INTERVAL {SLOT_MINUTES} MINUTES"),
                F.expr(f"INTERVAL {SLOT_MINUTES} MINUTES"),
            )
        ).alias("time_slot"),
    )
    return slots.where(F.col("time_slot") < cutoff)


def behavior_timeline(events: DataFrame, as_of, idle_priority_floor: int = 20, active_min_sec: int = 60) -> DataFrame:
    """Dominant category per subject and 15-minute slot.

    Overlap seconds are summed per (slot, category, subcategory, priority) as ``sub``;
    ``main`` sums a category and ``active`` the slot's time at priority >= 20.  When
    ``active`` reaches 60 s, low-priority candidates rank last; then ``main * priority``,
    ``sub`` and priority decide, descending, and names break ties.  An empty slot is
    UNOBSERVED with 900 s.  A subject's timeline starts at midnight of the first day with an event that is
    not idle and starts before ``as_of``; subjects without one have none.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    active = events.where(~F.col("is_afk") & (F.col("start_ts") < cutoff))
    over = slot_overlaps(active.select("subject_id", "start_ts", "end_ts", "cat_main", "cat_sub", "priority"), SLOT_MINUTES)
    over = over.where(F.col("time_slot") < cutoff)
    slot = ["subject_id", "time_slot"]
    sub = over.groupBy(*slot, "cat_main", "cat_sub", "priority").agg(F.sum("overlap_sec").alias("sub"))
    ws = Window.partitionBy(*slot)
    sub = sub.withColumn("main", F.sum("sub").over(Window.partitionBy(*slot, "cat_main"))).withColumn(
        "active", F.sum(F.when(F.col("priority") >= idle_priority_floor, F.col("sub")).otherwise(0)).over(ws)
    )
    demoted = F.when((F.col("active") >= active_min_sec) & (F.col("priority") < idle_priority_floor), 1).otherwise(0)
    order = [
        demoted.asc(),
        (F.col("main") * F.col("priority")).desc(),
        F.col("sub").desc(),
        F.col("priority").desc(),
        F.col("cat_main").asc(),
        F.col("cat_sub").asc_nulls_last(),
    ]
    winners = (
        sub.withColumn("_rn", F.row_number().over(ws.orderBy(*order)))
        .where(F.col("_rn") == 1)
        .select(*slot, "cat_main", "cat_sub", F.least(F.col("sub"), F.lit(SLOT_SECONDS)).cast("bigint").alias("overlap_sec"))
    )
    spine = slot_spine(active, as_of)
    df = spine.join(winners, slot, "left")
    step = F.expr(f"INTERVAL {SLOT_MINUTES} MINUTES")
    return df.select(
        "subject_id",
        "time_slot",
        (F.col("time_slot") + step).alias("time_slot_end"),
        F.to_date("time_slot").alias("slot_date"),
        F.coalesce("cat_main", F.lit("UNOBSERVED")).alias("cat_main"),
        "cat_sub",
        F.coalesce("overlap_sec", F.lit(SLOT_SECONDS).cast("bigint")).alias("overlap_sec"),
    )


def hourly_category_minutes(timeline: DataFrame) -> DataFrame:
    """Minutes per subject, date, hour and category (UNOBSERVED and UNKNOWN left out)."""
    return (
        timeline.where(~F.col("cat_main").isin("UNOBSERVED", "UNKNOWN"))
        .groupBy("subject_id", "slot_date", F.hour("time_slot").alias("hour"), "cat_main")
        .agg(F.round(F.sum("overlap_sec") / 60).cast("bigint").alias("minutes"))
    )


def category_heart_rate(timeline: DataFrame, samples: DataFrame, daily: DataFrame) -> DataFrame:
    """Per subject and activity category: heart-rate samples, their mean and maximum, and the mean distance from the
    day's resting rate.  A sample belongs to the slot of the timeline that holds its time."""
    known = timeline.where(~F.col("cat_main").isin("UNOBSERVED", "UNKNOWN")).select("subject_id", "time_slot", "cat_main")
    resting = daily.select("subject_id", F.col("target_date").alias("_day"), F.nullif("resting_heart_rate", F.lit(0)).alias("_resting"))
    samples = samples.where(F.col("bpm").isNotNull()).select(
        "subject_id", "bpm", F.to_date("ts").alias("_day"), floor_minutes("ts", SLOT_MINUTES).alias("time_slot"))
    rows = samples.join(known, ["subject_id", "time_slot"]).join(resting, ["subject_id", "_day"], "left")
    return rows.groupBy("subject_id", "cat_main").agg(
        F.count("*").alias("samples"), F.avg("bpm").alias("mean_bpm"), F.max("bpm").alias("max_bpm"),
        F.avg(F.col("bpm") - F.col("_resting")).alias("mean_above_resting"))
