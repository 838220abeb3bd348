"""Signals of a day from its hourly minutes, on small rows made for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.operators import signals

DAY, NEXT = dt.date(2026, 4, 1), dt.date(2026, 4, 2)


def hourly(spark, *rows):
    """(date, hour, category, minutes) rows of one person."""
    return spark.createDataFrame([(1, *r) for r in rows], "subject_id long, slot_date date, hour int, cat_main string, minutes long")


def by_day(df):
    return {r.slot_date: tuple(r)[2:] for r in df.collect()}


def test_wake_and_bed_hours(spark):
    rows = hourly(spark, (DAY, 4, "SLEEP", 10), (DAY, 6, "SLEEP", 30), (DAY, 7, "SLEEP", 15), (DAY, 8, "SLEEP", 5), (DAY, 5, "WORK", 60),
                  (DAY, 0, "SLEEP", 60), (DAY, 23, "SLEEP", 30), (DAY, 22, "SLEEP", 29), (NEXT, 1, "SLEEP", 45), (NEXT, 13, "SLEEP", 10))
    assert by_day(signals.wake_and_bed_hours(rows)) == {DAY: (7, 23), NEXT: (None, 1)}


def test_naps_count_from_twenty_minutes(spark):
    rows = hourly(spark, (DAY, 12, "SLEEP", 10), (DAY, 20, "SLEEP", 10), (DAY, 21, "SLEEP", 60), (NEXT, 14, "SLEEP", 19), (NEXT, 11, "SLEEP", 60))
    assert by_day(signals.nap_minutes(rows)) == {DAY: (20,), NEXT: (None,)}


def test_late_screen_time(spark):
    rows = hourly(spark, (DAY, 22, "GAME", 20), (DAY, 23, "GAME", 5), (DAY, 23, "MEDIA", 10), (DAY, 23, "MANGA", 0), (DAY, 23, "WORK", 30),
                  (DAY, 21, "MEDIA", 60), (NEXT, 9, "MEDIA", 60))
    assert by_day(signals.late_screen_time(rows)) == {DAY: (35, {"GAME": 25, "MEDIA": 10}), NEXT: (None, None)}


def test_past_midnight_activity(spark):
    rows = hourly(spark, (DAY, 0, "GAME", 20), (DAY, 3, "GAME", 5), (DAY, 4, "GAME", 60), (DAY, 1, "SLEEP", 60), (NEXT, 2, "SLEEP", 60))
    assert by_day(signals.past_midnight_activity(rows)) == {DAY: ({"GAME": 25},), NEXT: (None,)}


def frame(spark, *days):
    """One frame whose rows are (sleep hours, work score)."""
    rows = [(DAY + dt.timedelta(days=i), sleep, score, 0.0, 60) for i, (sleep, score) in enumerate(days)]
    return spark.createDataFrame([(1, rows[-1][0], rows)], "subject_id long, target_date date, "
                                 "frame array<struct<d: date, sleep: double, score: int, steps: double, rhr: long>>")


def test_sleep_after_busy_and_idle_days(spark):
    days = [(6.0, 60), (7.0, 90), (8.0, 29), (9.0, 0), (1.0, 30), (None, 99), (5.0, None)]
    assert tuple(signals.sleep_by_work_cohort(frame(spark, *days)).first())[2:] == (6.5, 8.5)
    assert tuple(signals.sleep_by_work_cohort(frame(spark, *days[:3])).first())[2:] == (None, None)


def test_trend_frames_hold_the_days_before(spark):
    fitness = spark.createDataFrame([(1, DAY, 375, 10, 60), (1, NEXT, 0, 20, 61), (1, DAY + dt.timedelta(days=14), 420, 30, 62)],
                                    "subject_id long, target_date date, total_minutes_asleep long, steps long, resting_heart_rate long")
    work = spark.createDataFrame([(1, NEXT, 80)], "subject_id long, target_date date, work_score int")
    got = {r.target_date: [tuple(x)[1:3] for x in r.frame] for r in signals.trend_frame(fitness, work).collect()}
    assert got == {DAY: [(6.2, None)], NEXT: [(6.2, None), (None, 80)], DAY + dt.timedelta(days=14): [(None, 80), (7.0, None)]}


def test_changes_keep_their_sign(spark):
    changes = {12.5: "+12%", -8.4: "-8%", -0.3: "-0%", 0.3: "+0%", 0.0: "+0%"}
    got = spark.range(1).select(*(signals.signed_percent(F.lit(c)) for c in changes)).first()
    assert list(got) == list(changes.values())
