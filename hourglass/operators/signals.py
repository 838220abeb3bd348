"""Daily signals for every (subject, date) at once.

Hour-based signals read the hourly category minutes.  Trend signals read a 14-day frame per
(subject, date): the subject's fitness rows of the 14 calendar days ending on the date, each
with that day's work score.  The frame is gathered with a range window over the date (at most
14 small structs per row) and evaluated with array higher-order functions, so every signal is
a column expression and nothing loops on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Categories counted as late-evening screen time.
SCREEN_CATEGORIES = ("GAME", "MEDIA", "MANGA", "BROWSING")

# Search order of bedtime hours: 20..23, then 0..4 of the same date.
BED_HOURS = (20, 21, 22, 23, 0, 1, 2, 3, 4)

FRAME_DAYS = 14


def _minutes_map(hourly: DataFrame, hours: Column, categories: Column) -> DataFrame:
    """Per (subject, date): map category -> summed minutes in the chosen hours (positive only)."""
    keys = ["subject_id", "slot_date"]
    per_cat = (
        hourly.where(hours & categories)
        .groupBy(*keys, "cat_main")
        .agg(F.sum("minutes").alias("m"))
        .where(F.col("m") > 0)
    )
    return per_cat.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("cat_main", "m")))).alias("breakdown"),
        F.sum("m").alias("total_minutes"),
    )


def _dates(hourly: DataFrame) -> DataFrame:
    return hourly.select("subject_id", "slot_date").distinct()


def wake_and_bed_hours(hourly: DataFrame, wake_max_minutes: int = 30, bed_min_minutes: int = 30) -> DataFrame:
    """Wake: first hour in 5..12 with a SLEEP entry under 30 minutes (an hour without a SLEEP
    entry never qualifies).  Bed: first hour of 20..23, 0..4 with at least 30 SLEEP minutes."""
    sleep = F.col("cat_main") == "SLEEP"
    h = F.col("hour")
    order = (h + 4) % 24
    agg = hourly.groupBy("subject_id", "slot_date").agg(
        F.min(F.when(sleep & h.between(5, 12) & (F.col("minutes") < wake_max_minutes), h)).alias("wake_hour"),
        F.min_by(
            F.when(sleep & h.isin(*BED_HOURS) & (F.col("minutes") >= bed_min_minutes), h),
            F.when(sleep & h.isin(*BED_HOURS) & (F.col("minutes") >= bed_min_minutes), order),
        ).alias("bed_hour"),
    )
    return agg.select("subject_id", "slot_date", F.col("wake_hour").cast("int"), F.col("bed_hour").cast("int"))


def nap_minutes(hourly: DataFrame, min_minutes: int = 20) -> DataFrame:
    """SLEEP minutes in hours 12..20, reported from ``min_minutes`` up."""
    total = F.sum(F.when((F.col("cat_main") == "SLEEP") & F.col("hour").between(12, 20), F.col("minutes")).otherwise(0))
    agg = hourly.groupBy("subject_id", "slot_date").agg(total.alias("_m"))
    return agg.select(
        "subject_id", "slot_date", F.when(F.col("_m") >= min_minutes, F.col("_m")).cast("bigint").alias("nap_minutes")
    )


def late_screen_time(hourly: DataFrame) -> DataFrame:
    """Screen-category minutes in hours 22..23: total and per-category map (NULL when none)."""
    m = _minutes_map(hourly, F.col("hour").between(22, 23), F.col("cat_main").isin(*SCREEN_CATEGORIES))
    return _dates(hourly).join(m, ["subject_id", "slot_date"], "left").select(
        "subject_id", "slot_date", F.col("total_minutes").cast("bigint"), "breakdown"
    )


def past_midnight_activity(hourly: DataFrame) -> DataFrame:
    """Non-SLEEP minutes by category in hours 0..3 (NULL when none)."""
    m = _minutes_map(hourly, F.col("hour").between(0, 3), F.col("cat_main") != "SLEEP")
    return _dates(hourly).join(m, ["subject_id", "slot_date"], "left").select("subject_id", "slot_date", "breakdown")


def trend_frame(fitness: DataFrame, work: DataFrame, days: int = FRAME_DAYS) -> DataFrame:
    """Per fitness row: ``frame``, the date-ordered array of the last ``days`` calendar days'
    rows (date, sleep_hours, work_score, steps, resting_heart_rate).  Sleep hours are rounded
    half-even to 1 decimal; 0 minutes is NULL."""
    scores = work.select("subject_id", "target_date", F.col("work_score").cast("int").alias("work_score"))
    df = fitness.join(scores, ["subject_id", "target_date"], "left")
    sleep = F.when(F.col("total_minutes_asleep") != 0, F.bround(F.col("total_minutes_asleep") / 60, 1))
    row = F.struct(
        F.col("target_date").alias("d"),
        sleep.alias("sleep"),
        F.col("work_score").alias("score"),
        F.col("steps").cast("double").alias("steps"),
        F.col("resting_heart_rate").alias("rhr"),
    )
    w = Window.partitionBy("subject_id").orderBy(F.unix_date("target_date")).rangeBetween(-(days - 1), 0)
    return df.select("subject_id", "target_date", F.sort_array(F.collect_list(row).over(w)).alias("frame"))


def _at(arr: Column, i: Column | int) -> Column:
    """Element ``i`` (1-based, negative from the end), NULL past either end of a short frame."""
    return F.try_element_at(arr, i if isinstance(i, Column) else F.lit(i))


def _last(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - (n - 1), F.lit(1)), n)


def deficit_streak(frame: DataFrame, below: float = 7.0) -> DataFrame:
    """Trailing run of days with sleep below ``below`` hours; NULL days neither count nor end
    the run.  NULL when the run is 0."""
    state = F.struct(F.lit(0).alias("n"), F.lit(False).alias("stop"))

    def step(acc, x):
        s = x["sleep"]
        stop = acc["stop"] | (s.isNotNull() & (s >= below))
        add = ~acc["stop"] & s.isNotNull() & (s < below)
        return F.struct(F.when(add, acc["n"] + 1).otherwise(acc["n"]).alias("n"), stop.alias("stop"))

    run = F.aggregate(F.reverse("frame"), state, step)["n"]
    return frame.select("subject_id", "target_date", F.when(run > 0, run).cast("int").alias("streak_days"))


def sleep_trend(frame: DataFrame, n: int = 3, floor_hours: float = 1.0) -> DataFrame:
    """Direction of the last ``n`` frame rows' sleep (values above 1 h): strictly falling is
    'declining', strictly rising 'improving'."""
    vals = F.transform(F.filter(_last(F.col("frame"), n), lambda x: x["sleep"] > floor_hours), lambda x: x["sleep"])
    pairs = F.sequence(F.lit(1), F.lit(n - 1))
    falling = F.forall(pairs, lambda i: _at(vals, i) > _at(vals, i + 1))
    rising = F.forall(pairs, lambda i: _at(vals, i) < _at(vals, i + 1))
    full = F.size(vals) == n
    trend = F.when(full & falling, "declining").when(full & rising, "improving")
    return frame.select("subject_id", "target_date", trend.alias("sleep_trend_3d"))


def resting_hr_rise(frame: DataFrame, n: int = 3, delta: int = 5) -> DataFrame:
    """Alert when the last ``n`` non-zero resting heart rates rose by ``delta`` or more."""
    vals = F.transform(
        F.filter(_last(F.col("frame"), n), lambda x: x["rhr"].isNotNull() & (x["rhr"] != 0)), lambda x: x["rhr"]
    )
    first, last = _at(vals, 1), _at(vals, -1)
    hit = (F.size(vals) == n) & ((last - first) >= delta)
    return frame.select(
        "subject_id", "target_date",
        F.when(hit, first).cast("bigint").alias("hr_from"), F.when(hit, last).cast("bigint").alias("hr_to"),
    )


def _lagged_r(frame: Column, x: str, y: str, min_pairs: int) -> Column:
    """Pearson r of x on row i with y on row i+1 over the frame (NULL pairs dropped)."""
    n = F.size(frame)
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.struct(
            _at(frame, i)[x].cast("double").alias("x"),
            _at(frame, i + 1)[y].cast("double").alias("y"),
        ),
    )
    pairs = F.when(n >= 2, F.filter(pairs, lambda p: p["x"].isNotNull() & p["y"].isNotNull()))
    zero = F.lit(0.0)
    sums = F.aggregate(
        pairs,
        F.struct(zero.alias("n"), zero.alias("sx"), zero.alias("sy"), zero.alias("sxx"), zero.alias("syy"), zero.alias("sxy")),
        lambda a, p: F.struct(
            (a["n"] + 1).alias("n"), (a["sx"] + p["x"]).alias("sx"), (a["sy"] + p["y"]).alias("sy"),
            (a["sxx"] + p["x"] * p["x"]).alias("sxx"), (a["syy"] + p["y"] * p["y"]).alias("syy"),
            (a["sxy"] + p["x"] * p["y"]).alias("sxy"),
        ),
    )
    k = sums["n"]
    vx = k * sums["sxx"] - sums["sx"] * sums["sx"]
    vy = k * sums["syy"] - sums["sy"] * sums["sy"]
    cov = k * sums["sxy"] - sums["sx"] * sums["sy"]
    tiny = 1e-9
    ok = (k >= min_pairs) & (vx > tiny) & (vy > tiny)
    return F.when(ok, F.round(cov / F.sqrt(vx * vy), 2))


def lagged_correlations(frame: DataFrame, min_pairs: int = 4, steps_min_abs: float = 0.4) -> DataFrame:
    """Sleep with the next row's work score (always), steps with the next row's sleep (only
    when ``abs(r) >= steps_min_abs``)."""
    s2w = _lagged_r(F.col("frame"), "sleep", "score", min_pairs)
    st2s = _lagged_r(F.col("frame"), "steps", "sleep", min_pairs)
    return frame.select(
        "subject_id", "target_date",
        s2w.alias("sleep_to_work_r"),
        F.when(F.abs(st2s) >= steps_min_abs, st2s).alias("steps_to_sleep_r"),
    )


def _mean(arr: Column) -> Column:
    total = F.aggregate(arr, F.lit(0.0), lambda a, v: a + v.cast("double"))
    return F.when(F.size(arr) > 0, total / F.size(arr))


def sleep_by_work_cohort(frame: DataFrame, hi: int = 60, lo: int = 30, min_days: int = 2) -> DataFrame:
    """Mean sleep on days with work score >= ``hi`` versus < ``lo`` (2 days each at least)."""
    with_sleep = F.filter("frame", lambda x: x["sleep"].isNotNull() & x["score"].isNotNull())
    high = F.transform(F.filter(with_sleep, lambda x: x["score"] >= hi), lambda x: x["sleep"])
    low = F.transform(F.filter(with_sleep, lambda x: x["score"] < lo), lambda x: x["sleep"])
    ok = (F.size(high) >= min_days) & (F.size(low) >= min_days)
    return frame.select(
        "subject_id", "target_date",
        F.when(ok, F.bround(_mean(high), 1)).alias("avg_sleep_high"),
        F.when(ok, F.bround(_mean(low), 1)).alias("avg_sleep_low"),
    )


def signed_percent(change: Column) -> Column:
    """'+12%' / '-8%': a signed whole percent (half-even), as reports print it.  A small fall is '-0%'."""
    whole = F.bround(change, 0)
    return F.when((whole == 0) & (change < 0), "-0%").otherwise(F.format_string("%+.0f%%", whole))


def work_score_vs_week(frame: DataFrame, n: int = 7) -> DataFrame:
    """Today's work score against the mean of the frame's last ``n`` rows (NULL scores skipped)."""
    today = _at(F.col("frame"), -1)["score"]
    scores = F.filter(F.transform(_last(F.col("frame"), n), lambda x: x["score"]), lambda v: v.isNotNull())
    mean = _mean(scores)
    change = F.when(mean != 0, (today - mean) / F.abs(mean) * 100)
    has = today.isNotNull()
    return frame.select(
        "subject_id", "target_date",
        F.when(has, today).cast("int").alias("today"),
        F.when(has, F.bround(mean, 1)).alias("avg_7d"),
        F.when(has & change.isNotNull(), signed_percent(change)).alias("change"),
    )


def work_score_week_over_week(frame: DataFrame, n: int = 7) -> DataFrame:
    """Mean work score of the frame's first ``n`` rows against the remaining rows."""
    arr = F.col("frame")
    first = F.filter(F.transform(F.slice(arr, 1, n), lambda x: x["score"]), lambda v: v.isNotNull())
    rest = F.filter(
        F.transform(F.slice(arr, n + 1, FRAME_DAYS), lambda x: x["score"]),
        lambda v: v.isNotNull(),
    )
    prev, curr = _mean(first), _mean(rest)
    ok = (F.size(first) > 0) & (F.size(rest) > 0)
    change = F.when(prev != 0, (curr - prev) / F.abs(prev) * 100)
    return frame.select(
        "subject_id", "target_date",
        F.when(ok, F.bround(prev, 1)).alias("prev7d_avg"),
        F.when(ok, F.bround(curr, 1)).alias("curr7d_avg"),
        F.when(ok & change.isNotNull(), signed_percent(change)).alias("change"),
    )
