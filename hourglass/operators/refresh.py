"""Incremental refresh of stored marts, one run at a time.

A run reads the target's high-water mark (or a clock-based lookback), recomputes only the
trailing range, and merges it into the stored table; repeating a run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.time import to_local
from hourglass.operators import devices as dev
from hourglass.operators import location as loc
from hourglass.operators import market as m
from hourglass.operators import meals as meal
from hourglass.operators import timeline as tl
from hourglass.operators import wearable as wb
from hourglass.operators.quality import require_keys
from hourglass.session import materialize
from hourglass.sources.store import merge_upsert, read_table_at, replace_changed, replace_where, table_exists

HOURLY_KEY = ["item_id", "ts_hour"]
DAILY_KEY = ["item_id", "ts_day"]


def refresh_hourly_prices(listings: DataFrame, table_path: str, overlap_hours: int = 50) -> None:
    """One refresh run of the hourly price table from the listings landed so far.

    An empty target is computed in full.  Otherwise, with M its latest ``ts_hour``, the mart
    is recomputed from rows observed at or after ``M - overlap_hours`` and merged on
    (item_id, ts_hour); older hours are kept as stored."""
    spark = listings.sparkSession
    source = listings
    if table_exists(spark, table_path):
        high = read_table_at(spark, table_path).agg(F.max("ts_hour")).collect()[0][0]
        if high is not None:
            source = listings.where(F.col("observed_at") >= F.lit(high - dt.timedelta(hours=overlap_hours)))
    bars = m.hourly_price_mart(source).withColumn("day", F.to_date("ts_hour"))
    merge_upsert(bars, table_path, HOURLY_KEY, ["day"])


def refresh_price_rollups(hourly: DataFrame, daily_path: str, baseline_path: str, daily_days: int = 3, baseline_days: int = 35) -> None:
    """One refresh run of the daily price and baseline tables after a refresh of the hourly table.

    With M the daily table's latest day before the run, daily rows from ``M - daily_days`` on and baseline rows from
    ``M - baseline_days`` on are recomputed and merged on (item_id, ts_day); an empty table takes everything.  The
    baseline's windows read the daily table, so they see older days however far back they lie."""
    spark = hourly.sparkSession
    high = read_table_at(spark, daily_path).agg(F.max("ts_day")).first()[0] if table_exists(spark, daily_path) else None

    def since(rows: DataFrame, column: str, days: int) -> DataFrame:
        return rows if high is None else rows.where(F.col(column) >= F.lit(high - dt.timedelta(days=days)).cast("timestamp_ntz"))

    month = F.trunc("ts_day", "month").alias("month")
    daily = m.daily_price_bars(since(hourly, "ts_hour", daily_days)).select("*", month)
    merge_upsert(daily, daily_path, DAILY_KEY, ["month"])
    baseline = m.price_baseline(read_table_at(spark, daily_path, schema=daily.schema))
    merge_upsert(since(baseline, "ts_day", baseline_days).select("*", month), baseline_path, DAILY_KEY, ["month"])


def _merge_changes(rows: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str]) -> None:
    """Upsert the rows that differ from the stored ones, so that only their partitions are rewritten."""
    stored = read_table_at(rows.sparkSession, path, schema=rows.schema).select(*rows.columns)
    merge_upsert(rows.subtract(stored), path, key, partition_by)


def repair_prices(listings: DataFrame, hourly_path: str, daily_path: str, baseline_path: str) -> DataFrame:
    """Bring the hourly, daily and baseline price tables in line with all listings.

    The hourly refresh never reads listings that land after its overlap, and its oldest hours lack earlier rows in
    their windows.  Bars are compared with the listings by their number of rows, and only those that miss some are
    replaced; the indicators of all hours are then computed over the stored bars, which are few beside the listings.
    Returns the repaired bars, one row per (item_id, ts_hour), with some figures before (NULL for a new hour) and
    after.  A second run finds none."""
    spark = listings.sparkSession
    bars = m.hourly_price_bars(listings).withColumn("day", F.to_date("ts_hour"))
    stored = read_table_at(spark, hourly_path).select(*bars.columns)
    figures = {"ticks": "ticks", "p5": "p5_price", "vwap": "vwap"}
    before = stored.select(*HOURLY_KEY, *(F.col(c).alias(f"{name}_before") for name, c in figures.items()))
    missed = bars.join(before, HOURLY_KEY, "left").where(F.coalesce("ticks_before", F.lit(0)) < F.col("ticks"))
    missed = materialize(missed, "missed-hours")
    bars = stored.join(missed, HOURLY_KEY, "left_anti").unionByName(missed.select(*bars.columns))
    replace_changed(m.price_indicators(bars).select(*m.HOURLY_COLUMNS, "day"), hourly_path, ["day"])
    month = F.trunc("ts_day", "month").alias("month")
    daily = m.daily_price_bars(read_table_at(spark, hourly_path)).select("*", month)
    _merge_changes(daily, daily_path, DAILY_KEY, ["month"])
    baseline = m.price_baseline(read_table_at(spark, daily_path)).select("*", month)
    _merge_changes(baseline, baseline_path, DAILY_KEY, ["month"])
    return missed.select(*HOURLY_KEY, *(c for name, after in figures.items() for c in (f"{name}_before", F.col(after).alias(f"{name}_after"))))


def refresh_device_activity(
    device_events: DataFrame,
    subjects: DataFrame,
    spark: SparkSession,
    table_path: str,
    run_day: dt.date,
    lookback_days: int = 14,
) -> None:
    """One daily refresh run of the categorized device activity table.

    Sees rows landed up to ``run_day``.  On an empty table the whole input is computed;
    otherwise only window and idle rows starting on or after midnight ``lookback_days``
    before the run, and every stored row of that range is replaced (keys no longer produced
    disappear).  Older rows stay."""
    landed = device_events.where(F.col("dt") <= F.lit(run_day.isoformat()))
    lo = run_day - dt.timedelta(days=lookback_days)
    existing = table_exists(spark, table_path)
    if existing:
        landed = dev.local_start_date(landed, subjects, spark).where(F.col("start_date") >= F.lit(lo)).drop("start_date")
    out = dev.device_activity(
        dev.window_events_clean(landed, subjects, spark), dev.idle_events_clean(landed, subjects, spark), subjects
    )
    if not existing:
        merge_upsert(out, table_path, ["subject_id", "event_pk"], ["event_date"])
        return
    scope = F.col("start_ts") >= F.lit(dt.datetime(lo.year, lo.month, lo.day)).cast("timestamp_ntz")
    replace_where(out, table_path, scope, ["event_date"], within=F.col("event_date") >= F.lit(lo))


#: The daily activity marts and the column that dates their rows.
MART_DATES = {"work": "target_date", "nutrition": "target_date", "stays": "stay_date", "routes": "route_date"}
#: What the work mart reads of the device activity.
WORK_COLUMNS = ["subject_id", "start_ts", "end_ts", "is_afk", "cat_main", "raw_app_name"]
#: The key of a subject's rows in each of them and in the timeline.
MART_KEYS = {"work": "target_date", "nutrition": "target_date", "stays": "stay_pk", "routes": "route_pk", "timeline": "time_slot"}


def dated_sources(sources: Mapping[str, DataFrame], spark: SparkSession) -> tuple[dict[str, DataFrame], int]:
    """The device, meal and location rows with ``start_date``, their local day, and how many days the longest
    event reaches beyond its own."""
    zones = sources["subjects"].select("subject_id", F.col("time_zone").alias("_tz"))
    places = sources["timeline_raw"].join(zones, "subject_id", "left")
    begin, end = to_local("start_time", "_tz", spark), to_local("end_time", "_tz", spark)
    longest = places.agg(F.max(F.date_diff(F.to_date(end), F.to_date(begin)))).first()[0]
    seconds = sources["device_events"].agg(F.max("duration")).first()[0]
    dated = {
        "device_events": dev.local_start_date(sources["device_events"], sources["subjects"], spark),
        "meal_days": sources["meal_days"].withColumn("start_date", F.to_date("date")),
        "timeline_raw": places.withColumn("start_date", F.to_date(begin)).drop("_tz"),
    }
    return dated, max(longest or 0, math.ceil((seconds or 0) / 86400))


def activity_marts(
    sources: Mapping[str, DataFrame], spark: SparkSession, columns: Sequence[str] = dev.EVENT_COLUMNS
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The marts of :data:`MART_DATES`, with the device activity and location segments they come from.

    ``columns`` are those of the activity to store; the marts need :data:`WORK_COLUMNS`."""
    subjects, raw = sources["subjects"], sources["device_events"]
    device = ["subject_id", "host", "start_ts", "end_ts"]
    windows = materialize(dev.window_events_clean(raw, subjects, spark).select(*device, "event_pk", "feed", "app", "title"), "windows")
    idle = materialize(dev.idle_events_clean(raw, subjects, spark).select(*device, "status"), "idle")
    activity = materialize(dev.device_activity(windows, idle, subjects).select(*columns), "activity")
    segments = materialize(loc.location_segments(sources["timeline_raw"], subjects, spark), "segments")
    days = materialize(meal.latest_meal_days(sources["meal_days"]), "meals")
    marts = {
        "work": dev.work_summary(activity, subjects),
        "nutrition": meal.nutrition_mart(meal.nutrient_columns(days), meal.meal_items(days)),
        "stays": loc.stays(segments, sources["place_cache"], subjects),
        "routes": loc.routes(loc.location_waypoints(sources["timeline_raw"], subjects, spark), segments),
    }
    return marts, activity, segments


def refresh_activity_marts(sources: Mapping[str, DataFrame], spark: SparkSession, folder: str, run_day: dt.date, days: int = 7) -> None:
    """One daily refresh run of the work, nutrition, stay, route and timeline tables below ``folder``.

    Sees rows landed up to ``run_day`` and replaces each table's rows dated ``days`` days before it or later; keys
    no longer produced disappear and older rows stay.  A run on missing tables writes everything.  At the end the keys
    of the replaced rows are checked; routes that are still open have none yet.  Only source rows
    whose events can reach the replaced days are read, except for wearable days: an open gap between heart-rate
    samples can start at any earlier one."""
    landed = {n: t.where(F.col("dt") <= F.lit(run_day.isoformat())) if "dt" in t.columns else t for n, t in sources.items()}
    first = run_day - dt.timedelta(days=days)
    timeline_path = f"{folder}/timeline"
    known = read_table_at(spark, timeline_path) if table_exists(spark, timeline_path) else None
    if known is not None:
        dated, reach = dated_sources(landed, spark)
        near = F.col("start_date") >= F.lit(first - dt.timedelta(days=reach))
        landed |= {n: t.where(near).drop("start_date") for n, t in dated.items()}
    marts, activity, segments = activity_marts(landed, spark)
    as_of = (run_day + dt.timedelta(days=1)).isoformat() + " 00:00:00"
    wearable = materialize(wb.latest_days(landed["wearable_days"]), "wearable-days")
    events = tl.unify_events(activity, wb.sleep_events(wb.sleep_logs(wearable)), wb.exercise_events(wb.activity_logs(wearable)),
                             loc.outing_events(segments), wb.heart_rate_gaps(wb.heart_rate(wearable), as_of))
    if known is not None:
        # Timelines that began earlier go on through days without events.
        began = known.where(F.col("slot_date") < F.lit(first)).select("subject_id").distinct()
        marks = {"event_date": F.lit(first), "start_ts": F.lit(first).cast("timestamp_ntz"), "end_ts": F.lit(first).cast("timestamp_ntz"), "is_afk": F.lit(False)}
        events = events.unionByName(began.select("subject_id", *(
            marks.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in events.schema if f.name != "subject_id")))
    marts["timeline"] = tl.behavior_timeline(materialize(events, "events"), as_of)
    checks = []
    for name, mart in marts.items():
        column = {**MART_DATES, "timeline": "slot_date"}[name]
        recent = F.col(column) >= F.lit(first)
        replace_where(mart if known is None else mart.where(recent), f"{folder}/{name}", recent, [column])
        stored = read_table_at(spark, f"{folder}/{name}", schema=mart.schema).where(recent)
        checks.append((name, stored.where("ended_at IS NOT NULL") if name == "routes" else stored, MART_KEYS[name]))
    require_keys(checks)
