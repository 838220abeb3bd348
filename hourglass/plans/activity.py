"""Activity jobs: cleaned device, wearable, meal and location tables, the unified event
stream, the 15-minute timeline and the daily marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import devices as dev
from hourglass.operators import location as loc
from hourglass.operators import meals as meal
from hourglass.operators import timeline as tl
from hourglass.operators import wearable as wb
from hourglass.operators.health import fitness_summary
from hourglass.operators.trading import uncached_keys
from hourglass.session import materialize, new_table_path
from hourglass.sources.store import merge_upsert, read_table_at, replace_where
from hourglass.sources.tables import read_table

# Reference time of the timeline and the open heart-rate gap: the end of the data span.
DEFAULT_AS_OF = "2026-06-01 00:00:00"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def window_events_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned device window events."""
    return dev.window_events_clean(_t(spark, base, "device_events"), _t(spark, base, "subjects"), spark)


def idle_events_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned idle and active intervals per device."""
    return dev.idle_events_clean(_t(spark, base, "device_events"), _t(spark, base, "subjects"), spark)


def event_categorize(spark: SparkSession, base: str) -> DataFrame:
    """Category, subcategory and priority of each cleaned window event."""
    windows = window_events_clean(spark, base)
    return dev.categorized_windows(windows, _t(spark, base, "subjects")).select("event_pk", "cat_main", "cat_sub", "priority")


def device_activity(spark: SparkSession, base: str) -> DataFrame:
    """Categorized device activity split by idle intervals (not stored)."""
    raw = _t(spark, base, "device_events")
    subjects = _t(spark, base, "subjects")
    # The cleaned tables are each read several times by the split below; materialized once,
    # the raw events are scanned once per feed kind instead of once per use.
    windows = materialize(dev.window_events_clean(raw, subjects, spark))
    idle = materialize(dev.idle_events_clean(raw, subjects, spark))
    return materialize(dev.device_activity(windows, idle, subjects))


def device_activity_mart(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Categorized device activity, merged on (subject_id, event_pk) into the table stored at ``table`` (if None, a new one)."""
    df = device_activity(spark, base)
    path = table or new_table_path(spark, "device_activity")
    merge_upsert(df, path, ["subject_id", "event_pk"], ["event_date"])
    return read_table_at(spark, path, schema=df.schema).select(*df.columns)


def _wearable_days(spark: SparkSession, base: str) -> DataFrame:
    return wb.latest_days(_t(spark, base, "wearable_days"))


def wearable_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily wearable metrics decoded from the doubly encoded payload."""
    return wb.daily_summary(_wearable_days(spark, base))


def wearable_sleep_logs(spark: SparkSession, base: str) -> DataFrame:
    """One row per wearable sleep log."""
    return wb.sleep_logs(_wearable_days(spark, base))


def wearable_activity_logs(spark: SparkSession, base: str) -> DataFrame:
    """One row per logged workout."""
    return wb.activity_logs(_wearable_days(spark, base))


def wearable_heart_rate(spark: SparkSession, base: str) -> DataFrame:
    """One row per intraday heart-rate sample."""
    return wb.heart_rate(_wearable_days(spark, base))


def sleep_events(spark: SparkSession, base: str) -> DataFrame:
    """Sleep logs as timeline events."""
    return wb.sleep_events(wearable_sleep_logs(spark, base))


def exercise_events(spark: SparkSession, base: str) -> DataFrame:
    """Workouts other than walks as timeline events."""
    return wb.exercise_events(wearable_activity_logs(spark, base))


def heart_rate_gaps(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Heart-rate gaps read as bathing or unknown time."""
    return wb.heart_rate_gaps(wearable_heart_rate(spark, base), as_of)


def location_segments(spark: SparkSession, base: str) -> DataFrame:
    """Visits and movement activities in local time, de-duplicated."""
    return loc.location_segments(_t(spark, base, "timeline_raw"), _t(spark, base, "subjects"), spark)


def location_waypoints(spark: SparkSession, base: str) -> DataFrame:
    """Points of recorded travel paths."""
    return loc.location_waypoints(_t(spark, base, "timeline_raw"), _t(spark, base, "subjects"), spark)


def outing_events(spark: SparkSession, base: str) -> DataFrame:
    """Time away from home as timeline events."""
    return loc.outing_events(location_segments(spark, base))


def unified_events(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, activity: DataFrame | None = None) -> DataFrame:
    """All interval feeds in one event schema (``activity``: device activity already computed)."""
    # Sleep logs, workouts and heart-rate samples all come from the decoded payload: decode once.
    days = materialize(_wearable_days(spark, base), "wearable_days")
    return tl.unify_events(
        activity if activity is not None else device_activity(spark, base),
        wb.sleep_events(wb.sleep_logs(days)),
        wb.exercise_events(wb.activity_logs(days)),
        outing_events(spark, base),
        wb.heart_rate_gaps(wb.heart_rate(days), as_of),
    )


def behavior_timeline(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, activity: DataFrame | None = None) -> DataFrame:
    """Dense 15-minute timeline (not stored; ``activity``: device activity already computed)."""
    # The events feed both the slot spine and the overlap table.
    return tl.behavior_timeline(materialize(unified_events(spark, base, as_of, activity)), as_of)


def behavior_timeline_mart(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Dense 15-minute timeline, replacing the recomputed slot range of the table stored at ``table`` (if None, a new one)."""
    df = behavior_timeline(spark, base, as_of)
    path = table or new_table_path(spark, "behavior_timeline")

    def recomputed(staged: DataFrame):
        lo = F.lit(staged.agg(F.min("time_slot")).first()[0])
        return (F.col("slot_date") >= F.to_date(lo)) & (F.col("time_slot") >= lo) & (F.col("time_slot") < F.lit(as_of).cast("timestamp_ntz"))

    replace_where(df, path, recomputed, ["slot_date"])
    return read_table_at(spark, path, schema=df.schema).select(*df.columns)


def hourly_category_minutes(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Minutes per subject, date, hour and category of the timeline."""
    return tl.hourly_category_minutes(behavior_timeline(spark, base, as_of))


def work_summary_mart(spark: SparkSession, base: str, activity: DataFrame | None = None) -> DataFrame:
    """Daily work and development scores per subject (``activity``: device activity already computed)."""
    activity = activity if activity is not None else device_activity(spark, base)
    return dev.work_summary(activity, _t(spark, base, "subjects"))


def _meal_days(spark: SparkSession, base: str) -> DataFrame:
    return meal.latest_meal_days(_t(spark, base, "meal_days"))


def meal_items(spark: SparkSession, base: str) -> DataFrame:
    """One row per logged food item per meal."""
    return meal.meal_items(_meal_days(spark, base))


def nutrient_columns(spark: SparkSession, base: str) -> DataFrame:
    """Daily nutrient totals as typed columns."""
    return meal.nutrient_columns(_meal_days(spark, base))


def nutrition_mart(spark: SparkSession, base: str) -> DataFrame:
    """Meals and nutrients per subject and day."""
    days = _meal_days(spark, base)
    return meal.nutrition_mart(meal.nutrient_columns(days), meal.meal_items(days))


def fitness_summary_mart(spark: SparkSession, base: str) -> DataFrame:
    """Daily fitness summary with calories eaten, workouts digest and 7-day means."""
    days = materialize(_wearable_days(spark, base), "wearable_days")
    return fitness_summary(wb.daily_summary(days), wb.activity_logs(days), meal.nutrient_columns(_meal_days(spark, base)))


def stays_mart(spark: SparkSession, base: str) -> DataFrame:
    """Visits away from home with place names and stay length."""
    return loc.stays(location_segments(spark, base), _t(spark, base, "place_cache"), _t(spark, base, "subjects"))


def routes_mart(spark: SparkSession, base: str) -> DataFrame:
    """Travel routes labelled with their transport mode."""
    return loc.routes(location_waypoints(spark, base), location_segments(spark, base))


def place_trips(spark: SparkSession, base: str) -> DataFrame:
    """How often and how each person travels between two places."""
    return loc.place_trips(materialize(location_segments(spark, base), "segments"), _t(spark, base, "place_cache"))


def activity_heart_rate(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Heart rate during each category of activity, and its distance from the resting rate."""
    days = materialize(_wearable_days(spark, base), "wearable_days")
    return tl.category_heart_rate(behavior_timeline(spark, base, as_of), wb.heart_rate(days), wb.daily_summary(days))


def uncached_places(spark: SparkSession, base: str) -> DataFrame:
    """Visited place ids that the place cache does not hold yet."""
    visits = _t(spark, base, "timeline_raw").where(F.col("segment_type") == "visit")
    return uncached_keys(visits, _t(spark, base, "place_cache"), "place_id")


# Reference SQL (DuckDB dialect, tables registered as views under their names), restating what
# the job of the same name returns; tests compare the two row for row.
MEAL_ITEMS_SQL = """
WITH latest AS (
    SELECT * FROM meal_days
    QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY fetched_at DESC) = 1
),
meals AS (
    SELECT subject_id, date, 'breakfast' AS meal_type, meal_records.breakfast.items AS items FROM latest
    UNION ALL SELECT subject_id, date, 'lunch', meal_records.lunch.items FROM latest
    UNION ALL SELECT subject_id, date, 'dinner', meal_records.dinner.items FROM latest
    UNION ALL SELECT subject_id, date, 'snack', meal_records.sweets.items FROM latest
),
numbered AS (
    SELECT subject_id, date, meal_type, generate_subscripts(items, 1) AS pos, unnest(items) AS it
    FROM meals WHERE items IS NOT NULL
)
SELECT subject_id, upper(md5(date || meal_type || it.name || CAST(pos AS VARCHAR))) AS meal_pk,
       CAST(date AS DATE) AS meal_date, meal_type, CAST(pos AS INTEGER) AS item_position, it.name AS item_name,
       it.quantity AS quantity, it.kcal AS kcal
FROM numbered WHERE it.name IS NOT NULL
"""

# Nutrient columns: summary key and output column.
_NUTRIENT_SQL_COLUMNS = [
    ("energy", "calories_kcal"), ("protein", "protein_g"), ("fat", "fat_g"), ("carbohydrate", "carbs_g"),
    ("fiber", "fiber_g"), ("salt", "salt_g"), ("saturated_fat", "saturated_fat_g"), ("potassium", "potassium_mg"),
    ("calcium", "calcium_mg"), ("iron", "iron_mg"), ("vitamin_a", "vitamin_a_mcg"), ("vitamin_e", "vitamin_e_mg"),
    ("vitamin_b1", "vitamin_b1_mg"), ("vitamin_b2", "vitamin_b2_mg"), ("vitamin_b6", "vitamin_b6_mg"),
    ("vitamin_c", "vitamin_c_mg"),
]

NUTRIENT_COLUMNS_SQL = """
WITH latest AS (
    SELECT * FROM meal_days
    QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY fetched_at DESC) = 1
)
SELECT subject_id, CAST(date AS DATE) AS target_date, """ + ", ".join(
    f"nutrition_summary['{key}'].value AS {col}" for key, col in _NUTRIENT_SQL_COLUMNS
) + """
FROM latest
"""

UNCACHED_PLACES_SQL = """
SELECT DISTINCT place_id FROM timeline_raw t
WHERE segment_type = 'visit' AND place_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM place_cache c WHERE c.place_id = t.place_id)
"""

LOCATION_SEGMENTS_SQL = """
WITH seg AS (
    SELECT DISTINCT ON (t.subject_id, start_time, end_time, segment_type) t.*, s.time_zone
    FROM timeline_raw t JOIN subjects s USING (subject_id)
    WHERE segment_type IN ('visit', 'activity') AND start_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT subject_id, upper(md5(start_time || '|' || end_time || '|' || segment_type)) AS segment_pk, segment_type,
       timezone(time_zone, CAST(start_time AS TIMESTAMPTZ)) AS start_ts,
       timezone(time_zone, CAST(end_time AS TIMESTAMPTZ)) AS end_ts,
       CAST(timezone(time_zone, CAST(start_time AS TIMESTAMPTZ)) AS DATE) AS event_date,
       place_id, place_semantic_type, place_lat_lng, activity_type, distance_meters
FROM seg
"""

_SLEEP_LOGS = """
sleep_latest AS (
    SELECT subject_id, dt, json_extract_string(raw_json, '$.raw_json') AS payload FROM wearable_days
    QUALIFY row_number() OVER (PARTITION BY subject_id, dt ORDER BY fetched_at DESC) = 1
),
sleep_entries AS (
    SELECT subject_id, dt, unnest(from_json(json_extract(payload, '$.sleep.sleep'),
        '[{"logId": "BIGINT", "isMainSleep": "BOOLEAN", "startTime": "VARCHAR", "endTime": "VARCHAR",
           "duration": "BIGINT", "minutesAsleep": "BIGINT", "efficiency": "BIGINT"}]')) AS e
    FROM sleep_latest
),
sleep_logs AS (
    SELECT subject_id, e.logId AS log_id, CAST(dt AS DATE) AS sleep_date, e.isMainSleep AS is_main_sleep,
           TRY_CAST(e.startTime AS TIMESTAMP) AS start_ts, TRY_CAST(e.endTime AS TIMESTAMP) AS end_ts,
           CAST(trunc(e.duration / 1000) AS BIGINT) AS duration_sec, e.minutesAsleep AS minutes_asleep,
           e.efficiency AS efficiency
    FROM sleep_entries WHERE e.logId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id, e.logId ORDER BY dt DESC) = 1
)"""

WEARABLE_SLEEP_LOGS_SQL = f"""
WITH {_SLEEP_LOGS}
SELECT * FROM sleep_logs
"""

SLEEP_EVENTS_SQL = f"""
WITH {_SLEEP_LOGS}
SELECT subject_id, upper(md5('fitbit_sleep|' || CAST(log_id AS VARCHAR))) AS event_pk, CAST(start_ts AS DATE) AS event_date,
       'fitbit' AS source_system, 'fitbit_sleep' AS source_detail, start_ts, end_ts, 'SLEEP' AS cat_main,
       CASE WHEN is_main_sleep THEN 'main sleep' ELSE 'nap' END AS cat_sub, 100 AS priority
FROM sleep_logs
"""

OUTING_EVENTS_SQL = f"""
WITH segments AS ({LOCATION_SEGMENTS_SQL})
SELECT subject_id, segment_pk AS event_pk, event_date, 'timeline' AS source_system,
       CASE WHEN segment_type = 'visit' THEN 'timeline_visit' ELSE 'timeline_activity' END AS source_detail,
       start_ts, end_ts, 'OUTING' AS cat_main,
       CASE WHEN segment_type = 'visit' THEN 'stay' WHEN activity_type = 'IN_VEHICLE' THEN 'by car' ELSE 'by bicycle' END AS cat_sub,
       20 AS priority
FROM segments
WHERE (segment_type = 'visit' AND (place_semantic_type IS NULL OR place_semantic_type NOT LIKE '%HOME%'))
   OR (segment_type = 'activity' AND activity_type IN ('IN_VEHICLE', 'ON_BICYCLE'))
"""

_ACTIVITY_LOGS = """
activity_latest AS (
    SELECT subject_id, dt, json_extract_string(raw_json, '$.raw_json') AS payload FROM wearable_days
    QUALIFY row_number() OVER (PARTITION BY subject_id, dt ORDER BY fetched_at DESC) = 1
),
activity_entries AS (
    SELECT subject_id, dt, unnest(from_json(json_extract(payload, '$.activities.activities'),
        '[{"logId": "BIGINT", "name": "VARCHAR", "startDate": "VARCHAR", "startTime": "VARCHAR",
           "duration": "BIGINT", "steps": "BIGINT", "calories": "BIGINT", "distance": "DOUBLE"}]')) AS e
    FROM activity_latest
),
activity_logs AS (
    SELECT subject_id, e.logId AS log_id, CAST(dt AS DATE) AS activity_date, e.name AS name,
           try_strptime(e.startDate || ' ' || e.startTime, '%Y-%m-%d %H:%M') AS start_ts,
           CAST(trunc(e.duration / 1000) AS BIGINT) AS duration_sec, e.steps AS steps, e.calories AS calories,
           e.distance AS distance
    FROM activity_entries WHERE e.logId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id, e.logId ORDER BY dt DESC) = 1
)"""

WEARABLE_ACTIVITY_LOGS_SQL = f"""
WITH {_ACTIVITY_LOGS}
SELECT * FROM activity_logs
"""

EXERCISE_EVENTS_SQL = f"""
WITH {_ACTIVITY_LOGS}
SELECT subject_id, upper(md5('fitbit_activity|' || CAST(log_id AS VARCHAR))) AS event_pk, CAST(start_ts AS DATE) AS event_date,
       'fitbit' AS source_system, 'fitbit_activity' AS source_detail, start_ts,
       start_ts + to_seconds(duration_sec) AS end_ts, 'HEALTH' AS cat_main, name AS cat_sub, 90 AS priority
FROM activity_logs WHERE name IS NOT NULL AND lower(name) NOT IN ('walk', 'walking')
"""

STAYS_MART_SQL = f"""
WITH segments AS ({LOCATION_SEGMENTS_SQL}),
visits AS (
    SELECT *,
           CASE WHEN regexp_matches(place_lat_lng, '^\\s*([+-]?\\d+(?:\\.\\d+)?)°\\s*,\\s*([+-]?\\d+(?:\\.\\d+)?)°\\s*$')
                THEN TRY_CAST(regexp_extract(place_lat_lng, '^\\s*([+-]?\\d+(?:\\.\\d+)?)°', 1) AS DOUBLE) END AS lat,
           CASE WHEN regexp_matches(place_lat_lng, '^\\s*([+-]?\\d+(?:\\.\\d+)?)°\\s*,\\s*([+-]?\\d+(?:\\.\\d+)?)°\\s*$')
                THEN TRY_CAST(regexp_extract(place_lat_lng, ',\\s*([+-]?\\d+(?:\\.\\d+)?)°\\s*$', 1) AS DOUBLE) END AS lng
    FROM segments
    WHERE segment_type = 'visit' AND (place_semantic_type IS NULL OR place_semantic_type NOT LIKE '%HOME%')
),
away AS (
    SELECT v.* FROM visits v JOIN subjects h USING (subject_id)
    WHERE v.lat IS NOT NULL AND v.lng IS NOT NULL
      AND 2 * 6371010.0 * asin(least(1.0, sqrt(
            pow(sin((radians(v.lat) - radians(h.home_lat)) / 2), 2)
            + cos(radians(h.home_lat)) * cos(radians(v.lat)) * pow(sin((radians(v.lng) - radians(h.home_lng)) / 2), 2)))) > 150
),
places AS (
    SELECT place_id, place_name, formatted_address FROM place_cache WHERE place_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC) = 1
)
SELECT a.subject_id, a.segment_pk AS stay_pk, a.event_date AS stay_date,
       coalesce(p.place_name, 'Unknown Place') AS place_name, a.place_id, p.formatted_address,
       a.lat, a.lng, a.start_ts AS arrived_at, a.end_ts AS departed_at,
       CAST(floor(trunc(epoch(a.end_ts) - epoch(a.start_ts)) / 60) AS BIGINT) AS duration_min
FROM away a LEFT JOIN places p USING (place_id)
"""

WEARABLE_DAILY_SUMMARY_SQL = """
WITH latest AS (
    SELECT subject_id, dt, json_extract_string(raw_json, '$.raw_json') AS payload FROM wearable_days
    QUALIFY row_number() OVER (PARTITION BY subject_id, dt ORDER BY fetched_at DESC) = 1
)
SELECT subject_id, CAST(dt AS DATE) AS target_date,
       TRY_CAST(json_extract(payload, '$.activities.summary.steps') AS BIGINT) AS steps,
       TRY_CAST(json_extract(payload, '$.activities.summary.caloriesOut') AS BIGINT) AS calories_out,
       TRY_CAST(json_extract(payload, '$.activities.summary.activityCalories') AS BIGINT) AS activity_calories,
       TRY_CAST(json_extract(payload, '$.activities.summary.caloriesBMR') AS BIGINT) AS calories_bmr,
       TRY_CAST(json_extract(payload, '$.activities.summary.floors') AS BIGINT) AS floors,
       TRY_CAST(json_extract(payload, '$.activities.summary.elevation') AS DOUBLE) AS elevation,
       TRY_CAST(json_extract(payload, '$.activities.summary.sedentaryMinutes') AS BIGINT) AS sedentary_minutes,
       TRY_CAST(json_extract(payload, '$.activities.summary.lightlyActiveMinutes') AS BIGINT) AS lightly_active_minutes,
       TRY_CAST(json_extract(payload, '$.activities.summary.fairlyActiveMinutes') AS BIGINT) AS fairly_active_minutes,
       TRY_CAST(json_extract(payload, '$.activities.summary.veryActiveMinutes') AS BIGINT) AS very_active_minutes,
       TRY_CAST(json_extract(payload, '$.sleep.summary.totalMinutesAsleep') AS BIGINT) AS total_minutes_asleep,
       TRY_CAST(json_extract(payload, '$.sleep.summary.totalTimeInBed') AS BIGINT) AS total_time_in_bed,
       TRY_CAST(json_extract(payload, '$.sleep.summary.stages.deep') AS BIGINT) AS sleep_deep_minutes,
       TRY_CAST(json_extract(payload, '$.sleep.summary.stages.light') AS BIGINT) AS sleep_light_minutes,
       TRY_CAST(json_extract(payload, '$.sleep.summary.stages.rem') AS BIGINT) AS sleep_rem_minutes,
       TRY_CAST(json_extract(payload, '$.sleep.summary.stages.wake') AS BIGINT) AS sleep_wake_minutes,
       TRY_CAST(json_extract(payload, '$.heart."activities-heart"[0].value.restingHeartRate') AS BIGINT) AS resting_heart_rate,
       round(TRY_CAST(json_extract(payload, '$.body.body.weight') AS DOUBLE) * 0.453592, 1) AS weight_kg,
       TRY_CAST(json_extract(payload, '$.body.body.fat') AS DOUBLE) AS body_fat_pct,
       TRY_CAST(json_extract(payload, '$.body.body.bmi') AS DOUBLE) AS bmi
FROM latest
"""

LOCATION_WAYPOINTS_SQL = """
WITH paths AS (
    SELECT t.subject_id, s.time_zone, t.start_time, t.end_time,
           unnest(from_json(t.route_points_json, '[{"time": "VARCHAR", "lat": "DOUBLE", "lng": "DOUBLE"}]')) AS pt
    FROM timeline_raw t JOIN subjects s USING (subject_id)
    WHERE t.segment_type = 'timelinePath'
)
SELECT DISTINCT subject_id,
       timezone(time_zone, TRY_CAST(start_time AS TIMESTAMPTZ)) AS path_start_ts,
       timezone(time_zone, TRY_CAST(end_time AS TIMESTAMPTZ)) AS path_end_ts,
       timezone(time_zone, TRY_CAST(pt.time AS TIMESTAMPTZ)) AS point_ts,
       pt.lat AS lat, pt.lng AS lng
FROM paths WHERE pt.lat IS NOT NULL
"""

_HEART_RATE = """
hr_latest AS (
    SELECT subject_id, dt, json_extract_string(raw_json, '$.raw_json') AS payload FROM wearable_days
    QUALIFY row_number() OVER (PARTITION BY subject_id, dt ORDER BY fetched_at DESC) = 1
),
hr_entries AS (
    SELECT subject_id, dt, unnest(from_json(json_extract(payload, '$.heart."activities-heart-intraday".dataset'),
                                            '[{"time": "VARCHAR", "value": "BIGINT"}]')) AS e
    FROM hr_latest
),
heart_rate AS (
    SELECT DISTINCT subject_id, TRY_CAST(dt || ' ' || e.time AS TIMESTAMP) AS ts, e.value AS bpm,
           upper(md5(dt || 'T' || e.time)) AS heartrate_pk
    FROM hr_entries WHERE e.time IS NOT NULL
)"""

WEARABLE_HEART_RATE_SQL = f"""
WITH {_HEART_RATE}
SELECT * FROM heart_rate
"""

HEART_RATE_GAPS_SQL = f"""
WITH {_HEART_RATE},
gaps AS (
    SELECT subject_id, ts AS start_ts,
           coalesce(lead(ts) OVER (PARTITION BY subject_id ORDER BY ts), TIMESTAMP '2026-06-01 00:00:00') AS end_ts
    FROM (SELECT DISTINCT subject_id, ts FROM heart_rate WHERE ts <= TIMESTAMP '2026-06-01 00:00:00') samples
),
sized AS (
    SELECT *, epoch_us(end_ts) - epoch_us(start_ts) AS gap_us FROM gaps
)
SELECT subject_id,
       upper(md5('fitbit_hr_gap|' || strftime(start_ts, '%Y-%m-%d %H:%M:%S') || '|' || strftime(end_ts, '%Y-%m-%d %H:%M:%S'))) AS event_pk,
       CAST(start_ts AS DATE) AS event_date, 'fitbit' AS source_system, 'fitbit_hr_gap' AS source_detail, start_ts, end_ts,
       CASE WHEN gap_us >= 18000000000 THEN 'UNKNOWN' ELSE 'BATH' END AS cat_main,
       CASE WHEN gap_us >= 18000000000 THEN 'unknown' ELSE 'bath' END AS cat_sub,
       CASE WHEN gap_us >= 18000000000 THEN 12 ELSE 15 END AS priority
FROM sized WHERE gap_us >= 900000000
"""

_MEALS = ("breakfast", "lunch", "dinner", "snack")

NUTRITION_MART_SQL = f"""
WITH items AS ({MEAL_ITEMS_SQL}),
nutrients AS ({NUTRIENT_COLUMNS_SQL}),
per_meal AS (
    SELECT subject_id, meal_date, meal_type, string_agg(item_name, '||' ORDER BY item_position) AS names,
           sum(kcal) AS kcal
    FROM items GROUP BY subject_id, meal_date, meal_type
)
SELECT n.subject_id, n.target_date, """ + ", ".join(
    f"coalesce({m}.names, '') AS {m}_items, CAST(coalesce({m}.kcal, 0) AS DOUBLE) AS {m}_calories" for m in _MEALS
) + ", " + ", ".join(f"n.{col}" for _, col in _NUTRIENT_SQL_COLUMNS) + """
FROM nutrients n""" + "".join(
    f"""
LEFT JOIN per_meal {m} ON {m}.subject_id = n.subject_id AND {m}.meal_date = n.target_date AND {m}.meal_type = '{m}'"""
    for m in _MEALS
) + "\n"
