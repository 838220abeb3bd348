"""Location timeline: segments, path waypoints, outings, stays away from home and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.geo import haversine_m, parse_coordinates
from hourglass.functions.keys import surrogate_key
from hourglass.functions.time import to_local, ts_text, whole_seconds
from hourglass.operators.intervals import dedupe_best, interval_intersect

POINTS_SCHEMA = "array<struct<time: string, lat: double, lng: double>>"

# Activity types that count as outings, with their subcategory.
OUTING_MOVES = (("IN_VEHICLE", "by car"), ("ON_BICYCLE", "by bicycle"))


def location_segments(raw: DataFrame, subjects: DataFrame, spark: SparkSession) -> DataFrame:
    """Visits and activities with both bounds, one per (subject, raw start, raw end, type),
    in the subject's local time and dated by their start."""
    zones = subjects.select("subject_id", "time_zone")
    df = raw.where(
        F.col("segment_type").isin("visit", "activity") & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    )
    df = dedupe_best(
        df,
        ["subject_id", "start_time", "end_time", "segment_type"],
        [F.col("place_id").asc_nulls_last(), F.col("dt").desc()],
    ).join(zones, "subject_id", "left")
    start = to_local("start_time", "time_zone", spark)
    return df.select(
        "subject_id",
        surrogate_key("start_time", "end_time", "segment_type").alias("segment_pk"),
        "segment_type",
        start.alias("start_ts"),
        to_local("end_time", "time_zone", spark).alias("end_ts"),
        F.to_date(start).alias("event_date"),
        "place_id", "place_semantic_type", "place_lat_lng", "activity_type", "distance_meters",
    )


def location_waypoints(raw: DataFrame, subjects: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per recorded path point with a latitude; repeated identical points once."""
    zones = subjects.select("subject_id", "time_zone")
    df = raw.where(F.col("segment_type") == "timelinePath").join(zones, "subject_id", "left")
    df = df.select(
        "subject_id", "time_zone", "start_time", "end_time",
        F.explode(F.from_json("route_points_json", POINTS_SCHEMA)).alias("pt"),
    ).where(F.col("pt.lat").isNotNull())
    return df.select(
        "subject_id",
        to_local("start_time", "time_zone", spark).alias("path_start_ts"),
        to_local("end_time", "time_zone", spark).alias("path_end_ts"),
        to_local(F.col("pt.time"), "time_zone", spark).alias("point_ts"),
        F.col("pt.lat").alias("lat"),
        F.col("pt.lng").alias("lng"),
    ).dropDuplicates()


def _away_visits(segments: DataFrame) -> DataFrame:
    label = F.col("place_semantic_type")
    return segments.where((F.col("segment_type") == "visit") & (label.isNull() | ~label.contains("HOME")))


def outing_events(segments: DataFrame) -> DataFrame:
    """Non-home visits ('stay') and vehicle or bicycle moves as OUTING events, priority 20."""
    visits = _away_visits(segments).select(
        "subject_id", "segment_pk", "event_date", "start_ts", "end_ts",
        F.lit("timeline_visit").alias("source_detail"), F.lit("stay").alias("cat_sub"),
    )
    sub = F.lit(None).cast("string")
    for activity, label in reversed(OUTING_MOVES):
        sub = F.when(F.col("activity_type") == activity, label).otherwise(sub)
    moves = segments.where(
        (F.col("segment_type") == "activity") & F.col("activity_type").isin(*[a for a, _ in OUTING_MOVES])
    ).select(
        "subject_id", "segment_pk", "event_date", "start_ts", "end_ts",
        F.lit("timeline_activity").alias("source_detail"), sub.alias("cat_sub"),
    )
    return visits.unionByName(moves).select(
        "subject_id", F.col("segment_pk").alias("event_pk"), "event_date", F.lit("timeline").alias("source_system"),
        "source_detail", "start_ts", "end_ts", F.lit("OUTING").alias("cat_main"), "cat_sub",
        F.lit(20).cast("int").alias("priority"),
    )


def latest_places(cache: DataFrame) -> DataFrame:
    """One cache row per non-NULL place id, the latest fetched."""
    return dedupe_best(cache.where(F.col("place_id").isNotNull()), ["place_id"], [F.col("fetched_at").desc()])


def stays(segments: DataFrame, cache: DataFrame, subjects: DataFrame, radius_m: float = 150.0) -> DataFrame:
    """Visits away from home: parsed coordinates strictly farther than ``radius_m`` from the
    subject's home, named from the place cache ('Unknown Place' when missing)."""
    homes = subjects.select("subject_id", "home_lat", "home_lng")
    df = _away_visits(segments).withColumn("_c", parse_coordinates("place_lat_lng"))
    df = df.where(F.col("_c.lat").isNotNull() & F.col("_c.lng").isNotNull()).join(homes, "subject_id", "left")
    df = df.where(haversine_m(F.col("home_lat"), F.col("home_lng"), F.col("_c.lat"), F.col("_c.lng")) > radius_m)
    places = latest_places(cache).select("place_id", F.col("place_name").alias("_name"), F.col("formatted_address").alias("_addr"))
    df = df.join(places, "place_id", "left")
    return df.select(
        "subject_id",
        F.col("segment_pk").alias("stay_pk"),
        F.col("event_date").alias("stay_date"),
        F.coalesce("_name", F.lit("Unknown Place")).alias("place_name"),
        "place_id",
        F.col("_addr").alias("formatted_address"),
        F.col("_c.lat").alias("lat"),
        F.col("_c.lng").alias("lng"),
        F.col("start_ts").alias("arrived_at"),
        F.col("end_ts").alias("departed_at"),
        F.floor(whole_seconds("start_ts", "end_ts") / 60).cast("bigint").alias("duration_min"),
    )


def routes(points: DataFrame, segments: DataFrame, min_points: int = 2, min_spread: float = 0.0005) -> DataFrame:
    """Paths as time-ordered JSON point arrays with enough points and spread, labelled with
    the overlapping activity segment whose type sorts first, one without a type last ('UNKNOWN' when none)."""
    path = ["subject_id", "path_start_ts", "path_end_ts"]
    grouped = points.groupBy(*path).agg(
        F.sort_array(F.collect_list(F.struct("point_ts", "lat", "lng"))).alias("_pts"),
        F.count(F.lit(1)).alias("_n"),
        (F.max("lat") - F.min("lat")).alias("_dlat"),
        (F.max("lng") - F.min("lng")).alias("_dlng"),
    )
    grouped = grouped.where((F.col("_n") >= min_points) & ((F.col("_dlat") > min_spread) | (F.col("_dlng") > min_spread)))
    paths = grouped.select(
        "subject_id",
        F.col("path_start_ts").alias("started_at"),
        F.col("path_end_ts").alias("ended_at"),
        F.to_json(F.transform("_pts", lambda p: F.struct(p["lat"].alias("lat"), p["lng"].alias("lng")))).alias("route_json"),
    )
    labelled_in = paths.where(F.col("ended_at") > F.col("started_at")).select(
        "subject_id", "started_at", "ended_at", F.col("started_at").alias("start_ts"), F.col("ended_at").alias("end_ts")
    )
    acts = segments.where((F.col("segment_type") == "activity") & (F.col("end_ts") > F.col("start_ts"))).select(
        "subject_id", "start_ts", "end_ts", "activity_type", "distance_meters", F.col("start_ts").alias("act_start")
    )
    pairs = interval_intersect(
        labelled_in, acts, ["subject_id"], "started_at", ["activity_type", "distance_meters", "act_start"]
    )
    best = pairs.groupBy("subject_id", "started_at", "ended_at").agg(
        F.min(F.struct(F.col("activity_type").isNull(), F.col("activity_type"), F.col("act_start"), F.col("distance_meters"))).alias("_best")
    )
    df = paths.join(best, ["subject_id", "started_at", "ended_at"], "left")
    return df.select(
        "subject_id",
        surrogate_key(ts_text("started_at"), ts_text("ended_at")).alias("route_pk"),
        F.to_date("started_at").alias("route_date"),
        F.coalesce(F.col("_best.activity_type"), F.lit("UNKNOWN")).alias("transport_mode"),
        "started_at", "ended_at",
        F.col("_best.distance_meters").alias("distance_meters"),
        "route_json",
    )


def place_trips(segments: DataFrame, cache: DataFrame) -> DataFrame:
    """Per subject and pair of places: how often one went from the first to the second, the median time on the way in
    minutes, and the means of transport that covers most of that time ('UNKNOWN' without any).

    A trip lies between two visits that follow each other."""
    order = Window.partitionBy("subject_id").orderBy("start_ts", "end_ts", "segment_pk")
    visits = segments.where((F.col("segment_type") == "visit") & F.col("place_id").isNotNull())
    trips = visits.select(
        "subject_id", F.col("segment_pk").alias("trip_pk"), F.col("place_id").alias("from_place_id"), F.lead("place_id").over(order).alias("to_place_id"),
        F.col("end_ts").alias("start_ts"), F.lead("start_ts").over(order).alias("end_ts"))
    trips = trips.where((F.col("from_place_id") != F.col("to_place_id")) & (F.col("end_ts") >= F.col("start_ts")))
    micros = lambda: F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts"))
    pair = ["subject_id", "from_place_id", "to_place_id"]
    out = trips.groupBy(*pair).agg(F.count("*").alias("trips"), F.percentile(micros() / 60_000_000, F.lit(0.5)).alias("median_minutes"))
    moves = segments.where((F.col("segment_type") == "activity") & F.col("activity_type").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    moves = interval_intersect(trips.where("end_ts > start_ts"), moves, ["subject_id"], "trip_pk", ["activity_type"])
    moves = moves.groupBy(*pair, "activity_type").agg(F.sum(micros()).alias("_time"))
    main = moves.groupBy(*pair).agg(F.min(F.struct(-F.col("_time"), "activity_type")).alias("_main"))
    names = latest_places(cache).select("place_id", F.coalesce("place_name", F.lit("Unknown Place")).alias("name"))
    out = out.join(main, pair, "left")
    for end in ("from", "to"):
        out = out.join(names.toDF(f"{end}_place_id", f"{end}_place"), f"{end}_place_id", "left")
    name = lambda end: F.coalesce(f"{end}_place", F.lit("Unknown Place")).alias(f"{end}_place")
    return out.select(*pair, name("from"), name("to"), "trips", "median_minutes", F.coalesce("_main.activity_type", F.lit("UNKNOWN")).alias("transport_mode"))
