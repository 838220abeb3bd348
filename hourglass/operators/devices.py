"""Device tracker events: cleaning, idle splitting, categorization and work scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.keys import surrogate_key
from hourglass.functions.time import seconds, to_local, ts_text, whole_seconds
from hourglass.operators.intervals import dedupe_best, interval_split, sessionize, trim_overlaps

# Window-title apps that only mask the screen (launchers, lock screens); dropped after trimming.
MASKING_APPS = ("lockscreen", "launcher")

# Usage type of each window feed; other feeds are personal devices.
FEED_USAGE = {"window_work": "work", "window_desk": "gaming"}


def local_start_date(device_events: DataFrame, subjects: DataFrame, spark: SparkSession) -> DataFrame:
    """Raw events with ``start_date``: the local date their timestamp falls on."""
    zones = subjects.select("subject_id", F.col("time_zone").alias("_tz"))
    return device_events.join(zones, "subject_id", "left").withColumn(
        "start_date", F.to_date(to_local("timestamp", "_tz", spark))
    ).drop("_tz")


def _typed_events(device_events: DataFrame, subjects: DataFrame, prefix: str, spark: SparkSession) -> DataFrame:
    zones = subjects.select("subject_id", "time_zone")
    df = (
        device_events.where(F.col("feed").startswith(prefix))
        .where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull())
        .join(zones, "subject_id", "left")
        .withColumn("host", F.substr("feed", F.lit(len(prefix) + 1)))
        .withColumn("start_ts", to_local("timestamp", "time_zone", spark))
        .where(F.col("start_ts").isNotNull() & (F.col("duration") > 0))
        .withColumn("end_ts", F.col("start_ts") + seconds(F.col("duration")))
    )
    return df


def _finish(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("duration_sec", whole_seconds("start_ts", "end_ts"))
        .withColumn("event_pk", surrogate_key("feed", F.col("event_id").cast("string"), ts_text("start_ts", micros=True)))
        .withColumn("event_date", F.to_date("start_ts"))
    )


def _clean(typed: DataFrame, best: Callable[..., DataFrame], finish: Callable[..., DataFrame], by: Sequence[str]) -> DataFrame:
    """De-duplicated and trimmed events, dealt out once by device and day for both steps.

    De-duplication keeps the longest version of an event, so the typed rows have the same latest end per day."""
    keys = [*by, "subject_id", "host", "_day"]
    typed = typed.withColumn("_day", F.to_date("start_ts"))
    daily = typed.groupBy(*keys).agg(F.max("end_ts").alias("_day_max"))
    return finish(best(typed.repartition(*keys), [*by, "_day"]), by, daily=daily)


WINDOW_DEDUP_KEY = ("subject_id", "host", "start_ts", "_app_key", "_title_key")


def typed_windows(device_events: DataFrame, subjects: DataFrame, spark: SparkSession, by: Sequence[str] = ()) -> DataFrame:
    """Window-feed rows typed: host, local start and end, app, title and class, and the
    de-duplication key parts (NULL app or title read as '')."""
    df = _typed_events(device_events, subjects, "window_", spark)
    return df.select(
        *by, "subject_id", "feed", "host", "event_id", "start_ts", "end_ts", "duration",
        F.col("data").getItem("app").alias("app"),
        F.col("data").getItem("title").alias("title"),
        F.col("data").getItem("classname").alias("classname"),
    ).withColumn("_app_key", F.coalesce("app", F.lit(""))).withColumn("_title_key", F.coalesce("title", F.lit("")))


def best_windows(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per de-duplication key: the longest, then the highest event id."""
    return dedupe_best(typed, [*by, *WINDOW_DEDUP_KEY], [F.col("duration").desc(), F.col("event_id").desc()])


def finish_windows(
    best: DataFrame, by: Sequence[str] = (), prior: DataFrame | None = None, daily: DataFrame | None = None
) -> DataFrame:
    """Trim overlaps per device, drop masking apps, add whole seconds, key and date."""
    df = trim_overlaps(best, [*by, "subject_id", "host"], tiebreak=[F.col("event_id").asc()], prior=prior, daily=daily)
    df = df.where(F.col("app").isNotNull() & ~F.lower("app").isin(*MASKING_APPS))
    return _finish(df).select(
        *by, "subject_id", "event_pk", "feed", "host", "event_id", "start_ts", "end_ts", "duration_sec",
        "app", "title", "classname", "event_date",
    )


def window_events_clean(
    device_events: DataFrame, subjects: DataFrame, spark: SparkSession, by: Sequence[str] = ()
) -> DataFrame:
    """Cleaned window events: typed, local time, best version per event, overlaps trimmed,
    masking apps removed, whole-second durations and a stable key.

    ``by`` names extra grouping columns (e.g. a refresh run) kept apart throughout."""
    return _clean(typed_windows(device_events, subjects, spark, by), best_windows, finish_windows, by)


IDLE_DEDUP_KEY = ("subject_id", "host", "start_ts", "_status_key")


def typed_idle(device_events: DataFrame, subjects: DataFrame, spark: SparkSession, by: Sequence[str] = ()) -> DataFrame:
    """Idle-feed rows typed: host, local start and end, status, and its de-duplication key (NULL read as '')."""
    return _typed_events(device_events, subjects, "afk_", spark).select(
        *by, "subject_id", "feed", "host", "event_id", "start_ts", "end_ts", "duration",
        F.col("data").getItem("status").alias("status"),
    ).withColumn("_status_key", F.coalesce("status", F.lit("")))


def best_idle(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per de-duplication key: the longest, then the highest event id."""
    return dedupe_best(typed, [*by, *IDLE_DEDUP_KEY], [F.col("duration").desc(), F.col("event_id").desc()])


def finish_idle(
    best: DataFrame, by: Sequence[str] = (), prior: DataFrame | None = None, daily: DataFrame | None = None
) -> DataFrame:
    """Trim overlaps per device, add whole seconds, key and date."""
    df = trim_overlaps(best, [*by, "subject_id", "host"], tiebreak=[F.col("event_id").asc()], prior=prior, daily=daily)
    return _finish(df).select(
        *by, "subject_id", "event_pk", "feed", "host", "event_id", "status", "start_ts", "end_ts", "duration_sec", "event_date",
    )


def idle_events_clean(
    device_events: DataFrame, subjects: DataFrame, spark: SparkSession, by: Sequence[str] = ()
) -> DataFrame:
    """Cleaned idle/active intervals per device, de-duplicated and trimmed."""
    return _clean(typed_idle(device_events, subjects, spark, by), best_idle, finish_idle, by)


def usage_type(feed: Column) -> Column:
    out = F.lit("personal")
    for name, usage in reversed(list(FEED_USAGE.items())):
        out = F.when(feed == name, usage).otherwise(out)
    return out


def _any(col: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | (col.contains(w) if isinstance(w, Column) else col.contains(F.lit(w)))
    return F.coalesce(cond, F.lit(False))


def categorize(df: DataFrame, home_domain: str = "home_domain") -> DataFrame:
    """Category, subcategory and priority by first-match keyword rules on lower-cased app and
    title; the usage type comes from the feed and the home-server domain from ``home_domain``.

    The category and subcategory lists are tried independently, each in its own order.
    """
    a = F.lower(F.coalesce(F.col("app"), F.lit("")))
    t = F.lower(F.coalesce(F.col("title"), F.lit("")))
    u = F.col("usage")
    home = F.lower(F.col(home_domain))
    home_words = [home, "rancher", "superset", "activitywatch", "prefect", "minio", "localhost"]
    x_rule = _any(a, ["x.com"]) | _any(t, ["x.com", "twitter.com", " / x "])

    def either(words):
        return _any(a, words) | _any(t, words)

    category = (
        F.when(u == "work", "WORK")
        .when(_any(a, ["ghostty", "vscode"]), "DEVELOP")
        .when(either(["notion", "gogh", "chatgpt", "gemini", "qiita"]), "DEVELOP")
        .when(either(["kindle"]), "READING")
        .when(either(home_words), "DEVELOP")
        .when(_any(a, ["slack", "discord"]), "SOCIAL")
        .when(x_rule, "SOCIAL")
        .when(either(["u-next", "dazn", "youtube", "twitch"]), "MEDIA")
        .when(_any(a, ["chrome", "edge", "brave"]), "BROWSING")
        .when(u == "gaming", "GAME")
        .when(_any(t, ["amazon", "楽天市場"]), "LIFE")
        .when(_any(a, ["uber eats"]), "LIFE")
        .otherwise("BROWSING")
    )
    sub = (
        F.when(u == "work", "work")
        .when(_any(a, ["ghostty", "vscode"]), "coding")
        .when(either(["notion"]), "notion")
        .when(either(["gogh"]), "gogh")
        .when(either(["chatgpt", "gemini"]), "AI pairing")
        .when(either(home_words), "home servers")
        .when(either(["qiita"]), "qiita")
        .when(either(["kindle"]), "kindle")
        .when(_any(a, ["slack", "discord"]), "community")
        .when(x_rule, "social network")
        .when(either(["u-next"]), "u-next")
        .when(either(["dazn"]), "dazn")
        .when(either(["youtube"]), "youtube")
        .when(either(["twitch"]), "twitch")
        .when(u == "gaming", "game")
        .when(_any(t, ["amazon", "楽天市場"]), "shopping")
        .when(_any(a, ["uber eats"]), "uber eats")
        .otherwise("web surfing")
    )
    df = df.withColumn("cat_main", category).withColumn("cat_sub", sub)
    priority = (
        F.when(F.col("cat_main").isin("WORK", "DEVELOP"), 50)
        .when(F.col("cat_main") == "SOCIAL", 40)
        .when((u == "gaming") & (F.col("cat_sub") == "game"), 55)
        .when(F.col("cat_main") == "LIFE", 30)
        .otherwise(25)
    )
    return df.withColumn("priority", priority.cast("int"))


def categorized_windows(windows: DataFrame, subjects: DataFrame) -> DataFrame:
    """Window events with usage type and rule-based category (subjects give the home domain)."""
    homes = subjects.select("subject_id", "home_domain")
    return categorize(windows.withColumn("usage", usage_type(F.col("feed"))).join(homes, "subject_id", "left"))


EVENT_COLUMNS = [
    "subject_id", "event_pk", "event_date", "source_system", "source_detail", "start_ts", "end_ts",
    "is_afk", "raw_app_name", "raw_window_title", "raw_usage_type", "cat_main", "cat_sub", "priority", "hostname",
]


def device_activity(windows: DataFrame, idle: DataFrame, subjects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Window events split by the idle intervals of the same device.

    Each strictly overlapping (window, idle) pair gives the intersection with
    ``is_afk = status == 'afk'``; a window with no overlap stays whole and active.  Uncovered
    parts of a partly covered window are dropped.  Each piece keeps its window's category.
    """
    by = list(by)
    w = categorized_windows(windows, subjects).select(
        *by, "subject_id", "host", F.col("event_pk").alias("window_pk"), "start_ts", "end_ts", "app", "title",
        "usage", "cat_main", "cat_sub", "priority",
    )
    away = F.coalesce(F.col("status") == "afk", F.lit(False)).alias("is_afk")
    i = idle.select(*by, "subject_id", "host", "start_ts", "end_ts", away)
    df = interval_split(w, i, [*by, "subject_id", "host"], "window_pk", ["is_afk"]).withColumn("is_afk", F.coalesce("is_afk", F.lit(False)))
    key = surrogate_key(
        "window_pk", ts_text("start_ts", micros=True), ts_text("end_ts", micros=True), F.col("is_afk").cast("string")
    )
    return df.select(
        *by, "subject_id",
        key.alias("event_pk"),
        F.to_date("start_ts").alias("event_date"),
        F.lit("activitywatch").alias("source_system"),
        F.lit("aw_window").alias("source_detail"),
        "start_ts", "end_ts", "is_afk",
        F.col("app").alias("raw_app_name"),
        F.col("title").alias("raw_window_title"),
        F.col("usage").alias("raw_usage_type"),
        "cat_main", "cat_sub", "priority",
        F.col("host").alias("hostname"),
    )


# Daily targets in seconds when a subject has none.
DEFAULT_TARGETS = {"WORK": 28_800, "DEVELOP": 14_400}


def work_summary(activity: DataFrame, subjects: DataFrame, min_sec: int = 5, gap_sec: int = 3000, top_k: int = 10) -> DataFrame:
    """Per subject and day: core and session time, focus rate, capped score and top apps for
    WORK (``work_`` columns) and DEVELOP (``dev_``).

    Core rows are active WORK/DEVELOP events longer than ``min_sec``; an event belongs wholly
    to its start date.  Sessions split where the gap to the previous row's end exceeds
    ``gap_sec``.  Rate = round(core / session * 100); score = min(round(core / target * 100 *
    multiplier(rate)), 120) with multipliers 1.2 / 1.1 / 1.0 / 0.5 / 0.1 at rates 70 / 60 / 40 /
    30 / below.
    """
    core = activity.where(
        ~F.col("is_afk")
        & F.col("cat_main").isin("WORK", "DEVELOP")
        & (F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) > min_sec * 1_000_000)
    ).select(
        "subject_id", F.to_date("start_ts").alias("target_date"), "cat_main", "start_ts", "end_ts",
        F.col("raw_app_name").alias("app"), whole_seconds("start_ts", "end_ts").alias("sec"),
    )
    keys = ["subject_id", "target_date", "cat_main"]
    sess = sessionize(core, keys, gap_sec)
    spans = sess.groupBy(*keys, "session_id").agg(
        whole_seconds(F.min("start_ts"), F.max("end_ts")).alias("span"), F.sum("sec").alias("core")
    )
    totals = spans.groupBy(*keys).agg(F.sum("core").alias("core_sec"), F.sum("span").alias("session_sec"))
    apps = core.groupBy(*keys, "app").agg(F.sum("sec").alias("app_sec"))
    wa = Window.partitionBy(*keys).orderBy(F.col("app_sec").desc(), F.col("app").asc_nulls_last())
    apps = apps.withColumn("_r", F.row_number().over(wa)).where(F.col("_r") <= top_k)
    apps_str = apps.groupBy(*keys).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_r", F.concat_ws(":", "app", F.col("app_sec").cast("string")).alias("s")))),
                lambda x: x["s"],
            ),
            "||",
        ).alias("apps_str")
    )
    targets = subjects.select(
        "subject_id",
        F.coalesce(F.col("work_target_sec"), F.lit(DEFAULT_TARGETS["WORK"])).alias("_work_t"),
        F.coalesce(F.col("dev_target_sec"), F.lit(DEFAULT_TARGETS["DEVELOP"])).alias("_dev_t"),
    )
    df = totals.join(apps_str, keys, "left").join(targets, "subject_id", "left")
    target = F.when(F.col("cat_main") == "WORK", F.col("_work_t")).otherwise(F.col("_dev_t"))
    rate = F.when(F.col("session_sec") > 0, F.round(F.col("core_sec") / F.col("session_sec") * 100)).otherwise(F.lit(0))
    df = df.withColumn("focus_rate", rate.cast("int"))
    mult = (
        F.when(F.col("focus_rate") >= 70, 1.2)
        .when(F.col("focus_rate") >= 60, 1.1)
        .when(F.col("focus_rate") >= 40, 1.0)
        .when(F.col("focus_rate") >= 30, 0.5)
        .otherwise(0.1)
    )
    base = F.col("core_sec") / target * 100
    df = df.withColumn("score", F.least(F.round(base * mult), F.lit(120)).cast("int"))
    df = df.withColumn("prefix", F.when(F.col("cat_main") == "WORK", "work").otherwise("dev"))
    wide = df.groupBy("subject_id", "target_date").pivot("prefix", ["work", "dev"]).agg(
        F.first("core_sec").alias("core_sec"),
        F.first("session_sec").alias("session_sec"),
        F.first("focus_rate").alias("focus_rate"),
        F.first("score").alias("score"),
        F.first("apps_str").alias("apps_str"),
    )
    cols = ["subject_id", "target_date"]
    for p in ("work", "dev"):
        cols += [
            F.coalesce(F.col(f"{p}_core_sec"), F.lit(0)).cast("bigint").alias(f"{p}_core_sec"),
            F.coalesce(F.col(f"{p}_session_sec"), F.lit(0)).cast("bigint").alias(f"{p}_session_sec"),
            F.coalesce(F.col(f"{p}_focus_rate"), F.lit(0)).cast("int").alias(f"{p}_focus_rate"),
            F.coalesce(F.col(f"{p}_score"), F.lit(0)).cast("int").alias(f"{p}_score"),
            F.coalesce(F.col(f"{p}_apps_str"), F.lit("")).alias(f"{p}_apps_str"),
        ]
    return wide.select(*cols)
