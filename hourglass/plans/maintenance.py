"""Landing, loading, scans, compaction and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import market as m
from hourglass.operators.chat import recent_user_statements as _recent_user_statements
from hourglass.operators.posts import parse_posts
from hourglass.operators.quality import require_keys
from hourglass.plans import activity as act
from hourglass.session import new_table_path, staged
from hourglass.sources.landing import DEVICE_EVENT_SCHEMA, land_raw, register_partitions
from hourglass.sources.scan import relative_period, scan_range
from hourglass.sources.store import compact_table, count_files, read_table_at, replace_table, same_partitions, table_exists
from hourglass.sources.tables import read_table

DEVICE_COLUMNS = ["subject_id", "feed", "event_id", "timestamp", "duration", "data", "dt"]

# The default range of range scans holds every time.
SPAN_START, SPAN_END = "0001-01-01 00:00:00", "9999-12-31 23:59:59"


def key_checks(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate and NULL key counts of the curated tables; raises when any check fails."""
    activity = act.device_activity(spark, base)
    checks = [
        ("window_events_clean", act.window_events_clean(spark, base), "event_pk"),
        ("idle_events_clean", act.idle_events_clean(spark, base), "event_pk"),
        ("wearable_sleep_logs", act.wearable_sleep_logs(spark, base), "log_id"),
        ("wearable_activity_logs", act.wearable_activity_logs(spark, base), "log_id"),
        ("wearable_heart_rate", act.wearable_heart_rate(spark, base), "heartrate_pk"),
        ("meal_items", act.meal_items(spark, base), "meal_pk"),
        ("location_segments", act.location_segments(spark, base), "segment_pk"),
        ("behavior_timeline_mart", act.behavior_timeline(spark, base, activity=activity), "time_slot"),
        ("work_summary_mart", act.work_summary_mart(spark, base, activity), "target_date"),
        ("fitness_summary_mart", act.fitness_summary_mart(spark, base), "target_date"),
        ("nutrition_mart", act.nutrition_mart(spark, base), "target_date"),
    ]
    return spark.createDataFrame(require_keys(checks))


def recent_user_statements(spark: SparkSession, base: str) -> DataFrame:
    """Last fifteen non-blank user statements per conversation."""
    return _recent_user_statements(read_table(spark, base, "conversations"))


def _device_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "device_events").select(*DEVICE_COLUMNS)


def raw_event_landing(spark: SparkSession, base: str) -> DataFrame:
    """Land device events as JSON lines by (feed, dt), register the partitions, read back typed."""
    path = new_table_path(spark, "device_events_raw")
    land_raw(_device_events(spark, base), path, ("feed", "dt"))
    name = register_partitions(spark, path, DEVICE_EVENT_SCHEMA, ("feed", "dt"))
    return spark.table(name).select(*DEVICE_COLUMNS)


def table_compaction(spark: SparkSession, base: str, files_per_partition: int = 4) -> DataFrame:
    """Land device events in many small Parquet files, compact to one file per (feed, dt),
    and read the table back; rows and schema are unchanged."""
    path = new_table_path(spark, "device_events_landed")
    events = _device_events(spark, base)
    scattered = events.withColumn("_f", F.floor(F.rand(11) * files_per_partition)).repartition("feed", "dt", "_f").drop("_f")
    scattered.write.partitionBy("feed", "dt").parquet(path)
    before = count_files(spark, path, ".parquet")
    compact_table(spark, path, ("feed", "dt"))
    after = count_files(spark, path, ".parquet")
    if after > before:
        raise RuntimeError(f"compaction produced more files ({before} -> {after})")
    return read_table_at(spark, path, schema=events.schema).select(*DEVICE_COLUMNS)


LISTING_KEY = "_row_id"


def _add_missing(rows: DataFrame, path: str, partition_by: str) -> None:
    """Append the rows whose key the table at ``path`` lacks, each once.

    Rows with the same key are identical, so nothing stored is rewritten.  To find what is missing, only keys are
    compared.  Each observed time is one task's, which removes its copies and writes it without another shuffle."""
    spark = rows.sparkSession

    def add(new: DataFrame) -> None:
        new.repartition("observed_at").dropDuplicates().write.mode("append").partitionBy(partition_by).parquet(path)

    if not table_exists(spark, path):
        add(rows)
        return
    known = same_partitions(read_table_at(spark, path, schema=rows.schema), rows, [partition_by]).select(LISTING_KEY)
    with staged(rows.select(LISTING_KEY).join(known, LISTING_KEY, "left_anti").distinct(), "missing") as missing:
        if not missing.isEmpty():
            add(rows.join(missing, LISTING_KEY, "left_semi").select(*rows.columns))


def load_listing_snapshots(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Typed, idempotent load of listing snapshots into a table partitioned by observed day.

    Each distinct raw row gets a stable content hash (128 bits) as its key, so reloading a batch adds
    nothing.  Rows without item, total price or observation time are not loaded;
    they and rows with malformed listing dates are written to the quarantine table."""
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256)
    keyed = raw.withColumn(LISTING_KEY, F.unhex(F.substring(content, 1, 32)))
    missing = F.col("item_name").isNull() | F.col("total_price").isNull() | F.col("observed_at").isNull()
    typed = m.stage_listings(keyed.where(~missing), keep=[LISTING_KEY])
    _add_missing(typed.withColumn("observed_day", F.to_date("observed_at")), table_path, "observed_day")
    dates = keyed.select(
        "*",
        F.try_to_date(F.col("listing_start"), "yyyy/MM/dd").alias("listing_start_date"),
        F.try_to_date(F.col("listing_end"), "yyyy/MM/dd").alias("listing_end_date"),
    )
    strict = r"^\d{4}/\d{2}/\d{2}$"
    bad_start = F.col("listing_start").isNotNull() & (~F.col("listing_start").rlike(strict) | F.col("listing_start_date").isNull())
    bad_end = F.col("listing_end").isNotNull() & (~F.col("listing_end").rlike(strict) | F.col("listing_end_date").isNull())
    reason = F.when(missing, "missing item, price or time").when(bad_start | bad_end, "malformed listing date")
    quarantine = dates.select(*raw.columns, LISTING_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())
    _add_missing(quarantine, quarantine_path, "reason")


def listing_snapshot_load(spark: SparkSession, base: str) -> DataFrame:
    """Load listings into the typed day-partitioned table (twice, to show it is idempotent)."""
    raw = read_table(spark, base, "listings")
    table, quarantine = new_table_path(spark, "listings_typed"), new_table_path(spark, "listings_quarantine")
    load_listing_snapshots(raw, table, quarantine)
    load_listing_snapshots(raw, table, quarantine)
    cols = [
        "item_name", "total_amount", "unit_price", "quantity", "quality", "listing_start_date", "listing_end_date",
        "seller", "date_raw", "hour_raw", "observed_at", "landed_at",
    ]
    return read_table_at(spark, table).select(*cols)


def board_posts_parse(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each post with its posting time; unreadable times go to an error table."""
    good, bad = parse_posts(read_table(spark, base, "board_posts"))
    replace_table(bad, new_table_path(spark, "board_post_errors"))
    return good


def price_range_scan(spark: SparkSession, base: str, start=SPAN_START, end=SPAN_END,
                     columns=("item_name", "unit_price", "quantity", "observed_at")) -> DataFrame:
    """Chosen listing columns for an inclusive time range."""
    return scan_range(read_table(spark, base, "listings"), start, end, columns)


def relative_period_listings(spark: SparkSession, base: str, period: str = "1w",
                             as_of: str = "2026-06-01 00:00:00", anchored: bool = True) -> DataFrame:
    """Listings of the last N days, weeks or months before ``as_of`` (anchored at 21:00)."""
    return relative_period(read_table(spark, base, "listings"), period, as_of, 21 if anchored else None)


# Reference SQL (DuckDB dialect, tables registered as views under their names), restating what
# the job of the same name returns; tests compare the two row for row.  White space is the
# Unicode White_Space set.
RECENT_USER_STATEMENTS_SQL = r"""
WITH users AS (
    SELECT conv_id, turn, regexp_replace(text, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS statement
    FROM conversations WHERE lower(trim(role)) = 'user'
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, statement DESC) AS back,
           count(*) OVER (PARTITION BY conv_id) AS n
    FROM users WHERE statement IS NOT NULL AND statement <> ''
)
SELECT conv_id, CAST(least(n, 15) - back + 1 AS INTEGER) AS position, turn, statement
FROM kept WHERE back <= 15
"""

PRICE_RANGE_SCAN_SQL = """
SELECT item_name, unit_price, quantity, observed_at FROM listings
WHERE observed_at IS NOT NULL
"""

# The default weekly report: the week ending at the last 21:00 before 2026-06-01 00:00.
RELATIVE_PERIOD_LISTINGS_SQL = """
SELECT item_name, unit_price, quantity, observed_at FROM listings
WHERE observed_at BETWEEN TIMESTAMP '2026-05-24 21:00:00' AND TIMESTAMP '2026-05-31 21:00:00'
"""

BOARD_POSTS_PARSE_SQL = r"""
WITH latest AS (
    SELECT * FROM board_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
),
found AS (
    SELECT *, regexp_extract(posted_raw, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}|\d{4}/\d{2}/\d{2} \d{2}:\d{2})', 1) AS t
    FROM latest
)
SELECT post_id, title, link, author, try_strptime(replace(t, '/', '-'), '%Y-%m-%d %H:%M') AS posting_time, content
FROM found WHERE try_strptime(replace(t, '/', '-'), '%Y-%m-%d %H:%M') IS NOT NULL
"""
