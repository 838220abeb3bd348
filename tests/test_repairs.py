"""Cases at the edges of the price, timeline, route and page operators."""

import datetime as dt

from pyspark.sql import functions as F
from hourglass.operators.market import volume_zscore
from hourglass.operators.timeline import behavior_timeline


def test_large_volumes_have_a_score(spark):
    t = dt.datetime(2026, 4, 1)
    rows = [("a", t + dt.timedelta(hours=h), 4_000_000_000 + h % 2) for h in range(6)] + [("b", t + dt.timedelta(hours=h), 7) for h in range(5)]
    got = volume_zscore(spark.createDataFrame(rows, "item_name string, observed_at timestamp, quantity long"), 4).collect()
    scores = {(r.item_name, r.hour.hour): r.zscore for r in got}
    assert scores["a", 2] is None and abs(scores["a", 3] - 0.75 ** 0.5) < 1e-6 and scores["b", 4] is None


def test_a_timeline_starts_with_the_first_active_day(spark):
    rows = [(1, "2026-04-01", "08:00", True, "IDLE"), (1, "2026-04-02", "23:30", False, "WORK"), (2, "2026-04-05", "10:00", False, "WORK")]
    events = spark.createDataFrame(rows, "subject_id int, d string, h string, is_afk boolean, cat_main string").select(
        "subject_id", F.to_date("d").alias("event_date"), F.concat_ws(" ", "d", "h").cast("timestamp_ntz").alias("start_ts"), "is_afk", "cat_main",
        F.lit(None).cast("string").alias("cat_sub"), F.lit(30).alias("priority")).withColumn("end_ts", F.col("start_ts") + F.expr("INTERVAL 10 MINUTES"))
    got = behavior_timeline(events, "2026-04-03 00:30:00").collect()
    assert len(got) == 98 and {r.subject_id for r in got} == {1}
    assert min(r.time_slot for r in got) == dt.datetime(2026, 4, 2)
