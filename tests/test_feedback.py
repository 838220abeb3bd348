"""Stored feedback, reports and place answers on small rows made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.operators.feedback import recent_feedback, store_feedback
from hourglass.operators.refresh import refresh_price_rollups
from hourglass.operators.trading import refresh_lookup_cache
from hourglass.plans.feedback import feedback_rows, place_rows
from hourglass.sources.store import read_table_at


def reply(i, when, text):
    return i, 1, dt.datetime.fromisoformat(when), '{"outputs": [{"outputs": [{"results": {"message": {"data": {"text": "%s"}}}}]}]}' % text


def test_the_last_reply_of_a_slot_counts(spark, tmp_path):
    text = "[{'type': 't', 'message': '%s'}]".replace("'", '\\"')
    replies = spark.createDataFrame([
        reply(1, "2026-04-02 08:00", text % "early"), reply(2, "2026-04-02 11:59", text % "late"), reply(3, "2026-04-02 12:00", "[{"),
        reply(4, "2026-04-02 18:00", text % "night"), reply(5, "2026-03-27 18:00", text % "old")],
        "reply_id long, subject_id long, requested_at timestamp_ntz, body string")
    rows = feedback_rows(replies)
    got = {(r.feedback_date.day, r.slot): r.analysis_date.day for r in rows.collect()}
    assert got == {(2, "morning"): 1, (2, "noon"): 2, (2, "night"): 2, (27, "night"): 27}
    path = str(tmp_path / "feedback")
    store_feedback(feedback_rows(replies, F.min_by), path)
    store_feedback(rows.where("slot = 'morning'"), path)
    stored = read_table_at(spark, path, schema=rows.schema)
    assert stored.count() == 4
    assert [(r.slot, r.message) for r in recent_feedback(stored, "2026-04-03").collect()] == [("night", "night"), ("morning", "late")]


def test_places_enter_the_cache_once_found(spark):
    body = '{"displayName": {"text": "Cafe"}, "location": {"latitude": 35.5, "longitude": 139}}'
    t = dt.datetime(2026, 4, 1)
    answers = spark.createDataFrame([(1, "a", t, 503, None), (2, "a", t + dt.timedelta(hours=6), 200, body), (3, "b", t, 404, None), (4, "c", t, 200, body), (0, "a", t, 200, body[:-1])],
                                    "answer_id long, place_id string, answered_at timestamp, status int, body string")
    found = place_rows(answers)
    cache = found.where("place_id = 'c'")
    visits = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "place_id string")
    got = refresh_lookup_cache(cache, visits, found, "place_id").collect()
    assert [(r.place_id, r.place_name, r.formatted_address, r.lat, r.lng) for r in got] == [("a", "Cafe", None, 35.5, 139.0)]


def test_rollups_recompute_the_trailing_days(spark, tmp_path):
    def hourly(prices):
        rows = [("a", dt.datetime(2026, 4, 1) + dt.timedelta(days=d), 1, 1, float(p)) for d, p in enumerate(prices)]
        prices = spark.createDataFrame(rows, "item_id string, ts_hour timestamp_ntz, ticks long, total_qty long, vwap double")
        return prices.withColumns({c: F.col("vwap") for c in ("low_raw", "high_raw", "p5_price", "p95_price")})

    daily, baseline = str(tmp_path / "daily"), str(tmp_path / "baseline")
    refresh_price_rollups(hourly([1] * 10), daily, baseline)
    for _ in range(2):
        refresh_price_rollups(hourly([5] * 11), daily, baseline, 3, 5)
        prices = [r.p5_day for r in read_table_at(spark, daily).orderBy("ts_day").collect()]
        assert prices[:6] == [1] * 6 and prices[6:] == [5] * 5
        means = [r.ma30_p5 for r in read_table_at(spark, baseline).orderBy("ts_day").collect()]
        assert means[:6] == [1] * 6 and abs(means[-1] - (6 + 25) / 11) < 1e-12
