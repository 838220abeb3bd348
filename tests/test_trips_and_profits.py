"""Trips, routes, resold goods and past price drops against plain computations.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass.operators import devices as dev
from hourglass.operators import location as loc
from hourglass.operators import market as m
from hourglass.operators import timeline as tl
from hourglass.operators.trading import trade_profit

from .helpers import at

SEGMENTS = ("subject_id long, segment_pk string, segment_type string, start_ts timestamp_ntz, end_ts timestamp_ntz, place_id string, "
            "activity_type string, distance_meters double")


def test_resold_goods_unit_by_unit(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), rng.choice(["purchase", "sale"]), rng.choice("ab"), rng.randrange(0, 5), rng.choice([None, *range(1, 40)]),
             f"2026-04-{rng.randrange(1, 9):02}") for _ in range(150)]
    trades = [(a, side, item, q, price, day if i % 2 else day.replace("-", "/"), rng.choice(["sold", "sold", "returned"]) if side == "sale" else None, i)
              for i, (a, side, item, q, price, day) in enumerate(rows)]
    schema = "account_id long, side string, item_name string, quantity long, price long, trade_date string, status string, counterparty long, fetched_at int"
    got = trade_profit(spark.createDataFrame([(*t, k) for t in trades for k in range(2)], schema))
    queues = defaultdict(lambda: ([], []))
    for a, side, item, q, price, day, status, _ in trades:
        if price is not None and status != "returned":
            queues[a, item][side == "sale"].extend([(day.replace("/", "-"), price / q)] * q if q else [])
    want = {}
    for key, (bought, sold) in queues.items():
        bought, sold, taken, revenue = sorted(bought), sorted(sold), 0, 0.0
        for day, unit in sold:
            if taken < len(bought) and bought[taken][0] <= day:
                taken, revenue = taken + 1, revenue + unit
        cost, rest = sum(u for _, u in bought[:taken]), sum(u for _, u in bought[taken:])
        if bought or sold:
            want[key] = (len(bought), len(sold), taken, revenue, cost, revenue - cost, len(bought) - taken, rest)
    found = {(r.account_id, r.item_name): tuple(r)[2:] for r in got.collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_outcomes_of_price_drops(spark):
    day = lambda n: dt.datetime(2026, 4, n)
    rows = [("a", day(1), 50.0, 100.0, -3.0), ("a", day(2), 40.0, 90.0, -2.0), ("a", day(3), None, 90.0, None), ("a", day(5), 95.0, 90.0, 0.0),
            ("a", day(9), 120.0, 90.0, 1.0), ("b", day(1), 5.0, 9.0, -2.5), ("b", day(2), 6.0, 9.0, -1.9), ("c", day(1), 5.0, 9.0, -2.5)]
    got = m.drop_outcomes(spark.createDataFrame(rows, "item_id string, ts_day timestamp_ntz, p5_day double, ma30_p5 double, z30_p5 double"))
    assert sorted((r.item_id, r.ts_day.day, r.days_to_recover, r.lowest_after) for r in got.collect()) == [
        ("a", 1, 8, 40.0), ("a", 2, 3, None), ("b", 1, None, 6.0), ("c", 1, None, None)]


def test_trips_between_places(spark):
    rows = [(1, "v1", "visit", at(hours=1), at(hours=2), "home", None, None), (1, "v2", "visit", at(hours=3), at(hours=4), "work", None, None),
            (1, "v3", "visit", at(hours=6), at(hours=7), "home", None, None), (1, "v4", "visit", at(hours=7.5), at(hours=9), "work", None, None),
            (1, "v5", "visit", at(hours=8), at(hours=10), "shop", None, None), (1, "v6", "visit", at(hours=10), at(hours=11), "shop", None, None),
            (1, "m1", "activity", at(hours=2), at(hours=2.2), None, "WALKING", 1.0), (1, "m2", "activity", at(hours=2.2), at(hours=3.5), None, "IN_BUS", 1.0),
            (1, "m3", "activity", at(hours=7), at(hours=7.5), None, None, 1.0)]
    places = spark.createDataFrame([("work", "Office", at()), ("home", None, at())], "place_id string, place_name string, fetched_at timestamp_ntz").withColumn(
        "formatted_address", F.lit(""))
    got = {(r.from_place_id, r.to_place_id): tuple(r)[3:] for r in loc.place_trips(spark.createDataFrame(rows, SEGMENTS), places).collect()}
    assert got == {("home", "work"): ("Unknown Place", "Office", 2, 45.0, "IN_BUS"), ("work", "home"): ("Office", "Unknown Place", 1, 120.0, "UNKNOWN")}


def test_routes_need_points_and_spread_and_take_the_first_label(spark):
    path = lambda k, end, *lats: [(1, at(hours=k), end and at(hours=end), at(hours=k, minutes=i), lat, 5.0) for i, lat in enumerate(lats)]
    points = [*path(1, 2, 1.0, 1.1), *path(3, 4, 1.0), *path(5, 6, 1.0, 1.0005), *path(7, 8, 1.0, 1.00051), *path(9, None, 1.0, 2.0)]
    moves = [(1, str(i), "activity", at(hours=a), at(hours=b), None, kind, float(i)) for i, (a, b, kind) in enumerate([
        (1.5, 3, "WALKING"), (0, 1.1, "IN_BUS"), (2, 3, "A"), (1, 2, None), (7, 8, None)])]
    got = loc.routes(spark.createDataFrame(points, "subject_id long, path_start_ts timestamp_ntz, path_end_ts timestamp_ntz, point_ts timestamp_ntz, lat double, lng double"),
                     spark.createDataFrame(moves, SEGMENTS)).collect()
    assert {r.started_at.hour: (r.transport_mode, r.distance_meters, r.route_pk is None) for r in got} == {
        1: ("IN_BUS", 1.0, False), 7: ("UNKNOWN", 4.0, False), 9: ("UNKNOWN", None, True)}


def test_ten_top_apps_by_time_then_name(spark):
    rows = [(1, False, "WORK", at(minutes=10 * i), at(minutes=10 * i, seconds=60 + (i % 4) * 10), f"app{i:02}") for i in range(12)]
    people = spark.createDataFrame([(1, None, None)], "subject_id long, work_target_sec int, dev_target_sec int")
    got = dev.work_summary(spark.createDataFrame(rows, "subject_id long, is_afk boolean, cat_main string, start_ts timestamp_ntz, end_ts timestamp_ntz, raw_app_name string"), people)
    assert got.first().work_apps_str == "||".join(f"app{i:02}:{60 + (i % 4) * 10}" for i in (3, 7, 11, 2, 6, 10, 1, 5, 9, 0))


def test_feeds_share_one_schema_and_give_heart_rates_by_category(spark):
    events = spark.createDataFrame([(1, "k", dt.date(2026, 4, 1), "s", "d", at(), at(hours=1), "SLEEP", "nap", 100)],
                                   "subject_id long, event_pk string, event_date date, source_system string, source_detail string, start_ts timestamp_ntz, "
                                   "end_ts timestamp_ntz, cat_main string, cat_sub string, priority int")
    device = events.withColumns({"is_afk": F.lit(True), **{c: F.lit("x") for c in ("raw_app_name", "raw_window_title", "raw_usage_type", "hostname")}})
    both = tl.unify_events(device, events, events).collect()
    assert both[0].__fields__ == dev.EVENT_COLUMNS and sorted((r.is_afk, r.hostname or "") for r in both) == [(False, ""), (False, ""), (True, "x")]
    slots = spark.createDataFrame([(1, at(), "SLEEP"), (1, at(minutes=15), "WORK"), (1, at(minutes=30), "UNKNOWN")], "subject_id long, time_slot timestamp_ntz, cat_main string")
    samples = spark.createDataFrame([(1, at(minutes=i), b) for i, b in [(0, 50), (14, 60), (15, 90), (16, None), (31, 99), (50, 99)]], "subject_id long, ts timestamp_ntz, bpm long")
    daily = spark.createDataFrame([(1, dt.date(2026, 4, 1), 45)], "subject_id long, target_date date, resting_heart_rate long")
    assert sorted(map(tuple, tl.category_heart_rate(slots, samples, daily).collect())) == [(1, "SLEEP", 2, 55.0, 60, 10.0), (1, "WORK", 1, 90.0, 90, 45.0)]
