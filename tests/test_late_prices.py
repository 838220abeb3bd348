"""Prices of listings that land too late for the hourly refresh are repaired once.  All rows are made up."""

import random

from hourglass.operators import market as m
from hourglass.operators.refresh import refresh_hourly_prices, refresh_price_rollups, repair_prices
from hourglass.sources.store import read_table_at

from .helpers import assert_same_rows, at
from .test_market import LISTING_SCHEMA, listing


def test_late_listings_enter_all_price_tables(spark, tmp_path):
    rng = random.Random(3)
    rows = [listing(item, rng.randrange(10, 90), 1 + k, at(hours=h), seller=str(k)) for item in "ab" for h in range(0, 120, 2) for k in range(2)]
    late = [listing("a", 500, 3, at(hours=4)), listing("a", 700, 1, at(hours=5)), listing("b", 40, 1, at(hours=100))]
    landed = lambda hours: spark.createDataFrame([r for r in rows if r[10] <= at(hours=hours)], LISTING_SCHEMA)
    hourly, daily, baseline = paths = [str(tmp_path / name) for name in ("hourly", "daily", "baseline")]
    for hours in (60, 120):
        refresh_hourly_prices(landed(hours), hourly)
        refresh_price_rollups(read_table_at(spark, hourly), daily, baseline)
    # A page read twice repeats a listing, which counts once.
    everything = spark.createDataFrame(rows + rows[:5] + late, LISTING_SCHEMA)
    refresh_hourly_prices(everything, hourly)
    got = sorted(map(tuple, repair_prices(everything, *paths).select("item_id", "ts_hour", "ticks_before", "ticks_after").collect()))
    assert got == [("a", at(hours=4), 2, 3), ("a", at(hours=5), None, 1)]
    whole = m.hourly_price_mart(everything)
    assert_same_rows(read_table_at(spark, hourly).drop("day"), whole)
    rounded = lambda df: df.selectExpr("item_id", "ts_day", *(f"round({c}, 6) AS {c}" for c in df.columns if c not in ("item_id", "ts_day", "month")))
    bars = m.daily_price_bars(whole)
    assert_same_rows(rounded(read_table_at(spark, daily)), rounded(bars))
    assert_same_rows(rounded(read_table_at(spark, baseline)), rounded(m.price_baseline(bars)))
    assert repair_prices(everything, *paths).count() == 0
