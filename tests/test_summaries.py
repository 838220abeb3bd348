"""Key checks, fitness summaries, hourly minutes, item names and repeated loads, on small rows made for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.functions.text import normalize_text
from hourglass.operators import market as m
from hourglass.operators.timeline import hourly_category_minutes
from hourglass.plans import maintenance
from hourglass.session import new_table_path
from hourglass.sources.store import read_table_at

from .helpers import at
from .test_market import LISTING_SCHEMA, listing

DAY = dt.date(2026, 4, 1)


def test_minutes_by_hour_and_category(spark):
    slots = [(1, at(hours=9), "WORK", 900), (1, at(hours=9, minutes=15), "WORK", 290), (1, at(hours=9, minutes=30), "UNOBSERVED", 900), (1, at(hours=10), "GAME", 90)]
    rows = spark.createDataFrame(slots, "subject_id long, time_slot timestamp_ntz, cat_main string, overlap_sec long").withColumn("slot_date", F.to_date("time_slot"))
    assert sorted(tuple(r)[2:] for r in hourly_category_minutes(rows).collect()) == [(9, "WORK", 20), (10, "GAME", 2)]


def test_item_names_are_folded_before_aliases(spark):
    rows = spark.createDataFrame([("　Ｉｒｏｎ　ore ",), (None,)], "name string")
    assert [r[0] for r in rows.select(normalize_text("name", [("ore", "bar"), ("bar", "rod")])).collect()] == ["Iron rod", None]


def test_sketch_percentiles_are_close(spark):
    rows = spark.createDataFrame([listing("a", p, 1, at(), seller=str(p)) for p in range(1, 101)], LISTING_SCHEMA)
    bar = m.hourly_price_bars(rows, approx_accuracy=1000).first()
    assert (bar.ticks, bar.low_raw, bar.high_raw, bar.vwap) == (100, 1.0, 100.0, 50.5)
    assert abs(bar.p5_price - 5.95) <= 1 and abs(bar.p95_price - 95.05) <= 1


def test_reloaded_listings_stay_once_and_bad_ones_are_set_aside(spark):
    good, late = listing("a", 10, 2, at()), listing("b", 5, 1, at(days=1))
    undated = (*late[:5], "soon", *late[6:])
    nameless = (None, *good[1:])
    table, aside = new_table_path(spark, "listings"), new_table_path(spark, "aside")
    for rows in ([good, good, nameless], [good, undated]):
        maintenance.load_listing_snapshots(spark.createDataFrame(rows, LISTING_SCHEMA), table, aside)
    assert sorted(r.item_name for r in read_table_at(spark, table).collect()) == ["a", "b"]
    assert sorted(r.reason for r in read_table_at(spark, aside).collect()) == ["malformed listing date", "missing item, price or time"]


def test_a_repeated_load_leaves_the_stored_files(spark):
    raw = spark.createDataFrame([listing("a", 100, 1, at()), listing("a", 100, 1, at()), listing("b", 70, 1, at(days=1))], LISTING_SCHEMA)
    table, aside = new_table_path(spark, "listings"), new_table_path(spark, "aside")
    files = lambda: {r[0] for r in read_table_at(spark, table).select("_metadata.file_path").collect()}
    maintenance.load_listing_snapshots(raw, table, aside)
    before = files()
    maintenance.load_listing_snapshots(raw, table, aside)
    assert files() == before and read_table_at(spark, table).count() == 2
