"""A second run of a job replaces the rows of its stored table that changed and keeps the others.  All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F
from hourglass.plans import market
from hourglass.sources import store

from .test_market import LISTING_SCHEMA, listing


def folder(spark, path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return str(path)


def test_price_tables(spark, tmp_path):
    hour = lambda h: dt.datetime(2026, 4, 1, h)
    first = folder(spark, tmp_path / "1", listings=([listing("a", 10, 1, hour(1)), listing("a", 20, 1, hour(2)), listing("b", 5, 1, hour(2))], LISTING_SCHEMA))
    second = folder(spark, tmp_path / "2", listings=([listing("a", 22, 1, hour(2)), listing("c", 7, 1, hour(2))], LISTING_SCHEMA))
    prices = {}
    for name, job, columns in (("hourly", market.price_hourly_mart, ("item_id", F.hour("ts_hour"), "p5_price")),
                               ("daily", market.price_daily_mart, ("item_id", F.dayofmonth("ts_day"), "p5_day")),
                               ("baseline", market.price_baseline_mart, ("item_id", F.dayofmonth("ts_day"), "ma30_p5")),
                               ("latest", market.latest_price_export, ("item_id", F.substring("ts_hour_text", 12, 2).cast("int"), "p5_price"))):
        job(spark, first, table=str(tmp_path / name))
        prices[name] = sorted(map(tuple, job(spark, second, table=str(tmp_path / name)).select(*columns).collect()))
    assert prices["hourly"] == [("a", 1, 10.0), ("a", 2, 22.0), ("b", 2, 5.0), ("c", 2, 7.0)]
    assert prices["daily"] == prices["baseline"] == [("a", 1, 22.0), ("b", 1, 5.0), ("c", 1, 7.0)]
    assert prices["latest"] == [("a", 2, 22.0), ("b", 2, 5.0), ("c", 2, 7.0)]


def test_stale_rows_are_looked_for_in_their_partitions(spark, tmp_path):
    path, day = str(tmp_path / "t"), lambda n: dt.date(2026, 4, n)
    rows = lambda *days: spark.createDataFrame([(d, day(d), dt.datetime(2026, 4, d, 5)) for d in days], "k int, day date, at timestamp_ntz")
    store.append_table(rows(1, 2, 3), path, ["day"])
    # A file that can't be read shows that its partition is left alone.
    for name in os.listdir(f"{path}/day=2026-04-01"):
        if name.endswith(".parquet"):
            (tmp_path / "t" / "day=2026-04-01" / name).write_bytes(b"no table")
            (tmp_path / "t" / "day=2026-04-01" / f".{name}.crc").unlink()
    store.replace_where(rows(4), path, F.col("at") >= dt.datetime(2026, 4, 3), ["day"], within=F.col("day") >= day(3))
    scope = spark.createDataFrame([(2, dt.datetime(2026, 4, 2))], "k int, at timestamp_ntz")
    store.replace_key_ranges(rows(), path, scope, ["k"], "at", "at", ["day"], day_col="day")
    store.replace_scopes(rows(5), path, ["k", "day"], ["day"], scopes=rows(4))
    assert [r.k for r in store.read_table_at(spark, path, schema=rows().schema).where(F.col("day") > day(1)).collect()] == [5]
