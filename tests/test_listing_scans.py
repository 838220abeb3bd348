"""Listings are dealt out before identical rows are removed, so that no task keeps all rows of its files in memory."""

from hourglass.operators import market as operators
from hourglass.plans import market
from tests.test_market import LISTING_SCHEMA, at, listing


def dealt_out_first(spark, folder, query) -> bool:
    rows = [listing("a", 100, 2, at()), listing("a", 100, 2, at()), listing("b", 50, 1, at(hours=1))]
    spark.createDataFrame(rows, LISTING_SCHEMA).write.parquet(f"{folder}/listings.parquet")
    plan = query(spark, str(folder))._jdf.queryExecution().sparkPlan().toString()
    # A plan is printed from the result down to the scan.
    return plan.rfind("Exchange") > plan.rfind("HashAggregate")


def test_hourly_summary(spark, tmp_path):
    assert dealt_out_first(spark, tmp_path, market.hourly_price_summary)


def test_item_summary(spark, tmp_path):
    assert dealt_out_first(spark, tmp_path, market.item_price_summary)


def test_approximate_bars(spark, tmp_path):
    assert dealt_out_first(spark, tmp_path, market.price_hourly_bars_approx)


def test_large_tables_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(operators, "ROWS_PER_TASK", 2)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.createDataFrame([listing("a", 10, 1, at(hours=h)) for h in range(4 * usual)], LISTING_SCHEMA)
    priced = operators.priced_listings(rows)
    assert priced.rdd.getNumPartitions() == 2 * usual
    assert priced.count() == 4 * usual
