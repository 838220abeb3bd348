import datetime as dt
import math

import pytest

from hourglass.operators import market as m
from hourglass.operators import trading as t
from tests.helpers import at

LISTING_SCHEMA = (
    "item_name string, total_price bigint, unit_price bigint, quantity bigint, quality string, listing_start string, "
    "listing_end string, seller string, date string, hour string, observed_at timestamp_ntz, landed_at timestamp_ntz"
)


def listing(item, price, qty, observed, seller="s", unit=None):
    return (item, price * qty if unit is None else unit * qty, unit if unit is not None else price, qty, None,
            "2026/04/01", "2026/04/04", seller, observed.strftime("%Y-%m-%d"), observed.strftime("%H"), observed, observed)


def test_bar_percentiles_vwap_and_trimmed_mean(spark):
    rows = [listing("a", 10, 1, at()), listing("a", 20, 3, at(minutes=5))]
    bars = m.hourly_price_bars(spark.createDataFrame(rows, LISTING_SCHEMA)).collect()[0]
    assert bars.p5_price == pytest.approx(10.5)
    assert bars.p95_price == pytest.approx(19.5)
    assert bars.vwap == pytest.approx(17.5)
    assert bars.trimmed_mean_5_95 is None
    assert bars.ticks == 2 and bars.total_qty == 4


def test_identical_rows_count_once_and_single_lots_use_total(spark):
    row = ("a", 500, None, 1, None, "2026/04/01", "2026/04/04", "s", "2026-04-01", "00", at(), at())
    bars = m.hourly_price_bars(spark.createDataFrame([row, row], LISTING_SCHEMA)).collect()[0]
    assert bars.ticks == 1 and bars.low_raw == 500.0


def _indicators(spark, prices):
    bars = spark.createDataFrame(
        [("a", at(hours=i), float(p), float(p), float(p), float(p)) for i, p in enumerate(prices)],
        "item_id string, ts_hour timestamp_ntz, p5_price double, vwap double, low_raw double, high_raw double",
    )
    return m.price_indicators(bars).orderBy("ts_hour").collect()


def test_exported_sample_moving_stats(spark):
    rows = _indicators(spark, [1258000, 1258000, 1258000, 1259486.25])
    last = rows[-1]
    assert last.ma_24h == pytest.approx(1258371.5625)
    assert last.log_return_1h == pytest.approx(0.00118074144, rel=1e-8)
    assert last.vol_24h == pytest.approx(0.00068170139, rel=1e-7)
    assert rows[0].vol_24h is None and rows[1].vol_24h is None


def test_rsi_simple_means(spark):
    rows = _indicators(spark, [10, 12, 11])
    assert [r.rsi_14_sma is None for r in rows[:2]] == [True, True]
    assert rows[2].rsi_14_sma == pytest.approx(66.6667, rel=1e-4)


def test_baseline_constant_prices_have_no_zscore(spark):
    hourly = spark.createDataFrame(
        [("a", at(days=d), 5.0, 5.0, 5.0) for d in range(5)], "item_id string, ts_day timestamp_ntz, p5_day double, p95_day double, vwap_day double"
    )
    out = m.price_baseline(hourly).collect()
    assert all(r.z30_p5 is None for r in out)
    assert out[0].sd30_p5 is None


RECIPE_SCHEMA = (
    "recipe_id bigint, product_item string, material_item string, fragment_item string, fragments_per_material int, "
    "materials_per_batch int, products_per_batch int, product_lot_cap int, fee_rate double"
)


def test_expected_profit_example(spark):
    rows = [listing("prod", 1_000_000, 1, at()), listing("mat", 70_000, 1, at()), listing("frag", 3_000, 1, at())]
    recipes = spark.createDataFrame([(1, "prod", "mat", "frag", 20, 30, 4, 3, 0.95)], RECIPE_SCHEMA)
    priced = m.priced_listings(spark.createDataFrame(rows, LISTING_SCHEMA))
    out = t.expected_profit(priced, recipes).collect()[0]
    assert out.input_cost == 60_000
    assert out.expected_profit == 710_303


def test_bargains_fall_back_to_cheapest_three(spark):
    recipes = spark.createDataFrame([(1, "prod", "mat", None, 20, 30, 4, 3, 0.95)], RECIPE_SCHEMA)
    few = [listing("mat", p, 1, at(), seller=f"s{i}") for i, p in enumerate([100, 150] + [10_000] * 30)]
    out = t.bargain_listings(m.priced_listings(spark.createDataFrame(few, LISTING_SCHEMA)), recipes).collect()
    assert sorted(r["rank"] for r in out) == [1, 2, 3]
    many = [listing("mat", 100 + i, 1, at(), seller=f"s{i}") for i in range(20)] + [
        listing("mat", 10_000, 1, at(), seller=f"t{i}") for i in range(580)
    ]
    out = t.bargain_listings(m.priced_listings(spark.createDataFrame(many, LISTING_SCHEMA)), recipes).collect()
    assert len(out) == 15 and all(r.qualifies for r in out)


def test_dense_grid_stats_need_full_windows(spark):
    rows = [listing("a", 100, 2, at(hours=h)) for h in range(30) if h != 5]
    priced = m.priced_listings(spark.createDataFrame(rows, LISTING_SCHEMA))
    stats = {r.hour: r for r in m.resampled_rolling_stats(priced).collect()}
    assert len(stats) == 30 and stats[at(hours=5)].mean_price is None
    assert all(stats[at(hours=h)].rolling_mean is None for h in range(29))
    z = {r.hour: r for r in m.volume_zscore(priced, n=4).collect()}
    assert z[at(hours=5)].volume == 0
    assert z[at(hours=2)].zscore is None
    expected = (2 - 1.5) / math.sqrt(1 / 3 * (3 * (2 - 1.5) ** 2 + (0 - 1.5) ** 2))
    assert z[at(hours=6)].zscore == pytest.approx(expected)


def test_range_scan_rejects_bad_ranges(spark, small):
    from hourglass.sources.scan import period_bounds, scan_range
    from hourglass.sources.tables import read_table

    df = read_table(spark, small, "listings")
    with pytest.raises(ValueError):
        scan_range(df, None, "2026-05-01")
    with pytest.raises(ValueError):
        scan_range(df, "2026-05-02", "2026-05-01")
    assert period_bounds("1w", "2026-06-01 00:00:00") == (dt.datetime(2026, 5, 24, 21), dt.datetime(2026, 5, 31, 21))
    with pytest.raises(ValueError):
        period_bounds("7x", "2026-06-01 00:00:00")


def test_bargains_of_a_large_table_leave_other_hours_unshuffled(spark, monkeypatch):
    recipes = spark.createDataFrame([(1, "prod", "mat", None, 20, 30, 4, 3, 0.95)], RECIPE_SCHEMA)
    rows = [listing("mat", p, 1, at(hours=h)) for h, p in ((1, 100), (2, 200))]
    staged = []
    monkeypatch.setattr(t, "materialize", lambda df, name: staged.append(df) or df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        assert [r.comparable_price for r in t.bargain_listings(m.priced_listings(spark.createDataFrame(rows, LISTING_SCHEMA)), recipes).collect()] == [200]
        plan = staged[0]._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
