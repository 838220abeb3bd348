"""Market jobs: price marts, screens, summaries and lookups over the listing snapshots.

Jobs that keep a table take its path as ``table``: rows with the same key are replaced, others stay.  Without a
path they fill a new table in the shared work folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import market as m
from hourglass.operators import trading as t
from hourglass.session import materialize, new_table_path
from hourglass.sources.store import merge_upsert, read_table_at
from hourglass.sources.tables import read_table

DEFAULT_TRADE_DAY = "2026-05-31"


def _listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings")


def _upserted(df: DataFrame, table: str | None, key: Sequence[str], partition_by: Sequence[str]) -> DataFrame:
    """Upsert the job's rows into the table stored at ``table`` (if None, a new one) and return it as stored."""
    spark = df.sparkSession
    path = table or new_table_path(spark, "prices")
    merge_upsert(df, path, key, partition_by)
    return read_table_at(spark, path, schema=df.schema).select(*df.columns)


def price_hourly_mart(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Hourly price bars and trend indicators per item, upserted on (item_id, ts_hour)."""
    hourly = m.hourly_price_mart(_listings(spark, base))
    stored = hourly.withColumn("day", F.to_date("ts_hour"))
    return _upserted(stored, table, ["item_id", "ts_hour"], ["day"]).drop("day")


def price_daily_mart(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Daily bars rolled up from the hourly bars, upserted on (item_id, ts_day)."""
    daily = m.daily_price_bars(m.hourly_price_bars(_listings(spark, base), trimmed_mean=False))
    stored = daily.withColumn("month", F.trunc("ts_day", "month"))
    return _upserted(stored, table, ["item_id", "ts_day"], ["month"]).drop("month")


def price_baseline_mart(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Rolling baseline and z-score of each item's daily p5, upserted on (item_id, ts_day)."""
    daily = m.daily_price_bars(m.hourly_price_bars(_listings(spark, base), trimmed_mean=False))
    stored = m.price_baseline(daily).withColumn("month", F.trunc("ts_day", "month"))
    return _upserted(stored, table, ["item_id", "ts_day"], ["month"]).drop("month")


def price_hourly_bars_approx(spark: SparkSession, base: str) -> DataFrame:
    """Hourly bars with sketch percentiles (rank error below 0.1% of the group's rows)."""
    return m.hourly_price_bars(_listings(spark, base), approx_accuracy=1000)


def latest_price_export(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Each item's p5 at the global latest hour, upserted into a serving table on item_id."""
    listings = _listings(spark, base)
    latest = listings.agg(F.max("observed_at")).first()[0]
    # Only the latest hour is read: every listing counts in the bar of its hour.
    start = latest and latest.replace(minute=0, second=0, microsecond=0).isoformat(" ")
    hourly = m.hourly_price_bars(m.in_time_range(listings, "observed_at", start), trimmed_mean=False)
    stored = m.latest_prices(hourly).withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(16)).cast("int"))
    return _upserted(stored, table, ["item_id"], ["part"]).drop("part")


def price_curve(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Min and p5 price per item and snapshot; crafted products count lots of at most 3."""
    priced = m.priced_listings(_listings(spark, base), start, end)
    return m.price_curve(priced, read_table(spark, base, "recipes"))


def item_price_summary(spark: SparkSession, base: str, start=None, end=None, q: float = 0.05, max_qty=None) -> DataFrame:
    """Per item: min, mean and interpolated quantile of price over a time range."""
    return m.price_summary(m.priced_listings(_listings(spark, base), start, end, max_qty), q)


def item_vwap(spark: SparkSession, base: str, start=None, end=None, max_qty=None) -> DataFrame:
    """Quantity-weighted price per item over a time range."""
    return m.item_vwap(m.priced_listings(_listings(spark, base), start, end, max_qty))


def expected_cost(spark: SparkSession, base: str, start=None, end=None, success_prob: float = 0.022, max_qty=None) -> DataFrame:
    """Expected cost per success: VWAP divided by the success probability."""
    return m.expected_cost(m.priced_listings(_listings(spark, base), start, end, max_qty), success_prob)


def hourly_price_summary(spark: SparkSession, base: str, start=None, end=None, max_qty=None) -> DataFrame:
    """Per item and hour: min, median, VWAP and offered volume."""
    return m.hourly_summary(m.priced_listings(_listings(spark, base), start, end, max_qty))


def resampled_rolling_stats(spark: SparkSession, base: str) -> DataFrame:
    """Dense hourly mean price with full-window rolling mean and deviation."""
    return m.resampled_rolling_stats(m.priced_listings(_listings(spark, base)))


def volume_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Dense hourly offered volume z-scored against the trailing week."""
    return m.volume_zscore(m.priced_listings(_listings(spark, base)))


def expected_profit(spark: SparkSession, base: str) -> DataFrame:
    """Expected profit per snapshot hour and recipe."""
    return t.expected_profit(m.priced_listings(_listings(spark, base)), read_table(spark, base, "recipes"))


def realized_profit(spark: SparkSession, base: str) -> DataFrame:
    """Realized profit of crafting runs per account and recipe at the latest prices."""
    return t.realized_profit(
        read_table(spark, base, "craft_runs"),
        m.priced_listings(_listings(spark, base)),
        read_table(spark, base, "recipes"),
    )


def bargain_listings(spark: SparkSession, base: str, margin: float = 500, top_n: int = 15) -> DataFrame:
    """Bargain offers per recipe material and daily snapshot."""
    # Narrowed before identical rows are looked for, which takes a shuffle.
    priced = m.priced_listings(m.last_snapshots(_listings(spark, base)))
    return t.bargain_listings(priced, read_table(spark, base, "recipes"), margin=margin, top_n=top_n)


def price_drop_alerts(spark: SparkSession, base: str, max_z: float = -2) -> DataFrame:
    """Each item's latest daily p5 against its 30-row baseline, flagged when it is unusually low."""
    daily = m.price_baseline(m.daily_price_bars(m.hourly_price_bars(_listings(spark, base), trimmed_mean=False)))
    latest = daily.groupBy("item_id").agg(F.max_by(F.struct("ts_day", "p5_day", "ma30_p5", "sd30_p5", "z30_p5"), "ts_day").alias("_r"))
    return latest.select("item_id", "_r.*").withColumn("is_drop", F.coalesce(F.col("z30_p5") <= max_z, F.lit(False)))


def price_drop_outcomes(spark: SparkSession, base: str, max_z: float = -2) -> DataFrame:
    """Whether and when the price came back after each past drop, to judge the threshold ``max_z`` of the alerts."""
    daily = m.price_baseline(m.daily_price_bars(m.hourly_price_bars(_listings(spark, base), trimmed_mean=False)))
    return m.drop_outcomes(materialize(daily, "baseline"), max_z)


def trade_profit(spark: SparkSession, base: str) -> DataFrame:
    """Profit on resold goods per account and item, and the stock left at cost."""
    return t.trade_profit(read_table(spark, base, "trades"))


def taken_offers_daily(spark: SparkSession, base: str) -> DataFrame:
    """Stock that left the market before its listing ended, per item and day."""
    return t.taken_offers(_listings(spark, base))


def craft_outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    """Observed crafting outcomes per recipe beside the fixed mix that expected profit assumes."""
    return t.outcome_rates(read_table(spark, base, "craft_runs"))


def trade_price_review(spark: SparkSession, base: str) -> DataFrame:
    """What each account paid or earned per item against the market price of the day."""
    daily = m.daily_price_bars(m.hourly_price_bars(_listings(spark, base), trimmed_mean=False))
    return t.trade_price_review(read_table(spark, base, "trades"), daily)


def trade_history_day(spark: SparkSession, base: str, day: str = DEFAULT_TRADE_DAY) -> DataFrame:
    """Purchases and completed sales of one trade date, each trade once."""
    return t.trades_of_day(read_table(spark, base, "trades"), day)


def listing_item_ids(spark: SparkSession, base: str) -> DataFrame:
    """Site item id and category for each listed item name."""
    return t.attach_item_ids(_listings(spark, base), read_table(spark, base, "catalog"))


def uncached_items(spark: SparkSession, base: str) -> DataFrame:
    """Item names in listings or trades that the catalog lookup lacks."""
    names = _listings(spark, base).select("item_name").unionByName(read_table(spark, base, "trades").select("item_name"))
    return t.uncached_keys(names, read_table(spark, base, "catalog"), "item_name")


def item_name_normalize(spark: SparkSession, base: str, aliases: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Unicode-folded, alias-replaced item names and whether they match the catalog."""
    return t.normalized_names(_listings(spark, base), read_table(spark, base, "catalog"), aliases)


def price_table_jdbc_export(spark: SparkSession, base: str, url: str | None = None, table: str | None = None) -> DataFrame:
    """Write the daily price bars to a relational table over JDBC and load them back with a
    parallel, range-partitioned read."""
    from hourglass.sources.jdbc import EMBEDDED_URL, jdbc_read, jdbc_write
    import uuid

    url = url or EMBEDDED_URL
    table = table or f"PRICE_DAILY_{uuid.uuid4().hex[:8].upper()}"
    daily = m.daily_price_bars(m.hourly_price_bars(_listings(spark, base), trimmed_mean=False)).withColumn(
        "day_number", F.unix_date(F.to_date("ts_day"))
    )
    jdbc_write(daily, table, url, mode="overwrite", partitions=4)
    bounds = jdbc_read(spark, f"(SELECT MIN(\"day_number\") AS lo, MAX(\"day_number\") AS hi FROM {table}) b", url).collect()[0]
    back = jdbc_read(spark, table, url, partition_column="day_number", lower=bounds[0], upper=bounds[1])
    cols = [F.col(c).cast("timestamp_ntz").alias(c) if c == "ts_day" else F.col(c) for c in daily.columns if c != "day_number"]
    return back.select(*cols)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).  Each statement
# restates what the job of the same name returns with its default parameters, as an independent
# check of the Spark plan; tests compare the two row for row.

_PRICED_LISTINGS = """
priced AS (
    SELECT item_name, observed_at, quantity, CAST(coalesce(unit_price, total_price) AS DOUBLE) AS price
    FROM (SELECT DISTINCT * FROM listings) d
)"""

_HOURLY_BARS = """
hour_rows AS (
    SELECT item_name AS item_id, date_trunc('hour', observed_at) AS ts_hour, quantity,
           CAST(coalesce(unit_price, total_price) AS DOUBLE) AS price
    FROM (SELECT DISTINCT * FROM listings) d
),
hour_pct AS (
    SELECT item_id, ts_hour, quantile_cont(price, 0.05) AS p5, quantile_cont(price, 0.95) AS p95
    FROM hour_rows GROUP BY item_id, ts_hour
),
bars AS (
    SELECT r.item_id, r.ts_hour, count(*) AS ticks, sum(r.quantity) AS total_qty,
           min(r.price) AS low_raw, max(r.price) AS high_raw,
           any_value(q.p5) AS p5_price, any_value(q.p95) AS p95_price,
           avg(CASE WHEN r.price BETWEEN q.p5 AND q.p95 THEN r.price END) AS trimmed_mean_5_95,
           CASE WHEN sum(r.quantity) <> 0 THEN sum(r.price * r.quantity) / sum(r.quantity) END AS vwap
    FROM hour_rows r JOIN hour_pct q USING (item_id, ts_hour)
    GROUP BY r.item_id, r.ts_hour
)"""

PRICE_HOURLY_MART_SQL = f"""
WITH {_HOURLY_BARS},
cored AS (
    SELECT *, coalesce(p5_price, vwap, (low_raw + high_raw) / 2) AS core FROM bars
),
lagged AS (
    SELECT *, lag(core) OVER (PARTITION BY item_id ORDER BY ts_hour) AS prev FROM cored
),
moves AS (
    SELECT *,
           CASE WHEN prev > 0 THEN ln(core / prev) END AS log_return_1h,
           CASE WHEN prev IS NOT NULL THEN greatest(core - prev, 0) END AS gain,
           CASE WHEN prev IS NOT NULL THEN greatest(prev - core, 0) END AS loss
    FROM lagged
),
ind AS (
    SELECT *,
           avg(core) OVER (PARTITION BY item_id ORDER BY ts_hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS ma_24h,
           stddev_samp(log_return_1h) OVER (PARTITION BY item_id ORDER BY ts_hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS vol_24h,
           avg(gain) OVER (PARTITION BY item_id ORDER BY ts_hour ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
           avg(loss) OVER (PARTITION BY item_id ORDER BY ts_hour ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss,
           avg(core) OVER (PARTITION BY item_id ORDER BY ts_hour ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
             - avg(core) OVER (PARTITION BY item_id ORDER BY ts_hour ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS macd_line_sma
    FROM moves
),
sig AS (
    SELECT *, avg(macd_line_sma) OVER (PARTITION BY item_id ORDER BY ts_hour ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS macd_signal_sma
    FROM ind
)
SELECT item_id, ts_hour, ticks, total_qty, low_raw, high_raw, p5_price, p95_price, trimmed_mean_5_95, vwap,
       ma_24h, vol_24h, log_return_1h,
       CASE WHEN avg_loss IS NULL OR avg_loss = 0 THEN NULL ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS rsi_14_sma,
       macd_line_sma, macd_signal_sma, macd_line_sma - macd_signal_sma AS macd_hist_sma
FROM sig
"""

PRICE_DAILY_MART_SQL = f"""
WITH {_HOURLY_BARS}
SELECT item_id, date_trunc('day', ts_hour) AS ts_day, count(*) AS hours_observed, sum(ticks) AS ticks_day,
       sum(total_qty) AS total_qty_day, min(low_raw) AS low_raw_day, max(high_raw) AS high_raw_day,
       avg(p5_price) AS p5_day, avg(p95_price) AS p95_day, avg(vwap) AS vwap_day
FROM bars GROUP BY item_id, date_trunc('day', ts_hour)
"""

LATEST_PRICE_EXPORT_SQL = f"""
WITH {_HOURLY_BARS}
SELECT item_id, strftime(ts_hour, '%Y-%m-%d %H:%M:%S') AS ts_hour_text, round_even(p5_price, 1) AS p5_price
FROM bars WHERE ts_hour = (SELECT max(ts_hour) FROM bars)
"""

ITEM_VWAP_SQL = f"""
WITH {_PRICED_LISTINGS}
SELECT item_name, CASE WHEN sum(quantity) <> 0 THEN sum(price * quantity) / sum(quantity) END AS vwap,
       sum(quantity) AS total_qty
FROM priced GROUP BY item_name
"""

EXPECTED_COST_SQL = f"""
WITH {_PRICED_LISTINGS},
v AS (
    SELECT item_name, CASE WHEN sum(quantity) <> 0 THEN sum(price * quantity) / sum(quantity) END AS vwap
    FROM priced GROUP BY item_name
)
SELECT item_name, vwap, vwap / 0.022 AS expected_cost FROM v
"""

ITEM_PRICE_SUMMARY_SQL = f"""
WITH {_PRICED_LISTINGS}
SELECT item_name, min(price) AS min_price, avg(price) AS mean_price, quantile_cont(price, 0.05) AS q_price,
       count(*) AS rows
FROM priced GROUP BY item_name
"""

HOURLY_PRICE_SUMMARY_SQL = f"""
WITH {_PRICED_LISTINGS}
SELECT item_name, date_trunc('hour', observed_at) AS observed_at, min(price) AS min_price,
       quantile_cont(price, 0.5) AS median_price,
       CASE WHEN sum(quantity) <> 0 THEN sum(price * quantity) / sum(quantity) END AS vwap,
       sum(quantity) AS volume
FROM priced GROUP BY item_name, date_trunc('hour', observed_at)
"""

PRICE_CURVE_SQL = f"""
WITH {_PRICED_LISTINGS}
SELECT item_name, observed_at, min(price) AS min_price, quantile_cont(price, 0.05) AS p5_price
FROM priced p
WHERE quantity <= 3 OR NOT EXISTS (SELECT 1 FROM recipes r WHERE r.product_item = p.item_name)
GROUP BY item_name, observed_at
"""

TRADE_HISTORY_DAY_SQL = """
SELECT DISTINCT account_id, side, item_name, kind, quality, quantity, coalesce(price, 0) AS price,
       CAST(coalesce(try_strptime(trade_date, '%Y-%m-%d'), try_strptime(trade_date, '%Y/%m/%d')) AS DATE) AS trade_date,
       counterparty
FROM trades
WHERE (side = 'purchase' OR (side = 'sale' AND status = 'sold'))
  AND CAST(coalesce(try_strptime(trade_date, '%Y-%m-%d'), try_strptime(trade_date, '%Y/%m/%d')) AS DATE) = DATE '2026-05-31'
"""

LISTING_ITEM_IDS_SQL = """
SELECT n.item_name, c.item_hash, c.category, c.item_name IS NOT NULL AS found
FROM (SELECT DISTINCT item_name FROM listings WHERE item_name IS NOT NULL) n
LEFT JOIN catalog c ON c.item_name = n.item_name
"""

UNCACHED_ITEMS_SQL = """
SELECT item_name FROM (SELECT item_name FROM listings UNION SELECT item_name FROM trades) n
WHERE item_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.item_name = n.item_name)
"""

PRICE_BASELINE_MART_SQL = f"""
WITH {_HOURLY_BARS},
daily AS (
    SELECT item_id, date_trunc('day', ts_hour) AS ts_day, avg(p5_price) AS p5_day, avg(vwap) AS vwap_day
    FROM bars GROUP BY item_id, date_trunc('day', ts_hour)
),
rolled AS (
    SELECT *,
           avg(p5_day) OVER (PARTITION BY item_id ORDER BY ts_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7_p5,
           avg(p5_day) OVER (PARTITION BY item_id ORDER BY ts_day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30_p5,
           stddev_samp(p5_day) OVER (PARTITION BY item_id ORDER BY ts_day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd30_p5
    FROM daily
)
SELECT item_id, ts_day, p5_day, vwap_day, ma7_p5, ma30_p5, sd30_p5,
       CASE WHEN sd30_p5 IS NULL OR sd30_p5 = 0 THEN NULL ELSE (p5_day - ma30_p5) / sd30_p5 END AS z30_p5
FROM rolled
"""

EXPECTED_PROFIT_SQL = f"""
WITH {_PRICED_LISTINGS},
item_p5 AS (
    SELECT item_name, date_trunc('hour', observed_at) AS h, quantile_cont(price, 0.05) AS p5
    FROM priced GROUP BY item_name, date_trunc('hour', observed_at)
),
product_p5 AS (
    SELECT r.recipe_id, date_trunc('hour', p.observed_at) AS h, quantile_cont(p.price, 0.05) AS pp
    FROM priced p JOIN recipes r ON p.item_name = r.product_item AND p.quantity <= r.product_lot_cap
    GROUP BY r.recipe_id, date_trunc('hour', p.observed_at)
),
costed AS (
    SELECT pc.h AS snapshot_hour, r.recipe_id, pc.pp AS product_p5,
           least(pm.p5, r.fragments_per_material * pf.p5) AS input_cost,
           r.fee_rate, r.products_per_batch, r.materials_per_batch
    FROM recipes r
    JOIN product_p5 pc ON pc.recipe_id = r.recipe_id
    LEFT JOIN item_p5 pm ON pm.item_name = r.material_item AND pm.h = pc.h
    LEFT JOIN item_p5 pf ON pf.item_name = r.fragment_item AND pf.h = pc.h
)
SELECT snapshot_hour, recipe_id, product_p5, input_cost,
       CAST(trunc(product_p5 * (0.1 + 0.5 * 75.0 / 99 + 0.4 * 45.0 / 99) * fee_rate * products_per_batch
                  - materials_per_batch * input_cost) AS BIGINT) AS expected_profit
FROM costed WHERE product_p5 IS NOT NULL AND input_cost IS NOT NULL
"""

REALIZED_PROFIT_SQL = f"""
WITH {_PRICED_LISTINGS},
item_p5 AS (
    SELECT item_name, date_trunc('hour', observed_at) AS h, quantile_cont(price, 0.05) AS p5
    FROM priced GROUP BY item_name, date_trunc('hour', observed_at)
),
product_p5 AS (
    SELECT r.recipe_id, date_trunc('hour', p.observed_at) AS h, quantile_cont(p.price, 0.05) AS pp
    FROM priced p JOIN recipes r ON p.item_name = r.product_item AND p.quantity <= r.product_lot_cap
    GROUP BY r.recipe_id, date_trunc('hour', p.observed_at)
),
costed AS (
    SELECT pc.h, r.recipe_id, pc.pp, least(pm.p5, r.fragments_per_material * pf.p5) AS input_cost
    FROM recipes r
    JOIN product_p5 pc ON pc.recipe_id = r.recipe_id
    LEFT JOIN item_p5 pm ON pm.item_name = r.material_item AND pm.h = pc.h
    LEFT JOIN item_p5 pf ON pf.item_name = r.fragment_item AND pf.h = pc.h
),
latest AS (
    SELECT recipe_id, pp, input_cost FROM costed WHERE pp IS NOT NULL AND input_cost IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY h DESC) = 1
),
counts AS (
    SELECT account_id, recipe_id, count(*) AS n_all, count(*) FILTER (WHERE outcome = 'q45') AS n45,
           count(*) FILTER (WHERE outcome = 'q75') AS n75, count(*) FILTER (WHERE outcome = 'full') AS n_full
    FROM craft_runs WHERE outcome IS NOT NULL GROUP BY account_id, recipe_id
)
SELECT c.account_id, c.recipe_id, c.n_all, c.n45, c.n75, c.n_full,
       CAST(trunc(r.fee_rate * l.pp * (c.n45 * 45.0 / 99 + c.n75 * 75.0 / 99 + c.n_full)
                  - r.materials_per_batch * l.input_cost * c.n_all / r.products_per_batch) AS BIGINT) AS realized_profit
FROM counts c LEFT JOIN recipes r USING (recipe_id) LEFT JOIN latest l USING (recipe_id)
"""

PRICE_DROP_ALERTS_SQL = f"""
SELECT item_id, ts_day, p5_day, ma30_p5, sd30_p5, z30_p5, coalesce(z30_p5 <= -2, false) AS is_drop
FROM ({PRICE_BASELINE_MART_SQL}) QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts_day DESC) = 1
"""

CRAFT_OUTCOME_RATES_SQL = """
WITH rates AS (
    SELECT recipe_id, count(*) AS runs, count(*) FILTER (outcome = 'fail') / count(*) AS fail_share,
           count(*) FILTER (outcome = 'q45') / count(*) AS q45_share, count(*) FILTER (outcome = 'q75') / count(*) AS q75_share,
           count(*) FILTER (outcome = 'full') / count(*) AS full_share
    FROM craft_runs WHERE outcome IN ('fail', 'q45', 'q75', 'full') GROUP BY recipe_id
)
SELECT *, q45_share * 45 / 99 + q75_share * 75 / 99 + full_share AS value_factor,
       0.1 + 0.5 * 75 / 99 + 0.4 * 45 / 99 AS assumed_factor
FROM rates
"""

TAKEN_OFFERS_DAILY_SQL = """
WITH seen AS (SELECT DISTINCT trim(item_name) AS item_name, observed_at FROM listings),
offers AS (
    SELECT trim(item_name) AS item_name, seller, quality, quantity, total_price, listing_start, listing_end,
           max(observed_at) AS last_seen
    FROM listings GROUP BY ALL
),
gone AS (
    SELECT o.*, (SELECT min(s.observed_at) FROM seen s WHERE s.item_name = o.item_name AND s.observed_at > o.last_seen) AS gone_at
    FROM offers o
)
SELECT item_name, CAST(gone_at AS DATE) AS day, count(*) AS offers_taken, sum(quantity) AS quantity_taken,
       CASE WHEN sum(quantity) <> 0 THEN sum(total_price) / sum(quantity) END AS vwap_taken
FROM gone WHERE CAST(gone_at AS DATE) < CAST(try_strptime(listing_end, '%Y/%m/%d') AS DATE)
GROUP BY item_name, CAST(gone_at AS DATE)
"""

TRADE_PRICE_REVIEW_SQL = f"""
WITH once AS (
    SELECT DISTINCT account_id, side, item_name, kind, quality, quantity, price, status, counterparty,
           CAST(coalesce(try_strptime(trade_date, '%Y-%m-%d'), try_strptime(trade_date, '%Y/%m/%d')) AS DATE) AS trade_date
    FROM trades WHERE price IS NOT NULL AND (side = 'purchase' OR side = 'sale' AND status = 'sold')
)
SELECT account_id, side, item_name, count(*) AS trades, sum(quantity) AS quantity, sum(price) AS traded_value,
       sum(quantity * vwap_day) AS market_value,
       CASE WHEN sum(quantity * vwap_day) <> 0 THEN sum(price) / sum(quantity * vwap_day) END AS price_ratio
FROM once JOIN ({PRICE_DAILY_MART_SQL}) d ON d.item_id = item_name AND CAST(d.ts_day AS DATE) = trade_date
WHERE vwap_day IS NOT NULL GROUP BY account_id, side, item_name
"""
