"""Market price operators: staging, hourly and daily bars, trend indicators, summaries.

A listing snapshot holds one row per offer visible in an hour; an unsold offer recurs every
hour, so "volume" here is offered stock.  The price of a row is its unit price, or the total
price for single lots.  A page read twice yields identical rows, which count once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.time import day_start, floor_hour

# Percentiles of the hourly bars.
LOW_Q, HIGH_Q = 0.05, 0.95

# Listings that one task compares with each other to find identical rows; it keeps them in memory.
ROWS_PER_TASK = 250_000


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def in_time_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= col <= end`` (either bound optional), as a filter Parquet can push down."""
    if start is not None:
        df = df.where(F.col(col) >= _ts(start))
    if end is not None:
        df = df.where(F.col(col) <= _ts(end))
    return df


def _deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one partition.  A large table gets more partitions than usual, so that a task's
    share doesn't grow with the table."""
    needed = math.ceil(rows.count() / ROWS_PER_TASK)
    if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(needed, *keys)
    return rows.repartition(*keys)


def priced_listings(
    listings: DataFrame,
    start=None,
    end=None,
    max_qty: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct listing rows with ``price`` = unit price, else total price (as double).

    Range and lot filters run before the de-duplication (identical rows share them), so they
    reach the Parquet scan.  ``columns`` narrows the output after de-duplication.  Rows are dealt out first: few are
    identical, so de-duplicating each file's rows before would only keep them all in memory.
    """
    df = in_time_range(listings, "observed_at", start, end)
    if max_qty is not None:
        df = df.where(F.col("quantity") <= max_qty)
    df = _deal_out(df, "item_name", "observed_at").dropDuplicates()
    df = df.withColumn("price", F.coalesce("unit_price", "total_price").cast("double"))
    if columns is not None:
        df = df.select(*columns, "price")
    return df


def last_snapshots(listings: DataFrame) -> DataFrame:
    """Listings of each day's last observed hour."""
    last = listings.groupBy(F.to_date("observed_at").alias("_day")).agg(F.max("observed_at").alias("_last"))
    # One row per day, so small for any table; without the hint, a large table would be shuffled to meet it.
    return listings.join(F.broadcast(last), F.col("observed_at") == F.col("_last"), "left_semi")


def stage_listings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed listing table: English names, lenient casts, strict ``yyyy/MM/dd`` listing dates.

    A listing date that is not a real date in that form becomes NULL (the row is kept).
    ``keep`` names extra input columns passed through unchanged.
    """
    def strict_date(c: str) -> Column:
        parsed = F.try_to_date(F.col(c), "yyyy/MM/dd")
        # Reject forms the lenient parser would accept (missing zero padding, trailing text).
        return F.when(F.col(c).rlike(r"^\d{4}/\d{2}/\d{2}$"), parsed)

    return raw.select(
        F.col("item_name"),
        F.col("total_price").cast("double").alias("total_amount"),
        F.coalesce("unit_price", "total_price").cast("double").alias("unit_price"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("quality"),
        strict_date("listing_start").alias("listing_start_date"),
        strict_date("listing_end").alias("listing_end_date"),
        F.col("seller"),
        F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col("date"), "yyyy-MM-dd")).alias(
            "date_raw"
        ),
        F.col("hour").try_cast("int").alias("hour_raw"),
        F.col("observed_at"),
        F.col("landed_at"),
        *[F.col(c) for c in keep],
    )


def hourly_price_bars(
    listings: DataFrame,
    by: Sequence[str] = (),
    trimmed_mean: bool = True,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Per (``by``, item, hour): ticks, quantity, low/high, p5/p95, trimmed mean and VWAP.

    Exact mode shuffles the de-duplicated rows once on (item, hour): the percentiles are window
    aggregates over that partitioning, so the trimmed mean (which needs each row compared with
    its group's percentiles) and the bar aggregate reuse the same exchange.  An hour bounds each
    group, so even the most popular item spreads over many tasks.

    ``approx_accuracy`` switches to mergeable percentile sketches (``percentile_approx``) with
    partial aggregation and no trimmed mean; the rank error is at most rows/accuracy.  The rows of one
    item-hour are spread by seller, so that even a very large one is no single task's.
    """
    keys = [*by, "item_id", "ts_hour"]
    base = listings.withColumnRenamed("item_name", "item_id").withColumn("ts_hour", floor_hour("observed_at"))
    price = F.coalesce("unit_price", "total_price").cast("double")
    common = [
        F.count(F.lit(1)).alias("ticks"),
        F.sum("quantity").alias("total_qty"),
        F.min("price").alias("low_raw"),
        F.max("price").alias("high_raw"),
    ]
    vwap = F.try_divide(F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")).alias("vwap")
    if approx_accuracy is not None:
        df = _deal_out(base, *keys, "seller").dropDuplicates().withColumn("price", price)
        pct = F.percentile_approx("price", [LOW_Q, HIGH_Q], approx_accuracy)
        return (
            df.groupBy(*keys)
            .agg(*common, pct.alias("_p"), vwap)
            .select(*keys, "ticks", "total_qty", "low_raw", "high_raw",
                    F.col("_p")[0].alias("p5_price"), F.col("_p")[1].alias("p95_price"), "vwap")
        )
    df = _deal_out(base, *keys).dropDuplicates().withColumn("price", price)
    df = df.withColumn("_p", F.percentile("price", [LOW_Q, HIGH_Q]).over(Window.partitionBy(*keys)))
    aggs = [*common, F.min(F.col("_p")[0]).alias("p5_price"), F.min(F.col("_p")[1]).alias("p95_price")]
    if trimmed_mean:
        inside = F.col("price").between(F.col("_p")[0], F.col("_p")[1])
        aggs.append(F.avg(F.when(inside, F.col("price"))).alias("trimmed_mean_5_95"))
    aggs.append(vwap)
    return df.groupBy(*keys).agg(*aggs)


#: Earlier rows that an indicator depends on: the MACD signal is a mean of 9 lines, each over 26 rows.
INDICATOR_ROWS = 33


def price_indicators(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trend indicators over each item's bars in hour order, with frames counting rows.

    core = p5, else VWAP, else mid of low/high.  Adds ``log_return_1h``, ``ma_24h``,
    ``vol_24h`` (sample deviation of returns), ``rsi_14_sma`` (simple means; NULL when the mean
    loss is 0) and the simple-moving-average MACD (12/26/9).  All windows share one
    partitioning and ordering, so Spark sorts the bars once.
    """
    w = Window.partitionBy(*by, "item_id").orderBy("ts_hour")

    def frame(n: int):
        return w.rowsBetween(-(n - 1), 0)

    core = F.coalesce("p5_price", "vwap", (F.col("low_raw") + F.col("high_raw")) / 2)
    df = bars.withColumn("_core", core).withColumn("_prev", F.lag("_core").over(w))
    diff = F.col("_core") - F.col("_prev")
    df = (
        df.withColumn("log_return_1h", F.when(F.col("_prev") > 0, F.log(F.col("_core") / F.col("_prev"))))
        .withColumn("_gain", F.when(diff.isNotNull(), F.greatest(diff, F.lit(0.0))))
        .withColumn("_loss", F.when(diff.isNotNull(), F.greatest(-diff, F.lit(0.0))))
        .withColumn("ma_24h", F.avg("_core").over(frame(24)))
        .withColumn("vol_24h", F.stddev_samp("log_return_1h").over(frame(24)))
        .withColumn("_avg_gain", F.avg("_gain").over(frame(14)))
        .withColumn("_avg_loss", F.avg("_loss").over(frame(14)))
        .withColumn(
            "rsi_14_sma",
            F.when(F.col("_avg_loss") > 0, 100 - 100 / (1 + F.col("_avg_gain") / F.col("_avg_loss"))),
        )
        .withColumn("macd_line_sma", F.avg("_core").over(frame(12)) - F.avg("_core").over(frame(26)))
        .withColumn("macd_signal_sma", F.avg("macd_line_sma").over(frame(9)))
        .withColumn("macd_hist_sma", F.col("macd_line_sma") - F.col("macd_signal_sma"))
    )
    return df.drop("_core", "_prev", "_gain", "_loss", "_avg_gain", "_avg_loss")


HOURLY_COLUMNS = [
    "item_id", "ts_hour", "ticks", "total_qty", "low_raw", "high_raw", "p5_price", "p95_price",
    "trimmed_mean_5_95", "vwap", "ma_24h", "vol_24h", "log_return_1h", "rsi_14_sma",
    "macd_line_sma", "macd_signal_sma", "macd_hist_sma",
]


def hourly_price_mart(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hourly bars with indicators, keyed by (item_id, ts_hour)."""
    return price_indicators(hourly_price_bars(listings, by), by).select(*by, *HOURLY_COLUMNS)


def daily_price_bars(hourly: DataFrame) -> DataFrame:
    """Daily roll-up of hourly bars; p5, p95 and VWAP are plain means of the hourly values."""
    return (
        hourly.groupBy("item_id", day_start("ts_hour").alias("ts_day"))
        .agg(
            F.count(F.lit(1)).alias("hours_observed"),
            F.sum("ticks").alias("ticks_day"),
            F.sum("total_qty").alias("total_qty_day"),
            F.min("low_raw").alias("low_raw_day"),
            F.max("high_raw").alias("high_raw_day"),
            F.avg("p5_price").alias("p5_day"),
            F.avg("p95_price").alias("p95_day"),
            F.avg("vwap").alias("vwap_day"),
        )
    )


def price_baseline(daily: DataFrame) -> DataFrame:
    """7- and 30-row means, 30-row sample deviation and z-score of each item's daily p5."""
    w = Window.partitionBy("item_id").orderBy("ts_day")
    sd30 = F.stddev_samp("p5_day").over(w.rowsBetween(-29, 0))
    df = (
        daily.select("item_id", "ts_day", "p5_day", "vwap_day")
        .withColumn("ma7_p5", F.avg("p5_day").over(w.rowsBetween(-6, 0)))
        .withColumn("ma30_p5", F.avg("p5_day").over(w.rowsBetween(-29, 0)))
        .withColumn("sd30_p5", sd30)
    )
    return df.withColumn(
        "z30_p5", F.when(F.col("sd30_p5") != 0, (F.col("p5_day") - F.col("ma30_p5")) / F.col("sd30_p5"))
    )


def drop_outcomes(baseline: DataFrame, max_z: float = -2) -> DataFrame:
    """For every day on which an item's price lay unusually low: when it came back to its baseline of that day, and
    how far it fell before.  An item's prices are one list, with a number for each day, beside each of its drops."""
    later = baseline.where(F.col("p5_day").isNotNull()).groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("ts_day", "p5_day"))).alias("_days"))
    drops = baseline.where(F.col("z30_p5") <= max_z).select("item_id", "ts_day", "p5_day", "ma30_p5", "z30_p5").join(later, "item_id", "left")
    drops = drops.withColumn("_after", F.filter("_days", lambda d: d["ts_day"] > F.col("ts_day")))
    back = F.filter("_after", lambda d: d["p5_day"] >= F.col("ma30_p5"))
    drops = drops.withColumn("recovered_day", F.try_element_at(back, F.lit(1))["ts_day"])
    low = F.filter("_after", lambda d: F.col("recovered_day").isNull() | (d["ts_day"] < F.col("recovered_day")))
    return drops.select(
        "item_id", "ts_day", "p5_day", "ma30_p5", "z30_p5", "recovered_day",
        F.date_diff(F.to_date("recovered_day"), F.to_date("ts_day")).alias("days_to_recover"),
        F.array_min(F.transform(low, lambda d: d["p5_day"])).alias("lowest_after"))


def price_summary(priced: DataFrame, q: float = 0.05) -> DataFrame:
    """Per item: minimum, mean and interpolated ``q``-quantile of price, and row count.

    ``percentile`` aggregates partially on the map side (value -> count maps), so a popular
    item costs memory in proportion to its distinct prices, not its rows.
    """
    return priced.groupBy("item_name").agg(
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.percentile("price", F.lit(q)).alias("q_price"),
        F.count(F.lit(1)).alias("rows"),
    )


def item_vwap(priced: DataFrame) -> DataFrame:
    """Quantity-weighted price per item; NULL when the quantity sum is 0."""
    return priced.groupBy("item_name").agg(
        F.try_divide(F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")).alias("vwap"),
        F.sum("quantity").alias("total_qty"),
    )


def expected_cost(priced: DataFrame, success_prob: float = 0.022) -> DataFrame:
    """VWAP divided by a success probability; NULL when that is 0."""
    v = item_vwap(priced)
    cost = F.try_divide(F.col("vwap"), F.lit(float(success_prob))) if success_prob else F.lit(None).cast("double")
    return v.select("item_name", "vwap", cost.cast("double").alias("expected_cost"))


def hourly_summary(priced: DataFrame) -> DataFrame:
    """Per item and observed hour: min, interpolated median, VWAP and offered volume."""
    return priced.groupBy("item_name", floor_hour("observed_at").alias("observed_at")).agg(
        F.min("price").alias("min_price"),
        F.percentile("price", F.lit(0.5)).alias("median_price"),
        F.try_divide(F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")).alias("vwap"),
        F.sum("quantity").alias("volume"),
    )


def price_curve(priced: DataFrame, product_items: DataFrame, lot_cap: int = 3, q: float = 0.05) -> DataFrame:
    """Minimum and ``q``-quantile of price per item and snapshot; crafted products only count
    lots of at most ``lot_cap`` (``product_items`` is a one-column frame of product names)."""
    products = product_items.select(F.col("product_item").alias("item_name")).distinct().withColumn("_product", F.lit(True))
    df = priced.join(products, "item_name", "left")
    df = df.where(F.col("_product").isNull() | (F.col("quantity") <= lot_cap))
    return df.groupBy("item_name", "observed_at").agg(
        F.min("price").alias("min_price"), F.percentile("price", F.lit(q)).alias("p5_price")
    )


def hourly_grid(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Dense hourly grid per key from its first to its last observed hour.

    The grid is generated per (key, day) so a long-lived key is spread over many rows of the
    exploding generator rather than one huge array.
    """
    bounds = df.groupBy(key).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    days = bounds.select(
        key, "_lo", "_hi",
        F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"), F.expr("INTERVAL 1 DAY"))).alias("_d"),
    )
    first = F.greatest(F.col("_d").cast("timestamp_ntz"), F.col("_lo"))
    last = F.least((F.col("_d") + 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"), F.col("_hi"))
    return days.select(key, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias(ts))


def resampled_rolling_stats(priced: DataFrame, n: int = 24) -> DataFrame:
    """Hourly mean price on a dense grid with rolling mean and sample deviation, NULL unless all
    ``n`` hours of the frame have a mean."""
    hourly = priced.groupBy("item_name", floor_hour("observed_at").alias("hour")).agg(
        F.avg("price").alias("mean_price")
    )
    grid = hourly_grid(hourly, "item_name", "hour")
    df = grid.join(hourly, ["item_name", "hour"], "left")
    w = Window.partitionBy("item_name").orderBy("hour").rowsBetween(-(n - 1), 0)
    full = F.count("mean_price").over(w) == n
    return df.select(
        "item_name", "hour", "mean_price",
        F.when(full, F.avg("mean_price").over(w)).alias("rolling_mean"),
        F.when(full, F.stddev_samp("mean_price").over(w)).alias("rolling_sd"),
    )


def volume_zscore(priced: DataFrame, n: int = 168) -> DataFrame:
    """Offered volume per item-hour on a dense grid (empty hour 0), z-scored against the
    trailing ``n`` grid hours; NULL before ``n`` hours exist or at zero deviation.

    A frame's sums are differences of running totals, so the work doesn't grow with ``n``.  They are whole
    decimals: nothing is rounded, and volumes of up to 10^16 don't overflow.
    """
    hourly = priced.groupBy("item_name", floor_hour("observed_at").alias("hour")).agg(
        F.sum("quantity").alias("volume")
    )
    grid = hourly_grid(hourly, "item_name", "hour")
    df = grid.join(hourly, ["item_name", "hour"], "left").withColumn("volume", F.coalesce("volume", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("item_name").orderBy("hour")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = lambda c: c.cast("decimal(19,0)")
    total, squares = F.sum(whole(F.col("volume"))).over(so_far), F.sum(whole(F.col("volume")) * whole(F.col("volume"))).over(so_far)
    df = df.select("item_name", "hour", "volume", F.row_number().over(w).alias("_row"), total.alias("_total"), squares.alias("_squares"))
    inside = lambda c: F.col(c) - F.lag(c, n, 0).over(w)
    df = df.select("item_name", "hour", "volume", "_row", inside("_total").alias("_sum"), inside("_squares").alias("_square_sum"))
    # n * n times the variance with divisor n; the sums of a frame are exact, so equal volumes give 0.
    spread = n * F.col("_square_sum") - F.col("_sum").cast("decimal(19,0)") * F.col("_sum").cast("decimal(19,0)")
    deviation = F.sqrt(spread.cast("double") / (n * (n - 1)))
    score = (n * F.col("volume") - F.col("_sum")).cast("double") / n / deviation
    return df.select("item_name", "hour", "volume", F.when((F.col("_row") >= n) & (spread > 0), score).alias("zscore"))


def latest_prices(hourly: DataFrame) -> DataFrame:
    """Rows at the single latest hour over all items, p5 rounded half-even to 1 decimal.

    The latest hour is a one-row aggregate joined back (Spark broadcasts a one-row side)."""
    latest = hourly.agg(F.max("ts_hour").alias("ts_hour"))
    return hourly.join(latest, "ts_hour", "left_semi").select(
        "item_id",
        F.date_format("ts_hour", "yyyy-MM-dd HH:mm:ss").alias("ts_hour_text"),
        F.bround("p5_price", 1).alias("p5_price"),
    )
