"""Crafting economics, bargain screening, trade history and item lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.text import normalize_text
from hourglass.functions.time import floor_hour
from hourglass.operators.market import last_snapshots
from hourglass.session import materialize

# Expected outcome weights of one crafting batch: 10% fail value, 50% at quality 75, 40% at 45.
EXPECTED_YIELD = 0.1 + 0.5 * 75 / 99 + 0.4 * 45 / 99


def recipe_input_prices(priced: DataFrame, recipes: DataFrame, q: float = 0.05) -> DataFrame:
    """Per recipe and snapshot hour: the product's p5 (lots up to the recipe's cap) and the
    input cost ``least(p5(material), fragments_per_material * p5(fragment))``.

    Prices are aggregated once per (item, lot cap, hour); only items that take part in a recipe
    are read, through a join with the (small) distinct role table.  The aggregate is staged as a
    table in the shared work folder (see :func:`hourglass.session.materialize`).
    """
    roles = (
        recipes.select(F.col("material_item").alias("item_name"), F.lit(-1).alias("cap"))
        .unionByName(recipes.select(F.col("fragment_item").alias("item_name"), F.lit(-1).alias("cap")))
        .unionByName(recipes.select(F.col("product_item").alias("item_name"), F.col("product_lot_cap").alias("cap")))
        .where(F.col("item_name").isNotNull())
        .distinct()
    )
    p5 = (
        priced.join(roles, "item_name")
        .where((F.col("cap") < 0) | (F.col("quantity") <= F.col("cap")))
        .groupBy("item_name", "cap", floor_hour("observed_at").alias("snapshot_hour"))
        .agg(F.percentile("price", F.lit(q)).alias("p5"))
    )
    # The price table (recipe items x hours, small) is read three times below, as product,
    # material and fragment prices; staged once, the listings are scanned once, not three times.
    p5 = materialize(p5, "recipe_prices")
    prod = p5.alias("pp")
    mat = p5.where(F.col("cap") < 0).alias("pm")
    frag = p5.where(F.col("cap") < 0).alias("pf")
    r = recipes.alias("r")
    base = r.join(
        prod,
        (F.col("pp.item_name") == F.col("r.product_item")) & (F.col("pp.cap") == F.col("r.product_lot_cap")),
    )
    base = base.join(
        mat,
        (F.col("pm.item_name") == F.col("r.material_item")) & (F.col("pm.snapshot_hour") == F.col("pp.snapshot_hour")),
        "left",
    ).join(
        frag,
        (F.col("pf.item_name") == F.col("r.fragment_item")) & (F.col("pf.snapshot_hour") == F.col("pp.snapshot_hour")),
        "left",
    )
    input_cost = F.least(F.col("pm.p5"), F.col("r.fragments_per_material") * F.col("pf.p5"))
    return base.select(
        F.col("pp.snapshot_hour").alias("snapshot_hour"),
        F.col("r.recipe_id").alias("recipe_id"),
        F.col("pp.p5").alias("product_p5"),
        input_cost.alias("input_cost"),
        F.col("r.fee_rate").alias("fee_rate"),
        F.col("r.products_per_batch").alias("products_per_batch"),
        F.col("r.materials_per_batch").alias("materials_per_batch"),
    ).where(F.col("input_cost").isNotNull())


def expected_profit(priced: DataFrame, recipes: DataFrame) -> DataFrame:
    """Expected profit of one batch per snapshot hour and recipe, from current p5 prices."""
    prices = recipe_input_prices(priced, recipes)
    proceeds = F.col("product_p5") * F.lit(EXPECTED_YIELD) * F.col("fee_rate") * F.col("products_per_batch")
    profit = F.floor(proceeds - F.col("materials_per_batch") * F.col("input_cost"))
    profit = F.when(profit >= 0, profit).otherwise(F.ceil(proceeds - F.col("materials_per_batch") * F.col("input_cost")))
    return prices.select("snapshot_hour", "recipe_id", "product_p5", "input_cost", profit.cast("bigint").alias("expected_profit"))


def realized_profit(runs: DataFrame, priced: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per account and recipe: counted runs by outcome, valued at the recipe's latest prices."""
    counts = (
        runs.where(F.col("outcome").isNotNull())
        .groupBy("account_id", "recipe_id")
        .agg(
            F.count(F.lit(1)).alias("n_all"),
            F.count_if(F.col("outcome") == "q45").alias("n45"),
            F.count_if(F.col("outcome") == "q75").alias("n75"),
            F.count_if(F.col("outcome") == "full").alias("n_full"),
        )
    )
    prices = recipe_input_prices(priced, recipes)
    latest = prices.groupBy("recipe_id").agg(
        F.max_by(F.struct("product_p5", "input_cost"), "snapshot_hour").alias("_p")
    )
    r = recipes.select("recipe_id", "fee_rate", "materials_per_batch", "products_per_batch")
    df = counts.join(r, "recipe_id", "left").join(latest, "recipe_id", "left")
    value = F.col("fee_rate") * F.col("_p.product_p5") * (
        F.col("n45") * 45 / 99 + F.col("n75") * 75 / 99 + F.col("n_full")
    ) - F.col("materials_per_batch") * F.col("_p.input_cost") * F.col("n_all") / F.col("products_per_batch")
    trunc = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return df.select("account_id", "recipe_id", "n_all", "n45", "n75", "n_full", trunc.cast("bigint").alias("realized_profit"))


def bargain_listings(
    priced: DataFrame,
    recipes: DataFrame,
    margin: float = 500,
    top_n: int = 15,
    fallback_n: int = 3,
    min_fragment_qty: int = 10,
    fragment_multiplier: float = 20,
    q: float = 0.05,
) -> DataFrame:
    """Per recipe material and daily snapshot (the day's last observed hour), offers priced at
    least ``margin`` below the going price; with fewer than ``fallback_n`` such offers, the
    ``fallback_n`` cheapest offers overall instead.

    Offers are the material's lots and its fragment's lots above ``min_fragment_qty`` (priced
    per material as ``fragment_multiplier`` times the fragment price).  The going price is the
    lower of the two forms' ``q``-quantiles.
    """
    materials = recipes.select("material_item", "fragment_item").where(F.col("material_item").isNotNull()).distinct()
    at_snapshot = last_snapshots(priced)
    mat_offers = at_snapshot.join(materials.select("material_item").distinct(), at_snapshot["item_name"] == F.col("material_item")).select(
        "material_item", F.lit("material").alias("form"), F.col("observed_at").alias("snapshot_hour"),
        F.col("item_name").alias("offer_item"), "seller", "quantity", F.col("price").alias("comparable_price"),
    )
    frag_offers = (
        at_snapshot.where(F.col("quantity") > min_fragment_qty)
        .join(materials, at_snapshot["item_name"] == F.col("fragment_item"))
        .select(
            "material_item", F.lit("fragment").alias("form"), F.col("observed_at").alias("snapshot_hour"),
            F.col("item_name").alias("offer_item"), "seller", "quantity",
            (F.col("price") * fragment_multiplier).alias("comparable_price"),
        )
    )
    # Offers (recipe items at one hour a day, small) feed the going price and the ranking;
    # staged once, the listings behind them are scanned once.
    offers = materialize(mat_offers.unionByName(frag_offers), "bargain_offers")
    group = ["material_item", "snapshot_hour"]
    going = (
        offers.groupBy(*group, "form").agg(F.percentile("comparable_price", F.lit(q)).alias("_p"))
        .groupBy(*group).agg(F.min("_p").alias("going_price"))
    )
    df = offers.join(going, group).withColumn(
        "qualifies", F.col("comparable_price") <= F.col("going_price") - margin
    )
    order = [F.col("comparable_price").asc(), F.col("seller").asc_nulls_last(), F.col("quantity").asc()]
    w = Window.partitionBy(*group)
    df = df.withColumn("_nq", F.count_if("qualifies").over(w)).withColumn(
        "_ra", F.row_number().over(w.orderBy(*order))
    )
    wq = Window.partitionBy(*group, "qualifies").orderBy(*order)
    df = df.withColumn("_rq", F.row_number().over(wq))
    enough = F.col("_nq") >= fallback_n
    keep = (enough & F.col("qualifies") & (F.col("_rq") <= top_n)) | (~enough & (F.col("_ra") <= fallback_n))
    return df.where(keep).select(
        "material_item", "snapshot_hour",
        F.when(enough, F.col("_rq")).otherwise(F.col("_ra")).cast("int").alias("rank"),
        "offer_item", "seller", "quantity", "comparable_price", "going_price", "qualifies",
    )


def parse_trade_date(col: Column | str) -> Column:
    """Trade dates come as ``yyyy-MM-dd`` or ``yyyy/MM/dd``; both read as the same date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.replace(c, F.lit("/"), F.lit("-")), "yyyy-MM-dd")


def trades_of_day(trades: DataFrame, day: str) -> DataFrame:
    """Purchases and sold sales of one trade date, each trade once across repeated fetches."""
    df = trades.withColumn("trade_date", parse_trade_date("trade_date")).where(
        F.col("trade_date") == F.lit(day).cast("date")
    )
    df = df.where((F.col("side") == "purchase") | ((F.col("side") == "sale") & (F.col("status") == "sold")))
    df = df.select(
        "account_id", "side", "item_name", "kind", "quality", "quantity",
        F.coalesce("price", F.lit(0)).cast("bigint").alias("price"), "trade_date", "counterparty", "status",
    )
    return df.dropDuplicates().drop("status")


def attach_item_ids(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL item names with the catalog's item id and category (exact match)."""
    distinct = names.select("item_name").where(F.col("item_name").isNotNull()).distinct()
    cat = catalog.select("item_name", "item_hash", "category", F.lit(True).alias("found"))
    return distinct.join(cat, "item_name", "left").select(
        "item_name", "item_hash", "category", F.coalesce("found", F.lit(False)).alias("found")
    )


def uncached_keys(keys: DataFrame, cache: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys absent from the cache.  An anti join, so a NULL key in the cache
    hides nothing (unlike ``NOT IN``)."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return distinct.join(cache.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def normalized_names(names: DataFrame, catalog: DataFrame, aliases: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Per distinct raw name: the NFKC-folded, trimmed, alias-replaced form, and whether it
    matches a catalog name folded the same way.  The UDF sees distinct values only."""
    raw = names.select(F.col("item_name").alias("raw_name")).where(F.col("raw_name").isNotNull()).distinct()
    out = raw.withColumn("normalized", normalize_text("raw_name", aliases))
    folded = catalog.select(normalize_text("item_name", aliases).alias("normalized")).distinct().withColumn(
        "matched", F.lit(True)
    )
    return out.join(folded, "normalized", "left").select(
        "raw_name", "normalized", F.coalesce("matched", F.lit(False)).alias("matched")
    )


def refresh_lookup_cache(cache: DataFrame, wanted: DataFrame, answers: DataFrame, key: str) -> DataFrame:
    """Rows to append to a lookup cache: the answers (one per key) for wanted keys that the cache lacks.  A key
    without an answer is asked again next time; a cached key is never appended again."""
    return uncached_keys(wanted, cache, key).join(answers, key).select(*cache.columns)


def outcome_rates(craft_runs: DataFrame) -> DataFrame:
    """Per recipe, the share of each crafting outcome and the worth of one product relative to a full one, beside
    the worth that :func:`expected_profit` assumes.  Runs without a known outcome do not count."""
    shares = {f"{o}_share": F.avg(F.when(F.col("outcome") == o, 1.0).otherwise(0.0)) for o in ("fail", "q45", "q75", "full")}
    rates = craft_runs.where(F.col("outcome").isin("fail", "q45", "q75", "full")).groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("runs"), *(share.alias(name) for name, share in shares.items()))
    return rates.withColumn("value_factor", F.expr("q45_share * 45 / 99 + q75_share * 75 / 99 + full_share")).withColumn(
        "assumed_factor", F.lit(EXPECTED_YIELD))


def taken_offers(listings: DataFrame) -> DataFrame:
    """Per item and day, the offers that left the market before their listing ended: an estimate of real sales.

    An offer is gone at the item's first snapshot after the offer's last sighting; one still seen at the item's last
    snapshot is not gone.  Repeated rows and gaps between sightings do not matter."""
    rows = listings.withColumn("item_name", F.trim("item_name"))
    offer = ["item_name", "seller", "quality", "quantity", "total_price", "listing_start", "listing_end"]
    offers = rows.groupBy(*offer).agg(F.max("observed_at").alias("observed_at"))
    snapshots = rows.select("item_name", "observed_at").distinct()
    following = F.lead("observed_at").over(Window.partitionBy("item_name").orderBy("observed_at"))
    gone = offers.join(snapshots.withColumn("day", F.to_date(following)), ["item_name", "observed_at"])
    real = F.when(F.col("listing_end").rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date("listing_end", "yyyy/MM/dd"))
    return gone.where(F.col("day") < real).groupBy("item_name", "day").agg(
        F.count(F.lit(1)).alias("offers_taken"), F.sum("quantity").alias("quantity_taken"),
        F.sum(F.col("total_price").cast("double")).alias("_value"),
    ).withColumn("vwap_taken", F.when(F.col("quantity_taken") != 0, F.col("_value") / F.col("quantity_taken"))).drop("_value")


def priced_trades(trades: DataFrame) -> DataFrame:
    """Purchases and sold sales with a price, each once however often it was fetched, with ``trade_date`` as a date."""
    done = (F.col("side") == "purchase") | ((F.col("side") == "sale") & (F.col("status") == "sold"))
    return trades.where(done & F.col("price").isNotNull()).withColumn("trade_date", parse_trade_date("trade_date")).drop("fetched_at").distinct()


def trade_price_review(trades: DataFrame, daily: DataFrame) -> DataFrame:
    """Per account, side and item, what priced trades paid or earned against the day's market price (``vwap_day`` of
    the daily bars).  A trade fetched repeatedly counts once; one without a market price does not count."""
    once = priced_trades(trades)
    market = daily.where(F.col("vwap_day").isNotNull()).select(
        F.col("item_id").alias("item_name"), F.to_date("ts_day").alias("trade_date"), "vwap_day")
    out = once.join(market, ["item_name", "trade_date"]).groupBy("account_id", "side", "item_name").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("quantity"),
        F.sum(F.col("price").cast("double")).alias("traded_value"), F.sum(F.col("quantity") * F.col("vwap_day")).alias("market_value"))
    return out.withColumn("price_ratio", F.when(F.col("market_value") != 0, F.col("traded_value") / F.col("market_value")))


def trade_profit(trades: DataFrame) -> DataFrame:
    """Per account and item: profit on resold goods, first bought first sold, and the stock left at cost.

    Purchases and sales each stand in a queue, by date and then by unit price.  A sold unit takes the next purchased
    one that was bought by then; if there is none, it was crafted or found and stays unmatched.  So the units matched
    after a sale are the smaller of all bought by its date and those matched before it plus its own.  A running
    minimum gives this for all sales at once, and the purchases taken are the first ones of their queue.
    """
    key = ["account_id", "item_name"]
    rows = priced_trades(trades).where((F.col("quantity") >= 1) & F.col("trade_date").isNotNull()).select(
        *key, "trade_date", "quantity", (F.col("side") == "sale").alias("is_sale"), (F.col("price") / F.col("quantity")).alias("unit"))
    bought, sold = (F.when(F.col("is_sale") == side, F.col("quantity")).otherwise(0) for side in (False, True))
    by_date = Window.partitionBy(*key).orderBy("trade_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    queue = Window.partitionBy(*key).orderBy("is_sale", "trade_date", "unit", "quantity")
    so_far = queue.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.sum(bought).over(by_date).alias("in_stock"), F.sum(sold).over(so_far).alias("sales"), F.sum(bought).over(so_far).alias("buys"))
    short = F.least(F.lit(0), F.min(F.when(F.col("is_sale"), F.col("in_stock") - F.col("sales"))).over(so_far))
    rows = rows.withColumn("taken", F.when(F.col("is_sale"), F.col("sales") + short).otherwise(0))
    matched = F.col("taken") - F.lag("taken", 1, 0).over(queue)
    rows = rows.select("*", F.when(F.col("is_sale"), matched).otherwise(0).alias("resold"), F.max("taken").over(Window.partitionBy(*key)).alias("matched"))
    used = F.when(F.col("is_sale"), 0).otherwise(F.greatest(F.lit(0), F.least("quantity", F.col("matched") - F.col("buys") + F.col("quantity"))))
    out = rows.groupBy(*key).agg(
        F.sum(bought).alias("bought"), F.sum(sold).alias("sold"), F.max("matched").alias("matched"),
        F.sum(F.col("resold") * F.col("unit")).alias("revenue"), F.sum(used * F.col("unit")).alias("cost"),
        F.sum((bought - used) * F.col("unit")).alias("stock_cost"))
    return out.select(*key, "bought", "sold", "matched", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("profit"),
                      (F.col("bought") - F.col("matched")).alias("stock"), "stock_cost")
