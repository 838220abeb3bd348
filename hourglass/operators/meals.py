"""Meal log days: item rows, nutrient columns and the daily nutrition mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.keys import surrogate_key
from hourglass.operators.intervals import dedupe_best

# Meal sections reported as meal types (the sweets section is reported as "snack").
MEAL_SECTIONS = (("breakfast", "breakfast"), ("lunch", "lunch"), ("dinner", "dinner"), ("sweets", "snack"))

# Nutrient keys of the summary map and the output columns they fill.
NUTRIENTS = (
    ("energy", "calories_kcal"),
    ("protein", "protein_g"),
    ("fat", "fat_g"),
    ("carbohydrate", "carbs_g"),
    ("fiber", "fiber_g"),
    ("salt", "salt_g"),
    ("saturated_fat", "saturated_fat_g"),
    ("potassium", "potassium_mg"),
    ("calcium", "calcium_mg"),
    ("iron", "iron_mg"),
    ("vitamin_a", "vitamin_a_mcg"),
    ("vitamin_e", "vitamin_e_mg"),
    ("vitamin_b1", "vitamin_b1_mg"),
    ("vitamin_b2", "vitamin_b2_mg"),
    ("vitamin_b6", "vitamin_b6_mg"),
    ("vitamin_c", "vitamin_c_mg"),
)


def latest_meal_days(raw: DataFrame) -> DataFrame:
    """The latest poll of each (subject, date)."""
    return dedupe_best(raw, ["subject_id", "date"], [F.col("fetched_at").desc()])


def meal_items(days: DataFrame) -> DataFrame:
    """One row per named item of breakfast, lunch, dinner and snack (exercise excluded).

    The four sections are unpivoted in one pass (``stack``), then ``posexplode`` numbers the
    items by their stored position before NULL names are dropped.
    """
    stack_args = ", ".join(f"'{label}', meal_records.{section}.items" for section, label in MEAL_SECTIONS)
    df = days.select("subject_id", "date", F.expr(f"stack({len(MEAL_SECTIONS)}, {stack_args}) as (meal_type, items)"))
    df = df.select("subject_id", "date", "meal_type", F.posexplode("items").alias("pos", "item"))
    df = df.where(F.col("item.name").isNotNull())
    position = (F.col("pos") + 1).cast("int")
    return df.select(
        "subject_id",
        surrogate_key("date", "meal_type", F.col("item.name"), position.cast("string"), sep="").alias("meal_pk"),
        F.to_date("date").alias("meal_date"),
        "meal_type",
        position.alias("item_position"),
        F.col("item.name").alias("item_name"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.kcal").alias("kcal"),
    )


def nutrient_columns(days: DataFrame) -> DataFrame:
    """Daily nutrient totals as one double column per nutrient; a missing key is NULL."""
    cols = [F.col("nutrition_summary").getItem(key)["value"].cast("double").alias(name) for key, name in NUTRIENTS]
    return days.select("subject_id", F.to_date("date").alias("target_date"), *cols)


def nutrition_mart(nutrients: DataFrame, items: DataFrame) -> DataFrame:
    """Per subject and day: item names ('||'-joined in position order) and calories per meal,
    with the day's nutrient columns.  A meal without items gives '' and 0."""
    per_meal = items.groupBy("subject_id", F.col("meal_date").alias("target_date"), "meal_type").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("item_position", "item_name"))), lambda x: x["item_name"]),
            "||",
        ).alias("items"),
        F.sum("kcal").alias("calories"),
    )
    labels = [label for _, label in MEAL_SECTIONS]
    wide = per_meal.groupBy("subject_id", "target_date").pivot("meal_type", labels).agg(
        F.first("items").alias("items"), F.first("calories").alias("calories")
    )
    df = nutrients.join(wide, ["subject_id", "target_date"], "left")
    meal_cols = []
    for label in labels:
        meal_cols += [
            F.coalesce(F.col(f"{label}_items"), F.lit("")).alias(f"{label}_items"),
            F.coalesce(F.col(f"{label}_calories"), F.lit(0.0)).cast("double").alias(f"{label}_calories"),
        ]
    return df.select("subject_id", "target_date", *meal_cols, *[name for _, name in NUTRIENTS])
