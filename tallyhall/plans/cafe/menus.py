"""Reports on JSON menus of the form `{"<section>": {"<dish>": <price>}}`.

Malformed menus yield no dishes, sections that are not JSON objects are skipped, and duplicate keys
resolve to the last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, posexplode

from tallyhall.functions import json_values
from tallyhall.functions.money import MONEY_TYPE
from tallyhall.operators.ranking import filter_extremes, first_per_group
from tallyhall.plans.cafe import entities
from tallyhall.sources.scratch import materialize

# The menu section that lists pizzas.
PIZZA_SECTION = "Пицца"


def extract_menu_entries(raw: DataFrame) -> DataFrame:
    """Return every dish on each cafe name's latest menu, with its numeric price or price note."""
    value = col("value")
    return _explode_dishes(raw).select(
        "cafe_name",
        "section",
        "dish",
        json_values.number(value, MONEY_TYPE).alias("price"),
        json_values.text(value).alias("price_note"),
    )


def find_cafes_with_most_dishes(raw: DataFrame, section: str) -> DataFrame:
    """Return all cafe names tied for the highest `dish_count` in a section, summed over branches."""
    dish_counts = (
        _explode_dishes(raw)
        .filter(col("section") == section)
        .groupBy("cafe_name")
        .count()
    )
    branch_counts = (
        entities.extract_restaurants(raw)
        .groupBy("cafe_name")
        .agg(count("*").alias("branches"))
    )
    totals = dish_counts.join(branch_counts, "cafe_name").selectExpr(
        "cafe_name", "count * branches AS dish_count"
    )
    return filter_extremes(materialize(totals, "dish-counts"), "dish_count", F.max)


def find_most_expensive_dishes(raw: DataFrame, section: str) -> DataFrame:
    """Return each restaurant name's most expensive `dish` in a section, by `price` in whole units."""
    price = json_values.number(col("value"), "decimal(10,0)").try_cast("int")
    priced_dishes = (
        _explode_dishes(raw)
        .filter(col("section") == section)
        .select("cafe_name", "dish", price.alias("price"))
        .filter("price IS NOT NULL")
    )
    most_expensive = first_per_group(
        priced_dishes, ["cafe_name"], [desc("price"), "dish"]
    )
    return most_expensive.join(entities.extract_restaurant_names(raw), "cafe_name")


def _explode_dishes(raw: DataFrame) -> DataFrame:
    menus = entities.get_latest_menus(raw)
    sections = _explode_json_object(
        menus, ["cafe_name"], json_values.parse("menu"), "section"
    )
    return _explode_json_object(
        sections, ["cafe_name", "section"], col("value"), "dish"
    )


def _explode_json_object(
    df: DataFrame, id_columns: Sequence[str], json_object: Column, key_alias: str
) -> DataFrame:
    """Explode each JSON object into one row per distinct key, keeping the key's last `value`.

    Rows are already partitioned by cafe name, so the aggregation needs no shuffle.
    """
    members = df.select(
        *id_columns,
        posexplode(json_values.members(json_object)).alias("index", "member"),
    )
    return members.groupBy(*id_columns, col("member.key").alias(key_alias)).agg(
        max_by("member.value", "index").alias("value")
    )
