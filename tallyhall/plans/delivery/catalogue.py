"""Reports on dishes, their partners and their price versions.

A version is valid from the date of `date_begin` through the date of `date_end`, inclusive. A null
`date_end` makes it open-ended. A null version or order line is treated as a struct of null fields.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    transform,
    trim,
    try_divide,
    when,
)

from tallyhall.functions.dates import interval_contains_date
from tallyhall.functions.money import MONEY_TOTAL_TYPE, unrounded_mean
from tallyhall.functions.spans import (
    span_contains_date,
    find_later_overlaps,
    resolve_overlaps,
)

# Maps each dish flag column to its row label in the category report.
CATEGORY_LABELS = {
    "fish": "average price with fish",
    "meat": "average price with meat",
    "spicy": "average price of spicy food",
}


def extract_cities(districts: DataFrame) -> DataFrame:
    """Return the distinct cities in the districts table."""
    return districts.select("city_id", "city_name").distinct()


def get_partners_by_type(
    dishes: DataFrame, cities: DataFrame, partner_type: str
) -> DataFrame:
    """Return the partners of the given type, with the names of the cities they operate in."""
    partner_dishes = dishes.filter(
        isnotnull("rest_id") & (col("partner_type") == partner_type)
    )
    partner_exprs = ["trim(rest_id) AS partner_id", "chain_name AS partner_name"]
    return (
        partner_dishes.join(cities, "city_id")
        .selectExpr(*partner_exprs, "city_name")
        .distinct()
    )


def filter_by_name_prefix(dishes: DataFrame, prefix: str) -> DataFrame:
    """Return the dishes whose name starts with `prefix`."""
    return dishes.filter(col("dish_name").startswith(prefix)).select(
        "object_id", "dish_name"
    )


def compute_restaurant_avg_price(dishes: DataFrame, as_of_date: date) -> DataFrame:
    """Return each restaurant's mean price across all versions valid on `as_of_date`."""
    return (
        _explode_price_versions(dishes.filter("rest_id IS NOT NULL"))
        .filter(
            interval_contains_date(col("date_begin"), col("date_end"), lit(as_of_date))
        )
        .groupBy(trim("rest_id").alias("rest_id"))
        .agg(unrounded_mean("price").alias("avg_price"))
    )


def search_restaurants(
    dishes: DataFrame, fragments: Sequence[str], as_of_date: date
) -> DataFrame:
    """Count the restaurants whose id contains each fragment and summarise their prices.

    Only prices valid on `as_of_date` are included.
    """
    fragment_array = lit(list(dict.fromkeys(fragments))).cast("array<string>")
    rest_id = col("rest_id")
    # An explicit OR of `contains` predicates can be pushed down to the scan.
    matches_any = reduce(operator.or_, map(rest_id.contains, fragments), lit(False))
    fragment = explode(F.filter(fragment_array, lambda x: rest_id.contains(x))).alias(
        "fragment"
    )
    matches = dishes.filter(matches_any).select(rest_id, "prices", fragment)
    all_fragments = dishes.sparkSession.tvf.explode(fragment_array).toDF("fragment")
    price = when(
        interval_contains_date(col("date_begin"), col("date_end"), lit(as_of_date)),
        col("price"),
    )
    return (
        matches.unionByName(all_fragments, allowMissingColumns=True)
        .select("fragment", "rest_id", inline_outer("prices"))
        .groupBy("fragment")
        .agg(
            count_distinct(trim(rest_id)).alias("restaurants"),
            count(price).alias("valid_prices"),
            unrounded_mean(price).alias("avg_price"),
        )
    )


def compute_expensive_share(dishes: DataFrame, threshold: Decimal) -> DataFrame:
    """Return the fraction of open-ended versions priced above `threshold`."""
    share = try_divide(count_if(col("price") > threshold), count("*"))
    return (
        _explode_price_versions(dishes)
        .filter("date_end IS NULL")
        .agg(share.alias("expensive_share"))
    )


def compute_category_avg_price(dishes: DataFrame) -> DataFrame:
    """Return the mean price of open-ended versions per category, cheapest first.

    A dish may belong to several categories.
    """
    mean_exprs = (
        unrounded_mean(when(col(flag) == 1, col("price"))).alias(label)
        for flag, label in CATEGORY_LABELS.items()
    )
    return (
        _explode_price_versions(dishes)
        .filter("date_end IS NULL")
        .agg(*mean_exprs)
        .unpivot([], list(CATEGORY_LABELS.values()), "category", "avg_price")
        .orderBy(asc_nulls_last("avg_price"), "category")
    )


def find_price_overlaps(dishes: DataFrame) -> DataFrame:
    """Return each pair of overlapping price versions per dish, with the overlap's date range."""
    spans = _with_validity_intervals(dishes).select("object_id", "spans")
    spans = spans.select("*", posexplode("spans").alias("index", "earlier"))
    pairs = spans.withColumn(
        "later", explode(find_later_overlaps(col("spans"), col("index")))
    )
    return pairs.select(
        "object_id",
        least("earlier.no", "later.no").alias("version_1"),
        greatest("earlier.no", "later.no").alias("version_2"),
        "later.first_day",
        least("earlier.last_day", "later.last_day").alias("last_day"),
    )


def build_price_timeline(dishes: DataFrame) -> DataFrame:
    """Build non-overlapping price periods for each dish; a null `last_day` means open-ended.

    Where versions overlap, the one with the latest start takes precedence. Ties go to the version
    that comes later in the array.
    """
    periods = _with_validity_intervals(dishes).select(
        "object_id", inline(resolve_overlaps(col("spans")))
    )
    return periods.select("object_id", "first_day", "last_day", "span.price")


def price_order_lines(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Price each order line as of its order date with a point-in-time join to dish prices."""
    lines = orders.select(
        "order_id", to_date("order_dt").alias("day"), posexplode("order_items")
    ).selectExpr("order_id", "day", "pos + 1 AS line_no", "col.item", "col.quantity")
    join_condition = expr(
        "item = object_id AND day BETWEEN first_day AND coalesce(last_day, day)"
    )
    line_total = (
        (col("price") * col("quantity")).cast(MONEY_TOTAL_TYPE).alias("line_total")
    )
    priced_lines = lines.join(build_price_timeline(dishes), join_condition, "left")
    return priced_lines.select(
        "order_id", "line_no", "item", "quantity", "price", line_total
    )


def find_above_average_dishes(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Return quantity sold per dish name, for items whose total exceeds the ordered-item mean."""
    lines = orders.select(inline("order_items"))
    totals = lines.groupBy("item").agg(F.sum("quantity").alias("total"))
    # An integer exceeds the exact mean if and only if it exceeds the floor of the mean.
    mean_floor = totals.agg(
        expr("(sum(total) - pmod(sum(total), count(*))) div count(*)")
    )
    # Use a null-safe join: `=` would push a null filter into only one use of `totals`, causing
    # the orders to be scanned twice.
    return (
        totals.filter(col("total") > mean_floor.scalar())
        .join(dishes, expr("item <=> object_id"))
        .groupBy("dish_name")
        .agg(F.sum("total").alias("orders_quantity"))
        .orderBy(desc("orders_quantity"), asc_nulls_last("dish_name"))
    )


def _explode_price_versions(dishes: DataFrame) -> DataFrame:
    return dishes.select("*", inline("prices"))


def _with_validity_intervals(dishes: DataFrame) -> DataFrame:
    """Add `spans`: the price versions' non-empty validity intervals, sorted by start time."""

    def to_span(version: Column, index: Column) -> Column:
        return struct(
            version["date_begin"].cast("date").alias("first_day"),
            version["date_begin"].alias("begins_at"),
            (index + 1).alias("no"),
            version["date_end"].cast("date").alias("last_day"),
            version["price"].alias("price"),
        )

    spans = F.filter(
        transform("prices", to_span),
        lambda span: span_contains_date(span, span["first_day"]),
    )
    return dishes.withColumn("spans", sort_array(spans))
