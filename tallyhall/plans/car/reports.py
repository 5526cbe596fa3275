"""Car sales reports. Each takes the output of `parse_sale_lines` and counts duplicates once."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    month,
    repeat,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from tallyhall.functions.conditions import any_null
from tallyhall.functions.money import (
    overflows_decimal,
    round_to_cents,
    rounded_mean,
    two_places,
)
from tallyhall.operators.skew import HotKeys
from tallyhall.plans.car.sales import get_first_sale_value, deduplicate_sales

# Sum prices in a much wider decimal type than the one used for the mean.
_SUM_INPUT_TYPE = "decimal(26,2)"


def compute_null_consumption_pct(lines: DataFrame) -> DataFrame:
    """Return the percentage of models whose first sale has no finite fuel consumption value."""
    models = get_first_sale_value(lines, ["brand", "model"], "gasoline_consumption")
    total_count = count("*")
    finite_count = count_if(F.abs("gasoline_consumption") < math.inf)
    return models.agg(
        try_divide((total_count - finite_count) * 100, total_count).alias("null_pct")
    )


def compute_brand_year_avg_price(lines: DataFrame) -> DataFrame:
    """Return the mean price after discount, grouped and sorted by brand and year.

    Undated sales are grouped under a null year.
    """
    group_cols = [
        col("brand").alias("brand_name"),
        F.year("sale_date").alias("sale_year"),
    ]
    return (
        deduplicate_sales(lines, *group_cols, "price")
        .groupBy("brand_name", "sale_year")
        .agg(_mean_price().alias("price_avg"))
        .orderBy("brand_name", asc_nulls_last("sale_year"))
    )


def compute_monthly_avg_price(lines: DataFrame, year: int) -> DataFrame:
    """Return the mean price after discount for each month of `year` that has sales."""
    lines_in_year = lines.filter(
        col("sale_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    return (
        deduplicate_sales(
            lines_in_year, month("sale_date").alias("sale_month"), "price"
        )
        .groupBy("sale_month")
        .agg(lit(year).alias("sale_year"), _mean_price().alias("avg_price"))
    )


def list_client_purchases(lines: DataFrame) -> DataFrame:
    """Return a sorted, comma-separated list of cars per buyer name, with one entry per purchase.

    Purchases are pre-aggregated into counts per car, so even a fleet buyer's group has at most one
    row per car in the catalogue. The counts are only expanded when building the output string.
    """
    car_counts = sort_array(
        collect_list(struct("car", col("count").cast("int").alias("n")))
    )
    repeated_names = transform(
        car_counts, lambda x: repeat(concat(lit(", "), x["car"]), x["n"])
    )
    cars = substr(array_join(repeated_names, ""), lit(3)).alias("cars")

    def aggregate_purchases(purchases: DataFrame) -> DataFrame:
        return (
            purchases.distinct()
            .groupBy("person", "car")
            .count()
            .groupBy("person")
            .agg(cars)
        )

    purchases = lines.filter(~any_null("person_name", "phone")).select(
        "id",
        col("person_name").alias("person"),
        concat_ws(" ", "brand", "model").alias("car"),
    )
    return HotKeys.find(purchases, "person").reduce(purchases, aggregate_purchases)


def compute_origin_price_range(lines: DataFrame) -> DataFrame:
    """Return the highest and lowest pre-discount price per brand country.

    Each brand's country is taken from its first sale.
    """
    price = col("price")
    cents = coalesce(
        (two_places(price) * 100).cast("double"), round_to_cents(price) * 100
    )
    list_price = try_divide(cents, 100.0 - col("discount"))
    price_range = [
        F.max("price_max").alias("price_max"),
        F.min("price_min").alias("price_min"),
    ]
    return (
        lines.withColumns({"price_max": list_price, "price_min": list_price})
        .groupBy("brand", "brand_origin")
        .agg(F.min("id").alias("id"), *price_range)
        .groupBy("brand")
        .agg(min_by("brand_origin", "id").alias("brand_origin"), *price_range)
        .groupBy("brand_origin")
        .agg(*price_range)
    )


def count_clients(lines: DataFrame, phone_prefix: str) -> DataFrame:
    """Count the distinct clients whose phone number starts with `phone_prefix`.

    Each sale with a null buyer name counts as a separate client.
    """
    matching_lines = lines.filter(col("phone").startswith(phone_prefix))
    clients = matching_lines.select(
        "person_name", "phone", when(isnull("person_name"), col("id"))
    )
    return clients.distinct().agg(count("*").alias("client_count"))


def _mean_price() -> Column:
    """Build an aggregate for the mean of finite prices; null if there are none or on overflow."""
    price = col("price")
    no_overflow = count_if(overflows_decimal(price, _SUM_INPUT_TYPE)) == 0
    return when(no_overflow, rounded_mean(two_places(price, _SUM_INPUT_TYPE)))
