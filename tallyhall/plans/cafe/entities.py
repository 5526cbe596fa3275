"""Extract restaurants, managers, menus and average checks from raw daily reports.

Reports identify a cafe only by `cafe_name`. If a name appears with several locations or types,
each combination is a separate restaurant, and they share the name's menu, checks and managers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, struct, when

from tallyhall.functions.conditions import any_null, none_met
from tallyhall.functions.geodesy import is_valid_coordinate
from tallyhall.operators.skew import join_skewed_to_aggregate

# Allowed values of `cafe_type`.
CAFE_TYPES = ("coffee_shop", "restaurant", "bar", "pizzeria")

RESTAURANT_KEY = ["cafe_name", "cafe_type", "longitude", "latitude"]
MANAGER_KEY = ["manager", "manager_phone"]
CAFE_DAY_KEY = ["cafe_name", "report_date"]


def location_violation_conditions() -> dict[str, Column]:
    """Return conditions that flag an invalid cafe name, type or position, keyed by violation."""
    return {
        "null_name": isnull("cafe_name"),
        "bad_type": isnull("cafe_type") | ~col("cafe_type").isin(*CAFE_TYPES),
        "bad_position": ~is_valid_coordinate(col("longitude"), col("latitude")),
    }


def places(raw: DataFrame) -> DataFrame:
    """Return the distinct valid combinations of cafe name, type and coordinates."""
    return (
        raw.filter(none_met(location_violation_conditions()))
        .select(*RESTAURANT_KEY)
        .distinct()
    )


def extract_restaurants(raw: DataFrame) -> DataFrame:
    """Return the valid locations whose cafe name has a menu in at least one report."""
    names_with_menu = raw.filter("menu IS NOT NULL").select("cafe_name").distinct()
    return join_skewed_to_aggregate(places(raw), names_with_menu, "cafe_name")


def compute_name_flags(raw: DataFrame) -> DataFrame:
    """Flag whether each cafe name ever reports a menu (`has_menu`) or valid location (`has_place`)."""
    return (
        raw.filter("cafe_name IS NOT NULL")
        .groupBy("cafe_name")
        .agg(
            bool_or(isnotnull("menu")).alias("has_menu"),
            bool_or(none_met(location_violation_conditions())).alias("has_place"),
        )
    )


def extract_restaurant_names(raw: DataFrame) -> DataFrame:
    """Return the cafe names that have both a menu and a valid location."""
    return compute_name_flags(raw).filter("has_menu AND has_place").select("cafe_name")


def get_latest_menus(raw: DataFrame) -> DataFrame:
    """Return the latest menu per cafe name. Null dates sort oldest; ties go to the greatest string."""
    latest_menu = F.max(struct("report_date", "menu"))["menu"]
    return (
        raw.filter(~any_null("cafe_name", "menu"))
        .groupBy("cafe_name")
        .agg(latest_menu.alias("menu"))
    )


def extract_managers(raw: DataFrame) -> DataFrame:
    """Return distinct manager name and phone pairs. A null phone counts as its own value."""
    return raw.filter("manager IS NOT NULL").select(*MANAGER_KEY).distinct()


def aggregate_daily_reports(raw: DataFrame) -> DataFrame:
    """Aggregate reports by cafe name and date. `avg_check` is null when they `conflict`."""
    non_null_count = count("avg_check")
    has_conflict = (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min("avg_check") < F.max("avg_check"))
    )
    return (
        raw.filter(~any_null(*CAFE_DAY_KEY))
        .groupBy(*CAFE_DAY_KEY)
        .agg(
            when(~has_conflict, F.min("avg_check")).alias("avg_check"),
            has_conflict.alias("conflict"),
        )
    )


def extract_avg_checks(raw: DataFrame) -> DataFrame:
    """Return the nullable average check for each cafe name and date whose reports agree on it."""
    return aggregate_daily_reports(raw).filter("NOT conflict").drop("conflict")


def extract_tenures(raw: DataFrame) -> DataFrame:
    """Return the `first_day` and `last_day` reported for each cafe name and manager name."""
    return (
        raw.filter(~any_null(*CAFE_DAY_KEY, "manager"))
        .groupBy("cafe_name", "manager")
        .agg(
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
        )
    )
