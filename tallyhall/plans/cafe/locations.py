"""Geospatial reports on restaurants: districts, nearest competitors and proximity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, expr, year

from tallyhall.functions.money import rounded_quotient
from tallyhall.operators import nearest
from tallyhall.operators.clusters import cluster_places
from tallyhall.operators.containment import join_containing_shapes
from tallyhall.operators.ranking import filter_extremes
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.plans.cafe.entities import RESTAURANT_KEY
from tallyhall.sources.scratch import materialize


def assign_districts(restaurants: DataFrame, districts: DataFrame) -> DataFrame:
    """Join each restaurant to every district containing it, with a null district if none does."""
    restaurants = materialize(restaurants, "restaurants")
    assigned = restaurants.join(
        _join_districts(restaurants, districts), RESTAURANT_KEY, "left"
    )
    return assigned.select(*RESTAURANT_KEY, "district_id", "district_name")


def find_district_extremes(restaurants: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the district names with the most and fewest restaurants, ignoring those with none."""
    restaurant_districts = _join_districts(restaurants, districts)
    counts = restaurant_districts.groupBy("district_name").agg(
        count("*").alias("rest_count")
    )
    return filter_extremes(counts, "rest_count", F.max, F.min).orderBy(
        desc("rest_count"), asc_nulls_last("district_name")
    )


def aggregate_district_yearly_checks(
    restaurants: DataFrame, checks: DataFrame, districts: DataFrame
) -> DataFrame:
    """Average the non-null checks and count the restaurants reporting them, per district and year."""
    yearly_totals = (
        checks.filter("avg_check IS NOT NULL")
        .groupBy("cafe_name", year("report_date").alias("report_year"))
        .agg(count("*").alias("checks"), F.sum("avg_check").alias("total"))
    )
    branch_counts = (
        _join_districts(restaurants, districts)
        .groupBy("cafe_name", "district_id")
        .count()
    )
    check_count = expr("sum(checks * count)")
    return (
        branch_counts.join(yearly_totals, "cafe_name")
        .groupBy("district_id", "report_year")
        .agg(
            F.sum("count").alias("restaurant_count"),
            check_count.alias("check_count"),
            rounded_quotient(expr("sum(total * count)"), check_count).alias(
                "avg_check"
            ),
        )
    )


def find_nearest_competitors(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant with the name and distance of its nearest neighbour of the same type."""
    restaurants = materialize(restaurants, "restaurants")
    neighbours = nearest.nearest_neighbours(restaurants, "cafe_type", "cafe_name")
    return neighbours.withColumnRenamed("nearest_label", "nearest_name")


def find_closest_competitor_pair(restaurants: DataFrame) -> DataFrame:
    """Return the closest pair of restaurants of the same type."""
    pair = nearest.closest_pair(restaurants, "cafe_type", "cafe_name")
    return pair.selectExpr(
        "label_1 AS name_1", "label_2 AS name_2", "cafe_type", "dist_m"
    )


def cluster_by_proximity(restaurants: DataFrame, radius_m: float) -> DataFrame:
    """Cluster nearby restaurants transitively, adding each cluster's size and minimum cafe name."""
    clustered = cluster_places(restaurants, radius_m)
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("cafe_name").alias("lead_name"), count("*").alias("cluster_size")
    )
    return join_skewed_to_aggregate(clustered, cluster_stats, "cluster").drop("cluster")


def _join_districts(restaurants: DataFrame, districts: DataFrame) -> DataFrame:
    geometries = districts.select("district_id", "district_name", "district_geom")
    return join_containing_shapes(restaurants, geometries, "district_geom")
