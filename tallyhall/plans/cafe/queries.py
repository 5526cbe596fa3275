"""Entry points that run the cafe chain's jobs on an input directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhall.plans.cafe import (
    chain,
    entities,
    locations,
    menus,
    reports,
    views,
    violations,
)
from tallyhall.plans.cafe.entities import MANAGER_KEY, RESTAURANT_KEY
from tallyhall.sources.scratch import scratch_path
from tallyhall.sources.tables import source_table_path, read_table, read_tables
from tallyhall.sources.warehouse import Snapshot, Warehouse


def cafe_chain_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all four cafe tables and return each restaurant with its check and manager counts."""
    return chain.build_restaurant_overview(
        _load_snapshot(spark, input_dir, *chain.CONSTRAINTS)
    )


def cafe_load_restaurants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the restaurant table, keyed by UUID, with each cafe name's latest menu."""
    return _load_snapshot(spark, input_dir, chain.RESTAURANTS).read(chain.RESTAURANTS)


def cafe_load_managers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the manager table, keyed by UUID."""
    return _load_snapshot(spark, input_dir, chain.MANAGERS).read(chain.MANAGERS)


def cafe_load_work_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the work period table, with one row per restaurant and manager."""
    snapshot = _load_snapshot(spark, input_dir, chain.WORK_PERIODS)
    return (
        snapshot.read(chain.WORK_PERIODS)
        .join(snapshot.read(chain.RESTAURANTS), "restaurant_uuid")
        .join(snapshot.read(chain.MANAGERS), "manager_uuid")
        .select(*RESTAURANT_KEY, *MANAGER_KEY, "period_start", "period_end")
    )


def cafe_load_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the fact table of each restaurant's average check per day."""
    snapshot = _load_snapshot(spark, input_dir, chain.DAILY_CHECKS)
    checks = snapshot.read(chain.DAILY_CHECKS).join(
        snapshot.read(chain.RESTAURANTS), "restaurant_uuid"
    )
    return checks.select(*RESTAURANT_KEY, "report_date", "avg_check")


def cafe_constraint_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the reports that violate a table constraint, and count them per cafe and violation."""
    invalid_reports = violations.find_violating_reports(_read_raw(spark, input_dir))
    stored_violations = Warehouse.temporary(spark).replace(
        "cafe.violations", invalid_reports
    )
    return stored_violations.groupBy("cafe_name", "violation").agg(
        count("*").alias("row_count")
    )


def cafe_top_avg_check_by_type(
    spark: SparkSession, input_dir: str, *, top: int = 3
) -> DataFrame:
    """Create a view of the restaurants with the highest average check per cafe type."""
    return views.create_top_checks_view(
        spark, source_table_path(spark, input_dir, "cafe_raw"), top
    )


def cafe_year_over_year(
    spark: SparkSession, input_dir: str, *, skip_year: int = 2023
) -> DataFrame:
    """Store each restaurant's yearly average check and its year-over-year change."""
    report = reports.compute_year_over_year(_read_raw(spark, input_dir), skip_year)
    return Warehouse.temporary(spark).replace("cafe_reports.year_over_year", report)


def cafe_manager_turnover(
    spark: SparkSession, input_dir: str, *, top: int = 3
) -> DataFrame:
    """Return the restaurant names that have had the most managers."""
    return reports.rank_by_manager_turnover(_read_raw(spark, input_dir), top)


def cafe_manager_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average check under each manager, as a basis for bonuses."""
    return reports.compute_manager_performance(_read_raw(spark, input_dir))


def cafe_manager_stints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each manager's continuous stints at each cafe, showing who left and came back."""
    return reports.compute_manager_stints(_read_raw(spark, input_dir))


def cafe_menu_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten each cafe's latest menu into rows of section, dish and price."""
    return menus.extract_menu_entries(_read_raw(spark, input_dir))


def cafe_most_pizzas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all restaurant names tied for the most pizzas on their menus."""
    top_cafes = menus.find_cafes_with_most_dishes(
        _read_raw(spark, input_dir), menus.PIZZA_SECTION
    )
    return top_cafes.withColumnRenamed("dish_count", "pizza_count")


def cafe_priciest_pizza(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most expensive pizza for each restaurant name."""
    most_expensive = menus.find_most_expensive_dishes(
        _read_raw(spark, input_dir), menus.PIZZA_SECTION
    )
    return most_expensive.withColumnsRenamed(
        {"dish": "pizza_name", "price": "pizza_price"}
    )


def cafe_closest_pair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the closest pair of restaurants of the same type."""
    return locations.find_closest_competitor_pair(
        entities.extract_restaurants(_read_raw(spark, input_dir))
    )


def cafe_nearest_same_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each restaurant's nearest competitor of the same type."""
    return locations.find_nearest_competitors(
        entities.extract_restaurants(_read_raw(spark, input_dir))
    )


def cafe_proximity_clusters(
    spark: SparkSession, input_dir: str, *, radius_m: float = 100.0
) -> DataFrame:
    """Cluster restaurants into connected components of neighbours within `radius_m` metres."""
    return locations.cluster_by_proximity(
        entities.extract_restaurants(_read_raw(spark, input_dir)), radius_m
    )


def cafe_district_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each restaurant with the districts whose geometries contain it."""
    raw, districts = read_tables(spark, input_dir, "cafe_raw", "districts")
    return locations.assign_districts(entities.extract_restaurants(raw), districts)


def cafe_district_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the districts with the most and the fewest restaurants."""
    raw, districts = read_tables(spark, input_dir, "cafe_raw", "districts")
    return locations.find_district_extremes(
        entities.extract_restaurants(raw), districts
    )


def cafe_district_yearly_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of reporting restaurants and the average check per district and year."""
    raw, districts = read_tables(spark, input_dir, "cafe_raw", "districts")
    restaurants = entities.extract_restaurants(raw)
    checks = entities.extract_avg_checks(raw)
    return locations.aggregate_district_yearly_checks(restaurants, checks, districts)


def _read_raw(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "cafe_raw")


def _load_snapshot(spark: SparkSession, input_dir: str, *tables: str) -> Snapshot:
    return chain.load_chain(
        spark, input_dir, scratch_path(spark, "cafe-chain"), tables
    ).snapshot()
