"""Load raw daily reports into the cafe chain's four tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add

from tallyhall.functions.ids import uuid_key
from tallyhall.operators.constraints import TableConstraints, validate
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.plans.cafe import entities
from tallyhall.plans.cafe.entities import CAFE_TYPES, MANAGER_KEY, RESTAURANT_KEY
from tallyhall.plans.cafe.violations import find_rejected_reports
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Snapshot, Warehouse

RESTAURANTS = "cafe.restaurants"
MANAGERS = "cafe.managers"
WORK_PERIODS = "cafe.work_periods"
DAILY_CHECKS = "cafe.daily_checks"
STAGED_DAYS = "cafe.staged_days"
REJECTED = "cafe.rejected_reports"

CONSTRAINTS = {
    RESTAURANTS: TableConstraints(
        ["restaurant_uuid"], not_null=RESTAURANT_KEY, labels={"cafe_type": CAFE_TYPES}
    ),
    MANAGERS: TableConstraints(["manager_uuid"], not_null=["manager"]),
    WORK_PERIODS: TableConstraints(
        ["restaurant_uuid", "manager_uuid"],
        not_null=["period_start", "period_end"],
        foreign_keys={"restaurant_uuid": RESTAURANTS, "manager_uuid": MANAGERS},
    ),
    DAILY_CHECKS: TableConstraints(
        ["report_date", "restaurant_uuid"],
        foreign_keys={"restaurant_uuid": RESTAURANTS},
    ),
}

# The violations that cause each table to reject a report.
REJECTION_REASONS = {
    RESTAURANTS: ["null_name", "bad_type", "bad_position", "no_menu"],
    MANAGERS: ["null_manager"],
    WORK_PERIODS: [
        "null_name",
        "null_date",
        "null_manager",
        "no_menu",
        "no_valid_place",
    ],
    DAILY_CHECKS: [
        "null_name",
        "null_date",
        "conflicting_checks",
        "no_menu",
        "no_valid_place",
    ],
}


def load_chain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tables: Sequence[str] = tuple(CONSTRAINTS),
) -> Warehouse:
    """Rebuild the cafe tables from raw reports, quarantining invalid reports.

    Only the requested tables and those their foreign keys reference are rebuilt. Other existing
    tables are retained, and the load fails if it would violate one of their foreign keys.
    """
    raw = read_table(spark, input_dir, "cafe_raw")
    warehouse = Warehouse(spark, output_dir)
    targets = {
        name
        for table in tables
        for name in (table, *CONSTRAINTS[table].foreign_keys.values())
    }
    with warehouse.change() as change:
        retained = [
            name for name in CONSTRAINTS if name in change.names and name not in targets
        ]
        if not retained:
            change.drop_namespace("cafe")
        base_tables = {RESTAURANTS: keyed_restaurants, MANAGERS: keyed_managers}
        base_tables = {
            name: build(raw) for name, build in base_tables.items() if name in targets
        }
        if DAILY_CHECKS in targets:
            base_tables[STAGED_DAYS] = entities.aggregate_daily_reports(raw)
        change.replace_all(base_tables)

        staged_days = change.read_if_present(STAGED_DAYS)
        derived_tables = {
            REJECTED: find_rejected_reports(
                raw, staged_days, {name: REJECTION_REASONS[name] for name in targets}
            )
        }
        if retained:
            prior_rejections = change.read(REJECTED).filter(
                col("rejected_by").isin(retained)
            )
            derived_tables[REJECTED] = derived_tables[REJECTED].unionByName(
                prior_rejections
            )
        if WORK_PERIODS in targets:
            derived_tables[WORK_PERIODS] = build_work_periods(
                raw, change.read(RESTAURANTS), change.read(MANAGERS)
            )
        if DAILY_CHECKS in targets:
            derived_tables[DAILY_CHECKS] = build_daily_checks(
                staged_days, change.read(RESTAURANTS)
            )
        change.replace_all(derived_tables)
        fk_constraints = {
            name: TableConstraints(foreign_keys=CONSTRAINTS[name].foreign_keys)
            for name in retained
        }
        fk_constraints = {
            name: rules for name, rules in fk_constraints.items() if rules.foreign_keys
        }
        validate(
            change.read, fk_constraints | {name: CONSTRAINTS[name] for name in targets}
        )
    return warehouse


def keyed_restaurants(raw: DataFrame) -> DataFrame:
    """Build the restaurant table with UUID surrogate keys and the latest menus."""
    restaurants = join_skewed_to_aggregate(
        entities.places(raw), entities.get_latest_menus(raw), "cafe_name"
    )
    return restaurants.select(
        uuid_key(*RESTAURANT_KEY).alias("restaurant_uuid"), *RESTAURANT_KEY, "menu"
    )


def keyed_managers(raw: DataFrame) -> DataFrame:
    """Build the manager table with UUID surrogate keys."""
    return entities.extract_managers(raw).select(
        uuid_key(*MANAGER_KEY).alias("manager_uuid"), *MANAGER_KEY
    )


def build_work_periods(
    raw: DataFrame, restaurants: DataFrame, managers: DataFrame
) -> DataFrame:
    """Build one half-open date interval per restaurant and manager, merging separate stints."""
    return (
        entities.extract_tenures(raw)
        .join(restaurants, "cafe_name")
        .join(managers, "manager")
        .select(
            "restaurant_uuid",
            "manager_uuid",
            col("first_day").alias("period_start"),
            date_add("last_day", 1).alias("period_end"),
        )
    )


def build_daily_checks(staged_days: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Build each restaurant's daily average check, skipping days when its name's reports conflict."""
    checks = staged_days.filter("NOT conflict").join(restaurants, "cafe_name")
    return checks.select("report_date", "restaurant_uuid", "avg_check")


def build_restaurant_overview(snapshot: Snapshot) -> DataFrame:
    """Return each stored restaurant with its daily check count and manager count."""
    overview = snapshot.read(RESTAURANTS)
    for table, count_column in (
        (DAILY_CHECKS, "check_days"),
        (WORK_PERIODS, "manager_count"),
    ):
        counts = (
            snapshot.read(table)
            .groupBy("restaurant_uuid")
            .agg(count("*").alias(count_column))
        )
        overview = overview.join(counts, "restaurant_uuid", "left").fillna(
            0, count_column
        )
    return overview
