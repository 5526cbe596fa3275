"""Tests for query plan properties that matter at scale: predicate pushdown, column pruning and shuffles."""

import re

import pytest

from tallyhall.cli import QUERIES
from tests.support import physical_plan

# (query name, condition on its result, filter that must be pushed down to a Parquet scan)
PUSHED_FILTERS = [
    ("delivery_order_time", "true", "EqualTo(order_id,153)"),
    ("delivery_orders_today", "true", "GreaterThan(order_dt,2021-12-31T00:00)"),
    (
        "delivery_logs_from_today",
        "true",
        "GreaterThanOrEqual(event_dt,2021-12-31T00:00)",
    ),
    ("current_quarter_activity", "true", "LessThan(event_dt,2022-01-01T00:00)"),
    ("delivery_dishes_by_prefix", "true", "StringStartsWith(dish_name,salat)"),
    ("delivery_restaurant_search", "true", "StringContains(rest_id,08d2)"),
    ("delivery_birthday_users", "true", "StringEndsWith(birth_date,-12-31)"),
    ("car_monthly_avg_price", "true", "StringStartsWith(sale_date,2022)"),
    ("calculate_month_salary", "true", "LessThanOrEqual(work_date,2023-10-31)"),
    ("delivery_unpaid_orders", "true", "EqualTo(status_id,2)"),
    ("delivery_unpaid_orders", "city_id = 1", "EqualTo(city_id,1)"),
    ("delivery_unpaid_status_rows", "city_id = 1", "EqualTo(city_id,1)"),
    ("delivery_city_payment_range", "city_id = 2", "EqualTo(city_id,2)"),
    ("delivery_birth_date_window", "city_id = 1", "EqualTo(city_id,1)"),
    ("delivery_partners", "city_name = 'x'", "EqualTo(city_name,x)"),
    ("delivery_order_status", "user_id = 'x'", "EqualTo(user_id,x)"),
    ("delivery_user_order_count", "user_id = 'x'", "EqualTo(user_id,x)"),
    ("best_project_workers", "project_id = 'x'", "EqualTo(project_id,x)"),
]

# (query name, large column that must be pruned from its scans)
PRUNED_COLUMNS = [
    ("delivery_unpaid_orders", "order_items"),
    ("delivery_above_average_dishes", "prices"),
    ("delivery_partners", "district_geom"),
    ("visitor_sessions", "event_name"),
    ("car_brand_year_avg_price", "person_name"),
]

# (name of a query on a large table, expected shuffle count without key skew)
SHUFFLE_COUNTS = [
    ("delivery_visitor_timeline", 1),
    ("visitor_sessions", 1),
    ("car_client_purchases", 1),
    ("cafe_menu_entries", 1),
    ("delivery_order_status", 2),
    ("dish_price_overlaps", 0),
]


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(("name", "condition", "pushed"), PUSHED_FILTERS)
def test_filters_are_pushed_down(spark, small_dir, name, condition, pushed):
    assert pushed in physical_plan(QUERIES[name](spark, small_dir).filter(condition))


@pytest.mark.parametrize(("name", "column"), PRUNED_COLUMNS)
def test_unused_columns_are_pruned(spark, small_dir, name, column):
    read_schemas = re.findall(
        "ReadSchema: .*", physical_plan(QUERIES[name](spark, small_dir))
    )
    assert read_schemas and not any(column in schema for schema in read_schemas)


@pytest.mark.parametrize(("name", "shuffles"), SHUFFLE_COUNTS)
def test_shuffle_count_with_auto_broadcast_disabled(
    spark, small_dir, configure, name, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert physical_plan(QUERIES[name](spark, small_dir)).count("Exchange ") == shuffles


def test_visitor_filter_is_pushed_down(spark, small_dir, as_if_large):
    result_df = QUERIES["delivery_visitor_timeline"](spark, small_dir, visitor="x")
    assert "EqualTo(visitor_uuid,x)" in physical_plan(result_df)
    assert all(path.endswith("user_logs.parquet") for path in result_df.inputFiles())


def test_statuses_are_filtered_by_user_before_shuffle(spark, small_dir):
    plan = physical_plan(
        QUERIES["delivery_order_status"](spark, small_dir, user_id="x")
    )
    plan_above_scan = plan[: plan.index("order_statuses.parquet")]
    assert plan_above_scan.rindex("Exchange ") < plan_above_scan.rindex("LeftSemi")
