"""Delivery service job entry points. Each reads an input directory and provides default arguments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhall.functions.dates import day_first_date, day_first_time, quarter_bounds
from tallyhall.plans.activity import queries as activity
from tallyhall.plans.activity.queries import TODAY
from tallyhall.plans.delivery import (
    catalogue,
    customers,
    orders,
    preferences,
    risk,
    routines,
    workload,
)
from tallyhall.plans.delivery.routines import ORDERS, STATUSES
from tallyhall.plans.delivery.statuses import PAID_STATUS_ID
from tallyhall.plans.journal import JOURNAL, receipts_of
from tallyhall.sources.scratch import scratch_path
from tallyhall.sources.tables import read_table, read_tables
from tallyhall.sources.warehouse import Warehouse

USERS = "delivery_users"
DISHES = "dishes"

# The surnames on the mailing list, and the partner type for bakeries.
LISTED_SURNAMES = (
    "ВЕЛЖУЗАНОВА",
    "ТОРФЕНУЛИНА",
    "ЩЕКЦАЛОВА",
    "КЁЛБРЕЗОВА",
    "ХОБЮНЭЛИНА",
)
BAKERY = "Пекарня"

ID_FRAGMENTS = ("14", "4c", "4C", "e5c", "4_", "08d2")

REFRESH_DAYS = (date(2021, 2, 28), date(2021, 12, 30), TODAY)


def delivery_apply_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply pending orders and payments, then report order counts and revenue per city."""
    snapshot = routines.apply_requests(
        spark, input_dir, scratch_path(spark, "delivery")
    ).snapshot()
    first_new_id = (
        snapshot.read(receipts_of("place_order")).agg(F.min("order_id")).scalar()
    )
    is_new = col("order_id") >= first_new_id
    return orders.compute_city_revenue(
        snapshot.read(ORDERS), snapshot.read(STATUSES), is_new
    )


def place_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append the requested orders, continuing the order ID sequence, and return the new rows."""
    with Warehouse.temporary(spark, input_dir).change() as change:
        previous_max_id = routines.place_orders(change, change.read(JOURNAL))
    return (
        change.read(ORDERS)
        .filter(col("order_id") > previous_max_id)
        .drop("order_items")
    )


def add_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Record the requested payments and return the status, payment and sale written for each."""
    with Warehouse.temporary(spark, input_dir).change() as change:
        routines.add_payments(change, change.read(JOURNAL))
    status_columns = [
        lit(PAID_STATUS_ID).alias("status_id"),
        col("called_at").alias("status_dt"),
    ]
    return change.read(receipts_of("add_payment")).select(
        "call_id",
        "order_id",
        *status_columns,
        "payment_id",
        "payment_sum",
        "sale_id",
        "user_id",
    )


def add_payment_merged(spark: SparkSession, input_dir: str) -> DataFrame:
    """Record the requested payments in the merged sales table and return that table."""
    with Warehouse.temporary(spark, input_dir).change() as change:
        routines.add_merged_payments(change, change.read(JOURNAL))
    return change.read(routines.MERGED_SALES).drop("payment_id")


def backfill_merged_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill the merged sales table from existing payments, with one sale per payment."""
    with Warehouse.temporary(spark, input_dir).change() as change:
        routines.backfill_merged_sales(change)
    return change.read(routines.MERGED_SALES)


def users_retype(spark: SparkSession, input_dir: str) -> DataFrame:
    """Migrate users to typed IDs and birth dates, and return each row's conversion result."""
    with Warehouse.temporary(spark, input_dir).change() as change:
        users = customers.migrate_users(change)
    return users.select("raw_user_id", "user_id", "birth_date", "problem")


def delivery_age_preferences(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Write the shares of spicy, fish and meat dishes per order day and age group."""
    report = preferences.compute_age_preferences(
        *read_tables(spark, input_dir, *preferences.INPUT_TABLES), today
    )
    return Warehouse.temporary(spark).replace(preferences.FULL_REPORT, report)


def delivery_age_preferences_refresh(
    spark: SparkSession, input_dir: str, *, refresh_days: Sequence[date] = REFRESH_DAYS
) -> DataFrame:
    """Build the age group report incrementally, appending newly completed days on each refresh."""
    warehouse = Warehouse.temporary(spark)
    for today in refresh_days:
        preferences.refresh_report(spark, input_dir, warehouse.location, today)
    return warehouse.read(preferences.DAILY_REPORT)


def delivery_order_time(
    spark: SparkSession, input_dir: str, *, order_id: int = 153
) -> DataFrame:
    """Return the timestamp of the given order."""
    return orders.get_order_time(read_table(spark, input_dir, ORDERS), order_id)


def delivery_orders_today(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return the IDs of orders placed after the start of `today`."""
    return orders.get_orders_since(read_table(spark, input_dir, ORDERS), today)


def delivery_order_status(
    spark: SparkSession, input_dir: str, *, user_id: str = ""
) -> DataFrame:
    """Return orders with their timestamp, cost and current status, optionally for one user."""
    return orders.get_current_statuses(
        *read_tables(spark, input_dir, ORDERS, STATUSES), user_id
    )


def delivery_unpaid_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the orders that were never paid, per city."""
    return orders.count_unpaid_orders(*read_tables(spark, input_dir, ORDERS, STATUSES))


def delivery_unpaid_status_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the status rows of orders that were never paid, per city."""
    return orders.count_unpaid_status_rows(
        *read_tables(spark, input_dir, ORDERS, STATUSES)
    )


def delivery_city_payment_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the maximum and minimum payment amount per city."""
    return orders.compute_city_payment_range(
        *read_tables(spark, input_dir, ORDERS, STATUSES)
    )


def approx_city_payment_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts per city."""
    tables = read_tables(spark, input_dir, ORDERS, STATUSES)
    return orders.estimate_city_payment_quantiles(
        *tables, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def delivery_city_sales_rank(
    spark: SparkSession,
    input_dir: str,
    *,
    start: str = "01.01.2021 00-00-00",
    end: str = "02.01.2021",
) -> DataFrame:
    """Rank cities by total order value between two timestamps given in day-first format."""
    orders_df, districts = read_tables(spark, input_dir, ORDERS, "districts")
    bounds = day_first_time(lit(start)), day_first_time(lit(end))
    return orders.rank_cities_by_sales(
        orders_df, catalogue.extract_cities(districts), *bounds
    )


def payment_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders whose payments don't match the amount due, and payments without an order."""
    return orders.reconcile_payments(*read_tables(spark, input_dir, ORDERS, STATUSES))


def unpaid_order_risk(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Train a non-payment risk model on earlier quarters and score the current quarter's orders."""
    quarter_start, _ = quarter_bounds(today)
    return risk.score_orders_from(
        *read_tables(spark, input_dir, ORDERS, STATUSES), quarter_start
    )


def delivery_user_order_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders per user, including users with no orders."""
    return customers.count_orders_per_user(
        *read_tables(spark, input_dir, USERS, ORDERS)
    )


def delivery_users_by_surname(
    spark: SparkSession, input_dir: str, *, surnames: Sequence[str] = LISTED_SURNAMES
) -> DataFrame:
    """Return users whose surname is in `surnames`, by descending ID."""
    return customers.filter_by_surname(read_table(spark, input_dir, USERS), surnames)


def delivery_birthday_users(
    spark: SparkSession, input_dir: str, *, day: str = "31-12-2023"
) -> DataFrame:
    """Return users whose birthday falls on `day` (day-first format), for birthday discounts."""
    return customers.filter_by_birthday(
        read_table(spark, input_dir, USERS), day_first_date(lit(day))
    )


def delivery_birth_date_window(
    spark: SparkSession, input_dir: str, *, today: date = TODAY, days: int = 3
) -> DataFrame:
    """Return users whose birth date, including the year, is within `days` days of `today`."""
    return customers.find_users_born_near(
        read_table(spark, input_dir, USERS), today, days
    )


def upcoming_birthdays(
    spark: SparkSession, input_dir: str, *, today: date = TODAY, days: int = 3
) -> DataFrame:
    """Return users whose birthday is within `days` days of `today`, with their order history."""
    return customers.find_birthdays_near(
        *read_tables(spark, input_dir, USERS, ORDERS), today, days
    )


def delivery_partners(
    spark: SparkSession, input_dir: str, *, partner_type: str = BAKERY
) -> DataFrame:
    """Return the partners of the given type in each city."""
    dishes, districts = read_tables(spark, input_dir, DISHES, "districts")
    return catalogue.get_partners_by_type(
        dishes, catalogue.extract_cities(districts), partner_type
    )


def delivery_dishes_by_prefix(
    spark: SparkSession, input_dir: str, *, prefix: str = "salat"
) -> DataFrame:
    """Return dishes whose name starts with `prefix`."""
    return catalogue.filter_by_name_prefix(read_table(spark, input_dir, DISHES), prefix)


def delivery_restaurant_avg_price(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Compute each partner restaurant's average dish price as of `today`."""
    return catalogue.compute_restaurant_avg_price(
        read_table(spark, input_dir, DISHES), today
    )


def delivery_restaurant_search(
    spark: SparkSession,
    input_dir: str,
    *,
    fragments: Sequence[str] = ID_FRAGMENTS,
    today: date = TODAY,
) -> DataFrame:
    """Count the restaurants matching each ID substring and average their prices as of `today`."""
    return catalogue.search_restaurants(
        read_table(spark, input_dir, DISHES), fragments, today
    )


def delivery_expensive_share(
    spark: SparkSession, input_dir: str, *, threshold: Decimal = Decimal(1000)
) -> DataFrame:
    """Compute the share of open-ended dish prices above `threshold`."""
    return catalogue.compute_expensive_share(
        read_table(spark, input_dir, DISHES), threshold
    )


def delivery_category_avg_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the average open-ended price of fish, meat and spicy dishes."""
    return catalogue.compute_category_avg_price(read_table(spark, input_dir, DISHES))


def dish_price_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find price versions of the same dish with overlapping validity periods."""
    return catalogue.find_price_overlaps(read_table(spark, input_dir, DISHES))


def dish_price_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each dish's price history, resolving overlaps to at most one price per day."""
    return catalogue.build_price_timeline(read_table(spark, input_dir, DISHES))


def order_lines_priced(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order line with the dish price as of the order date."""
    return catalogue.price_order_lines(*read_tables(spark, input_dir, ORDERS, DISHES))


def delivery_above_average_dishes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the quantity ordered per dish name, for dishes that outsell the average ordered item."""
    return catalogue.find_above_average_dishes(
        *read_tables(spark, input_dir, ORDERS, DISHES)
    )


WORKLOAD_QUERIES = {
    "restaurant_avg_price": delivery_restaurant_avg_price,
    "order_status": delivery_order_status,
    "users_by_surname": delivery_users_by_surname,
    "dishes_by_prefix": delivery_dishes_by_prefix,
    "city_payment_range": delivery_city_payment_range,
    "partners": delivery_partners,
    "visitor_timeline": activity.delivery_visitor_timeline,
    "logs_from_today": activity.delivery_logs_from_today,
    "unpaid_orders": delivery_unpaid_orders,
    "expensive_share": delivery_expensive_share,
    "birth_date_window": delivery_birth_date_window,
    "category_avg_price": delivery_category_avg_price,
    "city_sales_rank": delivery_city_sales_rank,
    "user_order_count": delivery_user_order_count,
    "above_average_dishes": delivery_above_average_dishes,
}


def delivery_query_workload(
    spark: SparkSession, input_dir: str, *, top: int = 5
) -> DataFrame:
    """Run the workload queries, store their results, and report the slowest in milliseconds."""
    output_dir = scratch_path(spark, "workload")
    warehouse = workload.run_workload(spark, input_dir, output_dir, WORKLOAD_QUERIES)
    return workload.find_slowest_statements(
        warehouse.read(workload.EXECUTIONS), top
    ).drop("dbid")
