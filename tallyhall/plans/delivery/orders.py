"""Order and payment reports.

For counts and sums, the status history is pre-aggregated to one row per order before it is
joined to the orders, so an order with a very long history does not skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_first,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    zeroifnull,
)

from tallyhall.functions.conditions import first_matching_label
from tallyhall.functions.dates import midnight
from tallyhall.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, sum_money
from tallyhall.operators.merge import union_all
from tallyhall.operators.ordering import add_global_row_number
from tallyhall.operators.ranking import get_latest_per_key
from tallyhall.operators.skew import HotKeys
from tallyhall.plans.delivery.statuses import (
    status_sort_key,
    is_paid_status,
    aggregate_payments,
    extract_payments,
    with_unpaid_flag,
)

# KLL quantile sketch size: about 50 KB, with a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 2_048

# A shared account may exceed this many orders, in which case a shuffle join is used.
_MAX_BROADCAST_ORDERS = 500_000


def get_order_time(orders: DataFrame, order_id: int) -> DataFrame:
    """Return the timestamp of the given order."""
    return orders.filter(col("order_id") == order_id).select("order_id", "order_dt")


def get_orders_since(orders: DataFrame, day: date) -> DataFrame:
    """Return the IDs of orders placed strictly after the start of `day`."""
    return orders.filter(col("order_dt") > midnight(day)).select("order_id")


def get_current_statuses(
    orders: DataFrame, statuses: DataFrame, user_id: str = ""
) -> DataFrame:
    """Join each order to its latest status rows, keeping ties and dropping null status names.

    If `user_id` is given, both inputs are filtered to that user's orders before ranking.
    """
    if user_id:
        orders = orders.filter(col("user_id") == user_id)
        if orders.count() <= _MAX_BROADCAST_ORDERS:
            orders = broadcast(orders)
        statuses = statuses.join(orders, "order_id", "left_semi")
    hot_keys = HotKeys.find(statuses, "order_id")
    latest = get_latest_per_key(statuses, hot_keys, "status_dt").filter(
        "status_name IS NOT NULL"
    )
    return hot_keys.join(latest, orders, ["order_id"], "inner").select(
        "order_id", "user_id", "order_dt", "final_cost", "status_name"
    )


def count_unpaid_orders(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count the orders that never reached the paid status, per city."""
    flagged = with_unpaid_flag(orders, statuses)
    return flagged.groupBy("city_id").agg(count_if("is_unpaid").alias("unpaid_orders"))


def count_unpaid_status_rows(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count the status rows of orders that were never paid, per city."""
    unpaid_counts = (
        statuses.groupBy("order_id")
        .agg(count("*").alias("rows"), bool_or(is_paid_status()).alias("is_paid"))
        .filter("NOT is_paid")
    )
    joined = orders.join(unpaid_counts, "order_id", "left")
    return joined.groupBy("city_id").agg(zeroifnull(F.sum("rows")).alias("status_rows"))


def compute_city_payment_range(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute the maximum and minimum payment amount per city."""
    return (
        statuses.filter("payment_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max("payment_sum").alias("largest"),
            F.min("payment_sum").alias("smallest"),
        )
        .join(orders, "order_id")
        .groupBy("city_id")
        .agg(
            F.max("largest").alias("max_payment"),
            F.min("smallest").alias("min_payment"),
        )
    )


def estimate_city_payment_quantiles(
    orders: DataFrame, statuses: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the payment count and approximate payment amount quantiles per city.

    The sketch stores integer cents, so every estimate is an actual payment amount.
    """
    cents = (col("payment_sum") * 100).cast("bigint")
    sketches = (
        extract_payments(statuses)
        .filter("payment_sum IS NOT NULL")
        .join(orders, "order_id")
        .groupBy("city_id")
        .agg(
            count("*").alias("payment_count"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_quantile(quantile: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(quantile))
        return (quantile_cents.cast("decimal(18,0)") / 100).cast(MONEY_TYPE)

    estimates = {
        name: estimate_quantile(quantile) for name, quantile in quantiles.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def rank_cities_by_sales(
    orders: DataFrame, cities: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Rank city names by total order value from `start` (inclusive) to `end` (exclusive)."""
    totals = (
        orders.filter((col("order_dt") >= start) & (col("order_dt") < end))
        .groupBy("city_id")
        .agg(F.sum("final_cost").alias("total_sales"))
        .join(cities, "city_id")
        .groupBy("city_name")
        .agg(F.sum("total_sales").cast(MONEY_TOTAL_TYPE).alias("total_sales"))
    )
    order_by = [desc_nulls_first("total_sales"), asc_nulls_last("city_name")]
    ranked = add_global_row_number(totals, order_by, "place")
    return ranked.select(col("place").cast("int"), "city_name", "total_sales")


def reconcile_payments(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return discrepancies between orders and payments, with a `finding` for each order ID."""
    paid = col("paid_total")
    due = col("final_cost")
    finding_rules = {
        "no_order": isnull("is_order"),
        "unpaid": isnull("payment_count"),
        "no_cost": due.isNull(),
        "underpaid": paid < due,
        "overpaid": paid > due,
    }
    return (
        orders.withColumn("is_order", lit(True))
        .join(aggregate_payments(extract_payments(statuses)), "order_id", "full")
        .select(
            "order_id",
            first_matching_label(finding_rules).alias("finding"),
            due,
            paid,
            "payment_count",
        )
        .filter("finding IS NOT NULL")
        .fillna(0, ["paid_total", "payment_count"])
    )


def compute_city_revenue(
    orders: DataFrame, statuses: DataFrame, is_new: Column
) -> DataFrame:
    """Compute total, new and unpaid order counts and the total amount paid per city."""
    return (
        with_unpaid_flag(orders, statuses)
        .join(aggregate_payments(extract_payments(statuses)), "order_id", "left")
        .withColumn("is_new", is_new)
        .groupBy("city_id")
        .agg(
            count("*").alias("order_count"),
            count_if("is_new").alias("new_orders"),
            count_if("is_unpaid").alias("unpaid_orders"),
            sum_money("paid_total").alias("paid_total"),
        )
    )


def build_order_ledger(
    orders: DataFrame, statuses: DataFrame, payments: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each order with its current status, amount paid, and status, payment and sale counts.

    The four tables are unioned and partially aggregated map-side, so only one shuffle is needed.
    """
    order_struct = struct("user_id", "order_dt", "final_cost").alias("order")
    facts = [
        orders.select("order_id", order_struct),
        statuses.select(
            "order_id", status_sort_key().alias("status"), lit(True).alias("is_status")
        ),
        payments.selectExpr("order_id", "payment_sum", "true AS is_payment"),
        sales.selectExpr("order_id", "true AS is_sale"),
    ]
    aggregations = {
        "status_id": F.max("status")["status_id"],
        "status_rows": count("is_status"),
        "payment_count": count("is_payment"),
        "sale_count": count("is_sale"),
        "paid_total": sum_money("payment_sum"),
    }
    return (
        union_all(facts, fill_missing=True)
        .groupBy("order_id")
        .agg(
            F.max("order").alias("order"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .filter("order IS NOT NULL")
        .select("order_id", "order.*", *aggregations)
    )
