"""Payment transformations based on the order status history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from tallyhall.functions.conditions import any_null
from tallyhall.functions.money import sum_money

# ID and name of the status set when an order is paid.
PAID_STATUS_ID = 2
PAID_STATUS_NAME = "оплачен"

PAYMENT_COLUMNS = ["order_id", "payment_id", "payment_sum"]


def is_paid_status() -> Column:
    """Return whether a row has the paid status. The result is never null."""
    return col("status_id").eqNullSafe(PAID_STATUS_ID)


def status_sort_key() -> Column:
    """Return a (`status_dt`, `status_id`) sort key, or null if either column is null."""
    return when(~any_null("status_dt", "status_id"), struct("status_dt", "status_id"))


def extract_payments(statuses: DataFrame) -> DataFrame:
    """Return distinct payments from the status history, excluding null order or payment IDs."""
    return (
        statuses.filter(~any_null("order_id", "payment_id"))
        .select(*PAYMENT_COLUMNS)
        .distinct()
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Compute `payment_count` and `paid_total` per order. Expects deduplicated payments."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), sum_money("payment_sum").alias("paid_total")
    )


def with_unpaid_flag(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add `is_unpaid`, which is true for orders that never reached the paid status."""
    paid_orders = (
        statuses.filter(col("status_id") == PAID_STATUS_ID)
        .select("order_id")
        .distinct()
    )
    flagged = orders.join(
        paid_orders.withColumn("is_unpaid", lit(False)), "order_id", "left"
    )
    return flagged.fillna(True, "is_unpaid")


def build_paid_statuses(calls: DataFrame) -> DataFrame:
    """Build one paid status row per payment call."""
    return calls.select(
        *PAYMENT_COLUMNS,
        lit(PAID_STATUS_ID).alias("status_id"),
        lit(PAID_STATUS_NAME).alias("status_name"),
        col("called_at").alias("status_dt"),
    )
