"""Delivery service write routines. Each applies its pending calls in a single transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnotnull, lit

from tallyhall.functions.conditions import first_matching_label
from tallyhall.operators.constraints import TableConstraints, validate
from tallyhall.operators.merge import semi_join, rows_to_insert
from tallyhall.operators.ordering import get_max_id, add_global_row_number
from tallyhall.plans.delivery.orders import build_order_ledger
from tallyhall.plans.delivery.statuses import PAYMENT_COLUMNS, build_paid_statuses
from tallyhall.plans.journal import (
    ROUTINE_ARGUMENTS,
    CALL_ORDER,
    JOURNAL,
    get_pending_calls,
    receipts_of,
    get_rejected_calls,
    rejections_of,
)
from tallyhall.session import run_in_parallel
from tallyhall.sources.scratch import materialize
from tallyhall.sources.warehouse import Transaction, Warehouse

ORDERS = "delivery_orders"
STATUSES = "order_statuses"
PAYMENTS = "delivery.payments"
SALES = "delivery.sales"
UNMATCHED_PAYMENTS = "delivery.unmatched_payments"
MERGED_SALES = "delivery.merged_sales"
UNMIGRATED_PAYMENTS = "delivery.unmigrated_payments"

# Data type of the `amount` column in the merged sales table.
AMOUNT = "decimal(14,2)"


def apply_requests(spark: SparkSession, input_dir: str, output_dir: str) -> Warehouse:
    """Place all pending orders, then record all pending payments, and commit both atomically."""
    warehouse = Warehouse(spark, output_dir, input_dir)
    with warehouse.change() as change:
        place_orders(change, change.read(JOURNAL))
        add_payments(change, change.read(JOURNAL))
    return warehouse


def order_ledger(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each order's current status and payments, reading only committed tables."""
    snapshot = Warehouse(spark, warehouse_dir).snapshot()
    return build_order_ledger(*map(snapshot.read, (ORDERS, STATUSES, PAYMENTS, SALES)))


def place_orders(change: Transaction, journal: DataFrame) -> int:
    """Append the requested orders and return the previous maximum order ID."""
    last_id = _get_max_id(change, ORDERS, "order_id")
    calls = get_pending_calls(change, journal, "place_order")
    numbered_calls = add_global_row_number(calls, CALL_ORDER, "order_id", last_id)
    receipts = numbered_calls.select(
        "call_id", "called_at", "order_id", lit("placed").alias("outcome")
    )
    orders = numbered_calls.selectExpr(
        "order_id", "called_at AS order_dt", *ROUTINE_ARGUMENTS["place_order"]
    )
    change.append_all({receipts_of("place_order"): receipts, ORDERS: orders})
    _validate_new_ids(change, ORDERS, "order_id", last_id)
    return last_id


def add_payments(change: Transaction, journal: DataFrame) -> None:
    """Record a paid status and a payment for every call, plus a sale if its order exists."""
    statuses = change.read(STATUSES)
    last_id = _get_max_id(change, STATUSES, "payment_id")
    new_payments = add_global_row_number(
        _get_pending_payments(change, journal), CALL_ORDER, "payment_id", last_id
    )
    sales, receipts = _assign_sale_ids(
        new_payments, _get_max_id(change, SALES, "sale_id")
    )
    payments = new_payments.select(*PAYMENT_COLUMNS)
    if PAYMENTS not in change.names:
        historical_payments = (
            statuses.filter("payment_id IS NOT NULL")
            .select(*PAYMENT_COLUMNS)
            .distinct()
        )
        payments = historical_payments.unionByName(payments)
    sale_exprs = [
        "sale_id",
        "order_id",
        "called_at AS sale_dt",
        "user_id",
        "payment_sum AS sale_sum",
    ]
    change.append_all(
        {
            receipts_of("add_payment"): receipts,
            STATUSES: build_paid_statuses(new_payments),
            PAYMENTS: payments,
            SALES: sales.selectExpr(*sale_exprs),
            UNMATCHED_PAYMENTS: new_payments.filter("outcome = 'unknown_order'").select(
                "call_id", *PAYMENT_COLUMNS
            ),
        }
    )
    _validate_new_ids(change, PAYMENTS, "payment_id", last_id)


def add_merged_payments(change: Transaction, journal: DataFrame) -> None:
    """Like `add_payments`, but write one merged sale instead of separate payment and sale rows."""
    calls = _get_pending_payments(change, journal).withColumn(
        "outcome", _merged_outcome()
    )
    is_rejected = col("outcome") == "amount_too_large"
    last_id = _get_max_id(change, STATUSES, "payment_id")
    new_payments = add_global_row_number(
        calls.filter(~is_rejected), CALL_ORDER, "payment_id", last_id
    )
    sales, receipts = _assign_sale_ids(
        new_payments, _get_max_id(change, MERGED_SALES, "sale_id")
    )
    receipts = receipts.unionByName(calls.filter(is_rejected), allowMissingColumns=True)
    receipts = change.record(receipts_of("add_payment"), receipts)
    change.append_all(
        {
            STATUSES: build_paid_statuses(new_payments),
            MERGED_SALES: _build_merged_sales(sales, "called_at"),
            rejections_of("add_payment"): get_rejected_calls(
                receipts, "add_payment", ["amount_too_large"]
            ),
        }
    )


def backfill_merged_sales(change: Transaction) -> None:
    """Insert exactly one merged sale for each valid payment in the status history that has none."""
    payments = (
        change.read(STATUSES)
        .filter("payment_id IS NOT NULL")
        .select(*PAYMENT_COLUMNS, "status_dt")
    )
    payments = with_buyers(payments.distinct(), change.read(ORDERS))
    payments = materialize(
        payments.withColumn("outcome", _merged_outcome()), "payments"
    )
    dedup_order = [
        asc_nulls_last(name) for name in ("status_dt", "order_id", "payment_sum")
    ]
    existing_sales = change.read_if_present(MERGED_SALES)
    to_insert = rows_to_insert(
        payments.filter("outcome = 'sold'"), existing_sales, ["payment_id"], dedup_order
    )
    order_by = [asc_nulls_last("status_dt"), "payment_id"]
    new_sales = add_global_row_number(
        to_insert, order_by, "sale_id", get_max_id(existing_sales, "sale_id")
    )
    unmigrated = payments.filter("outcome != 'sold'").withColumnRenamed(
        "outcome", "reason"
    )
    run_in_parallel(
        change.spark,
        lambda: change.append(
            MERGED_SALES, _build_merged_sales(new_sales, "status_dt")
        ),
        lambda: change.replace(UNMIGRATED_PAYMENTS, unmigrated),
    )


def with_buyers(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the `user_id` of each payment's order and an `outcome` of `sold` or `unknown_order`."""
    buyers = orders.selectExpr("order_id", "user_id", "'sold' AS outcome")
    return payments.join(buyers, "order_id", "left").fillna("unknown_order", "outcome")


def _get_pending_payments(change: Transaction, journal: DataFrame) -> DataFrame:
    """Return pending payment calls with buyers. For a small journal, only its orders are shuffled."""
    orders = semi_join(change.read(ORDERS), journal, ["order_id"])
    return with_buyers(get_pending_calls(change, journal, "add_payment"), orders)


def _get_max_id(change: Transaction, table: str, id_column: str) -> int:
    """Return the table's maximum ID and save it as a watermark so later scans skip older files."""
    watermark_key = f"{table} {id_column} reached"
    df = change.read_if_present(table)
    if df is not None and change.marks.get(watermark_key):
        df = df.filter(col(id_column) >= change.marks[watermark_key])
    change.marks[watermark_key] = get_max_id(df, id_column) or change.marks.get(
        watermark_key, 0
    )
    return change.marks[watermark_key]


def _assign_sale_ids(calls: DataFrame, last_id: int) -> tuple[DataFrame, DataFrame]:
    """Return the `sold` calls with a new `sale_id`, and all calls with a nullable `sale_id`."""
    is_sold = col("outcome") == "sold"
    sales = add_global_row_number(calls.filter(is_sold), CALL_ORDER, "sale_id", last_id)
    return sales, sales.unionByName(calls.filter(~is_sold), allowMissingColumns=True)


def _merged_outcome() -> Column:
    is_overflow = (
        isnotnull("payment_sum") & col("payment_sum").try_cast(AMOUNT).isNull()
    )
    return coalesce(first_matching_label({"amount_too_large": is_overflow}), "outcome")


def _build_merged_sales(sales: DataFrame, timestamp_column: str) -> DataFrame:
    amount = col("payment_sum").cast(AMOUNT).alias("amount")
    return sales.select(
        "sale_id",
        "payment_id",
        "order_id",
        col(timestamp_column).alias("sale_dt"),
        "user_id",
        amount,
    )


def _validate_new_ids(
    change: Transaction, table: str, id_column: str, last_id: int
) -> None:
    """Check that IDs above `last_id` are unique. Older files cannot conflict and are skipped."""
    new_rows_by_table = {table: change.read(table).filter(col(id_column) > last_id)}
    validate(new_rows_by_table.get, {table: TableConstraints([id_column])})
