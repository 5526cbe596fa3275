"""Queries that backfill each stream by replaying a stored table in micro-batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.functions.dates import midnight
from tallyhall.plans.activity import stores
from tallyhall.plans.delivery import routines
from tallyhall.plans.journal import JOURNAL
from tallyhall.sources.warehouse import Transaction, Snapshot, Warehouse
from tallyhall.streaming import jobs
from tallyhall.streaming.feeds import table_as_feed

BACKFILL_BATCHES = 3


def stream_user_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append user activity events to the quarter-partitioned table exactly once."""
    return _run_backfill(spark, input_dir, "user-logs").read(stores.LOGS_BY_QUARTER)


def stream_rate_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain the rate history from `save_employee` calls, recording only rate changes."""
    return jobs.rate_history(_run_backfill(spark, input_dir, "rate-history"))


def stream_order_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain each order's current status and paid flag from status events."""
    return jobs.current_statuses(_run_backfill(spark, input_dir, "order-statuses"))


def stream_add_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Record each payment request as a sale exactly once, and aggregate sales per user."""
    return jobs.sales_per_user(_run_backfill(spark, input_dir, "payments"))


def stream_log_work(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate timesheet entries as they arrive, and count them per project."""
    return jobs.project_counts(_run_backfill(spark, input_dir, "timesheets"))


def delivery_order_ledger(
    spark: SparkSession, input_dir: str, *, streamed_before: date = date(2022, 1, 16)
) -> DataFrame:
    """Apply streaming and batch requests to a single ledger, and report payments per order."""
    warehouse = Warehouse.temporary(spark, input_dir)
    with warehouse.change() as txn:
        routines.place_orders(txn, txn.read(JOURNAL))

    def add_payments_before_cutoff(txn: Transaction, calls: DataFrame) -> None:
        routines.add_payments(
            txn, calls.filter(col("called_at") < midnight(streamed_before))
        )

    feed = table_as_feed(spark, input_dir, JOURNAL, BACKFILL_BATCHES)
    feed.start(warehouse, "payments", add_payments_before_cutoff).awaitTermination()
    routines.apply_requests(spark, input_dir, warehouse.location)
    return routines.order_ledger(spark, warehouse.location)


def _run_backfill(spark: SparkSession, input_dir: str, name: str) -> Snapshot:
    table, job = jobs.STREAMS[name]
    warehouse = Warehouse.temporary(spark, input_dir)
    feed = table_as_feed(spark, input_dir, table, BACKFILL_BATCHES)
    feed.start(warehouse, name, job).awaitTermination()
    return warehouse.snapshot()
