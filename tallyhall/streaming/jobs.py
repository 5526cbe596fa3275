"""Micro-batch handlers for each stream.

Late and duplicate rows may arrive after any delay, and none may be dropped for being late. The
jobs therefore use no watermarks and keep their state in committed tables. Apart from sequential
IDs, results are independent of row order and batch boundaries, and batch replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from tallyhall.functions.money import sum_money
from tallyhall.operators.merge import anti_join, semi_join
from tallyhall.operators.ranking import first_per_group
from tallyhall.plans.activity.stores import add_actions
from tallyhall.plans.delivery.routines import SALES, STATUSES, add_payments
from tallyhall.plans.delivery.statuses import status_sort_key, is_paid_status
from tallyhall.plans.journal import JOURNAL
from tallyhall.plans.payroll import history, routines
from tallyhall.sources.warehouse import Transaction, Snapshot, Warehouse
from tallyhall.streaming.feeds import Feed

CURRENT_STATUSES = "delivery.current_statuses"
PROJECT_COUNTS = "payroll.project_entry_counts"
RATE_LOG = "payroll.rate_log"

_COUNT_COLUMNS = ["logged", "flagged", "rejected", "logged_hours"]


def track_order_statuses(change: Transaction, statuses: DataFrame) -> None:
    """Merge status events into each order's latest status and paid flag.

    Each batch appends one row per order in that batch. An order's rows are merged on read and
    whenever the table's recent writes are compacted.
    """
    states = statuses.filter("order_id IS NOT NULL").select(
        "order_id", status_sort_key().alias("latest"), is_paid_status().alias("is_paid")
    )
    change.append(CURRENT_STATUSES, _merge_states(states))
    change.merge_recent_writes(CURRENT_STATUSES, _merge_states)


def current_statuses(tables: Snapshot) -> DataFrame:
    """Return each order's latest status and paid flag, as maintained by `track_order_statuses`."""
    states = _merge_states(tables.read(CURRENT_STATUSES))
    return states.select("order_id", "latest.status_id", "latest.status_dt", "is_paid")


def sales_per_user(tables: Snapshot) -> DataFrame:
    """Return the sale count, total amount and latest sale timestamp for each user."""
    sales = tables.read(SALES)
    return sales.groupBy("user_id").agg(
        count("*").alias("sale_count"),
        sum_money("sale_sum").alias("amount_total"),
        F.max("sale_dt").alias("last_sale_dt"),
    )


def record_work(change: Transaction, journal: DataFrame) -> None:
    """Log or reject new timesheet entries and update the per-project counts."""
    outcomes = routines.log_work(change, journal)
    is_logged = col("outcome") == "logged"
    batch_counts = outcomes.groupBy("project_id").agg(
        count_if(is_logged).alias("logged"),
        count_if("required_review").alias("flagged"),
        count_if(~is_logged).alias("rejected"),
        zeroifnull(F.sum(when(is_logged, col("work_hours")))).alias("logged_hours"),
    )
    change.append(PROJECT_COUNTS, batch_counts)
    change.merge_recent_writes(PROJECT_COUNTS, _merge_counts)


def project_counts(tables: Snapshot) -> DataFrame:
    """Return each project's entry counts and hours, summed over all `record_work` batches."""
    return _merge_counts(tables.read(PROJECT_COUNTS))


def track_rates(change: Transaction, journal: DataFrame) -> None:
    """Merge new `save_employee` calls into the rate history in event order.

    Every save is stored, with `is_entry` set if it changed the rate, because a late-arriving save
    can alter whether the next one counts as a change. Only employees in the batch are recomputed,
    and only new saves and changed flags are appended, under a higher `revision`.
    """
    revision = lit(change.version).cast("bigint").alias("revision")
    if RATE_LOG not in change.names:
        seeds = history.build_seed_entries(change.read(routines.EMPLOYEES))
        change.replace(
            RATE_LOG, seeds.select("*", lit(True).alias("is_entry"), revision)
        )
    saves = history.build_entries_from_saves(
        journal.filter("proc_name = 'save_employee'")
    )
    existing = _get_latest_revisions(
        semi_join(change.read(RATE_LOG), saves, ["employee_id"])
    )
    entries = history.with_old_rate(existing.select(saves.columns).unionByName(saves))
    flagged = entries.filter("call_id IS NOT NULL").selectExpr(
        *saves.columns, "rate IS DISTINCT FROM old_rate AS is_entry"
    )
    change.append(
        RATE_LOG,
        anti_join(flagged, existing, ["call_id", "is_entry"]).select("*", revision),
    )
    change.merge_recent_writes(RATE_LOG, _get_latest_revisions)


def rate_history(tables: Snapshot) -> DataFrame:
    """Return the rate history entries maintained by `track_rates`."""
    return (
        _get_latest_revisions(tables.read(RATE_LOG))
        .filter("is_entry")
        .select(*history.ENTRY_COLUMNS)
    )


def _merge_states(states: DataFrame) -> DataFrame:
    agg_exprs = F.max("latest").alias("latest"), bool_or("is_paid").alias("is_paid")
    return states.groupBy("order_id").agg(*agg_exprs)


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("project_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _get_latest_revisions(log: DataFrame) -> DataFrame:
    return first_per_group(log, ["employee_id", "call_id"], [desc("revision")])


# Maps each stream name to its source table and micro-batch handler.
STREAMS = {
    "user-logs": ("user_logs", add_actions),
    "order-statuses": (STATUSES, track_order_statuses),
    "payments": (JOURNAL, add_payments),
    "timesheets": (JOURNAL, record_work),
    "rate-history": (JOURNAL, track_rates),
}


def run_stream(
    spark: SparkSession,
    name: str,
    feed_dir: str,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = 1000,
    every: str = "",
) -> Warehouse:
    """Run a stream over a landing directory, resuming from its last checkpoint.

    The name is user-logs, order-statuses, payments, timesheets or rate-history. The stream stops
    once it has caught up, unless given a trigger interval such as "1 minute".
    """
    table, job = STREAMS[name]
    warehouse = Warehouse(spark, output_dir, input_dir)
    Feed(table, feed_dir, files_per_batch).start(
        warehouse, name, job, every
    ).awaitTermination()
    return warehouse
