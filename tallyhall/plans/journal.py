"""Exactly-once processing of the journal of calls to write routines.

The journal may deliver a call more than once. For each processed call, a job writes a receipt
with its `outcome`, committed in the same transaction as the call's effects. On a rerun, restart
or redelivery, calls that already have a receipt are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tallyhall.operators.merge import filter_new_rows
from tallyhall.sources.warehouse import Snapshot

JOURNAL = "procedure_calls"

# Calls are applied in this order, regardless of arrival order.
CALL_ORDER = ["called_at", "call_id"]

# Maps each routine to the journal columns that hold its arguments.
ROUTINE_ARGUMENTS = {
    "log_work": ["employee_id", "project_id", "work_date", "work_hours"],
    "close_project": ["project_id"],
    "save_employee": ["employee_id", "employee_name", "rate"],
    "update_employees_rate": ["rate_changes"],
    "indexing_salary": ["index_pct"],
    "place_order": [
        "user_id",
        "device_type",
        "city_id",
        "total_cost",
        "discount",
        "final_cost",
    ],
    "add_payment": ["order_id", "payment_sum"],
}


def get_distinct_calls(journal: DataFrame, routine: str) -> DataFrame:
    """Return a routine's deduplicated calls with their ID, timestamp and arguments."""
    calls = journal.filter(col("proc_name") == routine)
    return calls.select("call_id", "called_at", *ROUTINE_ARGUMENTS[routine]).distinct()


def get_pending_calls(
    snapshot: Snapshot, journal: DataFrame, routine: str
) -> DataFrame:
    """Return a routine's deduplicated calls that have no receipt yet."""
    receipts = snapshot.read_if_present(receipts_of(routine))
    return filter_new_rows(get_distinct_calls(journal, routine), receipts, ["call_id"])


def receipts_of(routine: str) -> str:
    """Return the name of a routine's receipts table, which has one row per processed call."""
    return f"receipts.{routine}"


def rejections_of(routine: str) -> str:
    """Return the name of a routine's rejected calls table."""
    return f"rejected.{routine}"


def get_rejected_calls(
    receipts: DataFrame, routine: str, reasons: Sequence[str]
) -> DataFrame:
    """Return calls whose outcome is in `reasons`, with their arguments and rejection `reason`."""
    rejected = receipts.filter(col("outcome").isin(*reasons))
    return rejected.selectExpr(
        "call_id", "called_at", *ROUTINE_ARGUMENTS[routine], "outcome AS reason"
    )


def call_sort_key() -> Column:
    """Return a struct that sorts calls in the order they are applied."""
    return struct(*CALL_ORDER)
