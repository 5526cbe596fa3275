"""Hourly rate history: one seed entry per employee, then one entry each time the rate changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date

from tallyhall.functions.dates import midnight
from tallyhall.operators.ordering import (
    get_max_id,
    add_global_row_number,
    add_lag_per_key,
)
from tallyhall.plans.journal import CALL_ORDER
from tallyhall.plans.payroll.rate_steps import STEP_ORDER
from tallyhall.plans.payroll.rates import filter_applied_calls

# Company founding date, used as the effective date of the initial employees' rates.
FOUNDED_ON = date(2020, 12, 26)

ENTRY_COLUMNS = ["employee_id", "call_id", "rate", "from_date"]


def build_seed_entries(employees: DataFrame) -> DataFrame:
    """Build seed entries from current rates. Their null call columns sort before all calls."""
    return employees.select(
        "employee_id",
        "rate",
        lit(None).cast("timestamp_ntz").alias("called_at"),
        lit(None).cast("bigint").alias("call_id"),
        lit(FOUNDED_ON).alias("from_date"),
    )


def build_entries_from_saves(saves: DataFrame) -> DataFrame:
    """Build a candidate history entry per employee save, to be recorded if the rate changed."""
    valid_saves = saves.filter("employee_id IS NOT NULL")
    return valid_saves.select("employee_id", "rate", *CALL_ORDER, _call_date())


def with_old_rate(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and add `old_rate` from the employee's previous entry, if any."""
    return add_lag_per_key(entries, "employee_id", CALL_ORDER, "rate", "old_rate")


def derive_rate_changes_from_saves(employees: DataFrame, saves: DataFrame) -> DataFrame:
    """Derive rate changes from validated saves only. Saves overwrite, so no fold is needed."""
    entries = with_old_rate(
        build_seed_entries(employees).unionByName(
            build_entries_from_saves(filter_applied_calls(saves))
        )
    )
    return entries.filter("call_id IS NOT NULL").selectExpr(
        "employee_id", *CALL_ORDER, "0 AS position", "old_rate", "rate AS new_rate"
    )


def diff_employee_rates(
    before: DataFrame, after: DataFrame, effective_date: date
) -> DataFrame:
    """Compare two employee snapshots and return rate change records dated `effective_date`.

    This captures edits made outside the journal. Deleted employees produce no record.
    """
    old_rates = before.selectExpr("employee_id", "rate AS old_rate")
    return after.join(old_rates, "employee_id", "left").select(
        "employee_id",
        midnight(effective_date).alias("called_at"),
        lit(None).cast("bigint").alias("call_id"),
        lit(0).alias("position"),
        "old_rate",
        col("rate").alias("new_rate"),
    )


def build_seed_history(employees: DataFrame) -> DataFrame:
    """Build the initial rows of the rate history table."""
    entries = build_seed_entries(
        employees.withColumn("rate", col("rate").cast("bigint"))
    )
    return add_global_row_number(entries, ["employee_id"], "history_id").select(
        "history_id", *ENTRY_COLUMNS
    )


def build_new_history_rows(history: DataFrame, change_records: DataFrame) -> DataFrame:
    """Build history rows for changed rates, with IDs continuing from the maximum in step order."""
    changed = change_records.filter("new_rate IS DISTINCT FROM old_rate")
    order_by = [*STEP_ORDER, "employee_id"]
    numbered = add_global_row_number(
        changed, order_by, "history_id", get_max_id(history, "history_id")
    )
    entries = numbered.select("*", col("new_rate").alias("rate"), _call_date())
    return entries.select("history_id", *ENTRY_COLUMNS)


def _call_date() -> Column:
    return to_date("called_at").alias("from_date")
