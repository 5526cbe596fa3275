"""Payroll job entry points. Each runs on an input directory and provides default arguments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, struct, zeroifnull

from tallyhall.functions.conditions import first_matching_label
from tallyhall.functions.dates import month_bounds
from tallyhall.operators.ordering import add_row_number_per_key
from tallyhall.plans.journal import JOURNAL, receipts_of
from tallyhall.plans.payroll import payouts, rates, reports, routines, runs
from tallyhall.plans.payroll.routines import (
    BONUSES,
    EMPLOYEES,
    PROJECTS,
    RATE_HISTORY,
    WORK_LOGS,
)
from tallyhall.sources.scratch import scratch_path
from tallyhall.sources.tables import read_table, read_tables
from tallyhall.sources.warehouse import Warehouse

# Default pay month and payment date.
PAY_MONTH = date(2023, 10, 1)
PAY_DAY = date(2023, 11, 5)


def payroll_month_end(
    spark: SparkSession, input_dir: str, *, month: date = PAY_MONTH
) -> DataFrame:
    """Process timesheet entries and project closures in order, then compute a month's salaries."""
    warehouse = runs.month_end(spark, input_dir, scratch_path(spark, "payroll"), month)
    return warehouse.read(runs.SALARIES).select("employee_id", "worked_hours", "salary")


def payroll_call_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay all payroll calls in the journal and return each call's outcome."""
    warehouse = runs.replay_journal(spark, input_dir, scratch_path(spark, "payroll"))
    return runs.get_call_outcomes(warehouse.snapshot())


def payroll_payout(
    spark: SparkSession, input_dir: str, *, month: date = PAY_MONTH
) -> DataFrame:
    """Replay the journal, pay all payable hours through `month` and return the payouts."""
    warehouse = runs.replay_journal(spark, input_dir, scratch_path(spark, "payroll"))
    return payouts.read_payouts(
        payouts.pay_out(spark, warehouse.location, month).snapshot()
    )


def payroll_rate_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay hires, percentage changes and indexations; return final rates and change counts."""
    with Warehouse.temporary(spark, input_dir).change() as txn:
        routines.replay_rates(txn, txn.read(JOURNAL))
    counts = (
        txn.read(RATE_HISTORY)
        .groupBy("employee_id")
        .agg(count("call_id").alias("count"))
    )
    final_rates = txn.read(EMPLOYEES).join(counts, "employee_id", "left")
    return final_rates.select(
        "employee_id", "rate", zeroifnull("count").alias("history_rows")
    )


def update_employees_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply JSON batches of percentage changes and return each employee's old and new rate."""
    with Warehouse.temporary(spark, input_dir).change() as txn:
        before = txn.read(EMPLOYEES)
        routines.update_rates(txn, txn.read(JOURNAL), keep_history=False)
    steps = rates.build_rate_steps(txn.read(receipts_of("update_employees_rate")))
    counts = steps.groupBy("employee_id").agg(count("*").alias("changes_applied"))
    rate_comparison = _join_old_and_new_rates(before, txn.read(EMPLOYEES))
    return rate_comparison.join(counts, "employee_id", "left").fillna(
        0, "changes_applied"
    )


def indexing_salary(spark: SparkSession, input_dir: str, *, pct: int = 22) -> DataFrame:
    """Raise all rates by `pct` percent, with an extra increase for rates below the mean."""
    with Warehouse.temporary(spark, input_dir).change() as txn:
        before = txn.read(EMPLOYEES)
        routines.index_rates(txn, pct, PAY_DAY, keep_history=False)
    return _join_old_and_new_rates(before, txn.read(EMPLOYEES))


def indexation_shortfall(
    spark: SparkSession, input_dir: str, *, pct: int = 22
) -> DataFrame:
    """Compute each employee's shortfall from truncating rates to hundreds before indexation."""
    return reports.compute_indexation_shortfall(
        read_table(spark, input_dir, EMPLOYEES), pct
    )


def capture_rate_changes(
    spark: SparkSession, input_dir: str, *, pct: int = 22
) -> DataFrame:
    """Raise all rates outside the journal and append a history entry for each changed rate."""
    with Warehouse.temporary(spark, input_dir).change() as txn:
        routines.index_rates(txn, pct, PAY_DAY)
    return txn.read(RATE_HISTORY).drop("call_id")


def employees_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert hires and edits, and label each employee as inserted, updated or unchanged."""
    with Warehouse.temporary(spark, input_dir).change() as txn:
        before = txn.read(EMPLOYEES)
        routines.save_employees(txn, txn.read(JOURNAL), keep_history=False)
    attributes = struct("employee_name", "rate")
    change_conditions = {"inserted": isnull("old"), "updated": col("old") != attributes}
    return (
        txn.read(EMPLOYEES)
        .join(
            before.select("employee_id", attributes.alias("old")), "employee_id", "left"
        )
        .select(
            *before.columns,
            first_matching_label(change_conditions, "unchanged").alias("change_kind"),
        )
    )


def employee_rate_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seed the rate history, then record every hire and rate change from `save_employee` calls."""
    with Warehouse.temporary(spark, input_dir).change() as txn:
        routines.save_employees(txn, txn.read(JOURNAL))
    entries = add_row_number_per_key(
        txn.read(RATE_HISTORY), "employee_id", ["history_id"], "entry_no"
    )
    int_columns = [col(name).cast("int") for name in ("entry_no", "rate")]
    return entries.select("history_id", "employee_id", *int_columns, "from_date")


def log_work(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate timesheet entries, append the valid ones and return each entry's outcome."""
    with Warehouse.temporary(spark, input_dir).change() as txn:
        return routines.log_work(txn, txn.read(JOURNAL)).drop("called_at")


def close_project(spark: SparkSession, input_dir: str) -> DataFrame:
    """Process project closure requests and return each request's outcome and bonus logs."""
    with Warehouse.temporary(spark, input_dir).change() as txn:
        routines.close_projects(txn, txn.read(JOURNAL))
    calls = txn.read(receipts_of("close_project")).select(
        "call_id", "project_id", "outcome"
    )
    return calls.join(txn.read(BONUSES).drop("project_id"), "call_id", "left")


def calculate_month_salary(
    spark: SparkSession, input_dir: str, *, month: date = PAY_MONTH
) -> DataFrame:
    """Compute each employee's salary for a month's unpaid, approved hours, including overtime."""
    employees, logs = read_tables(spark, input_dir, EMPLOYEES, WORK_LOGS)
    return reports.compute_salaries(employees, logs, *month_bounds(month))


def salary_at_historical_rates(
    spark: SparkSession, input_dir: str, *, month: date = PAY_MONTH
) -> DataFrame:
    """Compute pay for a month's payable hours at each day's effective rate, for auditing."""
    employees, logs, journal = read_tables(
        spark, input_dir, EMPLOYEES, WORK_LOGS, JOURNAL
    )
    saves = journal.filter("proc_name = 'save_employee'")
    return reports.compute_pay_at_historical_rates(
        employees, logs, saves, *month_bounds(month)
    )


def best_project_workers(
    spark: SparkSession, input_dir: str, *, top: int = 3
) -> DataFrame:
    """Return the employees who logged the most hours on each project."""
    return reports.best_project_workers(
        *read_tables(spark, input_dir, EMPLOYEES, WORK_LOGS), top
    )


def project_budget_burn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each project's hours spent, team size and the date it first exceeded its estimate."""
    return reports.compute_budget_burn(
        *read_tables(spark, input_dir, PROJECTS, WORK_LOGS)
    )


def overlong_work_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days on which an employee's total hours exceed the per-entry review threshold."""
    return reports.find_days_over_hours_limit(read_table(spark, input_dir, WORK_LOGS))


def _join_old_and_new_rates(before: DataFrame, after: DataFrame) -> DataFrame:
    old_rates = before.selectExpr("employee_id", "rate AS old_rate")
    return old_rates.join(
        after.selectExpr("employee_id", "rate AS new_rate"), "employee_id"
    )
