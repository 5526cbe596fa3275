"""Pay out unpaid hours for completed months, ensuring that no hour is paid twice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, trunc, when, zeroifnull

from tallyhall.functions.dates import month_bounds
from tallyhall.operators.merge import update_where
from tallyhall.plans.payroll.reports import weighted_hours
from tallyhall.plans.payroll.routines import EMPLOYEES, WORK_LOGS
from tallyhall.session import run_in_parallel
from tallyhall.sources.scratch import materialize
from tallyhall.sources.warehouse import Snapshot, Warehouse

PAYOUTS = "payroll.payouts"

# Employee-months that the latest payout run left unpaid because the rate or hours were missing.
WITHHELD_PAYOUTS = "payroll.withheld_payouts"

_EMPLOYEE_MONTH_KEY = ["employee_id", "pay_month"]


def pay_out(spark: SparkSession, warehouse_dir: str, last_month: date) -> Warehouse:
    """Pay all unpaid, approved work logs through the end of `last_month` and mark them paid.

    Reads only the committed payroll tables. Late-arriving logs for an already paid month get an
    additional payout, with overtime calculated over the whole month.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.change() as txn:
        stored_logs = txn.read(WORK_LOGS)
        logs = stored_logs.withColumn("pay_month", trunc("work_date", "month"))
        is_unpaid_approved = ~col("is_paid") & ~col("required_review")
        is_payable = is_unpaid_approved & (
            col("work_date") <= month_bounds(last_month)[1]
        )
        due_payouts = _compute_due_payouts(
            logs.filter(is_payable), txn.read(EMPLOYEES), txn.read_if_present(PAYOUTS)
        )
        due_payouts = materialize(due_payouts, "payouts")
        new_payouts = due_payouts.filter("salary IS NOT NULL")
        updated_logs = logs.join(
            new_payouts.select(*_EMPLOYEE_MONTH_KEY, "salary"),
            _EMPLOYEE_MONTH_KEY,
            "left",
        )
        updated_logs = update_where(
            updated_logs, is_payable & isnotnull("salary"), is_paid=lit(True)
        )
        writes = [
            lambda: txn.append(PAYOUTS, new_payouts),
            lambda: txn.replace(WITHHELD_PAYOUTS, due_payouts.filter("salary IS NULL")),
        ]
        if not new_payouts.isEmpty():
            writes.append(
                lambda: txn.replace(WORK_LOGS, updated_logs.select(stored_logs.columns))
            )
        run_in_parallel(spark, *writes)
    return warehouse


def read_payouts(snapshot: Snapshot) -> DataFrame:
    """Read all payouts to date, including those currently withheld."""
    return snapshot.read(PAYOUTS).unionByName(snapshot.read(WITHHELD_PAYOUTS))


def _compute_due_payouts(
    payable_logs: DataFrame, employees: DataFrame, payouts: DataFrame | None
) -> DataFrame:
    agg_exprs = F.sum("work_hours").alias("worked_hours"), count("*").alias("logs")
    monthly_totals = payable_logs.groupBy(*_EMPLOYEE_MONTH_KEY).agg(*agg_exprs)
    paid_hours = lit(0)
    if payouts is not None:
        paid_totals = payouts.groupBy(*_EMPLOYEE_MONTH_KEY).agg(
            F.sum("worked_hours").alias("paid_hours")
        )
        monthly_totals = monthly_totals.join(paid_totals, _EMPLOYEE_MONTH_KEY, "left")
        paid_hours = zeroifnull("paid_hours")
    owed_hours = weighted_hours(paid_hours + col("worked_hours")) - weighted_hours(
        paid_hours
    )
    salary = (owed_hours * col("rate")).cast("decimal(38,2)")
    return monthly_totals.join(employees, "employee_id").select(
        *_EMPLOYEE_MONTH_KEY,
        "employee_name",
        "worked_hours",
        salary.alias("salary"),
        when(salary.isNull(), 0).otherwise(col("logs")).alias("logs_paid"),
    )
