"""End-to-end payroll runs, from an input directory to published tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhall.functions.dates import month_bounds
from tallyhall.operators.merge import union_all
from tallyhall.plans.journal import JOURNAL, receipts_of
from tallyhall.plans.payroll import reports, routines
from tallyhall.plans.payroll.routines import EMPLOYEES, WORK_LOGS
from tallyhall.session import run_in_parallel
from tallyhall.sources.warehouse import Snapshot, Warehouse

SALARIES = "payroll.salaries"

ROUTINES = (
    "log_work",
    "close_project",
    "save_employee",
    "update_employees_rate",
    "indexing_salary",
)


def month_end(
    spark: SparkSession, input_dir: str, output_dir: str, month: date
) -> Warehouse:
    """Apply pending entries and closures, then write salaries for the month containing `month`."""
    first_day, last_day = month_bounds(month)
    warehouse = Warehouse(spark, output_dir, input_dir)
    with warehouse.change() as txn:
        routines.close_projects(txn, txn.read(JOURNAL), with_entries=True)
        salaries = reports.compute_salaries(
            txn.read(EMPLOYEES), txn.read(WORK_LOGS), first_day, last_day
        )
        txn.replace_partitions(
            SALARIES, salaries.withColumn("month", lit(first_day)), ["month"]
        )
    return warehouse


def replay_journal(spark: SparkSession, input_dir: str, output_dir: str) -> Warehouse:
    """Apply all pending payroll calls, preserving call order across runs.

    Timesheets and rates share no tables, so they are processed in parallel.
    """
    warehouse = Warehouse(spark, output_dir, input_dir)
    with warehouse.change() as txn:
        journal = txn.read(JOURNAL)
        run_in_parallel(
            spark,
            lambda: routines.replay_rates(txn, journal),
            lambda: routines.close_projects(txn, journal, with_entries=True),
        )
    return warehouse


def get_call_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every payroll call processed by `replay_journal`, with its outcome."""
    return union_all(
        snapshot.read(receipts_of(routine)).select(
            "call_id", "called_at", lit(routine).alias("proc_name"), "outcome"
        )
        for routine in ROUTINES
    )
