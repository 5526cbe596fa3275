"""Salary and project reports. Timesheet rows are not deduplicated."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    isnull,
    last,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tallyhall.functions.conditions import any_null
from tallyhall.functions.money import MONEY_TYPE
from tallyhall.operators.ranking import first_per_group, top_per_group
from tallyhall.plans.journal import CALL_ORDER
from tallyhall.plans.payroll.rates import indexed_rate
from tallyhall.plans.payroll.timesheets import REVIEW_THRESHOLD_HOURS

# Hours per pay period paid at the base rate, and the multiplier for hours beyond that.
REGULAR_HOURS = 160
OVERTIME_FACTOR = Decimal("1.25")


def weighted_hours(hours: Column) -> Column:
    """Return a pay period's hours with overtime weighted by `OVERTIME_FACTOR`."""
    return hours + greatest(hours - REGULAR_HOURS, lit(0)) * (OVERTIME_FACTOR - 1)


def compute_salaries(
    employees: DataFrame, logs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each employee's payable hours and salary for a period at their current rate."""
    hours = col("worked_hours")
    salary = weighted_hours(hours) * col("rate")
    return (
        _filter_payable_logs(logs, start_date, end_date)
        .groupBy("employee_id")
        .agg(F.sum("work_hours").alias("worked_hours"))
        .join(employees, "employee_id")
        .select(
            "employee_id",
            "employee_name",
            hours,
            salary.cast(MONEY_TYPE).alias("salary"),
        )
    )


def compute_pay_at_historical_rates(
    employees: DataFrame,
    logs: DataFrame,
    saves: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute pay for a period's payable hours at the rate saved as of the end of each work day.

    Hours and saves are each reduced to one row per employee and day before the union, so the
    window that forward-fills rates is bounded by the length of the period.
    """
    daily_hours = (
        _filter_payable_logs(logs, start_date, end_date)
        .filter("work_hours IS NOT NULL")
        .groupBy("employee_id", col("work_date").alias("day"))
        .agg(F.sum("work_hours").alias("hours"))
    )
    dated_saves = saves.withColumn(
        "day", greatest(to_date("called_at"), lit(start_date))
    )
    daily_rates = first_per_group(
        dated_saves.filter(col("day") <= end_date),
        ["employee_id", "day"],
        list(map(desc, CALL_ORDER)),
    ).select("employee_id", "day", struct("rate").alias("saved"))
    employee_window = Window.partitionBy("employee_id").orderBy("day")
    rate = when(isnull("saved"), col("rate")).otherwise(col("saved.rate"))
    return (
        daily_hours.unionByName(daily_rates, allowMissingColumns=True)
        .withColumn("saved", last("saved", ignorenulls=True).over(employee_window))
        .filter("hours IS NOT NULL")
        .join(employees, "employee_id")
        .groupBy("employee_id")
        .agg(
            F.sum("hours").alias("worked_hours"),
            F.sum(when(rate.isNull(), col("hours")).otherwise(0)).alias(
                "unrated_hours"
            ),
            F.sum(col("hours") * zeroifnull(rate)).alias("base_pay"),
        )
    )


def best_project_workers(employees: DataFrame, logs: DataFrame, n: int) -> DataFrame:
    """Return the top `n` employee names per project by total hours. Null totals rank first."""
    total_hours = F.sum("work_hours").alias("work_hours")
    hours_by_name = (
        logs.filter("project_id IS NOT NULL")
        .groupBy("project_id", "employee_id")
        .agg(total_hours)
        .join(employees, "employee_id")
        .groupBy("project_id", "employee_name")
        .agg(total_hours)
    )
    order_by = [desc_nulls_first("work_hours"), asc_nulls_last("employee_name")]
    top_workers = top_per_group(hours_by_name, ["project_id"], order_by, n)
    return top_workers.select("project_id", "place", "employee_name", "work_hours")


def compute_budget_burn(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute each project's hours, team size and the date it first exceeded its estimate."""
    team_sizes = logs.groupBy("project_id").agg(
        count_distinct("employee_id").alias("workers")
    )
    # One row per project and day. Null dates sort last, so they never produce an overrun date.
    project_window = Window.partitionBy("project_id").orderBy(
        asc_nulls_last("work_date")
    )
    daily_hours = (
        logs.filter("work_hours IS NOT NULL")
        .groupBy("project_id", "work_date")
        .agg(F.sum("work_hours").alias("hours"))
        .withColumn("so_far", F.sum("hours").over(project_window))
    )
    spent_hours = zeroifnull(F.sum("hours"))
    budget_burn = (
        projects.join(daily_hours, "project_id", "left")
        .groupBy("project_id")
        .agg(
            spent_hours.alias("spent_hours"),
            (F.max("estimated_time") - spent_hours).alias("hours_left"),
            expr("min(work_date) FILTER (WHERE so_far > estimated_time)").alias(
                "overrun_date"
            ),
        )
    )
    with_team_size = budget_burn.join(team_sizes, "project_id", "left").fillna(
        0, "workers"
    )
    return with_team_size.select(
        "project_id", "spent_hours", "workers", "hours_left", "overrun_date"
    )


def find_days_over_hours_limit(logs: DataFrame) -> DataFrame:
    """Find days on which an employee's total hours exceed the per-entry review threshold.

    Entries are flagged individually, so a long day split across several entries bypasses review.
    """
    return (
        logs.filter(~any_null("employee_id", "work_date"))
        .groupBy("employee_id", "work_date")
        .agg(
            F.sum("work_hours").alias("work_hours"),
            count("*").alias("entries"),
            count_if("required_review").alias("flagged_entries"),
        )
        .filter(col("work_hours") > REVIEW_THRESHOLD_HOURS)
    )


def compute_indexation_shortfall(employees: DataFrame, pct: int) -> DataFrame:
    """Compare each employee's indexed rate with the exact rate computed without truncation."""
    return employees.select(
        "employee_id",
        indexed_rate(employees, pct).alias("new_rate"),
        indexed_rate(employees, pct, exact=True).alias("exact_rate"),
    ).withColumn("shortfall", col("exact_rate") - col("new_rate"))


def _filter_payable_logs(
    logs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    period_logs = logs.filter(col("work_date").between(start_date, end_date))
    return period_logs.filter("is_paid = false AND required_review = false")
