"""Business rules for timesheet entries and project closures, applied to batches of calls.

Only a project's first closure takes effect, and an entry's order matters only relative to that
closure. Calls can therefore be processed in parallel, with the same result as processing in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    to_date,
    when,
)

from tallyhall.functions.conditions import first_matching_label
from tallyhall.operators.merge import update_where
from tallyhall.operators.ranking import first_per_group
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.plans.journal import ROUTINE_ARGUMENTS, CALL_ORDER, call_sort_key
from tallyhall.sources.scratch import materialize

# Timesheet limits: the valid range of hours per entry, and the thresholds that trigger a review.
MIN_HOURS, MAX_HOURS = 1, 24
REVIEW_THRESHOLD_HOURS = 16
REVIEW_THRESHOLD_DAYS = 7

# Closure bonus: the share of unspent hours that is paid out, and the cap per worker.
BONUS_SHARE = 0.75
MAX_BONUS_HOURS = 16

ENTRY_REJECTION_REASONS = ("project_closed", "bad_hours")
CLOSURE_REJECTION_REASONS = ("already_closed",)


def validate_entries(
    calls: DataFrame, projects: DataFrame, closures: DataFrame | None = None
) -> DataFrame:
    """Add each entry's `outcome`, and `required_review` if it is logged.

    Entries made after their project's closure in `closures` (from `validate_closures`) are
    rejected. A null or an unknown id never causes an entry to be rejected or flagged.
    """
    project_states = projects.select("project_id", "is_active")
    is_closed = ~col("is_active")
    if closures is not None:
        cutoffs = _filter_successful_closures(closures).select(
            "project_id", call_sort_key().alias("closed_by")
        )
        project_states = project_states.join(cutoffs, "project_id", "left")
        is_closed |= col("closed_by") < call_sort_key()
    hours = col("work_hours")
    days_ago = datediff("called_at", "work_date")
    outcome = first_matching_label(
        {
            "project_closed": is_closed,
            "bad_hours": ~hours.between(MIN_HOURS, MAX_HOURS),
        },
        "logged",
    )
    requires_review = (hours > REVIEW_THRESHOLD_HOURS) | ~days_ago.between(
        0, REVIEW_THRESHOLD_DAYS
    )
    return join_skewed_to_aggregate(calls, project_states, "project_id", "left").select(
        *calls.columns,
        outcome.alias("outcome"),
        when(outcome == "logged", requires_review.eqNullSafe(True)).alias(
            "required_review"
        ),
    )


def validate_closures(calls: DataFrame, projects: DataFrame) -> DataFrame:
    """Add each closure's `outcome` and its project's `estimated_time`."""
    first_calls = first_per_group(calls, ["project_id"], CALL_ORDER)
    matched_projects = projects.join(
        first_calls.selectExpr("project_id", "call_id AS first_call"), "project_id"
    )
    failure_conditions = {
        "unknown_project": isnull("first_call"),
        "already_closed": expr("NOT is_active OR call_id != first_call"),
    }
    return join_skewed_to_aggregate(
        calls, matched_projects, "project_id", "left"
    ).select(
        *calls.columns,
        first_matching_label(failure_conditions, "closed").alias("outcome"),
        "estimated_time",
    )


def apply_project_closures(projects: DataFrame, closures: DataFrame) -> DataFrame:
    """Return the project table with successfully closed projects marked inactive."""
    joined = projects.join(
        _filter_successful_closures(closures).select("project_id", "call_id"),
        "project_id",
        "left",
    )
    return update_where(joined, isnotnull("call_id"), is_active=lit(False)).drop(
        "call_id"
    )


def calculate_bonuses(closures: DataFrame, logs: DataFrame) -> DataFrame:
    """Calculate `bonus_hours` (possibly 0) for each worker on a project closed within budget."""
    employee_hours = logs.groupBy("project_id", "employee_id").agg(
        F.sum("work_hours").alias("hours")
    )
    teams = materialize(
        employee_hours.join(_filter_successful_closures(closures), "project_id"),
        "teams",
    )
    bonus_pool = F.round((col("estimated_time") - col("spent")) * BONUS_SHARE)
    bonus_per_worker = least(floor(bonus_pool / col("workers")), lit(MAX_BONUS_HOURS))
    closure_bonuses = (
        teams.groupBy("call_id", "estimated_time")
        .agg(F.sum("hours").alias("spent"), count("employee_id").alias("workers"))
        .filter("spent != 0 AND spent <= estimated_time AND workers > 0")
        .select("call_id", bonus_per_worker.cast("int").alias("bonus_hours"))
    )
    bonuses = teams.filter("employee_id IS NOT NULL").join(closure_bonuses, "call_id")
    work_date = to_date("called_at").alias("work_date")
    return bonuses.select(
        "call_id", "project_id", "employee_id", work_date, "bonus_hours"
    )


def build_entry_logs(entries: DataFrame) -> DataFrame:
    """Build unpaid work logs from the entries that passed validation."""
    logged = entries.filter("outcome = 'logged'")
    return logged.selectExpr(
        *ROUTINE_ARGUMENTS["log_work"], "required_review", "false AS is_paid"
    )


def build_bonus_logs(bonuses: DataFrame) -> DataFrame:
    """Build unpaid work logs from bonuses."""
    flags = ["false AS required_review", "false AS is_paid"]
    hours = "bonus_hours AS work_hours"
    return bonuses.selectExpr("employee_id", "project_id", "work_date", hours, *flags)


def find_out_of_order_projects(
    entries: DataFrame | None, closures: DataFrame
) -> DataFrame:
    """Return projects where a call's outcome contradicts its order relative to the closure."""
    calls = closures.select("project_id", *CALL_ORDER, "outcome")
    if entries is not None:
        calls = calls.unionByName(entries.select(calls.columns))
    cutoffs = _filter_successful_closures(closures).select(
        "project_id", call_sort_key().alias("closed_by")
    )
    rejected_as_closed = col("outcome").isin("project_closed", "already_closed")
    out_of_order = calls.join(cutoffs, "project_id").filter(
        rejected_as_closed != (call_sort_key() > col("closed_by"))
    )
    return out_of_order.select("project_id").distinct()


def _filter_successful_closures(closures: DataFrame) -> DataFrame:
    return closures.filter("outcome = 'closed'")
