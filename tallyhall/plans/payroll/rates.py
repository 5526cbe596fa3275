"""Business rules for hourly rate updates: employee saves, percentage changes and indexations.

A rate is truncated to hundreds before a percentage is applied, so 1250 plus 10% is 1320. A null
rate or percentage gives a null rate. If any rate would overflow bigint, the whole call is rejected.

Functions that track rates return *change records*: one row per applied step, with the call, the
step's `position` within it, the `employee_id`, the `old_rate` and the `new_rate`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    exists,
    isnull,
    lit,
    lower,
    pmod,
    posexplode,
    raise_error,
    struct,
    transform,
    when,
)

from tallyhall.functions import json_values
from tallyhall.functions.conditions import first_matching_label
from tallyhall.operators.folds import OrderedFold
from tallyhall.operators.merge import anti_join, union_all, upsert
from tallyhall.operators.ranking import first_per_group
from tallyhall.plans.journal import CALL_ORDER, call_sort_key
from tallyhall.plans.payroll import rate_steps
from tallyhall.plans.payroll.rate_steps import (
    STEP_ORDER,
    apply_pct_change,
    initial_state,
)

# Extra percentage points that an indexation adds to rates below the mean.
BELOW_MEAN_EXTRA_PCT = 2

OVERFLOW_REASON = "rate_overflow"
REJECTION_REASONS = (
    "not_a_json_array",
    "bad_element",
    "no_employee_id",
    OVERFLOW_REASON,
)


@dataclass(frozen=True)
class ReplayResult:
    """Final employee `rates`, their change records (`moves`) and any calls that `overflowed`."""

    rates: DataFrame
    moves: DataFrame
    overflowed: DataFrame | None = None


def assess_saves(calls: DataFrame) -> DataFrame:
    """Validate save calls and add `outcome`, rejecting those with a null `employee_id`."""
    rejection_rules = {"no_employee_id": isnull("employee_id")}
    return calls.withColumn("outcome", first_matching_label(rejection_rules, "applied"))


def assess_indexations(calls: DataFrame) -> DataFrame:
    """Add `outcome` to indexation calls, which always pass validation."""
    return calls.withColumn("outcome", lit("applied"))


def assess_rate_changes(calls: DataFrame) -> DataFrame:
    """Validate rate change calls, adding `outcome` and the parsed `elements` of applied calls.

    Validation is all-or-nothing per call: the payload must be a JSON array of objects, each with
    a string `employee_id` and a `rate_change` that is an integer, null or absent.
    """
    json_objects = transform(
        json_values.array_elements(json_values.parse("rate_changes")),
        lambda element: json_values.fields(element, "employee_id", "rate_change"),
    )

    def parse_element(element: Column) -> Column:
        employee_id = lower(json_values.text(element["employee_id"]))
        pct = json_values.number(element["rate_change"], "bigint")
        is_valid = employee_id.isNotNull() & (
            element["rate_change"].isNull() | pct.isNotNull()
        )
        return when(
            is_valid, struct(employee_id.alias("employee_id"), pct.alias("pct"))
        )

    rejection_rules = {
        "not_a_json_array": isnull("elements"),
        "bad_element": exists("elements", lambda element: element.isNull()),
    }
    parsed_calls = calls.withColumn("elements", transform(json_objects, parse_element))
    return parsed_calls.withColumn(
        "outcome", first_matching_label(rejection_rules, "applied")
    )


def filter_applied_calls(calls: DataFrame) -> DataFrame:
    """Return the validated calls that were not rejected."""
    return calls.filter("outcome = 'applied'")


def upsert_employees(employees: DataFrame, saves: DataFrame) -> DataFrame:
    """Upsert each employee's latest applied save. Nulls overwrite existing values."""
    latest_saves = first_per_group(
        filter_applied_calls(saves), ["employee_id"], [desc(c) for c in CALL_ORDER]
    )
    return upsert(employees, latest_saves.select(*employees.columns), ["employee_id"])


def indexed_rate(
    employees: DataFrame, pct: int | None, *, exact: bool = False
) -> Column:
    """Return each employee's `rate` after a company-wide raise of `pct` percent.

    With `exact`, the rate is not truncated to hundreds and the result is rounded to the nearest
    integer. The mean rate is computed eagerly, so reusing the expression does not recompute it.
    A rate that overflows bigint fails the job.
    """
    rate = col("rate")
    employee_pct = _indexation_pct(employees, pct)
    exact_rate = F.round(
        rate.cast("decimal(19,0)") * (employee_pct + 100).cast("decimal(11,0)") / 100
    )
    new_rate = exact_rate if exact else apply_pct_change(rate, employee_pct)
    bigint_rate = coalesce(
        new_rate.try_cast("bigint"), raise_error(lit(OVERFLOW_REASON))
    )
    return when(new_rate.isNotNull(), bigint_rate)


def replay_rate_calls(
    employees: DataFrame,
    pct_changes: DataFrame,
    saves: DataFrame | None = None,
    indexations: DataFrame | None = None,
) -> ReplayResult:
    """Apply validated percentage changes, validated saves and indexations in call order.

    Employees can be processed independently except at an indexation, which needs the mean rate
    at that point. Calls between two indexations are therefore folded for all employees in a batch.
    """
    steps = build_rate_steps(pct_changes, saves)
    fold = OrderedFold(
        "employee_id", STEP_ORDER, rate_steps.advance, rate_steps.advance_value
    )
    max_steps = fold.most_steps(steps)
    rates = employees
    pending_steps = steps
    fold_results = []
    indexation_changes = []
    overflowed = []
    for indexation in [*_collect_sorted_indexations(indexations), None]:
        is_in_batch = (
            call_sort_key() < _sort_key_literal(indexation) if indexation else lit(True)
        )
        batch_steps = pending_steps.filter(is_in_batch)
        pending_steps = steps.filter(~is_in_batch)
        initial_states = rates.select(
            "employee_id", initial_state(col("rate")).alias("state")
        )
        chunks = fold.run(initial_states, batch_steps, max_steps)
        if not chunks.filter("exit.overflowed").isEmpty():
            overflowed.append(rate_steps.find_overflowing_calls(rates, batch_steps))
            chunks = fold.run(
                initial_states,
                anti_join(batch_steps, overflowed[-1], ["call_id"]),
                max_steps,
            )
        fold_results.append(chunks)
        rates = (
            fold.finals(chunks)
            .filter("state IS NOT NULL")
            .select("employee_id", "state.rate")
        )
        if not indexation:
            break
        change_records = _compute_indexation_changes(rates, indexation)
        if change_records.filter("overflows").isEmpty():
            indexation_changes.append(change_records.drop("overflows"))
            rates = change_records.withColumnRenamed("new_rate", "rate")
        else:
            rejected_call = indexations.filter(col("call_id") == indexation.call_id)
            overflowed.append(rejected_call.select("call_id"))
    transitions = fold.trail(union_all(fold_results)).filter("after IS NOT NULL")
    change_exprs = [
        "employee_id",
        *STEP_ORDER,
        "before.rate AS old_rate",
        "after.rate AS new_rate",
    ]
    change_records = union_all(
        [transitions.selectExpr(*change_exprs), *indexation_changes]
    )
    return ReplayResult(
        rates, change_records, union_all(overflowed) if overflowed else None
    )


def build_rate_steps(
    pct_changes: DataFrame, saves: DataFrame | None = None
) -> DataFrame:
    """Build one row per step. `operand` is the new rate if `is_save`, otherwise the percentage."""
    steps = (
        filter_applied_calls(pct_changes)
        .select(*CALL_ORDER, posexplode("elements").alias("position", "step"))
        .selectExpr(
            *STEP_ORDER, "step.employee_id", "false AS is_save", "step.pct AS operand"
        )
    )
    if saves is None:
        return steps
    save_exprs = ["0 AS position", "employee_id", "true AS is_save", "rate AS operand"]
    return steps.unionByName(
        filter_applied_calls(saves).selectExpr(*CALL_ORDER, *save_exprs)
    )


def _collect_sorted_indexations(indexations: DataFrame | None) -> list[Row]:
    """Collect indexations in call order. There are only a few a year, regardless of headcount."""
    if indexations is None:
        return []
    return sorted(indexations.select(*CALL_ORDER, "index_pct").collect())


def _sort_key_literal(call: Row) -> Column:
    """Return the `call_sort_key` of a single call as a literal."""
    called_at = lit(call.called_at.isoformat()).cast("timestamp_ntz")
    return struct(
        called_at.alias("called_at"), lit(call.call_id).cast("bigint").alias("call_id")
    )


def _indexation_pct(employees: DataFrame, pct: int | None) -> Column:
    """Return each employee's indexation percentage, including the extra for below-mean rates."""
    # An integer is below the exact mean if and only if it is below the ceiling of the mean.
    total = F.sum(col("rate").cast("decimal(28,0)"))
    count = F.count("rate")
    mean_ceiling = call_function("div", total + pmod(-total, count), count)
    is_below_mean = col("rate") < lit(employees.agg(mean_ceiling).first()[0])
    return lit(pct).cast("bigint") + when(
        is_below_mean, BELOW_MEAN_EXTRA_PCT
    ).otherwise(0)


def _compute_indexation_changes(rates: DataFrame, indexation: Row) -> DataFrame:
    """Compute the change records for an indexation, each with an `overflows` flag."""
    sort_key = _sort_key_literal(indexation)
    new_rate = apply_pct_change(
        col("rate"), _indexation_pct(rates, indexation.index_pct)
    )
    return rates.select(
        "employee_id",
        *(sort_key[name].alias(name) for name in CALL_ORDER),
        lit(0).alias("position"),
        col("rate").alias("old_rate"),
        new_rate.try_cast("bigint").alias("new_rate"),
        rate_steps.overflows_bigint(new_rate).alias("overflows"),
    )
