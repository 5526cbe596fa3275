"""Per-employee state transitions for saves and percentage changes, and overflow detection.

An employee's state is null until they are hired. After that, it holds the current `rate` and an
`overflowed` flag that is set once any step overflows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, greatest, lit, struct, when

from tallyhall.operators.folds import walk
from tallyhall.plans.journal import CALL_ORDER
from tallyhall.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lower bound on a rate after a percentage change.
MIN_RATE = 500

STEP_ORDER = [*CALL_ORDER, "position"]


def apply_pct_change(rate: Column, pct: Column) -> Column:
    """Truncate `rate` to hundreds and change it by `pct` percent, in decimal to avoid overflow."""
    hundreds = call_function("div", rate, lit(100)).cast("decimal(17,0)")
    return hundreds * (pct.cast("decimal(19,0)") + 100)


def overflows_bigint(rate: Column) -> Column:
    """Return whether an `apply_pct_change` value overflows bigint. The result is never null."""
    return rate.isNotNull() & rate.try_cast("bigint").isNull()


def initial_state(rate: Column) -> Column:
    """Return the state of an existing employee before the first step."""
    return _state_struct(rate.cast("bigint"), lit(False))


def advance(state: Column, step: Column) -> Column:
    """Return an employee's state after applying one step."""
    adjusted_rate = apply_pct_change(state["rate"], step["operand"])
    overflowed = state["overflowed"]
    clamped_rate = greatest(adjusted_rate, lit(MIN_RATE)).try_cast("bigint")
    return (
        when(
            step["is_save"], _state_struct(step["operand"], overflowed.eqNullSafe(True))
        )
        .when(state["rate"].isNull(), state)
        .when(step["operand"].isNull(), _state_struct(step["operand"], overflowed))
        .otherwise(_state_struct(clamped_rate, overflowed | clamped_rate.isNull()))
    )


def advance_value(state: dict | None, step: dict) -> dict | None:
    """Apply one step to an employee's state. Pure-Python equivalent of `advance`."""
    overflowed = bool(state and state["overflowed"])
    if not step["is_save"] and (state is None or state["rate"] is None):
        return state
    if step["is_save"] or step["operand"] is None:
        return {"rate": step["operand"], "overflowed": overflowed}
    hundreds = abs(state["rate"]) // 100 * (-1 if state["rate"] < 0 else 1)
    rate = max(hundreds * (100 + step["operand"]), MIN_RATE)
    return {
        "rate": rate if rate < 2**63 else None,
        "overflowed": overflowed or rate >= 2**63,
    }


def find_overflowing_calls(rates: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the `call_id` of each call that overflows once earlier overflowing calls are excluded.

    Iterates to a fixed point. For each employee, an iteration rolls back the calls that overflow
    for that employee and those that overflowed for any employee in the previous iteration. Each
    iteration classifies at least one more call correctly, and all are correct once the result
    stops changing. Two iterations suffice unless one rejection causes another for someone else.
    """
    seed_steps = rates.selectExpr(
        "employee_id", "true AS is_save", "bigint(rate) AS operand"
    )
    steps = steps.unionByName(seed_steps, allowMissingColumns=True)
    prev_overflows = steps.select("call_id").limit(0)
    while True:
        flagged_steps = steps.join(
            prev_overflows.withColumn("is_suspect", lit(True)), "call_id", "left"
        )
        overflows = walk(
            flagged_steps,
            "employee_id",
            STEP_ORDER,
            _find_employee_overflows,
            prev_overflows.schema,
        )
        overflows = materialize(overflows.distinct(), "overflows")
        if (
            overflows.union(prev_overflows)
            .groupBy("call_id")
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return overflows
        prev_overflows = overflows


def _find_employee_overflows(steps: Iterable[dict]) -> Iterator[dict]:
    state = None
    for (call_id, is_suspect), call_steps in groupby(
        steps, itemgetter("call_id", "is_suspect")
    ):
        candidate_state = state
        for step in call_steps:
            candidate_state = advance_value(candidate_state, step)
        if candidate_state and candidate_state["overflowed"]:
            yield {"call_id": call_id}
        elif not is_suspect:
            state = candidate_state


def _state_struct(rate: Column, overflowed: Column) -> Column:
    return struct(rate.alias("rate"), overflowed.alias("overflowed"))
