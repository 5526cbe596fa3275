"""Payroll write routines. Each applies its pending calls to the tables in one transaction.

The final table state always matches processing all calls so far in a single run. When a call
arrives out of order, the affected calls are rolled back and replayed from their receipts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tallyhall.operators.constraints import TableConstraints, validate
from tallyhall.operators.merge import (
    anti_join,
    semi_join,
    union_all,
    update_where,
    upsert,
)
from tallyhall.operators.ordering import get_max_id
from tallyhall.plans.journal import (
    CALL_ORDER,
    call_sort_key,
    get_pending_calls,
    receipts_of,
    get_rejected_calls,
    rejections_of,
)
from tallyhall.plans.payroll import history, rates, timesheets
from tallyhall.session import run_in_parallel
from tallyhall.sources.scratch import materialize
from tallyhall.sources.warehouse import Transaction

EMPLOYEES = "employees"
PROJECTS = "projects"
WORK_LOGS = "work_logs"
BONUSES = "payroll.bonuses"
RATE_HISTORY = "payroll.rate_history"

# Rate calls are replayed from a snapshot of the employees taken at the start of a *period*. An
# edit outside the journal can't be replayed, so it starts a new period.
OPENING_EMPLOYEES = "payroll.opening_employees"
_PERIOD = "rate period"
_OPENING_HISTORY = "last history id before the rate period"

_CALL_VALIDATORS = {
    "update_employees_rate": rates.assess_rate_changes,
    "save_employee": rates.assess_saves,
    "indexing_salary": rates.assess_indexations,
}

_TIMESHEET_ROUTINES = ("log_work", "close_project")

CONSTRAINTS = {
    EMPLOYEES: TableConstraints(["employee_id"]),
    RATE_HISTORY: TableConstraints(
        ["history_id"], foreign_keys={"employee_id": EMPLOYEES}
    ),
}


def log_work(
    change: Transaction, journal: DataFrame, closures: DataFrame | None = None
) -> DataFrame:
    """Append valid timesheet entries as unpaid work logs and return the new receipts."""
    calls = get_pending_calls(change, journal, "log_work")
    projects = semi_join(change.read(PROJECTS), journal, ["project_id"])
    validated = timesheets.validate_entries(calls, projects, closures)
    receipts = change.record(receipts_of("log_work"), validated)
    run_in_parallel(
        change.spark,
        lambda: change.append(WORK_LOGS, timesheets.build_entry_logs(receipts)),
        lambda: _append_rejections(
            change, receipts, "log_work", timesheets.ENTRY_REJECTION_REASONS
        ),
    )
    return receipts


def close_projects(
    change: Transaction, journal: DataFrame, *, with_entries: bool = False
) -> None:
    """Close projects and log their bonuses.

    `with_entries` also applies the pending timesheet entries, in call order with the closures.
    """
    is_incremental = any(
        receipts_of(routine) in change.names for routine in _TIMESHEET_ROUTINES
    )
    _close_projects(change, journal, with_entries)
    if not is_incremental:
        return
    receipts = map(change.read_if_present, map(receipts_of, _TIMESHEET_ROUTINES))
    out_of_order = materialize(
        timesheets.find_out_of_order_projects(*receipts), "misordered"
    )
    if not out_of_order.isEmpty():
        _reprocess_projects(change, out_of_order)


def save_employees(
    change: Transaction, journal: DataFrame, *, keep_history: bool = True
) -> None:
    """Upsert new and updated employees into the employee table."""
    replay_rates(change, journal, ["save_employee"], keep_history=keep_history)


def update_rates(
    change: Transaction, journal: DataFrame, *, keep_history: bool = True
) -> None:
    """Apply batches of percentage rate changes."""
    replay_rates(change, journal, ["update_employees_rate"], keep_history=keep_history)


def index_rates(
    change: Transaction,
    pct: int,
    effective_date: date,
    *,
    request_id: str = "",
    keep_history: bool = True,
) -> None:
    """Raise all rates outside the journal.

    Idempotent per `request_id`. Without one, the percentage and date form the idempotency key.
    """
    idempotency_key = f"indexation {request_id or f'by {pct}% on {effective_date}'}"
    if idempotency_key not in change.marks:
        before = change.read(EMPLOYEES)
        after = before.withColumn("rate", rates.indexed_rate(before, pct))
        replace_employees(change, after, effective_date, keep_history=keep_history)
        change.marks[idempotency_key] = pct
    elif change.marks[idempotency_key] != pct:
        raise ValueError(
            f"{idempotency_key} was already applied with {change.marks[idempotency_key]}%"
        )


def replace_employees(
    change: Transaction,
    employees: DataFrame,
    effective_date: date,
    *,
    keep_history: bool = True,
) -> None:
    """Overwrite the employee table and record changed rates in the rate history.

    Calls that arrive afterwards are applied to the new table, regardless of their timestamps.
    """
    before = change.read(EMPLOYEES)
    rate_changes = history.diff_employee_rates(before, employees, effective_date)
    _write_employees(change, before, employees, rate_changes if keep_history else None)
    _open_period(change)


def replay_rates(
    change: Transaction,
    journal: DataFrame,
    routines: Sequence[str] = tuple(_CALL_VALIDATORS),
    *,
    keep_history: bool = True,
) -> None:
    """Apply saves, percentage changes and indexations (or the given subset) in call order."""
    if _PERIOD not in change.marks:
        _open_period(change)
    period = lit(change.marks[_PERIOD])
    prior_calls = _get_period_receipts(change)

    def record_receipts(routine: str) -> DataFrame:
        validated = _CALL_VALIDATORS[routine](
            get_pending_calls(change, journal, routine)
        )
        return change.record(
            receipts_of(routine), validated.withColumn("period", period)
        )

    calls = dict(
        zip(
            routines,
            run_in_parallel(
                change.spark, *(partial(record_receipts, r) for r in routines)
            ),
        )
    )
    before = change.read(EMPLOYEES)
    if has_late_calls := _has_out_of_order_calls(calls, prior_calls):
        before, calls = change.read(OPENING_EMPLOYEES), _get_period_receipts(change)
        keep_history |= _roll_back_history(change)

    saves = calls.get("save_employee")
    after = before if saves is None else rates.upsert_employees(before, saves)
    if calls.keys() == {"save_employee"}:
        rate_changes, overflowed = (
            history.derive_rate_changes_from_saves(before, saves)
            if keep_history
            else None
        ), None
    else:
        update_calls = calls.get(
            "update_employees_rate", rates.assess_rate_changes(journal.limit(0))
        )
        replay = rates.replay_rate_calls(
            before, update_calls, saves, calls.get("indexing_salary")
        )
        after = after.drop("rate").join(replay.rates, "employee_id")
        rate_changes, overflowed = (
            replay.moves if keep_history else None
        ), replay.overflowed

    def write_rejections(routine: str) -> None:
        if has_late_calls or overflowed is not None:
            _update_overflow_outcomes(change, routine, calls[routine], overflowed)
        else:
            _append_rejections(change, calls[routine], routine, rates.REJECTION_REASONS)

    write_employees = partial(_write_employees, change, before, after, rate_changes)
    run_in_parallel(
        change.spark,
        write_employees,
        *(partial(write_rejections, routine) for routine in calls),
    )


def _close_projects(
    change: Transaction, journal: DataFrame, with_entries: bool
) -> None:
    projects = change.read(PROJECTS)
    validated = timesheets.validate_closures(
        get_pending_calls(change, journal, "close_project"), projects
    )
    closures = change.record(receipts_of("close_project"), validated)
    if with_entries:
        log_work(change, journal, closures)

    def write_bonuses() -> None:
        bonuses = change.record(
            BONUSES, timesheets.calculate_bonuses(closures, change.read(WORK_LOGS))
        )
        change.append(WORK_LOGS, timesheets.build_bonus_logs(bonuses))

    run_in_parallel(
        change.spark,
        write_bonuses,
        lambda: change.replace(
            PROJECTS, timesheets.apply_project_closures(projects, closures)
        ),
        lambda: _append_rejections(
            change, closures, "close_project", timesheets.CLOSURE_REJECTION_REASONS
        ),
    )


def _reprocess_projects(change: Transaction, projects: DataFrame) -> None:
    """Roll back all calls for the given closed projects and replay them in order.

    Paid logs are retained. If the replay no longer produces one, an unpaid reversal log with
    negated hours offsets it in the next payout.
    """
    join_keys = ["project_id"]
    routines = [
        routine
        for routine in _TIMESHEET_ROUTINES
        if receipts_of(routine) in change.names
    ]
    calls = {
        r: semi_join(change.read(receipts_of(r)), projects, join_keys) for r in routines
    }
    generated_logs = timesheets.build_bonus_logs(
        semi_join(change.read(BONUSES), projects, join_keys)
    )
    if "log_work" in calls:
        generated_logs = generated_logs.unionByName(
            timesheets.build_entry_logs(calls["log_work"])
        )

    added_logs = change.read_added(WORK_LOGS)
    other_logs = anti_join(added_logs, projects, join_keys)
    project_logs = semi_join(added_logs, projects, join_keys)
    pre_payment_logs = materialize(generated_logs.exceptAll(project_logs), "paid-logs")
    paid_logs = pre_payment_logs.withColumn("is_paid", lit(True))
    change.replace_added(
        WORK_LOGS, project_logs.exceptAll(generated_logs.union(paid_logs))
    )
    audit_tables = [BONUSES, *map(receipts_of, routines), *map(rejections_of, routines)]
    rolled_back = {
        name: anti_join(change.read(name), projects, join_keys) for name in audit_tables
    }
    flagged = change.read(PROJECTS).join(
        projects.withColumn("is_redone", lit(True)), join_keys, "left"
    )
    reopened = update_where(flagged, col("is_redone"), is_active=lit(True)).drop(
        "is_redone"
    )
    change.replace_all(rolled_back | {PROJECTS: reopened})

    journal_dfs = (
        df.withColumn("proc_name", lit(routine)) for routine, df in calls.items()
    )
    _close_projects(
        change,
        union_all(journal_dfs, fill_missing=True),
        with_entries="log_work" in calls,
    )
    project_logs = change.read_added(WORK_LOGS)
    reversal_logs = pre_payment_logs.exceptAll(project_logs).withColumn(
        "work_hours", -col("work_hours")
    )
    logs = union_all(
        [other_logs, project_logs.exceptAll(pre_payment_logs), paid_logs, reversal_logs]
    )
    change.replace_added(WORK_LOGS, logs)


def _open_period(change: Transaction) -> None:
    change.keep_as(EMPLOYEES, OPENING_EMPLOYEES)
    change.marks[_PERIOD] = change.marks.get(_PERIOD, 0) + 1
    change.marks[_OPENING_HISTORY] = get_max_id(
        change.read_if_present(RATE_HISTORY), "history_id"
    )


def _get_period_receipts(change: Transaction) -> dict[str, DataFrame]:
    """Return the current period's rate calls by routine, with overflowed calls reset for retry."""
    in_period = col("period") == change.marks[_PERIOD]
    tables = {
        routine: change.read_if_present(receipts_of(routine))
        for routine in _CALL_VALIDATORS
    }
    return {
        routine: receipts.filter(in_period).replace(
            rates.OVERFLOW_REASON, "applied", "outcome"
        )
        for routine, receipts in tables.items()
        if receipts is not None
    }


def _has_out_of_order_calls(
    new_calls: Mapping[str, DataFrame], prior_calls: Mapping[str, DataFrame]
) -> bool:
    """Return whether any new call takes effect before a previously applied call."""
    if not prior_calls:
        return False
    new_sort_keys, prior_sort_keys = (
        union_all(
            rates.filter_applied_calls(df).select(*CALL_ORDER) for df in calls.values()
        )
        for calls in (new_calls, prior_calls)
    )
    last_applied = prior_sort_keys.agg(F.max(call_sort_key())).scalar()
    return not new_sort_keys.filter(call_sort_key() < last_applied).isEmpty()


def _roll_back_history(change: Transaction) -> bool:
    """Delete the history rows from this period's calls and return whether the table exists."""
    if RATE_HISTORY not in change.names:
        return False
    should_retain = (col("history_id") <= change.marks[_OPENING_HISTORY]) | isnull(
        "call_id"
    )
    change.replace(RATE_HISTORY, change.read(RATE_HISTORY).filter(should_retain))
    return True


def _update_overflow_outcomes(
    change: Transaction, routine: str, replayed: DataFrame, overflowed: DataFrame | None
) -> None:
    """Update a routine's receipts and rejections to reflect which replayed calls overflowed."""
    if overflowed is not None:
        failed_calls = semi_join(replayed, overflowed, ["call_id"])
        replayed = upsert(
            replayed,
            failed_calls.withColumn("outcome", lit(rates.OVERFLOW_REASON)),
            ["call_id"],
        )
    table_name = receipts_of(routine)
    change.replace(table_name, upsert(change.read(table_name), replayed, ["call_id"]))
    change.replace(
        rejections_of(routine),
        get_rejected_calls(change.read(table_name), routine, rates.REJECTION_REASONS),
    )


def _write_employees(
    change: Transaction, before: DataFrame, after: DataFrame, moves: DataFrame | None
) -> None:
    """Overwrite the employee table and append any rate changes in `moves` to the rate history."""

    def append_history() -> None:
        if RATE_HISTORY not in change.names:
            change.replace(RATE_HISTORY, history.build_seed_history(before))
        change.append(
            RATE_HISTORY,
            history.build_new_history_rows(change.read(RATE_HISTORY), moves),
        )

    writes = {EMPLOYEES: lambda: change.replace(EMPLOYEES, after)}
    if moves is not None:
        writes[RATE_HISTORY] = append_history
    run_in_parallel(change.spark, *writes.values())
    validate(change.read, {name: CONSTRAINTS[name] for name in writes})


def _append_rejections(
    change: Transaction, receipts: DataFrame, routine: str, reasons: Sequence[str]
) -> None:
    change.append(
        rejections_of(routine), get_rejected_calls(receipts, routine, reasons)
    )
