"""Tests for the payroll jobs."""

import json
import random
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhall.plans.journal import JOURNAL, rejections_of
from tallyhall.plans.payroll import history, payouts, queries, routines, runs, sql
from tallyhall.plans.payroll.routines import (
    EMPLOYEES,
    PROJECTS,
    RATE_HISTORY,
    WORK_LOGS,
)
from tallyhall.sources.schemas import table_path
from tallyhall.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    make_call,
    collect_published_tables,
    make_df,
    collect_rows,
    sort_rows,
    write_tables,
)

QUERY_CASES = {
    queries.payroll_month_end: (sql.MONTH_END_SALARIES, {}),
    queries.indexing_salary: (sql.INDEXED_RATES, {}),
    queries.indexation_shortfall: (sql.INDEXATION_SHORTFALL, {}),
    queries.capture_rate_changes: (sql.HISTORY_AFTER_INDEXATION, {}),
    queries.employees_upsert: (sql.MERGED_EMPLOYEES, {}),
    queries.employee_rate_history: (
        sql.NUMBERED_RATE_HISTORY,
        {"keys": ["history_id"]},
    ),
    queries.log_work: (sql.ENTRY_OUTCOMES, {}),
    queries.close_project: (sql.CLOSURE_OUTCOMES, {}),
    queries.calculate_month_salary: (sql.MONTH_SALARIES, {}),
    queries.salary_at_historical_rates: (sql.PAY_AT_HISTORICAL_RATES, {}),
    queries.best_project_workers: (sql.BEST_PROJECT_WORKERS, {}),
    queries.project_budget_burn: (sql.BUDGET_BURN, {}),
    queries.overlong_work_days: (sql.EXCESSIVE_HOURS_DAYS, {}),
}

RATE_ROUTINES = ["save_employee", "update_employees_rate", "indexing_salary"]
SAMPLE_DATE = date(2023, 10, 9)


def make_rate_change_call(call_id, *rate_changes):
    payload = [
        {"employee_id": employee_id, "rate_change": pct}
        for employee_id, pct in rate_changes
    ]
    return make_call(call_id, "update_employees_rate", rate_changes=json.dumps(payload))


def assert_same_state(warehouse, expected):
    tables = collect_published_tables(warehouse)
    assert tables[EMPLOYEES] == sorted(
        (key, expected.names[key], rate) for key, rate in expected.rates.items()
    )
    assert tables[PROJECTS] == sorted(
        tuple(row.values()) for row in expected.projects.values()
    )
    assert tables[WORK_LOGS] == sort_rows(expected.logs)
    assert tables[RATE_HISTORY] == [
        (history_id, *entry) for history_id, entry in enumerate(expected.history, 1)
    ]
    outcomes_df = runs.get_call_outcomes(warehouse.snapshot()).select(
        "call_id", "outcome"
    )
    assert collect_rows(outcomes_df) == sorted(expected.outcomes.items())
    rejection_tables = [
        tables.get(rejections_of(routine), []) for routine in runs.ROUTINES
    ]
    rejected_calls = [
        (call_id, reason) for rows in rejection_tables for call_id, *_, reason in rows
    ]
    non_error_outcomes = ("applied", "logged", "closed", "unknown_project")
    assert sorted(rejected_calls) == sorted(
        o for o in expected.outcomes.items() if o[1] not in non_error_outcomes
    )


@pytest.mark.parametrize("query", QUERY_CASES)
def test_result_matches_sql(compare_with_sql, query):
    reference_sql, options = QUERY_CASES[query]
    compare_with_sql(query, reference_sql, **options)


def test_percentage_changes_match_sequential_simulation(spark, input_dir):
    state = brute_force.PayrollSimulator(input_dir, ["update_employees_rate"])
    expected = [
        (key, old_rate, state.rates[key], state.steps[key])
        for key, old_rate in state.first_rates.items()
    ]
    assert collect_rows(queries.update_employees_rate(spark, input_dir)) == sorted(
        expected
    )


def test_rate_replay_matches_sequential_simulation(spark, sample_dir):
    state = brute_force.PayrollSimulator(sample_dir, RATE_ROUTINES)
    change_counts = Counter(
        key for key, call_id, *_ in state.history if call_id is not None
    )
    expected = [(key, rate, change_counts[key]) for key, rate in state.rates.items()]
    assert collect_rows(queries.payroll_rate_replay(spark, sample_dir)) == sorted(
        expected
    )


def test_call_outcomes_match_sequential_simulation(spark, sample_dir):
    outcomes_df = queries.payroll_call_replay(spark, sample_dir).select(
        "call_id", "outcome"
    )
    assert (
        dict(collect_rows(outcomes_df))
        == brute_force.PayrollSimulator(sample_dir, runs.ROUTINES).outcomes
    )


@pytest.mark.parametrize("input_dir", ["damaged", "awkward"], indirect=True)
def test_full_journal_replay_matches_sequential_simulation(spark, input_dir, tmp_path):
    warehouse = runs.replay_journal(spark, input_dir, str(tmp_path))
    assert_same_state(warehouse, brute_force.PayrollSimulator(input_dir, runs.ROUTINES))


def test_incremental_replay_applies_calls_exactly_once_after_interruption(
    spark, small_dir, tmp_path, stop_before_publishing
):
    table_names = (EMPLOYEES, PROJECTS, WORK_LOGS, JOURNAL)
    tables = {
        name: pq.read_table(table_path(small_dir, name)).to_pylist()
        for name in table_names
    }
    tables[JOURNAL] = [
        row for row in tables[JOURNAL] if row["called_at"] < datetime(2023, 10, 28)
    ]
    output_dir = str(tmp_path / "out")
    runs.replay_journal(spark, write_tables(tmp_path / "earlier", **tables), output_dir)
    with stop_before_publishing():
        runs.replay_journal(spark, small_dir, output_dir)
    warehouse = runs.replay_journal(spark, small_dir, output_dir)
    assert_same_state(warehouse, brute_force.PayrollSimulator(small_dir, runs.ROUTINES))


def test_incremental_replay_of_out_of_order_calls_matches_single_run(
    spark, awkward_dir, tmp_path
):
    table_names = (EMPLOYEES, PROJECTS, WORK_LOGS, JOURNAL)
    tables = {
        name: pq.read_table(table_path(awkward_dir, name)).to_pylist()
        for name in table_names
    }
    calls = random.Random(0).sample(tables[JOURNAL], len(tables[JOURNAL]))
    for run_number in (1, 2, 3):
        input_tables = tables | {JOURNAL: calls[: len(calls) * run_number // 3]}
        input_dir = write_tables(tmp_path / str(run_number), **input_tables)
        warehouse = runs.replay_journal(spark, input_dir, str(tmp_path / "out"))
    assert_same_state(
        warehouse, brute_force.PayrollSimulator(awkward_dir, runs.ROUTINES)
    )


def test_overflowing_calls_are_rejected_atomically_and_in_order(spark, tmp_path):
    calls = [
        make_rate_change_call(1, ("a", 10**18), ("b", 10**17)),
        # Call 2 would overflow if call 1 were applied; call 3 overflows only because call 2 is.
        make_rate_change_call(2, ("b", 10**17), ("c", 10**17)),
        make_rate_change_call(3, ("a", 10), ("c", 900)),
        make_rate_change_call(4, ("a", -(2**63)), ("nobody", 2**63 - 1)),
        make_call(5, "indexing_salary", index_pct=900),
        make_call(6, "indexing_salary", index_pct=10),
    ]
    employees = [(key, "name", 1000) for key in "abc"]
    input_dir = write_tables(
        tmp_path / "in", employees=employees, procedure_calls=calls
    )
    expected = brute_force.PayrollSimulator(input_dir, runs.ROUTINES)
    assert [
        call_id
        for call_id, outcome in expected.outcomes.items()
        if outcome == "rate_overflow"
    ] == [1, 3, 5]
    assert_same_state(
        runs.replay_journal(spark, input_dir, str(tmp_path / "out")), expected
    )


def test_long_cycle_of_rate_changes_returns_to_initial_rate(
    spark, tmp_path, as_if_large
):
    calls = [
        make_rate_change_call(call_id, ("a", 100), ("a", 100), ("a", -75))
        for call_id in range(200)
    ]
    input_dir = write_tables(
        tmp_path, employees=[("a", "A", 7_000)], procedure_calls=calls
    )
    assert collect_rows(queries.update_employees_rate(spark, input_dir)) == [
        ("a", 7_000, 7_000, 600)
    ]


def test_rate_diff_captures_inserts_and_updates_but_not_deletes(spark):
    before_df = make_df(
        spark, EMPLOYEES, [("stays", "A", 600), ("rises", "B", 600), ("goes", "C", 600)]
    )
    after_df = make_df(
        spark, EMPLOYEES, [("stays", "A", 600), ("rises", "B", 700), ("new", "D", 800)]
    )
    changes_df = history.diff_employee_rates(before_df, after_df, SAMPLE_DATE)
    assert collect_rows(
        history.build_new_history_rows(
            history.build_seed_history(before_df), changes_df
        )
    ) == [
        (4, "new", None, 800, SAMPLE_DATE),
        (5, "rises", None, 700, SAMPLE_DATE),
    ]


def test_payout_matches_sequential_simulation(spark, damaged_dir):
    expected = brute_force.PayrollSimulator(damaged_dir, runs.ROUTINES).pay_out(
        date(2023, 11, 1)
    )
    assert collect_rows(queries.payroll_payout(spark, damaged_dir)) == expected
    assert {row[-1] == 0 for row in expected} == {False, True}


def test_payout_is_idempotent_and_adjusts_for_late_calls(
    spark, tmp_path, stop_before_publishing
):
    def make_log_work_call(call_id, hours):
        arguments = {"employee_id": "a", "project_id": "p", "work_date": SAMPLE_DATE}
        return make_call(call_id, "log_work", work_hours=hours, **arguments)

    def replay_calls(dir_name, *calls):
        logs = [
            ("a", None, SAMPLE_DATE, 150, False, False),
            ("unrated", None, SAMPLE_DATE, 1, False, False),
        ]
        input_tables = {
            EMPLOYEES: [("a", "A", 1000), ("unrated", "U")],
            PROJECTS: [("p", True, 20)],
        }
        input_dir = write_tables(
            tmp_path / dir_name, work_logs=logs, procedure_calls=calls, **input_tables
        )
        runs.replay_journal(spark, input_dir, output_dir)

    def run_payout():
        payouts_df = payouts.read_payouts(
            payouts.pay_out(spark, output_dir, SAMPLE_DATE).snapshot()
        )
        return collect_rows(payouts_df.select("worked_hours", "salary", "logs_paid"))

    output_dir = str(tmp_path / "out")
    close_call = make_call(3, "close_project", project_id="p")
    replay_calls("first", make_log_work_call(1, 4), close_call)
    assert collect_rows(queries.calculate_month_salary(spark, output_dir))[0] == (
        "a",
        "A",
        166,
        167_500,
    )
    with stop_before_publishing():
        run_payout()
    assert run_payout() == run_payout() == [(1, None, 0), (166, 167_500, 3)]
    assert collect_rows(queries.calculate_month_salary(spark, output_dir)) == [
        ("unrated", "U", 1, None)
    ]

    # A late call logs 8 hours before the closure, reducing the already paid bonus from 12 hours to 6.
    replay_calls("second", make_log_work_call(2, 8))
    assert run_payout() == [(1, None, 0), (2, 2_500, 3), (166, 167_500, 3)]
    assert collect_rows(queries.best_project_workers(spark, output_dir)) == [
        ("p", 1, "A", 18)
    ]


def test_month_end_is_idempotent_and_preserves_other_months(spark, small_dir, tmp_path):
    runs.month_end(spark, small_dir, str(tmp_path), date(2023, 10, 1))
    tables = collect_published_tables(
        runs.month_end(spark, small_dir, str(tmp_path), date(2023, 11, 15))
    )
    assert {row[-1] for row in tables[runs.SALARIES]} == {
        date(2023, 10, 1),
        date(2023, 11, 1),
    }
    assert (
        collect_published_tables(
            runs.month_end(spark, small_dir, str(tmp_path), date(2023, 10, 1))
        )
        == tables
    )


def test_rate_changes_compound_and_invalid_calls_are_rejected_atomically(
    spark, tmp_path
):
    rates = {"a": 1250, "floor": 520, "blank": 900, "low": 100, "soaring": 1000}
    # The malformed JSON payloads are synthetic test data.
    payloads = [
        '{"employee_id": "a", "rate_change": 9}',
        '[{"employee_id": "a"}, null]',
        "[",
        None,
    ]
    invalid_changes = [("a", "5"), ("a", 5.0), (7, 5)]
    calls = [
        make_rate_change_call(
            2, ("a", -5), ("floor", -5), ("blank", None), ("blank", 5), ("nobody", 5)
        ),
        *[make_rate_change_call(1, ("A", 10))] * 2,
        make_rate_change_call(3, *[("soaring", 900)] * 20),
        *(
            make_rate_change_call(call_id, ("a", 50), change)
            for call_id, change in enumerate(invalid_changes, 4)
        ),
        *(
            make_call(call_id, "update_employees_rate", rate_changes=text)
            for call_id, text in enumerate(payloads, 7)
        ),
    ]
    employees = [(key, "name", rate) for key, rate in rates.items()]
    input_dir = write_tables(tmp_path, employees=employees, procedure_calls=calls)
    assert collect_rows(queries.update_employees_rate(spark, input_dir)) == [
        ("a", 1250, 1235, 2),
        ("blank", 900, None, 2),
        ("floor", 520, 500, 1),
        ("low", 100, 100, 0),
        ("soaring", 1000, 1000, 0),
    ]


def test_indexation_favours_rates_strictly_below_mean_and_is_idempotent(
    spark, tmp_path
):
    employees = [
        (str(i), "name", rate) for i, rate in enumerate([550, 1000, 1450, None])
    ]
    warehouse = Warehouse.temporary(spark, write_tables(tmp_path, employees=employees))
    for _ in range(2):
        with warehouse.change() as txn:
            routines.index_rates(txn, 10, SAMPLE_DATE)
    assert [rate for *_, rate in collect_rows(warehouse.read(EMPLOYEES))] == [
        560,
        1100,
        1540,
        None,
    ]
    with warehouse.change() as txn:
        routines.index_rates(txn, 50, SAMPLE_DATE, request_id="second")
        with pytest.raises(ValueError, match="already applied"):
            routines.index_rates(txn, 5, SAMPLE_DATE, request_id="second")
        routines.index_rates(txn, 100, SAMPLE_DATE, keep_history=False)
    assert [rate for *_, rate in collect_rows(warehouse.read(EMPLOYEES))] == [
        1414,
        3200,
        4400,
        None,
    ]


def test_late_save_is_ordered_in_history_without_overwriting_newer_rate(
    spark, tmp_path
):
    def make_save_call(day, employee_id, rate):
        return make_call(
            day,
            "save_employee",
            datetime(2023, 10, day),
            employee_id=employee_id,
            rate=rate,
        )

    warehouse = Warehouse.temporary(spark, write_tables(tmp_path))
    on_time = [make_save_call(9, "a", 900)]
    late = [make_save_call(5, "a", 500), make_save_call(6, "b", 600)]
    for journal in (on_time, on_time + late):
        with warehouse.change() as txn:
            routines.save_employees(txn, make_df(spark, JOURNAL, journal))
    tables = collect_published_tables(warehouse)
    assert tables[EMPLOYEES] == [("a", None, 900), ("b", None, 600)]
    assert [row[:3] for row in tables[RATE_HISTORY]] == [
        (1, "a", 5),
        (2, "b", 6),
        (3, "a", 9),
    ]
    assert tables[rejections_of("save_employee")] == []


def test_close_project_allocates_bonus_hours(spark, tmp_path):
    # Each case is (estimated hours, hours spent, worker count, expected bonus per worker).
    cases = [(100, 30, 3, 16), (100, 30, 4, 13), (40, 30, 4, 2), (30, 30, 2, 0)]
    cases += [
        (29, 30, 2, None),
        (None, 30, 2, None),
        (100, 0, 2, None),
        (100, 30, 0, None),
    ]
    projects, logs, calls, expected = [], [], [], []
    for i, (estimated_hours, spent_hours, worker_count, bonus_hours) in enumerate(
        cases
    ):
        projects.append((str(i), None, estimated_hours))
        logs += [(None, str(i), SAMPLE_DATE, spent_hours)] + [
            (f"w{w}", str(i)) for w in range(worker_count)
        ]
        calls.append(make_call(i, "close_project", project_id=str(i)))
        expected += [(i, bonus_hours)] * (1 if bonus_hours is None else worker_count)
    input_dir = write_tables(
        tmp_path, projects=projects, work_logs=logs, procedure_calls=calls
    )
    actual_df = queries.close_project(spark, input_dir).select("call_id", "bonus_hours")
    assert collect_rows(actual_df) == expected


def test_log_work_review_flag_at_hour_and_date_boundaries(spark, tmp_path):
    expected_by_hours = {
        0: None,
        1: False,
        16: False,
        17: True,
        24: True,
        25: None,
        None: False,
    }
    expected_by_day = {2: True, 3: False, 10: False, 11: True}
    entries = [{"work_hours": hours} for hours in expected_by_hours]
    entries += [{"work_date": date(2023, 10, day)} for day in expected_by_day]
    calls = [
        make_call(call_id, "log_work", **entry) for call_id, entry in enumerate(entries)
    ]
    actual = collect_rows(
        queries.log_work(spark, write_tables(tmp_path, procedure_calls=calls))
    )
    assert [needs_review for *_, needs_review in actual] == [
        *expected_by_hours.values(),
        *expected_by_day.values(),
    ]


def test_monthly_salary_includes_overtime_premium(spark, tmp_path):
    logs = [
        (key, None, SAMPLE_DATE, hours, False, False)
        for key, hours in (("a", 80), ("b", 85))
    ] * 2
    input_dir = write_tables(
        tmp_path, employees=[("a", "A", 1000), ("b", "B", 1000)], work_logs=logs
    )
    actual = collect_rows(queries.calculate_month_salary(spark, input_dir))
    assert actual == [("a", "A", 160, 160_000), ("b", "B", 170, 172_500)]
