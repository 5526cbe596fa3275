"""Tests for the cafe chain jobs."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhall.operators.constraints import ConstraintViolation
from tallyhall.plans.cafe import chain, queries, reports, sql, views
from tallyhall.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_close,
    collect_published_tables,
    make_df,
    collect_rows,
    run_sql,
    write_tables,
)

QUERY_CASES = {
    queries.cafe_chain_load: (sql.RESTAURANT_OVERVIEW, {"keys": ["restaurant_uuid"]}),
    queries.cafe_load_restaurants: (sql.RESTAURANTS, {"keys": ["restaurant_uuid"]}),
    queries.cafe_load_managers: (sql.MANAGERS, {"keys": ["manager_uuid"]}),
    queries.cafe_load_work_periods: (sql.WORK_PERIODS, {}),
    queries.cafe_load_sales: (sql.DAILY_CHECKS, {}),
    queries.cafe_constraint_check: (sql.VIOLATION_COUNTS, {}),
    queries.cafe_top_avg_check_by_type: (sql.TOP_AVG_CHECK_BY_TYPE, {}),
    queries.cafe_year_over_year: (sql.YEAR_OVER_YEAR, {}),
    queries.cafe_manager_turnover: (sql.MANAGER_TURNOVER, {}),
    queries.cafe_manager_performance: (sql.MANAGER_PERFORMANCE, {}),
    queries.cafe_manager_stints: (sql.MANAGER_STINTS, {}),
    queries.cafe_menu_entries: (sql.MENU_ENTRIES, {}),
    queries.cafe_most_pizzas: (sql.MOST_PIZZAS, {}),
    queries.cafe_priciest_pizza: (sql.MOST_EXPENSIVE_PIZZA, {}),
    queries.cafe_district_assignment: (sql.DISTRICT_ASSIGNMENT, {}),
    queries.cafe_district_extremes: (sql.DISTRICT_EXTREMES, {"ordered": True}),
    queries.cafe_district_yearly_checks: (sql.DISTRICT_YEARLY_CHECKS, {}),
}


def make_report(name="A", day=date(2022, 1, 1), check="100", **overrides):
    defaults = {
        "cafe_type": "bar",
        "manager": "Ann",
        "longitude": 1.0,
        "latitude": 2.0,
        "menu": "{}",
    }
    check = check and Decimal(check)
    return {
        "cafe_name": name,
        "report_date": day,
        "avg_check": check,
        **defaults,
        **overrides,
    }


def rows_shuffled(plan):
    """Return the total number of shuffle records written by an executed, non-adaptive plan."""
    metric = (
        plan.metrics().apply("shuffleRecordsWritten")
        if plan.nodeName() == "Exchange"
        else None
    )
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return (metric.value() if metric else 0) + sum(map(rows_shuffled, children))


@pytest.mark.parametrize("query", QUERY_CASES)
def test_result_matches_sql(compare_with_sql, query):
    statement, options = QUERY_CASES[query]
    compare_with_sql(query, statement, **options)


@pytest.mark.parametrize("input_dir", ["sample", "awkward"], indirect=True)
def test_distance_reports_match_brute_force(spark, input_dir):
    places = [row[:4] for row in collect_rows(run_sql(sql.RESTAURANTS, input_dir))]
    nearest_df = queries.cafe_nearest_same_type(spark, input_dir)
    assert_close(
        collect_rows(nearest_df), brute_force.find_nearest_competitors(spark, places)
    )
    distance, cafe_type, *names = brute_force.find_closest_pair(spark, places)
    pair_df = queries.cafe_closest_pair(spark, input_dir)
    assert_close(collect_rows(pair_df), [(*names, cafe_type, distance)])
    clusters_df = queries.cafe_proximity_clusters(spark, input_dir)
    assert collect_rows(clusters_df) == brute_force.find_clusters(spark, places, 100)


def test_load_quarantines_invalid_reports_and_recovers_from_interruption(
    spark, tmp_path, stop_before_publishing
):
    raw_rows = [
        make_report(),
        make_report(),
        make_report(day=date(2022, 1, 31), check="1"),
        make_report(day=date(2022, 1, 31), check=None),
        make_report(day=None, latitude=float("nan")),
        make_report(day=date(2022, 1, 9), cafe_type="Bar", manager=None),
        make_report("no menu", menu=None),
    ]
    io_dirs = write_tables(tmp_path / "in", cafe_raw=raw_rows), str(tmp_path / "out")
    warehouse = chain.load_chain(spark, *io_dirs)
    tables = collect_published_tables(warehouse)
    reject_reasons = {
        name: sorted(
            reason for *_, table, reason in tables[chain.REJECTED] if table == name
        )
        for name in chain.CONSTRAINTS
    }
    assert reject_reasons == {
        chain.RESTAURANTS: ["bad_position", "bad_type", "no_menu"],
        chain.MANAGERS: ["null_manager"],
        chain.WORK_PERIODS: ["no_menu", "null_date", "null_manager"],
        chain.DAILY_CHECKS: [*["conflicting_checks"] * 2, "no_menu", "null_date"],
    }
    assert [row[2:] for row in tables[chain.WORK_PERIODS]] == [
        (date(2022, 1, 1), date(2022, 2, 1))
    ]
    assert [row[0].day for row in tables[chain.DAILY_CHECKS]] == [1, 9]

    with stop_before_publishing():
        chain.load_chain(spark, *io_dirs, [chain.MANAGERS])
    assert collect_published_tables(Warehouse(spark, io_dirs[1])) == tables
    assert collect_published_tables(chain.load_chain(spark, *io_dirs)) == tables

    assert (
        collect_published_tables(chain.load_chain(spark, *io_dirs, [chain.MANAGERS]))
        == tables
    )
    renamed_manager_dir = write_tables(
        tmp_path / "renamed", cafe_raw=[make_report(manager="Bea")]
    )
    with pytest.raises(ConstraintViolation, match="work_periods manager_uuid"):
        chain.load_chain(spark, renamed_manager_dir, io_dirs[1], [chain.MANAGERS])


def test_view_includes_late_arriving_files(spark, tmp_path):
    def append_report(name, check):
        arrow_table = make_df(
            spark, "cafe_raw", [make_report(name, check=check)]
        ).toArrow()
        pq.write_to_dataset(arrow_table, tmp_path / "cafe_raw.parquet")

    append_report("old", "100")
    queries.cafe_top_avg_check_by_type(spark, str(tmp_path), top=1)
    append_report("new", "200")
    assert collect_rows(spark.table(views.TOP_CHECKS_VIEW)) == [("bar", 1, "new", 200)]


def test_ranks_by_unrounded_average_with_nulls_first(spark, tmp_path):
    checks = {"none": [None], "a": ["10"], "b": ["10", "10", "10.01"], "c": ["10"]}
    raw_rows = [
        make_report(n, date(2022, 1, 1 + i), c)
        for n in checks
        for i, c in enumerate(checks[n])
    ]
    queries.cafe_top_avg_check_by_type(spark, write_tables(tmp_path, cafe_raw=raw_rows))
    view_df = spark.table(views.TOP_CHECKS_VIEW).drop("cafe_type")
    assert collect_rows(view_df) == [(1, "none", None), (2, "b", 10), (3, "a", 10)]


def test_year_over_year_does_not_use_excluded_year_as_baseline(spark):
    checks = {2021: "0", 2022: "100", 2023: "500", 2024: "110"}
    raw_df = make_df(
        spark,
        "cafe_raw",
        [make_report("A", date(y, 1, 1), c) for y, c in checks.items()],
    )
    actual = [
        row[4:] for row in collect_rows(reports.compute_year_over_year(raw_df, 2023))
    ]
    assert actual == [(2021, 0, None, None), (2022, 100, 0, None), (2024, 110, 100, 10)]


def test_menu_queries_handle_json_edge_cases(spark, tmp_path):
    # The duplicate keys and truncated menu JSON are synthetic.
    menu = """{"Пицца": {"lost": 9000}, "Часы": "{\\"x\\": 1}", "Суп": {"x": 1}, "Суп": [],
        "\\u041fицца": {"b": 9000, "b": 12.5, "a": 13.494, "text": "99", "huge": 3e9, "": null}}"""
    raw_rows = [
        make_report(menu=menu),
        make_report(day=None, menu='{"Пицца": {"old": 1}}', longitude=3.0),
    ]
    input_dir = write_tables(
        tmp_path, cafe_raw=[*raw_rows, make_report("cut off", menu=menu[:-1])]
    )
    assert [
        row[2:] for row in collect_rows(queries.cafe_menu_entries(spark, input_dir))
    ] == [
        ("", None, None),
        ("a", Decimal("13.49"), None),
        ("b", Decimal("12.50"), None),
        ("huge", 3_000_000_000, None),
        ("text", None, "99"),
    ]
    assert collect_rows(queries.cafe_most_pizzas(spark, input_dir)) == [("A", 10)]
    assert collect_rows(queries.cafe_priciest_pizza(spark, input_dir)) == [
        ("A", "a", 13)
    ]


@pytest.mark.parametrize("copies", [0, 3000])
def test_manager_performance_shuffles_each_report_once(
    spark, as_if_large, configure, copies
):
    configure({"spark.sql.adaptive.enabled": "false"})
    days = [date(2022, 1, 1) + timedelta(n) for n in range(100)]
    raw_rows = [make_report(str(i), day) for i in range(40) for day in days]
    result_df = reports.compute_manager_performance(
        make_df(spark, "cafe_raw", raw_rows + [make_report("hot")] * copies)
    )
    assert collect_rows(result_df) == [
        ("Ann", 40 + bool(copies), 4000 + bool(copies), 100)
    ]
    assert (
        len(raw_rows)
        <= rows_shuffled(result_df._jdf.queryExecution().executedPlan())
        < 1.5 * len(raw_rows)
    )


@pytest.mark.parametrize("hot_group_min_rows", ["1", "10000"])
def test_manager_performance_handles_edge_cases(spark, configure, hot_group_min_rows):
    configure({"spark.tallyhall.hotGroupMinRows": hot_group_min_rows})
    # The nulls, duplicates and conflicting check amounts are synthetic.
    raw_rows = [
        *[make_report(day=date(2022, 1, 1), check="10")] * 2,
        make_report(day=date(2022, 1, 2), check="20", manager="Bea"),
        make_report(day=date(2022, 1, 3), check="30.01", manager=None),
        make_report(day=date(2022, 1, 4), check="40"),
        make_report(day=date(2022, 1, 4), check=None, manager=""),
        make_report(day=None, manager="undated"),
        make_report("", check=None),
        make_report("no menu", menu=None, manager="unlisted"),
        *[make_report(None, manager="nameless")] * 3,
    ]
    assert collect_rows(
        reports.compute_manager_performance(make_df(spark, "cafe_raw", raw_rows))
    ) == [
        ("", 1, 0, None),
        ("Ann", 2, 3, 20),
        ("Bea", 1, 1, 20),
    ]
    assert reports.compute_manager_performance(make_df(spark, "cafe_raw", [])).isEmpty()
