"""Tests for the delivery service jobs."""

import bisect
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import to_date

from tallyhall.plans.delivery import (
    customers,
    preferences,
    queries,
    risk,
    routines,
    sql,
    workload,
)
from tallyhall.plans.delivery.orders import estimate_city_payment_quantiles
from tallyhall.plans.delivery.routines import MERGED_SALES, ORDERS, STATUSES
from tallyhall.plans.journal import JOURNAL, rejections_of
from tallyhall.sources.tables import read_tables
from tallyhall.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_call,
    collect_published_tables,
    make_df,
    collect_rows,
    run_sql,
    write_tables,
)

QUERY_CASES = {
    queries.delivery_apply_requests: sql.CITY_REVENUE,
    queries.place_orders: sql.PLACED_ORDERS,
    queries.add_payment: sql.RECORDED_PAYMENTS,
    queries.add_payment_merged: sql.MERGED_SALES,
    queries.backfill_merged_sales: sql.BACKFILLED_SALES,
    queries.users_retype: sql.TYPED_USERS,
    queries.delivery_age_preferences: sql.AGE_PREFERENCES,
    queries.delivery_age_preferences_refresh: sql.REFRESHED_AGE_PREFERENCES,
    queries.delivery_order_time: sql.ORDER_TIME,
    queries.delivery_orders_today: sql.ORDERS_TODAY,
    queries.delivery_order_status: sql.CURRENT_STATUSES,
    queries.delivery_unpaid_orders: sql.UNPAID_ORDERS,
    queries.delivery_unpaid_status_rows: sql.UNPAID_STATUS_ROWS,
    queries.delivery_city_payment_range: sql.CITY_PAYMENT_RANGE,
    queries.delivery_city_sales_rank: sql.CITY_SALES_RANK,
    queries.payment_reconciliation: sql.RECONCILIATION,
    queries.delivery_user_order_count: sql.USER_ORDER_COUNTS,
    queries.delivery_users_by_surname: sql.USERS_BY_SURNAME,
    queries.delivery_birthday_users: sql.BIRTHDAY_USERS,
    queries.delivery_birth_date_window: sql.BORN_AROUND_TODAY,
    queries.upcoming_birthdays: sql.BIRTHDAYS_AROUND_TODAY,
    queries.delivery_partners: sql.BAKERY_PARTNERS,
    queries.delivery_dishes_by_prefix: sql.SALADS,
    queries.delivery_restaurant_avg_price: sql.RESTAURANT_AVG_PRICE,
    queries.delivery_restaurant_search: sql.RESTAURANT_SEARCH,
    queries.delivery_expensive_share: sql.EXPENSIVE_SHARE,
    queries.delivery_category_avg_price: sql.CATEGORY_AVG_PRICE,
    queries.dish_price_overlaps: sql.PRICE_OVERLAPS,
    queries.dish_price_timeline: sql.PRICE_TIMELINE,
    queries.order_lines_priced: sql.PRICED_LINES,
    queries.delivery_above_average_dishes: sql.ABOVE_AVERAGE_DISHES,
}
ORDERED_QUERIES = {
    queries.delivery_category_avg_price,
    queries.delivery_above_average_dishes,
}

NOON = datetime(2021, 3, 1, 12)
OVERFLOW_AMOUNT = Decimal(10**12)


def make_payment_call(call_id, order_id, amount):
    return make_call(
        call_id, "add_payment", order_id=order_id, payment_sum=Decimal(amount)
    )


@pytest.mark.parametrize("query", QUERY_CASES)
def test_result_matches_sql(compare_with_sql, query):
    compare_with_sql(query, QUERY_CASES[query], ordered=query in ORDERED_QUERIES)


def test_requests_are_applied_exactly_once_and_continue_id_sequences(
    spark, tmp_path, stop_before_publishing
):
    initial_tables = {
        ORDERS: [(5, NOON, "ann")],
        STATUSES: [(5, 2, None, NOON, 40, Decimal(1))] * 2,
    }
    calls = [
        make_payment_call(1, 6, 10),
        make_call(2, "place_order", user_id="bob"),
        make_payment_call(3, 99, 20),
    ]
    later_calls = [
        make_payment_call(3, 99, 20),
        make_call(4, "place_order"),
        make_payment_call(5, 5, 30),
    ]
    first_dir = write_tables(
        tmp_path / "first", procedure_calls=calls, **initial_tables
    )
    second_dir = write_tables(tmp_path / "second", procedure_calls=calls + later_calls)
    output_dir = str(tmp_path / "out")
    first_run_tables = collect_published_tables(
        routines.apply_requests(spark, first_dir, output_dir)
    )
    with stop_before_publishing():
        routines.apply_requests(spark, second_dir, output_dir)
    assert collect_published_tables(Warehouse(spark, output_dir)) == first_run_tables

    tables = collect_published_tables(
        routines.apply_requests(spark, second_dir, output_dir)
    )
    assert [(row[0], row[2]) for row in tables[ORDERS]] == [
        (5, "ann"),
        (6, "bob"),
        (7, None),
    ]
    assert tables[routines.PAYMENTS] == [
        (5, 40, 1),
        (5, 43, 30),
        (6, 41, 10),
        (99, 42, 20),
    ]
    assert [row[:2] for row in tables[STATUSES]] == [
        (5, 2),
        (5, 2),
        (5, 2),
        (6, 2),
        (99, 2),
    ]
    sales = [
        (sale_id, user, amount) for sale_id, *_, user, amount in tables[routines.SALES]
    ]
    assert sales == [(1, "bob", 10), (2, "ann", 30)]
    assert tables[routines.UNMATCHED_PAYMENTS] == [(3, 99, 42, 20)]


def test_merged_sales_load_backfilled_and_new_payments_exactly_once(spark, tmp_path):
    existing_statuses = [
        (5, 2, None, None, 1, Decimal(7)),
        (5, 2, None, NOON, 1, Decimal(8)),
    ]
    existing_statuses += [
        (5, 2, None, NOON, 2, -OVERFLOW_AMOUNT),
        (99, 2, None, NOON, 3, Decimal(9)),
    ]
    calls = [
        make_payment_call(1, 5, OVERFLOW_AMOUNT),
        make_payment_call(2, 99, 1),
        make_payment_call(3, 5, OVERFLOW_AMOUNT - 1),
    ]
    input_tables = {
        ORDERS: [(5, NOON, "ann")],
        STATUSES: existing_statuses,
        JOURNAL: calls,
    }
    warehouse = Warehouse.temporary(spark, write_tables(tmp_path, **input_tables))
    for _ in range(2):
        with warehouse.change() as txn:
            routines.backfill_merged_sales(txn)
            routines.add_merged_payments(txn, txn.read(JOURNAL))
    tables = collect_published_tables(warehouse)
    assert [(row[0], row[-1]) for row in tables[MERGED_SALES]] == [
        (1, 8),
        (2, OVERFLOW_AMOUNT - 1),
    ]
    assert [(row[0], row[4]) for row in tables[STATUSES] if row[2]] == [(5, 5), (99, 4)]
    assert [row[0] for row in tables[rejections_of("add_payment")]] == [1]
    unmigrated_df = warehouse.read(routines.UNMIGRATED_PAYMENTS).select(
        "payment_id", "reason"
    )
    assert collect_rows(unmigrated_df) == [
        (2, "amount_too_large"),
        (3, "unknown_order"),
        (4, "unknown_order"),
    ]


def test_every_user_is_either_migrated_or_rejected(spark, sample_dir):
    with Warehouse.temporary(spark, sample_dir).change() as txn:
        all_users_df = customers.migrate_users(txn)
    typed_df = txn.read(customers.TYPED_USERS)
    rejected_df = txn.read(customers.REJECTED_USERS)
    assert typed_df.columns == txn.read("delivery_users").columns
    assert dict(typed_df.dtypes)["birth_date"] == "date"
    assert (
        0
        < rejected_df.count()
        == all_users_df.count() - typed_df.select("user_id").distinct().count()
    )


def test_refresh_appends_completed_days_without_rewriting_existing_files(
    spark, tmp_path
):
    def make_order(month_day):
        fields = {
            "order_dt": datetime(2021, *month_day),
            "user_id": "ann",
            "order_items": [("soup", 2)],
        }
        return {"order_id": month_day[1], **fields}

    input_dir = write_tables(
        tmp_path / "in",
        delivery_orders=map(make_order, [(2, 27), (2, 28), (3, 1)]),
        dishes=[{"object_id": "soup", "spicy": 1, "fish": 0}],
        delivery_users=[{"user_id": " ANN", "birth_date": "2000-02-29"}],
    )

    def refresh(*month_day):
        warehouse = preferences.refresh_report(
            spark, input_dir, str(tmp_path), date(2021, *month_day)
        )
        return warehouse.read(preferences.DAILY_REPORT)

    assert collect_rows(refresh(2, 27)) == []
    first_df = refresh(2, 28)
    second_df = refresh(3, 1)
    assert set(first_df.inputFiles()) < set(second_df.inputFiles())
    assert collect_rows(second_df) == [
        (date(2021, 2, 27), "0-20", date(2021, 2, 28), 100, 0, None),
        (date(2021, 2, 28), "20-30", date(2021, 3, 1), 100, 0, None),
    ]
    assert (
        collect_rows(refresh(2, 28))
        == collect_rows(refresh(3, 1))
        == collect_rows(second_df)
    )


def test_quantiles_are_actual_payments_within_rank_tolerance(spark, input_dir):
    amounts_by_city = dict(collect_rows(run_sql(sql.CITY_PAYMENT_SIZES, input_dir)))
    actual = collect_rows(queries.approx_city_payment_quantiles(spark, input_dir))
    assert [row[:2] for row in actual] == [
        (city, len(amounts)) for city, amounts in amounts_by_city.items()
    ]
    for city, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, amount in enumerate(amounts_by_city[city], 1)
                if amount == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_quantiles_stay_within_tolerance_when_payment_count_exceeds_sketch_size(spark):
    orders_df = spark.range(1, 100_001).selectExpr("id AS order_id", "1L AS city_id")
    statuses_df = orders_df.selectExpr(
        "order_id", "order_id AS payment_id", "order_id AS payment_sum"
    )
    (row,) = collect_rows(
        estimate_city_payment_quantiles(
            orders_df, statuses_df, {"p50": 0.5, "p99": 0.99}
        )
    )
    assert list(map(float, row)) == pytest.approx([1, 100_000, 50_000, 99_000], abs=500)


def test_quantiles_preserve_decimal_precision_for_large_payments(spark, tmp_path):
    amounts = [
        Decimal("0.07"),
        Decimal("1234567890123456.78"),
        Decimal("9999999999999999.99"),
    ]
    statuses = [
        (5, 2, None, NOON, payment_id, amount)
        for payment_id, amount in enumerate(amounts)
    ]
    input_dir = write_tables(
        tmp_path, delivery_orders=[(5, NOON)], order_statuses=statuses
    )
    actual = collect_rows(queries.approx_city_payment_quantiles(spark, input_dir))
    assert actual == [(None, 3, amounts[1], amounts[2], amounts[2])]


def test_risk_scores_exceed_auc_threshold_on_holdout_orders(spark, sample_dir):
    scored_df = queries.unpaid_order_risk(spark, sample_dir)
    assert_matches_sql(
        scored_df, sql.UNPAID_FLAGS_THIS_QUARTER, sample_dir, keys=["risk"]
    )
    rows = collect_rows(scored_df.select("risk", "is_unpaid"))
    paid, unpaid = (
        [score for score, is_unpaid in rows if is_unpaid == label]
        for label in (False, True)
    )
    u_statistic = (
        sum(
            bisect.bisect_left(paid, score) + bisect.bisect_right(paid, score)
            for score in unpaid
        )
        / 2
    )
    assert u_statistic / len(paid) / len(unpaid) > 0.68
    assert 0 < rows[0][0] < rows[-1][0] < 1


def test_risk_scores_are_independent_of_holdout_statuses_and_partitioning(
    spark, damaged_dir
):
    orders_df, statuses_df = read_tables(spark, damaged_dir, ORDERS, STATUSES)
    cutoff = date(2021, 10, 1)
    train_statuses_df = statuses_df.join(
        orders_df.filter(to_date("order_dt") < cutoff), "order_id", "left_semi"
    )
    scores = collect_rows(
        risk.score_orders_from(orders_df, statuses_df, cutoff).drop("is_unpaid")
    )
    rescored_df = risk.score_orders_from(
        orders_df.repartition(7), train_statuses_df, cutoff
    ).drop("is_unpaid")
    assert collect_rows(rescored_df) == scores
    assert all(0 < score < 1 for _, score in scores)


def test_workload_stores_every_result_and_logs_every_execution(
    spark, small_dir, tmp_path
):
    workload.run_workload(spark, small_dir, str(tmp_path), queries.WORKLOAD_QUERIES)
    rerun_queries = {"partners": queries.delivery_partners}
    tables = collect_published_tables(
        workload.run_workload(spark, small_dir, str(tmp_path), rerun_queries)
    )
    executions = tables.pop(workload.EXECUTIONS)
    assert (len(tables), len(executions)) == (15, 16)
    for _, name, duration_ms, row_count in executions:
        assert duration_ms > 0 and row_count == len(tables[f"workload.{name}"])


def test_workload_report_lists_five_slowest_queries_with_row_counts(spark, small_dir):
    rows = queries.delivery_query_workload(spark, small_dir).orderBy("place").collect()
    assert [row.place for row in rows] == [1, 2, 3, 4, 5]
    assert [row.mean_time for row in rows] == sorted(
        (row.mean_time for row in rows), reverse=True
    )
    for row in rows:
        assert (
            row.total_rows
            == queries.WORKLOAD_QUERIES[row.query_text](spark, small_dir).count()
        )


def test_statements_are_ranked_by_unrounded_mean_time(spark):
    exec_times = {"a": ["1.00"], "b": ["1.00", "1.00", "1.01"], "c": ["1.00"]}
    rows = [(0, name, Decimal(ms), 2) for name in exec_times for ms in exec_times[name]]
    schema = "dbid int, query_text string, exec_time decimal(18,2), rows bigint"
    assert collect_rows(
        workload.find_slowest_statements(make_df(spark, schema, rows), 2)
    ) == [
        (0, 1, "b", 1, Decimal("3.01"), 1, Decimal("1.01"), 3, 6),
        (0, 2, "a", 1, 1, 1, 1, 1, 2),
    ]
