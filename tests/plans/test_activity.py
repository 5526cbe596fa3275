"""Tests for the activity log jobs."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tallyhall.plans.activity import queries, reports, sql, stores
from tallyhall.sources.warehouse import Transaction, Warehouse
from tests.support import (
    collect_published_tables,
    make_df,
    physical_plan,
    collect_rows,
    run_sql,
    sort_rows,
)

QUERY_CASES = {
    queries.user_logs_partition_by_quarter: (sql.QUARTER_SUMMARY, {}),
    queries.user_logs_visitor_lookup: (sql.EXAMPLE_VISITOR_EVENTS, {"ordered": True}),
    queries.delivery_visitor_timeline: (sql.VISITOR_TIMELINES, {}),
    queries.delivery_logs_from_today: (sql.EVENTS_SINCE_TODAY, {}),
    queries.delivery_logs_after_today: (sql.EVENTS_AFTER_TODAY, {}),
    queries.current_quarter_activity: (sql.QUARTER_ACTIVITY, {}),
    queries.visitor_sessions: (sql.SESSIONS, {}),
    queries.user_logs_store_serving: (sql.LOOKUPS_AFTER_EACH_LOAD, {}),
    queries.quarter_order_funnel: (sql.ORDER_FUNNEL, {}),
}

# Synthetic data: duplicates, nulls in every column, and an ID shared by two different rows.
EDGE_CASE_ACTIONS = [
    *[(1, "a", "pay", datetime(2021, 3, 31, 23, 59))] * 2,
    (2, "a", None, datetime(2021, 3, 31, 23, 59)),
    *[(3, "a", "search", None)] * 2,
    *[(4, None, None, None)] * 2,
    (5, "b", "pay", datetime(2021, 4, 1)),
    (5, "c", "pay", datetime(2021, 4, 1)),
    (6, "a", "", datetime(2021, 1, 1)),
    (None, "", "pay", datetime(2021, 4, 1)),
]


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows read by its single file scan."""
    df.toArrow()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("query", QUERY_CASES)
def test_result_matches_sql(compare_with_sql, query):
    statement, options = QUERY_CASES[query]
    compare_with_sql(query, statement, **options)


def test_approx_visitor_counts_are_within_tolerance(spark, input_dir):
    estimated = collect_rows(queries.approx_quarter_visitors(spark, input_dir))
    exact = collect_rows(run_sql(sql.EXACT_QUARTER_VISITORS, input_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.03, abs=1
    )


def test_sketches_stay_small_and_count_returning_visitors_once(spark):
    logs_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS visitor_uuid",
        "'search' AS event_name",
        "timestamp_ntz'2021-01-01' + make_dt_interval(id div 100000) AS event_dt",
    )
    sketches_df = stores.build_daily_sketches(logs_df)
    assert sketches_df.agg(F.max(length("visitors"))).first()[0] < 17_000
    (row,) = collect_rows(reports.estimate_quarterly_visitors(sketches_df))
    assert row == (2021, 1, "search", 6, pytest.approx(200_000, rel=0.03))


def test_store_logs_is_idempotent_and_enables_data_skipping(
    spark, sample_dir, tmp_path, configure
):
    tables = collect_published_tables(
        stores.store_logs(spark, sample_dir, str(tmp_path))
    )
    snapshot = stores.store_logs(spark, sample_dir, str(tmp_path)).snapshot()
    for name in (stores.LOGS_BY_QUARTER, stores.LOGS_BY_VISITOR):
        assert collect_rows(snapshot.read(name)) == tables[name]

    configure({"spark.sql.adaptive.enabled": "false"})
    quarter_rows = [
        row for row in tables[stores.LOGS_BY_QUARTER] if row[-2:] == (2021, 2)
    ]
    assert (
        count_scanned_rows(stores.read_quarter(snapshot, 2021, 2))
        == len(quarter_rows)
        > 0
    )
    lookup_df = stores.read_visitor(snapshot, queries.EXAMPLE_VISITOR).groupBy().count()
    assert 0 < count_scanned_rows(lookup_df) < len(tables[stores.LOGS_BY_VISITOR]) / 4


def test_visitor_bucket_count_is_independent_of_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2003"})
    logs_df = make_df(spark, "user_logs", [(i, str(i)) for i in range(99)])
    with Warehouse.temporary(spark).change() as txn:
        stores.write_by_visitor(txn, logs_df, buckets=4)
    assert (
        len(
            {
                path.split("/")[-2]
                for path in txn.read(stores.LOGS_BY_VISITOR).inputFiles()
            }
        )
        == 4
    )


def test_incremental_load_reads_input_once_for_keys_and_once_for_rows(spark):
    warehouse = Warehouse.temporary(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    logs_df = make_df(spark, "user_logs", [(i, "a") for i in range(50)])
    stores.load(warehouse, logs_df.filter("log_id < 20"))
    stores.load(warehouse, logs_df.mapInArrow(track_rows_read, logs_df.schema))
    assert rows_read.value == 2 * 50
    assert warehouse.read(stores.LOGS_BY_QUARTER).count() == 50


def test_failed_load_does_not_leak_persisted_rdds(spark):
    logs_df = make_df(spark, "user_logs", EDGE_CASE_ACTIONS)
    warehouse = stores.load(Warehouse.temporary(spark), logs_df)
    get_persisted_rdds = spark._jsc.getPersistentRDDs
    persisted_before = set(get_persisted_rdds())
    with patch.object(Transaction, "record", side_effect=OSError), pytest.raises(
        OSError
    ):
        stores.load(warehouse, logs_df)
    assert set(get_persisted_rdds()) <= persisted_before


def test_incremental_loads_of_edge_cases_insert_only_new_actions(spark, as_if_large):
    warehouse = Warehouse.temporary(spark)
    for actions in ([], EDGE_CASE_ACTIONS[:4], [], EDGE_CASE_ACTIONS):
        stores.load(warehouse, make_df(spark, "user_logs", actions))
    for name in (stores.LOGS_BY_QUARTER, stores.LOGS_BY_VISITOR):
        assert collect_rows(
            warehouse.read(name).select(*stores.EVENT_COLUMNS)
        ) == sort_rows(set(EDGE_CASE_ACTIONS))
    steps_df = stores.visitor_actions(spark, warehouse.location, "a").select(
        "step_no", "log_id"
    )
    assert collect_rows(steps_df) == [(1, 6), (2, 1), (3, 2), (4, 3)]
    assert stores.visitor_actions(spark, warehouse.location, "nobody").isEmpty()


def test_visitor_lookup_scans_table_once(spark):
    warehouse = stores.load(
        Warehouse.temporary(spark), make_df(spark, "user_logs", EDGE_CASE_ACTIONS)
    )
    result_df = stores.visitor_actions(spark, warehouse.location, "a")
    result_df.collect()
    assert (
        physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_visitor_table_write_shuffles_and_sorts_once(spark, small_dir):
    with patch.object(
        Transaction, "replace", autospec=True, side_effect=Transaction.replace
    ) as replace_spy:
        queries.user_logs_visitor_lookup(spark, small_dir)
    plan = physical_plan(replace_spy.call_args.args[2])
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


@pytest.mark.parametrize(
    "actions", [[], EDGE_CASE_ACTIONS, EDGE_CASE_ACTIONS + EDGE_CASE_ACTIONS[-1:] * 50]
)
def test_write_by_visitor_deduplicates_actions(spark, as_if_large, actions):
    with Warehouse.temporary(spark).change() as txn:
        stores.write_by_visitor(
            txn, make_df(spark, "user_logs", actions), drop_copies=True
        )
    assert collect_rows(txn.read(stores.LOGS_BY_VISITOR).drop("bucket")) == sort_rows(
        set(actions)
    )


def test_hot_visitor_and_duplicates_do_not_skew_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    actions = [(i, "busy" if i % 2 else str(i)) for i in range(2000)] + [
        (0, "0")
    ] * 2000
    with patch.object(
        stores, "first_per_group", wraps=stores.first_per_group
    ) as dedup_spy:
        stores._partition_by_visitor(
            make_df(spark, "user_logs", actions), 4, drop_copies=True
        )
    partition_sizes_df = (
        dedup_spy.call_args.args[0].groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 500
