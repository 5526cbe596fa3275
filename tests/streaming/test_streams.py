"""Tests for the streaming jobs: results, late-arriving data and restart recovery."""

import os
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhall.plans.activity import sql as activity_sql
from tallyhall.plans.activity.stores import LOGS_BY_QUARTER
from tallyhall.plans.delivery import queries as delivery
from tallyhall.plans.delivery import sql as delivery_sql
from tallyhall.plans.delivery.routines import ORDERS, apply_requests, order_ledger
from tallyhall.plans.journal import JOURNAL
from tallyhall.plans.payroll import sql as payroll_sql
from tallyhall.sources.schemas import table_path
from tallyhall.sources.scratch import materialize
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import WRITES_PER_MERGE, Warehouse
from tallyhall.streaming import jobs, queries, sql
from tallyhall.streaming.feeds import Feed, table_as_feed
from tests.support import (
    assert_matches_sql,
    make_call,
    make_df,
    collect_rows,
    write_tables,
)

# Maps each stream name to (query, warehouse result reader, reference SQL).
STREAM_CASES = {
    "user-logs": (
        queries.stream_user_logs,
        lambda snapshot: snapshot.read(LOGS_BY_QUARTER),
        activity_sql.LOGS_WITH_QUARTER,
    ),
    "order-statuses": (
        queries.stream_order_status,
        jobs.current_statuses,
        sql.ORDER_STATES,
    ),
    "payments": (queries.stream_add_payment, jobs.sales_per_user, sql.SALES_PER_USER),
    "timesheets": (
        queries.stream_log_work,
        jobs.project_counts,
        sql.PROJECT_ENTRY_COUNTS,
    ),
    "rate-history": (
        queries.stream_rate_history,
        jobs.rate_history,
        payroll_sql.RATE_HISTORY,
    ),
}


def apply_batches(warehouse, job, table, *batches):
    for batch in batches:
        with warehouse.change() as txn:
            job(txn, make_df(warehouse.spark, table, batch))
    return warehouse.snapshot()


@pytest.mark.parametrize("name", STREAM_CASES)
def test_out_of_order_stream_matches_batch_result(
    spark, damaged_dir, as_if_large, name
):
    query, _, reference_sql = STREAM_CASES[name]
    assert_matches_sql(query(spark, damaged_dir), reference_sql, damaged_dir)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_recovers_from_interruptions_before_and_after_publishing(
    spark, sample_dir, tmp_path, stop_before_publishing, stop_after_publishing, name
):
    _, read_result, reference_sql = STREAM_CASES[name]
    source_table = pq.read_table(table_path(sample_dir, jobs.STREAMS[name][0]))
    feed_dir = tmp_path / "feed"
    midpoint = source_table.num_rows // 2
    feed_dir.mkdir()

    def run():
        return jobs.run_stream(
            spark, name, str(feed_dir), sample_dir, str(tmp_path / "out"), 1
        )

    pq.write_table(source_table[midpoint:], feed_dir / "first.parquet")
    with stop_before_publishing():
        run()
    with stop_after_publishing():
        run()
    pq.write_table(source_table[: midpoint + 100], feed_dir / "late.parquet")
    # Simulate a file copied from an archive, which keeps its old modification time.
    os.utime(feed_dir / "late.parquet", (1, 1))
    assert_matches_sql(read_result(run().snapshot()), reference_sql, sample_dir)


def test_table_as_feed_streams_all_rows_in_multiple_batches(spark, small_dir):
    batch_sizes = []
    feed = table_as_feed(spark, small_dir, "user_logs", 3)
    stream = feed.start(
        Warehouse.temporary(spark),
        "sizes",
        lambda _, df: batch_sizes.append(df.count()),
    )
    stream.awaitTermination()
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes)
        == pq.read_metadata(table_path(small_dir, "user_logs")).num_rows
    )


def test_running_stream_discovers_new_files(spark, small_dir, tmp_path):
    source_table = pq.read_table(table_path(small_dir, "user_logs"))
    batch_sizes = []
    feed = Feed("user_logs", str(tmp_path), 10)
    warehouse = Warehouse.temporary(spark)
    stream = feed.start(
        warehouse, "sizes", lambda _, df: batch_sizes.append(df.count()), "0.1 seconds"
    )
    try:
        for row_count in (3, 5):
            # Spark ignores hidden files, so writing one and renaming it prevents a partial read.
            pq.write_table(source_table[:row_count], tmp_path / ".arriving")
            (tmp_path / ".arriving").rename(tmp_path / f"{row_count}.parquet")
            # The first call may return based on a listing that started before the file arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert batch_sizes == [3, 5]


def test_late_save_can_add_and_retract_later_history_entries(spark, tmp_path):
    def make_save_call(month, rate):
        return make_call(
            month, "save_employee", datetime(2023, month, 1), employee_id="a", rate=rate
        )

    warehouse = Warehouse.temporary(
        spark, write_tables(tmp_path, employees=[("a", "Ann", 600)])
    )
    on_time = [make_save_call(2, 600), make_save_call(4, 700)]
    late = [make_save_call(1, None), make_save_call(3, 700)]
    snapshot = apply_batches(warehouse, jobs.track_rates, JOURNAL, on_time)
    assert collect_rows(jobs.rate_history(snapshot)) == [
        ("a", 4, 700, date(2023, 4, 1)),
        ("a", None, 600, date(2020, 12, 26)),
    ]
    snapshot = apply_batches(warehouse, jobs.track_rates, JOURNAL, late)
    history_df = jobs.rate_history(snapshot).select("call_id", "rate")
    assert collect_rows(history_df) == [(1, None), (2, 600), (3, 700), (None, 600)]


def test_late_status_does_not_overwrite_newer_status_or_rewrite_other_orders(spark):
    older_ts = datetime(2021, 1, 1)
    newer_ts = datetime(2021, 1, 2)
    warehouse = Warehouse.temporary(spark)
    job = jobs.track_order_statuses
    first = apply_batches(
        warehouse, job, "order_statuses", [(1, 5, None, newer_ts), (2, 1)]
    )
    second = apply_batches(
        warehouse, job, "order_statuses", [(1, 6, None, older_ts), (1, 2)]
    )
    assert collect_rows(jobs.current_statuses(second)) == [
        (1, 5, newer_ts, True),
        (2, None, None, False),
    ]
    files_before, files_after = (
        set(jobs.current_statuses(snapshot).inputFiles())
        for snapshot in (first, second)
    )
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )


def test_stream_compacts_output_and_cleans_up_scratch_tables(spark, small_dir):
    warehouse = Warehouse.temporary(spark)
    scratch_files = []

    def process_batch(txn, batch_df):
        materialized_df = materialize(batch_df, "batch")
        scratch_files.extend(materialized_df.inputFiles())
        txn.append("copy", materialized_df)
        jobs.track_order_statuses(txn, materialized_df)

    batch_count = WRITES_PER_MERGE + 1
    feed = table_as_feed(spark, small_dir, "order_statuses", batch_count)
    feed.start(warehouse, "statuses", process_batch).awaitTermination()
    snapshot = warehouse.snapshot()
    assert snapshot.version == len(scratch_files) == batch_count
    assert not any(
        os.path.exists(file.removeprefix("file://")) for file in scratch_files
    )
    assert [len(snapshot.read(name).inputFiles()) for name in snapshot.names] == [2, 2]
    assert_matches_sql(snapshot.read("copy"), "FROM order_statuses", small_dir)
    assert_matches_sql(jobs.current_statuses(snapshot), sql.ORDER_STATES, small_dir)


@pytest.mark.parametrize(
    ("name", "table"), [("payments", ORDERS), ("timesheets", "projects")]
)
def test_small_batch_does_not_shuffle_large_table(
    spark, tmp_path, configure, name, table
):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    keys = random.Random(0).sample(range(10**12), 100_000)
    rows = [(key if table == ORDERS else str(key),) for key in keys]
    input_dir = write_tables(tmp_path / "in", **{table: rows})
    calls = [
        make_call(1, "add_payment", order_id=keys[0]),
        make_call(2, "log_work", project_id=str(keys[0])),
    ]
    batch_df = read_table(
        spark, write_tables(tmp_path / "batch", procedure_calls=calls), JOURNAL
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    bytes_before = get_shuffle_write_bytes()
    with Warehouse.temporary(spark, input_dir).change() as txn:
        jobs.STREAMS[name][1](txn, batch_df)
    assert 0 < get_shuffle_write_bytes() - bytes_before < 50_000


def test_ledger_of_streamed_and_batch_requests_matches_sql(compare_with_sql):
    compare_with_sql(queries.delivery_order_ledger, delivery_sql.ORDER_LEDGER)


def test_streamed_payment_is_counted_once_in_every_report(spark, tmp_path):
    amount = Decimal(10)
    calls = [
        make_call(i, "add_payment", order_id=i, payment_sum=amount) for i in (1, 2)
    ]
    orders = [
        {"order_id": i, "user_id": f"u{i}", "final_cost": amount} for i in (1, 2, 3)
    ]
    input_dir = write_tables(
        tmp_path / "in", delivery_orders=orders, procedure_calls=calls
    )
    warehouse = Warehouse(spark, output_dir := str(tmp_path / "out"), input_dir)
    apply_batches(warehouse, jobs.STREAMS["payments"][1], JOURNAL, calls[1:])
    apply_requests(spark, input_dir, output_dir)
    ledger_rows = [row[4:] for row in collect_rows(order_ledger(spark, output_dir))]
    assert ledger_rows == [(2, 1, 1, 1, amount)] * 2 + [(None, 0, 0, 0, 0)]
    assert collect_rows(delivery.payment_reconciliation(spark, output_dir)) == [
        (3, "unpaid", amount, 0, 0)
    ]
    assert collect_rows(delivery.delivery_unpaid_orders(spark, output_dir)) == [
        (None, 1)
    ]
    user_orders_df = delivery.delivery_order_status(spark, output_dir, user_id="u2")
    assert collect_rows(user_orders_df.select("order_id")) == [(2,)]
