"""Three storage layouts of the event log, each optimized for one query pattern."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    hll_sketch_agg,
    lit,
    pmod,
    row_number,
    to_date,
)

from tallyhall.operators.merge import filter_new_rows, prune_partitions
from tallyhall.operators.ranking import first_per_group
from tallyhall.operators.skew import HotKeys
from tallyhall.settings import shuffle_partitions
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Transaction, Snapshot, Warehouse

LOGS = "user_logs"
LOGS_BY_QUARTER = "activity.logs_by_quarter"
LOGS_BY_VISITOR = "activity.logs_by_visitor"
DAILY_SKETCHES = "activity.daily_visitor_sketches"

EVENT_COLUMNS = ["log_id", "visitor_uuid", "event_name", "event_dt"]
QUARTER_COLUMNS = ["log_year", "log_quarter"]

# Log2 of the number of registers per sketch: at most 16 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Default number of hash buckets for a new visitor table.
VISITOR_BUCKETS = 32

_BUCKET_COUNT_KEY = f"{LOGS_BY_VISITOR} buckets"


def store_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    visitor_buckets: int = VISITOR_BUCKETS,
) -> Warehouse:
    """Incrementally load new input events into all three activity tables.

    An existing visitor table keeps the bucket count it was created with.
    """
    return load(
        Warehouse(spark, output_dir),
        read_table(spark, input_dir, LOGS),
        visitor_buckets,
    )


def load(
    warehouse: Warehouse, logs: DataFrame, visitor_buckets: int = VISITOR_BUCKETS
) -> Warehouse:
    """Append new events and backfill any missing table from the quarterly table."""
    with warehouse.change() as change:
        add_actions(change, logs)
        if LOGS_BY_VISITOR not in change.names:
            write_by_visitor(
                change,
                change.read(LOGS_BY_QUARTER).drop(*QUARTER_COLUMNS),
                visitor_buckets,
            )
        if DAILY_SKETCHES not in change.names:
            change.replace(
                DAILY_SKETCHES, build_daily_sketches(change.read(LOGS_BY_QUARTER))
            )
    return warehouse


def add_actions(change: Transaction, logs: DataFrame) -> None:
    """Append new events to the quarterly table and to each derived table that already exists."""
    new_events = append_by_quarter(change, logs).drop(*QUARTER_COLUMNS)
    if LOGS_BY_VISITOR in change.names:
        change.append(
            LOGS_BY_VISITOR,
            _partition_by_visitor(new_events, change.marks[_BUCKET_COUNT_KEY]),
        )
    if DAILY_SKETCHES in change.names:
        change.append(DAILY_SKETCHES, build_daily_sketches(new_events))


def visitor_actions(spark: SparkSession, store_dir: str, visitor: str) -> DataFrame:
    """Return one visitor's events from an existing warehouse, numbered in time order (read-only).

    Events are numbered within each hour, then offset by the event count of all earlier hours. The
    counts are derived from the numbered rows, with all their columns, so the table is scanned once.
    """
    events = _read_visitor_rows(Warehouse(spark, store_dir).snapshot(), visitor)
    hour_key = expr("struct(event_dt IS NULL, date(event_dt), hour(event_dt))")
    hour_window = Window.partitionBy("hour").orderBy("event_dt", "log_id", "event_name")
    events = events.withColumn("hour", hour_key).withColumn(
        "within", row_number().over(hour_window)
    )
    hourly_counts = events.groupBy("visitor_uuid", "hour").agg(
        F.max("within").alias("count")
    )
    visitor_window = Window.partitionBy("visitor_uuid").orderBy("hour")
    offset = F.sum("count").over(visitor_window) - col("count")
    hourly_offsets = hourly_counts.select("hour", offset.alias("earlier"))
    step_no = col("earlier") + col("within")
    return events.join(hourly_offsets, "hour").select(
        *EVENT_COLUMNS, step_no.alias("step_no")
    )


def quarter_actions(
    spark: SparkSession, store_dir: str, year: int, quarter: int
) -> DataFrame:
    """Return one quarter's events from an existing warehouse (read-only)."""
    return read_quarter(Warehouse(spark, store_dir).snapshot(), year, quarter).select(
        *EVENT_COLUMNS
    )


def append_by_quarter(change: Transaction, logs: DataFrame) -> DataFrame:
    """Append events that aren't stored yet, partitioned by year and quarter, and return them.

    Duplicates of an event share its quarter, so existing IDs are read only from the partitions in
    the incoming batch. One scan of `logs` yields both those partitions and the IDs to look up.
    """
    partition_exprs = {
        "log_year": F.year("event_dt"),
        "log_quarter": F.quarter("event_dt"),
    }
    existing = change.read_if_present(LOGS_BY_QUARTER)
    incoming_keys = logs.withColumns(partition_exprs).select("log_id", *QUARTER_COLUMNS)
    try:
        if existing is not None:
            existing = prune_partitions(
                existing, incoming_keys.persist(StorageLevel.DISK_ONLY), QUARTER_COLUMNS
            )
        new_events = filter_new_rows(
            logs.distinct(), existing, ["log_id"], incoming_keys
        )
        return change.record(
            LOGS_BY_QUARTER, new_events.withColumns(partition_exprs), QUARTER_COLUMNS
        )
    finally:
        incoming_keys.unpersist()


def read_quarter(tables: Snapshot, year: int, quarter: int) -> DataFrame:
    """Read one quarter's events. Partition pruning skips the files of all other quarters."""
    in_quarter = (col("log_year") == year) & (col("log_quarter") == quarter)
    return tables.read(LOGS_BY_QUARTER).filter(in_quarter)


def write_by_visitor(
    change: Transaction,
    events: DataFrame,
    buckets: int = VISITOR_BUCKETS,
    *,
    drop_copies: bool = False,
) -> None:
    """Write distinct events partitioned by visitor hash and sorted by visitor within each bucket.

    A lookup reads one bucket and skips most of it using Parquet statistics. If the input may have
    duplicates, set `drop_copies` to deduplicate it in the same shuffle that partitions the rows.
    """
    change.replace(
        LOGS_BY_VISITOR, _partition_by_visitor(events, buckets, drop_copies), ["bucket"]
    )
    change.marks[_BUCKET_COUNT_KEY] = buckets


def read_visitor(tables: Snapshot, visitor: str) -> DataFrame:
    """Read one visitor's events in time order."""
    events = _read_visitor_rows(tables, visitor).select(
        "log_id", "event_name", "event_dt"
    )
    return events.orderBy(asc_nulls_last("event_dt"), "log_id")


def build_daily_sketches(logs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of `visitors` for each day and event name."""
    return (
        logs.filter("event_dt IS NOT NULL")
        .groupBy(to_date("event_dt").alias("log_day"), "event_name")
        .agg(hll_sketch_agg("visitor_uuid", _HLL_LG_CONFIG_K).alias("visitors"))
    )


def _partition_by_visitor(
    events: DataFrame, buckets: int, drop_copies: bool = False
) -> DataFrame:
    """Bucket and sort events for writing. Rebalancing splits large buckets into evenly sized files."""
    bucketed = events.withColumn("bucket", _bucket_id(col("visitor_uuid"), buckets))
    partitioned = (
        _range_partition_and_deduplicate(bucketed)
        if drop_copies
        else bucketed.hint("rebalance", "bucket")
    )
    return partitioned.sortWithinPartitions("bucket", "visitor_uuid")


def _range_partition_and_deduplicate(bucketed: DataFrame) -> DataFrame:
    """Range-partition events in storage order and deduplicate. `log_id` splits skewed visitors.

    Duplicates land in the same partition, and the sort already required for the write makes them
    adjacent. Events with enough duplicates to skew a partition are deduplicated beforehand.
    """
    sort_columns = ["bucket", "visitor_uuid", "log_id"]
    all_columns = [
        *sort_columns,
        *(name for name in bucketed.columns if name not in sort_columns),
    ]
    events = HotKeys.find(bucketed, "log_id").apply(
        bucketed, lambda df: df, DataFrame.distinct
    )
    # Sampled range bounds are approximate. Doubling the count keeps the largest below normal task size.
    num_partitions = 2 * shuffle_partitions(bucketed.sparkSession)
    return first_per_group(
        events.repartitionByRange(num_partitions, *sort_columns),
        all_columns,
        sort_columns,
    )


def _read_visitor_rows(tables: Snapshot, visitor: str) -> DataFrame:
    events = tables.read(LOGS_BY_VISITOR)
    in_bucket = col("bucket") == _bucket_id(
        lit(visitor), tables.marks[_BUCKET_COUNT_KEY]
    )
    return events.filter(in_bucket & (col("visitor_uuid") == visitor))


def _bucket_id(visitor: Column, buckets: int) -> Column:
    return pmod(F.hash(visitor), lit(buckets))
