"""Entry points for the event log jobs, each run on an input directory with default arguments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tallyhall.functions.dates import midnight
from tallyhall.operators.merge import union_all
from tallyhall.plans.activity import reports, stores
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

# Default reporting date for the delivery service's jobs.
TODAY = date(2021, 12, 31)

EXAMPLE_VISITOR = "7a3c9e51-d2b8-1046-b9f7-58e0c6a4d213"

ORDER_FUNNEL = ("main_page", "restaurant_page", "add_to_cart", "checkout", "pay")


def user_logs_partition_by_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the event log partitioned by calendar quarter and summarize each partition."""
    with Warehouse.temporary(spark).change() as transaction:
        stores.append_by_quarter(transaction, _read_logs(spark, input_dir))
    return reports.summarize_quarters(transaction.read(stores.LOGS_BY_QUARTER))


def user_logs_visitor_lookup(
    spark: SparkSession, input_dir: str, *, visitor: str = EXAMPLE_VISITOR
) -> DataFrame:
    """Write the event log clustered by visitor and read back one visitor's events."""
    with Warehouse.temporary(spark).change() as transaction:
        stores.write_by_visitor(
            transaction, _read_logs(spark, input_dir), drop_copies=True
        )
    return stores.read_visitor(transaction, visitor)


def user_logs_store_serving(
    spark: SparkSession,
    input_dir: str,
    *,
    first_load_before: date = date(2021, 11, 15),
    visitor: str = EXAMPLE_VISITOR,
    year: int = 2021,
    quarter: int = 4,
) -> DataFrame:
    """Load two batches into one warehouse, looking up a visitor and a quarter after each load."""
    logs = _read_logs(spark, input_dir)
    warehouse = Warehouse.temporary(spark)
    results = []
    batches = logs.filter(col("event_dt") < midnight(first_load_before)), logs
    for load_no, batch_df in enumerate(batches, 1):
        stores.load(warehouse, batch_df)
        lookups = {
            "visitor": stores.visitor_actions(spark, warehouse.location, visitor),
            "quarter": stores.quarter_actions(spark, warehouse.location, year, quarter),
        }
        for lookup_name, events in lookups.items():
            label_cols = lit(load_no).alias("load_no"), lit(lookup_name).alias("lookup")
            results.append(events.select(*label_cols, "*"))
    return union_all(results, fill_missing=True)


def quarter_order_funnel(
    spark: SparkSession, input_dir: str, *, stages: Sequence[str] = ORDER_FUNNEL
) -> DataFrame:
    """Count the visitors reaching each stage of the order funnel, per quarter."""
    return reports.compute_quarterly_funnel(_read_logs(spark, input_dir), stages)


def approx_quarter_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate quarterly unique visitors from them alone."""
    sketches = stores.build_daily_sketches(_read_logs(spark, input_dir))
    stored_sketches = Warehouse.temporary(spark).replace(
        stores.DAILY_SKETCHES, sketches
    )
    return reports.estimate_quarterly_visitors(stored_sketches)


def delivery_visitor_timeline(
    spark: SparkSession, input_dir: str, *, visitor: str = ""
) -> DataFrame:
    """Return chronological event timelines for all visitors, or only for `visitor` if given."""
    logs = _read_logs(spark, input_dir)
    return reports.build_visitor_timelines(
        logs.filter(col("visitor_uuid") == visitor) if visitor else logs
    )


def delivery_logs_from_today(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return events dated `today` or later, flagging future-dated ones in `after_today`."""
    recent_events = reports.filter_events_since(_read_logs(spark, input_dir), today)
    return recent_events.withColumn("after_today", to_date("event_dt") > today)


def delivery_logs_after_today(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return events dated after `today`, which indicate clock skew."""
    return reports.filter_events_since(
        _read_logs(spark, input_dir), today + timedelta(days=1)
    )


def current_quarter_activity(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Count events and unique visitors per day and event type in the current quarter."""
    return reports.aggregate_quarter_activity(_read_logs(spark, input_dir), today)


def visitor_sessions(
    spark: SparkSession, input_dir: str, *, idle_minutes: int = 30
) -> DataFrame:
    """Sessionize each visitor's events with an inactivity timeout of `idle_minutes`."""
    return reports.sessionize_events(
        _read_logs(spark, input_dir), timedelta(minutes=idle_minutes)
    )


def _read_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, stores.LOGS)
