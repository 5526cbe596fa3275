"""Reports on site events. The log may contain duplicate rows, which are counted once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    quarter,
    sequence,
    to_date,
    try_divide,
    year,
)

from tallyhall.functions.dates import midnight, quarter_bounds
from tallyhall.operators.funnels import compute_funnel_stages
from tallyhall.operators.ordering import add_row_number_per_key
from tallyhall.operators.sessions import sessionize
from tallyhall.operators.skew import HotKeys
from tallyhall.plans.activity.stores import QUARTER_COLUMNS


def filter_events_since(logs: DataFrame, start_date: date) -> DataFrame:
    """Return distinct events on or after `start_date`, with no upper bound."""
    return logs.filter(col("event_dt") >= midnight(start_date)).distinct()


def build_visitor_timelines(logs: DataFrame) -> DataFrame:
    """Number each visitor's events chronologically, with null timestamps last."""
    order = [asc_nulls_last("event_dt"), "log_id"]
    numbered_df = add_row_number_per_key(
        logs.filter("visitor_uuid IS NOT NULL"), "visitor_uuid", order, "step_no"
    )
    return numbered_df.select(
        "visitor_uuid", "step_no", "log_id", "event_name", "event_dt"
    )


def sessionize_events(logs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Split each visitor's events into sessions at inactivity gaps longer than `max_gap`."""
    events = logs.select("log_id", "visitor_uuid", "event_dt").dropna()
    sessions = HotKeys.find(logs, "visitor_uuid").reduce(
        events,
        lambda subset_df: sessionize(
            subset_df.distinct(), "visitor_uuid", "event_dt", max_gap
        ),
    )
    return sessions.withColumnRenamed("events", "actions")


def aggregate_quarter_activity(logs: DataFrame, report_date: date) -> DataFrame:
    """Count events and unique visitors per day and event type in the quarter of `report_date`."""
    start, end = map(midnight, quarter_bounds(report_date))
    return (
        logs.filter((col("event_dt") >= start) & (col("event_dt") < end))
        .select(
            "log_id", "visitor_uuid", "event_name", to_date("event_dt").alias("log_day")
        )
        .distinct()
        .groupBy("log_day", "event_name")
        .agg(
            count("*").alias("actions"),
            count_distinct("visitor_uuid").alias("visitors"),
        )
    )


def compute_quarterly_funnel(logs: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Compute visitors and conversion per quarter and stage. Stages must be completed in order."""
    if len(set(stages)) < len(stages):
        raise ValueError("each stage must have its own action")
    stage_names = lit(list(stages))
    valid_logs = logs.dropna(subset=["visitor_uuid", "event_dt"]).withColumns(
        {
            "log_year": year("event_dt"),
            "log_quarter": quarter("event_dt"),
            "stage": array_position(stage_names, col("event_name")).cast("int"),
        }
    )
    events = valid_logs.filter("stage > 0")
    hot_keys = HotKeys.find(events, "visitor_uuid")
    reached_df = compute_funnel_stages(
        events, hot_keys, QUARTER_COLUMNS, ["event_dt", "log_id"], len(stages)
    )
    stage = explode(sequence(lit(1), lit(len(stages)))).alias("stage")
    all_stages_df = (
        valid_logs.select(*QUARTER_COLUMNS)
        .distinct()
        .select("*", stage)
        .unionByName(reached_df, True)
    )
    counts_df = all_stages_df.groupBy(*QUARTER_COLUMNS, "stage").agg(
        count("visitor_uuid").alias("visitors")
    )
    previous_stage_visitors = lag("visitors").over(
        Window.partitionBy(*QUARTER_COLUMNS).orderBy("stage")
    )
    return counts_df.select(
        *QUARTER_COLUMNS,
        col("stage").alias("stage_no"),
        element_at(stage_names, col("stage")).alias("event_name"),
        "visitors",
        try_divide("visitors", previous_stage_visitors).alias("conversion"),
    )


def summarize_quarters(partitioned_logs: DataFrame) -> DataFrame:
    """Return the row count, unique visitor count and time range of each quarter partition."""
    return partitioned_logs.groupBy(*QUARTER_COLUMNS).agg(
        count("*").alias("log_rows"),
        count_distinct("visitor_uuid").alias("visitors"),
        F.min("event_dt").alias("first_dt"),
        F.max("event_dt").alias("last_dt"),
    )


def estimate_quarterly_visitors(sketches: DataFrame) -> DataFrame:
    """Roll up daily HLL sketches to active days and visitor estimates by quarter and event type."""
    quarter_cols = [
        year("log_day").alias("log_year"),
        quarter("log_day").alias("log_quarter"),
    ]
    return sketches.groupBy(*quarter_cols, "event_name").agg(
        count_distinct("log_day").cast("int").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors_estimate"),
    )
