"""Gap-based event sessionization."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
)

from tallyhall.functions.dates import midnight


def sessionize(
    events: DataFrame, key: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Split each key's events into sessions at inactivity gaps longer than `max_gap`.

    Returns the key, `session_start`, `session_end` and the number of `events`. Events with a null
    key or timestamp are dropped.

    A session can't be split inside a time bucket of length `max_gap`, so events are
    pre-aggregated to one row per key and bucket. The window's row count per key is then bounded
    by the time range, regardless of event volume.
    """
    gap = lit(max_gap // timedelta(microseconds=1)) * expr("INTERVAL 1 MICROSECOND")
    bucket = call_function("div", col(time_col) - midnight(date.min), gap)
    buckets_df = (
        events.filter(isnotnull(key) & isnotnull(time_col))
        .groupBy(key, bucket.alias("slot"))
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count("*").alias("events"),
        )
    )
    window = Window.partitionBy(key).orderBy("slot")
    is_new_session = col("first") - lag("last").over(window) > gap
    sessionized_df = buckets_df.withColumn("after_pause", is_new_session).withColumn(
        "session", count_if("after_pause").over(window)
    )
    return (
        sessionized_df.groupBy(key, "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
