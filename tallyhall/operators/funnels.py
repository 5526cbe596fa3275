"""Funnel analysis over each key's ordered events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, lit, sort_array, struct

from tallyhall.operators.skew import HotKeys
from tallyhall.sources.scratch import materialize


def compute_funnel_stages(
    events: DataFrame,
    hot_keys: HotKeys,
    group_cols: Sequence[str],
    order: Sequence[str],
    num_stages: int,
) -> DataFrame:
    """Return one row per key, `group_cols` values and `stage` reached after all earlier stages.

    Events have a `stage` from 1 to `num_stages`. A regular key's events are collected and folded
    in order. Hot keys avoid collecting: each stage is its earliest event after the previous stage.
    """
    group_keys = [hot_keys.key, *group_cols]
    ranked_df = events.select(*group_keys, struct(*order).alias("rank"), "stage")

    def advance_stage(current_stage: Column, event: Column) -> Column:
        return current_stage + (event["stage"] == current_stage + 1).cast("int")

    def compute_with_fold(subset_df: DataFrame) -> DataFrame:
        sorted_events = sort_array(collect_list(struct("rank", "stage")))
        max_stage_df = subset_df.groupBy(*group_keys).agg(
            aggregate(sorted_events, lit(0), advance_stage).alias("last")
        )
        return max_stage_df.filter("last > 0").selectExpr(
            *group_keys, "explode(sequence(1, last)) AS stage"
        )

    def compute_with_joins(subset_df: DataFrame) -> DataFrame:
        subset_df = materialize(subset_df, "hot-events")
        reached_df = None
        for stage in range(1, num_stages + 1):
            stage_events = subset_df.filter(col("stage") == stage)
            if reached_df is not None:
                previous_stage_df = reached_df.filter(col("stage") == stage - 1).drop(
                    "stage"
                )
                stage_events = stage_events.join(previous_stage_df, group_keys).filter(
                    "rank > since"
                )
            first_events = stage_events.groupBy(*group_keys, "stage").agg(
                F.min("rank").alias("since")
            )
            first_events = materialize(first_events, "stage")
            reached_df = (
                first_events if reached_df is None else reached_df.union(first_events)
            )
        return reached_df.drop("since")

    return hot_keys.apply(ranked_df, compute_with_fold, compute_with_joins)
