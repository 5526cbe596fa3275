"""Non-payment risk scoring for orders.

The model is a scorecard. Each feature value (order size bin, part of day and device) has a
weight of evidence: the amount by which it shifts the log-odds of non-payment. Weights come
from exact counts, so training is a single aggregation and scores are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    hour,
    lit,
    log,
    log2,
    sequence,
    when,
    zeroifnull,
)

from tallyhall.functions.dates import midnight
from tallyhall.plans.delivery.statuses import with_unpaid_flag
from tallyhall.sources.scratch import materialize

# Pseudo-count that smooths unpaid rates toward the base rate, so rare values get small weights.
_SMOOTHING_ORDERS = 20

_HOURS_PER_PART_OF_DAY = 6

# Size bins are narrow, so each bin's counts are pooled with those of its neighbors.
_SIZE_BINS_PER_DOUBLING = 4
_NEIGHBOR_SIZE_BINS = 3


@dataclass(frozen=True)
class Scorecard:
    """A fitted model: the overall unpaid rate and a `weight` per feature (`trait`) and `value`."""

    base_rate: float
    weights: DataFrame

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a `risk` score from 0 to 1. Feature values unseen in training get zero weight."""
        scored = orders
        log_odds = _log_odds(lit(self.base_rate))
        for feature, expr in _feature_columns().items():
            weights = self.weights.filter(col("trait") == feature)
            weights = weights.select("value", col("weight").alias(f"{feature}_weight"))
            scored = scored.withColumn("value", expr).join(weights, "value", "left")
            log_odds += zeroifnull(f"{feature}_weight")
        return scored.select(*orders.columns, (1 / (1 + exp(-log_odds))).alias("risk"))


def fit_scorecard(orders: DataFrame) -> Scorecard:
    """Fit a scorecard on orders labeled with an `is_unpaid` column."""
    features = _feature_columns()
    counts = orders.groupBy(
        *(expr.alias(feature) for feature, expr in features.items())
    ).agg(count_if("is_unpaid").alias("unpaid"), count("*").alias("orders"))
    counts = materialize(counts, "scorecard")
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in ("unpaid", "orders")]
    unpaid_count, total_count = counts.agg(*sum_exprs).first()
    base_rate = (unpaid_count + 1) / (total_count + 2)

    size_bin = when(col("trait") == "size_class", col("value").try_cast("int"))
    neighbor_bins = sequence(
        size_bin - _NEIGHBOR_SIZE_BINS, size_bin + _NEIGHBOR_SIZE_BINS
    ).cast("array<string>")
    smoothed_rate = (col("unpaid") + base_rate * _SMOOTHING_ORDERS) / (
        col("orders") + _SMOOTHING_ORDERS
    )
    weights = (
        counts.unpivot(["unpaid", "orders"], list(features), "trait", "value")
        .withColumn("value", explode(coalesce(neighbor_bins, array("value"))))
        .groupBy("trait", "value")
        .agg(*sum_exprs)
        .select(
            "trait",
            "value",
            (_log_odds(smoothed_rate) - _log_odds(lit(base_rate))).alias("weight"),
        )
    )
    return Scorecard(base_rate, weights)


def score_orders_from(
    orders: DataFrame, statuses: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on orders before `cutoff_date` and return actual labels and risk scores from then on."""
    labeled = with_unpaid_flag(orders, statuses)
    is_training = col("order_dt") < midnight(cutoff_date)
    scored = fit_scorecard(labeled.filter(is_training)).score(
        labeled.filter(~is_training)
    )
    return scored.select("order_id", "is_unpaid", "risk")


def _feature_columns() -> dict[str, Column]:
    cost = coalesce("final_cost", "total_cost")
    features = {
        "size_class": floor(log2(cost + 1) * _SIZE_BINS_PER_DOUBLING),
        "part_of_day": floor(hour("order_dt") / _HOURS_PER_PART_OF_DAY),
        "device": col("device_type"),
    }
    return {
        feature: coalesce(expr.cast("string"), lit(""))
        for feature, expr in features.items()
    }


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
