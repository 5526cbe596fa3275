"""Reports on average checks and managers, computed from raw cafe reports.

Checks are keyed by cafe name, so they are aggregated per name before the join to restaurants.
Window partitions hold at most two rows per name and day, so the date range bounds even hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    lag,
    lit,
    row_number,
    when,
    year,
)

from tallyhall.functions.money import rounded_mean, rounded_quotient
from tallyhall.operators.ranking import top_rows
from tallyhall.operators.skew import HotKeys, join_skewed_to_aggregate
from tallyhall.plans.cafe import entities
from tallyhall.plans.cafe.entities import CAFE_DAY_KEY
from tallyhall.settings import shuffle_partitions


def compute_year_over_year(raw: DataFrame, skip_year: int) -> DataFrame:
    """Compute each restaurant's yearly average check and its change from the previous included year."""
    prev_avg_check = lag("avg_check").over(
        Window.partitionBy("cafe_name").orderBy("report_year")
    )
    change = col("avg_check") - col("prev_avg_check")
    yearly_checks = (
        entities.extract_avg_checks(raw.filter(year("report_date") != skip_year))
        .groupBy("cafe_name", year("report_date").alias("report_year"))
        .agg(rounded_mean("avg_check").alias("avg_check"))
        .withColumn("prev_avg_check", prev_avg_check)
        .withColumn("change_pct", rounded_quotient(change * 100, col("prev_avg_check")))
    )
    return join_skewed_to_aggregate(
        entities.extract_restaurants(raw), yearly_checks, "cafe_name"
    )


def rank_by_manager_turnover(raw: DataFrame, n: int) -> DataFrame:
    """Return the top `n` restaurant names by manager count. Managers sharing a name all count."""
    managers_per_name = entities.extract_managers(raw).groupBy("manager").count()
    manager_counts = (
        join_skewed_to_aggregate(
            entities.extract_tenures(raw), managers_per_name, "manager"
        )
        .groupBy("cafe_name")
        .agg(F.sum("count").alias("manager_count"))
        .join(entities.extract_restaurant_names(raw), "cafe_name")
    )
    top_cafes = top_rows(manager_counts, [desc("manager_count"), "cafe_name"], n)
    return top_cafes.select("place", "cafe_name", "manager_count")


def compute_manager_performance(raw: DataFrame) -> DataFrame:
    """Compute each manager name's average check over all days of their tenures, whoever reported.

    A tenure's totals are the cafe's running totals on its last day minus those on the day before
    it starts. This avoids a range join between checks and tenures.
    """
    boundaries = (
        entities.extract_tenures(raw)
        .withColumn("eve", date_sub("first_day", 1))
        .unpivot(["cafe_name", "manager"], ["eve", "last_day"], "end", "report_date")
    )
    boundary_days = (
        boundaries.select(*CAFE_DAY_KEY)
        .distinct()
        .join(entities.extract_restaurant_names(raw), "cafe_name")
    )
    is_start = col("end") == "eve"
    check_total = F.sum(when(is_start, -col("total")).otherwise(col("total")))
    check_count = F.sum(when(is_start, -col("count")).otherwise(col("count")))
    return (
        boundaries.join(_compute_running_totals(raw, boundary_days), CAFE_DAY_KEY)
        .groupBy("manager")
        .agg(
            count_if(is_start).alias("cafe_count"),
            check_count.alias("check_count"),
            rounded_quotient(check_total, check_count).alias("avg_check"),
        )
    )


def compute_manager_stints(raw: DataFrame) -> DataFrame:
    """Find the continuous stints of each manager name at each cafe name (gaps and islands).

    A stint ends when the cafe reports a day under other managers only. Days with no report or no
    named manager do not end it. `extract_tenures` merges these stints into a single period.
    """
    manager_days = raw.select(*CAFE_DAY_KEY, "manager").dropna().distinct()
    day_no = row_number().over(Window.partitionBy("cafe_name").orderBy("report_date"))
    cafe_days = (
        manager_days.select(*CAFE_DAY_KEY).distinct().withColumn("day_no", day_no)
    )
    manager_window = Window.partitionBy("cafe_name", "manager").orderBy("report_date")
    return (
        join_skewed_to_aggregate(manager_days, cafe_days, CAFE_DAY_KEY)
        .withColumn("days_missed", col("day_no") - row_number().over(manager_window))
        .groupBy("cafe_name", "manager", "days_missed")
        .agg(
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
            count("*").alias("report_days"),
        )
        .drop("days_missed")
    )


def _compute_running_totals(raw: DataFrame, target_days: DataFrame) -> DataFrame:
    """Compute the running check `total` and `count` at each distinct name and date in `target_days`.

    Reports are shuffled once, by cafe name, and only the target days are returned. Hot keys are
    pre-aggregated by day. All inputs of the union are co-partitioned, so the window needs no shuffle.
    """
    # Each task buffers its rows three times (twice to group, once to sort), so triple the partitions.
    num_partitions = 3 * shuffle_partitions(raw.sparkSession)

    def repartition_by_name(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "cafe_name")

    daily_reports = HotKeys.find(raw, "cafe_name").apply(
        raw,
        lambda df: entities.aggregate_daily_reports(repartition_by_name(df)),
        lambda df: repartition_by_name(entities.aggregate_daily_reports(df)),
    )
    marker_rows = repartition_by_name(target_days).withColumn("is_wanted", lit(True))
    running_window = Window.partitionBy("cafe_name").orderBy("report_date")
    return (
        daily_reports.unionByName(marker_rows, allowMissingColumns=True)
        .select(
            *CAFE_DAY_KEY,
            "is_wanted",
            F.sum("avg_check").over(running_window).alias("total"),
            count("avg_check").over(running_window).alias("count"),
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )
