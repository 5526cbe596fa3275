"""Marketing report on the shares of spicy, fish and meat dishes per day and customer age group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, to_date, try_divide

from tallyhall.functions.conditions import first_matching_label
from tallyhall.functions.dates import age_in_years, midnight, strict_date
from tallyhall.functions.ids import normalize_id
from tallyhall.settings import shuffle_partitions
from tallyhall.sources.warehouse import Warehouse

FULL_REPORT = "delivery_reports.age_preferences"
DAILY_REPORT = "delivery_reports.age_preferences_by_day"
INPUT_TABLES = ("delivery_orders", "dishes", "delivery_users")

# Inclusive upper bound of each age group. Higher and unknown ages fall into OLDEST_GROUP.
AGE_GROUPS = {"0-20": 20, "20-30": 30, "30-40": 40}
OLDEST_GROUP = "40-100"

DISH_FLAGS = ("spicy", "fish", "meat")

_WATERMARK_KEY = f"{DAILY_REPORT} first open day"


def compute_age_preferences(
    orders: DataFrame, dishes: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Compute the percentage of portions with each flag, by order day and age group on `as_of`.

    An order counts once per matching user row. Duplicate user rows are pre-aggregated to a count
    to limit join fan-out, and portions are summed per dish and day before the join to dishes.
    """
    age = age_in_years(strict_date(col("birth_date")), as_of)
    age_conditions = {
        label: col("age") <= max_age for label, max_age in AGE_GROUPS.items()
    }
    age_group = first_matching_label(age_conditions, OLDEST_GROUP)
    customers = (
        users.withColumn("age", age)
        .groupBy(normalize_id("user_id").alias("user_id"), age_group.alias("age_group"))
        .agg(count("*").alias("spellings"))
    )
    portions = (
        orders.join(customers, "user_id")
        .select("*", inline("order_items"))
        .groupBy(to_date("order_dt").alias("order_day"), "age_group", "item")
        .agg(expr("sum(quantity * spellings) AS portions"))
    )
    share_exprs = (
        try_divide(F.sum(col("portions") * col(flag)) * 100.0, F.sum("portions")).alias(
            flag
        )
        for flag in DISH_FLAGS
    )
    flagged = portions.join(dishes.withColumnRenamed("object_id", "item"), "item")
    return flagged.groupBy("order_day", "age_group").agg(*share_exprs)


def refresh_report(
    spark: SparkSession, input_dir: str, output_dir: str, today: date
) -> Warehouse:
    """Append the days completed since the last refresh, leaving existing partitions unchanged.

    The refresh is incremental: it reads only those days' orders, so a daily run processes one day.
    """
    warehouse = Warehouse(spark, output_dir, input_dir)
    with warehouse.change() as change:
        watermark = date.fromisoformat(change.marks.get(_WATERMARK_KEY, str(date.min)))
        if watermark < today:
            orders, dishes, users = map(change.read, INPUT_TABLES)
            order_dt = col("order_dt")
            new_orders = orders.filter(
                (order_dt >= midnight(watermark)) & (order_dt < midnight(today))
            )
            report = compute_age_preferences(new_orders, dishes, users, today)
            report = report.select(
                "order_day", "age_group", lit(today).alias("refreshed_on"), *DISH_FLAGS
            )
            partitioned_by_day = report.repartition(
                shuffle_partitions(spark), "order_day"
            )
            change.append(DAILY_REPORT, partitioned_by_day, partition_by=["order_day"])
            change.marks[_WATERMARK_KEY] = str(today)
    return warehouse
