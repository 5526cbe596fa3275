"""Data quality checks, each run on an input directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit

from tallyhall.functions.ids import normalize_id
from tallyhall.operators.constraints import find_orphan_keys, find_duplicate_keys
from tallyhall.operators.merge import union_all
from tallyhall.sources.tables import read_table

# Maps each uniqueness check to its table and key columns.
UNIQUE_KEYS = {
    "order_status": ("order_statuses", ["order_id", "status_id"]),
    "payment": ("order_statuses", ["payment_id"]),
    "work_day": ("work_logs", ["employee_id", "project_id", "work_date"]),
    "log": ("user_logs", ["log_id"]),
}


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return duplicate status, payment, timesheet and log keys with their row counts."""
    return union_all(
        find_duplicate_keys(read_table(spark, input_dir, table), key_cols).select(
            lit(check_name).alias("check_name"),
            concat_ws(
                "|", *(col(col_name).cast("string") for col_name in key_cols)
            ).alias("key_text"),
            "row_count",
        )
        for check_name, (table, key_cols) in UNIQUE_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employee, project, order, user, city and dish foreign keys with no parent row."""
    read = partial(read_table, spark, input_dir)
    logs = read("work_logs")
    orders = read("delivery_orders")
    users = read("delivery_users").withColumn("user_id", normalize_id("user_id"))
    order_lines = orders.select(explode("order_items.item").alias("object_id"))
    checks = {
        "log_employee": (logs, read("employees"), "employee_id"),
        "log_project": (logs, read("projects"), "project_id"),
        "status_order": (read("order_statuses"), orders, "order_id"),
        "order_user": (orders, users, "user_id"),
        "order_city": (orders, read("districts"), "city_id"),
        "line_dish": (order_lines, read("dishes"), "object_id"),
    }
    return union_all(
        find_orphan_keys(child_df, parent_df, [key_col]).select(
            lit(check_name).alias("check_name"),
            col(key_col).cast("string").alias("missing_key"),
            col("row_count").alias("child_rows"),
        )
        for check_name, (child_df, parent_df, key_col) in checks.items()
    )
