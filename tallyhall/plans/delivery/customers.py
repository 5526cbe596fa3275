"""Customer reports. Source user ids and birth dates are stored as unvalidated strings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    desc,
    format_string,
    isnotnull,
    isnull,
    lit,
    month,
    when,
)

from tallyhall.functions.conditions import first_matching_label
from tallyhall.functions.dates import anniversary, strict_date
from tallyhall.functions.ids import normalize_id, to_uuid
from tallyhall.operators.constraints import find_duplicate_keys
from tallyhall.operators.ordering import add_global_row_number
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.sources.scratch import materialize
from tallyhall.sources.warehouse import Transaction

TYPED_USERS = "delivery.users"
REJECTED_USERS = "delivery.users_rejected"


def count_orders_per_user(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Count orders for every user who is registered or has placed an order."""
    user_rows = users.select(
        normalize_id("user_id").alias("user_id"), lit(0).alias("orders")
    )
    order_rows = orders.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "1 AS orders"
    )
    combined = user_rows.unionByName(order_rows)
    return combined.groupBy("user_id").agg(F.sum("orders").alias("order_count"))


def filter_by_surname(users: DataFrame, surnames: Sequence[str]) -> DataFrame:
    """Return the users with any of the given surnames, numbered by descending id."""
    matches = users.filter(col("last_name").isin(*surnames)).select(
        "user_id", "first_name"
    )
    return add_global_row_number(matches, [desc("user_id")], "row_no").select(
        "row_no", *matches.columns
    )


def filter_by_birthday(users: DataFrame, target_date: Column) -> DataFrame:
    """Return the users with a valid id whose birth month and day match `target_date`."""
    # The string predicate is pushed down to the scan, so only the few matching rows are parsed.
    date_suffix = format_string(
        "-%02d-%02d", month(target_date), dayofmonth(target_date)
    )
    matches = users.filter(
        col("birth_date").endswith(date_suffix) & _birth_date().isNotNull()
    )
    typed_users = matches.withColumn("user_id", to_uuid("user_id"))
    return typed_users.filter("user_id IS NOT NULL").drop("birth_date")


def find_users_born_near(users: DataFrame, today: date, window_days: int) -> DataFrame:
    """Return the users whose birth date, including the year, is within `window_days` of `today`."""
    start = today - timedelta(window_days)
    end = today + timedelta(window_days)
    matches = users.filter(
        col("birth_date").between(start.isoformat(), end.isoformat())
    )
    age_days = datediff(lit(today), _birth_date())
    return matches.filter(age_days.isNotNull()).select(
        "user_id", "city_id", age_days.alias("days_since_birth")
    )


def find_birthdays_near(
    users: DataFrame, orders: DataFrame, today: date, window_days: int
) -> DataFrame:
    """Return users with a birthday within `window_days` of `today`, with new age and order stats."""
    start = today - timedelta(window_days)
    end = today + timedelta(window_days)
    birth_date = col("born")
    candidates = (
        anniversary(birth_date, lit(year)) for year in range(start.year, end.year + 1)
    )
    birthday = coalesce(*(when(day.between(start, end), day) for day in candidates))
    birthday_users = (
        users.select(
            "user_id",
            normalize_id("user_id").alias("buyer"),
            _birth_date().alias("born"),
        )
        .withColumn("birthday", birthday)
        .withColumn("new_age", F.year("birthday") - F.year(birth_date))
        .filter("new_age > 0")
    )
    order_stats = orders.groupBy(col("user_id").alias("buyer")).agg(
        count("*").alias("order_count"), F.max("order_dt").alias("last_order_dt")
    )
    joined = join_skewed_to_aggregate(birthday_users, order_stats, "buyer", "left")
    return joined.fillna(0, "order_count").drop("buyer", "born")


def cast_user_columns(users: DataFrame) -> DataFrame:
    """Cast `user_id` to a UUID and `birth_date` to a date, keeping the raw strings.

    The `problem` column holds the first validation failure, if any.
    """
    typed_users = users.withColumns(
        {
            "user_id": to_uuid("user_id"),
            "birth_date": _birth_date(),
            "raw_user_id": col("user_id"),
            "raw_birth_date": col("birth_date"),
        }
    )
    conditions = {
        "bad_id": isnull("user_id"),
        "repeated_id": isnotnull("row_count"),
        "bad_birth_date": isnotnull("raw_birth_date") & isnull("birth_date"),
    }
    flagged = join_skewed_to_aggregate(
        typed_users, find_duplicate_keys(typed_users, ["user_id"]), "user_id", "left"
    )
    return flagged.select(
        *typed_users.columns, first_matching_label(conditions).alias("problem")
    )


def migrate_users(txn: Transaction) -> DataFrame:
    """Write the typed and rejected user tables and return the full `cast_user_columns` output."""
    users = materialize(cast_user_columns(txn.read("delivery_users")), "users")
    valid_users = users.filter("problem IS NULL").drop(
        "raw_user_id", "raw_birth_date", "problem"
    )
    txn.replace_all(
        {TYPED_USERS: valid_users, REJECTED_USERS: users.filter("problem IS NOT NULL")}
    )
    return users


def _birth_date() -> Column:
    return strict_date(col("birth_date"))
