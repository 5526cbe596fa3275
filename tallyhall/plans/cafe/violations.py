"""Validation of raw cafe reports against the constraints of the chain's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallyhall.functions.conditions import first_matching_label
from tallyhall.operators.constraints import label_violations, find_duplicate_keys
from tallyhall.operators.skew import HotKeys
from tallyhall.plans.cafe import entities
from tallyhall.plans.cafe.entities import CAFE_DAY_KEY


def find_violating_reports(raw: DataFrame) -> DataFrame:
    """Return one row per report and `violation`, including duplicate reports."""
    flagged = _with_validation_flags(raw, find_duplicate_keys(raw, CAFE_DAY_KEY))
    conditions = _row_violation_conditions() | {
        "no_menu": ~col("has_menu"),
        "repeated_key": isnotnull("row_count"),
    }
    return label_violations(flagged, conditions, "violation").select(
        *raw.columns, "violation"
    )


def find_rejected_reports(
    raw: DataFrame,
    daily_reports: DataFrame | None,
    reasons_by_table: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per report and `rejected_by` table, with the first matching `reason`.

    `reasons_by_table` lists each table's rejection reasons. `daily_reports`, the output of
    `aggregate_daily_reports`, is only needed to detect conflicting average checks. All tables
    are evaluated in a single pass over the reports.
    """
    flagged, conditions = raw, _row_violation_conditions()
    if any(
        reason not in conditions
        for reasons in reasons_by_table.values()
        for reason in reasons
    ):
        conflicts = (
            None
            if daily_reports is None
            else daily_reports.filter("conflict").drop("avg_check")
        )
        flagged = _with_validation_flags(raw, conflicts)
        conditions |= {
            "no_menu": ~col("has_menu"),
            "no_valid_place": ~col("has_place"),
            "conflicting_checks": col("conflict"),
        }
    validation_results = (
        struct(
            lit(table).alias("rejected_by"),
            first_matching_label(
                {reason: conditions[reason] for reason in reasons}
            ).alias("reason"),
        )
        for table, reasons in reasons_by_table.items()
    )
    return flagged.select(*raw.columns, inline(array(*validation_results))).filter(
        "reason IS NOT NULL"
    )


def _row_violation_conditions() -> dict[str, Column]:
    null_checks = {
        "null_date": isnull("report_date"),
        "null_manager": isnull("manager"),
    }
    return entities.location_violation_conditions() | null_checks


def _with_validation_flags(raw: DataFrame, daily_flags: DataFrame | None) -> DataFrame:
    """Left-join validation flags onto the reports.

    Adds the `compute_name_flags` columns for cafe names that lack a menu or a valid location.
    If given, `daily_flags` is joined on cafe name and date.
    """
    hot_names = HotKeys.find(raw, "cafe_name")
    invalid_names = entities.compute_name_flags(raw).filter(
        "NOT (has_menu AND has_place)"
    )
    flagged = hot_names.join(raw, invalid_names, ["cafe_name"], "left")
    if daily_flags is None:
        return flagged
    join_key = "name_and_day"
    raw, flagged, daily_flags = (
        df.withColumn(join_key, xxhash64(*CAFE_DAY_KEY))
        for df in (raw, flagged, daily_flags)
    )
    # A (name, date) key can only be hot if the name itself is a hot key.
    hot_cafe_days = (
        HotKeys.find(raw, join_key) if hot_names.values else HotKeys(join_key, [])
    )
    return hot_cafe_days.join(flagged, daily_flags, [join_key, *CAFE_DAY_KEY], "left")
