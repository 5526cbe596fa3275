"""Parsing, validation and deduplication of the sale lines in a dealer's export.

Lines that share an id are exact duplicates. The "first" sale is always the one with the lowest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    instr,
    isnotnull,
    isnull,
    substr,
    substring_index,
    trim,
)

from tallyhall.functions.conditions import first_matching_label, none_met
from tallyhall.functions.dates import strict_date
from tallyhall.functions.money import overflows_decimal
from tallyhall.operators.constraints import label_violations
from tallyhall.operators.ranking import first_per_group


def parse_sale_lines(raw: DataFrame) -> DataFrame:
    """Filter to valid sales, cast the date and split `auto` into columns. Duplicates are kept.

    `auto` has the format `<brand> <model>, <colour>`. `color` keeps its original case.
    """
    brand_and_model = substring_index("auto", ",", 1)
    return raw.filter(none_met(_violation_conditions())).withColumns(
        {
            "brand": substring_index("auto", " ", 1),
            "model": trim(substr(brand_and_model, instr(brand_and_model, " "))),
            "color": trim(substring_index("auto", ",", -1)),
            "sale_date": col("sale_date").try_cast("date"),
        }
    )


def deduplicate_sales(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `id` and `columns`, then deduplicate. Only the selected columns are shuffled."""
    return lines.select("id", *columns).distinct()


def get_first_sale_value(lines: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Return the value of `column` from the first sale for each key, even if it is null."""
    first_seen = lines.groupBy(*keys, column).agg(F.min("id").alias("id"))
    return first_per_group(first_seen, keys, ["id"]).drop("id")


def find_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with the first matching rejection `reason`."""
    return raw.withColumn(
        "reason", first_matching_label(_violation_conditions())
    ).filter("reason IS NOT NULL")


def find_oversized_values(raw: DataFrame) -> DataFrame:
    """Return sales with a value that overflows its decimal column and is stored as null."""
    numeric_cols = ["price", "gasoline_consumption"]
    conditions = {
        f"{name}_too_large": overflows_decimal(col(name)) for name in numeric_cols
    }
    violations = label_violations(parse_sale_lines(raw), conditions, "reason")
    return violations.select("id", *numeric_cols, "reason").distinct()


def extract_car_variants(lines: DataFrame) -> DataFrame:
    """Return each distinct combination of the lookup tables' car attributes, with its lowest id."""
    attribute_cols = ["brand", "model", "color", "brand_origin", "gasoline_consumption"]
    return lines.groupBy(*attribute_cols).agg(F.min("id").alias("id"))


def find_violations(raw: DataFrame) -> DataFrame:
    """Return one row per id and violated sales table constraint, with the id's row count."""
    conditions = _violation_conditions()
    flags_by_id = raw.groupBy("id").agg(
        count("*").alias("row_count"),
        *(bool_or(condition).alias(name) for name, condition in conditions.items()),
    )
    id_conditions = {name: col(name) for name in conditions} | {
        "repeated_id": col("row_count") > 1
    }
    return label_violations(flags_by_id, id_conditions, "violation").select(
        "id", "violation", "row_count"
    )


def _violation_conditions() -> dict[str, Column]:
    return {
        "null_auto": isnull("auto"),
        "null_discount": isnull("discount"),
        "bad_date": isnotnull("sale_date") & isnull(strict_date(col("sale_date"))),
    }
