"""Sale price prediction.

The log of a car's pre-discount price is modelled as an intercept per car model plus a shared
linear time trend. The least-squares fit has a closed form in five sums per car model, so training
is a single aggregation. The sums are integers, which makes the fit deterministic regardless of
partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_replace,
    trim,
    try_divide,
    unix_date,
)

from tallyhall.functions.money import round_to_cents
from tallyhall.plans.car.sales import deduplicate_sales, parse_sale_lines
from tallyhall.sources.scratch import materialize

_INTEGRAL_DECIMAL_TYPE = "decimal(38,0)"
_LOG_SCALE_FACTOR = 1_000_000

# Natural log of a price above the money type's range; this cap keeps long-range forecasts finite.
_MAX_LOG_PRICE = 37.0


@dataclass(frozen=True)
class PriceModel:
    """Log-price intercepts (`levels`) per model, brand and overall, with a shared daily trend."""

    levels: DataFrame
    daily_trend: float

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price`. Unseen models fall back to the brand, then overall, intercept."""
        model_intercepts = self.levels.filter("model IS NOT NULL")
        brand_intercepts = self.levels.filter("model IS NULL AND brand IS NOT NULL")
        overall_intercept = (
            self.levels.filter("brand IS NULL").agg(F.max("level")).scalar()
        )
        joined = sales.join(model_intercepts, ["brand", "model"], "left").join(
            brand_intercepts.selectExpr("brand", "level AS brand_level"),
            "brand",
            "left",
        )
        intercept = coalesce("level", "brand_level", overall_intercept, lit(0))
        log_price = (intercept + col("day") * self.daily_trend) / _LOG_SCALE_FACTOR
        list_price = exp(least(log_price, lit(_MAX_LOG_PRICE)))
        predicted_price = list_price * greatest(_discount_factor(), lit(0))
        return joined.select(*sales.columns, predicted_price.alias("predicted_price"))


def build_price_features(raw: DataFrame) -> DataFrame:
    """Return one row per dated sale, with the raw price and a car name normalised for matching."""
    normalized_name = lower(trim(regexp_replace("auto", r"\s+", " ")))
    lines = parse_sale_lines(
        raw.withColumns({"auto": normalized_name, "exact_price": col("price")})
    )
    return deduplicate_sales(
        lines.filter("sale_date IS NOT NULL"),
        *["brand", "model", "sale_date", "discount"],
        col("exact_price").alias("price"),
    ).withColumn("day", unix_date("sale_date").cast("bigint"))


def fit_price_model(sales: DataFrame) -> PriceModel:
    """Fit the model on the `build_price_features` rows that have a positive pre-discount price."""
    log_price = log(try_divide(round_to_cents(col("price")), _discount_factor()))
    training_data = sales.withColumn("y", floor(log_price * _LOG_SCALE_FACTOR)).filter(
        "y IS NOT NULL"
    )
    terms = {"n": "1", "t": "day", "y": "y", "tt": "day * day", "ty": "day * y"}
    sums = training_data.rollup("brand", "model").agg(
        *(
            F.sum(expr(term).cast(_INTEGRAL_DECIMAL_TYPE)).cast("double").alias(name)
            for name, term in terms.items()
        )
    )
    sums = materialize(sums, "price-sums")
    covariance, variance = (
        sums.filter("model IS NOT NULL")
        .agg(
            *(
                F.sum(expr(term).cast(_INTEGRAL_DECIMAL_TYPE))
                for term in ("ty - t * y / n", "tt - t * t / n")
            )
        )
        .first()
    )
    trend = float(covariance / variance) if variance else 0.0
    intercept = (col("y") - col("t") * trend) / col("n")
    return PriceModel(sums.select("brand", "model", intercept.alias("level")), trend)


def predict_prices_from(raw: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on sales before `cutoff_date` and predict prices for sales on or after it."""
    sales = build_price_features(raw)
    is_training = col("sale_date") < cutoff_date
    predictions = fit_price_model(sales.filter(is_training)).predict(
        sales.filter(~is_training)
    )
    return predictions.select("id", "price", "predicted_price")


def _discount_factor() -> Column:
    return 1 - col("discount") / 100
