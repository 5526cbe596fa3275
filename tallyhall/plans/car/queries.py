"""Entry points for the car-sales jobs, each run on an input directory with default arguments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhall.plans.car import pricing, reports, sales, shop
from tallyhall.sources.csv_files import write_csv
from tallyhall.sources.scratch import scratch_path
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

LATEST_YEAR_START = date(2023, 1, 1)


def car_shop_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the CSV export into six validated tables and return the denormalised sales."""
    warehouse = shop.load_shop(
        spark, _export_csv(spark, input_dir), scratch_path(spark, "car-shop")
    )
    return shop.denormalize_sales(warehouse.snapshot())


def car_csv_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the raw sales as CSV and load them into staging with all values unchanged."""
    warehouse = shop.stage_export(
        spark, _export_csv(spark, input_dir), scratch_path(spark, "staging")
    )
    return warehouse.read(shop.STAGED_SALES)


def car_load_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the colour and country lookup tables and return their labels and keys."""
    table_names = [shop.COLORS, shop.COUNTRIES]
    snapshot = shop.load_lookups(
        Warehouse.temporary(spark), _read_sale_lines(spark, input_dir), table_names
    )
    colors = snapshot.read(shop.COLORS).select(lit("color"), "color", "color_id")
    countries = snapshot.read(shop.COUNTRIES).select(
        lit("country"), "country", "country_id"
    )
    return colors.union(countries).toDF("lookup", "label", "lookup_id")


def car_load_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the brand and model tables, using the first sale's values when sales conflict."""
    table_names = [shop.MODELS, shop.BRANDS, shop.COUNTRIES]
    snapshot = shop.load_lookups(
        Warehouse.temporary(spark), _read_sale_lines(spark, input_dir), table_names
    )
    models, brands, countries = map(snapshot.read, table_names)
    return (
        models.join(brands, "brand_id")
        .join(countries, "country_id", "left")
        .select(
            "model_id", "brand_id", "brand", "model", "country", "gasoline_consumption"
        )
    )


def car_clients_incremental(
    spark: SparkSession, input_dir: str, *, second_load_from: date = LATEST_YEAR_START
) -> DataFrame:
    """Build the client table in two incremental loads; existing clients keep their ids."""
    lines = _read_sale_lines(spark, input_dir)
    warehouse = Warehouse.temporary(spark)
    in_first_load = (col("sale_date") < second_load_from).eqNullSafe(True)
    shop.merge_clients(warehouse, lines.filter(in_first_load), load_no=1)
    shop.merge_clients(warehouse, lines.filter(~in_first_load), load_no=2)
    return warehouse.read(shop.CLIENTS)


def car_load_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store and return the not-null, date format and primary key violations in the raw sales."""
    violations = sales.find_violations(read_table(spark, input_dir, "car_raw"))
    return Warehouse.temporary(spark).replace("car_staging.violations", violations)


def car_null_consumption_pct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the percentage of car models with no fuel consumption value."""
    return reports.compute_null_consumption_pct(_read_sale_lines(spark, input_dir))


def car_brand_year_avg_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean sale price per brand and year."""
    return reports.compute_brand_year_avg_price(_read_sale_lines(spark, input_dir))


def car_monthly_avg_price(
    spark: SparkSession, input_dir: str, *, year: int = 2022
) -> DataFrame:
    """Return the mean sale price per month of `year`."""
    # Also filter on the raw date string so predicate pushdown can skip the other years.
    raw = read_table(spark, input_dir, "car_raw").filter(
        col("sale_date").startswith(f"{year:04}")
    )
    return reports.compute_monthly_avg_price(sales.parse_sale_lines(raw), year)


def car_client_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the list of purchased cars for each buyer name."""
    return reports.list_client_purchases(_read_sale_lines(spark, input_dir))


def car_origin_price_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the highest and lowest pre-discount price per brand country."""
    return reports.compute_origin_price_range(_read_sale_lines(spark, input_dir))


def car_us_client_count(
    spark: SparkSession, input_dir: str, *, prefix: str = "+1"
) -> DataFrame:
    """Count the clients whose phone number starts with the country dialling code `prefix`."""
    return reports.count_clients(_read_sale_lines(spark, input_dir), prefix)


def car_price_model(
    spark: SparkSession, input_dir: str, *, predict_from: date = LATEST_YEAR_START
) -> DataFrame:
    """Train on sales before `predict_from` and predict prices for sales on or after it."""
    return pricing.predict_prices_from(
        read_table(spark, input_dir, "car_raw"), predict_from
    )


def _read_sale_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.parse_sale_lines(read_table(spark, input_dir, "car_raw"))


def _export_csv(spark: SparkSession, input_dir: str) -> str:
    path = scratch_path(spark, "car-export")
    write_csv(read_table(spark, input_dir, "car_raw"), path)
    return path
