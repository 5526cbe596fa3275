"""Load a dealer's CSV export into the six normalised tables of the car shop.

Colours, countries, brands and models use a hash of their names as a surrogate key, so these tables
can be built independently, without joins. Clients have too high a cardinality for hash keys and
use sequential ids instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, when

from tallyhall.functions.ids import hash_key
from tallyhall.functions.money import two_places
from tallyhall.operators.constraints import TableConstraints, validate
from tallyhall.operators.merge import filter_new_rows, rows_to_insert
from tallyhall.operators.ordering import get_max_id, add_global_row_number
from tallyhall.plans.car.sales import (
    extract_car_variants,
    get_first_sale_value,
    deduplicate_sales,
    find_oversized_values,
    find_rejected_lines,
    parse_sale_lines,
)
from tallyhall.session import run_in_parallel
from tallyhall.sources.csv_files import read_csv
from tallyhall.sources.schemas import SCHEMAS
from tallyhall.sources.scratch import materialize
from tallyhall.sources.warehouse import Transaction, Snapshot, Warehouse

STAGED_SALES = "car_staging.sales"
REJECTED = "car_staging.rejected"
OVERSIZED_VALUES = "car_staging.oversized_values"
COUNTRIES = "car_shop.countries"
COLORS = "car_shop.colors"
BRANDS = "car_shop.brands"
MODELS = "car_shop.models"
CLIENTS = "car_shop.clients"
SALES = "car_shop.sales"

CONSTRAINTS = {
    COUNTRIES: TableConstraints(
        ["country_id"], not_null=["country"], unique=[["country"]]
    ),
    COLORS: TableConstraints(["color_id"], not_null=["color"], unique=[["color"]]),
    BRANDS: TableConstraints(
        ["brand_id"], unique=[["brand"]], foreign_keys={"country_id": COUNTRIES}
    ),
    MODELS: TableConstraints(
        ["model_id"],
        not_null=["model", "brand_id"],
        unique=[["model", "brand_id"]],
        foreign_keys={"brand_id": BRANDS},
    ),
    CLIENTS: TableConstraints(["client_id"], unique=[["person_name", "phone"]]),
    SALES: TableConstraints(
        ["id"],
        not_null=["discount"],
        foreign_keys={"model_id": MODELS, "color_id": COLORS, "client_id": CLIENTS},
    ),
}


def load_shop(spark: SparkSession, csv_path: str, output_dir: str) -> Warehouse:
    """Rebuild the staging and shop tables from a CSV export, quarantining invalid lines."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.change() as txn:
        txn.drop_namespace("car_staging")
        txn.drop_namespace("car_shop")
        txn.replace(STAGED_SALES, read_csv(spark, csv_path, SCHEMAS["car_raw"]))
        raw = txn.read(STAGED_SALES)
        lines = parse_sale_lines(raw)
        error_tables = {
            REJECTED: find_rejected_lines(raw),
            OVERSIZED_VALUES: find_oversized_values(raw),
        }

        def write_clients_and_sales() -> None:
            txn.replace(CLIENTS, build_new_clients(lines, None, load_no=1))
            txn.replace(SALES, build_sales(lines, txn.read(CLIENTS)))

        run_in_parallel(
            spark,
            write_clients_and_sales,
            lambda: _write_lookups(txn, lines, _LOOKUP_BUILDERS),
            lambda: txn.replace_all(error_tables),
        )
        validate(txn.read, CONSTRAINTS)
    return warehouse


def stage_export(spark: SparkSession, csv_path: str, output_dir: str) -> Warehouse:
    """Overwrite the staging table with a CSV export. Any malformed line aborts the whole load."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace(STAGED_SALES, read_csv(spark, csv_path, SCHEMAS["car_raw"]))
    return warehouse


def load_lookups(
    warehouse: Warehouse, lines: DataFrame, table_names: Sequence[str]
) -> Snapshot:
    """Rebuild and validate the given lookup tables."""
    with warehouse.change() as txn:
        _write_lookups(txn, lines, table_names)
        validate(txn.read, {name: CONSTRAINTS[name] for name in table_names})
    return txn


def merge_clients(warehouse: Warehouse, lines: DataFrame, load_no: int) -> None:
    """Insert the new clients from an incremental export. The load is idempotent."""
    with warehouse.change() as txn:
        txn.append(
            CLIENTS, build_new_clients(lines, txn.read_if_present(CLIENTS), load_no)
        )
        validate(txn.read, {CLIENTS: CONSTRAINTS[CLIENTS]})


def denormalize_sales(snapshot: Snapshot) -> DataFrame:
    """Join sales to the client and lookup tables, replacing foreign keys with their attributes."""
    models = (
        snapshot.read(MODELS)
        .join(snapshot.read(BRANDS), "brand_id")
        .join(snapshot.read(COUNTRIES), "country_id", "left")
    )
    car_cols = ["brand", "model", "color", "country", "gasoline_consumption"]
    return (
        snapshot.read(SALES)
        .join(snapshot.read(CLIENTS), "client_id", "left")
        .join(models, "model_id")
        .join(snapshot.read(COLORS), "color_id", "left")
        .select(
            "id", *car_cols, "person_name", "phone", "sale_date", "discount", "price"
        )
    )


def countries(lines: DataFrame) -> DataFrame:
    """Build the country lookup from the distinct non-null brand origins, without normalisation."""
    names = lines.select(col("brand_origin").alias("country")).filter(
        "country IS NOT NULL"
    )
    return names.distinct().select(hash_key("country").alias("country_id"), "country")


def colors(lines: DataFrame) -> DataFrame:
    """Build the colour lookup from the distinct lower-cased colours."""
    names = lines.select(lower("color").alias("color")).distinct()
    return names.select(hash_key("color").alias("color_id"), "color")


def brands(lines: DataFrame) -> DataFrame:
    """Build the brand lookup, taking each brand's country from its first sale."""
    return get_first_sale_value(lines, ["brand"], "brand_origin").select(
        hash_key("brand").alias("brand_id"),
        "brand",
        hash_key("brand_origin").alias("country_id"),
    )


def models(lines: DataFrame) -> DataFrame:
    """Build the model lookup, taking fuel consumption from the first sale per brand and model."""
    return get_first_sale_value(
        lines, ["brand", "model"], "gasoline_consumption"
    ).select(
        hash_key("brand", "model").alias("model_id"),
        hash_key("brand").alias("brand_id"),
        "model",
        two_places(col("gasoline_consumption")).alias("gasoline_consumption"),
    )


def build_new_clients(
    lines: DataFrame, existing: DataFrame | None, load_no: int
) -> DataFrame:
    """Return the clients not yet in `existing`, with ids continuing from its maximum id.

    A buyer with a null name or phone can't be matched, so each such sale creates a new client.
    """
    buyers = lines.select("person_name", "phone", col("id").alias("first_sale_id"))
    new_clients = rows_to_insert(
        buyers, existing, ["person_name", "phone"], ["first_sale_id"]
    )
    new_clients = filter_new_rows(new_clients, existing, ["first_sale_id"])
    with_ids = add_global_row_number(
        new_clients, ["first_sale_id"], "client_id", get_max_id(existing, "client_id")
    )
    return with_ids.select("client_id", *buyers.columns, lit(load_no).alias("load_no"))


def build_sales(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Build the sales fact table, with one row per sale.

    Colours containing upper-case letters don't match the lookup and get a null `color_id`.
    """
    known_color = when(lower("color") == col("color"), col("color"))
    facts = deduplicate_sales(
        lines,
        hash_key("brand", "model").alias("model_id"),
        hash_key(known_color).alias("color_id"),
        *["sale_date", "discount", "person_name", "phone"],
        two_places(col("price")).alias("price"),
    )
    join_keys = ["person_name", "phone"]
    return facts.join(clients.select(*join_keys, "client_id"), join_keys, "left").drop(
        *join_keys
    )


def _write_lookups(
    txn: Transaction, lines: DataFrame, table_names: Iterable[str]
) -> None:
    variants = materialize(extract_car_variants(lines), "car-variants")
    txn.replace_all({name: _LOOKUP_BUILDERS[name](variants) for name in table_names})


_LOOKUP_BUILDERS = {
    COUNTRIES: countries,
    COLORS: colors,
    BRANDS: brands,
    MODELS: models,
}
