"""Tests for the car sales jobs. All buyers and phone numbers are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import avg, isnull, when

from tallyhall.operators.constraints import ConstraintViolation
from tallyhall.plans.car import pricing, queries, shop, sql
from tallyhall.plans.car.sales import parse_sale_lines
from tallyhall.sources.csv_files import write_csv
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse
from tests.support import collect_published_tables, make_df, collect_rows, write_tables

QUERY_CASES = {
    queries.car_shop_load: (sql.RESOLVED_SALES, {}),
    queries.car_csv_ingest: (sql.STAGED_LINES, {}),
    queries.car_load_lookups: (sql.LOOKUP_LABELS, {"keys": ["lookup_id"]}),
    queries.car_load_models: (sql.MODELS, {"keys": ["model_id", "brand_id"]}),
    queries.car_clients_incremental: (sql.CLIENTS_BY_LOAD, {"keys": ["client_id"]}),
    queries.car_load_rejects: (sql.VIOLATIONS, {}),
    queries.car_null_consumption_pct: (sql.NULL_CONSUMPTION_PCT, {}),
    queries.car_brand_year_avg_price: (sql.BRAND_YEAR_AVG_PRICE, {"ordered": True}),
    queries.car_monthly_avg_price: (sql.MONTHLY_AVG_PRICE, {}),
    queries.car_client_purchases: (sql.CLIENT_PURCHASES, {}),
    queries.car_origin_price_range: (sql.ORIGIN_PRICE_RANGE, {}),
    queries.car_us_client_count: (sql.US_CLIENT_COUNT, {}),
}

NEW_YEAR = date(2023, 1, 1)


def make_sale(sale_id, auto="Abc Def, red", **overrides):
    defaults = {
        "price": 900.0,
        "sale_date": "2022-03-01",
        "person_name": "Ann",
        "phone": "+1 000",
    }
    return {"id": sale_id, "auto": auto, "discount": 10, **defaults, **overrides}


@pytest.mark.parametrize("query", QUERY_CASES)
def test_result_matches_sql(compare_with_sql, query):
    statement, options = QUERY_CASES[query]
    compare_with_sql(query, statement, **options)


def test_parses_car_name_into_brand_model_and_color(spark):
    expected = {
        "Abc Def 3, red": ("Abc", "Def 3", "red"),
        "Abc  Def ,dark, Blue\t ": ("Abc", "Def", "Blue\t"),
        "Abc, red": ("Abc,", "Abc", "red"),
        " Abc": ("", "Abc", "Abc"),
        "": ("", "", ""),
    }
    parsed_df = parse_sale_lines(
        make_df(spark, "car_raw", [make_sale(1, auto) for auto in expected])
    )
    actual = collect_rows(parsed_df.select("auto", "brand", "model", "color"))
    assert {auto: tuple(fields) for auto, *fields in actual} == expected


def test_price_aggregates_skip_nan_and_undefined_prices(spark, tmp_path):
    prices = [
        {},
        {"price": 900.005},
        {"price": math.nan},
        {"price": 900.0, "discount": 100},
    ]
    input_dir = write_tables(
        tmp_path,
        car_raw=[make_sale(sale_id, **row) for sale_id, row in enumerate(prices)],
    )
    assert collect_rows(queries.car_origin_price_range(spark, input_dir)) == [
        (None, 90001 / 90, 1000)
    ]
    assert collect_rows(queries.car_monthly_avg_price(spark, input_dir)) == [
        (3, 2022, Decimal("900.00"))
    ]


def test_oversized_prices_are_aggregated_but_nulled_and_recorded_on_load(
    spark, tmp_path
):
    prices = [1.0, 2e16, 0.0, 3.0]
    raw_rows = [
        make_sale(sale_id, "null", price=price, discount=0)
        for sale_id, price in enumerate(prices)
    ]
    input_dir = write_tables(tmp_path / "in", car_raw=raw_rows)
    export_dir = str(tmp_path / "export")
    assert collect_rows(queries.car_origin_price_range(spark, input_dir)) == [
        (None, 2e16, 0)
    ]
    assert collect_rows(queries.car_monthly_avg_price(spark, input_dir)) == [
        (3, 2022, 5 * 10**15 + 1)
    ]
    write_csv(make_df(spark, "car_raw", raw_rows), export_dir)
    snapshot = shop.load_shop(spark, export_dir, str(tmp_path / "out")).snapshot()
    assert collect_rows(snapshot.read(shop.OVERSIZED_VALUES)) == [
        (1, 2e16, None, "price_too_large")
    ]
    actual = collect_rows(
        shop.denormalize_sales(snapshot).select("id", "brand", "price")
    )
    assert actual == [(0, "null", 1), (1, "null", None), (2, "null", 0), (3, "null", 3)]


def test_interrupted_load_publishes_nothing_and_reruns_are_idempotent(
    spark, tmp_path, stop_before_publishing
):
    raw_rows = [
        make_sale(1),
        make_sale(1),
        make_sale(2, "Abc Def, Blue"),
        make_sale(3, phone=None),
        make_sale(4, phone=None),
    ]
    raw_rows.append(make_sale(5, sale_date="2022-02-30"))
    export_dir = str(tmp_path / "export")
    output_dir = str(tmp_path / "out")
    write_csv(make_df(spark, "car_raw", raw_rows), export_dir)
    with stop_before_publishing():
        shop.load_shop(spark, export_dir, output_dir)
    assert collect_published_tables(Warehouse(spark, output_dir)) == {}

    tables = collect_published_tables(shop.load_shop(spark, export_dir, output_dir))
    assert [(row[0], row[-1]) for row in tables[shop.REJECTED]] == [(5, "bad_date")]
    assert sorted(color for _, color in tables[shop.COLORS]) == ["blue", "red"]
    assert [row[3] for row in tables[shop.CLIENTS]] == [1, 3, 4]
    sales_df = Warehouse(spark, output_dir).read(shop.SALES)
    keys_df = sales_df.select("id", isnull("color_id"), "client_id")
    assert collect_rows(keys_df) == [
        (1, False, 1),
        (2, True, 1),
        (3, False, None),
        (4, False, None),
    ]
    assert (
        collect_published_tables(shop.load_shop(spark, export_dir, output_dir))
        == tables
    )


def test_staging_overwrites_table_unless_input_violates_schema(spark, tmp_path):
    def stage_csv(filename, *sale_ids):
        lines = [
            "header,,,,,,,,",
            *(f"{sale_id},Abc,null,1.5,,Ann,,0,null" for sale_id in sale_ids),
        ]
        (tmp_path / filename).write_text("\n".join(lines))
        return shop.stage_export(spark, str(tmp_path / filename), str(tmp_path / "out"))

    stage_csv("first.csv", 1)
    warehouse = stage_csv("second.csv", 2)
    with pytest.raises(Exception, match="CSV column id is no bigint: four"):
        stage_csv("third.csv", 3, "four")
    assert collect_rows(warehouse.read(shop.STAGED_SALES)) == [
        (2, "Abc", None, 1.5, "", "Ann", "", 0, None)
    ]


def test_load_fails_on_conflicting_sales_with_same_id(spark, tmp_path):
    write_csv(
        make_df(spark, "car_raw", [make_sale(1), make_sale(1, price=5.0)]),
        str(tmp_path / "export"),
    )
    with pytest.raises(ConstraintViolation, match=r"sales unique \(id\)"):
        shop.load_shop(spark, str(tmp_path / "export"), str(tmp_path / "out"))
    assert collect_published_tables(Warehouse(spark, str(tmp_path / "out"))) == {}


def test_incremental_and_repeated_loads_preserve_client_ids(spark):
    warehouse = Warehouse.temporary(spark)
    loads = {
        1: [make_sale(7), make_sale(8, phone=None)],
        2: [make_sale(1), make_sale(2, phone=None), make_sale(3, phone="")],
    }
    for load_no in (1, 2, 2, 1):
        shop.merge_clients(
            warehouse,
            parse_sale_lines(make_df(spark, "car_raw", loads[load_no])),
            load_no,
        )
    clients_df = warehouse.read(shop.CLIENTS).select(
        "client_id", "first_sale_id", "load_no"
    )
    assert collect_rows(clients_df) == [(1, 7, 1), (2, 8, 1), (3, 2, 2), (4, 3, 2)]


@pytest.mark.parametrize("input_dir", ["sample", "damaged"], indirect=True)
def test_predictions_beat_mean_baseline_on_held_out_sales(spark, input_dir):
    sales_df = pricing.build_price_features(read_table(spark, input_dir, "car_raw"))
    train_mean = (
        sales_df.filter(sales_df.sale_date < NEW_YEAR).agg(avg("price")).first()[0]
    )
    rows = collect_rows(queries.car_price_model(spark, input_dir))
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    labelled_rows = [
        (price, predicted) for _, price, predicted in rows if price is not None
    ]
    total_abs_error = sum(abs(price - predicted) for price, predicted in labelled_rows)
    assert total_abs_error < 0.25 * sum(
        abs(price - train_mean) for price, _ in labelled_rows
    )


def test_predictions_are_independent_of_held_out_prices_and_partitioning(
    spark, sample_dir
):
    raw_df = read_table(spark, sample_dir, "car_raw")
    masked_df = raw_df.withColumn(
        "price", when(raw_df.sale_date < "2023", raw_df.price)
    ).repartition(7)
    expected_df, result_df = (
        pricing.predict_prices_from(df, NEW_YEAR).drop("price")
        for df in (raw_df, masked_df)
    )
    assert collect_rows(expected_df) == collect_rows(result_df)


def test_unseen_cars_fall_back_to_brand_then_global_estimate(spark):
    train_sales = [
        make_sale(1, "A x", price=90.0),
        make_sale(2, "B y", price=9000.0),
        make_sale(3, price=math.inf),
    ]
    test_sales = [
        (4, "a  X, red", 0),
        (5, "B new", 50),
        (6, "New z", 0),
        (7, "A x", 150),
    ]
    test_sales = [
        make_sale(i, auto, discount=discount, sale_date="2023-05-01")
        for i, auto, discount in test_sales
    ]
    result_df = pricing.predict_prices_from(
        make_df(spark, "car_raw", train_sales + test_sales), NEW_YEAR
    )
    assert [row[2] for row in collect_rows(result_df)] == pytest.approx(
        [100, 5000, 1000, 0], rel=1e-5
    )
