"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.sources.schemas import SCHEMAS, table_path
from tallyhall.sources.warehouse import Warehouse

# Columns guaranteed to be non-null in the input, plus `index_pct`, where a null makes every rate null.
_NON_NULL_COLUMNS = {
    "car_raw": ["id"],
    "districts": ["district_id"],
    "employees": ["employee_id"],
    "projects": ["project_id"],
    "procedure_calls": ["call_id", "called_at", "proc_name", "index_pct"],
    "delivery_users": ["user_id"],
    "dishes": ["object_id"],
    "delivery_orders": ["order_id"],
    "user_logs": ["log_id"],
}
_TABLES_ALLOWING_DUPLICATES = {
    "car_raw",
    "cafe_raw",
    "work_logs",
    "procedure_calls",
    "order_statuses",
    "user_logs",
}
_SKEWED_COLUMNS = {
    "car_raw": ["person_name", "phone"],
    "cafe_raw": ["manager"],
    "work_logs": ["project_id"],
    "procedure_calls": ["employee_id", "order_id"],
    "delivery_orders": ["user_id"],
    "order_statuses": ["order_id"],
    "user_logs": ["visitor_uuid"],
}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from an input table name or DDL schema. Columns omitted from a dict are null."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), _resolve_schema(schema)
    )


def evaluate_column_function(
    spark: SparkSession, function: Callable, arg_types: str, inputs: Sequence
) -> list:
    """Evaluate a column function on each input. Inputs are tuples if there are multiple `arg_types`."""
    arg_names = [f"arg{index}" for index in range(arg_types.count(";") + 1)]
    schema = ", ".join(["no int", *map(" ".join, zip(arg_names, arg_types.split(";")))])
    rows = [
        (row_id, *(value if len(arg_names) > 1 else [value]))
        for row_id, value in enumerate(inputs)
    ]
    result_df = make_df(spark, schema, rows).select(
        "no", function(*map(col, arg_names))
    )
    return [value for _, value in collect_rows(result_df)]


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the input tables, injecting synthetic nulls, hot keys and duplicates."""
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist()
        hot_keys = {
            c: table[c].drop_null()[0].as_py() for c in _SKEWED_COLUMNS.get(name, [])
        }
        for row in rows:
            # Seed by row content so duplicates stay identical, as the input guarantees.
            rng = random.Random(repr(row))
            if rng.random() < 1 / 3:
                row.update(
                    {c: value for c, value in hot_keys.items() if row[c] is not None}
                )
            for column in sorted(row.keys() - _NON_NULL_COLUMNS.get(name, [])):
                row[column] = _inject_nulls(
                    row[column], rng, 0.001 if "geom" in column else 0.03
                )
        rng = random.Random(name)
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 50
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(str(target_dir), name)
        )


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each table in `input_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, ordered: bool = False) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last. Set `ordered` to preserve the original order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    # NaN != NaN, but tuple comparison checks identity first, so normalize to a single NaN object.
    columns = (
        [math.nan if v != v else v for v in column.to_pylist()]
        for column in table.columns
    )
    rows = list(zip(*columns))
    return rows if ordered else sort_rows(rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the default order of `collect_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_close(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows are equal, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = type(a) is type(b) is float and math.isclose(a, b, abs_tol=1e-9)
            assert a is b or a == b or is_close, f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame,
    sql: str,
    input_dir: str,
    keys: Sequence[str] = (),
    ordered: bool = False,
) -> None:
    """Assert that column names, types and rows match the SQL result. Surrogate `keys` need only be non-null."""
    actual, expected = df.toArrow(), run_sql(sql, input_dir)
    assert all(actual[key].null_count == 0 for key in keys)
    actual = actual.drop_columns(list(keys))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_close(collect_rows(actual, ordered), collect_rows(expected, ordered))


def collect_published_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the rows of every published table, keyed by table name."""
    snapshot = warehouse.snapshot()
    return {name: collect_rows(snapshot.read(name)) for name in snapshot.names}


def make_call(
    call_id: int,
    proc_name: str,
    called_at: datetime = datetime(2023, 10, 10),
    **arguments,
) -> dict:
    """Build a row for the `procedure_calls` table."""
    return {
        "call_id": call_id,
        "called_at": called_at,
        "proc_name": proc_name,
        **arguments,
    }


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _resolve_schema(schema: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(schema, schema))


def _make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    spark_schema = _resolve_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def _inject_nulls(value, rng: random.Random, null_rate: float):
    if rng.random() < null_rate:
        return None
    if isinstance(value, list):
        return [_inject_nulls(item, rng, null_rate) for item in value]
    if isinstance(value, dict):
        return {key: _inject_nulls(item, rng, null_rate) for key, item in value.items()}
    return value
