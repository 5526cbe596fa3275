"""Readers for input tables, from either raw source files or an upstream job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.sources.schemas import SCHEMAS, table_path
from tallyhall.sources.warehouse import Warehouse


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a single table. See `read_tables`."""
    return read_tables(spark, input_dir, name)[0]


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read tables in the given order, using declared schemas to avoid a schema inference job.

    If `input_dir` is a job's output directory, tables are read from its latest snapshot, so they
    are mutually consistent. Tables that the job has not written come from its own input.
    """
    snapshot = Warehouse(spark, input_dir).snapshot()

    def read(name: str) -> DataFrame:
        if (df := snapshot.read_if_present(name)) is not None:
            return df
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))

    return [read(name) for name in names]


def source_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Resolve the source path of a table that no job writes, tracing back through job outputs."""
    warehouse = Warehouse(spark, input_dir)
    upstream_dir = warehouse.snapshot().input_dir
    if upstream_dir in (None, warehouse.location):
        return table_path(input_dir, name)
    return source_table_path(spark, upstream_dir, name)
