"""Corpus table schemas and column helpers for reading and identifying documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyhall.sources.schemas import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_version() -> Column:
    """Return a content hash that distinguishes texts with the same `doc_id`."""
    return xxhash64(text_or_empty())


def text_key() -> Column:
    """Return a join key that identifies a row's text even if `doc_id` is null or duplicated."""
    # Cast to the exact type the key has when read back from a table, so joins keep partitioning.
    return struct("doc_id", text_version()).cast(
        "struct<doc_id: bigint, version: bigint>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that match `exclusions` on `doc_id` and `version`."""
    key_column = unique_column_name(docs, "unwanted")
    excluded_keys = exclusions.select(struct("doc_id", "version").alias(key_column))
    return docs.join(excluded_keys, text_key() == col(key_column), "left_anti")
