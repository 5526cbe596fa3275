"""From raw documents to sharded training data, in five stages.

Each stage takes the SparkSession, the previous stage's output, and the input directory.
All stages except the last preserve their input columns, including any extra ones, and every
stage accepts an empty DataFrame.

    spark-submit --py-files tallyhall.zip corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhall.llm import decontamination, mixing, near_dedup, quality_rules, sharding
from tallyhall.llm.queries import SHARD_COUNT
from tallyhall.llm.tables import read_table, unique_column_name
from tallyhall.session import build_session
from tallyhall.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Exact duplicates are either all kept or all dropped.
    """
    return quality_rules.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Drop rows with a null ID."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources and cap each at the typical source size.

    Rows with a null source are treated as a separate source.
    """
    return mixing.select_mixed_documents(docs, mixing.build_balanced_config(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot`, overwriting any existing columns with those names.

    Slots within each shard follow the mix order. After the mixing stage, each source's block
    count equals its weight, so remixing the full output drops no rows and reproduces the same
    positions.
    """
    position_col = unique_column_name(docs, "_position")
    mixed_df = mixing.with_mix_positions(
        docs, mixing.build_balanced_config(docs, share=1), position_col
    )
    topology = sharding.build_uniform_topology(SHARD_COUNT)
    return sharding.assign_shards(mixed_df, topology, position=position_col).drop(
        position_col
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    options = parser.parse_args()
    sharding.write_shards(run(build_session(), options.input_dir), options.output_dir)
