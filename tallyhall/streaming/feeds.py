"""Parquet streaming sources and micro-batch job execution."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.sources.schemas import SCHEMAS, table_path
from tallyhall.sources.scratch import scratch_path, short_lived_scratch
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Transaction, Warehouse

BatchJob = Callable[[Transaction, DataFrame], object]

# By default, Spark ignores files with a timestamp more than a week older than the newest file's.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Feed:
    """A landing directory for Parquet files that match an input table's schema."""

    table: str
    folder: str
    files_per_batch: int

    def start(
        self, warehouse: Warehouse, name: str, job: BatchJob, every: str = ""
    ) -> StreamingQuery:
        """Run `job` on each micro-batch of new files, committing one transaction per batch.

        The stream stops after processing the available files, unless given a trigger interval
        such as `every="1 minute"`. It is checkpointed in the warehouse under `name` and resumes
        on restart. An interrupted batch is then replayed, so `job` must be idempotent, both for
        replayed batches and for duplicate rows from the source.

        Each batch cleans up its scratch tables, and small writes are compacted across batches.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with short_lived_scratch(warehouse.spark), warehouse.change() as txn:
                job(txn, batch_df)
                for table in txn.names:
                    txn.merge_recent_writes(table)

        reader = warehouse.spark.readStream.schema(SCHEMAS[self.table])
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            reader.parquet(self.folder)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )


def table_as_feed(
    spark: SparkSession, input_dir: str, table: str, num_batches: int
) -> Feed:
    """Create a feed that replays a stored table in roughly `num_batches` batches, for backfills.

    A table with enough files is read in place. Otherwise it is first split into smaller files.
    """
    df = read_table(spark, input_dir, table)
    path = table_path(input_dir, table)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = scratch_path(spark, "feed")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return Feed(table, path, math.ceil(len(df.inputFiles()) / num_batches))
