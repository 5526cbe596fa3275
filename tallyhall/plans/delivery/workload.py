"""Run a workload of recurring queries and identify the slowest ones."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct

from tallyhall.functions.money import MONEY_TYPE, mean_sort_key, rounded_mean
from tallyhall.operators.ranking import top_per_group
from tallyhall.sources.warehouse import Warehouse

EXECUTIONS = "workload.executions"

Query = Callable[[SparkSession, str], DataFrame]


def run_workload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    queries: Mapping[str, Query],
    dbid: int = 0,
) -> Warehouse:
    """Write each query's result to `workload.<name>` and log its duration (ms) and row count.

    Queries run sequentially so that their timings are comparable. Each run appends to the log.
    """
    warehouse = Warehouse(spark, output_dir)
    executions = []
    with warehouse.change() as txn:
        for name, query in queries.items():
            start_time, observation = time.perf_counter(), Observation()
            result = query(spark, input_dir).observe(
                observation, count("*").alias("rows")
            )
            txn.replace(f"workload.{name}", result)
            elapsed_ms = (time.perf_counter() - start_time) * 1000
            executions.append(
                struct(
                    lit(dbid).alias("dbid"),
                    lit(name).alias("query_text"),
                    lit(elapsed_ms).cast(MONEY_TYPE).alias("exec_time"),
                    lit(observation.get["rows"]).cast("bigint").alias("rows"),
                )
            )
        txn.append(EXECUTIONS, spark.tvf.inline(array(*executions)))
    return warehouse


def find_slowest_statements(executions: DataFrame, n: int) -> DataFrame:
    """Return statistics for the top `n` statements per database by mean execution time.

    `executions` has one row per run: `dbid`, `query_text`, `exec_time` (two decimals) and `rows`.
    """
    statistics = executions.groupBy("dbid", "query_text").agg(
        rounded_mean("exec_time").alias("mean_time"),
        F.sum("exec_time").alias("total_time"),
        F.min("exec_time").alias("min_time"),
        F.max("exec_time").alias("max_time"),
        count("*").alias("calls"),
        F.sum("rows").alias("total_rows"),
    )
    order_by = [mean_sort_key(col("total_time"), col("calls")).desc(), "query_text"]
    slowest = top_per_group(statistics, ["dbid"], order_by, n)
    return slowest.select("dbid", "place", *statistics.drop("dbid").columns)
