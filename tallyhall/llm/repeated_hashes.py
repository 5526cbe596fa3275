"""Finding the few hashes that occur twice among very many, without shuffling a row for each."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
)

# About this many hashes are sorted as one array, however many there are in all.
HASHES_PER_ARRAY = 1 << 18

# A slice that crosses a border goes to both ranges, so shorter slices send fewer hashes twice.
_SLICES_PER_RANGE = 8

# Neighbours are compared in stretches of this length, so that no row carries a whole range along.
_CHUNK_SIZE = 256


def find_duplicate_hashes(
    rows: DataFrame, columns: Collection[str], name: str
) -> DataFrame:
    """Each value that occurs twice or more in some `columns` of 64-bit hashes, as column `name`.

    The rows are read twice, so they should be a stored table. They need a distinct `id`, best in
    runs of consecutive numbers. A null hash counts as 0.

    The hashes of each batch of rows are sorted and cut into slices, and every range of values sorts
    the slices that reach into it. Equal hashes are then neighbours. A slice that only has further
    copies of one hash is left out, so even a very common hash hardly enlarges its range.
    """
    rows_per_batch = max(HASHES_PER_ARRAY // len(columns), 1)
    bits = max((rows.count() // rows_per_batch).bit_length(), 1)
    # Only an array that is declared free of nulls is sorted as plain numbers.
    listed = array(*(coalesce(column, lit(0).cast("bigint")) for column in columns))
    batches = rows.select(
        expr(f"id div {rows_per_batch} AS batch"), listed.alias("hashes")
    )

    step = expr(f"int(greatest(size(hashes) div {_SLICES_PER_RANGE << bits}, 1))")
    slices = _sorted_per(batches, "batch").withColumn("step", step)
    slices = slices.withColumn(
        "start", expr("explode(sequence(0, size(hashes) - 1, step))")
    )
    slices = slices.withColumn(
        "last", expr("hashes[least(start + step, size(hashes)) - 1]")
    )
    slices = slices.filter("get(hashes, start - 2) IS DISTINCT FROM last").selectExpr(
        f"explode(sequence(hashes[start] >> {64 - bits}, last >> {64 - bits})) AS range",
        "slice(hashes, start + 1, step) AS hashes",
    )

    starts = f"explode(sequence(1, size(hashes), {_CHUNK_SIZE})) AS start"
    stretches = _sorted_per(slices, "range").selectExpr("hashes", starts)
    stretches = stretches.selectExpr(
        f"slice(hashes, start, {_CHUNK_SIZE + 1}) AS hashes"
    )
    placed = stretches.selectExpr("hashes", "posexplode_outer(hashes) AS (place, hash)")
    return (
        placed.filter("hash = get(hashes, place - 1)")
        .select("hash")
        .distinct()
        .toDF(name)
    )


def _sorted_per(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        sort_array(flatten(collect_list("hashes"))).alias("hashes")
    )
