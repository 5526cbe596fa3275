"""Single-linkage spatial clustering without enumerating all neighbour pairs.

Points are bucketed into grid cells small enough that any two in the same cell are neighbours.
Two cells are connected if any pair of their points is within the radius. Cells are compared by
bounding box and by one representative (witness) point each. They are subdivided and compared
again only if both tests are inconclusive, which avoids a cross join between dense cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    rint,
    struct,
    when,
    xxhash64,
)

from tallyhall.functions import geodesy, grid
from tallyhall.functions.geodesy import AXES
from tallyhall.operators.components import connected_components
from tallyhall.operators.merge import union_all
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.sources.scratch import materialize

# Below this range cell ids overflow a bigint; above it chord distance is too inaccurate.
RADIUS_RANGE_M = (30.0, 10_000.0)

# Parts with at most this many points are split into individual positions, larger ones into cubes.
_SMALL_PART_SIZE = 16
_SPLITS_PER_AXIS = 4


def cluster_places(places: DataFrame, radius_m: float) -> DataFrame:
    """Add a `cluster` id shared by places connected through hops of at most `radius_m`.

    Every row must have a valid `longitude` and `latitude`.
    """
    if not RADIUS_RANGE_M[0] <= radius_m <= RADIUS_RANGE_M[1]:
        raise ValueError(
            f"the radius must lie within {RADIUS_RANGE_M} metres, not {radius_m}"
        )
    max_chord = geodesy.arc_to_chord_length(radius_m)
    cell_size = 0.999 * max_chord / math.sqrt(3)
    point = geodesy.to_ecef(col("longitude"), col("latitude"))
    cell = grid.z_order(grid.point_to_cell(col("point"), cell_size))
    points = materialize(
        places.withColumn("point", point).withColumn("cell", cell), "located"
    )
    components = connected_components(
        _find_connected_cells(points, cell_size, max_chord)
    )
    return join_skewed_to_aggregate(
        points, components.toDF("cell", "component"), "cell", "left"
    ).select(*places.columns, coalesce("component", "cell").alias("cluster"))


def _find_connected_cells(
    points: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Return the cell pairs connected by two points at most `max_chord` apart."""
    may_connect = _min_box_distance(col("a"), col("b")) <= max_chord
    is_connected = (
        geodesy.chord_distance(col("a.witness"), col("b.witness")) <= max_chord
    )
    members = points.select(
        "cell", lit(0).alias("parent"), lit(0).alias("part"), "point"
    )
    pairs = _find_candidate_pairs(
        _compute_bounding_boxes(members), cell_size, max_chord
    )
    edges = []
    while True:
        pairs = materialize(
            pairs.filter(may_connect).select("a", "b", is_connected.alias("linked")),
            "near",
        )
        edges.append(
            pairs.filter("linked").selectExpr("a.cell AS cell_a", "b.cell AS cell_b")
        )
        same_cell_pair = expr("a.cell = cell_a AND b.cell = cell_b")
        unresolved = pairs.filter("NOT linked").join(
            edges[-1], same_cell_pair, "left_anti"
        )
        if unresolved.isEmpty():
            return union_all(edges)
        cell_size /= _SPLITS_PER_AXIS
        members = _subdivide_parts(members, unresolved, cell_size)
        pairs = _refine_candidate_pairs(unresolved, _compute_bounding_boxes(members))


def _compute_bounding_boxes(members: DataFrame) -> DataFrame:
    """Compute one `box` per cell part, with its point count, corners and a witness point."""

    def compute_corner(agg_func) -> Column:
        return struct(*(agg_func(f"point.{axis}").alias(axis) for axis in AXES))

    box = struct(
        "cell",
        "part",
        count("*").alias("size"),
        compute_corner(F.min).alias("low"),
        compute_corner(F.max).alias("high"),
        F.min("point").alias("witness"),
    )
    return members.groupBy("cell", "parent", "part").agg(box.alias("box"))


def _min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum chord distance between two bounding boxes."""
    return geodesy.length(
        [
            greatest(
                a["low"][axis] - b["high"][axis],
                b["low"][axis] - a["high"][axis],
                lit(0),
            )
            for axis in AXES
        ]
    )


def _find_candidate_pairs(
    boxes: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Find cell pairs `a`, `b` that may be in range by joining on blocks of a few dozen cells."""
    low = col("box.low")
    high = col("box.high")
    block_size = 2 * (max_chord + cell_size)
    block_columns = grid.explode_cell_range(
        grid.point_to_cell(low, block_size, -max_chord - cell_size),
        grid.point_to_cell(high, block_size, max_chord),
    )
    probes = boxes.withColumns(block_columns).selectExpr(*block_columns, "box AS a")
    indexed_boxes = boxes.withColumns(
        grid.cell_columns(grid.point_to_cell(low, block_size))
    )
    pairs = probes.join(
        indexed_boxes.selectExpr(*block_columns, "box AS b"), list(block_columns)
    )
    return pairs.filter("a.cell < b.cell")


def _subdivide_parts(
    members: DataFrame, unresolved: DataFrame, cube_size: float
) -> DataFrame:
    """Return the points of the parts in unresolved pairs, each assigned to a subpart."""
    parts = (
        unresolved.select(inline(array("a", "b")))
        .select("cell", "part", "size")
        .distinct()
    )
    cube_indices = (rint(col(f"point.{axis}") / cube_size) for axis in AXES)
    subpart_id = when(
        col("size") <= _SMALL_PART_SIZE, xxhash64("part", "point")
    ).otherwise(xxhash64("part", *cube_indices))
    subdivided = join_skewed_to_aggregate(members, parts, ["cell", "part"]).select(
        "cell", col("part").alias("parent"), subpart_id.alias("part"), "point"
    )
    return materialize(subdivided, "parts")


def _refine_candidate_pairs(unresolved: DataFrame, boxes: DataFrame) -> DataFrame:
    """Expand each unresolved pair into the pairs of its subparts."""
    pairs = unresolved
    for side in ("a", "b"):
        subparts = boxes.selectExpr("cell", "parent", f"box AS smaller_{side}")
        keyed = pairs.withColumns(
            {"cell": col(f"{side}.cell"), "parent": col(f"{side}.part")}
        )
        pairs = keyed.join(subparts, ["cell", "parent"])
    return pairs.selectExpr("smaller_a AS a", "smaller_b AS b")
