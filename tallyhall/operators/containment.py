"""Point-in-polygon spatial join on planar longitude/latitude coordinates.

A shape is a list of polygons, a polygon is a list of rings (exterior first, then holes) and a
ring is a list of `lon`, `lat` vertices. Rings are exploded into edges, which are indexed by the
narrow latitude bands they span. Each point is joined only to the edges in its band and tested by
ray casting: it is inside a ring if an eastward ray crosses an odd number of the ring's edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    ceil,
    explode,
    expr,
    flatten,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

# Latitude bands per cell. Each polygon is indexed at the finest grid level whose cells can fit it.
_BANDS_PER_CELL = 32
_GRID_RATIO = 4.0
_FINEST_CELL_DEGREES = 1e-6


def join_containing_shapes(
    points: DataFrame, shapes: DataFrame, shape_column: str
) -> DataFrame:
    """Join each point to every row of `shapes` that contains it, dropping `shape_column`.

    Points must be distinct rows with a `longitude` and a `latitude`, and the other columns of
    `shapes` must uniquely identify each shape. A point on a boundary or in a hole is outside that
    polygon. A shape that is null or has a null or non-finite value matches no points.
    """
    pair_columns = [*points.columns, *shapes.drop(shape_column).columns]
    polygons = _explode_polygons(shapes, shape_column)
    # Levels are logarithms of polygon sizes, so there are few enough to collect.
    levels = [row.level for row in polygons.select("level").distinct().collect()]
    probes = points.withColumn(
        "level", explode(lit(levels).cast("array<bigint>"))
    ).withColumns(
        {"column": _grid_column_index("longitude"), "band": _band_index("latitude")}
    )
    candidates = probes.join(
        _explode_edges(polygons), ["level", "column", "band"]
    ).filter(
        "longitude BETWEEN west AND east AND latitude BETWEEN low.lat AND high.lat"
    )
    # Positive if the edge passes east of the point, and 0 if the point is collinear with the edge.
    cross_product = expr(
        "(high.lon - low.lon) * (latitude - low.lat) - (high.lat - low.lat) * (longitude - low.lon)"
    )
    in_lon_range = expr(
        "longitude BETWEEN least(low.lon, high.lon) AND greatest(low.lon, high.lon)"
    )
    intersections = candidates.select(
        *pair_columns,
        "polygon",
        "ring",
        ((cross_product > 0) & expr("latitude < high.lat")).alias("crosses"),
        ((cross_product == 0) & in_lon_range).alias("touches"),
    )
    # Repartition once so all three aggregations below share a single shuffle.
    intersections = intersections.filter("crosses OR touches").repartition(
        *pair_columns
    )
    ring_flags = intersections.groupBy(*pair_columns, "polygon", "ring").agg(
        expr("count_if(crosses) % 2 = 1 AS inside"),
        bool_or("touches").alias("on_border"),
    )
    polygon_flags = ring_flags.groupBy(*pair_columns, "polygon").agg(
        expr("bool_or(inside AND ring = 0) AS in_outline"),
        expr("bool_or(on_border OR inside AND ring > 0) AS excluded"),
    )
    return (
        polygon_flags.filter("in_outline AND NOT excluded")
        .select(*pair_columns)
        .distinct()
    )


def _explode_polygons(shapes: DataFrame, shape_column: str) -> DataFrame:
    """Explode valid shapes into polygons, adding the exterior's bounding box and a grid `level`."""
    is_valid = forall(
        flatten(flatten(shape_column)),
        lambda v: F.abs(v["lon"]) + F.abs(v["lat"]) < math.inf,
    )
    lons = get("rings", 0)["lon"]
    lats = get("rings", 0)["lat"]
    extent = greatest(
        expr("east - west"), expr("north - south"), lit(_FINEST_CELL_DEGREES)
    )
    return (
        shapes.filter(is_valid)
        .select("*", posexplode(shape_column).alias("polygon", "rings"))
        .withColumns({"west": array_min(lons), "east": array_max(lons)})
        .withColumns({"south": array_min(lats), "north": array_max(lats)})
        .withColumn("level", ceil(log(_GRID_RATIO, extent)))
    )


def _explode_edges(polygons: DataFrame) -> DataFrame:
    """Explode polygons into `low`-to-`high` edges, with one row per grid column and band."""

    def build_edge(start: Column, index: Column) -> Column:
        end = get("vertices", (index + 1) % size("vertices"))
        upward = struct(start.alias("low"), end.alias("high"))
        downward = struct(end.alias("low"), start.alias("high"))
        return when(start["lat"] <= end["lat"], upward).otherwise(downward)

    rings = polygons.select("*", posexplode("rings").alias("ring", "vertices")).drop(
        "rings"
    )
    edges = rings.select("*", inline(transform("vertices", build_edge))).drop(
        "vertices"
    )
    # Clip to the exterior ring's latitude range; any part of a hole outside it has no effect.
    bands = sequence(
        _band_index(greatest("low.lat", "south")),
        _band_index(least("high.lat", "north")),
    )
    return (
        edges.filter("high.lat >= south AND low.lat <= north")
        .withColumn(
            "column",
            explode(sequence(_grid_column_index("west"), _grid_column_index("east"))),
        )
        .withColumn("band", explode(bands))
    )


def _grid_column_index(longitude: Column | str) -> Column:
    return floor(try_divide(longitude, F.pow(_GRID_RATIO, "level")))


def _band_index(latitude: Column | str) -> Column:
    return floor(try_divide(latitude, F.pow(_GRID_RATIO, "level") / _BANDS_PER_CELL))
