"""Exact nearest-neighbour search on the ellipsoid, without comparing all pairs.

1. Co-located places are aggregated into one site, so duplicate coordinates add no search cost.
2. Sites are sorted along a Z-order curve. The distance to a site's neighbours on the curve
   gives its search radius, `reach`: an upper bound on the distance to its nearest neighbour.
3. Each site searches at most eight surrounding cells, at a grid level that fits its radius.

The radius is large only in sparse areas, so few sites search any one cell and the cost stays
close to linear regardless of density. Hot cells, such as a coarse cell that covers a whole city,
are salted across many tasks.

Places are rows with a valid `longitude` and `latitude`, a non-null group and a non-null label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from tallyhall.functions import geodesy, grid
from tallyhall.operators.ordering import SLICE_COLUMN, range_partition
from tallyhall.operators.ranking import first_per_group, top_per_group
from tallyhall.operators.skew import HotKeys, join_skewed_to_aggregate
from tallyhall.settings import HOT_GROUP_MIN_ROWS
from tallyhall.sources.scratch import materialize

# Ratio of cell widths between consecutive grid levels.
_GRID_RATIO = 4.0

# For grid levels with at most this many query sites, broadcast the searched cells (up to eight
# per query) so that only the sites in those cells are shuffled.
_SMALL_QUERY_COUNT = 5_000

_SITE_KEY = ["lon", "lat", "group"]


def nearest_neighbours(places: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Add the `nearest_label` and `dist_m` of the closest other place in the same group.

    Ties are broken by the smallest label. Both columns are null if the group has no other place.
    """
    keyed_places = _with_site_key(places, group_col)
    neighbours = _with_nearest(_aggregate_sites(keyed_places, label_col))
    is_first = col(label_col) == col("first_label")
    return join_skewed_to_aggregate(keyed_places, neighbours, _SITE_KEY, "left").select(
        *places.columns,
        when(is_first, col("other"))
        .otherwise(col("first_label"))
        .alias("nearest_label"),
        "dist_m",
    )


def closest_pair(places: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Return the closest same-group pair of places: the group, `label_1`, `label_2` and `dist_m`.

    Ties are broken by the smallest group, then labels. The result is empty if no pair exists.
    """
    sites = _aggregate_sites(_with_site_key(places, group_col), label_col)
    min_radius = lit(sites.agg(F.min("reach")).first()[0]).cast("double")
    pairs = _with_nearest(sites.withColumn("reach", min_radius)).select(
        col("group").alias(group_col),
        least("first_label", "other").alias("label_1"),
        greatest("first_label", "other").alias("label_2"),
        "dist_m",
    )
    return pairs.orderBy("dist_m", group_col, "label_1", "label_2").limit(1)


def _with_site_key(places: DataFrame, group_col: str) -> DataFrame:
    """Add each place's site, in which the 180th meridian and each pole have one spelling."""
    lon = "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END"
    return places.withColumns(
        {"lon": expr(lon), "lat": col("latitude"), "group": col(group_col)}
    )


def _aggregate_sites(keyed_places: DataFrame, label_col: str) -> DataFrame:
    """Return one row per site with its two smallest labels, ECEF `point` and radius `reach`."""
    sites = (
        top_per_group(
            keyed_places.select(*_SITE_KEY, label_col), _SITE_KEY, [label_col], 2
        )
        .groupBy(*_SITE_KEY)
        .agg(
            F.min(label_col).alias("first_label"),
            when(count("*") > 1, F.max(label_col)).alias("second_label"),
        )
        .withColumn("point", geodesy.to_ecef(col("lon"), col("lat")))
    )
    point = col("point")
    z_order_cols = {
        "coarse": grid.z_order(
            grid.point_to_cell(point, grid.WORLD_SIDE / 2**grid.Z_ORDER_BITS)
        ),
        "fine": grid.z_order(
            grid.point_to_cell(point, grid.WORLD_SIDE / 4**grid.Z_ORDER_BITS)
        ),
    }
    window = Window.partitionBy(SLICE_COLUMN, "group").orderBy(*z_order_cols)
    sorted_sites = range_partition(
        sites.withColumns(z_order_cols), ["group", *z_order_cols]
    ).withColumns(
        {"behind": lag(point).over(window), "ahead": lead(point).over(window)}
    )
    chord_bound = least(
        when(isnotnull("second_label"), 0.0).otherwise(grid.WORLD_SIDE),
        geodesy.chord_distance(point, col("behind")),
        geodesy.chord_distance(point, col("ahead")),
    )
    radius = geodesy.rival_chord(chord_bound).alias("reach")
    return materialize(sorted_sites.select(*sites.columns, radius), "sites")


def _with_nearest(sites: DataFrame) -> DataFrame:
    """Find the nearest neighbour (`other`, `dist_m`) within `reach` of each site's first place."""
    id_cols = [*_SITE_KEY, "first_label"]
    distance = geodesy.geodesic_distance(
        *map(col, ["lon", "lat", "found.lon", "found.lat"])
    )
    candidates = _join_within_radius(
        sites.filter("second_label IS NULL"), sites
    ).select(
        *id_cols, distance.alias("dist_m"), col("found.first_label").alias("other")
    )
    multi_place_sites = sites.filter("second_label IS NOT NULL")
    return first_per_group(candidates, _SITE_KEY, ["dist_m", "other"]).unionByName(
        multi_place_sites.select(
            *id_cols, lit(0.0).alias("dist_m"), col("second_label").alias("other")
        )
    )


def _join_within_radius(query_sites: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each query site to every other same-group site within its radius, as `found`."""
    site_cells, query_cells = _assign_grid_cells(query_sites, sites)
    # Force a sort-merge join: size estimates ignore exploded rows and could trigger a broadcast.
    pairs = site_cells.join(query_cells.hint("merge"), ["cell", "salt", "group"])
    candidates = pairs.filter("lon != found.lon OR lat != found.lat")
    return candidates.filter(
        geodesy.chord_distance(col("point"), col("found.point")) <= col("reach")
    )


def _assign_grid_cells(
    query_sites: DataFrame, sites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map sites to their cell at each grid level in use, and query sites to their search cells."""
    point = col("point")
    radius = col("reach")
    cell_size = F.pow(_GRID_RATIO, "level")
    query_sites = query_sites.withColumn("level", ceil(log(_GRID_RATIO, radius * 2)))
    # Safe to collect: about two dozen levels span a micrometre to the size of the earth.
    level_counts = dict(query_sites.groupBy("level").count().collect())
    search_cell_cols = grid.explode_cell_range(
        grid.point_to_cell(point, cell_size, -radius),
        grid.point_to_cell(point, cell_size, radius),
    )
    # One hash sorts much faster than five columns, and a collision only adds a candidate.
    cell_hash = xxhash64("group", "level", *search_cell_cols)
    query_cells = query_sites.withColumns(search_cell_cols).withColumn(
        "cell", cell_hash
    )
    site_cells = (
        sites.withColumn(
            "level", explode(lit(list(level_counts)).cast("array<bigint>"))
        )
        .withColumns(grid.cell_columns(grid.point_to_cell(point, cell_size)))
        .withColumns(
            {"cell": cell_hash, "found": struct("lon", "lat", "point", "first_label")}
        )
    )
    hot_cells = HotKeys("cell", [])
    if sites.count() > HOT_GROUP_MIN_ROWS.of(sites.sparkSession):
        is_sparse = col("level").isin(
            [level for level, n in level_counts.items() if n <= _SMALL_QUERY_COUNT]
        )
        sparse_query_cells = (
            query_cells.filter(is_sparse)
            .selectExpr("cell", "true AS wanted")
            .distinct()
        )
        site_cells = site_cells.join(
            broadcast(sparse_query_cells), "cell", "left"
        ).filter(~is_sparse | col("wanted"))
        hot_cells = HotKeys.find(site_cells, "cell")
    site_cells = site_cells.select("cell", "group", "found")
    return hot_cells.salted(
        site_cells, query_cells.select("cell", *sites.columns), col("found")
    )
