"""Tests for nearest neighbours, closest pairs and clustering against a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhall.operators import nearest
from tallyhall.operators.clusters import cluster_places
from tallyhall.operators.nearest import closest_pair, nearest_neighbours
from tallyhall.plans.cafe.locations import cluster_by_proximity
from tests import brute_force
from tests.support import assert_close, make_df, collect_rows

PLACE_SCHEMA = "cafe_name string, cafe_type string, longitude double, latitude double"
DEGREES_PER_METRE = 1 / 111_320


def scatter(rng, lon, lat, spread, count):
    def sample_point():
        point_lon = lon + rng.uniform(-spread, spread)
        point_lat = lat + rng.uniform(-spread, spread)
        return (point_lon + 180) % 360 - 180, max(-90.0, min(90.0, point_lat))

    return [sample_point() for _ in range(count)]


def make_places(rng, positions):
    places = {
        (f"cafe {rng.randrange(99)}", rng.choice("ab"), *map(float, p))
        for p in positions
    }
    return sorted(places | {("the only one", "c", 10.0, 10.0)})


LAYOUTS = {
    "whole earth": lambda rng: [
        (rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(80)
    ],
    "city and far outliers": lambda rng: scatter(rng, 37, 55, 0.01, 150)
    + [(-143, -55), (99, 2)],
    "180th meridian": lambda rng: scatter(rng, 180, -17, 0.003, 80)
    + [(180, -17), (-180, -17)] * 2,
    "pole": lambda rng: [
        (rng.uniform(-180, 180), 90 - rng.random() * 0.005) for _ in range(80)
    ],
    "shared points": lambda rng: scatter(rng, 5, 5, 0.002, 25) * 5,
    "crowds just too far apart": lambda rng: [
        position
        for metres in (0, 101.5, 202.4, 303.2)
        for position in scatter(
            rng, metres * DEGREES_PER_METRE, 0, 0.5 * DEGREES_PER_METRE, 45
        )
    ],
    "parallel streets": lambda rng: [
        (
            20 + (distance + offset) * DEGREES_PER_METRE,
            (distance - offset) * DEGREES_PER_METRE,
        )
        for offset in (0, 72, 142.5)
        for distance in (rng.uniform(0, 60) for _ in range(60))
    ],
}


@pytest.fixture(params=LAYOUTS)
def places(request):
    rng = random.Random(request.param)
    return make_places(rng, LAYOUTS[request.param](rng))


def test_nearest_neighbours(spark, as_if_large, places):
    result_df = nearest_neighbours(
        make_df(spark, PLACE_SCHEMA, places), "cafe_type", "cafe_name"
    )
    assert_close(
        collect_rows(result_df), brute_force.find_nearest_competitors(spark, places)
    )


def test_closest_pair(spark, places):
    result_df = closest_pair(
        make_df(spark, PLACE_SCHEMA, places), "cafe_type", "cafe_name"
    )
    result_df = result_df.select("dist_m", "cafe_type", "label_1", "label_2")
    assert_close(
        collect_rows(result_df), [brute_force.find_closest_pair(spark, places)]
    )


def test_clusters(spark, as_if_large, places):
    result_df = cluster_by_proximity(make_df(spark, PLACE_SCHEMA, places), 100)
    assert collect_rows(result_df) == brute_force.find_clusters(spark, places, 100)


def test_distance_ties_are_broken_by_smallest_name(spark):
    places = [("m", "a", 0.0, 10.0), ("z", "a", -0.5, 10.0), ("b", "a", 0.5, 10.0)]
    result_df = nearest_neighbours(
        make_df(spark, PLACE_SCHEMA, places), "cafe_type", "cafe_name"
    )
    assert [row[4] for row in collect_rows(result_df)] == ["m", "b", "m"]


def test_closest_pair_uses_ellipsoidal_not_spherical_distance(spark):
    places = [
        ("here", "a", 0.0, 0.0),
        ("east", "a", 1.0, 0.0),
        ("north", "a", 0.0, 1.003),
    ]
    pair_df = closest_pair(
        make_df(spark, PLACE_SCHEMA, places), "cafe_type", "cafe_name"
    )
    assert collect_rows(pair_df)[0][1:3] == ("here", "north")


@pytest.mark.parametrize(
    "places", [[], [("a", "bar", 1.0, 1.0), ("b", "pub", 1.0, 1.0)]]
)
def test_closest_pair_is_empty_without_two_places_of_same_type(spark, places):
    assert (
        collect_rows(
            closest_pair(make_df(spark, PLACE_SCHEMA, places), "cafe_type", "cafe_name")
        )
        == []
    )


def test_handles_dense_cluster_too_large_for_cross_join(spark):
    dense_df = spark.range(90_000).selectExpr(
        "string(id) AS cafe_name",
        "'bar' AS cafe_type",
        "37 + id % 300 * 4e-6 AS longitude",
        "55 + id div 300 * 4e-6 AS latitude",
    )
    assert cluster_places(dense_df, 100).select("cluster").distinct().count() == 1
    distance_stats_df = nearest_neighbours(dense_df, "cafe_type", "cafe_name").agg(
        F.count("dist_m"), F.min("dist_m"), F.max("dist_m")
    )
    assert tuple(distance_stats_df.first()) == pytest.approx(
        (90_000, 0.256, 0.256), abs=1e-3
    )


def test_rejects_out_of_range_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        cluster_places(make_df(spark, PLACE_SCHEMA, []), 1)


def test_distant_outlier_does_not_skew_join_keys(spark, as_if_large):
    positions = [*scatter(random.Random(0), 37, 55, 0.01, 400), (-143.0, -55.0)]
    places_df = make_df(
        spark,
        PLACE_SCHEMA,
        [(str(i), "a", *point) for i, point in enumerate(positions)],
    )
    sites_df = nearest._aggregate_sites(
        nearest._with_site_key(places_df, "cafe_type"), "cafe_name"
    )
    indexed_df, _ = nearest._assign_grid_cells(sites_df, sites_df)
    assert (
        indexed_df.groupBy("cell", "salt").count().agg(F.max("count")).first()[0] < 200
    )
