"""Tests for the point-in-polygon join."""

import math
import random
from fractions import Fraction

from tallyhall.operators.containment import join_containing_shapes
from tests.support import make_df, collect_rows

SHAPE_SCHEMA = (
    "name string, shape array<array<array<struct<lon: double, lat: double>>>>"
)


def make_square(west, south, side):
    east, north = west + side, south + side
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def find_containing_shapes(spark, points, shapes):
    points = make_df(spark, "longitude double, latitude double", points)
    return collect_rows(
        join_containing_shapes(
            points, make_df(spark, SHAPE_SCHEMA, shapes.items()), "shape"
        )
    )


def locate_point_in_ring(point, ring):
    """Return 1 if the point is inside the ring, 0 on its boundary and -1 outside.

    Uses northward ray casting with exact arithmetic.
    """
    (x, y), inside = point, False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return 0
        if (x1 > x) != (x2 > x) and y < y1 + Fraction(x - x1, x2 - x1) * (y2 - y1):
            inside = not inside
    return 1 if inside else -1


def test_excludes_boundaries_and_holes_but_includes_exclaves(spark):
    shape = [
        [make_square(0, 0, 10), make_square(2, 2, 4), make_square(4, 4, 4)],
        [make_square(3, 3, 0.5)[::-1]],
    ]
    inside = [(1, 1), (1, 2), (3.25, 3.25), (9, 4)]
    outside = [
        (0, 0),
        (0, 5),
        (5, 10),
        (2, 3),
        (2.5, 2.5),
        (5, 5),
        (3, 3.25),
        (-1, 0),
        (11, 5),
    ]
    actual = find_containing_shapes(spark, inside + outside, {"a": shape})
    assert actual == [(*point, "a") for point in inside]


def test_invalid_shapes_contain_no_points(spark):
    valid_ring = make_square(0, 0, 4)
    shapes = {
        "good": [[valid_ring], [valid_ring]],
        "unclosed": [[valid_ring[:-1]]],
        "with empty parts": [[], [[]], [valid_ring, []]],
        "null": None,
        "empty": [],
        "null polygon": [[valid_ring], None],
        "null ring": [[valid_ring, None]],
        "null vertex": [[valid_ring], [[*make_square(7, 7, 1), None]]],
        "null coordinate": [[valid_ring, [(9, None)]]],
        "infinite": [[valid_ring], [[(math.inf, 0)]]],
    }
    actual = [name for *_, name in find_containing_shapes(spark, [(1, 1)], shapes)]
    assert actual == ["good", "unclosed", "with empty parts"]


def test_random_lattice_polygons_match_brute_force(spark, as_if_large):
    rng = random.Random(3)

    def make_ring(max_coord):
        return [
            (rng.randint(-max_coord, max_coord), rng.randint(-max_coord, max_coord))
            for _ in range(7)
        ]

    def make_polygon():
        max_coord = rng.choice([2, 12, 80])
        return [make_ring(max_coord) for _ in range(rng.randint(1, 3))]

    shapes = {
        str(i): [make_polygon() for _ in range(rng.randint(1, 2))] for i in range(25)
    }
    points = [(x, y) for x in range(-13, 14) for y in range(-13, 14)]
    expected = [
        (*point, name)
        for point in points
        for name, shape in shapes.items()
        if any(
            locate_point_in_ring(point, shell) == 1
            and all(locate_point_in_ring(point, hole) == -1 for hole in holes)
            for shell, *holes in shape
        )
    ]
    assert find_containing_shapes(spark, points, shapes) == sorted(expected)
