"""Tests for geodesic distances on the WGS 84 ellipsoid."""

import numpy as np
import pytest

from tallyhall.functions import geodesy
from tests.support import evaluate_column_function

COORDINATE_TYPES = "double; double; double; double"
SQUARED_RADII = np.array([6_378_137.0, 6_378_137.0, 6_356_752.314245179]) ** 2
HALF_MERIDIAN = 20_003_931.4586

KNOWN_DISTANCES = {
    (0, 0, 1, 0): 111_319.4908,
    (179.5, 0, -179.5, 0): 111_319.4908,
    (0, -90, 0, 90): HALF_MERIDIAN,
    (0, 0, 180, 0): HALF_MERIDIAN,
    (10, 35, -170, -35): HALF_MERIDIAN,
    # Nearly antipodal; the first is the worked example in Karney's "Algorithms for geodesics".
    (0, -30, 179.8, 29.9): 19_989_832.8276,
    (0, 0, 179.5, 0.5): 19_936_288.579,
    (0, 0, 179.7, 0.5): 19_944_127.421,
}


def integrate_geodesic(lon, lat, azimuth, distance, num_steps=4000):
    """Return the endpoint (lon, lat) of each geodesic using Runge-Kutta (RK4) integration."""
    lon, lat, azimuth = np.radians([lon, lat, azimuth])
    up = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), 0 * lon], axis=1)
    start = up * SQUARED_RADII / np.sqrt((up**2 * SQUARED_RADII).sum(1, keepdims=True))
    velocity = (
        east * np.sin(azimuth)[:, None] + np.cross(up, east) * np.cos(azimuth)[:, None]
    )
    state = np.stack([start, velocity])
    step = distance[:, None] / num_steps

    def derivative(current_state):
        normal = current_state[0] / SQUARED_RADII
        curvature_factor = (current_state[1] ** 2 / SQUARED_RADII).sum(1) / (
            normal**2
        ).sum(1)
        return np.stack([current_state[1], -curvature_factor[:, None] * normal])

    for _ in range(num_steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    x, y, z = (state[0] / SQUARED_RADII).T
    return np.degrees(np.arctan2(y, x)), np.degrees(np.arctan2(z, np.hypot(x, y)))


@pytest.fixture(scope="module")
def walks():
    """Return the endpoints and lengths of random geodesics, from 1 mm to nearly antipodal."""
    rng = np.random.default_rng(1)
    lengths = np.concatenate(
        [10 ** rng.uniform(-3, 7.2, 300), rng.uniform(1.7e7, 1.996e7, 300)]
    )
    lon, lat, azimuth = (rng.uniform(-limit, limit, 600) for limit in (180, 90, 180))
    return list(zip(lon, lat, *integrate_geodesic(lon, lat, azimuth, lengths))), lengths


def test_known_distances(spark):
    actual = evaluate_column_function(
        spark, geodesy.geodesic_distance, COORDINATE_TYPES, list(KNOWN_DISTANCES)
    )
    assert actual == pytest.approx(list(KNOWN_DISTANCES.values()), abs=0.01)


def test_distance_is_zero_for_same_point_and_null_for_null_input(spark):
    endpoints = [
        (37.6, 55.7, 37.6, 55.7),
        (180, 10, -180, 10),
        (0, 90, 77, 90),
        (0, None, 1, 1),
    ]
    assert evaluate_column_function(
        spark, geodesy.geodesic_distance, COORDINATE_TYPES, endpoints
    ) == [0, 0, 0, None]


def test_distance_matches_numerical_integration_and_is_symmetric(spark, walks):
    endpoints, lengths = walks
    forward = evaluate_column_function(
        spark, geodesy.geodesic_distance, COORDINATE_TYPES, endpoints
    )
    reverse = evaluate_column_function(
        spark,
        geodesy.geodesic_distance,
        COORDINATE_TYPES,
        [e[2:] + e[:2] for e in endpoints],
    )
    assert forward == pytest.approx(lengths, abs=1e-3)
    assert forward == reverse


def test_distance_is_within_chord_based_bounds(spark, walks):
    def chord_length(lon1, lat1, lon2, lat2):
        return geodesy.chord_distance(
            geodesy.to_ecef(lon1, lat1), geodesy.to_ecef(lon2, lat2)
        )

    endpoints, lengths = walks
    chords = evaluate_column_function(spark, chord_length, COORDINATE_TYPES, endpoints)
    upper_bounds = evaluate_column_function(
        spark, geodesy.rival_chord, "double", chords
    )
    assert all(chords <= lengths + 1e-5)
    assert all(
        np.minimum(lengths, 2 * geodesy.EQUATORIAL_RADIUS) - 1e-5 <= upper_bounds
    )
