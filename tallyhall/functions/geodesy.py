"""Coordinates and distances on the WGS84 ellipsoid. Angles are in degrees, lengths in metres."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asin,
    atan,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    tan,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS84 ellipsoid parameters.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)

AXES = ("x", "y", "z")

_MEAN_RADIUS = (2 * EQUATORIAL_RADIUS + POLAR_RADIUS) / 3
_MIN_CURVATURE_RADIUS = POLAR_RADIUS**2 / EQUATORIAL_RADIUS
_SECOND_ECCENTRICITY_SQUARED = (EQUATORIAL_RADIUS / POLAR_RADIUS) ** 2 - 1


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Return whether the longitude and latitude are both in range. Never returns null."""
    return (longitude.between(-180, 180) & latitude.between(-90, 90)).eqNullSafe(True)


def to_ecef(longitude: Column, latitude: Column) -> Column:
    """A position as a struct of x, y and z, in which poles and the 180th meridian are ordinary."""
    reduced_lat = atan(tan(radians(latitude)) * (1 - FLATTENING))
    lon_rad = radians(longitude)
    axis_distance = cos(reduced_lat) * EQUATORIAL_RADIUS
    return struct(
        (axis_distance * cos(lon_rad)).alias("x"),
        (axis_distance * sin(lon_rad)).alias("y"),
        (sin(reduced_lat) * POLAR_RADIUS).alias("z"),
    )


def length(vector: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = (F.pow(component, 2) for component in vector)
    return sqrt(x + y + z)


def chord_distance(point1: Column, point2: Column) -> Column:
    """Return the Euclidean distance between ECEF points, a lower bound on geodesic distance."""
    return length([point1[axis] - point2[axis] for axis in AXES])


def arc_to_chord_length(distance: float) -> float:
    """Convert a short surface distance to a chord length. Accurate to 0.01 mm at 10 km."""
    return 2 * _MEAN_RADIUS * math.sin(distance / (2 * _MEAN_RADIUS))


def rival_chord(known_chord: Column) -> Column:
    """Return a chord upper bound for points geodesically as close as one `known_chord` away.

    The bound is that chord's arc length at the ellipsoid's maximum curvature, plus a micrometre.
    """
    diameter = 2 * _MIN_CURVATURE_RADIUS
    return asin(least(known_chord / diameter, lit(1.0))) * diameter + 1e-6


def geodesic_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Return the shortest distance on the ellipsoid. Symmetric, and null if any input is null.

    Accurate to 1 mm, or 1 cm for antipodal points. Spark could only interpret the iterative
    formula row by row, so it runs in NumPy as a vectorized Arrow UDF instead.
    """
    return arrow_udf(_vincenty_distances, "double")(lon1, lat1, lon2, lat2)


def _vincenty_distances(
    lon1: pa.Array, lat1: pa.Array, lon2: pa.Array, lat2: pa.Array
) -> pa.Array:
    """Compute geodesic distances with Vincenty's (1975) inverse formula.

    The usual fixed-point iteration for the longitude difference on the auxiliary sphere fails
    near antipodal points, so large longitude differences are solved by bisection.
    """
    delta_lon_deg = np.abs(np.asarray(lon1) - np.asarray(lon2))
    latitudes = np.sort([np.asarray(lat1), np.asarray(lat2)], axis=0)
    is_non_polar = np.abs(latitudes).max(axis=0) < 90
    delta_lon = (
        np.radians(np.minimum(delta_lon_deg, 360 - delta_lon_deg)) * is_non_polar
    )
    reduced_lats = np.arctan(np.tan(np.radians(latitudes)) * (1 - FLATTENING))
    lat_sin_cos = np.concatenate([np.sin(reduced_lats), np.cos(reduced_lats)])

    sphere_delta_lon = delta_lon
    for _ in range(8):
        sphere_delta_lon = delta_lon + _Arc(lat_sin_cos, sphere_delta_lon).extra_turn()
    needs_bisection = delta_lon > math.radians(160)
    low, high = delta_lon[needs_bisection], math.pi
    for _ in range(52):
        mid = (low + high) / 2
        too_small = (
            mid
            < delta_lon[needs_bisection]
            + _Arc(lat_sin_cos[:, needs_bisection], mid).extra_turn()
        )
        low = np.where(too_small, mid, low)
        high = np.where(too_small, high, mid)
    sphere_delta_lon[needs_bisection] = low
    return pa.array(_Arc(lat_sin_cos, sphere_delta_lon).length(), from_pandas=True)


class _Arc:
    """Great-circle arcs on the auxiliary sphere that span `delta_lon` radians of longitude."""

    def __init__(self, lat_sin_cos: np.ndarray, delta_lon: np.ndarray):
        sin1, sin2, cos1, cos2 = lat_sin_cos
        east = cos2 * np.sin(delta_lon)
        north = cos1 * sin2 - sin1 * cos2 * np.cos(delta_lon)
        self.cos = sin1 * sin2 + cos1 * cos2 * np.cos(delta_lon)
        # The azimuth is undefined at the antipode, so offset it by 6 mm to select the shortest arc.
        self.sin = np.hypot(east, np.maximum(np.abs(north), 1e-9 * (self.cos < 0)))
        self.angle = np.arctan2(self.sin, self.cos)
        self.sin_heading = cos1 * east / np.where(self.sin > 0, self.sin, 1)
        self.cos2_heading = 1 - self.sin_heading**2
        safe_cos2_heading = np.where(self.cos2_heading > 0, self.cos2_heading, 1)
        self.cos_middle = self.cos - 2 * sin1 * sin2 / safe_cos2_heading

    def extra_turn(self) -> np.ndarray:
        """Return the longitude difference on the auxiliary sphere minus that on the ellipsoid."""
        c = (
            FLATTENING
            / 16
            * self.cos2_heading
            * (4 + FLATTENING * (4 - 3 * self.cos2_heading))
        )
        series = self.cos_middle + c * self.cos * (2 * self.cos_middle**2 - 1)
        return (
            (1 - c)
            * FLATTENING
            * self.sin_heading
            * (self.angle + c * self.sin * series)
        )

    def length(self) -> np.ndarray:
        """Return the arc lengths on the ellipsoid."""
        root = np.sqrt(1 + self.cos2_heading * _SECOND_ECCENTRICITY_SQUARED)
        k = (root - 1) / (root + 1)
        cos_mid = self.cos_middle
        a = (1 + k**2 / 4) / (1 - k)
        b = k * (1 - 3 / 8 * k**2)
        third_term = b / 6 * cos_mid * (4 * self.sin**2 - 3) * (4 * cos_mid**2 - 3)
        delta_sigma = (
            b
            * self.sin
            * (cos_mid + b / 4 * (self.cos * (2 * cos_mid**2 - 1) - third_term))
        )
        return POLAR_RADIUS * a * (self.angle - delta_sigma)
