"""Cubic grid indexing of ECEF points, used to express distance searches as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, explode, floor, sequence

from tallyhall.functions.geodesy import AXES

# Side length, in metres, of an origin-centred bounding cube that contains the Earth.
WORLD_SIDE = 2.0**24

Z_ORDER_BITS = 20


def point_to_cell(
    point: Column, cell_size: Column | float, shift: Column | float = 0.0
) -> list[Column]:
    """Return the (x, y, z) cell indexes of a point after adding `shift` to each coordinate."""
    offset = shift + WORLD_SIDE / 2
    return [floor((point[axis] + offset) / cell_size) for axis in AXES]


def explode_cell_range(
    min_cell: Sequence[Column], max_cell: Sequence[Column]
) -> dict[str, Column]:
    """Return per-axis explode expressions that produce one row per cell in a bounding box."""
    return {
        f"cell_{axis}": explode(sequence(first, last))
        for axis, first, last in zip(AXES, min_cell, max_cell)
    }


def cell_columns(cell: Sequence[Column]) -> dict[str, Column]:
    """Return a cell's indexes keyed by the column names that `explode_cell_range` uses."""
    return {f"cell_{axis}": index for axis, index in zip(AXES, cell)}


def z_order(cell: Sequence[Column]) -> Column:
    """Interleave the low `Z_ORDER_BITS` bits of each index so nearby cells mostly sort together."""
    # Parsing binary digits as octal inserts two zero bits between adjacent bits.
    x, y, z = (
        conv(F.bin(index % 2**Z_ORDER_BITS), 8, 10).cast("bigint") for index in cell
    )
    return x * 4 + y * 2 + z
