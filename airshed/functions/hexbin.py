"""Centre of the planar hexagon that holds a point.

The grid is the one a hexagonal-binning plot draws over the extent of the
points: ``nx`` hexagons across and ``ny = floor(nx / sqrt(3))`` rows, with
the x range padded by 1e-9 of its width on each side.  A point belongs to the
nearer of two interleaved rectangular lattices, measured with the y distance
weighted by 3; the rounded lattice wins only when strictly nearer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _spread(low: float, high: float) -> tuple[float, float]:
    """The range itself, or a tenth more to each side of a single value (0.1 around zero)."""
    if high > low:
        return low, high
    margin = 0.1 * abs(low) or 0.1
    return low - margin, high + margin


@dataclass(frozen=True)
class HexGrid:
    """The padded extent and cell sizes of one hexagon grid."""

    xmin: float
    ymin: float
    sx: float
    sy: float

    @classmethod
    def over_extent(cls, xmin: float, xmax: float, ymin: float, ymax: float, gridsize: int) -> "HexGrid":
        xmin, xmax = _spread(xmin, xmax)
        ymin, ymax = _spread(ymin, ymax)
        nx = gridsize
        ny = int(nx / math.sqrt(3))
        pad = 1e-9 * (xmax - xmin)
        xmin, xmax = xmin - pad, xmax + pad
        return cls(xmin=xmin, ymin=ymin, sx=(xmax - xmin) / nx, sy=(ymax - ymin) / ny)


def hex_centre(x: Column | str, y: Column | str, grid: HexGrid) -> Column:
    """A struct ``(hex_x, hex_y)``: the centre of the hexagon holding ``(x, y)``."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    u = (xc - F.lit(grid.xmin)) / F.lit(grid.sx)
    v = (yc - F.lit(grid.ymin)) / F.lit(grid.sy)
    au, av = F.rint(u), F.rint(v)
    fu, fv = F.floor(u), F.floor(v)
    da_u, da_v = u - au, v - av
    db_u, db_v = (u - fu) - F.lit(0.5), (v - fv) - F.lit(0.5)
    d_a = da_u * da_u + F.lit(3.0) * (da_v * da_v)
    d_b = db_u * db_u + F.lit(3.0) * (db_v * db_v)
    bu, bv = fu + F.lit(0.5), fv + F.lit(0.5)
    use_a = d_a < d_b
    cu = F.when(use_a, au).otherwise(bu)
    cv = F.when(use_a, av).otherwise(bv)
    return F.struct(
        (F.lit(grid.xmin) + cu * F.lit(grid.sx)).alias("hex_x"),
        (F.lit(grid.ymin) + cv * F.lit(grid.sy)).alias("hex_y"),
    )
