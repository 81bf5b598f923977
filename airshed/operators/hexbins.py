"""Hexagonal binning of point events, as the tables behind hexbin maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.hexbin import HexGrid, hex_centre


def hex_grid(points: DataFrame, x: str, y: str, gridsize: int) -> HexGrid:
    """The hexagon grid over the extent of the points (one small aggregate)."""
    xmin, xmax, ymin, ymax = points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    if xmin is None:  # no points: any grid gives no rows
        xmin = xmax = ymin = ymax = 0.0
    return HexGrid.over_extent(xmin, xmax, ymin, ymax, gridsize)


def hex_cells(points: DataFrame, x: str = "longitude", y: str = "latitude",
              gridsize: int = 60, grid: HexGrid | None = None) -> DataFrame:
    """Add ``hex_x`` and ``hex_y``, the centre of each point's hexagon."""
    grid = grid or hex_grid(points, x, y, gridsize)
    return points.withColumn("__hex", hex_centre(x, y, grid)).select(
        *points.columns, F.col("__hex.hex_x").alias("hex_x"), F.col("__hex.hex_y").alias("hex_y"))


def hexbin_counts(points: DataFrame, x: str = "longitude", y: str = "latitude",
                  gridsize: int = 50, count_col: str = "fires") -> DataFrame:
    """Points per occupied hexagon."""
    return (hex_cells(points.select(x, y), x, y, gridsize)
            .groupBy("hex_x", "hex_y").agg(F.count(F.lit(1)).alias(count_col)))


def hexbin_sums(points: DataFrame, weight: str, x: str = "longitude", y: str = "latitude",
                gridsize: int = 60, min_count: int = 1) -> DataFrame:
    """Points and total weight per hexagon holding at least ``min_count`` points."""
    return (hex_cells(points.select(x, y, weight), x, y, gridsize)
            .groupBy("hex_x", "hex_y")
            .agg(F.count(F.lit(1)).alias("detections"), F.sum(weight).alias("total_frp"))
            .where(F.col("detections") >= min_count))
