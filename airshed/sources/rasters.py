"""Raster row strips to a cell table partitioned by variable and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.raster import GRID_COLUMNS, band_strips, explode_cells, grid_table

CELL_COLUMNS = ["variable", "month", "row", "col", "value"]
GRID_TABLE_COLUMNS = ["variable", "month"] + GRID_COLUMNS


def check_strips_have_grids(strips: DataFrame, grids: DataFrame) -> None:
    """Fail when a strip's file has no georeferencing row."""
    orphans = (strips.select("source_path").distinct()
               .join(grids.select("source_path"), "source_path", "left_anti").limit(5).collect())
    if orphans:
        raise ValueError(f"raster strips without a grid: {[r['source_path'] for r in orphans]}")


def check_one_grid_per_variable(grids: DataFrame) -> None:
    """Fail when the files of one variable do not share one grid."""
    bad = (grids.groupBy("variable")
           .agg(F.count_distinct(F.struct(*GRID_COLUMNS)).alias("grids"))
           .where(F.col("grids") > 1).collect())
    if bad:
        raise ValueError(f"variables whose files differ in grid: {[r['variable'] for r in bad]}")


def raster_ingest(sat_rows: DataFrame, sat_grids: DataFrame, band: int = 1) -> tuple[DataFrame, DataFrame]:
    """Checked ``(cells, grids)`` for one band of all raster files."""
    strips = band_strips(sat_rows, band)
    grids = grid_table(sat_grids)
    check_strips_have_grids(strips, grids)
    check_one_grid_per_variable(grids)
    return explode_cells(strips), grids.select(*GRID_TABLE_COLUMNS)


def write_partitioned(df: DataFrame, path: str, by: list[str], dynamic: bool = False) -> None:
    """Write ``df`` partitioned by ``by``; ``dynamic`` replaces only the partitions written."""
    mode = "dynamic" if dynamic else "static"
    (df.sortWithinPartitions(*by).write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy(*by).parquet(path))
