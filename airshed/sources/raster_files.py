"""Raster files to row strips and grid rows, decoded on the executors.

Files are found with Spark's ``binaryFile`` source (recursively, filtered by
name) and decoded by a caller-supplied function inside ``mapInPandas``, so
each file is read and decoded by one task next to the data.  The output has
the layout of the strip and grid tables (``sat_rows``, ``sat_grids``) that
the raster jobs read.  A decoder takes the file's bytes and returns
``(array, georef)``: an array shaped (bands, height, width) and a dict with
``x0, y0, dx, dy``, ``crs`` and, if the file declares one, ``nodata``.  GeoTIFF
files need no decoder of the caller's.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.values import nan_to_null
from airshed.operators.raster import file_keys
from airshed.sources.geotiff import read_geotiff
from airshed.sources.rasters import GRID_TABLE_COLUMNS, write_partitioned
from airshed.workspace import join_path

Decoder = Callable[[bytes], tuple[np.ndarray, dict]]

_DECODED = (
    "source_path string, band int, row int, col0 int, pixel_values array<double>, band_count int, "
    "width int, height int, x0 double, y0 double, dx double, dy double, crs string, nodata double"
)


def decode_files(spark: SparkSession, root: str, decoder: Decoder = read_geotiff, name_glob: str = "*.tif") -> DataFrame:
    """One strip per band and raster row of every matching file under ``root``, with its grid."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", name_glob).load(root).select("path", "content"))

    def run(frames):
        for pdf in frames:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                arr, geo = decoder(bytes(content))
                arr = np.asarray(arr, dtype=np.float64)
                if arr.ndim == 2:
                    arr = arr[None, :, :]
                bands, height, width = arr.shape
                for b in range(bands):
                    for r in range(height):
                        out.append((path, b + 1, r, 0, arr[b, r, :].tolist(), bands, width, height,
                                    float(geo["x0"]), float(geo["y0"]), float(geo["dx"]), float(geo["dy"]),
                                    str(geo.get("crs", "")), geo.get("nodata")))
            if out:
                yield pd.DataFrame(out, columns=[c.split()[0] for c in _DECODED.split(", ")])

    return files.mapInPandas(run, _DECODED)


def strips_and_grids(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into the strip table and the grid table (one row per file)."""
    strips = decoded.select("source_path", "band", "row", "col0", "pixel_values")
    grids = decoded.select("source_path", "band_count", "width", "height", "x0", "y0", "dx", "dy", "crs",
                            "nodata").distinct()
    return strips, grids


def ingest_raster_files(spark: SparkSession, root: str, decoder: Decoder, out: str,
                        name_glob: str = "*.tif") -> tuple[DataFrame, DataFrame]:
    """Decode every raster under ``root`` once and write strips and grids under ``out``."""
    decoded = decode_files(spark, root, decoder, name_glob)
    decoded.write.mode("overwrite").parquet(out.rstrip("/") + "/decoded")
    strips, grids = strips_and_grids(spark.read.parquet(out.rstrip("/") + "/decoded"))
    strips.write.mode("overwrite").parquet(out.rstrip("/") + "/sat_rows")
    grids.write.mode("overwrite").parquet(out.rstrip("/") + "/sat_grids")
    return spark.read.parquet(out.rstrip("/") + "/sat_rows"), spark.read.parquet(out.rstrip("/") + "/sat_grids")


def ingest_geotiff_rasters(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load every GeoTIFF under ``root`` into located cells of its first band, without its nodata pixels.

    The pollutant and the month come from the path, the position from the file.
    Cells are written by variable and month, and the grid of every file beside them.
    """
    decode_files(spark, root).write.mode("overwrite").parquet(join_path(out, "decoded"))
    strips = file_keys(spark.read.parquet(join_path(out, "decoded")))
    strips.select(*GRID_TABLE_COLUMNS).distinct().write.mode("overwrite").parquet(join_path(out, "grids"))
    pixels = strips.where("band = 1").select("*", F.posexplode("pixel_values").alias("col", "raw")).where(
        "nodata IS NULL OR raw IS NULL OR raw <> nodata")
    cells = pixels.select("variable", "month", "row", "col", F.expr("y0 + (row + 0.5D) * dy").alias("lat"),
                          F.expr("x0 + (col + 0.5D) * dx").alias("lon"), nan_to_null("raw").alias("value"))
    write_partitioned(cells, join_path(out, "cells"), ["variable", "month"])
    return spark.read.parquet(join_path(out, "cells")).select(*cells.columns)
