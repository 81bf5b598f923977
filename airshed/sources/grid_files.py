"""Gridded weather files (time x latitude x longitude cubes) flattened to lattice rows.

Classic NetCDF files are read directly, by slices of time.  Files of other formats are found with Spark's ``binaryFile`` source and decoded on the
executors by a caller-supplied function, one file per task, into rows of
``(valid_time, latitude, longitude, <variables>)``; the rows are then written
partitioned by date like the weather table.  A decoder takes the file's bytes
and returns ``(times, latitudes, longitudes, {variable: array[time, lat, lon]})``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.columns import WEATHER_VARIABLES
from airshed.sources.netcdf import cube_rows, open_input, read_header
from airshed.sources.rasters import write_partitioned
from airshed.sources.weather import WEATHER_COLUMNS, typed_weather, write_weather
from airshed.workspace import join_path, write_report

CubeDecoder = Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray, dict]]


def decode_cubes(spark: SparkSession, root: str, decoder: CubeDecoder, variables: list[str] = WEATHER_VARIABLES,
                 name_glob: str = "*.nc") -> DataFrame:
    """Lattice rows of every matching cube under ``root``; a variable a file lacks is NULL."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", name_glob).load(root).select("content"))
    schema = "valid_time timestamp_ntz, latitude double, longitude double, " + ", ".join(
        f"{v} double" for v in variables)

    def run(frames):
        for pdf in frames:
            for content in pdf["content"]:
                times, lats, lons, values = decoder(bytes(content))
                t, y, x = np.meshgrid(np.arange(len(times)), np.arange(len(lats)), np.arange(len(lons)),
                                      indexing="ij")
                out = pd.DataFrame({
                    "valid_time": pd.to_datetime(np.asarray(times)[t.ravel()]),
                    "latitude": np.asarray(lats, dtype=np.float64)[y.ravel()],
                    "longitude": np.asarray(lons, dtype=np.float64)[x.ravel()],
                })
                for v in variables:
                    arr = values.get(v)
                    out[v] = (np.asarray(arr, dtype=np.float64).ravel() if arr is not None
                              else np.full(len(out), np.nan))
                yield out

    return files.mapInPandas(run, schema)


def ingest_cube_files(spark: SparkSession, root: str, decoder: CubeDecoder, out: str,
                      name_glob: str = "*.nc") -> DataFrame:
    """Decode cubes, check each node and time occurs once, and write them by date."""
    rows = decode_cubes(spark, root, decoder, name_glob=name_glob)
    path = out.rstrip("/") + "/weather"
    write_weather(typed_weather(rows), path)
    return spark.read.parquet(path).select("valid_time", "latitude", "longitude", *WEATHER_VARIABLES,
                                           F.col("date"))


def ingest_netcdf_cube(spark: SparkSession, path: str, out: str, slice_steps: int | None = None) -> DataFrame:
    """Load a classic NetCDF cube of any size into the weather table under ``out``, written by date.

    Tasks read slices of time, so none holds the file.  The cube's variables are
    listed beside the table.
    """
    with open_input(path) as source:
        variables = [{"name": v.name, "axes": list(v.axes), "shape": list(v.shape)} for v in read_header(source).values()]
    write_report(spark, join_path(out, "variables"), variables, "name string, axes array<string>, shape array<long>")
    write_partitioned(typed_weather(cube_rows(spark, path, slice_steps=slice_steps)), join_path(out, "weather"), ["date"])
    return spark.read.parquet(join_path(out, "weather")).select(*WEATHER_COLUMNS)
