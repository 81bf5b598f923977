"""Reanalysis weather lattice: the typed table partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.columns import WEATHER_VARIABLES
from airshed.functions.values import nan_to_null

WEATHER_COLUMNS = ["valid_time", "latitude", "longitude"] + WEATHER_VARIABLES + ["date"]


def typed_weather(raw: DataFrame) -> DataFrame:
    """Lattice rows with NaN as NULL and the calendar date of ``valid_time``; no unit changes."""
    return raw.select(
        "valid_time", "latitude", "longitude",
        *[nan_to_null(v).alias(v) for v in WEATHER_VARIABLES],
        F.to_date("valid_time").alias("date"),
    )


def repeated_nodes(raw: DataFrame) -> DataFrame:
    """(valid_time, latitude, longitude) keys that occur more than once."""
    return (raw.groupBy("valid_time", "latitude", "longitude").count()
            .where(F.col("count") > 1))


def write_weather(typed: DataFrame, path: str) -> None:
    """Fail on a repeated node and time, else write the table partitioned by date."""
    dup = repeated_nodes(typed).limit(5).collect()
    if dup:
        raise ValueError(f"repeated (valid_time, latitude, longitude) in the weather lattice: {dup}")
    (typed.sortWithinPartitions("date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("date").parquet(path))
