"""Satellite fire detections: typed detections and their table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DETECTION_COLUMNS = ["acq_date", "month", "acq_hour", "latitude", "longitude", "frp",
                     "confidence", "daynight"]


def typed_detections(raw: DataFrame) -> DataFrame:
    """One row per detection (repeats kept) with month of year and hour of acquisition."""
    return raw.select(
        "acq_date",
        F.month("acq_date").cast("int").alias("month"),
        F.substring("acq_time", 1, 2).cast("int").alias("acq_hour"),
        "latitude", "longitude", "frp", "confidence", "daynight",
    )


def write_detections(typed: DataFrame, path: str) -> None:
    """Write detections partitioned by month, replacing any earlier output whole."""
    (typed.sortWithinPartitions("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("month").parquet(path))


def read_event_csv(spark, path: str) -> DataFrame:
    """Fire detections from a headed CSV export, with typed dates, times and power.

    Columns are bound by header name, so exports with another column order
    read the same.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    return raw.select(
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("acq_date").try_cast("date").alias("acq_date"),
        F.lpad(F.col("acq_time").cast("string"), 4, "0").alias("acq_time"),
        *[F.col(c) for c in ("satellite", "confidence") if c in raw.columns],
        *[F.col(c).try_cast("double").alias(c) for c in ("bright_ti4", "frp") if c in raw.columns],
        *[F.col(c) for c in ("daynight",) if c in raw.columns],
    )
