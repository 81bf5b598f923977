"""Ingest jobs for station readings and raster deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources import batches
from airshed.sources.readings import (
    quarantine, read_typed_readings, reason_counts, typed_readings, write_readings,
)
from airshed.sources.tables import DataSet
from airshed.workspace import job_dir, join_path


def ingest_station_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed readings (NaN as NULL, a date, no sparse measures) written partitioned by date."""
    out = out or job_dir(spark, "ingest_station_readings", root)
    path = join_path(out, "readings")
    write_readings(typed_readings(DataSet(spark, root).readings), path)
    return read_typed_readings(spark, path)


def validate_station_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings holding NaN or negative concentrations, with every failed check listed.

    The quarantined rows and the failures per reason are written.
    """
    out = out or job_dir(spark, "validate_station_readings", root)
    path = join_path(out, "quarantine")
    quarantine(DataSet(spark, root).readings).write.mode("overwrite").parquet(path)
    bad = spark.read.parquet(path)
    reason_counts(bad).write.mode("overwrite").parquet(join_path(out, "failures_per_reason"))
    return bad


def upsert_station_readings(spark: SparkSession, root: str, out: str | None = None,
                            batch_by: str = "yyyy-MM") -> DataFrame:
    """Merge readings into a table keyed by (monitor_id, ts), one delivery batch at a time.

    Batches are the readings received in one period (``batch_by`` is a date
    pattern of ``received_at``; ``yyyy-MM-dd`` gives daily deliveries).  A
    rerun merges only batches that are new or have changed since.
    """
    out = out or job_dir(spark, "upsert_station_readings", root)
    raw = DataSet(spark, root).readings
    return batches.upsert_in_batches(spark, raw, out, F.date_format("received_at", batch_by))


def incremental_raster_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load raster deliveries into the cell table one batch of files at a time.

    Here each month's files form one delivery, applied in month order; each
    replaces only its own (variable, month) partitions.
    """
    out = out or job_dir(spark, "incremental_raster_ingest", root)
    ds = DataSet(spark, root)
    month = F.format_string("month-%02d", F.regexp_extract("source_path", r"Month_([0-9]+)", 1).cast("int"))
    cells = join_path(out, "cells")
    for batch_id, mark in batches.changed_batches(spark, ds.sat_rows, out, cells, month).items():
        batches.apply_raster_batch(spark, out, batch_id, batches.landed_batch(spark, out, batch_id), ds.sat_grids, mark=mark)
    return batches.read_cells(spark, out)
