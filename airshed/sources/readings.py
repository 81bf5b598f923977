"""Station readings: typing, quarantine of invalid values and the typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.columns import ALL_MEASURES, CONCENTRATIONS, MEASURES
from airshed.functions.values import nan_to_null

TYPED_COLUMNS = ["site", "monitor_id", "ts", "date"] + MEASURES + ["received_at"]


def typed_readings(raw: DataFrame) -> DataFrame:
    """Readings with NaN as NULL, a ``date`` column and the six sparse measures removed.

    Every input row is kept: repeats and corrections are left for the
    deduplicating jobs to settle.
    """
    return raw.select(
        "site", F.col("monitor_id").cast("bigint").alias("monitor_id"), "ts",
        F.to_date("ts").alias("date"),
        *[nan_to_null(m).alias(m) for m in MEASURES],
        "received_at",
    )


def write_readings(typed: DataFrame, path: str) -> None:
    """Write the typed readings partitioned by date, replacing any earlier output whole.

    A rerun after a failed or partial run overwrites everything, so rows are
    never duplicated.  Rows are sorted by date inside each task so a task
    keeps one file open at a time; arrival order keeps the dates per task few.
    """
    (typed.sortWithinPartitions("date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("date").parquet(path))


def read_typed_readings(spark, path: str) -> DataFrame:
    """The typed readings table written by :func:`write_readings`, in its column order."""
    return spark.read.parquet(path).select(*TYPED_COLUMNS)


def failure_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: every failed check of the row, in column order, joined by ';'.

    A measure fails when it is NaN (``nan:<column>``) or when it is a
    concentration below zero (``negative:<column>``).  NULL never fails and
    zero is valid.
    """
    checks = []
    for m in ALL_MEASURES:
        c = F.col(m)
        if m in CONCENTRATIONS:
            checks.append(F.when(F.isnan(c), F.lit(f"nan:{m}")).when(c < 0, F.lit(f"negative:{m}")))
        else:
            checks.append(F.when(F.isnan(c), F.lit(f"nan:{m}")))
    return raw.withColumn("reasons", F.concat_ws(";", *checks))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows with at least one failed check, with their reasons (repeats stay repeated)."""
    return (failure_reasons(raw).where(F.col("reasons") != "")
            .select("site", F.col("monitor_id").cast("bigint").alias("monitor_id"), "ts", "received_at",
                    "reasons"))


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Failures per reason over quarantined rows."""
    return (quarantined.select(F.explode(F.split("reasons", ";")).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("failures")))
