"""HCHO hotspots on delivery: each month's raster against the same pixels' earlier months.

Beside the scored pixels, every month keeps what is known of each pixel up to it:
the number of valid values, their mean and squared deviation.  A new month is joined
to the state of the month before, so no earlier raster is read again.  After a late or
replaced month the later ones are scored again, from their valid values as kept on delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.raster import HOTSPOT_Z, SEASONS, file_keys, raster_cells
from airshed.sources.batches import read_or_none
from airshed.sources.tables import DataSet
from airshed.workspace import job_dir, join_path, materialize

PIXEL = ["row", "col"]
SCORED = ["month", *PIXEL, "value", "n_before", "mean_before", "z"]


def _months(table: DataFrame | None) -> list[int]:
    return [] if table is None else sorted(r[0] for r in table.select("month").distinct().collect())


def _month_path(out: str, table: str, month: int) -> str:
    return join_path(out, table, f"month={month}")


def score_month(spark: SparkSession, out: str, month: int) -> None:
    """Score a month's values against the months before it; write its scores, hotspots and new state."""
    values = spark.read.parquet(_month_path(out, "values", month))
    before = [m for m in _months(read_or_none(spark, join_path(out, "state"))) if m < month]
    if before:
        known = spark.read.parquet(_month_path(out, "state", before[-1]))
    else:
        known = spark.createDataFrame([], "row int, col int, n long, mean double, squares double")
    both = materialize(known.join(values, PIXEL, "full").na.fill(0, ["n"]))
    deviation = F.sqrt(F.col("squares") / F.col("n"))
    (both.where("value IS NOT NULL").select(
        *PIXEL, "value", F.col("n").alias("n_before"), F.col("mean").alias("mean_before"),
        F.when((F.col("n") > 1) & (F.col("squares") > 0), (F.col("value") - F.col("mean")) / deviation).alias("z"))
     .write.mode("overwrite").parquet(_month_path(out, "scored", month)))
    (spark.read.parquet(_month_path(out, "scored", month)).where(F.col("z") > HOTSPOT_Z)
     .write.mode("overwrite").parquet(_month_path(out, "hotspots", month)))
    step = F.col("value") - F.coalesce("mean", F.lit(0.0))
    mean = F.coalesce("mean", F.lit(0.0)) + step / (F.col("n") + 1)
    fresh = F.col("value").isNotNull()
    (both.select(*PIXEL, F.when(fresh, F.col("n") + 1).otherwise(F.col("n")).alias("n"),
                 F.when(fresh & (F.col("n") == 0), F.col("value")).when(fresh, mean).otherwise(F.col("mean")).alias("mean"),
                 F.when(fresh & (F.col("n") == 0), 0.0).when(fresh, F.col("squares") + step * (F.col("value") - mean))
                 .otherwise(F.col("squares")).alias("squares"))
     .write.mode("overwrite").parquet(_month_path(out, "state", month)))


def deliver_month(spark: SparkSession, out: str, month: int, cells: DataFrame) -> DataFrame:
    """Take in the raster ``cells`` of a month and return its hotspot pixels.

    Later months are scored again and the composites follow.  Delivering a month
    again, also after a stop half-way, gives the same tables.
    """
    cells.where("value >= 0").select(*PIXEL, "value").write.mode("overwrite").parquet(_month_path(out, "values", month))
    months_on = [m for m in _months(spark.read.parquet(join_path(out, "values"))) if m >= month]
    for m in months_on or [month]:
        score_month(spark, out, m)
    (spark.read.parquet(_month_path(out, "state", max([month, *months_on]))).select(*PIXEL, F.col("n").alias("n_months"), "mean")
     .write.mode("overwrite").parquet(join_path(out, "annual")))
    scored = spark.read.parquet(join_path(out, "scored"))
    for season, months in SEASONS.items():
        if month in months:
            (scored.where(F.col("month").isin(months)).groupBy(*PIXEL).agg(
                F.count("*").alias("n_months"), F.avg("value").alias("mean"))
             .write.mode("overwrite").parquet(join_path(out, "seasonal", f"season={season}")))
    return spark.read.parquet(join_path(out, "hotspots")).where(F.col("month") == month).select(*SCORED)


def hcho_hotspot_watch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every valid HCHO pixel-month with its z-score against the pixel's earlier months."""
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "hcho_hotspot_watch", root)
    files = file_keys(ds.sat_grids.select("source_path")).where("variable = 'HCHO'").select("month", "source_path").collect()
    for month, path in sorted(map(tuple, files)):
        deliver_month(spark, out, month, raster_cells(ds.sat_rows.where(F.col("source_path") == path)))
    return spark.read.parquet(join_path(out, "scored")).select(
        F.col("month").cast("int").alias("month"), *SCORED[1:])
