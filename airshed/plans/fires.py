"""Fire detections against HCHO: site series, correlation, rankings and hexbin maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.values import nan_to_null
from airshed.operators import raster
from airshed.operators.bootstrap import correlation_intervals
from airshed.operators.dims import broadcast_if_small
from airshed.operators.hexbins import hex_cells, hexbin_counts, hexbin_sums
from airshed.operators.layers import magnitude_markers
from airshed.operators.spatial import join_within, sample_strips, site_pixels
from airshed.operators.stats import pearson, top_k
from airshed.operators.timeseries import attach_counts, daily_event_counts, monthly_event_counts
from airshed.sources.fires import DETECTION_COLUMNS, typed_detections, write_detections
from airshed.sources.tables import DataSet
from airshed.workspace import job_dir, join_path, materialize, write_report

# Fire-power seasons: the whole year, the crop-burning peak and the forest-fire peak.
FIRE_SEASONS = {"year": None, "oct_nov": [10, 11], "mar_may": [3, 4, 5]}


def site_samples(ds: DataSet, variable: str | None = None) -> DataFrame:
    """Band-1 value of each site's pixel in every raster file (or those of one variable)."""
    grids = raster.grid_table(ds.sat_grids)
    if variable is not None:
        grids = grids.where(F.col("variable") == variable)
    files, pixels = site_pixels(ds.sites, grids)
    return sample_strips(raster.band_strips(ds.sat_rows, 1, variable), files, pixels)


def hcho_fire_series(ds: DataSet) -> DataFrame:
    """Per (site, month) HCHO sample with the national fire count of that month (NULL if none)."""
    hcho = site_samples(ds, "HCHO").select("site", "month", F.col("value").alias("sat_hcho"))
    counts = monthly_event_counts(ds.fire_detections)
    return attach_counts(hcho, counts, "month", "fire_count", fill_zero=False).select(
        "site", "month", "sat_hcho", "fire_count")


def daily_fire_counts(spark: SparkSession, root: str) -> DataFrame:
    """Detections per acquisition date, repeats included."""
    return daily_event_counts(DataSet(spark, root).fire_detections)


def monthly_fire_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Detections per month of year; the total is reported."""
    ds = DataSet(spark, root)
    counts = materialize(monthly_event_counts(ds.fire_detections))
    total = counts.agg(F.sum("fire_count")).first()[0] or 0
    out = out or job_dir(spark, "monthly_fire_counts", root)
    write_report(spark, join_path(out, "total"), [{"detections": int(total)}], "detections bigint")
    return counts


def ingest_fire_detections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed detections with month and hour, written partitioned by month."""
    out = out or job_dir(spark, "ingest_fire_detections", root)
    path = join_path(out, "detections")
    write_detections(typed_detections(DataSet(spark, root).fire_detections), path)
    return spark.read.parquet(path).select(*DETECTION_COLUMNS)


def fire_hcho_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Site-month HCHO with national monthly fire counts; writes correlation, ranking, hexbins, markers."""
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "fire_hcho_report", root)
    series_path = join_path(out, "site_hcho_series")
    hcho_fire_series(ds).write.mode("overwrite").parquet(series_path)
    series = spark.read.parquet(series_path)
    pearson(series, "fire_count", "sat_hcho").write.mode("overwrite").parquet(join_path(out, "correlation"))
    means = series.groupBy("site").agg(F.avg("sat_hcho").alias("mean_hcho"))
    top_k(means, "site", "mean_hcho", 10).write.mode("overwrite").parquet(join_path(out, "top_sites"))
    fire_power_table(ds.fire_detections).write.mode("overwrite").parquet(join_path(out, "fire_power_hexbins"))
    magnitude_markers(series, ds.sites).write.mode("overwrite").parquet(join_path(out, "hcho_markers"))
    return series


def top_sites_by_hcho(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` sites with the highest mean monthly HCHO at their pixel."""
    series = hcho_fire_series(DataSet(spark, root))
    means = series.groupBy("site").agg(F.avg("sat_hcho").alias("mean_hcho"))
    return top_k(means, "site", "mean_hcho", k)


def hcho_magnitude_markers(spark: SparkSession, root: str) -> DataFrame:
    """Site markers sized by mean HCHO, with a six-decimal label."""
    ds = DataSet(spark, root)
    return magnitude_markers(hcho_fire_series(ds), ds.sites)


def fire_hcho_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between national monthly fire counts and site-month HCHO."""
    return pearson(hcho_fire_series(DataSet(spark, root)), "fire_count", "sat_hcho")


def monthly_hcho_fire_inner(spark: SparkSession, root: str) -> DataFrame:
    """Site-month HCHO for months that had fire detections."""
    return hcho_fire_series(DataSet(spark, root)).where(F.col("fire_count").isNotNull())


def fire_hex_cells(spark: SparkSession, root: str, gridsize: int = 60) -> DataFrame:
    """Each detection with the centre of its hexagon on a grid over all detections."""
    points = DataSet(spark, root).fire_detections.select("latitude", "longitude", "acq_date")
    return hex_cells(points, "longitude", "latitude", gridsize)


def fire_count_hexbins(spark: SparkSession, root: str, gridsize: int = 50) -> DataFrame:
    """Detections per occupied hexagon on a grid over all detections."""
    return hexbin_counts(DataSet(spark, root).fire_detections, "longitude", "latitude", gridsize)


def fire_power_table(detections: DataFrame, gridsize: int = 60) -> DataFrame:
    """Detections and total fire power per hexagon for each fire season, each on its own grid."""
    points = detections.where(F.col("frp").isNotNull()).select(
        "longitude", "latitude", "frp", F.month("acq_date").alias("month"))
    parts = []
    for season, months in FIRE_SEASONS.items():
        pts = points if months is None else points.where(F.col("month").isin(months))
        if pts.limit(1).count() == 0:
            continue
        parts.append(hexbin_sums(pts, "frp", "longitude", "latitude", gridsize)
                     .select(F.lit(season).alias("season"), "hex_x", "hex_y", "detections", "total_frp"))
    if not parts:
        return detections.sparkSession.createDataFrame(
            [], "season string, hex_x double, hex_y double, detections bigint, total_frp double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fire_power_hexbins(spark: SparkSession, root: str, gridsize: int = 60) -> DataFrame:
    """Total fire radiative power per hexagon for the year, Oct-Nov and Mar-May."""
    return fire_power_table(DataSet(spark, root).fire_detections, gridsize)


def regional_fire_exposure(spark: SparkSession, root: str, km: float = 100.0) -> DataFrame:
    """Fires within ``km`` of the site on every site-day, their power and the nearest one.

    Sites without coordinates keep their days, with all three values NULL.
    """
    ds = DataSet(spark, root)
    days = ds.readings.select("site", F.to_date("ts").alias("date")).distinct()
    fires = ds.fire_detections.select("latitude", "longitude", F.col("acq_date").alias("date"), nan_to_null("frp").alias("frp"))
    near = join_within(ds.sites.select("site", "lat", "lon"), fires, km).groupBy("site", "date").agg(
        F.count(F.lit(1)).alias("fires"), F.sum("frp").alias("total_frp"), F.min("distance_km").alias("nearest_km"))
    known = ds.sites.select("site", F.lit(True).alias("known"))
    return days.join(known, "site", "left").join(near, ["site", "date"], "left").select(
        "site", "date",
        F.when(F.col("known"), F.coalesce("fires", F.lit(0).cast("bigint"))).alias("fires"),
        F.when(F.col("known"), F.coalesce("total_frp", F.lit(0.0))).alias("total_frp"), "nearest_km")


def fire_pollutant_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each satellite pollutant with the fires in the same pixel and month, with a 95% interval."""
    ds = DataSet(spark, root)
    fires = ds.fire_detections.select(F.month("acq_date").alias("month"), F.col("latitude").alias("lat"),
                                      F.col("longitude").alias("lon"))
    files, burning = site_pixels(fires, raster.grid_table(ds.sat_grids), key="month")
    place = ["grid_id", "month", "row", "col"]
    counts = burning.groupBy(*place).agg(F.count("*").alias("fires"))
    cells = raster.raster_cells(ds.sat_rows).where("value >= 0")
    grid_of = files.select("variable", "month", "grid_id").distinct()
    pairs = (cells.join(broadcast_if_small(grid_of), ["variable", "month"]).join(counts, place, "left")
             .select("variable", "row", "col", "value", F.coalesce("fires", F.lit(0)).alias("fires")))
    return correlation_intervals(pairs, "variable", ["row", "col"], "value", "fires")
