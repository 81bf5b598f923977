"""Where the air at each station came from, and the fires that it passed on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.values import nan_to_null
from airshed.operators.spatial import EARTH_RADIUS_KM, axis_snapper, join_within
from airshed.sources.tables import DataSet
from airshed.workspace import job_dir, join_path, materialize

STEP_HOURS = 12
POINT = ["hours_back", "lat", "lon", "time"]


def paths_back(starts: DataFrame, weather: DataFrame, hours: int) -> DataFrame:
    """The points of the air's way back from each start (site, date, lat, lon), 12 hours apart.

    Air is moved by the wind at the lattice node nearest to the current point.  A way
    ends after ``hours``, or where the weather of its time is missing.
    """
    snap_lat, snap_lon = axis_snapper(weather, "latitude"), axis_snapper(weather, "longitude")
    # Ways start at noon, so they only meet the weather of noon and midnight.
    wind = (weather.select(F.col("valid_time").cast("timestamp_ntz").alias("time"), F.col("latitude").alias("node_lat"),
                           F.col("longitude").alias("node_lon"), "u10", "v10")
            .where(F.hour("time").isin(0, 12) & (F.minute("time") == 0) & (F.second("time") == 0)))
    noon = F.col("date").cast("timestamp_ntz") + F.expr("INTERVAL '12' HOUR")
    at = starts.select("site", "date", F.lit(0).alias("hours_back"), "lat", "lon", noon.alias("time"))
    at = at.withColumn("path", F.array(F.struct(*POINT)))
    moved = F.lit(STEP_HOURS * 3600 / (EARTH_RADIUS_KM * 1000))
    for back in range(STEP_HOURS, hours + 1, STEP_HOURS):
        met = snap_lon(snap_lat(at, "lat", "node_lat"), "lon", "node_lon").join(wind, ["time", "node_lat", "node_lon"], "left")
        at = met.select(
            "site", "date", "path", F.lit(back).alias("hours_back"),
            (F.col("lat") - F.degrees(F.col("v10") * moved)).alias("lat"),
            (F.col("lon") - F.degrees(F.col("u10") * moved / F.cos(F.radians("lat")))).alias("lon"),
            (F.col("time") - F.expr(f"INTERVAL '{STEP_HOURS}' HOUR")).alias("time"))
        at = at.withColumn("path", F.when(F.col("lat").isNull(), F.col("path")).otherwise(
            F.array_append("path", F.struct(*POINT))))
    return at.select("site", "date", F.inline("path"))


def upwind_fire_paths(spark: SparkSession, root: str, out: str | None = None, hours: int = 72,
                      km: float = 100.0) -> DataFrame:
    """The air's way to each site on each day, and the fires within ``km`` of every point of it that day.

    Many fires far back and few at the site point to imported smoke.  Fires and power
    summed over each way are written beside the points.
    """
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "upwind_fire_paths", root)
    days = ds.readings.select("site", F.to_date("ts").alias("date")).distinct()
    starts = days.join(ds.sites.select("site", "lat", "lon"), "site")
    points = materialize(paths_back(starts, ds.reanalysis, hours).withColumn("day", F.to_date("time")))
    fires = ds.fire_detections.select("latitude", "longitude", F.col("acq_date").alias("day"), nan_to_null("frp").alias("frp"))
    key = ["site", "date", "hours_back"]
    near = join_within(points.select(*key, "lat", "lon", "day"), fires, km, on=("day",)).groupBy(*key).agg(
        F.count("*").alias("fires"), F.sum("frp").alias("total_frp"))
    (points.join(near, key, "left")
     .select(*key, "lat", "lon", F.coalesce("fires", F.lit(0)).alias("fires"), F.coalesce("total_frp", F.lit(0.0)).alias("total_frp"))
     .write.mode("overwrite").parquet(join_path(out, "points")))
    result = spark.read.parquet(join_path(out, "points"))
    (result.groupBy("site", "date").agg(F.max("hours_back").alias("hours"), F.sum("fires").alias("fires"),
                                        F.sum("total_frp").alias("total_frp"))
     .write.mode("overwrite").parquet(join_path(out, "paths")))
    return result
