"""The daily per-site feature table: station means, calendar, site code, weather, fires, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from airshed.columns import DAILY_FEATURE_TABLE, DAILY_FEATURES, WEATHER_VARIABLES
from airshed.functions.values import nan_to_null
from airshed.operators.cleaning import complete_cases, label_codes
from airshed.operators.dims import broadcast_if_small
from airshed.operators.spatial import nearest_node
from airshed.operators.timeseries import (
    attach_counts, calendar_features, daily_event_counts, lag_feature,
)
from airshed.plans.stations import daily_panel, site_imputed_panel
from airshed.sources.sinks import export_sorted_csv, read_csv_export, same_rows
from airshed.sources.tables import DataSet
from airshed.sources.weather import WEATHER_COLUMNS, typed_weather, write_weather
from airshed.workspace import job_dir, join_path, materialize


def weather_at_sites(ds: DataSet) -> DataFrame:
    """Daily means of the weather variables at each site's nearest lattice node.

    Only the nodes that some site snaps to are read and averaged, per node
    and day, before the (small) join back to the sites.
    """
    nodes = nearest_node(ds.sites, ds.reanalysis)
    keys = nodes.select(F.col("node_lat").alias("latitude"), F.col("node_lon").alias("longitude")).distinct()
    per_node = (ds.reanalysis.join(broadcast_if_small(keys), ["latitude", "longitude"])
                .groupBy("latitude", "longitude", F.to_date("valid_time").alias("date"))
                .agg(*[F.avg(nan_to_null(v)).alias(v) for v in WEATHER_VARIABLES]))
    return (per_node.join(nodes, (per_node.latitude == nodes.node_lat) & (per_node.longitude == nodes.node_lon))
            .select("site", "date", *WEATHER_VARIABLES))


def fire_counts_by_date(ds: DataSet) -> DataFrame:
    """National detections per date, as ``(date, fire_count)``."""
    return daily_event_counts(ds.fire_detections, "acq_date", "fire_count").withColumnRenamed("acq_date", "date")


def daily_features(ds: DataSet) -> DataFrame:
    """The daily feature table, one row per (site, date) of the readings."""
    imputed = site_imputed_panel(daily_panel(ds.readings))
    codes = label_codes(imputed, "site", "city_id")
    feats = calendar_features(imputed).join(broadcast_if_small(codes), "site", "left")
    feats = feats.join(weather_at_sites(ds), ["site", "date"], "left")
    feats = attach_counts(feats, fire_counts_by_date(ds), "date", "fire_count", fill_zero=True)
    feats = lag_feature(feats, ["site"], "date", "pm25", "pm25_lag1")
    return feats.select(*DAILY_FEATURE_TABLE)


def daily_feature_schema() -> StructType:
    types = {"site": StringType(), "date": DateType(), "month": IntegerType(), "dayofyear": IntegerType(),
             "city_id": IntegerType(), "fire_count": LongType()}
    return StructType([StructField(c, types.get(c, DoubleType())) for c in DAILY_FEATURE_TABLE])


# ------------------------------------------------------------------ jobs


def nearest_weather_node(spark: SparkSession, root: str) -> DataFrame:
    """Each site's nearest reanalysis node, axis by axis, with no distance limit."""
    ds = DataSet(spark, root)
    return nearest_node(ds.sites, ds.reanalysis)


def daily_weather_at_sites(spark: SparkSession, root: str) -> DataFrame:
    """Daily means of u10, v10, t2m, d2m, sp and blh at each site's nearest node."""
    return weather_at_sites(DataSet(spark, root))


def attach_daily_fire_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every site-day of the daily panel with the national fire count of its date."""
    ds = DataSet(spark, root)
    days = daily_panel(ds.readings).select("site", "date")
    return attach_counts(days, fire_counts_by_date(ds), "date", "fire_count", fill_zero=True).select(
        "site", "date", "fire_count")


def daily_site_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the daily feature table and the site-code mapping."""
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "daily_site_features", root)
    label_codes(ds.readings, "site", "city_id").write.mode("overwrite").parquet(join_path(out, "site_codes"))
    daily_features(ds).write.mode("overwrite").parquet(join_path(out, "daily_features"))
    return spark.read.parquet(join_path(out, "daily_features"))


def complete_case_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows whose target and all twenty model features are present."""
    return complete_cases(daily_features(DataSet(spark, root)), ["pm25"] + DAILY_FEATURES, ["site", "date"])


def export_daily_features_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the daily feature table as headed CSV sorted by site and date, and verify it."""
    out = out or job_dir(spark, "export_daily_features_csv", root)
    feats = materialize(daily_features(DataSet(spark, root)))
    path = join_path(out, "daily_features_csv")
    export_sorted_csv(feats, path, ["site", "date"])
    back = read_csv_export(spark, path, daily_feature_schema())
    if not same_rows(feats, back):
        raise RuntimeError(f"CSV export at {path} does not read back to the same rows")
    return back


def ingest_weather_grid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed weather lattice partitioned by date; fails on a repeated node and time."""
    out = out or job_dir(spark, "ingest_weather_grid", root)
    path = join_path(out, "weather")
    write_weather(typed_weather(DataSet(spark, root).reanalysis), path)
    return spark.read.parquet(path).select(*WEATHER_COLUMNS)

