"""Satellite panels at the sites and the monthly training table of the PM2.5 network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.columns import MEASURES, MONTHLY_FEATURES, SATELLITE_COLUMNS
from airshed.operators.cleaning import impute_global_median
from airshed.operators.ml import split_flags
from airshed.operators.spatial import attach_coordinates as attach_coords
from airshed.operators.spatial import combine_pollutants, nearest_points
from airshed.operators.stats import correlation_matrix, pearson_expr
from airshed.operators.timeseries import monthly_means
from airshed.plans.fires import site_samples
from airshed.plans.stations import daily_panel, monthly_reading_means, site_imputed_panel
from airshed.sources.geo import parse_points
from airshed.sources.tables import DataSet
from airshed.workspace import job_dir, join_path, materialize, write_report

MONTHLY_TABLE = ["site", "month"] + MEASURES + SATELLITE_COLUMNS


def satellite_panel(ds: DataSet) -> DataFrame:
    """Per (site, month) with samples of all four pollutants: one column per pollutant."""
    return combine_pollutants(site_samples(ds))


def monthly_training(ds: DataSet) -> DataFrame:
    """Site-month ground means joined to the satellite panel, gaps filled by global medians.

    Order: site medians on the daily panel, then global medians over all
    days, then the unweighted monthly mean, the inner join with the
    satellite panel, and global medians over the joined rows.
    """
    imputed = materialize(site_imputed_panel(daily_panel(ds.readings)))
    filled = impute_global_median(imputed, MEASURES)
    monthly = monthly_means(filled, MEASURES, count_col=None)
    joined = materialize(monthly.join(satellite_panel(ds), ["site", "month"]).select(*MONTHLY_TABLE))
    return impute_global_median(joined, MEASURES + SATELLITE_COLUMNS)


def scaler_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: position, count, mean and population deviation (1 when it is 0)."""
    aggs = []
    for f in features:
        aggs += [F.count(f).alias(f"n_{f}"), F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                        F.col(f"n_{f}").alias("n"), F.col(f"m_{f}").alias("mean"),
                        F.when(F.col(f"n_{f}") > 0,
                               F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}"))).alias("scale"))
               for i, f in enumerate(features)]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def aligned_features(scenarios: DataFrame, features: list[str] = MONTHLY_FEATURES,
                     default: float = 0.0) -> DataFrame:
    """What-if rows as a feature array in training order, ``default`` for values not given."""
    arr = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(default)) for f in features])
    given = sum((F.when(F.col(f).isNotNull(), 1).otherwise(0) for f in features), F.lit(0))
    return scenarios.select("scenario_id", "site", "month", arr.alias("features"), given.cast("int").alias("n_given"))


# ------------------------------------------------------------------ jobs


def sample_raster_at_sites(spark: SparkSession, root: str) -> DataFrame:
    """Every raster file read at the pixel containing each site."""
    return site_samples(DataSet(spark, root))


def satellite_site_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Site-months with a sample of HCHO, NO2, SO2 and CO; the panel is written."""
    out = out or job_dir(spark, "satellite_site_panel", root)
    satellite_panel(DataSet(spark, root)).write.mode("overwrite").parquet(join_path(out, "panel"))
    return spark.read.parquet(join_path(out, "panel"))


def monthly_training_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The monthly database the network trains on; it is written."""
    out = out or job_dir(spark, "monthly_training_table", root)
    monthly_training(DataSet(spark, root)).write.mode("overwrite").parquet(join_path(out, "monthly"))
    return spark.read.parquet(join_path(out, "monthly"))


def monthly_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of the monthly table's twenty numeric columns."""
    return correlation_matrix(monthly_training(DataSet(spark, root)), MEASURES + SATELLITE_COLUMNS)


def train_test_split(spark: SparkSession, root: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Seeded, partitioning-independent 80/20 split of the monthly rows."""
    rows = monthly_training(DataSet(spark, root)).select("site", "month")
    return split_flags(rows, ["site", "month"], seed, test_fraction)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Centring and scaling statistics of the 19 monthly features over all monthly rows."""
    return scaler_stats(monthly_training(DataSet(spark, root)), MONTHLY_FEATURES)


def scenario_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """What-if rows aligned to the monthly model's features, zero where not given."""
    return aligned_features(DataSet(spark, root).scenarios)


def attach_coordinates(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """What-if rows with the coordinates of their site (NULL for unknown names)."""
    ds = DataSet(spark, root)
    return attach_coords(ds.scenarios.select("scenario_id", "site", "month"), ds.sites, strict).select(
        "scenario_id", "site", "month", "lat", "lon")


def parse_geo_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """NO2 sample points with longitude and latitude parsed from GeoJSON; failures are reported."""
    parsed = materialize(parse_points(DataSet(spark, root).no2_points).select(
        "system_index", "lon", "lat", "no2_column", "month"))
    bad = parsed.where(F.col("lon").isNull()).count()
    out = out or job_dir(spark, "parse_geo_points", root)
    write_report(spark, join_path(out, "unparsed"), [{"unparsed_rows": int(bad)}], "unparsed_rows bigint")
    return parsed


def nearest_no2_points(spark: SparkSession, root: str, out: str | None = None, k: int = 5) -> DataFrame:
    """Each station's monthly NO2 beside the ``k`` nearest satellite sample points of the month.

    How well the two agree is written per month, as their correlation over the sites.
    """
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "nearest_no2_points", root)
    points = materialize(parse_points(ds.no2_points).where(
        "lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND NOT isnan(no2_column) AND no2_column IS NOT NULL").select(
        "system_index", "month", "no2_column", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")))
    near = nearest_points(ds.sites, points, k, "month", "system_index")
    ground = monthly_reading_means(spark, root).select("site", "month", F.col("no2").alias("station_no2"))
    listed = near.join(ground, ["site", "month"], "left").select(
        "site", "month", "rank", "system_index", "distance_km", "no2_column", "station_no2")
    listed.write.mode("overwrite").parquet(join_path(out, "nearest"))
    listed = spark.read.parquet(join_path(out, "nearest"))
    (listed.groupBy("month", "site").agg(F.avg("no2_column").alias("column"), F.first("station_no2").alias("ground"))
     .groupBy("month").agg(F.count("ground").alias("sites"), pearson_expr("column", "ground").alias("r"))
     .write.mode("overwrite").parquet(join_path(out, "agreement")))
    return listed
