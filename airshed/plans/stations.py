"""Ground-station panels: daily and monthly means, gap filling, AQI and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.columns import ALL_MEASURES, MEASURES
from airshed.functions.aqi import (
    aqi_category, aqi_color, pm25_category, pm25_color, pm25_to_aqi,
)
from airshed.functions.values import nan_to_null
from airshed.operators.cleaning import impute_global_median, impute_group_median, label_codes
from airshed.operators.layers import aqi_markers, heat_points, scatter_table
from airshed.operators.ml import regression_metrics
from airshed.operators.quantiles import to_long
from airshed.operators.spatial import attach_coordinates
from airshed.operators.stats import (
    approx_quantiles, describe, histogram, null_profile, value_counts,
)
from airshed.operators.timeseries import daily_means, lag_feature, monthly_means
from airshed.sources.tables import DataSet
from airshed.workspace import job_dir, join_path, materialize, write_report

# ------------------------------------------------------------- building blocks


def daily_panel(readings: DataFrame) -> DataFrame:
    """Per (site, date): readings behind the day and the mean of all 22 measures."""
    return daily_means(readings, ALL_MEASURES).select("site", "date", "n_readings", *ALL_MEASURES)


def site_imputed_panel(daily: DataFrame) -> DataFrame:
    """The 16 daily measures with gaps filled by the site's exact median."""
    return impute_group_median(daily.select("site", "date", *MEASURES), ["site"], MEASURES)


def monthly_panel(site_imputed: DataFrame) -> DataFrame:
    """Mean of daily values per (site, month of year), each day weighing the same."""
    return monthly_means(site_imputed, MEASURES).select("site", "month", "n_days", *MEASURES)


def lagged_pm25(daily: DataFrame) -> DataFrame:
    """Previous-row PM2.5 per site, gaps filled by the median of the site's lagged values."""
    return lag_feature(daily.select("site", "date", "pm25"), ["site"], "date", "pm25", "pm25_lag1")


def with_aqi(df: DataFrame, pm25: str = "pm25") -> DataFrame:
    """Add the unrounded CPCB index of ``pm25`` and its category."""
    return df.withColumn("aqi", pm25_to_aqi(pm25)).withColumn("aqi_category", aqi_category("aqi"))


# ------------------------------------------------------------------ jobs


def daily_site_means(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-day means of every measure per site, with the readings behind each day."""
    return daily_panel(DataSet(spark, root).readings)


def site_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Daily panel with gaps filled by the exact median of the site's own days."""
    return site_imputed_panel(daily_panel(DataSet(spark, root).readings))


def global_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Site-imputed daily panel with what is left filled by the exact median over all days."""
    panel = materialize(site_imputed_panel(daily_panel(DataSet(spark, root).readings)))
    return impute_global_median(panel, MEASURES)


def site_label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer site codes 0..k-1 in code-point order of the site names."""
    return label_codes(DataSet(spark, root).readings, "site", "city_id")


def pm25_lag_feature(spark: SparkSession, root: str) -> DataFrame:
    """Previous-day PM2.5 per site from the non-imputed daily panel."""
    return lagged_pm25(daily_panel(DataSet(spark, root).readings))


def monthly_site_means(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means per site of the site-imputed daily panel."""
    return monthly_panel(site_imputed_panel(daily_panel(DataSet(spark, root).readings)))


def readings_null_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Missing values per readings column, worst first; the total is reported."""
    profile = materialize(null_profile(DataSet(spark, root).readings))
    total = profile.agg(F.sum("missing")).first()[0] or 0
    out = out or job_dir(spark, "readings_null_profile", root)
    write_report(spark, join_path(out, "total_missing"), [{"total_missing": int(total)}],
                 "total_missing bigint")
    return profile


def describe_daily_measures(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each daily measure."""
    return describe(materialize(daily_panel(DataSet(spark, root).readings)), MEASURES)


def approx_global_medians(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each site-imputed daily measure, with the exact count."""
    long = to_long(site_imputed_panel(daily_panel(DataSet(spark, root).readings)), MEASURES)
    return approx_quantiles(long, ["measure"], "value", [0.5], accuracy, names=["approx_median"])


def approx_site_pm25_quartiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of raw 15-minute PM2.5 per site over the whole period."""
    return approx_quantiles(DataSet(spark, root).readings, ["site"], "pm25", [0.25, 0.5, 0.75], accuracy)


def daily_observed_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Observed daily PM2.5 per site as CPCB index, categories and map colours."""
    daily = daily_panel(DataSet(spark, root).readings).select("site", "date", "pm25")
    return with_aqi(daily).select(
        "site", "date", "pm25", "aqi", "aqi_category", aqi_color("aqi").alias("aqi_color"),
        pm25_category("pm25").alias("pm25_category"), pm25_color("pm25").alias("pm25_color"))


def observed_monthly_aqi_table(ds: DataSet) -> DataFrame:
    monthly = monthly_panel(site_imputed_panel(daily_panel(ds.readings))).select("site", "month", "pm25")
    return attach_coordinates(with_aqi(monthly), ds.sites).select(
        "site", "month", "pm25", "aqi", "aqi_category", "lat", "lon")


def observed_monthly_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Monthly CPCB index per site from observed PM2.5, with category and coordinates."""
    return observed_monthly_aqi_table(DataSet(spark, root))


def observed_aqi_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Site-months per AQI category of observed monthly PM2.5, largest first."""
    monthly = monthly_panel(site_imputed_panel(daily_panel(DataSet(spark, root).readings)))
    cats = monthly.select(pm25_category("pm25").alias("category"))
    return value_counts(cats, "category", "site_months")


def daily_pm25_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of daily mean PM2.5 over its observed range, empty bins included."""
    return histogram(daily_panel(DataSet(spark, root).readings), "pm25", bins)


def aqi_map_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers for months 1, 6, 10 and 12: position, AQI colour and popup label."""
    return aqi_markers(observed_monthly_aqi_table(DataSet(spark, root)))


def pm25_heat_points(spark: SparkSession, root: str) -> DataFrame:
    """Heat-map points at each site weighted by its mean daily PM2.5."""
    ds = DataSet(spark, root)
    return heat_points(daily_panel(ds.readings).select("site", "pm25"), ds.sites, "pm25")


def persistence_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Actual against previous-day PM2.5 with signed errors and the 1:1 line bounds."""
    lagged = lagged_pm25(daily_panel(DataSet(spark, root).readings))
    return scatter_table(lagged, "pm25", "pm25_lag1", ["site", "date"])


def lag_persistence_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R², MAE and RMSE of previous-day PM2.5 as a forecast of the day's PM2.5."""
    return regression_metrics(lagged_pm25(daily_panel(DataSet(spark, root).readings)), "pm25", "pm25_lag1")


def site_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Readings, days, PM2.5 days and monitors per site and month of year.

    Flags months too sparse to trust a monthly mean.  Readings are first
    summed per monitor-day, so the distinct counts run over monitor-days
    rather than raw readings.
    """
    r = DataSet(spark, root).readings.select(
        "site", "monitor_id", F.to_date("ts").alias("date"), F.nanvl("pm25", F.lit(None).cast("double")).alias("pm25"))
    per_monitor_day = r.groupBy("site", F.month("date").alias("month"), "date", "monitor_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("pm25").alias("n_pm25"))
    return per_monitor_day.groupBy("site", "month").agg(
        F.sum("n").alias("n_readings"),
        F.count_distinct("date").alias("n_days"),
        F.count_distinct(F.when(F.col("n_pm25") > 0, F.col("date"))).alias("n_pm25_days"),
        F.count_distinct("monitor_id").alias("n_monitors"),
    ).select("site", F.col("month").cast("int").alias("month"), "n_readings", "n_days", "n_pm25_days", "n_monitors")


def monthly_reading_means(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means per site straight from the readings, each reading weighing the same."""
    return DataSet(spark, root).readings.groupBy("site", F.month("ts").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.avg(nan_to_null(m)).alias(m) for m in MEASURES])


# Daily PM2.5 (µg/m³) above which the air is poor, and the highest index that is reported.
POOR_ABOVE = 90
HIGHEST_INDEX = 500


def poor_air_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each site's unbroken runs of days with poor air, with length, mean and peak.

    Days of one run have the same distance to their rank among the site's poor days.
    """
    poor = daily_means(DataSet(spark, root).readings, ["pm25"]).where(F.col("pm25") > POOR_ABOVE)
    rank = F.row_number().over(Window.partitionBy("site").orderBy("date"))
    runs = poor.withColumn("run", F.date_sub("date", rank)).groupBy("site", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"),
        F.avg("pm25").alias("mean_pm25"), F.max("pm25").alias("peak_pm25"))
    return runs.drop("run").withColumn("peak_aqi", F.least(pm25_to_aqi("peak_pm25"), F.lit(float(HIGHEST_INDEX))))
