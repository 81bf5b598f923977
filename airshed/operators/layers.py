"""Tables behind map layers and charts: markers, heat points, scatter pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.aqi import aqi_color
from airshed.functions.values import decimal_text
from airshed.operators.dims import broadcast_if_small

# Months shown on the AQI marker maps.
MARKER_MONTHS = [1, 6, 10, 12]

# Marker radius per mol/m² of mean HCHO.
HCHO_RADIUS_SCALE = 100000.0


def aqi_markers(monthly_aqi: DataFrame, months: list[int] = MARKER_MONTHS) -> DataFrame:
    """Markers for the chosen months: position, AQI colour and an HTML popup label."""
    rows = monthly_aqi.where(F.col("month").isin(months) & F.col("lat").isNotNull()
                             & F.col("lon").isNotNull() & F.col("pm25").isNotNull())
    label = F.concat(
        F.lit("City: "), F.col("site"),
        F.lit("<br>AQI: "), decimal_text("aqi", 1),
        F.lit("<br>Category: "), F.col("aqi_category"),
        F.lit("<br>PM2.5: "), decimal_text("pm25", 1),
    )
    return rows.select("site", "month", "lat", "lon", aqi_color("aqi").alias("color"), label.alias("label"))


def magnitude_markers(series: DataFrame, sites: DataFrame, value: str = "sat_hcho",
                      scale: float = HCHO_RADIUS_SCALE) -> DataFrame:
    """Per site: mean value, radius proportional to it, position and a six-decimal label."""
    means = series.groupBy("site").agg(F.avg(value).alias("mean_hcho"))
    coords = broadcast_if_small(sites.select("site", "lat", "lon"))
    label = F.when(F.col("mean_hcho").isNotNull(),
                   F.concat(F.col("site"), F.lit("<br>Mean HCHO="), decimal_text("mean_hcho", 6)))
    return (means.join(coords, "site", "left")
            .select("site", "lat", "lon", "mean_hcho",
                    (F.col("mean_hcho") * F.lit(scale)).alias("radius"), label.alias("label")))


def heat_points(values: DataFrame, sites: DataFrame, value: str) -> DataFrame:
    """Per site with a value: position and weight = mean of the site's non-NULL values."""
    means = (values.where(F.col(value).isNotNull())
             .groupBy("site").agg(F.avg(value).alias("weight")))
    coords = broadcast_if_small(sites.select("site", "lat", "lon"))
    return means.join(coords, "site").select("site", "lat", "lon", "weight")


def scatter_table(df: DataFrame, actual: str, pred: str, keys: list[str]) -> DataFrame:
    """Pairs of actual and predicted values with signed errors and the 1:1 line bounds."""
    pairs = df.where(F.col(actual).isNotNull() & F.col(pred).isNotNull()).select(
        *keys, F.col(actual).alias("actual"), F.col(pred).alias("pred"))
    lo, hi = pairs.agg(F.min("actual"), F.max("actual")).first()
    return pairs.select(
        *keys, "actual", "pred",
        (F.col("pred") - F.col("actual")).alias("error"),
        (F.col("actual") - F.col("pred")).alias("residual"),
        F.lit(lo).cast("double").alias("line_lo"), F.lit(hi).cast("double").alias("line_hi"),
    )
