"""The full CPCB index per site and day, from seven pollutants instead of PM2.5 alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.aqi import POLLUTANT_STEPS, aqi_category, pollutant_index
from airshed.functions.values import nan_to_null
from airshed.operators.timeseries import daily_means
from airshed.sources.tables import DataSet

# Pollutants whose index follows the day's highest 8-hour mean.
EIGHT_HOURS = ["co", "ozone"]


def highest_eight_hour_means(readings: DataFrame, measures: list[str]) -> DataFrame:
    """Per site and date, the highest mean of all readings in the 8 hours before 01:00, 02:00, ... 24:00.

    Readings are first added up by hour; each hour then counts in eight windows.
    """
    hourly = readings.groupBy("site", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(
        *(F.sum(nan_to_null(m)).alias(f"sum_{m}") for m in measures),
        *(F.count(nan_to_null(m)).alias(f"n_{m}") for m in measures))
    windows = (hourly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(7))))
               .withColumn("last_hour", F.expr("hour + make_dt_interval(0, later)"))
               .groupBy("site", "last_hour")
               .agg(*(F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(m) for m in measures)))
    return windows.groupBy("site", F.to_date("last_hour").alias("date")).agg(*(F.max(m).alias(m) for m in measures))


def multi_pollutant_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Each pollutant's index per site-day, the highest of them and the pollutant it comes from."""
    readings = DataSet(spark, root).readings
    daily = daily_means(readings, [p for p in POLLUTANT_STEPS if p not in EIGHT_HOURS])
    days = daily.join(highest_eight_hour_means(readings, EIGHT_HOURS), ["site", "date"], "left")
    names = [f"aqi_{p}" for p in POLLUTANT_STEPS]
    rated = days.select("site", "date", *(pollutant_index(p, p).alias(n) for p, n in zip(POLLUTANT_STEPS, names)))
    rated = rated.withColumn("aqi", F.greatest(*names))
    first = F.coalesce(*(F.when(F.col(n) == F.col("aqi"), p) for p, n in zip(POLLUTANT_STEPS, names)))
    return rated.select("site", "date", *names, "aqi", first.alias("main_pollutant"), aqi_category("aqi").alias("aqi_category"))
