"""Surface PM2.5 for every satellite pixel, learned from the pixels that hold stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.columns import SATELLITE_COLUMNS, SATELLITE_VARIABLES, WEATHER_VARIABLES
from airshed.functions.aqi import aqi_category, pm25_to_aqi
from airshed.functions.values import nan_to_null
from airshed.operators.boosting import BoostedTrees, BoostingConfig, fit_boosted
from airshed.operators.dims import broadcast_if_small
from airshed.operators.ml import hold_out_groups, mean_baseline_mae, regression_metrics
from airshed.operators.raster import explode_cells, file_keys, grid_table
from airshed.operators.spatial import nearest_axis_value, site_pixels
from airshed.operators.timeseries import monthly_means
from airshed.plans.stations import daily_panel, site_imputed_panel
from airshed.sources.tables import DataSet
from airshed.workspace import job_dir, join_path, materialize, write_report

PIXEL = ["row", "col"]
GEOMETRY = ["x0", "y0", "dx", "dy", "width", "height"]
# What is known at every pixel, with a station or without.
PIXEL_FEATURES = SATELLITE_COLUMNS + ["month", "lat", "lon"] + WEATHER_VARIABLES
HIGHEST_AQI = 500.0


def all_pollutant_pixels(sat_rows: DataFrame) -> DataFrame:
    """(month, row, col) with a value of every pollutant, one column each; negative values count."""
    strips = file_keys(sat_rows.where("band = 1")).where(F.col("variable").isin(SATELLITE_VARIABLES))
    values = [F.max(F.when(F.col("variable") == v, F.col("value"))).alias(c)
              for v, c in zip(SATELLITE_VARIABLES, SATELLITE_COLUMNS)]
    return (explode_cells(strips).where("value IS NOT NULL").groupBy("month", *PIXEL).agg(*values)
            .na.drop(subset=SATELLITE_COLUMNS))


def pixel_axis(spark: SparkSession, count: int, index: str, edge: float, step: float, name: str,
               lattice: DataFrame, axis: str) -> DataFrame:
    """Centre and nearest lattice value of every raster row or column."""
    centres = spark.range(count).select(F.col("id").cast("int").alias(index),
                                        (F.lit(edge) + (F.col("id") + 0.5) * F.lit(step)).alias(name))
    return nearest_axis_value(centres, [index], name, lattice, axis, f"node_{name}")


def located_pixels(ds: DataSet) -> DataFrame:
    """Every pixel-month with its features: pollutants, position and monthly weather of the nearest node.

    Latitude depends on the raster row only and longitude on the column, so nodes
    are looked up once for each row and column, not for each pixel.
    """
    grids = grid_table(ds.sat_grids).where(F.col("variable").isin(SATELLITE_VARIABLES)).select(*GEOMETRY).distinct().collect()
    if len(grids) != 1:
        raise ValueError(f"the pollutants' rasters must share one grid, but there are {len(grids)}")
    x0, y0, dx, dy, width, height = grids[0]
    rows = pixel_axis(ds.spark, height, "row", y0, dy, "lat", ds.reanalysis, "latitude")
    cols = pixel_axis(ds.spark, width, "col", x0, dx, "lon", ds.reanalysis, "longitude")
    weather = ds.reanalysis.groupBy(
        F.col("latitude").alias("node_lat"), F.col("longitude").alias("node_lon"), F.month("valid_time").alias("month")
    ).agg(*(F.avg(nan_to_null(v)).alias(v) for v in WEATHER_VARIABLES))
    return (all_pollutant_pixels(ds.sat_rows).join(broadcast_if_small(rows), "row").join(broadcast_if_small(cols), "col")
            .join(weather, ["node_lat", "node_lon", "month"], "left").select(*PIXEL, *PIXEL_FEATURES))


def station_pixels(ds: DataSet) -> DataFrame:
    """Mean monthly PM2.5 of the stations in each pixel, with whole pixels marked as held out."""
    monthly = monthly_means(site_imputed_panel(daily_panel(ds.readings)), ["pm25"], count_col=None)
    grids = grid_table(ds.sat_grids).where(F.col("variable") == SATELLITE_VARIABLES[0])
    _, pixels = site_pixels(ds.sites, grids)
    return (monthly.join(broadcast_if_small(pixels), "site").where("pm25 IS NOT NULL")
            .groupBy("month", *PIXEL).agg(F.avg("pm25").alias("station_pm25")))


def gridded_surface_aqi(spark: SparkSession, root: str, out: str | None = None,
                        cfg: BoostingConfig = BoostingConfig(depth=4, rate=0.1, patience=10)) -> DataFrame:
    """PM2.5 and its index for every pixel and month in which all four pollutants were measured.

    Boosted trees learn from the pixels that hold stations.  A fifth of those is
    held out with all its months, to tell how well the map holds where no station
    is; those errors are written beside the model and the map.
    """
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "gridded_surface_aqi", root)
    pixels = materialize(located_pixels(ds))
    known = pixels.select("month", *PIXEL).join(station_pixels(ds), ["month", *PIXEL])
    stations = materialize(hold_out_groups(materialize(known), PIXEL))
    rows = pixels.join(broadcast_if_small(stations), ["month", *PIXEL], "left")
    train = rows.where("NOT is_test")
    fit_boosted(train, PIXEL_FEATURES, "station_pm25", PIXEL, cfg).save(spark, join_path(out, "model"))
    scored = BoostedTrees.load(spark, join_path(out, "model")).predict(rows, "pred_pm25").withColumn(
        "aqi", F.least(pm25_to_aqi("pred_pm25"), F.lit(HIGHEST_AQI)))
    (scored.select("month", *PIXEL, "lat", "lon", "station_pm25", "pred_pm25", "aqi",
                   aqi_category("aqi").alias("aqi_category"), "is_test")
     .write.mode("overwrite").parquet(join_path(out, "map")))
    surface = spark.read.parquet(join_path(out, "map"))
    test = surface.where("is_test")
    errors = regression_metrics(test, "station_pm25", "pred_pm25").first().asDict()
    errors["baseline_mae"] = mean_baseline_mae(surface.where("NOT is_test"), test, "station_pm25")
    write_report(spark, join_path(out, "metrics"), [errors],
                 "n bigint, r2 double, mae double, rmse double, baseline_mae double")
    return surface
