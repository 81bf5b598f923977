"""Monthly raster stacks as pixel tables: cells, composites, z-scores and hotspots.

A raster file is stored as row strips ``(source_path, band, row, col0,
pixel_values)``; its georeferencing is one row of a grid table.  Cells are
``(variable, month, row, col, value)``, with the pollutant and the month read
from the file name, never from the order of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import nan_to_null

# Months of the two composite seasons: the crop-burning season runs October to
# January, the forest-fire season March to May.
SEASONS = {"burning": [10, 11, 12, 1], "forest": [3, 4, 5]}

# A pixel-month is a hotspot when its z-score is above this, strictly.
HOTSPOT_Z = 2.0

_VARIABLE_RE = r"([^/]+)/[^/]*$"
_MONTH_RE = r"Month_([0-9]+)"

GRID_COLUMNS = ["x0", "y0", "dx", "dy", "width", "height", "crs"]


def file_keys(df: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Add ``variable`` (the file's folder) and ``month`` (the number after 'Month_')."""
    p = F.col(path_col)
    return df.withColumns({
        "variable": F.regexp_extract(p, _VARIABLE_RE, 1),
        "month": F.regexp_extract(p, _MONTH_RE, 1).cast("int"),
    })


def band_strips(sat_rows: DataFrame, band: int = 1, variable: str | None = None) -> DataFrame:
    """Strips of one band, keyed by variable and month, optionally of one variable."""
    strips = file_keys(sat_rows.where(F.col("band") == band))
    if variable is not None:
        strips = strips.where(F.col("variable") == variable)
    return strips


def explode_cells(strips: DataFrame) -> DataFrame:
    """One row per pixel of each strip: ``col = col0 + position``; NaN becomes NULL."""
    return strips.select(
        "variable", "month", "row",
        F.posexplode("pixel_values").alias("pos", "raw"), "col0",
    ).select(
        "variable", "month", F.col("row").cast("int").alias("row"),
        (F.col("col0") + F.col("pos")).cast("int").alias("col"),
        nan_to_null("raw").alias("value"),
    )


def raster_cells(sat_rows: DataFrame, band: int = 1, variable: str | None = None,
                 keep_nan: bool = False) -> DataFrame:
    """Cells of one band; with ``keep_nan`` the raw value is kept, NaN included."""
    strips = band_strips(sat_rows, band, variable)
    if keep_nan:
        return strips.select(
            "variable", "month", F.col("row").cast("int").alias("row"),
            F.posexplode("pixel_values").alias("pos", "value"), "col0",
        ).select("variable", "month", "row", (F.col("col0") + F.col("pos")).cast("int").alias("col"), "value")
    return explode_cells(strips)


def grid_table(sat_grids: DataFrame) -> DataFrame:
    """Georeferencing per file: ``(source_path, variable, month, x0, y0, dx, dy, width, height, crs)``."""
    return file_keys(sat_grids).select("source_path", "variable", "month", *GRID_COLUMNS)


def masked(cells: DataFrame, minimum: float = 0.0) -> DataFrame:
    """Cells whose value is NULL where the pixel is NaN or below ``minimum``."""
    v = F.col("value")
    return cells.withColumn("value", F.when(~F.isnan(v) & (v >= F.lit(minimum)), v))


def annual_composite(cells: DataFrame) -> DataFrame:
    """Per pixel: mean of valid monthly values, valid months and months present."""
    return cells.groupBy("row", "col").agg(
        F.avg("value").alias("mean_hcho"),
        F.count("value").alias("n_valid"),
        F.count(F.lit(1)).alias("n_months"),
    )


def strict_composite(raw_cells: DataFrame) -> DataFrame:
    """Per pixel mean, defined only when none of its present months is missing (NaN)."""
    v = nan_to_null("value")
    return raw_cells.groupBy("row", "col").agg(
        F.when(F.count(v) == F.count(F.lit(1)), F.avg(v)).alias("mean_hcho"),
        F.count(F.lit(1)).alias("n_months"),
    )


def seasonal_composite(cells: DataFrame, seasons: dict[str, list[int]] = SEASONS) -> DataFrame:
    """Per season and pixel: mean of valid values in the season's months (by real month)."""
    spark = cells.sparkSession
    season_months = spark.createDataFrame(
        [(name, m) for name, months in seasons.items() for m in months], "season string, month int")
    return (cells.join(F.broadcast(season_months), "month")
            .groupBy("season", "row", "col").agg(F.avg("value").alias("mean_hcho")))


def pixel_baseline(cells: DataFrame) -> DataFrame:
    """Per pixel: valid months, their mean and population deviation (0 becomes NULL)."""
    return cells.groupBy("row", "col").agg(
        F.count("value").alias("n_valid"),
        F.avg("value").alias("mean"),
        F.nullif(F.stddev_pop("value"), F.lit(0.0)).alias("sd"),
    )


def zscores(cells: DataFrame) -> DataFrame:
    """Add ``z`` = (value - pixel mean) / pixel population deviation over all months.

    The statistics come from a window over the pixel, so the cells are
    shuffled once by pixel and every later per-pixel aggregate reuses that
    partitioning.  ``z`` is NULL for a missing value or a zero deviation.
    """
    w = Window.partitionBy("row", "col")
    sd = F.nullif(F.stddev_pop("value").over(w), F.lit(0.0))
    return cells.withColumn("z", F.try_divide(F.col("value") - F.avg("value").over(w), sd))


def hotspot_summary(scored: DataFrame, months: DataFrame, threshold: float = HOTSPOT_Z) -> DataFrame:
    """Per month of ``months``: pixels with z above ``threshold`` and the largest z."""
    per_month = scored.groupBy("month").agg(
        F.count_if(F.col("z") > threshold).alias("hotspot_pixels"),
        F.max("z").alias("max_zscore"),
    )
    return (months.select("month").distinct().join(per_month, "month", "left")
            .select("month", F.coalesce("hotspot_pixels", F.lit(0)).cast("bigint").alias("hotspot_pixels"),
                    "max_zscore"))


def hotspot_frequency(scored: DataFrame, threshold: float = HOTSPOT_Z) -> DataFrame:
    """Per pixel: months with z above ``threshold`` (0 for pixels never scored)."""
    return scored.groupBy("row", "col").agg(
        F.count_if(F.col("z") > threshold).cast("bigint").alias("hotspot_months"))


def hotspot_cells(scored: DataFrame, grids: DataFrame, threshold: float = HOTSPOT_Z) -> DataFrame:
    """Hotspot pixel-months with the geographic centre of the pixel on that month's grid."""
    hot = scored.where(F.col("z") > threshold)
    g = grids.select("variable", "month", "x0", "y0", "dx", "dy")
    return (hot.join(F.broadcast(g), ["variable", "month"])
            .select("month", "row", "col",
                    (F.col("x0") + (F.col("col") + F.lit(0.5)) * F.col("dx")).alias("lon"),
                    (F.col("y0") + (F.col("row") + F.lit(0.5)) * F.col("dy")).alias("lat"),
                    "value", "z"))


def raster_profile(cells: DataFrame) -> DataFrame:
    """Per variable: monthly layers, covered grid shape, range and count of valid values."""
    return cells.groupBy("variable").agg(
        F.count_distinct("month").alias("layers"),
        (F.max("row") + 1).cast("int").alias("height"),
        (F.max("col") + 1).cast("int").alias("width"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("valid_cells"),
    )
