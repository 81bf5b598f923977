"""Projections, filters and gap filling for station panels and raster cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.quantiles import exact_medians


def complete_cases(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows on which every one of ``cols`` is present, projected to ``keep + cols``."""
    keep = list(keep or [])
    return df.select(*keep, *cols).na.drop("any", subset=cols)


def mask_invalid(df: DataFrame, col: str = "value", minimum: float = 0.0) -> DataFrame:
    """Values that are NaN or below ``minimum`` become NULL; the row always stays."""
    v = F.col(col)
    return df.withColumn(col, F.when(~F.isnan(v) & (v >= F.lit(minimum)), v))


def impute_group_median(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Fill NULLs with the exact median of the same group's present values.

    A column that is NULL throughout a group stays NULL there.  Each group's
    values are held together while its median is found, so groups must be
    bounded, such as the days of one site.
    """
    meds = df.groupBy(*keys).agg(*[F.median(c).alias(f"__median_{c}") for c in cols])
    filled = df.join(meds, keys, "left")
    return filled.select(
        *[F.coalesce(F.col(c), F.col(f"__median_{c}")).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )


def impute_global_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with the exact median of each column over all rows.

    The medians are found by :func:`exact_medians`, which never gathers a
    column in one task; only the medians themselves reach the driver.
    """
    meds = exact_medians(df, cols)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(meds[c]).cast("double")) for c in cols if meds[c] is not None
    })


def label_codes(df: DataFrame, col: str, code_col: str) -> DataFrame:
    """Codes 0..k-1 for the distinct values of ``col``, in code-point order.

    The distinct values are a dimension (one row per site), small enough to
    rank in one ordered window.
    """
    w = Window.orderBy(F.col(col))
    return (df.select(col).distinct()
            .withColumn(code_col, (F.row_number().over(w) - 1).cast("int")))
