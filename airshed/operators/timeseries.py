"""Daily and monthly rollups, event counts, lags and calendar fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import nan_to_null


def daily_means(df: DataFrame, cols: list[str], keys: tuple[str, ...] = ("site",),
                ts: str = "ts", count_col: str | None = "n_readings") -> DataFrame:
    """Calendar-day means of ``cols`` per key, skipping NULL and NaN.

    Every row counts (repeats and corrections too), there is no minimum
    coverage and days without rows are absent.  ``count_col`` counts the rows
    behind each day.  Partial aggregation runs before the shuffle, so a key
    holding a large share of the rows does not load one task.
    """
    aggs = ([F.count(F.lit(1)).alias(count_col)] if count_col else []) + [
        F.avg(nan_to_null(c)).alias(c) for c in cols
    ]
    return df.groupBy(*keys, F.to_date(F.col(ts)).alias("date")).agg(*aggs)


def monthly_means(df: DataFrame, cols: list[str], keys: tuple[str, ...] = ("site",),
                  date: str = "date", count_col: str | None = "n_days") -> DataFrame:
    """Unweighted means of daily values per key and month of year (the year is ignored)."""
    aggs = ([F.count(F.lit(1)).alias(count_col)] if count_col else []) + [
        F.avg(F.col(c)).alias(c) for c in cols
    ]
    return df.groupBy(*keys, F.month(F.col(date)).alias("month")).agg(*aggs)


def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``month`` and ``dayofyear`` of a date column."""
    return df.withColumns({
        "month": F.month(F.col(date)).cast("int"),
        "dayofyear": F.dayofyear(F.col(date)).cast("int"),
    })


def count_by(df: DataFrame, key, name: str, count_col: str) -> DataFrame:
    """Rows per value of a key expression (every row counts, repeats included)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count_col))


def daily_event_counts(events: DataFrame, date: str = "acq_date", count_col: str = "fires") -> DataFrame:
    """Detections per acquisition date."""
    return count_by(events, date, date, count_col)


def monthly_event_counts(events: DataFrame, date: str = "acq_date", count_col: str = "fire_count") -> DataFrame:
    """Detections per month of year, whatever the year."""
    return count_by(events, F.month(F.col(date)).cast("int"), "month", count_col)


def attach_counts(panel: DataFrame, counts: DataFrame, on: str, count_col: str,
                  fill_zero: bool = True, how: str = "left") -> DataFrame:
    """Give each panel row the count for its period; missing periods get 0 or stay NULL.

    The counts table has one row per period (a date or a month), so it is
    bounded by the calendar, never by the number of rows counted.
    """
    joined = panel.join(F.broadcast(counts), on, how)
    if fill_zero:
        joined = joined.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0).cast("bigint")))
    return joined


def lag_feature(df: DataFrame, keys: list[str], order: str, col: str, out: str,
                fill_median: bool = True) -> DataFrame:
    """Value of the previous row per key (even across gaps in the order column).

    Where the previous value is absent, ``fill_median`` puts in the exact
    median of the key's present lagged values.  A key's rows are one window
    partition, so keys must be bounded, such as the days of one site.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    lagged = df.withColumn(out, F.lag(F.col(col)).over(w))
    if not fill_median:
        return lagged
    wk = Window.partitionBy(*keys)
    return lagged.withColumn(out, F.coalesce(F.col(out), F.median(F.col(out)).over(wk)))


def sort_panel(df: DataFrame, keys: list[str], limit: int | None = None) -> DataFrame:
    """Rows ordered by ``keys`` for export, optionally only the first ``limit`` as a preview."""
    ordered = df.orderBy(*keys)
    return ordered.limit(limit) if limit is not None else ordered


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames aligned by column name; a column a frame lacks is NULL there."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
