"""Spatial lookups as equi-joins: nearest lattice node, raster pixel sampling, coordinates."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.columns import SATELLITE_COLUMNS, SATELLITE_VARIABLES
from airshed.functions.values import nan_to_null
from airshed.operators.dims import broadcast_if_small
from airshed.workspace import materialize


def nearest_axis_value(points: DataFrame, keys: list[str], point_col: str,
                       axis_values: DataFrame, axis_col: str, out_col: str) -> DataFrame:
    """For each point, the axis value nearest to ``point_col``; ties go to the larger value.

    There is no distance limit: a point beyond the axis snaps to its end.  The
    lookup is a bucketed equi-join, not a pairing of every point with every
    axis value: axis values fall into buckets as wide as the largest gap
    between neighbours, and a point clamped into the axis range finds its
    nearest value in its own bucket or the next one on either side.  The
    distinct values of one lattice axis are few, so their extent and gaps are
    found in one small ordered pass.
    """
    vals = axis_values.select(F.col(axis_col).cast("double").alias("__a")).where(
        F.col("__a").isNotNull()).distinct()
    w = Window.orderBy("__a")
    amin, amax, gap = (vals.withColumn("__gap", F.col("__a") - F.lag("__a").over(w))
                       .agg(F.min("__a"), F.max("__a"), F.max("__gap")).first())
    if amin is None:
        return points.withColumn(out_col, F.lit(None).cast("double"))
    gap = gap if gap else 1.0

    def bucket_of(c):
        return F.floor((c - F.lit(amin)) / F.lit(gap))

    axis_b = vals.withColumn("__bucket", bucket_of(F.col("__a")))
    p = F.least(F.greatest(F.col(point_col), F.lit(amin)), F.lit(amax))
    pts = points.select(*keys, p.alias("__p")).withColumn("__b", bucket_of(F.col("__p")))
    cand = pts.withColumn("__bucket", F.explode(F.array(F.col("__b") - 1, F.col("__b"), F.col("__b") + 1)))
    best = (cand.join(axis_b, "__bucket")
            .groupBy(*keys)
            .agg(F.min_by("__a", F.struct(F.abs(F.col("__a") - F.col("__p")), -F.col("__a"))).alias(out_col)))
    return points.join(best, keys, "left")


def axis_snapper(grid: DataFrame, axis: str) -> Callable[[DataFrame, str, str], DataFrame]:
    """A function ``snap(points, col, out)`` that adds the value of ``axis`` nearest to ``col``.

    It chooses as :func:`nearest_axis_value` does, for points that have to be snapped
    again and again: the few values near each bucket are listed once, so every use is
    one lookup without a shuffle.  NULL stays NULL.
    """
    values = materialize(grid.select(F.col(axis).cast("double").alias("value")).where("value IS NOT NULL").distinct())
    low, high, gap = (values.withColumn("gap", F.col("value") - F.lag("value").over(Window.orderBy("value")))
                      .agg(F.min("value"), F.max("value"), F.max("gap")).first())
    gap = gap or 1.0

    def bucket(c: Column) -> Column:
        return F.floor((c - F.lit(low).cast("double")) / F.lit(gap))

    own = bucket(F.col("value"))
    near = broadcast_if_small(materialize(
        values.withColumn("__bucket", F.explode(F.array(own - 1, own, own + 1)))
        .groupBy("__bucket").agg(F.collect_list("value").alias("__near"))))

    def snap(points: DataFrame, col: str, out: str) -> DataFrame:
        at = F.when(F.col(col).isNotNull(), F.least(F.greatest(F.col(col), F.lit(low)), F.lit(high)))
        # The smallest pair is the nearest value and, of two as near, the larger one.
        best = F.array_min(F.transform("__near", lambda v: F.struct(F.abs(v - at).alias("apart"), (-v).alias("negated"))))
        return (points.withColumn("__bucket", bucket(at)).join(near, "__bucket", "left")
                .withColumn(out, -best["negated"]).drop("__bucket", "__near"))

    return snap


def nearest_node(sites: DataFrame, grid: DataFrame) -> DataFrame:
    """Each site's nearest lattice node, axis by axis: ``(site, lat, lon, node_lat, node_lon)``."""
    s = sites.select("site", "lat", "lon")
    s = nearest_axis_value(s, ["site"], "lat", grid, "latitude", "node_lat")
    s = nearest_axis_value(s, ["site"], "lon", grid, "longitude", "node_lon")
    return s.select("site", "lat", "lon", "node_lat", "node_lon")


def site_pixels(sites: DataFrame, grids: DataFrame, key: str = "site") -> tuple[DataFrame, DataFrame]:
    """The pixel containing each site, or other point with a ``key``, on each distinct raster grid geometry.

    Returns ``(files, pixels)``: ``files`` maps each raster file to a grid id,
    ``pixels`` holds ``(site, grid_id, row, col)`` for sites inside that grid
    (``col = floor((lon - x0) / dx)``, ``row = floor((lat - y0) / dy)``; no
    wrapping).  A data set has one grid per file at most and usually one in
    all, so the distinct geometries are collected and each becomes one
    projection of the sites.
    """
    geo_cols = ["x0", "y0", "dx", "dy", "width", "height"]
    geoms = [tuple(r) for r in grids.select(*geo_cols).distinct().orderBy(*geo_cols).collect()]
    spark = sites.sparkSession
    geom_df = spark.createDataFrame(
        [(i, *g) for i, g in enumerate(geoms)],
        "grid_id int, x0 double, y0 double, dx double, dy double, width int, height int")
    files = grids.join(F.broadcast(geom_df), geo_cols).select("source_path", "variable", "month", "grid_id")
    parts = []
    for i, (x0, y0, dx, dy, width, height) in enumerate(geoms):
        col = F.floor((F.col("lon") - F.lit(x0)) / F.lit(dx)).cast("int")
        row = F.floor((F.col("lat") - F.lit(y0)) / F.lit(dy)).cast("int")
        parts.append(
            sites.select(key, F.lit(i).alias("grid_id"), row.alias("row"), col.alias("col"))
            .where((F.col("col") >= 0) & (F.col("col") < width) & (F.col("row") >= 0) & (F.col("row") < height)))
    if not parts:
        return files, sites.select(key).limit(0).selectExpr("*", "0 AS grid_id", "0 AS row", "0 AS col")
    pixels = parts[0]
    for part in parts[1:]:
        pixels = pixels.unionByName(part)
    return files, pixels


def sample_strips(strips: DataFrame, files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Value of each site's pixel in each raster file, read straight from the row strips.

    Strips are matched to site pixels by an equi-join on (grid, row) and then
    indexed at the site's column, so no raster is exploded into cells.  A
    pixel that no strip covers gives no row; NaN becomes NULL, negatives stay.
    """
    s = strips.select("source_path", "row", "col0", "pixel_values")
    keyed = s.join(F.broadcast(files), "source_path")
    hits = keyed.join(broadcast_if_small(pixels), ["grid_id", "row"])
    hits = hits.where((F.col("col") >= F.col("col0"))
                      & (F.col("col") < F.col("col0") + F.size("pixel_values")))
    return hits.select(
        "site", "variable", "month", "row", "col",
        nan_to_null(F.element_at("pixel_values", F.col("col") - F.col("col0") + 1)).alias("value"),
    )


def combine_pollutants(samples: DataFrame, variables: list[str] = SATELLITE_VARIABLES,
                       names: list[str] = SATELLITE_COLUMNS) -> DataFrame:
    """One row per (site, month) that has a sample of every variable, one column each.

    A site-month lacking any variable's sample is dropped; a sample whose
    value is NULL is kept.
    """
    aggs, present = [], []
    for var, name in zip(variables, names):
        is_var = F.col("variable") == var
        aggs.append(F.max(F.when(is_var, F.col("value"))).alias(name))
        aggs.append(F.count_if(is_var).alias(f"__has_{name}"))
        present.append(F.col(f"__has_{name}") > 0)
    cond = present[0]
    for c in present[1:]:
        cond = cond & c
    return (samples.where(F.col("variable").isin(variables))
            .groupBy("site", "month").agg(*aggs).where(cond).select("site", "month", *names))


def attach_coordinates(df: DataFrame, sites: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``lat`` and ``lon`` of the site with exactly the same name.

    Unknown sites keep NULL coordinates, or with ``strict`` the call fails and
    names them.
    """
    coords = broadcast_if_small(sites.select("site", "lat", "lon"))
    out = df.join(coords, "site", "left")
    if strict:
        unknown = [r["site"] for r in out.where(F.col("lat").isNull() & F.col("site").isNotNull())
                   .select("site").distinct().collect()]
        if unknown:
            raise ValueError(f"unknown sites: {', '.join(sorted(unknown))}")
    return out


EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere, by the haversine formula."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def join_within(sites: DataFrame, points: DataFrame, km: float, on: tuple[str, ...] = ()) -> DataFrame:
    """Every (site, point) pair at most ``km`` apart and equal in the columns ``on``, with its ``distance_km``.

    Sites (site, lat, lon) are listed under each one-degree cell that their
    circle may touch, points (latitude, longitude, ...) under their own, so that
    only points of nearby cells are compared.
    """
    reach = math.degrees(km / EARTH_RADIUS_KM)
    # Meridians meet at the poles: a circle around one spans all longitudes.
    ratio = math.sin(math.radians(min(reach, 90))) / F.cos(F.radians("lat"))
    span = F.when(F.abs("lat") + reach < 90, F.degrees(F.asin(ratio))).otherwise(F.lit(180.0))

    def cells(centre: str, width: Column) -> Column:
        return F.sequence(F.floor(F.col(centre) - width - 1e-6), F.floor(F.col(centre) + width + 1e-6))

    around = (sites.withColumn("lat_cell", F.explode(cells("lat", F.lit(reach))))
              .withColumn("lon_cell", F.explode(F.array_distinct(
                  F.transform(cells("lon", span), lambda c: F.pmod(c, F.lit(360)))))))
    placed = (points.withColumn("lat_cell", F.floor("latitude"))
              .withColumn("lon_cell", F.pmod(F.floor("longitude"), F.lit(360))))
    pairs = placed.join(around, ["lat_cell", "lon_cell", *on]).drop("lat_cell", "lon_cell")
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    return pairs.withColumn("distance_km", apart).where(F.col("distance_km") <= km)


# Radii (km) in which neighbours are looked for, one after the other.
SEARCH_RADII = [50.0, 200.0, 800.0, 3200.0]


def nearest_points(sites: DataFrame, points: DataFrame, k: int, group: str, tie: str) -> DataFrame:
    """The ``k`` points of every ``group`` nearest to each site, or all if there are fewer, by ``rank``.

    Sites are (site, lat, lon); points have latitude, longitude, their group and a
    name ``tie`` that orders equal distances.  The search circle grows until it holds
    k points of a group; the few sites without enough neighbours in the largest one
    are compared with all points of the groups that they lack.  Groups are few, such as months.
    """
    wanted = Window.partitionBy("site", group)
    found = []
    groups = [r[0] for r in points.select(group).distinct().collect()]
    kind = points.schema[group].dataType.simpleString()
    left = materialize(sites.select("site", "lat", "lon", F.explode(
        F.array(*map(F.lit, groups)).cast(f"array<{kind}>")).alias(group)))
    for km in [*SEARCH_RADII, None]:
        if km is None:
            pairs = left.join(points, group).withColumn("distance_km", distance_km(
                F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")))
        else:
            pairs = join_within(left.select("site", "lat", "lon").distinct(), points, km).join(
                left.select("site", group), ["site", group], "left_semi")
        best = materialize(
            pairs.withColumn("rank", F.row_number().over(wanted.orderBy("distance_km", tie))).where(F.col("rank") <= k))
        full = best if km is None else best.join(
            best.where(F.col("rank") == k).select("site", group), ["site", group], "left_semi")
        found.append(full.select("site", *points.columns, "distance_km", "rank"))
        left = materialize(left.join(full.select("site", group).distinct(), ["site", group], "left_anti"))
        if left.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
