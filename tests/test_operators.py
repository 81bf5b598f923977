"""Operators on small hand-built tables, with worked answers and odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators import raster
from airshed.operators.cleaning import impute_global_median, impute_group_median, label_codes, mask_invalid
from airshed.operators.ml import regression_metrics, split_flags
from airshed.operators.quantiles import exact_quantiles
from airshed.operators.spatial import combine_pollutants, nearest_axis_value, sample_strips, site_pixels
from airshed.operators.stats import correlation_matrix, histogram, pearson
from airshed.operators.timeseries import daily_means, lag_feature, monthly_means
from airshed.plans.satellite import scaler_stats
from airshed.sources.geo import parse_points
from airshed.sources.readings import failure_reasons

D = dt.date


def test_site_then_global_median_fill(spark):
    rows = [("A", D(2024, 1, d), v) for d, v in zip(range(1, 6), [1.0, 2.0, 3.0, 10.0, None])]
    rows += [("B", D(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "site string, date date, x double")
    site = impute_group_median(df, ["site"], ["x"])
    got = {(r.site, r.date.day): r.x for r in site.collect()}
    assert got[("A", 5)] == 2.5 and got[("B", 1)] is None and got[("A", 4)] == 10.0
    glob = {(r.site, r.date.day): r.x for r in impute_global_median(site, ["x"]).collect()}
    assert glob[("B", 1)] == 2.5


def test_label_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("Patna",), ("Delhi",), ("Patna",), ("Agartala",), ("agartala",)], "site string")
    got = {r.site: r.city_id for r in label_codes(df, "site", "city_id").collect()}
    assert got == {"Agartala": 0, "Delhi": 1, "Patna": 2, "agartala": 3}


def test_monthly_mean_weighs_days_equally(spark):
    rows = [("S", dt.datetime(2024, 3, 1, h), v) for h, v in [(0, 10.0), (1, 20.0), (2, 30.0)]]
    rows += [("S", dt.datetime(2024, 3, 2, 0), 40.0), ("S", dt.datetime(2024, 3, 2, 1), float("nan"))]
    df = spark.createDataFrame(rows, "site string, ts timestamp_ntz, x double")
    daily = daily_means(df, ["x"])
    assert sorted((r.n_readings, r.x) for r in daily.collect()) == [(2, 40.0), (3, 20.0)]
    assert monthly_means(daily, ["x"]).first().x == 30.0


def test_lag_across_gaps_with_median_fill(spark):
    df = spark.createDataFrame([("S", D(2024, 1, 1), 10.0), ("S", D(2024, 1, 2), 20.0), ("S", D(2024, 1, 5), 90.0)],
                               "site string, date date, pm25 double")
    got = [r.lag for r in lag_feature(df, ["site"], "date", "pm25", "lag").orderBy("date").collect()]
    assert got == [15.0, 10.0, 20.0]


def test_mask_invalid_keeps_rows(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (float("nan"),), (2.0,), (None,)], "value double")
    assert [r.value for r in mask_invalid(df).collect()] == [None, 0.0, None, 2.0, None]


def _cells(spark, pixels):
    rows = [("HCHO", m, r, c, v) for (r, c), vals in pixels.items() for m, v in enumerate(vals, start=1)]
    return spark.createDataFrame(rows, "variable string, month int, row int, col int, value double")


def test_zscore_peak_frequency_and_undefined_pixels(spark):
    cells = _cells(spark, {(0, 0): [1.0] * 11 + [13.0], (0, 1): [5.0] * 12, (0, 2): [None] * 12})
    scored = raster.zscores(cells)
    peak = scored.where("row = 0 and col = 0").agg(F.max("z")).first()[0]
    assert math.isclose(peak, math.sqrt(11), rel_tol=1e-12)
    assert scored.where("col > 0 and z is not null").count() == 0
    freq = {r.col: r.hotspot_months for r in raster.hotspot_frequency(scored).collect()}
    assert freq == {0: 1, 1: 0, 2: 0}


def test_zscore_bound_and_summary_total(spark):
    rng = random.Random(3)
    pixels = {(r, c): [rng.choice([None, rng.random()]) for _ in range(12)] for r in range(6) for c in range(6)}
    scored = raster.zscores(_cells(spark, pixels))
    for r in scored.where("z is not null").collect():
        n = sum(v is not None for v in pixels[(r.row, r.col)])
        assert abs(r.z) <= math.sqrt(n - 1) + 1e-9
    months = spark.createDataFrame([(m,) for m in range(1, 13)], "month int")
    total = raster.hotspot_summary(scored, months).agg(F.sum("hotspot_pixels")).first()[0]
    assert total == raster.hotspot_frequency(scored).agg(F.sum("hotspot_months")).first()[0]


def test_seasons_use_real_months(spark):
    cells = _cells(spark, {(0, 0): [float(m) for m in range(1, 13)]})
    got = {r.season: r.mean_hcho for r in raster.seasonal_composite(cells).collect()}
    assert got == {"burning": 8.5, "forest": 4.0}


def test_nearest_axis_value_ties_to_larger_and_snaps_to_edge(spark):
    pts = spark.createDataFrame([("a", 10.4), ("b", 10.5), ("c", 99.0), ("d", -5.0)], "site string, lat double")
    axis = spark.createDataFrame([(12.0,), (10.0,), (11.0,), (11.0,)], "latitude double")
    got = {r.site: r.node for r in nearest_axis_value(pts, ["site"], "lat", axis, "latitude", "node").collect()}
    assert got == {"a": 10.0, "b": 11.0, "c": 12.0, "d": 10.0}


def test_nearest_axis_value_on_irregular_axis(spark):
    rng = random.Random(11)
    axis_vals = sorted({round(rng.uniform(0, 100), 3) for _ in range(40)})
    pts = [(f"p{i}", rng.uniform(-10, 110)) for i in range(200)]
    df = spark.createDataFrame(pts, "site string, lat double")
    axis = spark.createDataFrame([(a,) for a in axis_vals], "latitude double")
    got = {r.site: r.node for r in nearest_axis_value(df, ["site"], "lat", axis, "latitude", "node").collect()}
    for name, p in pts:
        want = min(axis_vals, key=lambda a: (abs(a - p), -a))
        assert got[name] == want


def test_pixel_containing_site(spark):
    grids = spark.createDataFrame([("f/HCHO/HCHO_2024_Month_1.tif", "HCHO", 1, 68.0, 38.0, 1.5, -1.5, 20, 20, "EPSG:4326")],
                                  "source_path string, variable string, month int, x0 double, y0 double, dx double, "
                                  "dy double, width int, height int, crs string")
    sites = spark.createDataFrame([("Delhi", 28.6, 77.2), ("West", 28.6, 67.0)], "site string, lat double, lon double")
    files, pixels = site_pixels(sites, grids)
    assert [(r.site, r.row, r.col) for r in pixels.collect()] == [("Delhi", 6, 6)]
    strips = spark.createDataFrame([("f/HCHO/HCHO_2024_Month_1.tif", 6, 4, [1.0, 2.0, float("nan"), -3.0]),
                                    ("f/HCHO/HCHO_2024_Month_1.tif", 7, 0, [9.0])],
                                   "source_path string, row int, col0 int, pixel_values array<double>")
    got = sample_strips(strips, files, pixels).collect()
    assert [(r.site, r.value) for r in got] == [("Delhi", None)]


def test_combine_drops_missing_rows_keeps_null_values(spark):
    rows = [("A", 1, v, 1.0) for v in ["HCHO", "NO2", "SO2", "CO"]]
    rows += [("B", 1, v, 1.0) for v in ["HCHO", "NO2", "SO2"]]
    rows += [("C", 1, v, None if v == "CO" else 1.0) for v in ["HCHO", "NO2", "SO2", "CO"]]
    df = spark.createDataFrame(rows, "site string, month int, variable string, value double")
    got = {r.site: r.sat_co for r in combine_pollutants(df).collect()}
    assert got == {"A": 1.0, "C": None}


def test_pearson_on_complete_pairs_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "x double, y double")
    r = pearson(df, "x", "y").first()
    assert r.n_pairs == 3 and math.isclose(r.r, 1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "x double, y double")
    assert pearson(const, "x", "y").first().r is None


def test_correlation_matrix_symmetric_with_unit_diagonal(spark):
    rng = random.Random(5)
    rows = [(rng.random(), rng.random(), None if i % 4 == 0 else rng.random(), 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    m = {(r.x, r.y): (r.n_pairs, r.r) for r in correlation_matrix(df, ["a", "b", "c", "k"]).collect()}
    assert len(m) == 16
    for (x, y), (n, r) in m.items():
        assert m[(y, x)] == (n, r)
    assert m[("a", "a")][1] == 1.0 and m[("k", "k")][1] is None and m[("a", "c")][0] == 37
    arr = np.array([[a, b] for a, b, _, _ in rows])
    assert math.isclose(m[("a", "b")][1], np.corrcoef(arr.T)[0, 1], rel_tol=1e-9)


def test_histogram_counts_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert [r.n for r in histogram(df, "v", 2).orderBy("bin").collect()] == [2, 3]
    vals = [random.Random(1).uniform(-5, 50) for _ in range(500)]
    h = histogram(spark.createDataFrame([(v,) for v in vals], "v double"), "v", 30).collect()
    assert len(h) == 30 and sum(r.n for r in h) == 500
    np_counts, _ = np.histogram(vals, bins=30)
    assert [r.n for r in sorted(h, key=lambda r: r.bin)] == list(np_counts)
    one = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 30).collect()
    assert sum(r.n for r in one) == 2


def test_scaler_population_deviation_and_unit_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "a double, b double")
    got = {r.feature: r for r in scaler_stats(df, ["a", "b"]).collect()}
    assert got["a"].mean == 2.5 and math.isclose(got["a"].scale, 1.1180339887, rel_tol=1e-9)
    assert got["b"].scale == 1.0 and got["b"].position == 1


def test_regression_metrics_worked_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert math.isclose(r.r2, -1.0) and math.isclose(r.mae, 2 / 3) and math.isclose(r.rmse, math.sqrt(4 / 3))


def test_split_is_stable_across_partitionings(spark):
    df = spark.createDataFrame([(f"s{i % 31}", i % 12 + 1) for i in range(372)], "site string, month int")
    a = {(r.site, r.month): r.is_test for r in split_flags(df.repartition(7), ["site", "month"]).collect()}
    b = {(r.site, r.month): r.is_test for r in split_flags(df.coalesce(1), ["site", "month"]).collect()}
    c = {(r.site, r.month): r.is_test for r in split_flags(df, ["site", "month"], seed=7).collect()}
    assert a == b and a != c
    assert 0.15 <= sum(a.values()) / len(a) <= 0.25


@pytest.mark.parametrize("direct_limit", [0, 10_000_000])
def test_exact_quantiles_match_numpy(spark, direct_limit):
    rng = np.random.default_rng(2)
    a = rng.normal(size=3001)
    b = np.round(rng.exponential(size=3001), 1)
    b[::7] = np.nan
    rows = [(float(x), None if np.isnan(y) else float(y)) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double")
    q = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75], accuracy=200, direct_limit=direct_limit)
    bb = b[~np.isnan(b)]
    for p in (0.25, 0.5, 0.75):
        assert math.isclose(q["a"][p], np.quantile(a, p), rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(q["b"][p], np.quantile(bb, p), rel_tol=1e-12, abs_tol=1e-12)
    assert q["b"]["n"] == len(bb)


def test_geojson_points(spark):
    # Made-up export rows, including malformed geometry.
    rows = [("a", '{"type":"Point","coordinates":[77.2,28.6]}'),
            ("b", '{ "coordinates" : [ 77.5 , 28.1 , 212.0 ], "type": "Point" }'),
            ("c", '{"type":"Point","coordinates":[77.2'),
            ("d", None),
            ("e", '{"type":"Point","coordinates":[77.2]}'),
            ("f", '{"type":"Point","coordinates":[1, 2, "h"]}'),
            ("g", '{"type":"Point","coordinates":[1, 2]} and more'),
            ("h", '{"type":"Point","coordinates":["1", 2]}')]
    df = spark.createDataFrame(rows, "system_index string, geo string")
    got = {r.system_index: (r.lon, r.lat) for r in parse_points(df).collect()}
    assert got == {"a": (77.2, 28.6), "b": (77.5, 28.1), "c": (None, None), "d": (None, None), "e": (None, None),
                   "f": (1.0, 2.0), "g": (None, None), "h": (None, None)}


def test_failure_reasons_in_column_order(spark):
    from airshed.columns import ALL_MEASURES

    base = {m: 1.0 for m in ALL_MEASURES}
    row = dict(base, pm25=-1.0, no2=float("nan"), rh=-5.0, vws=float("nan"), co=0.0)
    clean = dict(base, pm25=None)
    schema = ", ".join(f"{m} double" for m in ALL_MEASURES)
    df = spark.createDataFrame([tuple(row[m] for m in ALL_MEASURES), tuple(clean[m] for m in ALL_MEASURES)], schema)
    got = [r.reasons for r in failure_reasons(df).collect()]
    assert got == ["negative:pm25;nan:no2;nan:vws", ""]


@pytest.mark.parametrize("kind", ["spread", "two_values", "heavy_ties"])
def test_exact_quantiles_with_narrowed_brackets(spark, kind):
    rng = np.random.default_rng(4)
    if kind == "spread":
        a = rng.normal(size=5000)
    elif kind == "two_values":
        a = np.array([1.0] * 2500 + [2.0] * 2500)
    else:
        a = np.concatenate([np.full(3000, 7.0), rng.normal(size=2000)])
    df = spark.createDataFrame([(float(x),) for x in a], "a double")
    q = exact_quantiles(df, ["a"], [0.25, 0.5, 0.75], accuracy=100, direct_limit=0, bracket_limit=10)
    for p in (0.25, 0.5, 0.75):
        assert math.isclose(q["a"][p], np.quantile(a, p), rel_tol=1e-12, abs_tol=1e-12)


def test_union_by_name_and_sorted_preview(spark):
    from airshed.operators.timeseries import sort_panel, union_sources

    a = spark.createDataFrame([("B", 2.0)], "site string, pm25 double")
    b = spark.createDataFrame([(1.0, "A", 3.0)], "rh double, site string, pm25 double")
    u = union_sources([a, b])
    assert sorted(u.columns) == ["pm25", "rh", "site"]
    rows = sort_panel(u, ["site"], limit=1).collect()
    assert [(r.site, r.pm25, r.rh) for r in rows] == [("A", 3.0, 1.0)]


def test_event_csv_binds_columns_by_name(spark, scratch):
    import os

    from airshed.sources.fires import read_event_csv, typed_detections

    # Made-up detections in a reordered export.
    with open(os.path.join(scratch, "fires.csv"), "w") as f:
        f.write("acq_time,frp,longitude,latitude,acq_date,confidence,daynight,satellite,bright_ti4\n")
        f.write("130,12.5,77.1,28.7,2024-11-02,h,D,N,330.1\n")
        f.write("2359,,76.0,30.2,2024-12-31,n,N,N,301.0\n")
    df = typed_detections(read_event_csv(spark, os.path.join(scratch, "fires.csv")))
    got = sorted((r.acq_date.isoformat(), r.month, r.acq_hour, r.latitude, r.frp) for r in df.collect())
    assert got == [("2024-11-02", 11, 1, 28.7, 12.5), ("2024-12-31", 12, 23, 30.2, None)]
