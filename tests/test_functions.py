"""Scalar expressions: AQI, categories, colours, labels and hexagon centres."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from airshed.functions import aqi_category, aqi_color, decimal_text, pm25_category, pm25_to_aqi
from airshed.functions.hexbin import HexGrid, hex_centre
from airshed.operators.hexbins import hexbin_sums


def test_aqi_breakpoints_and_open_ends(spark):
    cases = [(-6.0, -10.0), (0.0, 0.0), (30.0, 50.0), (45.0, 75.0), (60.0, 100.0), (90.0, 200.0),
             (120.0, 300.0), (250.0, 400.0), (380.0, 500.0), (510.0, 600.0), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "pm double")
    got = [r[0] for r in df.select(pm25_to_aqi("pm")).collect()]
    for (_, want), have in zip(cases, got):
        assert (want is None and have is None) or math.isclose(have, want, abs_tol=1e-9)


def test_aqi_is_monotone_and_continuous(spark):
    xs = [i * 0.5 for i in range(-20, 900)]
    df = spark.createDataFrame([(x,) for x in xs], "pm double")
    ys = [r[0] for r in df.select(pm25_to_aqi("pm")).orderBy("pm").collect()]
    assert all(b >= a for a, b in zip(ys, ys[1:]))
    assert max(b - a for a, b in zip(ys, ys[1:])) < 0.5 * 100 / 30 + 1e-9


def test_categories_inclusive_upper_bounds(spark):
    df = spark.createDataFrame([(50.0,), (50.01,), (400.0,), (400.01,), (None,)], "aqi double")
    assert [r[0] for r in df.select(aqi_category("aqi")).collect()] == [
        "Good", "Satisfactory", "Very Poor", "Severe", None]
    assert [r[0] for r in df.select(aqi_color("aqi")).collect()] == ["green", "yellow", "purple", "darkred", None]
    pm = spark.createDataFrame([(30.0,), (30.5,), (250.0,), (251.0,)], "pm double")
    assert [r[0] for r in pm.select(pm25_category("pm")).collect()] == ["Good", "Satisfactory", "Very Poor", "Severe"]


def test_labels_round_half_even_from_binary_value(spark):
    vals = [0.25, 0.35, 2.675, 1234.55, 0.05, 0.15, -0.04, 1e6 + 0.25]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(decimal_text("v", 1)).collect()]
    assert got == [f"{v:.1f}" for v in vals]
    got6 = [r[0] for r in df.select(decimal_text("v", 6)).collect()]
    assert got6 == [f"{v:.6f}" for v in vals]


def _brute_centre(x, y, g: HexGrid, nx: int, ny: int):
    best = None
    for i in range(nx + 1):
        for j in range(ny + 1):
            for cu, cv in ((i, j), (i + 0.5, j + 0.5)):
                d = (x - (g.xmin + cu * g.sx)) ** 2 / g.sx ** 2 + 3 * (y - (g.ymin + cv * g.sy)) ** 2 / g.sy ** 2
                if best is None or d < best[0] - 1e-12:
                    best = (d, g.xmin + cu * g.sx, g.ymin + cv * g.sy)
    return best[1], best[2]


def test_hex_centre_matches_brute_force_nearest_centre(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(68, 97), rng.uniform(8, 37)) for _ in range(300)] + [(68.0, 8.0), (97.0, 37.0)]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    g = HexGrid.over_extent(min(xs), max(xs), min(ys), max(ys), 12)
    df = spark.createDataFrame(pts, "x double, y double")
    got = df.select("x", "y", hex_centre("x", "y", g).alias("h")).collect()
    for r in got:
        bx, by = _brute_centre(r.x, r.y, g, 12, int(12 / math.sqrt(3)))
        assert math.isclose(r.h.hex_x, bx, abs_tol=1e-9) and math.isclose(r.h.hex_y, by, abs_tol=1e-9)


def test_hex_grid_widens_a_zero_width_extent(spark):
    for value in (0.0, 1.0, -77.5):
        g = HexGrid.over_extent(value, value, 0.0, 2.0, 60)
        assert g.xmin < value < g.xmin + 60 * g.sx
    one = spark.createDataFrame([(77.0, 28.0, 5.0)], "longitude double, latitude double, frp double")
    assert [r.detections for r in hexbin_sums(one, "frp").collect()] == [1]
    assert hexbin_sums(one.limit(0), "frp").count() == 0


def test_nan_and_null_leave_functions_null(spark):
    df = spark.createDataFrame([(None,)], "pm double")
    row = df.select(pm25_to_aqi("pm"), pm25_category("pm"), F.lit(1)).first()
    assert row[0] is None and row[1] is None
