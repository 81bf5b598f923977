"""Correlation intervals against a plain bootstrap, and fires in pixels against plain loops."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from airshed.operators.bootstrap import correlation_intervals
from airshed.operators.raster import raster_cells
from airshed.plans.fires import fire_pollutant_correlation
from airshed.sources.tables import DataSet


def test_interval_of_a_plain_bootstrap(spark):
    rng = np.random.default_rng(8)
    unit = np.repeat(np.arange(200), 6)
    level = rng.normal(size=200)[unit]
    x, y = level + rng.normal(size=1200), 0.5 * level + rng.normal(size=1200)
    rows = [("a", int(u), float(p), float(q)) for u, p, q in zip(unit, x, y)]
    rows += [("constant", i, 1.0, float(i)) for i in range(9)] + [("one", 1, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, u int, x double, y double")
    got = {r.g: r for r in correlation_intervals(df, "g", ["u"], "x", "y").collect()}
    draws = []
    for _ in range(2000):
        chosen = (rng.integers(0, 200, 200)[:, None] * 6 + np.arange(6)).ravel()
        draws.append(np.corrcoef(x[chosen], y[chosen])[0, 1])
    assert got["a"].n_pairs == 1200 and got["a"].r == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert 0.01 < np.mean(np.array(draws) < got["a"].r_low) < 0.05
    assert 0.01 < np.mean(np.array(draws) > got["a"].r_high) < 0.05
    for name, n in (("constant", 9), ("one", 1)):
        assert tuple(got[name])[1:] == (n, None, None, None)
    again = correlation_intervals(df.repartition(5), "g", ["u"], "x", "y").where("g = 'a'").first()
    assert again.r_low == pytest.approx(got["a"].r_low)


def test_fires_in_the_same_pixel_and_month(spark, sf01):
    ds = DataSet(spark, sf01)
    grid = ds.sat_grids.first()
    fires = defaultdict(int)
    for f in ds.fire_detections.collect():
        fires[f.acq_date.month, math.floor((f.latitude - grid.y0) / grid.dy), math.floor((f.longitude - grid.x0) / grid.dx)] += 1
    pairs = defaultdict(list)
    for c in raster_cells(ds.sat_rows).where("value >= 0").collect():
        pairs[c.variable].append((c.value, fires[c.month, c.row, c.col]))
    got = {r.variable: r for r in fire_pollutant_correlation(spark, sf01).collect()}
    assert set(got) == set(pairs)
    for name, values in pairs.items():
        r = got[name]
        assert r.n_pairs == len(values) and r.r == pytest.approx(np.corrcoef(np.array(values).T)[0, 1])
        assert r.r_low < r.r < r.r_high
