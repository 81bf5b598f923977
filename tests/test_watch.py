"""Hotspots on delivery against plain statistics, in any order of deliveries."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict

import pytest

from airshed.operators.raster import raster_cells
from airshed.plans import watch
from airshed.sources.tables import DataSet


def plain(cells):
    """Scores of (month, row, col): value rows from the pixel's earlier valid months."""
    pixels = defaultdict(dict)
    for month, row, col, value in cells:
        if value is not None and value >= 0:
            pixels[row, col][month] = value
    out = {}
    for place, months in pixels.items():
        for month, value in months.items():
            old = [v for m, v in months.items() if m < month]
            spread = statistics.pstdev(old) if len(set(old)) > 1 else None
            out[month, *place] = (value, len(old), statistics.fmean(old) if old else None,
                                  (value - statistics.fmean(old)) / spread if spread else None)
    return out


def check(got, expected):
    assert {(r.month, r.row, r.col) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        for a, b in zip((r.value, r.n_before, r.mean_before, r.z), expected[r.month, r.row, r.col]):
            assert a == b or a == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_order_repeats_and_replacements(spark, scratch):
    months = {1: [1.0, 2.0, None, -1.0], 2: [3.0, 2.0, 0.0, 5.0], 4: [5.0, 2.0, 1.0, 5.0], 9: [90.0, 2.5, None, 7.0]}

    def deliver(out, order, replaced=()):
        for m in order:
            values = months[m] if m not in replaced else [9.0, None, 4.0, 4.0]
            watch.deliver_month(spark, out, m, spark.createDataFrame(
                [(0, c, v) for c, v in enumerate(values)], "row int, col int, value double"))
        return spark.read.parquet(os.path.join(out, "scored")).collect()

    expected = plain([(m, 0, c, v) for m, values in months.items() for c, v in enumerate(values)])
    assert expected[4, 0, 0][3] == 3
    check(deliver(os.path.join(scratch, "a"), [1, 2, 4, 9]), expected)
    check(deliver(os.path.join(scratch, "b"), [9, 2, 9, 1, 4]), expected)
    deliver(os.path.join(scratch, "c"), [1, 2, 4, 9], replaced=(2,))
    check(deliver(os.path.join(scratch, "c"), [2]), expected)
    annual = {r.col: (r.n_months, r["mean"]) for r in spark.read.parquet(os.path.join(scratch, "c", "annual")).collect()}
    assert annual[0] == pytest.approx((4, 24.75)) and annual[2] == pytest.approx((2, 0.5))
    hot = spark.read.parquet(os.path.join(scratch, "c", "hotspots")).collect()
    assert {(r.month, r.col) for r in hot} == {(m, c) for (m, _, c), v in expected.items() if v[3] and v[3] > 2}


def test_data_set(spark, sf001, scratch):
    cells = raster_cells(DataSet(spark, sf001).sat_rows, variable="HCHO").collect()
    check(watch.hcho_hotspot_watch(spark, sf001, scratch).collect(), plain([(c.month, c.row, c.col, c.value) for c in cells]))
