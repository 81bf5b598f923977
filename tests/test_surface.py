"""The pixel map: its rows and station means against plain loops, and what it learns from."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

from airshed.operators.boosting import BoostingConfig
from airshed.plans import stations, surface
from airshed.sources.tables import DataSet


def plain_pixels(ds):
    """The values of every (month, row, col) by pollutant, for pixels that have all four."""
    found = defaultdict(dict)
    for r in ds.sat_rows.where("band = 1").collect():
        variable, month = re.search(r"([^/]+)/[^/]*Month_(\d+)", r.source_path).groups()
        for i, v in enumerate(r.pixel_values):
            if v is not None and not math.isnan(v):
                found[int(month), r.row, r.col0 + i][variable] = v
    return {k for k, v in found.items() if len(v) == 4}


def test_rows_and_learning(spark, sf01, scratch, monkeypatch):
    learned_from = []
    fit = surface.fit_boosted
    monkeypatch.setattr(surface, "fit_boosted", lambda train, *more: learned_from.append(
        {(r.row, r.col) for r in train.select("row", "col").collect()}) or fit(train, *more))
    rows = surface.gridded_surface_aqi(spark, sf01, out=scratch).collect()
    ds = DataSet(spark, sf01)
    assert {(r.month, r.row, r.col) for r in rows} == plain_pixels(ds) and len(rows) == len(plain_pixels(ds))

    grid = ds.sat_grids.first()
    place = {s.site: (math.floor((s.lat - grid.y0) / grid.dy), math.floor((s.lon - grid.x0) / grid.dx))
             for s in ds.sites.collect()}
    means = defaultdict(list)
    for m in stations.monthly_site_means(spark, sf01).collect():
        if m.site in place and m.pm25 is not None:
            means[(m.month, *place[m.site])].append(m.pm25)
    for r in rows:
        here = means.get((r.month, r.row, r.col))
        assert (r.station_pm25 is None) == (here is None) == (r.is_test is None)
        assert here is None or math.isclose(r.station_pm25, sum(here) / len(here))
        assert r.pred_pm25 is not None and r.aqi <= 500
        assert math.isclose(r.lat, grid.y0 + (r.row + 0.5) * grid.dy)

    held_out = {(r.row, r.col) for r in rows if r.is_test}
    trained = {(r.row, r.col) for r in rows if r.is_test is False}
    assert not held_out & trained and learned_from == [trained]
    assert 0.1 < len(held_out) / len(held_out | trained) < 0.35
    known = [r for r in rows if r.station_pm25 is not None]
    mean = sum(r.station_pm25 for r in known) / len(known)
    assert (sum(abs(r.pred_pm25 - r.station_pm25) for r in known) < sum(abs(mean - r.station_pm25) for r in known))
    errors = spark.read.parquet(os.path.join(scratch, "metrics")).first()
    assert errors.n == sum(r.is_test is True for r in rows) and errors.mae < errors.baseline_mae


def test_no_stations(spark, sf001, scratch, monkeypatch):
    none = spark.createDataFrame([], "month int, row int, col int, station_pm25 double")
    monkeypatch.setattr(surface, "station_pixels", lambda ds: none)
    rows = surface.gridded_surface_aqi(spark, sf001, scratch, BoostingConfig(trees=2)).collect()
    assert rows and all(r.pred_pm25 == 0 and r.is_test is None for r in rows)
