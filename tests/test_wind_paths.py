"""The air's way back, followed point by point in plain Python, and the fires around it."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from airshed.operators.spatial import axis_snapper, nearest_axis_value
from airshed.plans import fires, wind_paths
from airshed.sources.tables import DataSet
from tests.test_nearest_points import apart

RADIUS = 6371000


def plain_path(date, lat, lon, wind, lats, lons, hours=72):
    time = dt.datetime(date.year, date.month, date.day, 12)
    for back in range(0, hours + 1, 12):
        yield back, lat, lon, time
        node = min(lats, key=lambda v: (abs(v - lat), -v)), min(lons, key=lambda v: (abs(v - lon), -v))
        if (time, *node) not in wind:
            return
        u, v = wind[time, *node]
        lat, lon = (lat - math.degrees(v * 43200 / RADIUS),
                    lon - math.degrees(u * 43200 / (RADIUS * math.cos(math.radians(lat)))))
        time -= dt.timedelta(hours=12)


def test_ways_and_fires_equal_plain_ones(spark, sf001, scratch):
    got = wind_paths.upwind_fire_paths(spark, sf001, scratch)
    assert got.dtypes == [("site", "string"), ("date", "date"), ("hours_back", "int"), ("lat", "double"),
                          ("lon", "double"), ("fires", "bigint"), ("total_frp", "double")]
    rows = {(r.site, r.date, r.hours_back): r for r in got.collect()}
    assert len(rows) == got.count()
    ds = DataSet(spark, sf001)
    wind = {(r.valid_time, r.latitude, r.longitude): (r.u10, r.v10) for r in ds.reanalysis.collect()}
    lats, lons = {k[1] for k in wind}, {k[2] for k in wind}
    burning = {}
    for f in ds.fire_detections.collect():
        burning.setdefault(f.acq_date, []).append(f)
    place = {s.site: (s.lat, s.lon) for s in ds.sites.collect()}
    days = {(r.site, r.date) for r in ds.readings.select("site", F.to_date("ts").alias("date")).distinct().collect()}
    seen = 0
    for site, date in days:
        if site not in place:
            continue
        for back, lat, lon, time in plain_path(date, *place[site], wind, lats, lons):
            r = rows[site, date, back]
            seen += 1
            assert math.isclose(r.lat, lat, abs_tol=1e-9) and math.isclose(r.lon, lon, abs_tol=1e-9)
            near = [f for f in burning.get(time.date(), []) if apart(lat, lon, f.latitude, f.longitude) <= 100]
            power = sum(f.frp for f in near if f.frp is not None and not math.isnan(f.frp))
            assert r.fires == len(near) and math.isclose(r.total_frp, power, abs_tol=1e-6)
    assert seen == len(rows) and any(r.fires for r in rows.values())

    here = {(r.site, r.date): (r.fires, r.total_frp) for r in fires.regional_fire_exposure(spark, sf001).collect()}
    assert all(r.fires == here[k[:2]][0] and math.isclose(r.total_frp, here[k[:2]][1], abs_tol=1e-6)
               for k, r in rows.items() if k[2] == 0)
    assert spark.read.parquet(os.path.join(scratch, "paths")).agg(F.sum("fires")).first()[0] == sum(
        r.fires for r in rows.values())


def test_a_way_ends_where_the_weather_is_missing(spark):
    noon = dt.datetime(2024, 3, 2, 12)
    weather = spark.createDataFrame([(noon, 10.0, 70.0, 5.0, 0.0)],
                                    "valid_time timestamp_ntz, latitude double, longitude double, u10 double, v10 double")
    starts = spark.createDataFrame([("a", noon.date(), 11.0, 71.0), ("b", noon.date() + dt.timedelta(1), 11.0, 71.0)],
                                   "site string, date date, lat double, lon double")
    got = sorted((r.site, r.hours_back) for r in wind_paths.paths_back(starts, weather, 72).collect())
    assert got == [("a", 0), ("a", 12), ("b", 0)]
    assert {r.hours_back for r in wind_paths.paths_back(starts, weather.where("false"), 24).collect()} == {0}


def test_snapping_again_chooses_the_same_values(spark):
    axis = spark.createDataFrame([(v,) for v in (10.0, 11.0, 12.0, 15.0, 15.5, -3.0, 0.0)], "latitude double")
    points = spark.createDataFrame([(i, -5 + i / 4) for i in range(100)], "i int, lat double")
    expected = nearest_axis_value(points, ["i"], "lat", axis, "latitude", "node").select("i", "node").collect()
    got = axis_snapper(axis, "latitude")(points, "lat", "node").select("i", "node").collect()
    assert sorted(map(str, got)) == sorted(map(str, expected))
    nowhere = points.select("i", F.lit(None).cast("double").alias("lat"))
    assert axis_snapper(axis, "latitude")(nowhere, "lat", "node").where("node IS NOT NULL").isEmpty()
