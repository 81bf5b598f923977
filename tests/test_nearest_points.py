"""Nearest points against comparing every pair, around the date line and the poles."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

from airshed.operators.spatial import nearest_points
from airshed.plans.satellite import nearest_no2_points, parse_geo_points
from airshed.sources.tables import DataSet


def apart(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def plain(sites, points, k):
    """(site, month, rank, name) and distances by sorting all points of every month."""
    by_month = defaultdict(list)
    for name, month, lat, lon in points:
        by_month[month].append((name, lat, lon))
    out = {}
    for site, lat, lon in sites:
        for month, there in by_month.items():
            near = sorted((round(apart(lat, lon, a, b), 6), n) for n, a, b in there)[:k]
            out |= {(site, month, i): (n, d) for i, (d, n) in enumerate(near, 1)}
    return out


def check(got, expected):
    assert {(r.site, r.month, r["rank"]): r.system_index for r in got} == {k: n for k, (n, _) in expected.items()}
    assert all(abs(r.distance_km - expected[r.site, r.month, r["rank"]][1]) < 1e-5 for r in got)


def test_sphere(spark):
    rng = random.Random(3)
    sites = [("line", 1.0, 179.9), ("west", -1.0, -179.95), ("pole", 89.9, 10.0), ("south", -90.0, 0.0), ("mid", 20.0, 75.0)]
    points = [(f"p{i}", i % 3, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(400)]
    points += [(f"n{i}", 1, rng.uniform(-2, 2), rng.choice([-1, 1]) * rng.uniform(179, 180)) for i in range(40)]
    points += [("same b", 2, 20.1, 75.0), ("same a", 2, 20.1, 75.0), ("only", 7, 0.0, 0.0)]
    got = nearest_points(spark.createDataFrame(sites, "site string, lat double, lon double"),
                         spark.createDataFrame(points, "system_index string, month int, latitude double, longitude double"),
                         4, "month", "system_index")
    check(got.collect(), plain(sites, points, 4))


def test_stations_and_sample_points(spark, sf01, scratch):
    ds = DataSet(spark, sf01)
    points = [(p.system_index, p.month, p.lat, p.lon) for p in parse_geo_points(spark, sf01, os.path.join(scratch, "p")).collect()
              if p.lon is not None and abs(p.lat) <= 90 and p.no2_column is not None and not math.isnan(p.no2_column)]
    got = nearest_no2_points(spark, sf01, out=os.path.join(scratch, "n"))
    assert got.columns == ["site", "month", "rank", "system_index", "distance_km", "no2_column", "station_no2"]
    check(got.collect(), plain([(s.site, s.lat, s.lon) for s in ds.sites.collect()], points, 5))
    agreement = spark.read.parquet(os.path.join(scratch, "n", "agreement")).collect()
    assert {r.month for r in agreement} == {p[1] for p in points}


def test_no_points(spark):
    none = spark.createDataFrame([], "system_index string, month int, latitude double, longitude double")
    sites = spark.createDataFrame([("a", 1.0, 1.0)], "site string, lat double, lon double")
    assert nearest_points(sites, none, 5, "month", "system_index").isEmpty()
