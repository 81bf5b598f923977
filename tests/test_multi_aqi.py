"""The index of seven pollutants against plain loops over the readings."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from airshed.functions.aqi import INDEX_STEPS, POLLUTANT_STEPS
from airshed.plans.multi_aqi import multi_pollutant_aqi
from airshed.plans.stations import daily_site_means
from airshed.sources.tables import DataSet


def plain_index(pollutant, c):
    if c is None:
        return None
    steps = POLLUTANT_STEPS[pollutant]
    k = min(max(int(np.searchsorted(steps, c)) - 1, 0), 4)
    slope = (INDEX_STEPS[k + 1] - INDEX_STEPS[k]) / (steps[k + 1] - steps[k])
    return min(500.0, INDEX_STEPS[k] + (c - steps[k]) * slope)


def test_all_site_days(spark, sf001):
    hours = defaultdict(list)
    for r in DataSet(spark, sf001).readings.select("site", "ts", "co", "ozone").collect():
        for p in ("co", "ozone"):
            if r[p] is not None and not math.isnan(r[p]):
                hours[p, r.site, r.ts.replace(minute=0)].append(r[p])
    expected = {}
    for d in daily_site_means(spark, sf001).collect():
        own = {p: plain_index(p, d[p]) for p in POLLUTANT_STEPS if p not in ("co", "ozone")}
        for p in ("co", "ozone"):
            means = []
            for end in range(1, 25):
                at = dt.datetime.combine(d.date, dt.time()) + dt.timedelta(hours=end)
                held = [v for back in range(1, 9) for v in hours.get((p, d.site, at - dt.timedelta(hours=back)), [])]
                means += [sum(held) / len(held)] if held else []
            own[p] = plain_index(p, max(means)) if means else None
        expected[d.site, d.date] = own
    got = multi_pollutant_aqi(spark, sf001).collect()
    assert {(r.site, r.date) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        own = expected[r.site, r.date]
        for p, index in own.items():
            assert r[f"aqi_{p}"] == index or r[f"aqi_{p}"] == pytest.approx(index)
        known = [r[f"aqi_{p}"] for p in POLLUTANT_STEPS if r[f"aqi_{p}"] is not None]
        assert r.aqi == max(known, default=None)
        assert (r.main_pollutant is None) == (not known) and (not known or r[f"aqi_{r.main_pollutant}"] == r.aqi)
