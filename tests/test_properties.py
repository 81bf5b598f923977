"""Jobs whose result is a property rather than a fixed table: rank bounds, shares, label formats."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from airshed.columns import MEASURES
from airshed.plans import satellite, stations
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.01")


def _rank_ok(values: np.ndarray, q: float, target_rank: int) -> bool:
    vals = np.sort(values)
    n = len(vals)
    lo = np.searchsorted(vals, q, side="left") + 1
    hi = np.searchsorted(vals, q, side="right")
    if hi < lo:
        return False
    # Some rank of the value's run of ties must lie within 1% of n of the target.
    return lo - 0.01 * n <= target_rank <= hi + 0.01 * n


def test_approx_global_medians_within_one_percent_rank(spark, sf01):
    got = {r.measure: r for r in stations.approx_global_medians(spark, sf01).collect()}
    panel = stations.site_median_impute(spark, sf01).toPandas()
    for m in MEASURES:
        vals = panel[m].dropna().to_numpy()
        if len(vals) == 0:
            assert m not in got
            continue
        r = got[m]
        assert r.n == len(vals) and r.approx_median in set(vals)
        assert _rank_ok(vals, r.approx_median, math.ceil(len(vals) / 2))


def test_approx_site_quartiles_within_one_percent_rank(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "readings.parquet")).select("site", "pm25").toPandas()
    raw = raw[raw.pm25.notna()]
    for r in stations.approx_site_pm25_quartiles(spark, sf01).collect():
        vals = raw[raw.site == r.site].pm25.to_numpy()
        assert r.n == len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, math.ceil(p * len(vals)))


def test_split_share_and_seed(spark, sf01):
    a = satellite.train_test_split(spark, sf01)
    rows = a.collect()
    share = sum(r.is_test for r in rows) / len(rows)
    assert len(rows) >= 200 and 0.15 <= share <= 0.25
    b = {(r.site, r.month): r.is_test for r in satellite.train_test_split(spark, sf01, seed=43).collect()}
    assert b != {(r.site, r.month): r.is_test for r in rows}


def test_marker_labels_match_python_formatting(spark, sf01):
    monthly = {(r.site, r.month): r for r in stations.observed_monthly_aqi(spark, sf01).collect()}
    markers = stations.aqi_map_markers(spark, sf01).collect()
    assert markers and {r.month for r in markers} <= {1, 6, 10, 12}
    for m in markers:
        src = monthly[(m.site, m.month)]
        assert m.label == (f"City: {m.site}<br>AQI: {src.aqi:.1f}<br>Category: {src.aqi_category}"
                           f"<br>PM2.5: {src.pm25:.1f}")
    expected = [k for k, r in monthly.items() if k[1] in (1, 6, 10, 12) and r.lat is not None and r.pm25 is not None]
    assert len(markers) == len(expected)


def test_hcho_marker_labels_six_decimals(spark, sf01):
    from airshed.plans import fires

    for r in fires.hcho_magnitude_markers(spark, sf01).collect():
        if r.mean_hcho is None:
            assert r.label is None
        else:
            assert r.label == f"{r.site}<br>Mean HCHO={r.mean_hcho:.6f}"
            assert math.isclose(r.radius, r.mean_hcho * 100000.0)


def test_scenario_alignment_counts_given_values(spark, sf01):
    rows = satellite.scenario_feature_rows(spark, sf01).collect()
    raw = {r.scenario_id: r for r in spark.read.parquet(os.path.join(sf01, "scenarios.parquet")).collect()}
    from airshed.columns import MONTHLY_FEATURES

    for r in rows:
        src = raw[r.scenario_id]
        assert len(r.features) == 19
        assert r.n_given == sum(src[f] is not None for f in MONTHLY_FEATURES)
        assert all((src[f] if src[f] is not None else 0.0) == v or (v != v) for f, v in zip(MONTHLY_FEATURES, r.features))


def test_strict_attach_coordinates_names_unknown_sites(spark, sf01):
    from airshed.operators.spatial import attach_coordinates

    sites = spark.read.parquet(os.path.join(sf01, "sites.parquet"))
    rows = spark.createDataFrame([("nowhere-made-up",)], "site string")
    with pytest.raises(ValueError, match="nowhere-made-up"):
        attach_coordinates(rows, sites, strict=True)
