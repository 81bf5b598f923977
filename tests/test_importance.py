"""Shuffled features: a planted one matters most, a constant one not at all; shards stay bounded."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from airshed.columns import MONTHLY_FEATURES
from airshed.operators.network import NetworkConfig, NetworkModel, shuffled_errors
from airshed.plans.network import network_feature_importance


def test_planted_features(spark):
    """The network here adds its first two inputs, so the second weighs twice the first."""
    model = NetworkModel([np.array([[1.0, -1.0], [2.0, -2.0], [5.0, -5.0]]), np.zeros(2), np.array([[1.0], [-1.0]]), np.zeros(1)],
                         ["a", "b", "same"], [0.0] * 3, [1.0] * 3, 0.0, 1.0)
    rng = np.random.default_rng(5)
    rows = [(i, *map(float, x), 3.0, float(x @ [1, 2] + 15)) for i, x in enumerate(rng.normal(size=(400, 2)))]
    df = spark.createDataFrame(rows, "key int, a double, b double, same double, y double")
    rmse, grown = shuffled_errors(df, model, "y", ["key"])
    assert abs(rmse) < 1e-9 and grown[2] == 0
    assert 1.1 < grown[0] < 1.7 and 2.3 < grown[1] < 3.3


def test_shards_grow_with_the_rows():
    cfg = NetworkConfig()
    assert [cfg.shards(n) for n in (1, 200, 5_000, 10 ** 6, 10 ** 9)] == [1, 3, 8, 50, 50_000]


def test_monthly_network(spark, sf01):
    got = network_feature_importance(spark, sf01, NetworkConfig(epochs=60, local_epochs=20)).orderBy("importance_rank").collect()
    assert sorted(r.feature for r in got) == sorted([*MONTHLY_FEATURES, "control"])
    assert [r.importance_rank for r in got] == list(range(1, 21)) and len({r.rmse for r in got}) == 1
    increases = {r.feature: r.rmse_increase for r in got}
    assert increases["control"] < 0.25 * max(increases.values())
    assert spark.createDataFrame(got).where(F.col("rmse_increase").isNull()).isEmpty()
