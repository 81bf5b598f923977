"""Learned models beat the mean predictor, and saved models score identically after reloading."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from airshed.operators.ml import fit_forest, mean_baseline_mae, regression_metrics, split_flags
from airshed.operators.network import (
    NetworkConfig, NetworkModel, fit_network, forward, predict, scaled_features,
)
from airshed.plans import network
from airshed.sources.tables import DataSet
from tests.conftest import data_root


def _planted(spark, n=600, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 40 + 12 * x[:, 0] - 7 * x[:, 1] + rng.normal(scale=2.0, size=n)
    rows = [(f"k{i}", *map(float, x[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "key string, a double, b double, c double, pm25 double")


def test_forest_beats_mean_on_planted_signal(spark):
    df = split_flags(_planted(spark), ["key"])
    train, test = df.where(~F.col("is_test")), df.where("is_test")
    model = fit_forest(train, ["a", "b", "c"], "pm25", trees=30, max_depth=6)
    m = regression_metrics(model.transform(test), "pm25", "pred_pm25").first()
    assert m.mae < mean_baseline_mae(train, test, "pm25") and m.r2 > 0.8


def test_network_learns_planted_signal_on_several_shards(spark):
    df = split_flags(_planted(spark), ["key"])
    model = NetworkModel(params=[], features=["a", "b", "c"], means=[0.0] * 3, scales=[1.0] * 3,
                         target_mean=40.0, target_scale=14.0)
    train = df.where(~F.col("is_test"))
    data = scaled_features(train, model).select(
        "key", "x", ((F.col("pm25") - 40.0) / 14.0).alias("y"), F.lit(False).alias("is_val"))
    cfg = NetworkConfig(hidden=(16, 8), epochs=40, local_epochs=10, batch_size=16, learning_rate=3e-3)
    for shards in (1, 3):
        model.params, hist = fit_network(spark, data.repartition(shards, "key").cache(), 3, cfg, 14.0)
        assert len(hist) == 40 and hist[-1]["loss"] < hist[0]["loss"]
        scored = predict(df.where("is_test"), model)
        m = regression_metrics(scored, "pm25", "pred_pm25").first()
        assert m.r2 > 0.9


def test_forward_of_fixed_weights(spark):
    params = [np.array([[1.0, -1.0]]), np.array([0.0, 0.5]), np.array([[2.0], [3.0]]), np.array([1.0])]
    x = np.array([[1.0], [-2.0]])
    assert forward(params, x).tolist() == [3.0, 8.5]


def test_monthly_network_quality_and_reload(spark):
    root = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="run-")
    cfg = NetworkConfig(epochs=60, local_epochs=20)
    scored = network.surface_pm25_network_aqi(spark, root, out=out, cfg=cfg)
    assert scored.columns == ["site", "month", "pm25", "pred_pm25", "error", "aqi", "aqi_category", "lat", "lon",
                              "is_test"]
    metrics = spark.read.parquet(os.path.join(out, "metrics")).first()
    assert metrics.mae < metrics.baseline_mae
    model = network.load_network(spark, os.path.join(out, "model"))
    monthly = scored.select("site", "month").join(
        split_flags(network.monthly_training(DataSet(spark, root)), ["site", "month"], 42, 0.2), ["site", "month"])
    again = network.score_monthly(monthly, model, DataSet(spark, root).sites)
    assert again.exceptAll(scored).isEmpty()
    row = scored.where("pred_pm25 is not null").first()
    assert math.isclose(row.error, row.pred_pm25 - row.pm25)
