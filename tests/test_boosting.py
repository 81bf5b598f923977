"""Histogram boosting: splits against plain loops, learning, missing values, reloading and array sums."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators import boosting
from airshed.operators.boosting import BoostedTrees, BoostingConfig, best_splits, fit_boosted
from airshed.operators.ml import learner_partitions, regression_metrics, split_flags
from airshed.operators.sums import tree_sum
from airshed.plans import models


def test_best_split_of_every_node():
    rng = np.random.default_rng(3)
    bins, node, residual = rng.integers(0, 8, (300, 3)), rng.integers(0, 2, 300), rng.normal(size=300)
    sums = np.zeros((3, 2, 2, 8))
    for b, n, r in zip(bins, node, residual):
        for f in range(3):
            sums[f, :, n, b[f]] += r, 1
    cfg = BoostingConfig(least_rows=20)
    feature, highest, gained, leaves = best_splits(sums, np.array([True, False, True]), cfg)

    def score(part):
        return part.sum() ** 2 / (len(part) + 1)

    for n in range(2):
        best = (0.0, None)
        for f in (0, 2):
            for edge in range(7):
                left, right = (residual[(node == n) & s] for s in (bins[:, f] <= edge, bins[:, f] > edge))
                if min(len(left), len(right)) >= 20:
                    gain = score(left) + score(right) - score(residual[node == n])
                    best = max(best, (gain, (f, edge, left.sum() / (len(left) + 1), right.sum() / (len(right) + 1))))
        assert gained[n] == pytest.approx(best[0])
        assert (feature[n], highest[n]) == best[1][:2]
        assert leaves[2 * n:2 * n + 2] == pytest.approx(best[1][2:])


def test_learns_and_reloads(spark, scratch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = 30 + 10 * (x[:, 0] > 0.3) + 6 * x[:, 1] ** 2 + rng.normal(size=4000)
    rows = [(i, float(a) if i % 9 else None, float(b), float("nan") if i % 50 == 0 else float(c), float(t))
            for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = split_flags(spark.createDataFrame(rows, "key int, a double, b double, c double, y double"), ["key"])
    model = fit_boosted(df.where("NOT is_test"), ["a", "b", "c"], "y", ["key"], BoostingConfig(trees=40, depth=4, rate=0.2))
    scored = model.predict(df, "pred")
    assert regression_metrics(scored.where("is_test"), "y", "pred").first().r2 > 0.8
    a, b, c = model.importances()
    assert c < 0.05 < min(a, b) and a + b + c == pytest.approx(1)
    model.save(spark, scratch)
    assert scored.exceptAll(BoostedTrees.load(spark, scratch).predict(df, "pred")).isEmpty()


def test_rows_are_shared_out_as_they_grow(spark, monkeypatch):
    assert [learner_partitions(n) for n in (0, 10_000, 160_000, 10 ** 6, 10 ** 9)] == [1, 1, 4, 10, 317]
    seen = []
    add_up = boosting.tree_sum
    monkeypatch.setattr(boosting, "tree_sum", lambda sums, parts: seen.append(sums.count()) or add_up(sums, parts))
    df = spark.range(40_000).select("id", (F.col("id") % 100).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("y"))
    fit_boosted(df, ["a"], "y", ["id"], BoostingConfig(trees=1, depth=1))
    assert seen == [2]


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], "key int, a double, y double")
    model = fit_boosted(none, ["a"], "y", ["key"])
    assert model.trees == [] and model.importances() == [0.0]
    same = spark.createDataFrame([(i, 1.0, 5.0) for i in range(50)], "key int, a double, y double")
    scored = fit_boosted(same, ["a"], "y", ["key"]).predict(same, "pred")
    assert {r.pred for r in scored.collect()} == {5.0}


def test_arrays_are_summed_over_many_partitions(spark):
    arrays = spark.range(300, numPartitions=40).select(F.unhex(F.lit(np.array([1.0, 2.0]).tobytes().hex())).alias("sums"))
    assert tree_sum(arrays, 40).tolist() == [300.0, 600.0]


def test_daily_model_explains_held_out_days(spark, sf01, scratch):
    scored = models.daily_boosted_model(spark, sf01, out=scratch)
    metrics = spark.read.parquet(os.path.join(scratch, "boosted_metrics")).first()
    assert metrics.r2 >= 0.5 and metrics.mae < metrics.baseline_mae
    assert scored.where("pred_pm25 IS NULL").isEmpty()
