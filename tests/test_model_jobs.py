"""The daily model jobs write their side outputs and score every complete day (small settings)."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from airshed.columns import DAILY_FEATURES
from airshed.operators import ml
from airshed.operators.boosting import BoostingConfig
from airshed.operators.network import NetworkConfig
from airshed.plans import features, models, network
from airshed.sources.tables import DataSet
from tests.conftest import data_root


def test_forest_and_boosted_jobs(spark):
    root = os.path.join(data_root(), "sf0.001")
    complete = features.complete_case_matrix(spark, root).count()
    out = tempfile.mkdtemp(prefix="run-")
    forest = models.daily_forest_model(spark, root, out=out, trees=12, small_trees=6)
    assert forest.columns == ["site", "date", "pm25", "pred_pm25", "is_test"]
    assert forest.count() == complete and forest.where(F.col("pred_pm25").isNull()).count() == 0
    for name in ("forest_metrics", "forest_9_features_metrics", "forest_12_features_metrics", "forest_model"):
        assert os.path.exists(os.path.join(out, name))
    imp = spark.read.parquet(os.path.join(out, "forest_importance")).orderBy("rank").collect()
    assert len(imp) == 15 and all(a.importance >= b.importance for a, b in zip(imp, imp[1:]))
    boosted = models.daily_boosted_model(spark, root, out=out, cfg=BoostingConfig(trees=5))
    assert boosted.count() == complete
    imp = spark.read.parquet(os.path.join(out, "boosted_importance")).collect()
    assert sorted(r.feature for r in imp) == sorted(DAILY_FEATURES)
    heat = spark.read.parquet(os.path.join(out, "heat_points"))
    assert heat.columns == ["site", "lat", "lon", "weight"] and heat.count() > 0
    assert set(spark.read.parquet(os.path.join(out, "site_predictions")).columns) == {
        "site", "mean_pred_pm25", "category"}


def test_training_rows_are_shared_out(spark, sf001, monkeypatch):
    monkeypatch.setattr(ml, "ROWS_OF_ONE_TASK", 100)
    rows = models.model_rows(DataSet(spark, sf001))
    assert rows.rdd.getNumPartitions() == ml.learner_partitions(rows.count()) > 3


def _data_without_autumn(spark, scratch):
    """A data set whose readings end in August, and a function that delivers the rest."""
    source, root = os.path.join(data_root(), "sf0.001"), os.path.join(scratch, "data")
    os.makedirs(root)
    for name in ("sites", "reanalysis", "fire_detections", "sat_rows", "sat_grids", "scenarios"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    readings = DataSet(spark, source).readings
    path = os.path.join(root, "readings.parquet")
    readings.where("month(ts) < 9").write.parquet(path)
    return root, lambda: readings.where("month(ts) >= 9").write.mode("append").parquet(path)


def test_saved_tree_models_follow_the_data(spark, scratch):
    root, deliver_autumn = _data_without_autumn(spark, scratch)
    first = models.feature_importance(spark, root, trees=4, max_depth=3, cfg=BoostingConfig(trees=3)).collect()
    assert [r["rank"] for r in first] == [*range(1, 16), *range(1, 21)]
    assert models.feature_importance(spark, root, trees=9, max_depth=3, cfg=BoostingConfig(trees=9)).collect() == first
    markers = models.predicted_pm25_markers(spark, root, cfg=BoostingConfig(trees=3))
    assert markers.columns == ["site", "lat", "lon", "mean_pred", "category", "color", "label"]
    for r in markers.collect():
        assert r["label"] == f"<b>{r['site']}</b><br>PM2.5: {r['mean_pred']:.1f}<br>AQI: {r['category']}"
    deliver_autumn()
    assert models.feature_importance(spark, root, trees=4, max_depth=3, cfg=BoostingConfig(trees=3)).collect() != first


def test_saved_network_follows_the_data(spark, scratch):
    root, deliver_autumn = _data_without_autumn(spark, scratch)
    cfg = NetworkConfig(epochs=20)
    history = network.network_training_history(spark, root, cfg)
    assert history.count() > 0 and history.where("loss IS NULL OR val_loss IS NULL").isEmpty()
    scenarios = sorted(map(tuple, network.score_scenarios(spark, root, cfg).collect()))
    assert len(scenarios) == DataSet(spark, root).scenarios.count()
    first = network.model_reload_scoring(spark, root, cfg)
    assert first.where("pred_pm25 IS NULL").isEmpty()
    deliver_autumn()
    assert sorted(map(tuple, network.score_scenarios(spark, root, cfg).collect())) != scenarios


def test_next_day_forecast_holds_out_whole_sites(spark, scratch):
    root = os.path.join(data_root(), "sf0.01")
    got = models.pm25_forecast_next_day(spark, root, out=scratch, trees=20)
    assert got.columns == ["site", "date", "target_date", "pm25", "actual", "pred_pm25", "is_test"]
    assert got.where("pred_pm25 IS NULL OR is_test IS NULL").isEmpty()
    per_site = got.groupBy("site").agg(F.count_distinct("is_test").alias("n"), F.max("is_test").alias("t")).collect()
    assert all(r["n"] == 1 for r in per_site) and 0.1 <= sum(r["t"] for r in per_site) / len(per_site) <= 0.3
    m = {r["method"]: r for r in spark.read.parquet(os.path.join(scratch, "metrics")).collect()}
    assert m["forest"]["r2"] >= 0.3 and m["forest"]["mae"] <= 1.15 * m["repeat the day"]["mae"]
