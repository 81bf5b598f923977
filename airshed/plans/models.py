"""Daily PM2.5 tree models: random forest and gradient-boosted trees.

Both train on the complete cases of the daily feature table, hold out about
20% of site-days by a seeded hash of (site, date), score every complete day,
and write their metrics, importances and fitted pipelines.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.columns import DAILY_FEATURES
from airshed.functions.aqi import pm25_category, pm25_color
from airshed.functions.values import decimal_text
from airshed.operators.boosting import BoostedTrees, BoostingConfig, fit_boosted
from airshed.operators.cleaning import complete_cases
from airshed.operators.layers import heat_points
from airshed.operators.ml import (
    deal_rows, fit_forest, forest_importances, hold_out_groups, importances, mean_baseline_mae, regression_metrics,
    split_flags,
)
from airshed.plans.features import daily_features
from airshed.plans.stations import daily_panel
from airshed.sources.tables import DataSet, files_mark, has_mark, set_mark
from airshed.workspace import job_dir, join_path, write_report

TARGET = "pm25"
SCORED_COLUMNS = ["site", "date", "pm25", "pred_pm25", "is_test"]

# The tables that the daily feature table is made from.
INPUTS = ["readings", "sites", "reanalysis", "fire_detections"]


def model_rows(ds: DataSet, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Complete-case daily rows with the held-out flag, computed once."""
    rows = complete_cases(daily_features(ds), [TARGET] + DAILY_FEATURES, ["site", "date"])
    rows = rows.withColumns({c: F.col(c).cast("double") for c in DAILY_FEATURES})
    return deal_rows(split_flags(rows, ["site", "date"], seed, test_fraction))


def _report(spark: SparkSession, out: str, name: str, scored: DataFrame, train: DataFrame) -> dict:
    test = scored.where(F.col("is_test"))
    m = regression_metrics(test, TARGET, "pred_pm25").first().asDict()
    m["baseline_mae"] = mean_baseline_mae(train, test, TARGET)
    write_report(spark, join_path(out, f"{name}_metrics"), [m],
                 "n bigint, r2 double, mae double, rmse double, baseline_mae double")
    return m


def _save_and_check(model: PipelineModel, path: str, rows: DataFrame, scored: DataFrame) -> None:
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(rows).select(*SCORED_COLUMNS)
    if not scored.select(*SCORED_COLUMNS).exceptAll(again).isEmpty():
        raise RuntimeError(f"model reloaded from {path} scores differently")


def daily_forest_model(spark: SparkSession, root: str, out: str | None = None, trees: int = 300,
                       max_depth: int = 8, small_trees: int = 200) -> DataFrame:
    """Random forest on the 20 daily features; also 200-tree forests on the first 9 and 12."""
    out = out or job_dir(spark, "daily_forest_model", root)
    data = files_mark(spark, root, INPUTS)
    rows = model_rows(DataSet(spark, root))
    train = rows.where(~F.col("is_test"))
    model = fit_forest(train, DAILY_FEATURES, TARGET, trees, max_depth)
    scored = model.transform(rows).select(*SCORED_COLUMNS)
    _report(spark, out, "forest", scored, train)
    importances(spark, forest_importances(model), DAILY_FEATURES, "forest", 15).write.mode("overwrite").parquet(
        join_path(out, "forest_importance"))
    _save_and_check(model, join_path(out, "forest_model"), rows, scored)
    set_mark(spark, join_path(out, "forest_model"), data)
    for k in (9, 12):
        small = fit_forest(train, DAILY_FEATURES[:k], TARGET, small_trees, max_depth)
        _report(spark, out, f"forest_{k}_features", small.transform(rows).select(*SCORED_COLUMNS), train)
    scored.write.mode("overwrite").parquet(join_path(out, "scored"))
    return spark.read.parquet(join_path(out, "scored"))


def daily_boosted_model(spark: SparkSession, root: str, out: str | None = None,
                        cfg: BoostingConfig = BoostingConfig()) -> DataFrame:
    """Gradient-boosted trees on the 20 daily features, with per-site summaries and heat points."""
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "daily_boosted_model", root)
    data = files_mark(spark, root, INPUTS)
    rows = model_rows(ds)
    train = rows.where(~F.col("is_test"))
    model = fit_boosted(train, DAILY_FEATURES, TARGET, ["site", "date"], cfg)
    path = join_path(out, "boosted_model")
    model.save(spark, path)
    set_mark(spark, path, data)
    model.predict(rows, "pred_pm25").select(*SCORED_COLUMNS).write.mode("overwrite").parquet(join_path(out, "scored"))
    scored = spark.read.parquet(join_path(out, "scored"))
    again = BoostedTrees.load(spark, path).predict(rows, "pred_pm25").select(*SCORED_COLUMNS)
    if not scored.exceptAll(again).isEmpty():
        raise RuntimeError(f"model reloaded from {path} scores differently")
    _report(spark, out, "boosted", scored, train)
    importances(spark, model.importances(), DAILY_FEATURES, "boosted").write.mode("overwrite").parquet(
        join_path(out, "boosted_importance"))
    site_means = scored.groupBy("site").agg(F.avg("pred_pm25").alias("mean_pred_pm25"))
    (site_means.withColumn("category", pm25_category("mean_pred_pm25"))
     .write.mode("overwrite").parquet(join_path(out, "site_predictions")))
    heat_points(scored.select("site", "pred_pm25"), ds.sites, "pred_pm25").write.mode("overwrite").parquet(
        join_path(out, "heat_points"))
    set_mark(spark, join_path(out, "scored"), data)
    return scored


def feature_importance(spark: SparkSession, root: str, trees: int = 300, max_depth: int = 8,
                       cfg: BoostingConfig = BoostingConfig()) -> DataFrame:
    """Forest importances (top 15) and boosted-tree importances (all 20), ranked per model.

    Reuses the models that the model jobs saved for this data, as a later run
    would, and fits (and saves) them when they are missing or the data changed.
    """
    data = files_mark(spark, root, INPUTS)
    forest = join_path(job_dir(spark, "daily_forest_model", root), "forest_model")
    boosted = join_path(job_dir(spark, "daily_boosted_model", root), "boosted_model")
    missing = [path for path in (forest, boosted) if not has_mark(spark, path, data)]
    if missing:
        train = model_rows(DataSet(spark, root)).where(~F.col("is_test"))
        if forest in missing:
            fit_forest(train, DAILY_FEATURES, TARGET, trees, max_depth).write().overwrite().save(forest)
        if boosted in missing:
            fit_boosted(train, DAILY_FEATURES, TARGET, ["site", "date"], cfg).save(spark, boosted)
        for path in missing:
            set_mark(spark, path, data)
    return importances(spark, forest_importances(PipelineModel.load(forest)), DAILY_FEATURES, "forest", 15).unionByName(
        importances(spark, BoostedTrees.load(spark, boosted).importances(), DAILY_FEATURES, "boosted"))


def site_markers(scored: DataFrame, sites: DataFrame) -> DataFrame:
    """One map marker per known site: its mean prediction, coloured by concentration, and a label."""
    means = scored.groupBy("site").agg(F.avg("pred_pm25").alias("mean_pred"))
    marked = means.join(sites.select("site", "lat", "lon"), "site").withColumn("category", pm25_category("mean_pred"))
    label = F.concat(F.lit("<b>"), "site", F.lit("</b><br>PM2.5: "), decimal_text("mean_pred", 1),
                     F.lit("<br>AQI: "), "category")
    return marked.select("site", "lat", "lon", "mean_pred", "category",
                         pm25_color("mean_pred").alias("color"), label.alias("label"))


def predicted_pm25_markers(spark: SparkSession, root: str, cfg: BoostingConfig = BoostingConfig()) -> DataFrame:
    """Annual map markers from the boosted trees' daily predictions, reusing those saved for this data."""
    path = join_path(job_dir(spark, "daily_boosted_model", root), "scored")
    if not has_mark(spark, path, files_mark(spark, root, INPUTS)):
        daily_boosted_model(spark, root, cfg=cfg)
    return site_markers(spark.read.parquet(path), DataSet(spark, root).sites)


# Features of the next-day forecast: site codes mean nothing for a new site.
FORECAST_FEATURES = [TARGET] + [f for f in DAILY_FEATURES if f != "city_id"]


def pm25_forecast_next_day(spark: SparkSession, root: str, out: str | None = None, trees: int = 100,
                           max_depth: int = 8) -> DataFrame:
    """Each site's PM2.5 of the next day from its daily features, tested on sites never trained on.

    Splits see a third of the features and leaves hold 20 days or more, so that the
    forest does not learn single sites by heart.  Without any pair of days to learn
    from, the forecast repeats the day's value.  Errors, over all held-out sites and
    for each, are written beside those of repeating the day's value.
    """
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "pm25_forecast_next_day", root)
    rows = complete_cases(daily_features(ds), FORECAST_FEATURES, ["site", "date"])
    next_day = daily_panel(ds.readings).select("site", F.date_sub("date", 1).alias("date"), F.col(TARGET).alias("actual"))
    rows = rows.join(next_day, ["site", "date"], "left").withColumns({c: F.col(c).cast("double") for c in FORECAST_FEATURES})
    rows = deal_rows(hold_out_groups(rows, ["site"]))
    train = rows.where(~F.col("is_test") & F.col("actual").isNotNull())
    if train.isEmpty():
        scored = rows.withColumn("pred_pm25", F.col(TARGET))
    else:
        path = join_path(out, "model")
        model = fit_forest(train, FORECAST_FEATURES, "actual", trees, max_depth, features_per_split="onethird",
                           min_leaf_rows=20)
        model.write().overwrite().save(path)
        scored = PipelineModel.load(path).transform(rows)
    (scored.select("site", "date", F.date_add("date", 1).alias("target_date"), TARGET, "actual", "pred_pm25", "is_test")
     .write.mode("overwrite").parquet(join_path(out, "forecast")))
    forecast = spark.read.parquet(join_path(out, "forecast"))
    test = forecast.where("is_test AND actual IS NOT NULL")
    (regression_metrics(test, "actual", "pred_pm25").withColumn("method", F.lit("forest"))
     .unionByName(regression_metrics(test, "actual", TARGET).withColumn("method", F.lit("repeat the day")))
     .write.mode("overwrite").parquet(join_path(out, "metrics")))
    (test.groupBy("site").agg(F.count("*").alias("n"), F.avg(F.abs(F.col("pred_pm25") - F.col("actual"))).alias("mae"),
                              F.avg(F.abs(F.col(TARGET) - F.col("actual"))).alias("repeat_mae"))
     .write.mode("overwrite").parquet(join_path(out, "site_errors")))
    return forecast
