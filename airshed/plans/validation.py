"""How well daily PM2.5 is predicted where and when nothing was measured.

A random split tests a model on days whose neighbours, at the same site and in the
same week, it has learned from.  Its errors are therefore too small for a map of
places without stations.  Here whole sites and whole weeks are left out together.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.columns import DAILY_FEATURES
from airshed.operators.cleaning import complete_cases
from airshed.operators.ml import deal_groups, deal_rows, fit_forest, regression_metrics
from airshed.plans.features import daily_features
from airshed.sources.tables import DataSet
from airshed.workspace import job_dir, join_path, materialize

TARGET = "pm25"
# Site codes mean nothing for a site that the model has not seen.
FEATURES = [f for f in DAILY_FEATURES if f != "city_id"]
RANDOM_FOLDS = 5
# Models that are fitted at the same time.
PARALLEL_FITS = 8


def predict_left_out(rows: DataFrame, folds: list[tuple[Column, Column]], out: str, trees: int, max_depth: int) -> DataFrame:
    """``rows`` with the prediction of a model that has not seen them.

    Each fold names the rows to predict and the rows to learn from; every row is
    predicted in one fold.  Rows of a fold without any row to learn from get NULL.
    """
    spark = rows.sparkSession

    def fit(fold: tuple[Column, Column]) -> PipelineModel | None:
        train = rows.where(fold[1])
        if train.isEmpty():
            return None
        return fit_forest(train, FEATURES, TARGET, trees, max_depth, features_per_split="onethird", min_leaf_rows=5)

    with ThreadPool(PARALLEL_FITS) as pool:
        models = pool.map(inheritable_thread_target(spark)(fit), folds, chunksize=1)
    parts = [rows.where("false").withColumn(out, F.lit(None).cast("double"))]
    for (tested, _), model in zip(folds, models):
        part = rows.where(tested)
        parts.append(part.withColumn(out, F.lit(None).cast("double")) if model is None else
                     model.transform(part).withColumnRenamed("pred_pm25", out).select(*rows.columns, out))
    # The union has the partitions of all folds; later fits would exchange sums from each.
    return deal_rows(reduce(DataFrame.unionByName, parts))


def pm25_blocked_validation(spark: SparkSession, root: str, out: str | None = None, site_groups: int = 4,
                            week_groups: int = 4, trees: int = 60, max_depth: int = 8) -> DataFrame:
    """Daily PM2.5 predicted by models that know neither the site nor the week, beside a random split.

    Sites and weeks (from Monday) are dealt into groups; each pair of groups is
    predicted by a forest that learned from the other sites in the other weeks.  The
    errors of both predictions, and the blocked ones for each pair of groups, are written.
    """
    out = out or job_dir(spark, "pm25_blocked_validation", root)
    rows = complete_cases(daily_features(DataSet(spark, root)), [TARGET] + DAILY_FEATURES, ["site", "date"])
    rows = materialize(rows.select("site", "date", TARGET, *[F.col(f).cast("double").alias(f) for f in FEATURES],
                                   F.date_trunc("week", "date").alias("week")))
    rows = deal_groups(deal_groups(rows, "site", site_groups, "site_group"), "week", week_groups, "week_group")
    rows = deal_rows(rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(42), "site", "date"), F.lit(RANDOM_FOLDS))))
    site, week, fold = F.col("site_group"), F.col("week_group"), F.col("fold")
    blocks = [((site == s) & (week == w), (site != s) & (week != w))
              for s in range(site_groups) for w in range(week_groups)]
    scored = predict_left_out(rows, blocks, "pred_blocked", trees, max_depth)
    scored = predict_left_out(scored, [(fold == k, fold != k) for k in range(RANDOM_FOLDS)], "pred_random", trees, max_depth)
    (scored.select("site", "date", TARGET, "site_group", "week_group", "pred_blocked", "pred_random")
     .write.mode("overwrite").parquet(join_path(out, "predictions")))
    result = spark.read.parquet(join_path(out, "predictions"))
    (regression_metrics(result, TARGET, "pred_blocked").withColumn("split", F.lit("unknown sites and weeks"))
     .unionByName(regression_metrics(result, TARGET, "pred_random").withColumn("split", F.lit("random")))
     .write.mode("overwrite").parquet(join_path(out, "metrics")))
    error = F.col("pred_blocked") - F.col(TARGET)
    (result.groupBy("site_group", "week_group").agg(
        F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
     .write.mode("overwrite").parquet(join_path(out, "block_errors")))
    return result
