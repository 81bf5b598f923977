"""Seeded splits, scaling statistics, tree models, metrics and importances."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.workspace import materialize

VECTOR_COL = "features_vec"

# Rows that one task learns from alone.
ROWS_OF_ONE_TASK = 10_000


def learner_partitions(rows: int) -> int:
    """Partitions for tree learners over ``rows`` rows.

    Every partition sends the sums of all tree nodes, and its rows are gone through by
    one task.  With the square root of the rows as their number, both what is sent and
    the time of one task grow slower than the rows.
    """
    return max(1, math.ceil(math.sqrt(rows / ROWS_OF_ONE_TASK)))


def deal_rows(rows: DataFrame) -> DataFrame:
    """``rows``, computed once, in as many partitions as suit tree learners."""
    rows = materialize(rows)
    return materialize(rows.repartition(learner_partitions(rows.count())))


def split_flags(df: DataFrame, keys: list[str], seed: int = 42, test_fraction: float = 0.2,
                out: str = "is_test") -> DataFrame:
    """Add a held-out flag: a seeded hash of the key columns falls below ``test_fraction``.

    The flag depends only on the seed and the row's keys, so reruns, other
    partitionings and other row orders give the same split.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
    return df.withColumn(out, u < F.lit(test_fraction))


def regression_metrics(df: DataFrame, actual: str, pred: str) -> DataFrame:
    """One row: n, R², MAE and RMSE of ``pred`` against ``actual`` over complete rows."""
    rows = df.where(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    e = F.col(pred) - F.col(actual)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(1.0) - F.try_divide(F.sum(e * e), F.regr_syy(F.col(actual), F.col(actual)))).alias("r2"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def mean_baseline_mae(train: DataFrame, test: DataFrame, target: str) -> float | None:
    """MAE on ``test`` of always predicting the training mean of ``target``."""
    mean = train.agg(F.avg(target)).first()[0]
    if mean is None:
        return None
    return test.agg(F.avg(F.abs(F.col(target) - F.lit(mean)))).first()[0]


def fit_forest(train: DataFrame, features: list[str], target: str, trees: int = 300,
               max_depth: int = 8, seed: int = 42, max_bins: int = 64, features_per_split: str = "all",
               min_leaf_rows: int = 1) -> PipelineModel:
    """Random forest regression; by default every split considers all features (bagged trees).

    Each pass over the rows sums up as many tree nodes as a processor's cache holds.  Where
    features are drawn for each split, the draws depend on the passes, so these stay long.
    """
    sums_mb = 24 if features_per_split == "all" else 256
    rf = RandomForestRegressor(
        featuresCol=VECTOR_COL, labelCol=target, predictionCol="pred_pm25", numTrees=trees,
        featureSubsetStrategy=features_per_split, maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=min_leaf_rows,
        subsamplingRate=1.0, bootstrap=True, seed=seed, maxMemoryInMB=sums_mb)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol=VECTOR_COL, handleInvalid="error"), rf])
    return pipe.fit(train)


def hold_out_groups(rows: DataFrame, keys: list[str], seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Add ``is_test``, true on all rows of about ``test_fraction`` of the groups that share ``keys``.

    Groups are ordered by a seeded hash of their keys.  Of two groups or more at
    least one is held out; a single group trains.
    """
    place = F.xxhash64(F.lit(seed), *keys).cast("double")
    groups = rows.select(*keys).distinct().withColumn("place", place)
    edge, n = groups.agg(F.percentile("place", F.lit(test_fraction)), F.count("*")).first()
    return rows.withColumn("is_test", place <= F.lit(edge) if n > 1 else F.lit(False))


def deal_groups(rows: DataFrame, key: str, groups: int, out: str, seed: int = 42) -> DataFrame:
    """Add ``out``: the number, from 0, of one of ``groups`` groups that all rows with the same ``key`` share.

    Keys are ordered by a seeded hash and cut into equal runs, so that no group stays
    empty while there are as many keys.  Row order and partitioning don't matter.
    """
    place = F.xxhash64(F.lit(seed), key).cast("double")
    steps = F.array(*[F.lit(i / groups) for i in range(1, groups)])
    edges = rows.select(key).distinct().agg(F.percentile(place, steps)).first()[0] or []
    return rows.withColumn(out, sum((F.when(place > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0)).cast("int"))


def forest_importances(model: PipelineModel) -> list[float]:
    return model.stages[-1].featureImportances.toArray().tolist()


def importances(spark: SparkSession, values: list[float], features: list[str], label: str,
                k: int | None = None) -> DataFrame:
    """Features by descending importance (ties by name), ranked from 1, the first ``k`` if given."""
    rows = sorted(zip(features, values), key=lambda t: (-t[1], t[0]))
    if k is not None:
        rows = rows[:k]
    return spark.createDataFrame(
        [(label, i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
        "model string, rank int, feature string, importance double")
