"""Monthly PM2.5 network: training, AQI scoring, history, what-if scoring and reloading.

The network predicts monthly PM2.5 from the 19 ground and satellite
features of the monthly training table.  Features and target are
standardised on the training rows; about 20% of site-months are held out by
a seeded hash of (site, month), and 20% of the training rows validate each
epoch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.columns import MONTHLY_FEATURES
from airshed.functions.aqi import aqi_category, pm25_to_aqi
from airshed.operators.cleaning import label_codes
from airshed.operators.layers import aqi_markers
from airshed.operators.ml import mean_baseline_mae, regression_metrics, split_flags
from airshed.operators.network import NetworkConfig, NetworkModel, fit_network, predict, scaled_features, shuffled_errors
from airshed.operators.spatial import attach_coordinates
from airshed.operators.stats import histogram, value_counts
from airshed.plans.satellite import aligned_features, monthly_training
from airshed.sources.tables import DataSet, files_mark, has_mark, set_mark
from airshed.workspace import job_dir, join_path, materialize, write_report

TARGET = "pm25"
SEED = 42

# A random feature, to tell importance from chance.
CONTROL = "control"

# The tables that the monthly training table is made from.
INPUTS = ["readings", "sites", "sat_rows", "sat_grids"]


def train_network(ds: DataSet, cfg: NetworkConfig | None = None,
                  control: bool = False) -> tuple[DataFrame, NetworkModel]:
    """Fit the network on the monthly table; returns the split table and the model.

    With ``control``, a random number per row is one more feature.
    """
    cfg = cfg or NetworkConfig()
    spark = ds.spark
    features = MONTHLY_FEATURES + [CONTROL] * control
    random = F.shiftrightunsigned(F.xxhash64(F.lit(f"{CONTROL} {SEED}"), "site", "month"), 11) / F.lit(2.0 ** 53)
    monthly = split_flags(monthly_training(ds), ["site", "month"], SEED, 0.2)
    monthly = materialize(monthly.withColumn(CONTROL, random) if control else monthly)
    train = monthly.where(~F.col("is_test") & F.col(TARGET).isNotNull())
    stats = train.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in features],
        F.avg(TARGET).alias("tm"), F.stddev_pop(TARGET).alias("ts"), F.count(F.lit(1)).alias("n"),
    ).first()
    means = [stats[f"m_{f}"] if stats[f"m_{f}"] is not None else 0.0 for f in features]
    scales = [stats[f"s_{f}"] if stats[f"s_{f}"] else 1.0 for f in features]
    model = NetworkModel(params=[], features=features, means=means, scales=scales,
                         target_mean=stats["tm"], target_scale=stats["ts"] or 1.0)
    rows = split_flags(train, ["site", "month"], SEED + 1, 0.2, "is_val")
    data = scaled_features(rows, model).select(
        F.concat_ws("|", "site", F.col("month").cast("string")).alias("key"), "x",
        ((F.col(TARGET) - F.lit(model.target_mean)) / F.lit(model.target_scale)).alias("y"), "is_val")
    data = materialize(data.repartition(cfg.shards(stats["n"]), "key"))
    model.params, model.history = fit_network(spark, data, len(features), cfg, model.target_scale)
    return monthly, model


def save_network(spark: SparkSession, model: NetworkModel, path: str, codes: DataFrame) -> None:
    """Write weights, scaler statistics, feature order and site codes as Parquet tables."""
    spark.createDataFrame(
        [(i, [int(d) for d in p.shape], [float(v) for v in p.ravel()]) for i, p in enumerate(model.params)],
        "layer int, shape array<int>, values array<double>").write.mode("overwrite").parquet(join_path(path, "weights"))
    spark.createDataFrame(
        [(f, i, float(m), float(s)) for i, (f, m, s) in enumerate(zip(model.features, model.means, model.scales))]
        + [(TARGET, -1, float(model.target_mean), float(model.target_scale))],
        "feature string, position int, mean double, scale double").write.mode("overwrite").parquet(
        join_path(path, "scaler"))
    codes.write.mode("overwrite").parquet(join_path(path, "site_codes"))


def load_network(spark: SparkSession, path: str) -> NetworkModel:
    """Read a network written by :func:`save_network`."""
    weights = sorted(spark.read.parquet(join_path(path, "weights")).collect(), key=lambda r: r["layer"])
    params = [np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in weights]
    scaler = sorted(spark.read.parquet(join_path(path, "scaler")).collect(), key=lambda r: r["position"])
    target = [r for r in scaler if r["position"] < 0][0]
    feats = [r for r in scaler if r["position"] >= 0]
    return NetworkModel(params=params, features=[r["feature"] for r in feats], means=[r["mean"] for r in feats],
                        scales=[r["scale"] for r in feats], target_mean=target["mean"],
                        target_scale=target["scale"])


def score_monthly(monthly: DataFrame, model: NetworkModel, sites: DataFrame) -> DataFrame:
    """Predictions, signed error, AQI, category and coordinates for every monthly row."""
    pred = predict(monthly, model)
    out = (pred.withColumn("error", F.col("pred_pm25") - F.col(TARGET))
           .withColumn("aqi", pm25_to_aqi("pred_pm25")).withColumn("aqi_category", aqi_category("aqi")))
    return attach_coordinates(out, sites).select(
        "site", "month", TARGET, "pred_pm25", "error", "aqi", "aqi_category", "lat", "lon", "is_test")


def surface_pm25_network_aqi(spark: SparkSession, root: str, out: str | None = None,
                             cfg: NetworkConfig | None = None) -> DataFrame:
    """Train the network, score all site-months and convert predictions to the CPCB AQI.

    Writes the model, held-out metrics, the final AQI table, AQI category
    counts, a 30-bin error histogram and map markers for months 1, 6, 10, 12.
    """
    ds = DataSet(spark, root)
    out = out or job_dir(spark, "surface_pm25_network_aqi", root)
    data = files_mark(spark, root, INPUTS)
    monthly, model = train_network(ds, cfg)
    model_path = join_path(out, "model")
    save_network(spark, model, model_path, label_codes(ds.readings, "site", "city_id"))
    scored = score_monthly(monthly, model, ds.sites)
    scored.write.mode("overwrite").parquet(join_path(out, "aqi_table"))
    scored = spark.read.parquet(join_path(out, "aqi_table"))
    again = score_monthly(monthly, load_network(spark, model_path), ds.sites)
    if not scored.exceptAll(again).isEmpty():
        raise RuntimeError("reloaded network scores differently")
    test = scored.where(F.col("is_test"))
    m = regression_metrics(test, TARGET, "pred_pm25").first().asDict()
    m["baseline_mae"] = mean_baseline_mae(scored.where(~F.col("is_test")), test, TARGET)
    write_report(spark, join_path(out, "metrics"), [m],
                 "n bigint, r2 double, mae double, rmse double, baseline_mae double")
    value_counts(scored, "aqi_category").write.mode("overwrite").parquet(join_path(out, "category_counts"))
    histogram(scored, "error", 30).write.mode("overwrite").parquet(join_path(out, "error_histogram"))
    markers = aqi_markers(scored.withColumn("pm25", F.col("pred_pm25")))
    markers.write.mode("overwrite").parquet(join_path(out, "markers"))
    spark.createDataFrame(model.history, "epoch int, loss double, mae double, val_loss double, val_mae double") \
        .write.mode("overwrite").parquet(join_path(out, "history"))
    set_mark(spark, model_path, data)
    return scored


def network_training_history(spark: SparkSession, root: str, cfg: NetworkConfig | None = None) -> DataFrame:
    """Per-epoch training and validation loss (MSE) and MAE of the monthly network."""
    _, model = train_network(DataSet(spark, root), cfg)
    return spark.createDataFrame(model.history, "epoch int, loss double, mae double, val_loss double, val_mae double")


def _saved_model(spark: SparkSession, root: str, cfg: NetworkConfig | None) -> tuple[NetworkModel, str]:
    """The saved network of the current data; trained first when there is none."""
    path = join_path(job_dir(spark, "surface_pm25_network_aqi", root), "model")
    if not has_mark(spark, path, files_mark(spark, root, INPUTS)):
        surface_pm25_network_aqi(spark, root, cfg=cfg)
    return load_network(spark, path), path


def score_scenarios(spark: SparkSession, root: str, cfg: NetworkConfig | None = None) -> DataFrame:
    """Predicted PM2.5, AQI and category for each what-if row with the saved network."""
    ds = DataSet(spark, root)
    model, _ = _saved_model(spark, root, cfg)
    aligned = aligned_features(ds.scenarios, model.features)
    wide = aligned.select("scenario_id", "site", "month", "n_given",
                          *[F.col("features")[i].alias(f) for i, f in enumerate(model.features)])
    pred = predict(wide, model)
    return attach_coordinates(pred, ds.sites).select(
        "scenario_id", "site", "month", "n_given", "pred_pm25",
        pm25_to_aqi("pred_pm25").alias("aqi"), aqi_category(pm25_to_aqi("pred_pm25")).alias("aqi_category"),
        "lat", "lon")


def model_reload_scoring(spark: SparkSession, root: str, cfg: NetworkConfig | None = None) -> DataFrame:
    """Reload the saved network, scaler, feature order and site codes and score the monthly table."""
    ds = DataSet(spark, root)
    model, path = _saved_model(spark, root, cfg)
    codes = spark.read.parquet(join_path(path, "site_codes"))
    monthly = split_flags(monthly_training(ds), ["site", "month"], SEED, 0.2)
    scored = score_monthly(monthly, model, ds.sites)
    return scored.join(codes, "site", "left").select(
        "site", "city_id", "month", TARGET, "pred_pm25", "error", "aqi", "aqi_category", "is_test")


def network_feature_importance(spark: SparkSession, root: str, cfg: NetworkConfig | None = None) -> DataFrame:
    """Features by how much the held-out error grows when their values are shuffled, beside a random control."""
    monthly, model = train_network(DataSet(spark, root), cfg, control=True)
    test = monthly.where(F.col("is_test"))
    if test.where(F.col(TARGET).isNotNull()).isEmpty():
        raise ValueError("no held-out rows to measure importance on")
    rmse, grown = shuffled_errors(test, model, TARGET, ["site", "month"])
    ranked = sorted(zip(model.features, grown), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, i, rmse, g) for i, (f, g) in enumerate(ranked, 1)],
                                 "feature string, importance_rank int, rmse double, rmse_increase double")
