"""A feed-forward regression network trained data-parallel on Spark.

MLlib has no multilayer-perceptron regressor, so the network is written out
in NumPy: ReLU hidden layers, one linear output, squared-error loss and the
Adam optimiser.  Training rows are split into shards by a hash of their key.
Each round broadcasts the current weights, every shard runs a few local
epochs of mini-batch Adam in a ``mapInPandas`` task, and the shards' weights are
averaged by row count (federated averaging).  Their weighted sums are added up on
the executors, so the driver gets few arrays however many shards there are, and
never training rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from airshed.operators.sums import tree_sum

ADAM_BETA1, ADAM_BETA2, ADAM_EPS = 0.9, 0.999, 1e-7


@dataclass
class NetworkConfig:
    """Layer sizes and training settings of the network."""

    hidden: tuple[int, ...] = (128, 64, 32)
    epochs: int = 200
    batch_size: int = 16
    learning_rate: float = 1e-3
    local_epochs: int = 10
    seed: int = 42
    rows_per_shard: int = 64
    # Few rows train on few shards; more get as many as keep each at this size.
    few_shards: int = 8
    most_rows_per_shard: int = 20_000

    def shards(self, rows: int) -> int:
        return max(1, min(self.few_shards, rows // self.rows_per_shard), -(-rows // self.most_rows_per_shard))


@dataclass
class NetworkModel:
    """Fitted weights plus the scaling that maps raw features and target to network units."""

    params: list[np.ndarray]
    features: list[str]
    means: list[float]
    scales: list[float]
    target_mean: float
    target_scale: float
    history: list[dict] = field(default_factory=list)


def init_params(n_in: int, hidden: tuple[int, ...], seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases for layers ``n_in -> hidden... -> 1``."""
    rng = np.random.default_rng(seed)
    sizes = [n_in, *hidden, 1]
    params = []
    for fan_in, fan_out in zip(sizes, sizes[1:]):
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)))
        params.append(np.zeros(fan_out))
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Network output for each row of ``x``."""
    h = x
    for i in range(0, len(params) - 2, 2):
        h = np.maximum(h @ params[i] + params[i + 1], 0.0)
    return (h @ params[-2] + params[-1])[:, 0]


def loss_and_grads(params: list[np.ndarray], x: np.ndarray, y: np.ndarray):
    """Mean squared error of a batch and its gradient for every parameter."""
    acts, pre = [x], []
    h = x
    for i in range(0, len(params) - 2, 2):
        z = h @ params[i] + params[i + 1]
        pre.append(z)
        h = np.maximum(z, 0.0)
        acts.append(h)
    out = (h @ params[-2] + params[-1])[:, 0]
    err = out - y
    n = len(y)
    grads = [None] * len(params)
    d = (2.0 / n) * err[:, None]
    grads[-2] = acts[-1].T @ d
    grads[-1] = d.sum(axis=0)
    for layer in range(len(pre) - 1, -1, -1):
        d = (d @ params[2 * layer + 2].T) * (pre[layer] > 0)
        grads[2 * layer] = acts[layer].T @ d
        grads[2 * layer + 1] = d.sum(axis=0)
    return float(np.mean(err * err)), float(np.mean(np.abs(err))), grads


def flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def unflatten(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(np.asarray(flat[pos:pos + a.size]).reshape(a.shape))
        pos += a.size
    return out


def train_shard(frames: Iterator[pd.DataFrame], state: dict, cfg: NetworkConfig, n_epochs: int,
                round_no: int) -> Iterator[pd.DataFrame]:
    """Run ``n_epochs`` local epochs of mini-batch Adam on one shard's rows."""
    from pyspark import TaskContext

    pdf = pd.concat(list(frames), ignore_index=True) if frames is not None else pd.DataFrame()
    if pdf.empty:
        return
    pdf = pdf.sort_values("key", kind="mergesort").reset_index(drop=True)
    shard = TaskContext.get().partitionId()
    x_all = np.stack(pdf["x"].to_numpy()).astype(np.float64)
    y_all = pdf["y"].to_numpy(dtype=np.float64)
    val = pdf["is_val"].to_numpy(dtype=bool)
    xt, yt, xv, yv = x_all[~val], y_all[~val], x_all[val], y_all[val]
    like = state["shapes"]
    params = unflatten(np.asarray(state["params"]), like)
    m = unflatten(np.asarray(state["m"]), like)
    v = unflatten(np.asarray(state["v"]), like)
    steps = state["steps"]
    rng = np.random.default_rng([cfg.seed, round_no, shard])
    hist = {"loss": [], "mae": [], "val_loss": [], "val_mae": []}
    for _ in range(n_epochs):
        order = rng.permutation(len(yt))
        tot_loss = tot_mae = 0.0
        for start in range(0, len(order), cfg.batch_size):
            b = order[start:start + cfg.batch_size]
            loss, mae, grads = loss_and_grads(params, xt[b], yt[b])
            tot_loss += loss * len(b)
            tot_mae += mae * len(b)
            steps += 1
            c1 = 1 - ADAM_BETA1 ** steps
            c2 = 1 - ADAM_BETA2 ** steps
            for i, g in enumerate(grads):
                m[i] = ADAM_BETA1 * m[i] + (1 - ADAM_BETA1) * g
                v[i] = ADAM_BETA2 * v[i] + (1 - ADAM_BETA2) * g * g
                params[i] = params[i] - cfg.learning_rate * (m[i] / c1) / (np.sqrt(v[i] / c2) + ADAM_EPS)
        n = max(len(yt), 1)
        hist["loss"].append(tot_loss / n)
        hist["mae"].append(tot_mae / n)
        if len(yv):
            pv = forward(params, xv)
            hist["val_loss"].append(float(np.mean((pv - yv) ** 2)))
            hist["val_mae"].append(float(np.mean(np.abs(pv - yv))))
        else:
            hist["val_loss"].append(0.0)
            hist["val_mae"].append(0.0)
    n, n_val = len(yt), len(yv)
    yield pd.DataFrame({"sums": [np.concatenate([
        [n, n_val, n * steps], *(n * flatten(part) for part in (params, m, v)),
        n * np.array(hist["loss"]), n * np.array(hist["mae"]),
        n_val * np.array(hist["val_loss"]), n_val * np.array(hist["val_mae"])]).tobytes()]})


def fit_network(spark: SparkSession, data: DataFrame, n_features: int, cfg: NetworkConfig,
                target_scale: float = 1.0) -> tuple[list[np.ndarray], list[dict]]:
    """Train on ``data`` rows ``(key, x array<double>, y double, is_val boolean)``.

    ``data`` should already be partitioned into shards and materialised.
    Returns the averaged weights and the per-epoch history (losses in target
    units, using ``target_scale``).
    """
    params = init_params(n_features, cfg.hidden, cfg.seed)
    shapes = [np.zeros(p.shape) for p in params]
    state = {"shapes": shapes, "params": flatten(params), "m": np.zeros(sum(p.size for p in params)),
             "v": np.zeros(sum(p.size for p in params)), "steps": 0}
    history: list[dict] = []
    parts = data.rdd.getNumPartitions()
    done = 0
    round_no = 0
    while done < cfg.epochs:
        n_epochs = min(cfg.local_epochs, cfg.epochs - done)
        bc = spark.sparkContext.broadcast(state)

        def run(frames, bc=bc, n_epochs=n_epochs, round_no=round_no):
            return train_shard(frames, bc.value, cfg, n_epochs, round_no)

        total = tree_sum(data.mapInPandas(run, "sums binary"), parts)
        bc.unpersist()
        n, n_val = total[0], max(total[1], 1.0)
        size = len(state["params"])
        mean_params, mean_m, mean_v = (total[3:3 + 3 * size] / n).reshape(3, size)
        state = {"shapes": shapes, "params": mean_params, "m": mean_m, "v": mean_v, "steps": round(total[2] / n)}
        loss, mae, val_loss, val_mae = total[3 + 3 * size:].reshape(4, n_epochs) / [[n], [n], [n_val], [n_val]]
        sq = target_scale * target_scale
        for e in range(n_epochs):
            history.append({
                "epoch": done + e + 1, "loss": float(loss[e] * sq), "mae": float(mae[e] * target_scale),
                "val_loss": float(val_loss[e] * sq), "val_mae": float(val_mae[e] * target_scale),
            })
        done += n_epochs
        round_no += 1
    return unflatten(state["params"], shapes), history


def scaled_features(df: DataFrame, model: NetworkModel) -> DataFrame:
    """Add ``x``: the features standardised with the model's statistics (NULL as the mean)."""
    cols = [F.coalesce((F.col(f).cast("double") - F.lit(mu)) / F.lit(sc), F.lit(0.0))
            for f, mu, sc in zip(model.features, model.means, model.scales)]
    return df.withColumn("x", F.array(*cols))


def predict(df: DataFrame, model: NetworkModel, out: str = "pred_pm25") -> DataFrame:
    """Score every row with a forward pass over Arrow batches; adds ``out`` in target units."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast([np.asarray(p) for p in model.params])
    tm, ts = model.target_mean, model.target_scale
    scored = scaled_features(df, model)
    schema = StructType([*scored.schema.fields, StructField(out, DoubleType())])

    def run(frames):
        params = bc.value
        for pdf in frames:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            pdf[out] = forward(params, x) * ts + tm
            yield pdf

    return scored.mapInPandas(run, schema).drop("x")


# Rows among which one task shuffles a feature's values.
SHUFFLED_TOGETHER = 100_000


def shuffled_errors(rows: DataFrame, model: NetworkModel, target: str, keys: list[str], shuffles: int = 10,
                    seed: int = 42) -> tuple[float, list[float]]:
    """The model's RMSE on ``rows``, and for each feature how much it grows when the feature is shuffled.

    Rows are dealt into large random shares, and values are shuffled within a share
    on the executors; only sums of squared errors reach the driver.
    """
    known = rows.where(F.col(target).isNotNull())
    shares = max(1, -(-known.count() // SHUFFLED_TOGETHER))
    scaled = scaled_features(known, model).select(F.concat_ws("|", *keys).alias("key"), "x", F.col(target).alias("y"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(frames) or [pd.DataFrame()], ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values("key")
        x, y = np.stack(pdf["x"].to_numpy()).astype(np.float64), pdf["y"].to_numpy(np.float64)

        def squares(x: np.ndarray) -> float:
            return float(((forward(model.params, x) * model.target_scale + model.target_mean - y) ** 2).sum())

        sums = [float(len(y)), squares(x)]
        for f in range(x.shape[1]):
            for s in range(shuffles):
                mixed = x.copy()
                mixed[:, f] = np.random.default_rng([seed, f, s]).permutation(x[:, f])
                sums.append(squares(mixed))
        yield pd.DataFrame({"sums": [np.array(sums).tobytes()]})

    total = tree_sum(scaled.repartition(shares, "key").mapInPandas(run, "sums binary"), shares)
    errors = np.sqrt(total[1:] / total[0])
    grown = errors[1:].reshape(len(model.features), shuffles) - errors[0]
    return float(errors[0]), grown.mean(axis=1).tolist()
