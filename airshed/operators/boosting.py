"""Gradient-boosted regression trees over histograms.

Features are binned once by their quantiles, so a row is a short string of bytes.
A tree grows level by level: every task adds up the residuals of its rows by node,
feature and bin, tasks are summed in a tree, and only the sums reach the driver,
which picks the splits.  Leaves are shrunk towards zero by ``leaf_weight`` rows.

Each tree leaves out another share of the rows and some of the features.  The rows
left out tell how much the tree helps on rows that it has not seen; training ends
when the last trees no longer do.

Missing feature values lie above all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.ml import learner_partitions
from airshed.operators.sums import tree_sum
from airshed.workspace import join_path, materialize

# Trees after which the residuals are written anew, so that tasks don't apply all trees again.
TREES_PER_WRITE = 10


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 500
    depth: int = 6
    rate: float = 0.15
    bins: int = 64
    shares: int = 5  # each tree leaves out one share of the rows
    feature_fraction: float = 0.8
    leaf_weight: float = 1.0
    least_rows: int = 5
    patience: int = 6
    seed: int = 42


@dataclass
class Tree:
    """A complete binary tree: split feature and highest bin to the left by node, and leaf values."""

    feature: np.ndarray
    highest: np.ndarray
    leaves: np.ndarray

    def node(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node of each row after ``levels`` splits, counted from 0 within its level."""
        at = np.zeros(len(bins), np.int64)
        rows = np.arange(len(bins))
        for level in range(levels):
            split = at + (1 << level) - 1
            at = 2 * at + (bins[rows, self.feature[split]] > self.highest[split])
        return at

    def values(self, bins: np.ndarray) -> np.ndarray:
        return self.leaves[self.node(bins, len(self.leaves).bit_length() - 1)]


@dataclass
class BoostedTrees:
    features: list[str]
    edges: list[np.ndarray]  # upper bounds of every feature's bins but the last
    start: float
    trees: list[Tree]
    gains: np.ndarray  # squared error removed by each feature's splits

    def binned(self, values: list[pd.Series]) -> np.ndarray:
        return np.stack([np.searchsorted(e, v.to_numpy(np.float64), side="left").astype(np.uint8)
                         for e, v in zip(self.edges, values)], axis=1)

    def importances(self) -> list[float]:
        total = self.gains.sum()
        return (self.gains / total if total else self.gains).tolist()

    def _columns(self) -> list[Column]:
        return [F.col(f).cast("double") for f in self.features]

    def predict(self, df: DataFrame, out: str) -> DataFrame:
        """``df`` with the prediction for every row in ``out``."""
        def score(*values: pd.Series) -> pd.Series:
            bins = self.binned(values)
            return pd.Series(self.start + sum((t.values(bins) for t in self.trees), np.zeros(len(bins))))

        return df.withColumn(out, F.pandas_udf(score, "double")(*self._columns()))

    def bin_column(self) -> Column:
        """All features of a row as one byte each."""
        return F.pandas_udf(lambda *values: pd.Series([r.tobytes() for r in self.binned(values)]), "binary")(
            *self._columns())

    def save(self, spark: SparkSession, path: str) -> None:
        trees = [(i, t.feature.tolist(), t.highest.tolist(), t.leaves.tolist()) for i, t in enumerate(self.trees)]
        spark.createDataFrame(trees, "tree int, feature array<int>, highest array<int>, leaves array<double>").write.mode(
            "overwrite").parquet(join_path(path, "trees"))
        rows = [(i, f, e.tolist(), float(g), self.start)
                for i, (f, e, g) in enumerate(zip(self.features, self.edges, self.gains))]
        spark.createDataFrame(rows, "position int, feature string, edges array<double>, gain double, start double").write.mode(
            "overwrite").parquet(join_path(path, "features"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        rows = spark.read.parquet(join_path(path, "features")).orderBy("position").collect()
        trees = spark.read.parquet(join_path(path, "trees")).orderBy("tree").collect()
        return cls([r["feature"] for r in rows], [np.array(r["edges"]) for r in rows], rows[0]["start"],
                   [Tree(np.array(t["feature"]), np.array(t["highest"]), np.array(t["leaves"])) for t in trees],
                   np.array([r["gain"] for r in rows]))


BLOCKS = "bins binary, residual binary, share binary"


def _block(bins: bytes, residual: np.ndarray, share: np.ndarray) -> pa.RecordBatch:
    """Many rows as one, so that each of the many passes reads a few long values."""
    return pa.RecordBatch.from_pydict({"bins": [bins], "residual": [residual.tobytes()], "share": [share.tobytes()]})


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _block(b"".join(batch.column("bins").to_pylist()), batch.column("residual").to_numpy(),
                     batch.column("share").to_numpy())


def _row_arrays(batches: Iterator[pa.RecordBatch], features: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bins, residuals and shares of the rows of each block."""
    for batch in batches:
        for bins, residual, share in zip(*batch.columns):
            yield (np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, features),
                   np.frombuffer(residual.as_buffer(), np.float64), np.frombuffer(share.as_buffer(), np.int32))


def _sum_task(batches: Iterator[pa.RecordBatch], features: int, bins: int, trees: list[Tree], tree: Tree, level: int,
              left_out: int, shares: int) -> Iterator[pa.RecordBatch]:
    """Residual sums and row counts by node, feature and bin, after what the last tree removed from rows unseen by it."""
    cells = (1 << level) * bins
    sums = np.zeros((features, 2, cells))
    helped = 0.0
    for row, residual, share in _row_arrays(batches, features):
        for t in trees:
            before, residual = residual, residual - t.values(row)
        if trees:
            unseen = share == (left_out - 1) % shares
            helped += float((before[unseen] ** 2 - residual[unseen] ** 2).sum())
        used = share != left_out
        row, residual = row[used], residual[used]
        node = tree.node(row, level) * bins
        for f in range(features):
            cell = node + row[:, f]
            sums[f, 0] += np.bincount(cell, residual, cells)
            sums[f, 1] += np.bincount(cell, minlength=cells)
    yield pa.RecordBatch.from_pydict({"sums": [np.append(sums.ravel(), helped).tobytes()]})


def best_splits(sums: np.ndarray, allowed: np.ndarray, cfg: BoostingConfig) -> tuple[np.ndarray, ...]:
    """For every node of sums[feature, kind, node, bin]: feature, highest left bin, gain, and both sides' leaf values."""
    left = sums.cumsum(axis=3)
    total = left[:, :, :, -1:]
    right = total - left

    def score(side: np.ndarray) -> np.ndarray:
        return side[:, 0] ** 2 / (side[:, 1] + cfg.leaf_weight)

    gain = score(left) + score(right) - score(total)
    few = np.minimum(left[:, 1], right[:, 1]) < cfg.least_rows
    gain[few | ~allowed[:, None, None]] = 0.0
    nodes = gain.shape[1]
    flat = gain.transpose(1, 0, 2).reshape(nodes, -1)
    best = flat.argmax(axis=1)
    feature, highest = np.divmod(best, gain.shape[2])
    gained = flat[np.arange(nodes), best]
    # A node without a useful split passes all its rows to the left.
    highest[gained <= 0] = gain.shape[2] - 1
    at = feature, slice(None), np.arange(nodes), highest
    sides = np.stack([left[at], right[at]], axis=1)  # node, side, kind
    return feature, highest, gained, (sides[:, :, 0] / (sides[:, :, 1] + cfg.leaf_weight)).ravel()


def fit_boosted(train: DataFrame, features: list[str], target: str, keys: list[str],
                cfg: BoostingConfig = BoostingConfig()) -> BoostedTrees:
    """Fit trees to ``target``; rows are dealt into shares by a seeded hash of their ``keys``."""
    steps = [i / cfg.bins for i in range(1, cfg.bins)]
    known = train.filter(F.col(target).isNotNull())
    stats = known.agg(F.count("*"), F.avg(target), *(
        F.percentile_approx(F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")), steps) for f in features)).first()
    count, start = stats[0], stats[1] or 0.0
    model = BoostedTrees(features, [np.unique(np.array(e or [], float)) for e in stats[2:]], start, [], np.zeros(len(features)))
    parts = learner_partitions(count)
    rows = materialize(known.repartition(parts, *keys).select(
        model.bin_column().alias("bins"), (F.col(target) - F.lit(start)).alias("residual"),
        F.pmod(F.xxhash64(F.lit(cfg.seed), *keys), F.lit(cfg.shares)).cast("int").alias("share"))
        .mapInArrow(_to_blocks, BLOCKS))
    rng = np.random.default_rng(cfg.seed)
    pending: list[Tree] = []  # trees not yet taken off the written residuals
    helped: list[float] = []
    while count and len(model.trees) < cfg.trees:
        number = len(model.trees)
        allowed = np.zeros(len(features), bool)
        allowed[rng.permutation(len(features))[:max(1, round(cfg.feature_fraction * len(features)))]] = True
        tree = Tree(np.zeros((1 << cfg.depth) - 1, np.int64), np.full((1 << cfg.depth) - 1, 255), np.zeros(1 << cfg.depth))
        gains = np.zeros(len(features))
        for level in range(cfg.depth):
            total = tree_sum(rows.mapInArrow(
                lambda b, trees=tuple(pending), level=level: _sum_task(
                    b, len(features), cfg.bins, trees, tree, level, number % cfg.shares, cfg.shares), "sums binary"), parts)
            if level == 0 and number:
                helped.append(total[-1])
            sums = total[:-1].reshape(len(features), 2, 1 << level, cfg.bins)
            feature, highest, gained, leaves = best_splits(sums, allowed, cfg)
            here = slice((1 << level) - 1, (2 << level) - 1)
            tree.feature[here], tree.highest[here] = feature, highest
            np.add.at(gains, feature, gained)
        if len(helped) >= cfg.patience and sum(helped[-cfg.patience:]) <= 0:
            break
        tree.leaves = cfg.rate * leaves
        model.trees.append(tree)
        model.gains += gains
        pending.append(tree)
        if len(pending) > TREES_PER_WRITE:
            rows = materialize(rows.mapInArrow(
                lambda b, trees=tuple(pending[:-1]): _without(b, len(features), trees), rows.schema))
            pending = pending[-1:]
    return model


def _without(batches: Iterator[pa.RecordBatch], features: int, trees: tuple[Tree, ...]) -> Iterator[pa.RecordBatch]:
    """The rows with the trees' values taken off their residuals."""
    for row, residual, share in _row_arrays(batches, features):
        yield _block(row.tobytes(), residual - sum(t.values(row) for t in trees), share)
