"""Bootstrap intervals of correlations, with all resamples drawn in one pass.

Units (pixels, sites) are resampled, each with all its pairs.  Instead of drawing
rows again and again, every unit gets a Poisson count for each resample, seeded by
the unit itself.  Weighted sums are added up within tasks, so only one row per group
and resample is shuffled, and results don't depend on partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.stats import pearson_expr
from airshed.workspace import materialize

SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
UNITS_AT_ONCE = 1_000


def _resampled(batches: Iterator[pa.RecordBatch], by: str, samples: int, seed: int) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, UNITS_AT_ONCE):
            part = batch.slice(at, UNITS_AT_ONCE)
            counts = np.stack([np.random.default_rng([seed, u % 2 ** 63]).poisson(1.0, samples)
                               for u in part.column("unit").to_pylist()])
            sums = np.stack([part.column(c).to_numpy() for c in SUMS], axis=1)
            groups = np.array(part.column(by).to_pylist(), object)
            for group in set(groups):
                mine = groups == group
                totals[group] = totals.get(group, 0.0) + counts[mine].T @ sums[mine]
    for group, total in totals.items():
        yield pa.RecordBatch.from_pydict({by: [group] * samples, "sample": np.arange(samples, dtype=np.int32),
                                          **dict(zip(SUMS, total.T))})


def correlation_intervals(pairs: DataFrame, by: str, unit: list[str], x: str, y: str, samples: int = 1_000,
                          share: float = 0.95, seed: int = 42) -> DataFrame:
    """Per group ``by`` (a text): ``n_pairs``, Pearson ``r`` of x and y, and its interval ``r_low`` to ``r_high``.

    ``pairs`` have no NULL in x or y.  Resamples in which one side is constant have no
    r and are left out; all three are NULL if one side is constant in all pairs.
    """
    a, b = F.col(x).cast("double"), F.col(y).cast("double")
    units = materialize(pairs.groupBy(by, F.xxhash64(*unit).alias("unit")).agg(
        F.count("*").cast("double").alias("n"), F.sum(a).alias("sx"), F.sum(b).alias("sy"), F.sum(a * a).alias("sxx"),
        F.sum(b * b).alias("syy"), F.sum(a * b).alias("sxy")))
    fields = f"{by} string, sample int, " + ", ".join(f"{c} double" for c in SUMS)
    sums = (units.mapInArrow(lambda batches: _resampled(batches, by, samples, seed), fields)
            .groupBy(by, "sample").agg(*(F.sum(c).alias(c) for c in SUMS)).where("n > 0"))
    # What is left of a constant side by rounding does not count as spread.
    spread = sums.selectExpr(by, "sxy - sx * sy / n AS xy", "sxx - sx * sx / n AS xx", "syy - sy * sy / n AS yy",
                             "1e-12 * sxx AS least_x", "1e-12 * syy AS least_y")
    drawn = spread.where("xx > least_x AND yy > least_y").selectExpr(by, "xy / sqrt(xx * yy) AS r")
    tail = (1 - share) / 2
    bounds = drawn.groupBy(by).agg(F.percentile("r", F.array(F.lit(tail), F.lit(1 - tail))).alias("bounds"))
    exact = pairs.groupBy(by).agg(F.count("*").alias("n_pairs"), pearson_expr(x, y).alias("r"))
    return exact.join(bounds, by, "left").select(
        by, "n_pairs", "r", *(F.when(F.col("r").isNotNull(), F.col("bounds")[i]).alias(name)
                              for i, name in enumerate(("r_low", "r_high"))))
