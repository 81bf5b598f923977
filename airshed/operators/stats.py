"""Correlations, histograms, profiles and rankings over DataFrames."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import nan_to_null
from airshed.operators.quantiles import exact_quantiles, to_long


def pearson_expr(x: str, y: str):
    """Pearson r of the complete (x, y) pairs; NULL for fewer than two pairs or a constant side."""
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    sxy = F.regr_sxy(F.col(y), F.col(x))
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n_pairs`` complete pairs and their Pearson ``r``."""
    return df.agg(
        F.regr_count(F.col(y), F.col(x)).alias("n_pairs"),
        pearson_expr(x, y).alias("r"),
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson matrix as ``(x, y, n_pairs, r)``, diagonal included.

    One aggregation pass computes every unordered pair; the mirror half is
    filled from it, so r(x, y) = r(y, x) exactly.
    """
    pairs = list(itertools.combinations_with_replacement(range(len(cols)), 2))
    aggs = []
    for i, j in pairs:
        x, y = cols[i], cols[j]
        aggs.append(F.regr_count(F.col(y), F.col(x)).alias(f"n_{i}_{j}"))
        if i == j:
            aggs.append(F.when((F.regr_count(F.col(x), F.col(x)) >= 2) & (F.var_pop(F.col(x)) > 0),
                               F.lit(1.0)).alias(f"r_{i}_{j}"))
        else:
            aggs.append(pearson_expr(x, y).alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        entries.append(F.struct(F.lit(cols[i]).alias("x"), F.lit(cols[j]).alias("y"),
                                F.col(f"n_{i}_{j}").alias("n_pairs"), F.col(f"r_{i}_{j}").alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("x"), F.lit(cols[i]).alias("y"),
                                    F.col(f"n_{i}_{j}").alias("n_pairs"), F.col(f"r_{i}_{j}").alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over the observed range of the non-NULL values.

    Bin k (1..bins) holds [lo + (k-1)w, lo + k·w); the last bin also holds the
    maximum.  A constant column is widened to [v - 0.5, v + 0.5].  Every bin is
    listed, empty or not.  Only the range reaches the driver.
    """
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(k):
        return F.lit(lo) + k.cast("double") * F.lit(width)

    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    # Settle values that rounding put next to their true bin against the bin edges.
    k = (F.when(F.col("v") < edge(guess - 1), guess - 1)
         .when((F.col("v") >= edge(guess)) & (guess < bins), guess + 1)
         .otherwise(guess))
    counts = vals.select(F.least(F.greatest(k, F.lit(1)), F.lit(bins)).alias("bin")).groupBy("bin").count()
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    edge(F.col("bin") - 1).alias("bin_lo"),
                    F.when(F.col("bin") == bins, F.lit(hi)).otherwise(edge(F.col("bin"))).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n")))


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Rows per non-NULL value, largest first (ties by value)."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
            .orderBy(F.desc(count_col), F.col(col)))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns), worst first."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    return (wide.unpivot([], df.columns, "column_name", "missing")
            .orderBy(F.desc("missing"), F.col("column_name")))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, exact interpolated quartiles, max."""
    long = to_long(df, cols)
    basic = long.groupBy("measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    qdf = df.sparkSession.createDataFrame(
        [(c, q[c].get(0.25), q[c].get(0.5), q[c].get(0.75)) for c in cols],
        "measure string, q25 double, q50 double, q75 double",
    )
    return (basic.join(F.broadcast(qdf), "measure", "right")
            .select("measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "sd", "min",
                    "q25", "q50", "q75", "max"))


def approx_quantiles(df: DataFrame, keys: list[str], col: str, probs: list[float],
                     accuracy: int = 10_000, names: list[str] | None = None) -> DataFrame:
    """Approximate quantiles of ``col`` per key, within ``1/accuracy`` of ``n`` in rank.

    Uses a mergeable sketch, so a key with a large share of the rows is
    summarised on every partition before the shuffle.
    """
    v = nan_to_null(col)
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    agg = df.groupBy(*keys).agg(F.count(v).alias("n"), F.percentile_approx(v, probs, accuracy).alias("qs"))
    return agg.where(F.col("n") > 0).select(
        *keys, "n", *[F.col("qs")[i].alias(name) for i, name in enumerate(names)])


def top_k(df: DataFrame, key: str, value: str, k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value`` (NULL last, ties by ``key``), ranked 1..k."""
    top = df.orderBy(F.desc_nulls_last(value), F.col(key)).limit(k)
    w = Window.orderBy(F.desc_nulls_last(value), F.col(key))
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), key, value)
