"""Exact and approximate quantiles of many columns, computed without one big group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which is fine for a site's days but not for a measure over a whole
panel.  :func:`exact_quantiles` instead brackets each target rank between two
approximate percentiles (a mergeable sketch with a known rank error), counts
the values below the bracket, and ranks only the few values inside it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Below this many values in all, every value is a candidate and no bracket is needed.
DIRECT_LIMIT = 1_000_000

# Most values one bracket may hand to its final ranking window; larger brackets
# are narrowed first with a histogram of REFINE_BUCKETS buckets per round.
BRACKET_LIMIT = 2_000_000
REFINE_BUCKETS = 1024


def to_long(df: DataFrame, cols: list[str], keys: list[str] | None = None,
            name_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``(keys..., name_col, value_col)`` rows, values as doubles."""
    keys = list(keys or [])
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(keys, cols, name_col, value_col)


def _lerp(lo, hi, frac):
    if frac == 0.0:
        return lo
    if frac == 0.5:
        return (lo + hi) / 2.0
    if frac < 0.5:
        return lo + (hi - lo) * frac
    return hi - (hi - lo) * (1.0 - frac)


def _refine(long: DataFrame, brackets: list[list], limit: int, buckets: int) -> None:
    """Narrow brackets holding more than ``limit`` values, in place, one job per round.

    A bracket is ``[measure, prob, lo, hi, below, resolved, inside, r_lo, r_hi]``.
    Each round counts the values of every large bracket in equal-width
    buckets, with each bucket's smallest and largest value, and keeps the
    buckets holding the target ranks.  A rank that lands in a bucket of one
    repeated value is resolved at once; a bracket that stops shrinking is
    left for the ranking window.
    """
    spark = long.sparkSession
    stuck: set = set()
    while True:
        big = [b for b in brackets if b[5] is None and b[6] > limit and b[2] is not None and b[3] is not None
               and b[2] < b[3] and (b[0], b[1]) not in stuck]
        if not big:
            return
        bdf = spark.createDataFrame([(b[0], b[1], b[2], b[3]) for b in big],
                                    "measure string, prob double, lo double, hi double")
        width = (F.col("hi") - F.col("lo")) / F.lit(float(buckets))
        bucket = F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int"), F.lit(buckets - 1))
        hist = (long.join(F.broadcast(bdf), "measure")
                .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
                .groupBy("measure", "prob", bucket.alias("bucket"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
                .collect())
        per: dict = {}
        for r in hist:
            per.setdefault((r["measure"], r["prob"]), []).append((r["bucket"], r["n"], r["vmin"], r["vmax"]))
        for b in big:
            rows = sorted(per.get((b[0], b[1]), []))
            seen = b[4]
            lo_row = hi_row = None
            lo_below = None
            for row in rows:
                _, n, _, _ = row
                if lo_row is None and seen + n >= b[7]:
                    lo_row, lo_below = row, seen
                if seen + n >= b[8]:
                    hi_row = row
                    break
                seen += n
            if lo_row is None or hi_row is None:
                stuck.add((b[0], b[1]))
                continue
            if lo_row[2] == lo_row[3] and hi_row[2] == hi_row[3]:
                b[5] = (lo_row[2], hi_row[2])
                continue
            new_lo, new_hi = lo_row[2], hi_row[3]
            if (new_lo, new_hi) == (b[2], b[3]):
                stuck.add((b[0], b[1]))
                continue
            b[2], b[3], b[4] = new_lo, new_hi, lo_below
            b[6] = sum(n for _, n, vmin, _ in rows if new_lo <= vmin <= new_hi)


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], *,
                    accuracy: int = 10_000, direct_limit: int = DIRECT_LIMIT,
                    bracket_limit: int = BRACKET_LIMIT) -> dict:
    """Exact quantiles with linear interpolation of each column's non-NULL values.

    Quantile ``p`` of ``n`` sorted values sits at 0-based position ``p * (n - 1)``;
    between two values it interpolates linearly (the median of an even count is
    the average of the two middle values).  Returns ``{column: {"n": n,
    p: value or None, ...}}``.  Only per-column statistics reach the driver.
    """
    spark = df.sparkSession
    long = to_long(df, cols).where(F.col("value").isNotNull())
    margin = 4.0 / accuracy
    probes = sorted({min(1.0, max(0.0, p + s * margin)) for p in probs for s in (-1, 1)})
    counts = {r["measure"]: r["n"] for r in long.groupBy("measure").agg(F.count("value").alias("n")).collect()}
    total = sum(counts.values())
    result: dict = {c: {"n": counts.get(c, 0)} for c in cols}

    targets = []  # (measure, prob, r_lo, r_hi, frac)
    for c in cols:
        n = counts.get(c, 0)
        for p in probs:
            if n == 0:
                result[c][p] = None
                continue
            pos = p * (n - 1)
            base = math.floor(pos)
            targets.append((c, float(p), base + 1, min(base + 2, n), pos - base))
    if not targets:
        return result

    if total <= direct_limit:
        brackets = [(c, p, None, None, 0) for c, p, *_ in targets]
    else:
        approx = {
            r["measure"]: dict(zip(probes, r["approx"]))
            for r in long.groupBy("measure")
            .agg(F.percentile_approx("value", probes, accuracy).alias("approx"))
            .collect()
        }
        brackets = []
        for c, p, r_lo, r_hi, _ in targets:
            lo = approx[c][min(1.0, max(0.0, p - margin))]
            hi = approx[c][min(1.0, max(0.0, p + margin))]
            brackets.append((c, p, lo, hi, 0))
        # Check each bracket really holds its target ranks; widen the ones that do not.
        bdf = spark.createDataFrame(
            [(c, p, lo, hi) for c, p, lo, hi, _ in brackets],
            "measure string, prob double, lo double, hi double",
        )
        checks = {
            (r["measure"], r["prob"]): (r["below"], r["upto"])
            for r in long.join(F.broadcast(bdf), "measure")
            .groupBy("measure", "prob")
            .agg(F.count_if(F.col("value") < F.col("lo")).alias("below"),
                 F.count_if(F.col("value") <= F.col("hi")).alias("upto"))
            .collect()
        }
        fixed = []
        for (c, p, lo, hi, _), (_, _, r_lo, r_hi, _) in zip(brackets, targets):
            below, upto = checks[(c, p)]
            if below >= r_lo:
                lo, below = None, 0
            if upto < r_hi:
                hi = None
            inside = (upto if hi is not None else counts[c]) - below
            fixed.append([c, p, lo, hi, below, None, inside, r_lo, r_hi])
        if any(b[6] > bracket_limit for b in fixed):
            _refine(long, fixed, bracket_limit, REFINE_BUCKETS)
        for c, p, _, _, _, resolved, *_ in fixed:
            if resolved is not None:
                frac = next(t[4] for t in targets if t[0] == c and t[1] == p)
                result[c][p] = _lerp(resolved[0], resolved[1], frac)
        done = {(b[0], b[1]) for b in fixed if b[5] is not None}
        targets = [t for t in targets if (t[0], t[1]) not in done]
        brackets = [(c, p, lo, hi, below) for c, p, lo, hi, below, resolved, *_ in fixed if resolved is None]
        if not targets:
            return result

    bdf = spark.createDataFrame(
        [(c, p, lo, hi, below, r_lo, r_hi)
         for (c, p, lo, hi, below), (_, _, r_lo, r_hi, _) in zip(brackets, targets)],
        "measure string, prob double, lo double, hi double, below long, r_lo long, r_hi long",
    )
    single = [(c, p) for c, p, lo, hi, _ in brackets if lo is not None and lo == hi]
    if single:
        bdf = bdf.where(~F.struct("measure", "prob").isin([F.struct(F.lit(c), F.lit(p)) for c, p in single]))
    inside = (
        long.join(F.broadcast(bdf), "measure")
        .where((F.col("lo").isNull() | (F.col("value") >= F.col("lo")))
               & (F.col("hi").isNull() | (F.col("value") <= F.col("hi"))))
    )
    w = Window.partitionBy("measure", "prob").orderBy("value")
    ranked = inside.withColumn("rank", F.col("below") + F.row_number().over(w))
    picked = (
        ranked.where((F.col("rank") == F.col("r_lo")) | (F.col("rank") == F.col("r_hi")))
        .groupBy("measure", "prob")
        .agg(F.max(F.when(F.col("rank") == F.col("r_lo"), F.col("value"))).alias("v_lo"),
             F.max(F.when(F.col("rank") == F.col("r_hi"), F.col("value"))).alias("v_hi"))
        .collect()
    )
    fracs = {(c, p): frac for c, p, _, _, frac in targets}
    for c, p, lo, hi, _ in brackets:
        if lo is not None and lo == hi:
            result[c][p] = lo
    for r in picked:
        frac = fracs[(r["measure"], r["prob"])]
        result[r["measure"]][r["prob"]] = _lerp(r["v_lo"], r["v_hi"], frac)
    return result


def exact_medians(df: DataFrame, cols: list[str], **kwargs) -> dict:
    """``{column: median or None}`` over each column's non-NULL values."""
    q = exact_quantiles(df, cols, [0.5], **kwargs)
    return {c: q[c].get(0.5) for c in cols}
