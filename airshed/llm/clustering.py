"""Clusters of embedding vectors around centroids, in integer arithmetic.

Every component becomes a whole number of fixed-point steps, so that distances,
sums and centroids are exact and a rerun on other partitions gives the same
clusters.  In each round the centroids stand in the plan as literal arrays:
every vector takes the smallest (distance, number) over them, and the new
centroids are column sums by cluster, combined before the shuffle.  Only the
centroids themselves reach the driver.

Vectors of another length, null vectors and vectors with a null or non-finite
component are left out.  Components beyond 2**27 steps count as that.  Repeated
rows count as often as they come, and a null id stays null.  With fewer vectors
than wanted clusters, each starts one; an empty table gives no rows.  Other
columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.tables import read_table
from airshed.workspace import materialize

# Squared distances of 64 components up to this size still fit a long.
LARGEST = 2 ** 27


def fixed_point(df: DataFrame, id_col: str, vector_col: str, dims: int, steps: int) -> DataFrame:
    """``id``, ``v``, the components in whole steps of 1 / ``steps``, and ``square``, of every usable vector."""
    finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < F.lit(math.inf))
    step = F.transform(vector_col, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * steps))).cast("long"))
    return df.filter((F.size(vector_col) == dims) & finite).select(F.col(id_col).alias("id"), step.alias("v")).withColumn(
        "square", F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """``k`` vectors drawn by the digest of seed and id."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return [r["v"] for r in vectors.orderBy(drawn, "v").limit(k).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """Struct of the squared ``distance`` to the nearest centroid and its number ``cluster``.

    The distance of v and c is v * v + c * c - 2 * v * c.
    """
    def distance(c: list[int]) -> Column:
        products = F.zip_with("v", F.lit(c).cast("array<long>"), lambda x, y: x * y)
        common = F.aggregate(products, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.col("square") + F.lit(sum(x * x for x in c)).cast("long") - 2 * common

    return F.array_min(F.array(*(
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The floored mean of every centroid's vectors; one without vectors stays where it is."""
    dims = len(centroids[0])
    sums = (vectors.groupBy(nearest(centroids)["cluster"].alias("cluster"))
            .agg(F.count("*").alias("n"), *(F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dims))))
    moved = list(centroids)
    for r in sums.collect():
        moved[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(dims)]
    return moved


def cluster_vectors(df: DataFrame, k: int, rounds: int, dims: int, steps: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """(id, cluster, distance) of every usable vector, and the final centroids in fixed-point steps."""
    vectors = materialize(fixed_point(df, id_col, vector_col, dims, steps))
    centroids = first_centroids(vectors, k, seed)
    if not centroids:
        return vectors.selectExpr("id", "0 AS cluster", "0L AS distance"), []
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    placed = vectors.select("id", nearest(centroids).alias("near"))
    return placed.select("id", "near.cluster", "near.distance"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 clusters of the embeddings, with the spread of each and of all."""
    placed, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"), k=40, rounds=5, dims=64)
    placed = materialize(placed)
    spread = {r["cluster"]: r["spread"] for r in
              placed.groupBy("cluster").agg(F.try_sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    number = F.col("cluster")
    return placed.select(
        F.col("id").alias("vec_id"), "cluster", "distance",
        F.get(F.lit([spread.get(i, 0) for i in range(len(centroids))]).cast("array<long>"), number).alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), number).alias("centroid_sha256"))
