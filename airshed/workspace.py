"""Where jobs keep their written tables, model files and stream checkpoints.

Jobs write into a workspace under the folder that the cluster names in
``spark.checkpoint.dir``: that folder is shared by every executor, so a table
written there survives the loss of any executor, and reading it back cuts the
lineage of long plans.  Only a local-mode session without the setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_SUBDIR = "airshed"

# Spark deletes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not root and not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: a cluster needs a shared folder for "
                "job outputs and checkpoints"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="airshed-"))
    # Spark adds a folder of its own to the one it was given, the same for the whole session.
    return (root or sc.getCheckpointDir()).rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs; reruns land in the same place."""
    tag = hashlib.sha1("|".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{_SUBDIR}/{job}/{tag}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and object-store URIs alike."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def write_report(spark: SparkSession, path: str, rows: list[dict], schema: str) -> None:
    """Write a small report table (metrics, counts) as Parquet and log it."""
    import logging

    logging.getLogger("airshed").info("report %s: %s", path, rows)
    spark.createDataFrame([tuple(r.values()) for r in rows], schema).write.mode("overwrite").parquet(path)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used before steps that pass over the same intermediate table several
    times (exact medians, several side outputs), so the raw tables behind it
    are scanned once.  The files that the computation exchanged between tasks are
    deleted as soon as the table is written, not when the JVM next collects garbage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # A plan of its own: another use of ``df`` must not look for the deleted files.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
