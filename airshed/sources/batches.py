"""Batch-by-batch merges into partitioned tables, safe to stop, rerun and restart.

A merge writes the partitions that its batch touches into a new version folder
and then publishes the folder with one log entry.  Readers take the newest
published version of each partition, so nothing is replaced before its successor
is complete, and a folder that a stopped run left behind is never read.

The log also holds each delivery's row count and content hash.  A delivery that
has grown or changed is merged again; merging the same rows twice gives the same
table.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from airshed.columns import MEASURES
from airshed.functions.values import nan_to_null
from airshed.operators.raster import GRID_COLUMNS, band_strips, explode_cells, grid_table
from airshed.sources.rasters import check_strips_have_grids, write_partitioned
from airshed.workspace import join_path

UPSERT_COLUMNS = ["monitor_id", "ts", "site"] + MEASURES + ["received_at"]


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or none with files
            return None
        raise


LOG_SCHEMA = "batch_id string, version long, mark string, folders array<string>"


def _log(spark: SparkSession, root: str) -> list:
    log = read_or_none(spark, join_path(root, "batches"), LOG_SCHEMA)
    return [] if log is None else sorted(log.collect(), key=lambda r: r["version"])


def committed_batches(spark: SparkSession, root: str) -> dict[str, str | None]:
    """The batches merged into the table at ``root``, each with the mark of its last merge."""
    return {r["batch_id"]: r["mark"] for r in _log(spark, root)}


def version_path(root: str, version: int) -> str:
    return join_path(root, "table", f"version={version}")


def _partition_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """The partition folders below ``path``, from the list of its files."""
    written = read_or_none(spark, path)
    files = [] if written is None else written.inputFiles()
    return sorted({unquote("/".join(f.split("/")[-1 - depth:-1])) for f in files})


def publish(spark: SparkSession, root: str, batch_id: str, rows: DataFrame, by: list[str],
            mark: str | None = None) -> None:
    """Make ``rows`` the whole content of the partitions of ``by`` that they touch."""
    version = max((r["version"] for r in _log(spark, root)), default=0) + 1
    path = version_path(root, version)
    # Partitions get few files each, and large ones are still written by several tasks.
    write_partitioned(rows.hint("rebalance", *by), path, by)
    entry = (batch_id, version, mark, _partition_folders(spark, path, len(by)))
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(join_path(root, "batches"))


def read_published(spark: SparkSession, root: str, by: list[str], only: set[str | None] | None = None) -> DataFrame | None:
    """The newest published version of every partition; None if there is none.

    The log tells which folders these are, so older versions are neither listed nor
    read.  With ``only``, partitions with other values of the first column are left out too.
    """
    newest = {}
    for entry in _log(spark, root):
        path = version_path(root, entry["version"])
        folders = entry["folders"]
        if folders is None:  # logged before folders were noted
            folders = _partition_folders(spark, path, len(by))
        newest |= {folder: path for folder in folders}

    def value(folder: str) -> str | None:
        text = folder.split("/")[0].split("=", 1)[1]
        return None if text == "__HIVE_DEFAULT_PARTITION__" else unquote(text)

    wanted = [join_path(path, folder) for folder, path in newest.items() if only is None or value(folder) in only]
    if not wanted:
        return None
    return spark.read.option("basePath", join_path(root, "table")).parquet(*wanted).drop("version")


def _old_rows(spark: SparkSession, root: str, rows: DataFrame, by: str) -> DataFrame | None:
    """The published rows of the partitions that ``rows`` touch (few: the calendar bounds them)."""
    touched = {r[0] for r in rows.select(F.col(by).cast("string")).distinct().collect()}
    return read_published(spark, root, [by], touched)


# ---------------------------------------------------------------- readings


def latest_version(rows: DataFrame, keys: list[str] = ("monitor_id", "ts")) -> DataFrame:
    """One row per key: the greatest ``received_at``, then a present ``pm25``, then the larger.

    Remaining ties are broken on every other column, so the choice does not
    depend on row order, batch boundaries or partitioning.
    """
    keys = list(keys)
    others = [c for c in UPSERT_COLUMNS if c not in keys]
    # The ordered columns are the whole row, so tasks exchange it once.
    order = F.struct("received_at", F.col("pm25").isNotNull().alias("has_pm25"), "pm25",
                     *[c for c in others if c not in ("received_at", "pm25")])
    return rows.groupBy(*keys).agg(F.max(order).alias("__row")).select(*keys, "__row.*").select(*UPSERT_COLUMNS)


def upsert_rows(raw: DataFrame) -> DataFrame:
    """Readings in upsert form: NaN as NULL, sparse measures dropped, keyed columns first."""
    return raw.select(
        F.col("monitor_id").cast("bigint").alias("monitor_id"), "ts", "site",
        *[nan_to_null(m).alias(m) for m in MEASURES], "received_at")


def merge_readings_batch(spark: SparkSession, root: str, batch_id: str, batch: DataFrame,
                         mark: str | None = None) -> bool:
    """Merge one batch of raw readings into the keyed table at ``root``; False if already merged.

    The table is partitioned by the date of ``ts``; only the dates of the batch
    are read and written.  A batch with another ``mark`` than before is merged again.
    """
    done = committed_batches(spark, root)
    if batch_id in done and done[batch_id] == mark:
        return False
    rows = upsert_rows(batch).withColumn("slot_date", F.to_date("ts"))
    old = _old_rows(spark, root, rows, "slot_date")
    if old is not None:
        rows = rows.unionByName(old)
    publish(spark, root, batch_id, latest_version(rows).withColumn("slot_date", F.to_date("ts")), ["slot_date"], mark)
    return True


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    """The keyed readings table in its output columns."""
    return read_published(spark, root, ["slot_date"]).select(*UPSERT_COLUMNS)


def changed_batches(spark: SparkSession, raw: DataFrame, root: str, log_root: str, batch_key) -> dict[str, str]:
    """Deliveries that the log lacks or knows with other content: id and mark.

    Their rows are written to a landing table partitioned by delivery; the rest
    of the input is only read for its hash.
    """
    # A text prefix keeps partition values from being read back as numbers or dates.
    keyed = raw.withColumn("batch", F.concat(F.lit("batch-"), batch_key.cast("string")))
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    marks = {r["batch"]: f"{r['n']}:{r['content']}" for r in
             keyed.groupBy("batch").agg(F.count("*").alias("n"), content.alias("content")).collect()}
    done = committed_batches(spark, log_root)
    changed = {b: m for b, m in sorted(marks.items()) if done.get(b) != m}
    if changed:
        (keyed.where(F.col("batch").isin(list(changed))).write.mode("overwrite")
         .partitionBy("batch").parquet(join_path(root, "landing")))
    return changed


def landed_batch(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """The rows of one landed delivery, without the batch column."""
    return spark.read.parquet(join_path(root, "landing")).where(F.col("batch") == batch_id).drop("batch")


def upsert_in_batches(spark: SparkSession, raw: DataFrame, root: str, batch_key) -> DataFrame:
    """Merge ``raw`` into the keyed table one delivery per value of ``batch_key``, in order."""
    for batch_id, mark in changed_batches(spark, raw, root, root, batch_key).items():
        merge_readings_batch(spark, root, batch_id, landed_batch(spark, root, batch_id), mark)
    return read_upserted(spark, root)


# ---------------------------------------------------------------- rasters


def apply_raster_batch(spark: SparkSession, root: str, batch_id: str, strips: DataFrame,
                       sat_grids: DataFrame, band: int = 1, mark: str | None = None) -> bool:
    """Load the files of one delivery into the cell table; False if already applied with this ``mark``.

    Only the (variable, month) partitions of the delivered files are
    replaced; a file delivered again replaces its partition instead of adding
    rows.  The batch fails when a file's grid differs from the grid already
    stored for its variable.
    """
    done = committed_batches(spark, join_path(root, "cells"))
    if batch_id in done and done[batch_id] == mark:
        return False
    b = band_strips(strips, band)
    grids = grid_table(sat_grids)
    check_strips_have_grids(b, grids)
    files = b.select("source_path").distinct()
    new_grids = grids.join(files, "source_path").select("variable", "month", *GRID_COLUMNS)
    stored = read_published(spark, join_path(root, "grids"), ["variable", "month"])
    incoming = new_grids.select("variable", *GRID_COLUMNS).distinct()
    known = (stored.select("variable", *GRID_COLUMNS).distinct()
             if stored is not None else None)
    both = incoming if known is None else incoming.unionByName(known).distinct()
    clash = both.groupBy("variable").count().where(F.col("count") > 1).collect()
    if clash:
        raise ValueError(f"batch {batch_id}: grid differs for {[r['variable'] for r in clash]}")
    # The cells' log is written last, so a stopped delivery is loaded again as a whole.
    publish(spark, join_path(root, "grids"), batch_id, new_grids, ["variable", "month"], mark)
    publish(spark, join_path(root, "cells"), batch_id, explode_cells(b), ["variable", "month"], mark)
    return True


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = read_published(spark, join_path(root, "cells"), ["variable", "month"])
    return cells.select("variable", "month", "row", "col", "value")


# ---------------------------------------------------------------- keyed tables


def upsert_keyed(spark: SparkSession, root: str, batch_id: str, rows: DataFrame, keys: list[str],
                 partition_col: str | None = None) -> None:
    """Replace the rows of ``keys`` present in ``rows`` in the table at ``root``/table.

    Rows carry complete values (not increments), so merging the same batch
    twice leaves the table unchanged.  With ``partition_col`` only the
    partitions the batch touches are read and rewritten.
    """
    part = partition_col or "part"
    incoming = rows if partition_col else rows.withColumn(part, F.lit(0))
    old = _old_rows(spark, root, incoming, part)
    if old is not None:
        incoming = incoming.unionByName(old.join(rows.select(*keys), keys, "left_anti").select(*incoming.columns))
    publish(spark, root, batch_id, incoming, [part])


def read_keyed(spark: SparkSession, root: str, partition_col: str | None = None) -> DataFrame | None:
    table = read_published(spark, root, [partition_col or "part"])
    return table if table is None or partition_col else table.drop("part")
