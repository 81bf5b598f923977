"""Batch merges and streams give the same table whatever the batching, order, repeats or restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.plans.ingest_sql import UPSERT_STATION_READINGS_SQL
from airshed.plans.hotspots_sql import INGEST_RASTER_CELLS_SQL
from airshed.sources import batches
from airshed.sources.tables import DataSet
from airshed.streaming import jobs
from airshed.streaming.jobs_sql import STREAM_DAILY_FIRE_COUNTS_SQL, STREAM_DAILY_SITE_MEANS_SQL
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_ignores_batch_order_and_repeats(spark, odd):
    raw = DataSet(spark, odd).readings
    keyed = raw.withColumn("b", F.date_format("received_at", "yyyy-MM"))
    ids = [r.b for r in keyed.select("b").distinct().orderBy("b").collect()]
    first, second = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for b in ids:
        batches.merge_readings_batch(spark, first, b, keyed.where(F.col("b") == b).drop("b"))
    for b in reversed(ids):
        batches.merge_readings_batch(spark, second, b, keyed.where(F.col("b") == b).drop("b"))
    # The same delivery merged again under a new id changes nothing.
    batches.merge_readings_batch(spark, second, "again", keyed.where(F.col("b") == ids[0]).drop("b"))
    assert not batches.merge_readings_batch(spark, second, ids[0], raw)
    a, b = batches.read_upserted(spark, first), batches.read_upserted(spark, second)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert_matches(a, UPSERT_STATION_READINGS_SQL, odd, ["monitor_id", "ts"])


def test_raster_batches_replace_only_their_partitions(spark, odd):
    ds = DataSet(spark, odd)
    strips = ds.sat_rows.withColumn("m", F.regexp_extract("source_path", r"Month_([0-9]+)", 1).cast("int"))
    out = tempfile.mkdtemp(prefix="run-")
    for m in (3, 1, 2):
        batches.apply_raster_batch(spark, out, f"m{m}", strips.where(F.col("m") == m).drop("m"), ds.sat_grids)
    before = _rows(batches.read_cells(spark, out))
    batches.apply_raster_batch(spark, out, "m1-again", strips.where(F.col("m") == 1).drop("m"), ds.sat_grids)
    assert _rows(batches.read_cells(spark, out)) == before
    for m in range(4, 13):
        batches.apply_raster_batch(spark, out, f"m{m}", strips.where(F.col("m") == m).drop("m"), ds.sat_grids)
    assert_matches(batches.read_cells(spark, out), INGEST_RASTER_CELLS_SQL, odd, ["variable", "month", "row", "col"])


def test_raster_batch_with_other_grid_fails(spark, odd):
    ds = DataSet(spark, odd)
    out = tempfile.mkdtemp(prefix="run-")
    one = ds.sat_rows.where(F.col("source_path").contains("Month_1."))
    batches.apply_raster_batch(spark, out, "first", one, ds.sat_grids)
    shifted = ds.sat_grids.withColumn("x0", F.col("x0") + 1.0)
    two = ds.sat_rows.where(F.col("source_path").contains("Month_2."))
    with pytest.raises(ValueError):
        batches.apply_raster_batch(spark, out, "second", two, shifted)


def _split_into_files(df, folder, key, n):
    """Write rows into ``n`` files in ``key`` order, one file per write, as arrivals would."""
    ordered = df.withColumn("__k", F.ntile(n).over(Window.orderBy(key)))
    paths = []
    for i in range(1, n + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ordered.where(F.col("__k") == i).drop("__k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, upto, source):
    """Deliver the first ``upto`` files, stamping increasing modification times so they arrive in order."""
    base = 1_700_000_000
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(source, os.path.basename(p) + ".parquet")
                if not os.path.exists(target):
                    with open(os.path.join(p, name), "rb") as fin, open(target, "wb") as fout:
                        fout.write(fin.read())
                    os.utime(target, (base + 60 * i, base + 60 * i))


@pytest.mark.parametrize("which", ["means", "fires", "upsert"])
def test_stream_restart_gives_same_result(spark, odd, which):
    ds = DataSet(spark, odd)
    table, key = ("fire_detections", "acq_date") if which == "fires" else ("readings", "received_at")
    raw = ds.table(table)
    work = tempfile.mkdtemp(prefix="run-")
    paths = _split_into_files(raw, os.path.join(work, "parts"), key, 6)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out = os.path.join(work, "out")
    run = {
        "means": lambda: jobs.daily_means_stream(jobs.file_stream(spark, source, raw.schema, None, 1), out),
        "fires": lambda: jobs.fire_counts_stream(jobs.file_stream(spark, source, raw.schema, None, 2), out),
        "upsert": lambda: jobs.readings_upsert_stream(jobs.file_stream(spark, source, raw.schema, None, 2), out),
    }[which]
    _stage(paths, 3, source)
    run()
    _stage(paths, 6, source)
    run()
    run()
    if which == "means":
        assert_matches(jobs.read_daily_means(spark, out), STREAM_DAILY_SITE_MEANS_SQL, odd, ["site", "date"])
    elif which == "fires":
        got = batches.read_keyed(spark, out).select("acq_date", "fires")
        assert_matches(got, STREAM_DAILY_FIRE_COUNTS_SQL, odd, ["acq_date"])
    else:
        assert_matches(batches.read_upserted(spark, out), UPSERT_STATION_READINGS_SQL, odd, ["monitor_id", "ts"])


def test_stream_counts_late_rows_per_date(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    jobs.stream_daily_site_means(spark, odd, out=out)
    late = batches.read_keyed(spark, os.path.join(out, "late")).select("date", "late_rows")
    sql = ("SELECT CAST(ts AS DATE) AS date, count(*) AS late_rows FROM readings "
           "WHERE received_at >= CAST(CAST(ts AS DATE) + INTERVAL 3 DAY AS TIMESTAMP) GROUP BY 1")
    assert_matches(late, sql, odd, ["date"])
    final = jobs.read_final_days(spark, out)
    keyed = batches.read_keyed(spark, os.path.join(out, "means"), "period")
    mark = keyed.agg(F.max("last_received")).first()[0]
    assert final.select("site", "date").distinct().count() == final.count() > 0
    assert final.count() == keyed.where(F.col("close_at") <= F.lit(mark)).count()
    assert final.where(F.col("close_at") > F.lit(mark)).count() == 0


def test_grown_and_changed_deliveries_arrive(spark, odd, scratch):
    """Later rows of a known month, a corrected raster file, and a folder a stopped run left behind."""
    raw = DataSet(spark, odd).readings
    month = F.date_format("received_at", "yyyy-MM")
    batches.upsert_in_batches(spark, raw.where("monitor_id % 3 > 0"), scratch, month)
    # Made up for the test: half a version that was never published.
    batches.write_partitioned(batches.upsert_rows(raw.limit(5)).withColumn("slot_date", F.to_date("ts")),
                              os.path.join(scratch, "table", "version=99999"), ["slot_date"])
    assert_matches(batches.upsert_in_batches(spark, raw, scratch, month), UPSERT_STATION_READINGS_SQL, odd, ["monitor_id", "ts"])
    assert batches.changed_batches(spark, raw, scratch, scratch, month) == {}

    strips, grids = DataSet(spark, odd).sat_rows, DataSet(spark, odd).sat_grids
    out, one = os.path.join(scratch, "rasters"), F.lit("all")
    for delivery in (strips.where("row % 2 = 0"), strips):
        for b, mark in batches.changed_batches(spark, delivery, out, os.path.join(out, "cells"), one).items():
            assert batches.apply_raster_batch(spark, out, b, batches.landed_batch(spark, out, b), grids, mark=mark)
    assert_matches(batches.read_cells(spark, out), INGEST_RASTER_CELLS_SQL, odd, ["variable", "month", "row", "col"])


@pytest.mark.parametrize("table,job,sql,keys", [
    ("readings", jobs.stream_readings_upsert, UPSERT_STATION_READINGS_SQL, ["monitor_id", "ts"]),
    ("fire_detections", jobs.stream_daily_fire_counts, STREAM_DAILY_FIRE_COUNTS_SQL, ["acq_date"])])
def test_streams_read_folder_tables(spark, odd, scratch, table, job, sql, keys):
    DataSet(spark, odd).table(table).repartition(6).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert_matches(job(spark, scratch, out=os.path.join(scratch, "out")), sql, odd, keys)


def test_daily_means_of_files_out_of_order(spark, odd, scratch):
    """Files in any order, one reading dated far ahead: the same days, closed ones corrected."""
    raw = DataSet(spark, odd).readings
    # Made up for the test: a clock that ran ahead.
    ahead = raw.orderBy("received_at").limit(1).withColumn("ts", F.expr("TIMESTAMP_NTZ '2030-05-01 00:00:00'"))
    paths = _split_into_files(raw.unionByName(ahead), os.path.join(scratch, "parts"), "received_at", 5)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    os.makedirs(source)
    _stage([paths[i] for i in (3, 0, 4, 2, 1)], 5, source)
    jobs.daily_means_stream(jobs.file_stream(spark, source, raw.schema, None, 1), out)
    means = jobs.read_daily_means(spark, out).where("date < '2030-01-01'")
    assert_matches(means, STREAM_DAILY_SITE_MEANS_SQL, odd, ["site", "date"])
    final = jobs.read_final_days(spark, out).select(means.columns)
    assert final.count() > 0 and final.exceptAll(means).isEmpty()


def test_merges_read_only_the_newest_folders(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "kind string, v int")

    batches.publish(spark, scratch, "a", rows(("x=1", 1), ("y", 2), (None, 3)), ["kind"])
    batches.publish(spark, scratch, "b", rows(("x=1", 4)), ["kind"])
    batches.publish(spark, scratch, "c", rows(("y", 0)).where("false"), ["kind"])
    table = batches.read_published(spark, scratch, ["kind"])
    assert sorted(map(str, table.select("kind", "v").collect())) == sorted(map(str, rows(("x=1", 4), ("y", 2), (None, 3)).collect()))
    assert len({f.split("version=")[1] for f in table.inputFiles()}) == 3
    part = batches.read_published(spark, scratch, ["kind"], {"x=1"})
    assert [r.v for r in part.collect()] == [4] and all("version=2" in f for f in part.inputFiles())
    assert batches.read_published(spark, scratch, ["kind"], {"z"}) is None


def test_rolling_index_stores_each_day_once_per_batch(spark, scratch):
    """Tasks get whole days to write, however the delivered files are cut."""
    rows = spark.range(4000, numPartitions=4).select(
        F.concat(F.lit("s"), F.col("id") % 3).alias("site"), (F.col("id") % 50).cast("double").alias("pm25"),
        F.expr("TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(0, 0, 15 * (id % 480))").alias("ts"))
    rows = rows.withColumn("received_at", F.col("ts"))
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    rows.write.parquet(source)
    jobs.rolling_aqi_stream(jobs.file_stream(spark, source, rows.schema), out)
    assert len(spark.read.parquet(os.path.join(out, "rows")).inputFiles()) == 5
    noon = jobs.read_rolling_aqi(spark, out).where("site = 's0' AND window_end = '2024-03-03 12:00:00'").first()
    window = rows.distinct().where("site = 's0' AND ts >= '2024-03-02 12:00:00' AND ts < '2024-03-03 12:00:00'")
    n, mean = window.agg(F.count("*"), F.avg("pm25")).first()
    assert noon.n_readings == n > 0 and noon.pm25_24h == pytest.approx(mean)


def test_versions_are_exchanged_once(spark, odd):
    """The row that a task keeps of a slot is also what it is ordered by."""
    rows = batches.latest_version(batches.upsert_rows(DataSet(spark, odd).readings))
    exchanged = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "partial_max" in line]
    assert exchanged and not any("max_by" in line for line in exchanged)
