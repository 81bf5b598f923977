"""Streaming jobs over arriving readings and fire detections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airshed.functions.aqi import aqi_category, pm25_to_aqi
from airshed.functions.values import nan_to_null
from airshed.sources import batches
from airshed.sources.tables import read_table
from airshed.workspace import job_dir, join_path, materialize

# State store that keeps large streaming state on local disk of each executor.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, or in the one named by ``name_glob`` there.

    ``name_glob`` may match a single file or a folder of files, as tables are stored.
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        folder = join_path(folder, name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _run(query_writer, available_now: bool = True):
    q = (query_writer.trigger(availableNow=True) if available_now else query_writer).start()
    q.awaitTermination()
    return q


# ------------------------------------------------------------ readings upsert


def readings_upsert_stream(stream: DataFrame, out: str) -> None:
    """Apply each micro-batch of readings as an upsert into the keyed table at ``out``."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        batches.merge_readings_batch(spark, out, f"stream-{batch_id}", batch)

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", join_path(out, "checkpoint")))


def stream_readings_upsert(spark: SparkSession, root: str, out: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keyed readings table maintained from the readings stream; latest version per slot."""
    out = out or job_dir(spark, "stream_readings_upsert", root)
    schema = read_table(spark, root, "readings").schema
    readings_upsert_stream(file_stream(spark, root, schema, "readings.parque[t]", files_per_batch), out)
    return batches.read_upserted(spark, out)


# ------------------------------------------------------------ daily site means


def daily_means_stream(stream: DataFrame, out: str, allowance_days: int = 3) -> None:
    """Daily means per site, leaving out rows received on or after date + ``allowance_days``.

    Every micro-batch stores its rows under ``out``/rows and recomputes the
    days they touch from there, exact repeats counted once.  A day's values
    therefore depend on its rows alone, not on the order in which files arrive,
    and a replayed batch writes the same rows again.  ``out``/means holds all
    days, ``out``/final those whose allowance has passed by the latest received
    row, and ``out``/late the number of left-out rows per date.
    """
    spark = stream.sparkSession
    rows_root = join_path(out, "rows")
    tagged = (stream.withColumn("date", F.to_date("ts"))
              .withColumn("close_at", F.to_timestamp_ntz(F.date_add(F.col("date"), allowance_days)))
              .withColumn("late", F.col("received_at") >= F.col("close_at"))
              .withColumn("period", F.date_format("date", "yyyy-MM")))
    stored = StructType([*tagged.schema.fields, StructField("batch", LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").partitionBy("late", "period")
         .parquet(join_path(rows_root, f"batch={batch_id}")))
        rows = spark.read.schema(stored).parquet(rows_root)
        # The calendar bounds the touched days.
        touched = rows.where(F.col("batch") == batch_id).select("late", "period", "date").distinct().collect()

        def rows_of_touched_days(late: bool) -> DataFrame | None:
            days = [r for r in touched if r["late"] is late]
            return rows.where((F.col("late") == late) & F.col("period").isin(list({r["period"] for r in days}))
                              & F.col("date").isin([r["date"] for r in days])) if days else None

        kept, left_out = rows_of_touched_days(False), rows_of_touched_days(True)
        if kept is not None:
            means = materialize(kept.dropDuplicates(stream.columns).groupBy("site", "date").agg(
                F.count(F.lit(1)).alias("n_readings"),
                *[F.avg(nan_to_null(m)).alias(f"{m}_mean") for m in ("pm25", "pm10", "no2", "co")],
                F.max("received_at").alias("last_received"),
                F.max("close_at").alias("close_at"),
                F.max("period").alias("period")))
            batches.upsert_keyed(spark, join_path(out, "means"), f"stream-{batch_id}", means, ["site", "date"], "period")
            close_days(spark, out, batch_id, means)
        if left_out is not None:
            late_rows = left_out.groupBy("date").agg(F.count(F.lit(1)).alias("late_rows"))
            batches.upsert_keyed(spark, join_path(out, "late"), f"stream-{batch_id}", late_rows, ["date"])

    _run(tagged.writeStream.foreachBatch(apply).option("checkpointLocation", join_path(out, "checkpoint_rows")))


def close_days(spark: SparkSession, out: str, batch_id: int, means: DataFrame) -> None:
    """Write the days whose allowance passed during this micro-batch to ``out``/final.

    The mark is the latest received time of the rows kept so far; a day is
    final once its close is at or before the mark.  Each micro-batch writes, into
    its own folder, the days closed since the previous mark and those of
    ``means`` closed earlier, which files out of order have changed since.
    """
    marks_path = join_path(out, "marks")
    marks = batches.read_or_none(spark, marks_path)
    prev = None if marks is None else marks.where(F.col("batch_id") < batch_id).agg(F.max("mark")).first()[0]
    seen = means.agg(F.max("last_received")).first()[0]
    mark = max(m for m in (prev, seen) if m is not None)
    (spark.createDataFrame([(batch_id, mark)], "batch_id long, mark timestamp_ntz")
     .write.mode("overwrite").parquet(join_path(marks_path, f"batch={batch_id}")))
    closed = batches.read_keyed(spark, join_path(out, "means"), "period").where(F.col("close_at") <= F.lit(mark))
    if prev is not None:
        changed = closed.where(F.col("close_at") <= F.lit(prev)).join(means.select("site", "date"), ["site", "date"], "left_semi")
        closed = closed.where(F.col("close_at") > F.lit(prev)).unionByName(changed)
    closed.write.mode("overwrite").parquet(join_path(out, "final", f"batch={batch_id}"))


def read_final_days(spark: SparkSession, out: str) -> DataFrame:
    """Days whose 48-hour allowance has passed, as last emitted."""
    final = spark.read.parquet(join_path(out, "final"))
    values = F.struct(*[c for c in final.columns if c not in ("site", "date", "batch")])
    return final.groupBy("site", "date").agg(F.max_by(values, "batch").alias("last")).select("site", "date", "last.*")


def read_daily_means(spark: SparkSession, out: str) -> DataFrame:
    table = batches.read_keyed(spark, join_path(out, "means"), "period")
    if table is None:
        return spark.createDataFrame(
            [], "site string, date date, n_readings bigint, pm25_mean double, pm10_mean double, "
                "no2_mean double, co_mean double")
    return table.select("site", "date", "n_readings", "pm25_mean", "pm10_mean", "no2_mean", "co_mean")


def stream_daily_site_means(spark: SparkSession, root: str, out: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Streaming daily means per site with a 48-hour allowance after each day ends."""
    out = out or job_dir(spark, "stream_daily_site_means", root)
    schema = read_table(spark, root, "readings").schema
    daily_means_stream(file_stream(spark, root, schema, "readings.parque[t]", files_per_batch), out)
    return read_daily_means(spark, out)


# ------------------------------------------------------------ rolling air quality

ROLLING_COLUMNS = "site string, window_end timestamp_ntz, n_readings bigint, pm25_24h double, aqi double, aqi_category string"
HIGHEST_INDEX = 500.0


def rolling_aqi(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 and index of the 24 hours before every clock hour, per site.

    Readings are summed per hour first; each hour then counts in its 24 windows.  The
    hours of a day lie together for that, so that a task sees the windows of its own days only.
    """
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hourly = (readings.withColumn("pm25", nan_to_null("pm25")).where(F.col("pm25").isNotNull())
              .groupBy("site", F.window("ts", "1 hour").alias("hour"))
              .agg(F.count("*").alias("n"), F.sum("pm25").alias("total"))
              .select("site", F.col("hour.start").alias("hour"), "n", "total")
              .repartition(tasks, "site", F.to_date("hour")))
    means = (hourly.groupBy("site", F.window("hour", "24 hours", "1 hour").alias("day"))
             .agg(F.sum("n").alias("n_readings"), (F.sum("total") / F.sum("n")).alias("pm25_24h")))
    return (means.withColumn("aqi", F.least(pm25_to_aqi("pm25_24h"), F.lit(HIGHEST_INDEX)))
            .select("site", F.col("day.end").alias("window_end"), "n_readings", "pm25_24h", "aqi",
                    aqi_category("aqi").alias("aqi_category")))


def rolling_aqi_stream(stream: DataFrame, out: str, allowance_hours: int = 48) -> None:
    """Keep the rolling index up to date, leaving out rows received ``allowance_hours`` or more after ``ts``.

    Every micro-batch stores its rows under ``out``/rows and recomputes the windows
    that end on the days it touches or the days after, exact repeats counted once.
    The result depends on the stored rows alone, and a replayed batch stores the
    same rows again.
    """
    spark = stream.sparkSession
    rows_root = join_path(out, "rows")
    kept = (stream.where(F.col("received_at") < F.col("ts") + F.make_dt_interval(hours=F.lit(allowance_hours)))
            .withColumn("date", F.to_date("ts")))
    stored = StructType([*kept.schema.fields, StructField("batch", LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Tasks sort what they write by date; shares of bounded size keep large files from filling their memory.
        (batch.hint("rebalance", "date").write.mode("overwrite").partitionBy("date")
         .parquet(join_path(rows_root, f"batch={batch_id}")))
        rows = spark.read.schema(stored).parquet(rows_root)
        # The calendar bounds the touched days.
        touched = {r["date"] for r in rows.where(F.col("batch") == batch_id).select("date").distinct().collect()}
        if not touched:
            return
        day = timedelta(days=1)
        ends = touched | {d + day for d in touched}
        read = ends | {d - day for d in ends}
        # Repeats meet first: a task then compares one share of the rows, not all those of the files it reads.
        near = rows.where(F.col("date").isin(list(read))).repartition(*stream.columns)
        windows = (rolling_aqi(near.dropDuplicates(stream.columns))
                   .withColumn("date", F.to_date("window_end")).where(F.col("date").isin(list(ends))))
        batches.publish(spark, join_path(out, "windows"), f"stream-{batch_id}", windows, ["date"])

    _run(kept.writeStream.foreachBatch(apply).option("checkpointLocation", join_path(out, "checkpoint")))


def read_rolling_aqi(spark: SparkSession, out: str) -> DataFrame:
    table = batches.read_published(spark, join_path(out, "windows"), ["date"])
    return spark.createDataFrame([], ROLLING_COLUMNS) if table is None else table.drop("date")


def stream_rolling_aqi(spark: SparkSession, root: str, out: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Running 24-hour PM2.5 mean and air quality index per site for every clock hour."""
    out = out or job_dir(spark, "stream_rolling_aqi", root)
    schema = read_table(spark, root, "readings").schema
    rolling_aqi_stream(file_stream(spark, root, schema, "readings.parque[t]", files_per_batch), out)
    return read_rolling_aqi(spark, out)


# ------------------------------------------------------------ daily fire counts


def fire_counts_stream(stream: DataFrame, out: str) -> None:
    """Distinct detections per acquisition date, upserted into ``out`` after every micro-batch.

    There is no lateness cutoff, so every distinct detection stays in the
    deduplication state (kept in RocksDB on executor disks).
    """
    spark = stream.sparkSession
    _use_rocksdb(spark)
    counts = stream.dropDuplicates().groupBy("acq_date").agg(F.count(F.lit(1)).alias("fires"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batches.upsert_keyed(spark, out, f"stream-{batch_id}", batch, ["acq_date"])

    _run(counts.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", join_path(out, "checkpoint")))


def stream_daily_fire_counts(spark: SparkSession, root: str, out: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Running count of distinct fire detections per acquisition date."""
    out = out or job_dir(spark, "stream_daily_fire_counts", root)
    schema = read_table(spark, root, "fire_detections").schema
    fire_counts_stream(file_stream(spark, root, schema, "fire_detections.parque[t]", files_per_batch), out)
    table = batches.read_keyed(spark, out)
    if table is None:
        return spark.createDataFrame([], "acq_date date, fires bigint")
    return table.select("acq_date", "fires")
