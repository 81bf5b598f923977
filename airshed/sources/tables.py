"""Access to the raw input tables of a data set folder.

A data set is a folder holding one Parquet table per input: ``readings``,
``sites``, ``reanalysis``, ``fire_detections``, ``sat_rows``, ``sat_grids``,
``no2_points`` and ``scenarios``.  Each may be a single file or a folder of
files named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from airshed.workspace import join_path

TABLES = ["readings", "sites", "reanalysis", "fire_detections", "sat_rows", "sat_grids",
          "no2_points", "scenarios"]


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` of the data set at ``root``."""
    return spark.read.parquet(table_path(root, name))


def files_mark(spark: SparkSession, root: str, tables: list[str]) -> str:
    """A text that changes whenever a file of ``tables`` is added, removed or rewritten."""
    marks = []
    for name in tables:
        files = read_table(spark, root, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        n, content = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        marks.append(f"{name}:{n}:{content}")
    return "|".join(marks)


def set_mark(spark: SparkSession, path: str, mark: str) -> None:
    """Note beside the finished result at ``path`` which data it was made from."""
    spark.createDataFrame([(mark,)], "mark string").coalesce(1).write.mode("overwrite").parquet(f"{path}_made_from")


def has_mark(spark: SparkSession, path: str, mark: str) -> bool:
    """Whether the result at ``path`` is complete and was made from the data of ``mark``."""
    try:
        noted = spark.read.parquet(f"{path}_made_from")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return [r["mark"] for r in noted.collect()] == [mark]


class DataSet:
    """The raw tables of one data set folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @property
    def reanalysis(self) -> DataFrame:
        return self.table("reanalysis")

    @property
    def fire_detections(self) -> DataFrame:
        return self.table("fire_detections")

    @property
    def sat_rows(self) -> DataFrame:
        return self.table("sat_rows")

    @property
    def sat_grids(self) -> DataFrame:
        return self.table("sat_grids")

    @property
    def no2_points(self) -> DataFrame:
        return self.table("no2_points")

    @property
    def scenarios(self) -> DataFrame:
        return self.table("scenarios")
