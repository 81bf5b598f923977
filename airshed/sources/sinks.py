"""Writing result tables: Parquet stages and the analysts' CSV hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_sorted_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Headed CSV sorted by ``order`` across its part files, replacing any earlier export.

    Doubles are written in their shortest round-trip form, NULL as an empty field and
    an empty text as "", so reading the export back gives the same values.
    """
    (df.orderBy(*order).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "\"\"").option("escape", "\"")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV export back with the given schema; texts may hold line breaks."""
    # A mark that no text holds stands for empty fields, to tell them from empty texts.
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("escape", "\"").option("nullValue", "\0").option("emptyValue", "").csv(path))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same multiset of rows (compared on the cluster)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
