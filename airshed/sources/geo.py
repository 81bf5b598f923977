"""GeoJSON point strings exported from an imagery service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_points(df: DataFrame, geo_col: str = "geo") -> DataFrame:
    """Replace a GeoJSON point column by ``lon`` and ``lat``.

    ``lon`` and ``lat`` are the first two elements of the object's
    ``coordinates`` array, if both are numbers; whatever follows them is ignored.
    NULL, malformed or incomplete geometry gives NULL coordinates and keeps the row.
    """
    # The parser stops at the object's end, so text behind it is looked for here.
    whole = F.when(F.col(geo_col).rlike(r"\}\s*$"), F.col(geo_col))
    coords = F.try_variant_get(F.try_parse_json(whole), "$.coordinates", "array<variant>")

    def number(i: int) -> Column:
        value = F.get(coords, i)
        return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
                      F.try_variant_get(value, "$", "double"))

    ok = number(0).isNotNull() & number(1).isNotNull()
    rest = [c for c in df.columns if c != geo_col]
    return df.select(*rest, F.when(ok, number(0)).alias("lon"), F.when(ok, number(1)).alias("lat"))
