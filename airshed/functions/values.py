"""Value cleaning and number formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def decimal_text(c: Column | str, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals and no grouping separators.

    Rounds the exact binary value half to even, so 0.25 shows as 0.2 and 0.35
    (stored just below 0.35) as 0.3, the way Python's ``format`` does.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.format_number(col, digits), ",", "")
