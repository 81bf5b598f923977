"""Broadcasting of dimension tables behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table, in rows, that a join ships whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Larger tables are returned unchanged and the planner falls back to a
    shuffled join (which adaptive execution may still turn into a broadcast
    once it has seen the real sizes).  The count reads only what the plan
    needs, usually parquet footers for a plain table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
