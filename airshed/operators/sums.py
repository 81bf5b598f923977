"""Sums of number arrays over all tasks of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Arrays that one task, and at last the driver, adds up.
FAN_IN = 16


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for value in batch.column(0):
            array = np.frombuffer(value.as_buffer(), np.float64)
            total = array.copy() if total is None else total + array
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def tree_sum(sums: DataFrame, parts: int) -> np.ndarray:
    """The sum of all arrays of doubles in ``sums`` (one binary column), about one from each of ``parts`` partitions.

    Arrays are added on the executors in rounds, so the driver gets few of them
    however many partitions there are.
    """
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        sums = sums.repartition(parts).mapInArrow(_add, "sums binary")
    return np.sum([np.frombuffer(r[0], np.float64) for r in sums.collect()], axis=0)
