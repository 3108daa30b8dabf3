"""Filters that let tasks drop rows whose key is surely not wanted.

A bitmap with one place per key (and some shared places) goes with the tasks.
Rows that pass by chance are sorted out by the join that follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of the largest bitmap, as a power of two: 16 MB.
MOST_BITS = 27


def membership(keys: DataFrame) -> np.ndarray:
    """A bitmap of the values in a table's only column, which are 64-bit hashes.
    It has about eight places per key, up to the largest size."""
    keys = keys.toDF("key")
    bits = min(max(keys.count().bit_length() + 3, 15), MOST_BITS)
    # Bitmaps are numbered and filled from place 1 on.
    place = F.col("key").bitwiseAND((1 << bits) - 1) + 1
    parts = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    found = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for part in parts:
        start = (part["part"] - 1) * len(part["bits"])
        found[start:start + len(part["bits"])] = np.frombuffer(part["bits"], dtype=np.uint8)
    return found


def maybe_in(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of the bitmap."""
    place = keys.view(np.uint64) & np.uint64(8 * len(found) - 1)
    return (found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def keep_wanted(rows: DataFrame, column: str, found: np.ndarray) -> DataFrame:
    """The rows whose ``column``, a 64-bit hash without nulls, may be wanted."""
    return rows.mapInArrow(_filter(column, found), rows.schema)


def _filter(column: str, found: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe_in(found, batch.column(column).to_numpy())))
    return run
