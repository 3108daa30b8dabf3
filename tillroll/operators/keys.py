"""Collapse re-delivered rows and enforce one row per natural key.

The export re-sends some rows unchanged. Those copies collapse; a key that
still has two different rows afterwards is a data error that stops the job.

The check is part of the plan itself, not a separate pass. Rows are grouped by
their key, and each group keeps the smallest and the largest hash of its rows:
if these differ, the rows differ, and an error is raised while the task runs.
All columns are read to hash them, but only the columns that the job uses are
shuffled, and copies already collapse before the shuffle, however many there
are. Later joins on the same key reuse the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of a table of keys or products that goes whole to every task: a few
#: hundred MB at most.
MOST_SENT = 2_000_000
_ROW, _LEAST, _GREATEST = "__row", "__least", "__greatest"


def key_text(keys: Sequence[str]) -> Column:
    """The key as text; a composite key joined by '|'."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def row_hash(columns: Sequence[str]) -> Column:
    """One 64-bit number for the values of a row. Hashing skips NULLs, so the
    places of the NULLs are hashed as well: ('x', NULL) is not (NULL, 'x')."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def collapse_copies_strict(df: DataFrame, keys: Sequence[str], table: str,
                           columns: Sequence[str] | None = None,
                           **measures: Column) -> DataFrame:
    """Exact copies collapse; a key left with two distinct rows fails the job.

    ``columns`` (all by default) are the ones compared and returned.
    ``measures`` are aggregates over the delivered rows of a key, such as how
    many there were; each becomes a column.
    """
    columns = list(columns or df.columns)
    found = df.withColumn(_ROW, row_hash(columns)).groupBy(*keys).agg(
        F.min(_ROW).alias(_LEAST), F.max(_ROW).alias(_GREATEST),
        *[F.any_value(c).alias(c) for c in columns if c not in keys],
        *[measure.alias(name) for name, measure in measures.items()])
    guard = F.when(
        F.col(_LEAST) != F.col(_GREATEST),
        F.raise_error(F.concat(F.lit(f"{table}: key "), key_text(keys),
                               F.lit(" has more than one distinct row"))),
    ).otherwise(F.lit(True))
    return found.where(guard).select(*columns, *measures)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that more than one row has, NULLs included. Only keys are shuffled."""
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_ROW))
    return rows.where(F.col(_ROW) > 1).select(*keys)


def split_by_keys(df: DataFrame, keys: Sequence[str], found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is not in ``found``, and those whose key is. The table
    ``found`` goes whole to every task, so no row of ``df`` is shuffled."""
    found = F.broadcast(found.select(*[F.col(key).alias(f"__{key}") for key in keys]))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"__{key}"))
    return df.join(found, same, "left_anti"), df.join(found, same, "left_semi")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                   partition_keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (latest version first).

    ``partition_keys`` (a prefix of ``keys``) sets the hash partitioning; by
    partitioning order lines on ``order_id`` alone the result is already
    co-partitioned with the orders it is joined to next.
    """
    return first_per_key(df.repartition(*(partition_keys or keys)), keys, order_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order_by``. Rows that a join or grouping
    on some of the keys has brought together are not shuffled again."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("__version", rank).where(F.col("__version") == 1).drop("__version")
