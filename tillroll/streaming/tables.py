"""Parquet tables that streaming jobs merge micro-batches into.

A ``LatestTable`` shows one row per key: the latest by a version ordering. A
merge only adds: the micro-batch is written to a folder of its own, a *part*,
and a record then names the parts that make up the table. Readers follow the
newest record and reduce the parts to the latest row per key. So a merge writes
as much as its batch holds, and a job that stops at any point leaves the table
as it was.

When there are many parts, a merge also rewrites the newest ones as one. It takes
in an older part only if the newer ones together hold as many rows. So a row is
rewritten only when the part it lies in at least doubles: some 20 times while a
table grows to a million batches.

The merge is idempotent: merging the same batch twice leaves the same rows. A
micro-batch that is run again after a failure therefore neither loses nor
repeats rows, which is what gives the streaming jobs exactly-once results on
top of the stream checkpoint.

Folders that no record names any more stay. Remove them with a lifecycle rule of
the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.keys import first_per_key, latest_per_key

_MERGE = "__merge"
_RECORD = "number long, parts array<struct<folder: string, rows: long>>"


class LatestTable:
    """One row per key, the latest by ``version`` (columns, latest first)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 keys: Sequence[str], version: Sequence[Column], most_parts: int = 16,
                 incoming_wins: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        # With ``incoming_wins`` a merged row always replaces the stored one
        # (a recomputed summary); otherwise the version ordering decides.
        self.order = ([F.col(_MERGE).desc()] if incoming_wins else []) + list(version)
        # More parts than this are rewritten as fewer.
        self.most_parts = most_parts

    def create(self) -> None:
        """Start an empty table; an existing one is left alone."""
        self.spark.createDataFrame([], _RECORD).write.mode("ignore").parquet(f"{self.path}/records")

    def _current(self) -> tuple[int, list[Row]]:
        """The number of the last merge and the table's parts, oldest first."""
        last = (self.spark.read.schema(_RECORD).parquet(f"{self.path}/records")
                .orderBy(F.desc("number")).first())
        return (last.number, last.parts) if last else (0, [])

    def _rows(self, parts: list[Row]) -> DataFrame:
        """All versions in ``parts``, with the number of the merge that brought them."""
        schema = StructType([*self.schema.fields, StructField(_MERGE, LongType())])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[part.folder for part in parts])

    def _write(self, rows: DataFrame) -> Row:
        """Write a part in key order, so that a scan for a range of keys skips files."""
        folder = f"{self.path}/part-{uuid.uuid4().hex}"
        rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys).write.parquet(folder)
        part = Row(folder=folder, rows=0)
        return Row(folder=folder, rows=self._rows([part]).count())

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order)

    def read(self) -> DataFrame:
        """The latest row of each key. Later merges don't change it."""
        return self._latest(self._rows(self._current()[1])).drop(_MERGE)

    def rows_for(self, keys: DataFrame, spread: bool = False) -> DataFrame:
        """Latest rows whose first key is in ``keys`` (one column, that key).
        Files outside the range of these keys are not read.

        The versions stay where the search for their first key brought them, and
        later joins on it need no shuffle either. ``spread`` shuffles them on the
        whole key instead, for first keys with very many rows.
        """
        first = self.keys[0]
        wanted = keys.select(first).distinct()
        least, greatest = wanted.agg(F.min(first), F.max(first)).first()
        rows = self._rows(self._current()[1]).where(F.col(first).between(F.lit(least), F.lit(greatest)))
        found = rows.join(wanted, first, "left_semi")
        latest = self._latest(found) if spread else first_per_key(found, self.keys, self.order)
        return latest.select(*self.schema.names)

    def merge(self, incoming: DataFrame) -> None:
        """Add the rows of ``incoming`` (the table's columns)."""
        number, parts = self._current()
        added = self._write(incoming.select(*self.schema.names, F.lit(number + 1).cast("long").alias(_MERGE)))
        if not added.rows:
            return
        parts = [*parts, added]
        if len(parts) > self.most_parts:
            parts = self._compacted(parts)
        # One row is one file: it is there or it isn't.
        (self.spark.createDataFrame([(number + 1, parts)], _RECORD).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/records"))

    def _compacted(self, parts: list[Row]) -> list[Row]:
        """Rewrite as one all parts from the oldest that is no larger than the
        later ones together. Those left are each larger than all later ones, so
        there are few."""
        for i, part in enumerate(parts[:-1]):
            if part.rows <= sum(later.rows for later in parts[i + 1:]):
                return [*parts[:i], self._write(self._latest(self._rows(parts[i:])))]
        return parts


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("number long, folder string").parquet(f"{path}.versions")


def _add_version(spark: SparkSession, path: str, number: int, rows: DataFrame) -> None:
    """Write ``rows`` to a folder of their own, then record it as the current
    one. A write that fails leaves the table as it was."""
    folder = f"{path}/version-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    # One row is one file: it is there or it isn't.
    (spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1)
     .write.mode("append").parquet(f"{path}.versions"))


def read_plain(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a small keyed table."""
    current = _versions(spark, path).orderBy(F.desc("number")).first()
    return spark.read.schema(schema).parquet(current.folder)


def replace_rows(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                 changed_keys: DataFrame, fresh: DataFrame) -> None:
    """Rewrite a small keyed table: drop the rows of ``changed_keys`` and add
    ``fresh`` (their recomputed rows, possibly fewer). Used for tables with
    one row per calendar unit, whose size follows the calendar, not the data.
    Idempotent like ``LatestTable.merge``; earlier versions are kept."""
    number = _versions(spark, path).agg(F.max("number")).first()[0]
    kept = read_plain(spark, path, schema).join(
        changed_keys.select(*keys).distinct(), list(keys), "left_anti")
    _add_version(spark, path, number + 1,
                 kept.unionByName(fresh.select(*[f.name for f in schema.fields])))


def create_plain(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write an empty unpartitioned table once; an existing one is left alone."""
    spark.createDataFrame([], "number long, folder string").write.mode("ignore").parquet(
        f"{path}.versions")
    if _versions(spark, path).isEmpty():
        _add_version(spark, path, 0, spark.createDataFrame([], schema))
