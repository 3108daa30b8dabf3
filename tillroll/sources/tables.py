"""Read the raw export tables with their declared schemas.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files). Reading is lazy: nothing is scanned until an action runs, and
Catalyst pushes each query's filters and column choice into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the six raw tables of one export folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)
