"""Intermediate tables in the shared work folder.

A table that later steps read more than once is written there, so a lost
executor costs a re-read and not a recomputation, and the planner knows the
size of what it joins.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillroll.session import work_root


def new_folder(spark, name: str) -> str:
    """A path of its own under the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and read it from there."""
    spark = df.sparkSession
    path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder else new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark, name: str):
    """A new folder for tables that only the work inside the block reads. It is
    removed at the end, so what the block leaves must be written elsewhere."""
    folder = new_folder(spark, name)
    try:
        yield folder
    finally:
        remove(spark, folder)


def remove(spark, folder: str) -> None:
    """Remove a folder that the running job made with ``new_folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
