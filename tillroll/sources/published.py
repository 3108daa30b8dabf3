"""Written tables that are replaced together.

Every new version of a table goes to a folder of its own. One small record then
names the current folder of each table in the batch, and readers follow the
newest record: they see all of the new tables or none of them. A job that stops
midway leaves the tables as they were, and running jobs keep the version that
they started with.

Folders of earlier versions stay. Remove them with a lifecycle rule of the
storage once no job reads them any more.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = "number long, table_name string, path string, schema string"


class PublishedTables:
    """The current version of each table under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def new_version(self) -> str:
        """A folder that no other version uses."""
        return f"{self.location}/version-{uuid.uuid4().hex}"

    def _records(self) -> DataFrame:
        path = f"{self.location}/published"
        self.spark.createDataFrame([], _RECORD).write.mode("ignore").parquet(path)
        return self.spark.read.schema(_RECORD).parquet(path)

    def publish(self, written: dict[str, tuple[str, StructType]]) -> None:
        """Make the folders in ``written`` (by table name, with their columns)
        the current ones. All rows of the record are one file, which is there
        or isn't."""
        number = (self._records().agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, name, path, schema.json()) for name, (path, schema) in written.items()]
        (self.spark.createDataFrame(rows, _RECORD).coalesce(1)
         .write.mode("append").parquet(f"{self.location}/published"))

    def read(self, name: str) -> DataFrame:
        """The current version of a table. Later publications don't change it."""
        found = (self._records().where(F.col("table_name") == name)
                 .orderBy(F.desc("number"), "path").first())
        if found is None:
            raise LookupError(f"no table {name} was published under {self.location}")
        return self.read_version(found["path"], StructType.fromJson(json.loads(found["schema"])))

    def read_version(self, path: str, schema: StructType) -> DataFrame:
        """One written version; the declared columns also fit a partitioned
        table without rows, which has no data files."""
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of one table, publish and read it."""
        path = f"{self.new_version()}/{name}"
        df.write.parquet(path)
        self.publish({name: (path, df.schema)})
        return self.read_version(path, df.schema)
