"""The cleaned tables and the sales fact of one raw export.

Reports plan straight from the raw files, so each one reads only the columns it
needs and always answers for the export as it is now. For many reports over
large data, ``SalesWarehouse(spark, raw, location).build()`` writes the four
cleaned tables and the fact (partitioned by ``order_year``) under ``location``,
and reports read those files.

A build accounts for every row. The NULL profiles count what the export holds;
while a table is written, the same job counts the copies and superseded lines
that it leaves out and the rows that it keeps. If the numbers don't add up, for
example because the export changed meanwhile, nothing is published.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, profiling
from tillroll.operators.fact import FACT_CTES, CleanTables, arrange_fact, clean_all, join_fact
from tillroll.operators.keys import MOST_SENT, repeated_keys, split_by_keys
from tillroll.schemas import NATURAL_KEYS
from tillroll.session import work_root
from tillroll.sources import RawTables
from tillroll.sources.published import PublishedTables

TABLES = ("clean_orders", "clean_customers", "clean_products", "clean_order_details",
          "fact_sales")
#: The raw table behind each cleaned table.
SOURCES = {"clean_orders": "store_orders", "clean_customers": "store_customers",
           "clean_products": "products", "clean_order_details": "order_details"}
ACCOUNTS = ("table_name string, source_rows bigint, repeated_rows bigint, replaced_rows bigint, "
            "unmatched_rows bigint, written_rows bigint, net_revenue double")


class UnbalancedBuildError(ValueError):
    """Raised when the rows of a build don't add up."""


def default_location(spark: SparkSession, raw_folder: str) -> str:
    """A folder for the tables of one export under the shared work folder."""
    return f"{work_root(spark)}/warehouse-{hashlib.sha1(raw_folder.encode()).hexdigest()[:16]}"


class SalesWarehouse:
    """The cleaned tables and the fact of one raw export."""

    def __init__(self, spark: SparkSession, raw_folder: str, location: str | None = None):
        self.spark = spark
        self.raw = RawTables(spark, raw_folder)
        self.published = PublishedTables(spark, location) if location else None

    def plan(self, name: str) -> DataFrame:
        """The table as a plan over the raw files."""
        raw = self.raw
        if name == "fact_sales":
            return join_fact(clean_all(raw))
        builders = {
            "clean_orders": lambda: cleaning.clean_orders(raw.store_orders),
            "clean_customers": lambda: cleaning.clean_customers(raw.store_customers),
            "clean_products": lambda: cleaning.clean_products(raw.products),
            "clean_order_details": lambda: cleaning.clean_order_details(raw.order_details),
        }
        return builders[name]()

    def table(self, name: str) -> DataFrame:
        """A cleaned table or the fact: the written files when a location is
        set, else the plan over the raw files."""
        return self.published.read(name) if self.published else self.plan(name)

    def fact(self) -> DataFrame:
        return self.table("fact_sales")

    def orders(self) -> DataFrame:
        return self.table("clean_orders")

    def build(self, strict: bool = False) -> dict[str, str]:
        """Profile and validate the export, write the cleaned tables and the
        fact, and publish them together; returns the folder of each.

        An order, customer or product with two distinct rows stops the build.
        A second row for an order line is a correction and normal; ``strict``
        stops for those as well. A build that stops leaves the published tables
        as they were. Besides the tables it publishes ``null_profiles``,
        ``key_violations`` and ``row_accounts`` (see ``ACCOUNTS``).
        """
        if not self.published:
            raise ValueError("a location is needed to write the warehouse")
        build = _Build(self)
        profiles = build.write("null_profiles", profiling.null_profiles(
            {name: self.raw.table(name) for name in profiling.PROFILED}))
        violations = build.write("key_violations", profiling.unique_key_violations(
            {name: build.repeated(name) for name in profiling.PROFILED}))
        profiling.assert_no_violations(
            violations if strict else violations.where("table_name != 'order_details'"))
        # A few dozen rows: one per column of the four raw tables.
        delivered = {row["table_name"]: row["total_rows"] for row in profiles.collect()}
        accounts = [build.cleaned(name, delivered[source]) for name, source in SOURCES.items()]
        accounts.append(build.fact(accounts[-1]))
        for name, source, *left_out, written, _ in accounts:
            if source != sum(left_out) + written:
                raise UnbalancedBuildError(f"{name}: {source} rows came in, {written} were written and "
                                           f"{sum(left_out)} left out")
        build.write("row_accounts", self.spark.createDataFrame(accounts, ACCOUNTS).coalesce(1))
        self.published.publish(build.written)
        return {name: path for name, (path, _) in build.written.items()}


class _Build:
    """The tables of one build, written to a folder that nobody reads yet.

    The counts are taken right before the rows reach the files, in the last
    stage of each job. Spark counts each task of that stage once, also when
    tasks are repeated after the loss of an executor.
    """

    def __init__(self, warehouse: SalesWarehouse):
        self.raw, self.published = warehouse.raw, warehouse.published
        self.folder = self.published.new_version()
        self.written = {}
        self.split = {name: self._split(name) for name in ("store_orders", "order_details")}

    def _split(self, source: str) -> tuple[DataFrame, DataFrame]:
        """The raw rows that are alone with their key, and the others. Most are
        alone; they are cleaned where they are read, without a shuffle."""
        rows, keys = self.raw.table(source), NATURAL_KEYS[source]
        path = f"{self.folder}/repeated_{source}"
        found = repeated_keys(rows, keys)
        found.write.parquet(path)
        found = rows.sparkSession.read.schema(found.schema).parquet(path)
        if found.count() > MOST_SENT:
            return rows.where(F.lit(False)), rows
        return split_by_keys(rows, keys, found)

    def repeated(self, source: str) -> DataFrame:
        """The raw rows that may share their key with another."""
        return self.split[source][1] if source in self.split else self.raw.table(source)

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        self.written[name] = (path, df.schema)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.published.read_version(*self.written[name])

    def cleaned(self, name: str, delivered: int) -> tuple:
        """Write one cleaned table; its row of the accounts."""
        seen = Observation()
        if name == "clean_order_details":
            alone, others = self.split["order_details"]
            lines = cleaning.with_line_amounts(cleaning.line_versions(others).unionByName(
                alone.withColumns({"repeated": F.lit(False), "version": F.lit(1)})))
            latest = F.col("version") == 1
            table = _observed(lines, seen, repeated=F.count_if("repeated"),
                              replaced=F.count_if(~latest & ~F.col("repeated")), written=F.count_if(latest),
                              revenue=F.sum(F.when(latest, F.col("net_revenue")))).where(latest)
        else:
            clean = {"clean_orders": cleaning.clean_orders, "clean_customers": cleaning.clean_customers,
                     "clean_products": cleaning.clean_products}[name]
            rows = clean(self.repeated(SOURCES[name]), copies=F.count(F.lit(1)))
            if name == "clean_orders":
                alone = self.split["store_orders"][0].withColumn("copies", F.lit(1))
                rows = rows.unionByName(cleaning.with_order_parts(alone, "copies"))
            table = _observed(rows, seen, repeated=F.sum(F.col("copies") - 1), written=F.count(F.lit(1)))
        self.write(name, table.drop("copies", "version", "repeated", "ingested_at"))
        return (name, delivered, *_counts(seen, "repeated", "replaced"), 0, *_counts(seen, "written"),
                _revenue(seen))

    def fact(self, lines: tuple) -> tuple:
        """Join and write the fact from the cleaned tables just written: the
        cleaning is not repeated, and the fact's lineage starts at those files.

        Rows arrive in ranges of (year, customer), so each task writes one
        stretch of one year (two at a boundary), not a small file for every
        year, and what the lines of an order or customer repeat takes little
        room in the files.
        """
        clean = CleanTables(*map(self.read, ("clean_orders", "clean_customers", "clean_products",
                                             "clean_order_details")))
        seen, known = Observation(), F.col("known")
        schema = join_fact(clean).schema
        rows = _observed(arrange_fact(clean, clean.products.count() <= MOST_SENT), seen, written=F.count_if(known),
                         unmatched=F.count_if(~known), revenue=F.sum(F.when(known, F.col("net_revenue"))))
        self.write("fact_sales", rows.where(known).select(*schema.names), ("order_year",))
        return "fact_sales", lines[5], 0, 0, *_counts(seen, "unmatched", "written"), _revenue(seen)


def _observed(df: DataFrame, seen: Observation, **counts: Column) -> DataFrame:
    return df.observe(seen, *[count.alias(name) for name, count in counts.items()])


def _counts(seen: Observation, *names: str) -> tuple[int, ...]:
    """Observed counts; what wasn't counted, or had no rows, is 0."""
    return tuple(int(seen.get.get(name) or 0) for name in names)


def _revenue(seen: Observation) -> float | None:
    total = seen.get.get("revenue")
    return None if total is None else float(total)


def warehouse_refresh(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Run the whole build and return its accounts: one row per table, with the
    rows that came in, were left out (and why) and were written."""
    warehouse = SalesWarehouse(spark, folder, location or default_location(spark, folder))
    warehouse.build()
    return warehouse.published.read("row_accounts")


def _accounts_sql(table: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {source}) AS source_rows, "
            f"(SELECT count(*) FROM {source}) - (SELECT count(*) FROM {table}) AS repeated_rows, "
            "0 AS replaced_rows, 0 AS unmatched_rows, "
            f"(SELECT count(*) FROM {table}) AS written_rows, CAST(NULL AS DOUBLE) AS net_revenue")


# Reference SQL (DuckDB) over the raw tables.
WAREHOUSE_REFRESH_SQL = FACT_CTES + "\nUNION ALL\n".join(
    _accounts_sql(table, source) for table, source in SOURCES.items() if table != "clean_order_details") + """
UNION ALL
SELECT 'clean_order_details', (SELECT count(*) FROM order_details),
       (SELECT count(*) FROM order_details) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_details)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_details)) - count(*), 0, count(*),
       CAST(sum(net_revenue) AS DOUBLE)
FROM clean_order_details
UNION ALL
SELECT 'fact_sales', (SELECT count(*) FROM clean_order_details), 0, 0,
       (SELECT count(*) FROM clean_order_details) - count(*), count(*), CAST(sum(net_revenue) AS DOUBLE)
FROM fact_sales
"""
