"""Structured Streaming jobs over arriving order and order-line files.

Each job takes streaming DataFrames (``spark.readStream`` over the landing
folders of the raw tables), keeps its result in Parquet tables under
``location`` and its stream progress under ``checkpoint``. Restarting a job
with the same two folders resumes where it stopped: Spark replays at most the
micro-batch that was running, and every table update below is idempotent, so
a replayed batch neither loses nor repeats rows.

* ``upsert_order_lines``: the latest version of every order line, merged
  micro-batch by micro-batch into a table that grows by what arrives.
* ``daily_revenue``: net revenue, lines and orders per order day, kept
  current while orders and lines arrive in any order. The state is three
  tables (orders, latest lines, one summary row per order); a batch
  recomputes only the orders it touched and only the days those orders fall
  on, so its work follows the batch, not the history.
* ``arrival_lateness``: per UTC arrival hour, rows arrived, rows late against
  their order date and the largest lateness in days, as a streaming windowed
  aggregation. Without a watermark no late row is dropped; its state holds
  one row per hour of arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import money
from tillroll.operators import cleaning
from tillroll.schemas import ORDER_DETAILS, STORE_ORDERS
from tillroll.streaming.tables import LatestTable, create_plain, read_plain, replace_rows

ORDER_STATE_COLUMNS = ["order_id", "customer_id", "order_date", "ingested_at"]


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Latest version of each order line ------------------------------------------
def order_lines_table(spark: SparkSession, location: str, most_parts: int = 16) -> LatestTable:
    """The target of ``upsert_order_lines``: one row per (order_id, product_id)."""
    return LatestTable(spark, f"{location}/order_lines", ORDER_DETAILS,
                       ["order_id", "product_id"], cleaning.line_version_order(),
                       most_parts=most_parts)


def upsert_order_lines(lines: DataFrame, location: str, checkpoint: str,
                       most_parts: int = 16, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of raw order lines into the latest-version table."""
    table = order_lines_table(lines.sparkSession, location, most_parts)
    table.create()

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    return _start(lines, checkpoint, apply, available_now)


# Net revenue per order day --------------------------------------------------
DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("orders_count", T.LongType()),
    T.StructField("lines_count", T.LongType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("lines_count", T.LongType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
])


class DailyRevenueState:
    """The tables behind ``daily_revenue`` under one location."""

    def __init__(self, spark: SparkSession, location: str, most_parts: int = 16):
        self.spark = spark
        order_schema = T.StructType([STORE_ORDERS[c] for c in ORDER_STATE_COLUMNS])
        self.orders = LatestTable(spark, f"{location}/orders", order_schema, ["order_id"],
                                  [F.col("ingested_at").desc()], most_parts=most_parts)
        self.lines = order_lines_table(spark, location, most_parts)
        # Keyed by day first, so the days a batch touches read few files.
        self.summary = LatestTable(spark, f"{location}/order_summary", SUMMARY_SCHEMA,
                                   ["order_date", "order_id"], [], most_parts=most_parts,
                                   incoming_wins=True)
        self.daily_path = f"{location}/daily_revenue"

    def create(self) -> None:
        self.orders.create()
        self.lines.create()
        self.summary.create()
        create_plain(self.spark, self.daily_path, DAILY_SCHEMA)

    def daily(self) -> DataFrame:
        """Revenue per order day as the job keeps it, revenue as a double."""
        stored = read_plain(self.spark, self.daily_path, DAILY_SCHEMA)
        return stored.select("order_date", "orders_count", "lines_count",
                             money.as_double(F.col("revenue")).alias("revenue"))

    def apply(self, orders_in: DataFrame, lines_in: DataFrame, customers: DataFrame,
              products: DataFrame) -> None:
        """Fold one micro-batch of raw orders and lines into the state."""
        self.orders.merge(orders_in.select(*ORDER_STATE_COLUMNS))
        self.lines.merge(lines_in)
        touched = (orders_in.select("order_id")
                   .unionByName(lines_in.select("order_id")).distinct())
        # Both read twice below (fact rows, touched days): kept for the batch.
        orders = self.orders.rows_for(touched).select("order_id", "customer_id",
                                                     "order_date").persist()
        lines = cleaning.with_line_amounts(self.lines.rows_for(touched))
        fact_rows = (lines.select("order_id", "product_id", "net_revenue")
                     .join(orders, "order_id")
                     .join(customers.select("customer_id"), "customer_id")
                     .join(products.select("product_id"), "product_id"))
        summaries = fact_rows.groupBy("order_date", "order_id").agg(
            F.count(F.lit(1)).alias("lines_count"),
            money.money_sum(F.col("net_revenue")).alias("revenue")).persist()
        self.summary.merge(summaries)
        days = orders.select("order_date").distinct()
        per_day = (self.summary.rows_for(days, spread=True)
                   .groupBy("order_date")
                   .agg(F.count(F.lit(1)).alias("orders_count"),
                        F.sum("lines_count").alias("lines_count"),
                        F.sum("revenue").cast(T.DecimalType(28, 2)).alias("revenue")))
        replace_rows(self.spark, self.daily_path, DAILY_SCHEMA, ["order_date"], days,
                     per_day)
        summaries.unpersist()
        orders.unpersist()


def _envelope(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Both streams as one, so a micro-batch carries orders and lines together
    and one checkpoint covers both sources."""
    order_part = orders.select(F.lit("order").alias("kind"), F.col("order_id"),
                               F.struct(*ORDER_STATE_COLUMNS).alias("order"))
    line_part = lines.select(F.lit("line").alias("kind"), F.col("order_id"),
                             F.struct(*[f.name for f in ORDER_DETAILS.fields]).alias("line"))
    return order_part.unionByName(line_part, allowMissingColumns=True)


def daily_revenue(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                  products: DataFrame, location: str, checkpoint: str, most_parts: int = 16,
                  available_now: bool = True) -> StreamingQuery:
    """Keep net revenue per order day current from streams of raw orders and
    lines. ``customers`` and ``products`` are the cleaned tables (static)."""
    state = DailyRevenueState(orders.sparkSession, location, most_parts)
    state.create()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.apply(batch.where(F.col("kind") == "order").select("order.*"),
                    batch.where(F.col("kind") == "line").select("line.*"),
                    customers, products)
        batch.unpersist()

    return _start(_envelope(orders, lines), checkpoint, apply, available_now)


# Arrival lateness per hour --------------------------------------------------
LATENESS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rows_arrived", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("max_lateness_days", T.IntegerType()),
])


def hourly_lateness(orders: DataFrame) -> DataFrame:
    """Hourly arrival windows of raw order rows (batch or stream): a row is
    late when it arrives a full day or more after its order date began. Days
    are UTC days, whatever the session's time zone."""
    lateness = (F.floor(F.unix_seconds("ingested_at") / 86400) - F.unix_date("order_date"))
    late = (lateness >= 1).cast("long")
    return (orders.groupBy(F.window(F.col("ingested_at"), "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows_arrived"),
                 F.sum(late).alias("late_rows"),
                 F.max(lateness).cast("int").alias("max_lateness_days"))
            .select(F.col("w.start").alias("window_start"), "rows_arrived",
                    "late_rows", "max_lateness_days"))


def lateness_table(spark: SparkSession, location: str) -> DataFrame:
    return read_plain(spark, f"{location}/arrival_lateness", LATENESS_SCHEMA)


def arrival_lateness(orders: DataFrame, location: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Stream the hourly lateness figures into ``location``; each micro-batch
    brings the hours it changed, with their totals so far, and replaces them."""
    spark = orders.sparkSession
    path = f"{location}/arrival_lateness"
    create_plain(spark, path, LATENESS_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        replace_rows(spark, path, LATENESS_SCHEMA, ["window_start"], batch, batch)
        batch.unpersist()

    return _start(hourly_lateness(orders), checkpoint, apply, available_now,
                  output_mode="update")
