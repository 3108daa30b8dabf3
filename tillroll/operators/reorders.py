"""Products that customers buy regularly and are late to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import days_between
from tillroll.operators.fact import FACT_CTES


def reorders_due(fact: DataFrame, min_dates: int = 3) -> DataFrame:
    """One row per customer and product bought on at least ``min_dates`` days
    and not again for longer than usual, counted to the newest order of all.

    The usual gap is the mean time between the days of purchase. Products are
    told apart by id; discontinued ones are left out.
    """
    if min_dates < 2:
        raise ValueError("a gap needs at least two dates")
    newest = fact.agg(F.max("order_date").alias("newest"))  # one row
    days = fact.where("NOT discontinued").select("customer_id", "product_id", "order_date").distinct()
    bought = (days.groupBy("customer_id", "product_id")
              .agg(F.count("*").alias("dates"), F.min("order_date").alias("first"),
                   F.max("order_date").alias("last_order_date"))
              .where(F.col("dates") >= min_dates)
              .withColumn("usual_gap_days", days_between(F.col("first"), F.col("last_order_date"))
                          / (F.col("dates") - 1)))
    due = F.date_add("last_order_date", F.ceil("usual_gap_days").cast("int"))
    return (bought.withColumn("due_date", due).crossJoin(F.broadcast(newest))
            .withColumn("overdue_days", days_between(F.col("due_date"), F.col("newest")))
            .where("overdue_days > 0")
            .select("customer_id", "product_id", "last_order_date", "usual_gap_days", "due_date", "overdue_days"))


# Reference SQL (DuckDB) over the raw tables.
REORDERS_DUE_SQL = FACT_CTES + """,
bought AS (
  SELECT customer_id, product_id, max(order_date) AS last_order_date,
         CAST(date_diff('day', min(order_date), max(order_date)) AS DOUBLE)
         / (count(DISTINCT order_date) - 1) AS usual_gap_days
  FROM fact_sales WHERE NOT discontinued GROUP BY customer_id, product_id HAVING count(DISTINCT order_date) >= 3),
due AS (SELECT *, last_order_date + CAST(ceil(usual_gap_days) AS INTEGER) AS due_date FROM bought)
SELECT *, CAST(date_diff('day', due_date, (SELECT max(order_date) FROM fact_sales)) AS INTEGER) AS overdue_days
FROM due WHERE due_date < (SELECT max(order_date) FROM fact_sales)
"""
