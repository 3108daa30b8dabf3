"""How late orders and corrections changed the revenue of a closed month.

A month closes when the next one begins. What was known then and what is known
now are two versions of each order line. Both are picked in the same pass over
the delivered lines, whatever the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators import cleaning
from tillroll.operators.cleaning import CLEAN_CTES


def _net(version: str) -> Column:
    """Net revenue of a line version (a struct); NULL if there is none."""
    gross = money.gross_amount(F.col(f"{version}.unit_price"), F.col(f"{version}.quantity"))
    return money.net_amount(gross, money.discount_amount(gross, F.col(f"{version}.discount")))


def revenue_restatement(raw_orders: DataFrame, raw_lines: DataFrame, raw_customers: DataFrame,
                        raw_products: DataFrame) -> DataFrame:
    """Per order month: revenue at the month's close and now, the difference,
    and how many lines came late or were corrected since.

    A line counts at the close if it and its order had arrived by then.
    Customers and products are taken as they are now; lines without a known
    order, customer or product don't count.
    """
    orders = (cleaning.clean_orders(raw_orders, arrived=F.min("ingested_at"))
              .select("order_id", "customer_id", "order_year", "order_month", "arrived",
                      F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp").alias("close"))
              .join(cleaning.clean_customers(raw_customers).select("customer_id"), "customer_id"))
    # The latest version is the largest: by arrival, then by the row values.
    version = F.struct("ingested_at", "quantity", "unit_price", "discount")
    known = (F.col("arrived") < F.col("close")) & (F.col("ingested_at") < F.col("close"))
    lines = (raw_lines.join(orders, "order_id")
             .groupBy("order_id", "product_id")
             .agg(F.any_value("order_year").alias("order_year"), F.any_value("order_month").alias("order_month"),
                  F.max(version).alias("now"), F.max(F.when(known, version)).alias("then"))
             .join(cleaning.clean_products(raw_products).select("product_id"), "product_id"))
    late = F.col("then").isNull()
    months = lines.groupBy("order_year", "order_month").agg(
        F.coalesce(money.money_sum(_net("then")), F.lit(0)).alias("then"), money.money_sum(_net("now")).alias("now"),
        F.count_if(late).alias("late_lines"),
        F.count_if(~late & (F.col("then.ingested_at") < F.col("now.ingested_at"))).alias("corrected_lines"))
    return months.select(
        "order_year", "order_month", money.as_double(F.col("then")).alias("revenue_at_close"),
        money.as_double(F.col("now")).alias("revenue_now"),
        money.as_double(F.col("now") - F.col("then")).alias("restated_by"),
        "late_lines", "corrected_lines").orderBy("order_year", "order_month")


def _net_sql(version: str) -> str:
    gross = f"CAST({version}.unit_price * {version}.quantity AS DECIMAL(19,4))"
    discount = (f"CAST(round({gross} * CAST(CAST({version}.discount AS VARCHAR) AS DECIMAL(18,16)), 2) "
                "AS DECIMAL(18,2))")
    return f"CAST(round({gross} - {discount}, 2) AS DECIMAL(18,2))"


# Reference SQL (DuckDB) over the raw tables: each month's closing lines are
# ranked apart from the current ones.
REVENUE_RESTATEMENT_SQL = "WITH " + CLEAN_CTES + f""",
arrivals AS (SELECT order_id, min(ingested_at) AS arrived FROM store_orders GROUP BY order_id),
sold AS (
  SELECT l.*, o.order_year, o.order_month,
         a.arrived < date_trunc('month', o.order_date) + INTERVAL 1 MONTH
         AND l.ingested_at < date_trunc('month', o.order_date) + INTERVAL 1 MONTH AS closed
  FROM (SELECT DISTINCT * FROM order_details) l JOIN clean_orders o USING (order_id) JOIN arrivals a USING (order_id)
  WHERE o.customer_id IN (SELECT customer_id FROM clean_customers)
    AND l.product_id IN (SELECT product_id FROM clean_products)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id, closed
                               ORDER BY ingested_at DESC, quantity DESC, unit_price DESC, discount DESC) AS place,
         row_number() OVER (PARTITION BY order_id, product_id
                            ORDER BY ingested_at DESC, quantity DESC, unit_price DESC, discount DESC) AS latest
  FROM sold),
versions AS (
  SELECT n.order_year, n.order_month, {_net_sql('n')} AS now, {_net_sql('t')} AS was,
         n.ingested_at AS now_at, t.ingested_at AS was_at
  FROM (SELECT * FROM ranked WHERE latest = 1) n
  LEFT JOIN (SELECT * FROM ranked WHERE closed AND place = 1) t USING (order_id, product_id))
SELECT order_year, order_month, CAST(coalesce(sum(was), 0) AS DOUBLE) AS revenue_at_close,
       CAST(sum(now) AS DOUBLE) AS revenue_now, CAST(sum(now) - coalesce(sum(was), 0) AS DOUBLE) AS restated_by,
       count(*) FILTER (WHERE was_at IS NULL) AS late_lines, count(*) FILTER (WHERE was_at < now_at) AS corrected_lines
FROM versions GROUP BY order_year, order_month ORDER BY order_year, order_month
"""
