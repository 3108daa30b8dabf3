"""Category and stock views of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.fact import FACT_CTES
from tillroll.operators.revenue import grand_total


def category_revenue(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, quantity and distinct products sold per category id, with the
    category name (NULL when the id is NULL or not on file) and the share of
    all revenue."""
    per_cat = fact.groupBy("category_id").agg(
        F.sum("net_revenue").alias("r"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.countDistinct("product_id").alias("product_count"))
    names = categories.select("category_id", "category_name")
    return (per_cat.join(names, "category_id", "left")
            .select("category_id", "category_name",
                    F.col("r").cast("double").alias("total_revenue"),
                    "total_quantity", "product_count",
                    F.try_divide(F.col("r").cast("double") * F.lit(100.0),
                                 grand_total(fact).cast("double")).alias("revenue_share"))
            .orderBy(F.col("total_revenue").desc(), "category_id"))


def restock_alerts(products: DataFrame, fact: DataFrame, window_days: int = 90) -> DataFrame:
    """Active products whose stock on hand plus on order is at or below the
    reorder level, with units sold in the last ``window_days`` days up to and
    including the newest order date of the fact."""
    low = products.where(~F.col("discontinued")
                         & (F.col("units_in_stock") + F.col("units_on_order")
                            <= F.col("reorder_level")))
    # The newest order date, a scalar subquery evaluated once.
    newest = fact.agg(F.max("order_date")).scalar()
    recent = (fact
              .where((F.col("order_date") > F.date_sub(newest, window_days))
                     & (F.col("order_date") <= newest))
              .groupBy("product_id")
              .agg(F.sum(F.col("quantity").cast("bigint")).alias("__sold")))
    return (low.join(recent, "product_id", "left")
            .select("product_id", "product_name", "units_in_stock", "units_on_order",
                    "reorder_level",
                    F.coalesce("__sold", F.lit(0).cast("bigint")).alias("units_sold_90d"))
            .orderBy("product_id"))


CATEGORY_REVENUE_SQL = FACT_CTES + """
, per_cat AS (SELECT category_id, sum(net_revenue) AS r,
                     CAST(sum(quantity) AS BIGINT) AS total_quantity,
                     count(DISTINCT product_id) AS product_count
              FROM fact_sales GROUP BY category_id)
SELECT p.category_id, c.category_name, CAST(p.r AS DOUBLE) AS total_revenue,
       p.total_quantity, p.product_count,
       CAST(p.r AS DOUBLE) * 100.0 / CAST((SELECT sum(r) FROM per_cat) AS DOUBLE)
         AS revenue_share
FROM per_cat p LEFT JOIN categories c ON p.category_id = c.category_id
"""

RESTOCK_ALERTS_SQL = FACT_CTES + """
, newest AS (SELECT max(order_date) AS d FROM fact_sales)
, sold AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS s
           FROM fact_sales, newest
           WHERE order_date > newest.d - INTERVAL 90 DAY AND order_date <= newest.d
           GROUP BY product_id)
SELECT p.product_id, p.product_name, p.units_in_stock, p.units_on_order, p.reorder_level,
       coalesce(sold.s, 0) AS units_sold_90d
FROM products p LEFT JOIN sold ON p.product_id = sold.product_id
WHERE NOT p.discontinued AND p.units_in_stock + p.units_on_order <= p.reorder_level
ORDER BY p.product_id
"""
