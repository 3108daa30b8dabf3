"""One row per month with the headline sales and delivery figures.

Each figure comes from its own grouped pass (over the fact for sales, over
the cleaned orders for deliveries); the passes produce one row per month
each and are joined on the month, so the joins are tiny whatever the data
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.shipping import is_late
from tillroll.operators.customers import customer_months, first_months, order_totals
from tillroll.operators.fact import FACT_CTES
from tillroll.sqltext import round_div

MONTH = ["order_year", "order_month"]


def monthly_kpis(fact: DataFrame, orders: DataFrame) -> DataFrame:
    sales = order_totals(fact).groupBy(*MONTH).agg(
        F.sum("order_revenue").alias("__revenue"),
        F.count(F.lit(1)).alias("fact_orders"))
    months = customer_months(fact).join(first_months(fact), "customer_id")
    is_new = ((F.col("order_year") == F.col("first_year"))
              & (F.col("order_month") == F.col("first_month")))
    buyers = months.groupBy(*MONTH).agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
        F.count(F.when(~is_new, F.lit(1))).alias("returning_customers"))
    delivery = orders.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(is_late(F.col("shipped_date"), F.col("required_date")), F.lit(1)))
        .alias("delayed_order_count"))
    joined = (delivery.join(sales, MONTH, "full_outer")
              .join(buyers, MONTH, "left"))
    # One row per month: a small, bounded window.
    upto = Window.orderBy(*MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.when(F.col("__revenue").isNotNull(), F.sum("__revenue").over(upto))
    zero = F.lit(0).cast("bigint")
    return (joined.select(
        *MONTH,
        F.col("__revenue").cast("double").alias("revenue"),
        F.coalesce("fact_orders", zero).alias("fact_orders"),
        money.rounded_ratio(F.col("__revenue"), F.col("fact_orders")).alias("avg_order_value"),
        F.coalesce("new_customers", zero).alias("new_customers"),
        F.coalesce("returning_customers", zero).alias("returning_customers"),
        F.coalesce("total_orders", zero).alias("total_orders"),
        F.coalesce("delayed_order_count", zero).alias("delayed_order_count"),
        money.count_percent(F.col("delayed_order_count"), F.col("total_orders"))
        .alias("delayed_percent"),
        running.cast("double").alias("running_revenue"))
        .orderBy(*MONTH))


MONTHLY_KPIS_SQL = FACT_CTES + f"""
, sales AS (SELECT order_year, order_month, sum(net_revenue) AS revenue,
                   count(DISTINCT order_id) AS fact_orders
            FROM fact_sales GROUP BY 1, 2)
, firsts AS (SELECT customer_id, min(order_date) AS fd FROM fact_sales GROUP BY 1)
, cm AS (SELECT DISTINCT customer_id, order_year, order_month FROM fact_sales)
, buyers AS (SELECT order_year, order_month,
                    count(*) FILTER (WHERE order_year = year(fd) AND order_month = month(fd))
                      AS new_customers,
                    count(*) FILTER (WHERE NOT (order_year = year(fd)
                                                AND order_month = month(fd)))
                      AS returning_customers
             FROM cm JOIN firsts USING (customer_id) GROUP BY 1, 2)
, delivery AS (SELECT order_year, order_month, count(*) AS total_orders,
                      count(*) FILTER (WHERE shipped_date > required_date) AS delayed
               FROM clean_orders GROUP BY 1, 2)
, months AS (SELECT order_year, order_month FROM sales
             UNION SELECT order_year, order_month FROM delivery)
SELECT m.order_year, m.order_month, CAST(s.revenue AS DOUBLE) AS revenue,
       coalesce(s.fact_orders, 0) AS fact_orders,
       {round_div("s.revenue", "s.fact_orders")} AS avg_order_value,
       coalesce(b.new_customers, 0) AS new_customers,
       coalesce(b.returning_customers, 0) AS returning_customers,
       coalesce(d.total_orders, 0) AS total_orders,
       coalesce(d.delayed, 0) AS delayed_order_count,
       {round_div("d.delayed", "d.total_orders", 100)} AS delayed_percent,
       CASE WHEN s.revenue IS NULL THEN NULL
            ELSE CAST(sum(s.revenue) OVER (ORDER BY m.order_year, m.order_month) AS DOUBLE)
       END AS running_revenue
FROM months m
LEFT JOIN sales s USING (order_year, order_month)
LEFT JOIN buyers b USING (order_year, order_month)
LEFT JOIN delivery d USING (order_year, order_month)
ORDER BY 1, 2
"""
