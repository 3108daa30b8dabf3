"""Sales by every mix of year, customer country and product category.

Distinct orders and customers don't add up over cells: an order with two
categories counts in both, but once in the total. So each order and customer is
marked where it comes up first: among all its rows, in each year, and in each
category. Sums of these marks are exact distinct counts, and sums can be added
up further. The lines are read and shuffled once; only the finished cells, a few
for each year, country and category, are combined eight times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.fact import FACT_CTES

DIMENSIONS = ["order_year", "customer_country", "category_id"]


def _first(*keys: str, by: tuple[str, ...]) -> Column:
    """1 on the first row of each key, else 0."""
    order = Window.partitionBy(*keys).orderBy(*by)
    return F.when(F.row_number().over(order) == 1, 1).otherwise(0)


def cube_cells(fact: DataFrame) -> DataFrame:
    """One row per year, country and category with sums that can be added up.

    An order has one year and one customer, and a customer one country, so only
    the year and the category split a customer, and only the category an order.
    """
    in_order = Window.partitionBy("order_id").orderBy("category_id")
    # The lines are marked in the order that one sort gives. Summing them up by
    # order first would keep every order of a partition in memory.
    place = F.row_number().over(in_order)
    lines = (fact.select("order_id", "customer_id", *DIMENSIONS, "net_revenue", "quantity").repartition("order_id")
             .withColumn("orders", F.when(place == 1, 1).otherwise(0))
             .withColumn("orders_by_category", F.when(place == F.rank().over(in_order), 1).otherwise(0)))
    # A customer has at most one row per year and category, however many orders.
    customers = lines.groupBy("customer_id", *DIMENSIONS).agg(
        money.money_sum(F.col("net_revenue")).alias("revenue"), F.sum("quantity").alias("quantity"),
        F.sum("orders").alias("orders"), F.sum("orders_by_category").alias("orders_by_category"))
    marked = (customers.withColumn("customers", _first("customer_id", by=("order_year", "category_id")))
              .withColumn("customers_by_year", _first("customer_id", "order_year", by=("category_id",)))
              .withColumn("customers_by_category", _first("customer_id", "category_id", by=("order_year",))))
    sums = ["revenue", "quantity", "orders", "orders_by_category", "customers", "customers_by_year",
            "customers_by_category"]
    return marked.groupBy(*DIMENSIONS).agg(*[F.sum(name).alias(name) for name in sums],
                                           F.count("*").alias("customers_by_both"))


def sales_cube(fact: DataFrame) -> DataFrame:
    """Revenue, quantity, distinct orders and customers for all eight subsets of
    the dimensions. ``grouped_by`` names the subset; other dimensions are NULL,
    while a NULL inside it is a value of its own. No sales give no rows."""
    by_year, by_category = F.grouping("order_year") == 0, F.grouping("category_id") == 0
    names = [F.when(F.grouping(name) == 0, F.lit(name)) for name in DIMENSIONS]
    cube = cube_cells(fact).cube(*DIMENSIONS).agg(
        F.concat_ws(",", *names).alias("grouped_by"), money.as_double(F.sum("revenue")).alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.when(by_category, F.sum("orders_by_category")).otherwise(F.sum("orders")).alias("order_count"),
        F.when(by_year & by_category, F.sum("customers_by_both")).when(by_year, F.sum("customers_by_year"))
        .when(by_category, F.sum("customers_by_category")).otherwise(F.sum("customers")).alias("customer_count"))
    return cube.where("order_count > 0").select("grouped_by", *DIMENSIONS, "revenue", "quantity", "order_count",
                                                "customer_count")


# Reference SQL (DuckDB) over the raw tables.
SALES_CUBE_SQL = FACT_CTES + """
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
                 CASE WHEN grouping(customer_country) = 0 THEN 'customer_country' END,
                 CASE WHEN grouping(category_id) = 0 THEN 'category_id' END) AS grouped_by,
       order_year, customer_country, category_id, CAST(sum(net_revenue) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM fact_sales GROUP BY CUBE (order_year, customer_country, category_id)
HAVING count(*) > 0
"""
