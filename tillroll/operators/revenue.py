"""Revenue over time and by product, from the sales fact.

Revenue is the sum of the exact ``net_revenue`` cents; it becomes a double
only in the output. Grand totals are scalar subqueries (a one-row aggregate
that Spark runs once and inlines) instead of an empty OVER (), which would
move every row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.fact import FACT_CTES
from tillroll.operators.ordered import first_dense_ranks
from tillroll.sqltext import round_div


def _revenue():
    return F.sum("net_revenue")


def _dbl(col, name: str):
    return col.cast("double").alias(name)


def grand_total(fact: DataFrame) -> Column:
    """The exact revenue of the whole fact, as a scalar subquery: Spark runs
    the one-row aggregate once and hands its value to every task, so no join
    and no single-partition window is needed."""
    return fact.agg(_revenue()).scalar()


def total_revenue(fact: DataFrame) -> DataFrame:
    return fact.agg(_dbl(_revenue(), "total_revenue"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("order_year", "order_month")
            .agg(_dbl(_revenue(), "monthly_revenue"))
            .orderBy("order_year", "order_month"))


def quarterly_revenue(fact: DataFrame) -> DataFrame:
    quarter = F.expr("CAST((order_month - 1) DIV 3 + 1 AS INT)")
    return (fact.groupBy("order_year", quarter.alias("quarter"))
            .agg(_dbl(_revenue(), "quarterly_revenue"))
            .orderBy("order_year", "quarter"))


def yearly_revenue(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("order_year")
            .agg(_dbl(_revenue(), "yearly_revenue"))
            .orderBy("order_year"))


def revenue_by_name(fact: DataFrame, name: str = "product_revenue") -> DataFrame:
    """Exact revenue per product name (names as stored; equal names merge)."""
    return fact.groupBy("product_name").agg(_revenue().alias(name))


def product_revenue(fact: DataFrame) -> DataFrame:
    return revenue_by_name(fact).select(
        "product_name", _dbl(F.col("product_revenue"), "product_revenue"))


def top_products(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n names with the most revenue; ties at the cut go to the smaller name."""
    return (revenue_by_name(fact, "r")
            .orderBy(F.col("r").desc(), F.col("product_name").asc())
            .limit(n)
            .select("product_name", _dbl(F.col("r"), "revenue_by_product")))


def bottom_products(fact: DataFrame, n: int = 5) -> DataFrame:
    return (revenue_by_name(fact, "r")
            .orderBy(F.col("r").asc(), F.col("product_name").asc())
            .limit(n)
            .select("product_name", _dbl(F.col("r"), "revenue_by_product")))


def product_share(fact: DataFrame) -> DataFrame:
    """Revenue per name and its share of the total as text ('11.17%')."""
    per_name = revenue_by_name(fact, "r")
    return (per_name
            .select("product_name", _dbl(F.col("r"), "product_revenue"),
                    money.percent_text(F.col("r"), grand_total(fact))
                    .alias("percentage_contribution"))
            .orderBy(F.col("product_revenue").desc(), "product_name"))


def best_month_per_product(fact: DataFrame) -> DataFrame:
    """Every (name, month) whose revenue is the name's best; ties all kept.

    The window partitions by name over at most one row per month, so its
    partitions stay small however large the fact is.
    """
    monthly = fact.groupBy("product_name", "order_year", "order_month").agg(
        _revenue().alias("r"))
    best = F.max("r").over(Window.partitionBy("product_name"))
    return (monthly.withColumn("__best", best)
            .where(F.col("r") == F.col("__best"))
            .select("product_name", "order_year", "order_month", _dbl(F.col("r"), "revenue"))
            .orderBy(F.col("revenue").desc(), "product_name", "order_year", "order_month"))


def slow_moving_products(fact: DataFrame, ranks: int = 5) -> DataFrame:
    """Names whose total quantity is among the ``ranks`` smallest distinct totals."""
    totals = fact.groupBy("product_name").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"))
    return (first_dense_ranks(totals, "total_quantity", ranks, "quantity_rank")
            .select("product_name", "total_quantity", "quantity_rank")
            .orderBy("quantity_rank", "product_name"))


def price_waterfall(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per year and category, the catalogue value of what was sold and what is
    left of it after lower line prices and discounts.

    ``realized_percent`` is NULL without a catalogue value and can exceed 100:
    a line may cost more than the catalogue says.
    """
    listed = products.select("product_id", F.col("unit_price").alias("list_price"))
    sums = (fact.join(listed, "product_id").groupBy("order_year", "category_id")
            .agg(F.sum(F.col("list_price") * F.col("quantity")).cast("double").alias("list_value"),
                 _dbl(F.sum("gross_revenue"), "gross_revenue"), _dbl(F.sum("discount_amount"), "discount_amount"),
                 _dbl(_revenue(), "net_revenue"), F.count_if(F.col("discount") > 0).alias("discounted_lines")))
    return (sums.withColumn("realized_percent", F.try_divide(F.col("net_revenue") * 100, "list_value"))
            .orderBy("order_year", F.col("category_id").asc_nulls_first()))


# Reference SQL (DuckDB) over the raw tables, one per question.
TOTAL_REVENUE_SQL = FACT_CTES + """
SELECT CAST(sum(net_revenue) AS DOUBLE) AS total_revenue FROM fact_sales
"""

MONTHLY_REVENUE_SQL = FACT_CTES + """
SELECT order_year, order_month, CAST(sum(net_revenue) AS DOUBLE) AS monthly_revenue
FROM fact_sales GROUP BY order_year, order_month ORDER BY order_year, order_month
"""

QUARTERLY_REVENUE_SQL = FACT_CTES + """
SELECT order_year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(sum(net_revenue) AS DOUBLE) AS quarterly_revenue
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""

YEARLY_REVENUE_SQL = FACT_CTES + """
SELECT order_year, CAST(sum(net_revenue) AS DOUBLE) AS yearly_revenue
FROM fact_sales GROUP BY 1 ORDER BY 1
"""

PRODUCT_REVENUE_SQL = FACT_CTES + """
SELECT product_name, CAST(sum(net_revenue) AS DOUBLE) AS product_revenue
FROM fact_sales GROUP BY product_name
"""

TOP_PRODUCTS_SQL = FACT_CTES + """
SELECT product_name, CAST(sum(net_revenue) AS DOUBLE) AS revenue_by_product
FROM fact_sales GROUP BY product_name
ORDER BY sum(net_revenue) DESC, product_name LIMIT 5
"""

BOTTOM_PRODUCTS_SQL = FACT_CTES + """
SELECT product_name, CAST(sum(net_revenue) AS DOUBLE) AS revenue_by_product
FROM fact_sales GROUP BY product_name
ORDER BY sum(net_revenue) ASC, product_name LIMIT 5
"""

PRODUCT_SHARE_SQL = FACT_CTES + f"""
, per_name AS (SELECT product_name, sum(net_revenue) AS r FROM fact_sales GROUP BY 1)
, total AS (SELECT sum(r) AS t FROM per_name)
SELECT product_name, CAST(r AS DOUBLE) AS product_revenue,
       coalesce(regexp_replace(CAST(CAST({round_div("r", "t", 100)} AS DECIMAL(38,2))
                AS VARCHAR), '\\.?0+$', '') || '%', '') AS percentage_contribution
FROM per_name CROSS JOIN total ORDER BY r DESC
"""

BEST_MONTH_PER_PRODUCT_SQL = FACT_CTES + """
, monthly AS (SELECT product_name, order_year, order_month, sum(net_revenue) AS r
              FROM fact_sales GROUP BY 1, 2, 3)
SELECT product_name, order_year, order_month, CAST(r AS DOUBLE) AS revenue
FROM (SELECT *, max(r) OVER (PARTITION BY product_name) AS best FROM monthly) m
WHERE r = best ORDER BY r DESC
"""

SLOW_MOVING_PRODUCTS_SQL = FACT_CTES + """
SELECT product_name, total_quantity, quantity_rank FROM (
  SELECT product_name, total_quantity,
         CAST(dense_rank() OVER (ORDER BY total_quantity) AS INTEGER) AS quantity_rank
  FROM (SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity
        FROM fact_sales GROUP BY 1) t) r
WHERE quantity_rank <= 5 ORDER BY quantity_rank, product_name
"""

PRICE_WATERFALL_SQL = FACT_CTES + """
SELECT f.order_year, f.category_id, CAST(sum(p.unit_price * f.quantity) AS DOUBLE) AS list_value,
       CAST(sum(f.gross_revenue) AS DOUBLE) AS gross_revenue,
       CAST(sum(f.discount_amount) AS DOUBLE) AS discount_amount, CAST(sum(f.net_revenue) AS DOUBLE) AS net_revenue,
       count(*) FILTER (WHERE f.discount > 0) AS discounted_lines,
       CAST(sum(f.net_revenue) AS DOUBLE) * 100 / nullif(CAST(sum(p.unit_price * f.quantity) AS DOUBLE), 0)
       AS realized_percent
FROM fact_sales f JOIN clean_products p ON f.product_id = p.product_id
GROUP BY f.order_year, f.category_id ORDER BY f.order_year, f.category_id NULLS FIRST
"""
