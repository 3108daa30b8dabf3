"""Customer value, frequency, recency and RFM, from the sales fact.

Most questions need per-customer order counts; counting distinct orders on
the line-level fact for each of them would shuffle every line again. The fact
is first reduced to one row per order (``order_totals``), then to one row per
customer (``customer_summary``); both steps aggregate map-side before they
shuffle, so a customer with a large share of the orders costs one partial
row per task, not all of its lines in one task.

Recency is measured against the newest order date in the fact (never today),
taken from a scalar subquery that Spark evaluates once for all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.dates import days_between, months_between_starts
from tillroll.operators.fact import FACT_CTES
from tillroll.sqltext import round_div


@dataclass(frozen=True)
class RevenueBands:
    """Revenue thresholds: above ``high`` is High Value, ``low``..``high``
    (inclusive) is Medium Value, the rest Low Value."""

    low: float = 5000
    high: float = 10000


@dataclass(frozen=True)
class FrequencyBands:
    """Distinct-order thresholds: above ``high`` Frequent, ``low``..``high``
    Occasional, the rest Rare."""

    low: int = 15
    high: int = 30


@dataclass(frozen=True)
class RecencyBands:
    """Days since the latest order: below ``active`` Active,
    ``active``..``warm`` Warm, else Inactive."""

    active: int = 30
    warm: int = 60


@dataclass(frozen=True)
class RfmRules:
    """VIP: recency below ``vip_recency`` and more than ``vip_orders`` orders
    and spend above ``vip_spend``; otherwise Regular when recency is within
    ``vip_recency``..``regular_recency``; otherwise Inactive."""

    vip_recency: int = 30
    vip_orders: int = 20
    vip_spend: float = 1000
    regular_recency: int = 90


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per fact order: customer, order date, month and exact revenue."""
    return fact.groupBy("order_id", "customer_id", "order_date", "order_year",
                        "order_month").agg(F.sum("net_revenue").alias("order_revenue"))


def customer_summary(fact: DataFrame) -> DataFrame:
    """One row per fact customer: orders, exact revenue, first and latest date."""
    return order_totals(fact).groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("order_revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("latest_order_date"),
    )


def newest_order_date(fact: DataFrame) -> Column:
    """The newest order date in the fact, as a scalar subquery (run once,
    its value used by every task)."""
    return fact.agg(F.max("order_date")).scalar()


def with_recency(summary: DataFrame, fact: DataFrame) -> DataFrame:
    return summary.withColumn(
        "recency_days", days_between(F.col("latest_order_date"), newest_order_date(fact)))


def value_label(revenue, bands: RevenueBands = RevenueBands()):
    return (F.when(revenue > F.lit(bands.high), F.lit("High Value"))
            .when(revenue.between(F.lit(bands.low), F.lit(bands.high)), F.lit("Medium Value"))
            .otherwise(F.lit("Low Value")))


def frequency_label(orders, bands: FrequencyBands = FrequencyBands()):
    return (F.when(orders > F.lit(bands.high), F.lit("Frequent Buyer"))
            .when(orders.between(F.lit(bands.low), F.lit(bands.high)),
                  F.lit("Occasional Buyer"))
            .otherwise(F.lit("Rare Buyer")))


def activity_label(recency, bands: RecencyBands = RecencyBands()):
    return (F.when(recency < F.lit(bands.active), F.lit("Active"))
            .when(recency.between(F.lit(bands.active), F.lit(bands.warm)), F.lit("Warm"))
            .otherwise(F.lit("Inactive")))


def rfm_label(recency, orders, spend, rules: RfmRules = RfmRules()):
    vip = ((recency < F.lit(rules.vip_recency)) & (orders > F.lit(rules.vip_orders))
           & (spend > F.lit(rules.vip_spend)))
    regular = recency.between(F.lit(rules.vip_recency), F.lit(rules.regular_recency))
    return (F.when(vip, F.lit("VIP"))
            .when(regular, F.lit("Regular"))
            .otherwise(F.lit("Inactive")))


def _money(col):
    return col.cast("double")


def top_customers(fact: DataFrame, n: int = 5) -> DataFrame:
    return (fact.groupBy("customer_id").agg(F.sum("net_revenue").alias("r"))
            .orderBy(F.col("r").desc(), F.col("customer_id").asc()).limit(n)
            .select("customer_id", _money(F.col("r")).alias("revenue_by_customer")))


def repeat_customers(fact: DataFrame, n: int = 5) -> DataFrame:
    return (customer_summary(fact)
            .orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(n)
            .select("customer_id", F.col("orders").alias("total_orders")))


def revenue_segments(fact: DataFrame, bands: RevenueBands = RevenueBands()) -> DataFrame:
    per_customer = fact.groupBy("customer_id").agg(F.sum("net_revenue").alias("r"))
    return per_customer.select(
        "customer_id", _money(F.col("r")).alias("revenue_by_customer"),
        value_label(F.col("r"), bands).alias("customer_value"))


def frequency_segments(fact: DataFrame, bands: FrequencyBands = FrequencyBands()) -> DataFrame:
    return (customer_summary(fact)
            .select("customer_id", F.col("orders").alias("total_orders"),
                    frequency_label(F.col("orders"), bands).alias("frequency_of_buyers"))
            .orderBy("frequency_of_buyers", "customer_id"))


def recency_segments(fact: DataFrame, bands: RecencyBands = RecencyBands()) -> DataFrame:
    latest = fact.groupBy("customer_id").agg(F.max("order_date").alias("latest_order_date"))
    return with_recency(latest, fact).select(
        "customer_id", "latest_order_date", "recency_days",
        activity_label(F.col("recency_days"), bands).alias("customer_activity_status"))


def rfm_segments(fact: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    summary = with_recency(customer_summary(fact), fact)
    return (summary.select(
        "customer_id", "recency_days",
        F.col("orders").alias("order_frequency"),
        _money(F.col("revenue")).alias("customer_monetary"),
        rfm_label(F.col("recency_days"), F.col("orders"), F.col("revenue"), rules)
        .alias("segment"))
        .orderBy("customer_id"))


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Customers with more than one order, all customers, and the rate in %."""
    counts = customer_summary(fact).agg(
        F.count(F.when(F.col("orders") > 1, F.lit(1))).alias("repeated_customer_count"),
        F.count(F.lit(1)).alias("total_customer_count"))
    return counts.select(
        "repeated_customer_count", "total_customer_count",
        money.count_percent(F.col("repeated_customer_count"), F.col("total_customer_count"))
        .alias("repeat_purchase_rate"))


def first_months(fact: DataFrame) -> DataFrame:
    """Each customer's first (year, month) of an order with lines."""
    first = fact.groupBy("customer_id").agg(F.min("order_date").alias("__first"))
    return first.select("customer_id", F.year("__first").alias("first_year"),
                        F.month("__first").alias("first_month"))


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, year, month) with sales."""
    return fact.select("customer_id", "order_year", "order_month").distinct()


def new_vs_returning(fact: DataFrame) -> DataFrame:
    months = customer_months(fact).join(first_months(fact), "customer_id")
    is_new = ((F.col("order_year") == F.col("first_year"))
              & (F.col("order_month") == F.col("first_month")))
    return (months.groupBy("order_year", "order_month").agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
        F.count(F.when(~is_new, F.lit(1))).alias("returning_customers"))
        .orderBy("order_year", "order_month"))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        _money(F.sum("net_revenue")).alias("lifetime_revenue"))


def monthly_order_value(fact: DataFrame) -> DataFrame:
    per_month = order_totals(fact).groupBy("order_year", "order_month").agg(
        F.count("*").alias("total_orders"), F.sum("order_revenue").alias("r"))
    return (per_month.select(
        "order_year", "order_month", "total_orders",
        money.rounded_ratio(F.col("r"), F.col("total_orders")).alias("avg_order_value"))
        .orderBy("order_year", "order_month"))


def customer_scorecard(fact: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """One row per fact customer for a CRM export: name and country, revenue,
    orders, first and latest order, recency and the three default labels."""
    summary = with_recency(customer_summary(fact), fact)
    names = clean_customers.select("customer_id", "company_name",
                                   F.col("country").alias("customer_country"))
    return (summary.join(names, "customer_id", "inner")
            .select("customer_id", "company_name", "customer_country",
                    _money(F.col("revenue")).alias("total_revenue"),
                    F.col("orders").alias("order_count"),
                    "first_order_date", "latest_order_date", "recency_days",
                    value_label(F.col("revenue")).alias("customer_value"),
                    frequency_label(F.col("orders")).alias("frequency_of_buyers"),
                    rfm_label(F.col("recency_days"), F.col("orders"), F.col("revenue"))
                    .alias("segment"))
            .orderBy("customer_id"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-month cohort buying again N calendar months later."""
    firsts = first_months(fact)
    sizes = firsts.groupBy("first_year", "first_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    active = (customer_months(fact).join(firsts, "customer_id")
              .withColumn("months_since",
                          months_between_starts(F.col("first_year"), F.col("first_month"),
                                                F.col("order_year"), F.col("order_month")))
              .groupBy("first_year", "first_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, ["first_year", "first_month"])
            .select(F.col("first_year").alias("cohort_year"),
                    F.col("first_month").alias("cohort_month"),
                    F.col("months_since").cast("int").alias("months_since"),
                    "cohort_size", "active_customers",
                    (F.col("active_customers") * F.lit(100.0) / F.col("cohort_size"))
                    .alias("retention_percent"))
            .orderBy("cohort_year", "cohort_month", "months_since"))


# Reference SQL (DuckDB) over the raw tables.
_CUSTOMER_BASE = FACT_CTES + """
, cust AS (SELECT customer_id, sum(net_revenue) AS revenue,
                  count(DISTINCT order_id) AS orders,
                  max(order_date) AS latest_order_date
           FROM fact_sales GROUP BY customer_id)
, newest AS (SELECT max(order_date) AS d FROM fact_sales)
"""

TOP_CUSTOMERS_SQL = _CUSTOMER_BASE + """
SELECT customer_id, CAST(revenue AS DOUBLE) AS revenue_by_customer
FROM cust ORDER BY revenue DESC, customer_id LIMIT 5
"""

REPEAT_CUSTOMERS_SQL = _CUSTOMER_BASE + """
SELECT customer_id, orders AS total_orders
FROM cust ORDER BY orders DESC, customer_id LIMIT 5
"""

REVENUE_SEGMENTS_SQL = _CUSTOMER_BASE + """
SELECT customer_id, CAST(revenue AS DOUBLE) AS revenue_by_customer,
       CASE WHEN revenue > 10000 THEN 'High Value'
            WHEN revenue BETWEEN 5000 AND 10000 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_value
FROM cust
"""

FREQUENCY_SEGMENTS_SQL = _CUSTOMER_BASE + """
SELECT customer_id, orders AS total_orders,
       CASE WHEN orders > 30 THEN 'Frequent Buyer'
            WHEN orders BETWEEN 15 AND 30 THEN 'Occasional Buyer'
            ELSE 'Rare Buyer' END AS frequency_of_buyers
FROM cust ORDER BY frequency_of_buyers
"""

RECENCY_SEGMENTS_SQL = _CUSTOMER_BASE + """
SELECT customer_id, latest_order_date,
       CAST(date_diff('day', latest_order_date, newest.d) AS INTEGER) AS recency_days,
       CASE WHEN date_diff('day', latest_order_date, newest.d) < 30 THEN 'Active'
            WHEN date_diff('day', latest_order_date, newest.d) BETWEEN 30 AND 60 THEN 'Warm'
            ELSE 'Inactive' END AS customer_activity_status
FROM cust CROSS JOIN newest
"""

RFM_SEGMENTS_SQL = _CUSTOMER_BASE + """
SELECT customer_id, recency_days, orders AS order_frequency,
       CAST(revenue AS DOUBLE) AS customer_monetary,
       CASE WHEN recency_days < 30 AND orders > 20 AND revenue > 1000 THEN 'VIP'
            WHEN recency_days BETWEEN 30 AND 90 THEN 'Regular'
            ELSE 'Inactive' END AS segment
FROM (SELECT *, CAST(date_diff('day', latest_order_date, newest.d) AS INTEGER) AS recency_days
      FROM cust CROSS JOIN newest) c
ORDER BY customer_id
"""

REPEAT_PURCHASE_RATE_SQL = _CUSTOMER_BASE + f"""
SELECT count(*) FILTER (WHERE orders > 1) AS repeated_customer_count,
       count(*) AS total_customer_count,
       {round_div("count(*) FILTER (WHERE orders > 1)", "count(*)", 100)}
         AS repeat_purchase_rate
FROM cust
"""

NEW_VS_RETURNING_SQL = FACT_CTES + """
, firsts AS (SELECT customer_id, min(order_date) AS first_date FROM fact_sales GROUP BY 1)
, months AS (SELECT DISTINCT customer_id, order_year, order_month FROM fact_sales)
SELECT m.order_year, m.order_month,
       count(*) FILTER (WHERE m.order_year = year(f.first_date)
                          AND m.order_month = month(f.first_date)) AS new_customers,
       count(*) FILTER (WHERE NOT (m.order_year = year(f.first_date)
                          AND m.order_month = month(f.first_date))) AS returning_customers
FROM months m JOIN firsts f USING (customer_id)
GROUP BY 1, 2 ORDER BY 1, 2
"""

CUSTOMER_LIFETIME_VALUE_SQL = _CUSTOMER_BASE + """
SELECT customer_id, CAST(revenue AS DOUBLE) AS lifetime_revenue FROM cust
"""

MONTHLY_ORDER_VALUE_SQL = FACT_CTES + f"""
SELECT order_year, order_month, count(DISTINCT order_id) AS total_orders,
       {round_div("sum(net_revenue)", "count(DISTINCT order_id)")} AS avg_order_value
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""

CUSTOMER_SCORECARD_SQL = FACT_CTES + """
, cust AS (SELECT customer_id, sum(net_revenue) AS revenue, count(DISTINCT order_id) AS orders,
                  min(order_date) AS first_order_date, max(order_date) AS latest_order_date
           FROM fact_sales GROUP BY customer_id)
, newest AS (SELECT max(order_date) AS d FROM fact_sales)
, scored AS (SELECT cust.*, CAST(date_diff('day', latest_order_date, newest.d) AS INTEGER)
                      AS recency_days
             FROM cust CROSS JOIN newest)
SELECT s.customer_id, c.company_name, c.country AS customer_country,
       CAST(s.revenue AS DOUBLE) AS total_revenue, s.orders AS order_count,
       s.first_order_date, s.latest_order_date, s.recency_days,
       CASE WHEN revenue > 10000 THEN 'High Value'
            WHEN revenue BETWEEN 5000 AND 10000 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_value,
       CASE WHEN orders > 30 THEN 'Frequent Buyer'
            WHEN orders BETWEEN 15 AND 30 THEN 'Occasional Buyer'
            ELSE 'Rare Buyer' END AS frequency_of_buyers,
       CASE WHEN recency_days < 30 AND orders > 20 AND revenue > 1000 THEN 'VIP'
            WHEN recency_days BETWEEN 30 AND 90 THEN 'Regular'
            ELSE 'Inactive' END AS segment
FROM scored s JOIN clean_customers c ON s.customer_id = c.customer_id
ORDER BY s.customer_id
"""

COHORT_RETENTION_SQL = FACT_CTES + """
, firsts AS (SELECT customer_id, CAST(year(min(order_date)) AS INTEGER) AS fy,
                    CAST(month(min(order_date)) AS INTEGER) AS fm
             FROM fact_sales GROUP BY customer_id)
, sizes AS (SELECT fy, fm, count(*) AS cohort_size FROM firsts GROUP BY 1, 2)
, months AS (SELECT DISTINCT customer_id, order_year, order_month FROM fact_sales)
, active AS (SELECT f.fy, f.fm,
                    CAST((m.order_year - f.fy) * 12 + (m.order_month - f.fm) AS INTEGER)
                      AS months_since,
                    count(*) AS active_customers
             FROM months m JOIN firsts f USING (customer_id) GROUP BY 1, 2, 3)
SELECT a.fy AS cohort_year, a.fm AS cohort_month, a.months_since, s.cohort_size,
       a.active_customers, a.active_customers * 100.0 / s.cohort_size AS retention_percent
FROM active a JOIN sizes s USING (fy, fm)
ORDER BY 1, 2, 3
"""
