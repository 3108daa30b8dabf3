"""Cleaning of the four raw tables that feed the sales fact.

Each step keeps one row per natural key, fills the NULLs that have a
business default, and derives the row-local columns later questions need.
No row is dropped for a NULL or for an unknown partner key here; that is the
job of the fact's inner joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.dates import days_between, weekday_name
from tillroll.operators.keys import collapse_copies_strict, latest_per_key

UNKNOWN = "UNKNOWN"
NOT_AVAILABLE = "Not Available"

ORDER_COLUMNS = [
    "order_id", "customer_id", "employee_id", "order_date", "required_date",
    "shipped_date", "ship_via", "freight", "ship_name", "ship_address",
    "ship_city", "ship_region", "ship_postal_code", "ship_country",
]
CUSTOMER_COLUMNS = [
    "customer_id", "company_name", "contact_name", "contact_title", "address",
    "city", "region", "postal_code", "country", "phone", "fax",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "supplier_id", "category_id",
    "quantity_per_unit", "unit_price", "units_in_stock", "units_on_order",
    "reorder_level", "discontinued",
]
LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]


def clean_orders(raw_orders: DataFrame, **measures: Column) -> DataFrame:
    """One row per order with filled ship region / postal code and date parts.

    ``shipping_days`` is NULL for an unshipped order and may be negative
    when the recorded shipment precedes the order date. ``measures`` are
    aggregates over the delivered rows of an order, each a further column.
    """
    return with_order_parts(collapse_copies_strict(
        raw_orders, ["order_id"], "store_orders", ORDER_COLUMNS, **measures), *measures)


def with_order_parts(orders: DataFrame, *more: str) -> DataFrame:
    """The columns of a cleaned order, and ``more``, from a row per order."""
    order_date = F.col("order_date")
    shipped = F.col("shipped_date")
    return orders.select(
        *[c for c in ORDER_COLUMNS if c not in ("ship_region", "ship_postal_code",
                                                "ship_country")],
        F.coalesce("ship_region", F.lit(UNKNOWN)).alias("ship_region"),
        F.coalesce("ship_postal_code", F.lit(UNKNOWN)).alias("ship_postal_code"),
        "ship_country",
        F.year(order_date).alias("order_year"),
        F.month(order_date).alias("order_month"),
        F.dayofmonth(order_date).alias("order_day"),
        weekday_name(order_date).alias("order_weekday"),
        F.when(shipped.isNull(), F.lit("Pending")).otherwise(F.lit("Shipped"))
        .alias("order_status"),
        days_between(order_date, shipped).alias("shipping_days"),
        *more,
    )


def clean_customers(raw_customers: DataFrame, **measures: Column) -> DataFrame:
    """One row per customer; missing region and postal code become UNKNOWN,
    a missing fax 'Not Available'. Text is kept as stored."""
    customers = collapse_copies_strict(raw_customers, ["customer_id"], "store_customers",
                                       CUSTOMER_COLUMNS, **measures)
    return customers.select(
        "customer_id", "company_name", "contact_name", "contact_title", "address",
        "city",
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
        F.coalesce("postal_code", F.lit(UNKNOWN)).alias("postal_code"),
        "country", "phone",
        F.coalesce("fax", F.lit(NOT_AVAILABLE)).alias("fax"),
        *measures,
    )


def clean_products(raw_products: DataFrame, **measures: Column) -> DataFrame:
    """The catalogue unchanged, with exact copies collapsed and the key checked."""
    return collapse_copies_strict(raw_products, ["product_id"], "products", PRODUCT_COLUMNS,
                                  **measures)


def latest_lines(raw_lines: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): the version with the latest
    ``ingested_at``. A re-sent correction replaces the earlier row; exact
    copies collapse. Equal arrival times fall back to the row values so the
    choice never depends on partition order. Keeps ``ingested_at``.
    """
    return latest_per_key(raw_lines, ["order_id", "product_id"], line_version_order(),
                          partition_keys=["order_id"])


def line_versions(raw_lines: DataFrame) -> DataFrame:
    """Every delivered line with its place among the rows of its order and
    product (``version``, 1 is the latest) and whether it only repeats the row
    before it (``repeated``)."""
    row = F.struct("ingested_at", "quantity", "unit_price", "discount")
    versions = Window.partitionBy("order_id", "product_id").orderBy(*line_version_order())
    return (raw_lines.repartition("order_id")
            .withColumn("repeated", F.lag(row).over(versions).eqNullSafe(row))
            .withColumn("version", F.row_number().over(versions)))


def line_version_order() -> list:
    """Latest line version first: by arrival, then by the row values."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("quantity").desc_nulls_last(),
            F.col("unit_price").desc_nulls_last(), F.col("discount").desc_nulls_last()]


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add gross revenue, discount amount and net revenue in exact decimals.

    The discount amount is rounded to cents first and the net is the rounded
    difference, so net + discount is within half a cent of gross.
    """
    gross = money.gross_amount(F.col("unit_price"), F.col("quantity"))
    return (lines
            .withColumn("gross_revenue", gross)
            .withColumn("discount_amount",
                        money.discount_amount(F.col("gross_revenue"), F.col("discount")))
            .withColumn("net_revenue",
                        money.net_amount(F.col("gross_revenue"), F.col("discount_amount"))))


def clean_order_details(raw_lines: DataFrame) -> DataFrame:
    """Latest version of each order line with its money columns.

    Lines whose order or product is unknown are kept here.
    """
    return with_line_amounts(latest_lines(raw_lines).select(*LINE_COLUMNS))


# Reference SQL (DuckDB) for the cleaned tables, written over the raw tables.
# Each is usable as a CTE body; the fact and the analyses build on them.
CLEAN_ORDERS_SQL = """
SELECT order_id, customer_id, employee_id, order_date, required_date, shipped_date,
       ship_via, freight, ship_name, ship_address, ship_city,
       coalesce(ship_region, 'UNKNOWN') AS ship_region,
       coalesce(ship_postal_code, 'UNKNOWN') AS ship_postal_code,
       ship_country,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(day(order_date) AS INTEGER) AS order_day,
       dayname(order_date) AS order_weekday,
       CASE WHEN shipped_date IS NULL THEN 'Pending' ELSE 'Shipped' END AS order_status,
       CAST(date_diff('day', order_date, shipped_date) AS INTEGER) AS shipping_days
FROM (SELECT DISTINCT order_id, customer_id, employee_id, order_date, required_date,
             shipped_date, ship_via, freight, ship_name, ship_address, ship_city,
             ship_region, ship_postal_code, ship_country
      FROM store_orders) o
"""

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, company_name, contact_name, contact_title, address, city,
       coalesce(region, 'UNKNOWN') AS region,
       coalesce(postal_code, 'UNKNOWN') AS postal_code,
       country, phone,
       coalesce(fax, 'Not Available') AS fax
FROM (SELECT DISTINCT * FROM store_customers) c
"""

CLEAN_PRODUCTS_SQL = """
SELECT DISTINCT product_id, product_name, supplier_id, category_id, quantity_per_unit,
       unit_price, units_in_stock, units_on_order, reorder_level, discontinued
FROM products
"""

CLEAN_ORDER_DETAILS_SQL = """
SELECT order_id, product_id, unit_price, quantity, discount, gross_revenue,
       CAST(round(gross_revenue * CAST(CAST(discount AS VARCHAR) AS DECIMAL(18,16)), 2)
            AS DECIMAL(18,2)) AS discount_amount,
       CAST(round(gross_revenue - CAST(round(gross_revenue
            * CAST(CAST(discount AS VARCHAR) AS DECIMAL(18,16)), 2) AS DECIMAL(18,2)), 2)
            AS DECIMAL(18,2)) AS net_revenue
FROM (
  SELECT order_id, product_id, unit_price, quantity, discount,
         CAST(unit_price * quantity AS DECIMAL(19,4)) AS gross_revenue
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                  ORDER BY ingested_at DESC, quantity DESC, unit_price DESC,
                           discount DESC) AS version
        FROM order_details) v
  WHERE version = 1
) l
"""

CLEAN_CTES = (
    "clean_orders AS (" + CLEAN_ORDERS_SQL + "),\n"
    "clean_customers AS (" + CLEAN_CUSTOMERS_SQL + "),\n"
    "clean_products AS (" + CLEAN_PRODUCTS_SQL + "),\n"
    "clean_order_details AS (" + CLEAN_ORDER_DETAILS_SQL + ")"
)
