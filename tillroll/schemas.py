"""Declared schemas of the raw order-system export.

Raw tables are read with these schemas rather than with inference, so a file
with a changed column type fails at the scan instead of flowing on with a
different meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)

STORE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("employee_id", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("required_date", T.DateType()),
    T.StructField("shipped_date", T.DateType()),
    T.StructField("ship_via", T.IntegerType()),
    T.StructField("freight", MONEY),
    T.StructField("ship_name", T.StringType()),
    T.StructField("ship_address", T.StringType()),
    T.StructField("ship_city", T.StringType()),
    T.StructField("ship_region", T.StringType()),
    T.StructField("ship_postal_code", T.StringType()),
    T.StructField("ship_country", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ORDER_DETAILS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STORE_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("contact_name", T.StringType()),
    T.StructField("contact_title", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("fax", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("quantity_per_unit", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("units_in_stock", T.IntegerType()),
    T.StructField("units_on_order", T.IntegerType()),
    T.StructField("reorder_level", T.IntegerType()),
    T.StructField("discontinued", T.BooleanType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("description", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.IntegerType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("reports_to", T.IntegerType()),
])

RAW_SCHEMAS = {
    "store_orders": STORE_ORDERS,
    "order_details": ORDER_DETAILS,
    "store_customers": STORE_CUSTOMERS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "employees": EMPLOYEES,
}

# Natural keys of the four tables that feed the sales fact.
NATURAL_KEYS = {
    "store_orders": ("order_id",),
    "store_customers": ("customer_id",),
    "products": ("product_id",),
    "order_details": ("order_id", "product_id"),
}
