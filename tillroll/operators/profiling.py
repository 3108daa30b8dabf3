"""Profiling and validation of the raw export before any build.

* NULL profiles: one row per table with its row count and a NULL count per
  column, computed in a single aggregate pass.
* Key violations: natural keys that carry two or more *different* rows
  (identical re-deliveries are not violations).
* Quarantine: raw rows that cannot enter the fact or break a rule, with the
  reason, for fixing and reloading.
* Country spellings that differ only by case or surrounding white space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS
from tillroll.operators.keys import key_text, row_hash
from tillroll.schemas import NATURAL_KEYS

PROFILED = {
    "store_orders": ORDER_COLUMNS,
    "order_details": ["order_id", "product_id", "unit_price", "quantity"],
    "store_customers": CUSTOMER_COLUMNS,
    "products": PRODUCT_COLUMNS,
}


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """total_rows and <column>_null for each column, in one pass; every
    delivered row counts (repeats included). Empty input gives zeros."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}_null")
                    for c in columns])


def null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """The NULL profiles of several tables as rows: ``table_name``,
    ``column_name``, ``total_rows`` and ``null_rows``."""
    found = None
    for name, df in tables.items():
        columns = PROFILED[name]
        counts = F.array(*[F.struct(F.lit(c).alias("column_name"), "total_rows",
                                    F.col(f"{c}_null").alias("null_rows")) for c in columns])
        rows = null_profile(df, columns).select(F.lit(name).alias("table_name"), F.inline(counts))
        found = found.unionByName(rows) if found else rows
    return found


def key_violations(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Keys of ``df`` that carry two or more distinct rows.

    Rows are told apart by a hash of all columns, so only the key and the hash
    are shuffled. Re-deliveries collapse before that; the per-key count then
    runs on distinct rows.
    """
    copies = (df.select(*keys, row_hash(df.columns).alias("__row")).groupBy(*keys, "__row")
              .agg(F.count(F.lit(1)).alias("__copies")))
    per_key = copies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("__copies").alias("total_rows"))
    return (per_key.where(F.col("distinct_rows") > 1)
            .select(F.lit(table).alias("table_name"), key_text(keys).alias("key_value"),
                    "distinct_rows", "total_rows"))


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key violations of the four fact sources, one row per (table, key)."""
    parts = [key_violations(tables[name], NATURAL_KEYS[name], name)
             for name in ("store_orders", "order_details", "store_customers", "products")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("table_name", "key_value")


class KeyViolationError(ValueError):
    """Raised by the strict build when a natural key has two distinct rows."""


def assert_no_violations(violations: DataFrame, shown: int = 10) -> None:
    """Strict mode: fail when any key is listed (reads at most ``shown`` rows)."""
    sample = violations.limit(shown).collect()
    if sample:
        listed = ", ".join(f"{r.table_name}:{r.key_value}" for r in sample)
        raise KeyViolationError(f"natural keys with distinct rows: {listed}")


def preview(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, not a full sort).

    The keys are looked at first. The whole rows are then only read, and joined
    where ``df`` is a join, up to the last first key that is needed.
    """
    first = F.col(keys[0])
    # One row: how many rows were found and the greatest of their first keys.
    found = df.select(*keys).orderBy(*keys).limit(n).agg(F.count(F.lit(1)).alias("rows"),
                                                         F.max(first).alias("last")).first()
    needed = first.isNull() if found.last is None else first.isNull() | (first <= F.lit(found.last))
    return df.where(needed).orderBy(*keys).limit(n)


def quarantine_bad_rows(raw_orders: DataFrame, raw_lines: DataFrame,
                        raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Raw rows that cannot enter the fact or break a rule, with the reason.

    A row can carry several reasons; each (table, row key, reason) appears
    once. Lookups against orders, customers and products are joins on id
    lists, planned by Spark (broadcast only when its estimate is small).
    """
    order_ids = raw_orders.select("order_id").distinct().withColumn("__order", F.lit(True))
    product_ids = raw_products.select("product_id").distinct().withColumn(
        "__product", F.lit(True))
    customer_ids = raw_customers.select("customer_id").distinct().withColumn(
        "__customer", F.lit(True))

    lines = (raw_lines.select("order_id", "product_id", "quantity").distinct()
             .join(order_ids, "order_id", "left")
             .join(product_ids, "product_id", "left"))
    line_reasons = F.array(
        F.when(F.col("__order").isNull(), F.lit("unknown_order")),
        F.when(F.col("__product").isNull(), F.lit("unknown_product")),
        F.when(F.col("quantity") == 0, F.lit("zero_quantity")))
    line_rows = lines.select(
        F.lit("order_details").alias("table_name"),
        key_text(["order_id", "product_id"]).alias("row_key"),
        F.explode(F.array_compact(line_reasons)).alias("reason"))

    orders = (raw_orders.select("order_id", "customer_id", "employee_id", "order_date",
                                "required_date", "shipped_date").distinct()
              .join(customer_ids, "customer_id", "left"))
    order_reasons = F.array(
        F.when(F.col("__customer").isNull(), F.lit("unknown_customer")),
        F.when(F.col("shipped_date") < F.col("order_date"), F.lit("shipped_before_order")),
        F.when(F.col("required_date").isNull(), F.lit("missing_required_date")),
        F.when(F.col("employee_id").isNull(), F.lit("missing_employee")))
    order_rows = orders.select(
        F.lit("store_orders").alias("table_name"),
        F.col("order_id").cast("string").alias("row_key"),
        F.explode(F.array_compact(order_reasons)).alias("reason"))

    return line_rows.unionByName(order_rows).distinct()


def fold_text(value):
    """Trim surrounding white space (Unicode) and lower-case."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def country_name_variants(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Country values that differ from another stored value only by case or
    surrounding white space, with how many rows hold each spelling."""
    values = (raw_orders.select(F.col("ship_country").alias("variant"))
              .unionByName(raw_customers.select(F.col("country").alias("variant")))
              .where(F.col("variant").isNotNull()))
    per_variant = values.groupBy("variant").agg(F.count(F.lit(1)).alias("rows_with_variant"))
    folded = per_variant.withColumn("folded", fold_text(F.col("variant")))
    # One row per stored spelling; a folded form has only a few of them.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (folded.withColumn("__spellings", spellings)
            .where(F.col("__spellings") > 1)
            .select("folded", "variant", "rows_with_variant")
            .orderBy("folded", "variant"))


# Reference SQL (DuckDB) over the raw tables.
def _null_profile_sql(table: str, columns: Sequence[str]) -> str:
    counts = ",\n       ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_null" for c in columns)
    return f"SELECT count(*) AS total_rows,\n       {counts}\nFROM {table}\n"


NULL_PROFILE_ORDERS_SQL = _null_profile_sql("store_orders", PROFILED["store_orders"])
NULL_PROFILE_ORDER_DETAILS_SQL = _null_profile_sql("order_details",
                                                   PROFILED["order_details"])
NULL_PROFILE_CUSTOMERS_SQL = _null_profile_sql("store_customers",
                                               PROFILED["store_customers"])
NULL_PROFILE_PRODUCTS_SQL = _null_profile_sql("products", PROFILED["products"])


def _violations_sql(table: str, keys: Sequence[str]) -> str:
    key = (f"CAST({keys[0]} AS VARCHAR)" if len(keys) == 1 else
           " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys))
    group = ", ".join(keys)
    return (f"SELECT '{table}' AS table_name, {key} AS key_value, "
            f"count(*) AS distinct_rows, sum(copies) AS total_rows\n"
            f"FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) d\n"
            f"GROUP BY {group} HAVING count(*) > 1")


UNIQUE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _violations_sql(t, NATURAL_KEYS[t])
    for t in ("store_orders", "order_details", "store_customers", "products"))

QUARANTINE_BAD_ROWS_SQL = """
SELECT DISTINCT table_name, row_key, reason FROM (
  SELECT 'order_details' AS table_name,
         CAST(l.order_id AS VARCHAR) || '|' || CAST(l.product_id AS VARCHAR) AS row_key,
         unnest(list_filter([
           CASE WHEN l.order_id NOT IN (SELECT order_id FROM store_orders)
                THEN 'unknown_order' END,
           CASE WHEN l.product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product' END,
           CASE WHEN l.quantity = 0 THEN 'zero_quantity' END], lambda x: x IS NOT NULL)) AS reason
  FROM order_details l
  UNION ALL
  SELECT 'store_orders', CAST(o.order_id AS VARCHAR),
         unnest(list_filter([
           CASE WHEN o.customer_id NOT IN (SELECT customer_id FROM store_customers)
                THEN 'unknown_customer' END,
           CASE WHEN o.shipped_date < o.order_date THEN 'shipped_before_order' END,
           CASE WHEN o.required_date IS NULL THEN 'missing_required_date' END,
           CASE WHEN o.employee_id IS NULL THEN 'missing_employee' END],
           lambda x: x IS NOT NULL))
  FROM store_orders o
) q
"""

COUNTRY_NAME_VARIANTS_SQL = """
WITH v AS (SELECT ship_country AS variant FROM store_orders WHERE ship_country IS NOT NULL
           UNION ALL
           SELECT country FROM store_customers WHERE country IS NOT NULL),
per AS (SELECT variant, count(*) AS rows_with_variant,
               lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS folded
        FROM v GROUP BY variant)
SELECT folded, variant, rows_with_variant FROM per
WHERE folded IN (SELECT folded FROM per GROUP BY folded HAVING count(*) > 1)
ORDER BY folded, variant
"""
