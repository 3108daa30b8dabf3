"""The line-level sales fact: one row per cleaned order line whose order,
customer and product are all known, with 45 named columns.

Join plan. Cleaned orders and cleaned lines are both hash-partitioned on
``order_id`` by their own de-duplication, so the order/line join reuses that
partitioning without another exchange. Customers join the orders first: there
are fewer orders than lines, so less is shuffled when customers are too many to
broadcast. Spark broadcasts customers and products only when its size estimate
(file statistics, then the measured shuffle size under AQE) is below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides,
with AQE splitting the partitions of very frequent customers or products.
Nothing here forces a broadcast, because customers and products grow with
the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.operators.cleaning import CLEAN_CTES, LINE_COLUMNS
from tillroll.operators.heavy_keys import ONE_IN
from tillroll.sources import RawTables

ORDER_PART = [
    "order_id", "customer_id", "employee_id", "order_date", "required_date",
    "shipped_date", "ship_via", "freight", "ship_name", "ship_address", "ship_city",
    "ship_region", "ship_postal_code", "ship_country", "order_year", "order_month",
    "order_day", "order_weekday", "order_status", "shipping_days",
]
LINE_PART = ["product_id", "unit_price", "quantity", "discount", "gross_revenue",
             "discount_amount", "net_revenue"]
CUSTOMER_PART = [
    ("company_name", "company_name"), ("contact_name", "contact_name"),
    ("contact_title", "contact_title"), ("address", "cus_address"),
    ("city", "customer_city"), ("region", "customer_region"),
    ("postal_code", "customer_postal_code"), ("country", "customer_country"),
    ("phone", "customer_phone"), ("fax", "customer_fax"),
]
PRODUCT_PART = ["product_name", "supplier_id", "category_id", "quantity_per_unit",
                "units_in_stock", "units_on_order", "reorder_level", "discontinued"]
FACT_COLUMNS = ORDER_PART + LINE_PART + [new for _, new in CUSTOMER_PART] + PRODUCT_PART

#: Orders of a customer and year that always stay together.
LEAST_PIECE = 1000
#: Orders in a range of the fact, at most about. With their lines they take some
#: 400 MB while they are sorted.
RANGE_ORDERS = 250_000


@dataclass(frozen=True)
class CleanTables:
    """The four cleaned tables, as lazy DataFrames."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    lines: DataFrame


def clean_all(raw: RawTables) -> CleanTables:
    return CleanTables(
        orders=cleaning.clean_orders(raw.store_orders),
        customers=cleaning.clean_customers(raw.store_customers),
        products=cleaning.clean_products(raw.products),
        lines=cleaning.clean_order_details(raw.order_details),
    )


def join_fact(clean: CleanTables) -> DataFrame:
    """Inner-join cleaned lines to their order, customer and product."""
    lines = clean.lines.select("order_id", *LINE_PART)
    orders = clean.orders.select(*ORDER_PART)
    customers = clean.customers.select(
        "customer_id", *[F.col(old).alias(new) for old, new in CUSTOMER_PART])
    products = clean.products.select("product_id", *PRODUCT_PART)
    return (lines
            .join(orders.join(customers, "customer_id", "inner"), "order_id", "inner")
            .join(products, "product_id", "inner")
            .select(*FACT_COLUMNS))


def arrange_fact(clean: CleanTables, few_products: bool = True,
                 periods: tuple[str, ...] = ("order_year",)) -> DataFrame:
    """Every cleaned line with the columns of the fact, and ``known``: whether its
    order, customer and product are. The rows are in ranges of (year, customer), so
    a task holds one stretch of a year, or two at a boundary. ``periods`` are the
    columns of a shorter period, if it shall be one.

    For building the whole fact over many customers. A line repeats some thirty
    columns of its order and customer. So lines, orders and customers travel to
    their range as rows of their own and are put together there: each order moves
    once, and each customer once a period. A customer with very many orders in one
    is cut into pieces. With ``few_products`` the products go whole to every task;
    else they join the lines before these travel.
    """
    buyer = [*periods, "customer_id"]
    home = [*buyer, "piece"]
    orders = clean.orders.select(*ORDER_PART).where("order_id IS NOT NULL")
    per_period = orders.groupBy(*buyer).agg(F.count(F.lit(1)).alias("orders"))
    total = orders.count()
    most = max(total // ONE_IN, LEAST_PIECE)
    per_period = per_period.select(*buyer, F.ceil(F.col("orders") / most).cast("int").alias("pieces"))
    # Fewer than ONE_IN rows: each has more than that share of all orders.
    busy = orders.sparkSession.createDataFrame(per_period.where("pieces > 1").collect(), per_period.schema)
    same = F.lit(True)
    for column in buyer:
        busy = busy.withColumnRenamed(column, f"busy_{column}")
        same = same & F.col(column).eqNullSafe(F.col(f"busy_{column}"))
    piece = F.pmod(F.xxhash64("order_id"), F.coalesce("pieces", F.lit(1))).cast("int").alias("piece")
    orders = orders.join(F.broadcast(busy), same, "left").select(*ORDER_PART, piece)

    products = clean.products.select("product_id", *PRODUCT_PART, F.lit(True).alias("sold"))
    lines = clean.lines.select(*LINE_COLUMNS)
    if not few_products:
        lines = lines.join(products, "product_id", "left")
    lines = (lines.select("order_id", F.struct(*[c for c in lines.columns if c != "order_id"]).alias("line"))
             .join(orders.select("order_id", *home), "order_id", "left")
             # Lines of unknown orders are spread as if each order had a customer.
             .withColumn("customer_id", F.coalesce("customer_id", F.col("order_id").cast("string"))))
    customers = (clean.customers.join(per_period, "customer_id")
                 .select(*buyer, F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
                         F.struct(*[F.col(old).alias(new) for old, new in CUSTOMER_PART]).alias("customer")))
    order = F.struct(*[c for c in ORDER_PART if c not in home]).alias("order")
    rows = (customers.unionByName(orders.select(*home, "order_id", order), allowMissingColumns=True)
            .unionByName(lines, allowMissingColumns=True))

    # A customer comes before its orders, and an order before its lines. Both are
    # found in one pass over rows sorted once: a second sort would hold what the
    # first has repeated on every line.
    before = Window.partitionBy(*home).orderBy("order_id", "is_line")
    ranges = total // RANGE_ORDERS + 1
    enough = ranges <= int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (rows.withColumn("is_line", F.col("line").isNotNull()).repartitionByRange(*([] if enough else [ranges]), *home)
            .select(*buyer, "order_id", "line", *[F.last(part, ignorenulls=True).over(before).alias(part)
                                                  for part in ("customer", "order")]).where("line IS NOT NULL"))
    found = rows.select(*buyer, "order_id", "line.*", "customer", "order")
    if few_products:
        found = found.join(F.broadcast(products), "product_id", "left")
    known = (F.col("customer").isNotNull() & F.col("sold").isNotNull()
             & F.coalesce(F.col("order.order_id") == F.col("order_id"), F.lit(False)))
    parts = [F.col(f"order.{c}") for c in ORDER_PART if c not in (*home, "order_id")]
    return (cleaning.with_line_amounts(found.select(
        *buyer, "order_id", *parts, *[c for c in LINE_COLUMNS if c != "order_id"], "customer.*",
        *PRODUCT_PART, known.alias("known"))).select(*FACT_COLUMNS, "known"))


def build_fact(raw: RawTables) -> DataFrame:
    return join_fact(clean_all(raw))


def fact_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact over the raw export in ``folder``, as a lazy plan."""
    return build_fact(RawTables(spark, folder))


FACT_SALES_SQL = """
SELECT o.order_id, o.customer_id, o.employee_id, o.order_date, o.required_date,
       o.shipped_date, o.ship_via, o.freight, o.ship_name, o.ship_address, o.ship_city,
       o.ship_region, o.ship_postal_code, o.ship_country, o.order_year, o.order_month,
       o.order_day, o.order_weekday, o.order_status, o.shipping_days,
       l.product_id, l.unit_price, l.quantity, l.discount, l.gross_revenue,
       l.discount_amount, l.net_revenue,
       c.company_name, c.contact_name, c.contact_title, c.address AS cus_address,
       c.city AS customer_city, c.region AS customer_region,
       c.postal_code AS customer_postal_code, c.country AS customer_country,
       c.phone AS customer_phone, c.fax AS customer_fax,
       p.product_name, p.supplier_id, p.category_id, p.quantity_per_unit,
       p.units_in_stock, p.units_on_order, p.reorder_level, p.discontinued
FROM clean_order_details l
JOIN clean_orders o ON l.order_id = o.order_id
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_products p ON l.product_id = p.product_id
"""

# Prefix for every analysis written against the fact: the cleaned tables and
# the fact as common table expressions over the raw tables.
FACT_CTES = "WITH " + CLEAN_CTES + ",\nfact_sales AS (" + FACT_SALES_SQL + ")\n"
