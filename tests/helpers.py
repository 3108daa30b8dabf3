"""Test helpers: tiny hand-made exports and result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tillroll.schemas import RAW_SCHEMAS

TABLES = list(RAW_SCHEMAS)

D = decimal.Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def order(order_id, customer_id, order_date, shipped=None, required="default", employee=1,
          country="Germany", freight="10.0000", region=None, postal="10115",
          ingested=None, ship_via=1):
    """One raw order row with sensible defaults (invented values)."""
    od = day(order_date)
    req = od + dt.timedelta(days=14) if required == "default" else (
        day(required) if required else None)
    return (order_id, customer_id, employee, od, req, day(shipped) if shipped else None,
            ship_via, D(freight), f"Ship {customer_id}", "Main St 1", "Berlin", region, postal,
            country, ingested or dt.datetime.combine(od, dt.time(12), dt.timezone.utc))


def line(order_id, product_id, price, qty, discount=0.0, ingested="2020-01-01T12:00:00"):
    return (order_id, product_id, D(price), qty, discount, ts(ingested))


def customer(customer_id, country="Germany", region=None, postal="10115", fax=None):
    return (customer_id, f"Company {customer_id}", "Ann Example", "Owner", "Main St 1",
            "Berlin", region, postal, country, "030-1", fax)


def product(product_id, name, category=1, price="10.0000", stock=10, on_order=0, reorder=5,
            discontinued=False):
    return (product_id, name, 7, category, "1 box", D(price), stock, on_order, reorder,
            discontinued)


def write_export(spark, folder: str, **tables) -> str:
    """Write the given rows as a raw export; missing tables are written empty."""
    defaults = {
        "categories": [(1, "Beverages", "Drinks"), (2, "Condiments", None)],
        "employees": [(1, "Doe", "Jane", "Manager", day("2010-01-01"), "UK", None)],
    }
    for name in TABLES:
        rows = tables.get(name, defaults.get(name, []))
        df = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    return [(0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, str(v))
            for v in row]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(left_rows, right_rows):
    left = sorted(([_norm(v) for v in r] for r in left_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in right_rows), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def assert_matches_sql(df, folder: str, sql: str):
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], cur.fetchall())
