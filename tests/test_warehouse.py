"""The written warehouse: tables read back equal their plans, every row is
accounted for, and a build that stops leaves the earlier tables in place."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, customer, line, order, product, write_export
from tillroll.operators import fact
from tillroll.operators.fact import arrange_fact, clean_all
from tillroll.operators.profiling import KeyViolationError
from tillroll.plans import reports, warehouse
from tillroll.plans.warehouse import TABLES, SalesWarehouse, warehouse_refresh
from tillroll.sources import RawTables


@pytest.fixture(params=["small", "odd"])
def export(request, small, odd):
    return {"small": small, "odd": odd}[request.param]


def sales(spark, folder, **changed):
    """Made up for the test: two customers, three orders (one of an unknown
    customer, one delivered twice), and lines with a copy, a correction, an
    unknown order and an unknown product."""
    tables = {
        "store_customers": [customer("A"), customer("A"), customer("B")],
        "products": [product(1, "Tea"), product(2, "Salt")],
        "store_orders": [order(1, "A", "2020-01-01"), order(1, "A", "2020-01-01"),
                         order(2, "B", "2021-01-01"), order(3, "nobody", "2021-02-01")],
        "order_details": [
            line(1, 1, "10.0000", 1), line(1, 1, "10.0000", 1),
            line(2, 1, "10.0000", 1), line(2, 1, "10.0000", 4, ingested="2020-03-01T00:00:00"),
            line(2, 2, "0.5000", 1), line(3, 1, "10.0000", 1), line(9, 1, "10.0000", 1), line(2, 9, "10.0000", 1)],
    }
    return write_export(spark, folder, **(tables | changed))


def test_written_tables_equal_their_plans(spark, export, tmp_path):
    location = str(tmp_path / "warehouse")
    written = SalesWarehouse(spark, export, location).build()
    assert set(TABLES) <= set(written)
    planned = SalesWarehouse(spark, export)
    stored = SalesWarehouse(spark, export, location)
    for name in TABLES:
        want = planned.plan(name)
        got = stored.table(name)
        assert got.schema.simpleString() == want.schema.simpleString(), name
        assert got.exceptAll(want).count() == 0, name
        assert want.exceptAll(got).count() == 0, name


def test_fact_rows_are_put_together_in_one_sorted_pass(spark, small):
    """A second sort would hold each line with its customer, and spill."""
    found = arrange_fact(clean_all(RawTables(spark, small)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [last(") == 1


def test_fact_keeps_its_rows_in_more_ranges_than_usual(spark, small, monkeypatch):
    clean = clean_all(RawTables(spark, small))
    monkeypatch.setattr(fact, "RANGE_ORDERS", 50)
    found = arrange_fact(clean).where("known").select(*fact.FACT_COLUMNS)
    assert found.rdd.getNumPartitions() > 8
    want = fact.join_fact(clean)
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_fact_year_folders_hold_few_files(spark, small, tmp_path):
    """Each write task holds one range of (year, order, product), so a year
    folder gets files from the tasks whose range reaches it, not one file
    from every task."""
    fact = SalesWarehouse(spark, small, str(tmp_path)).build()["fact_sales"]
    years = [d for d in os.scandir(fact) if d.name.startswith("order_year=")]
    files = [f for d in years for f in os.listdir(d) if f.endswith(".parquet")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert years
    assert len(files) <= tasks + len(years)


def test_rows_of_a_customer_and_year_lie_together(spark, small, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        SalesWarehouse(spark, small, str(tmp_path)).build()
    finally:
        spark.conf.set(coalesce, before)
    places = SalesWarehouse(spark, small, str(tmp_path)).fact().select(
        "order_year", "customer_id", F.input_file_name().alias("file")).distinct()
    assert places.select("file").distinct().count() > 8
    assert places.count() == places.select("order_year", "customer_id").distinct().count()


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_a_customer_with_most_orders_is_cut_into_pieces(spark, tmp_path, monkeypatch, most):
    """Made up for the test: one customer has 3000 orders in a year, some delivered
    twice, and lines lack their order, customer, product or keys."""
    monkeypatch.setattr(warehouse, "MOST_SENT", most)
    orders = [order(i, "A", "2020-01-01") for i in range(3000)] + [order(i, "A", "2020-01-01") for i in range(5)]
    orders += [order(5000, "B", "2020-05-01"), order(5001, "nobody", "2021-05-01"), order(5002, None, "2021-05-01")]
    undated = order(5003, "B", "2020-01-01")
    orders.append((*undated[:3], None, *undated[4:]))
    lines = [line(i, 1 + i % 3, "1.0000", 1) for i in range(3010)] + [
        line(i, 1, "2.0000", 1) for i in range(5000, 5005)] + [line(None, 1, "1.0000", 1), line(5000, None, "1.0000", 1)]
    folder = sales(spark, str(tmp_path / "export"), store_orders=orders, order_details=[*lines, *lines[:7]])
    stored = SalesWarehouse(spark, folder, str(tmp_path / "warehouse"))
    stored.build()
    want = SalesWarehouse(spark, folder).fact()
    assert want.count() == 2002
    for name in TABLES:
        got, want = stored.table(name), SalesWarehouse(spark, folder).plan(name)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
    accounts = {row.table_name: row for row in stored.published.read("row_accounts").collect()}
    assert (accounts["fact_sales"].unmatched_rows, accounts["fact_sales"].written_rows) == (len(lines) - 2002, 2002)


def test_accounts_match_reference_sql(spark, export, tmp_path):
    assert_matches_sql(warehouse_refresh(spark, export, str(tmp_path)), export, warehouse.WAREHOUSE_REFRESH_SQL)


def test_accounts_of_a_small_export(spark, tmp_path):
    found = warehouse_refresh(spark, sales(spark, str(tmp_path / "export")), str(tmp_path / "warehouse"))
    assert {tuple(row) for row in found.collect()} == {
        ("clean_orders", 4, 1, 0, 0, 3, None),
        ("clean_customers", 3, 1, 0, 0, 2, None),
        ("clean_products", 2, 0, 0, 0, 2, None),
        ("clean_order_details", 8, 1, 1, 0, 6, 80.5),
        ("fact_sales", 6, 0, 0, 3, 3, 50.5)}


def test_an_empty_export_gives_empty_tables(spark, tmp_path):
    found = warehouse_refresh(spark, write_export(spark, str(tmp_path / "export")), str(tmp_path / "warehouse"))
    assert {tuple(row) for row in found.collect()} == {(name, 0, 0, 0, 0, 0, None) for name in TABLES}
    assert SalesWarehouse(spark, "", str(tmp_path / "warehouse")).fact().count() == 0


def test_a_stopped_build_keeps_the_earlier_tables(spark, tmp_path, monkeypatch):
    location = str(tmp_path / "warehouse")
    SalesWarehouse(spark, sales(spark, str(tmp_path / "first")), location).build()
    stored = SalesWarehouse(spark, str(tmp_path / "second"), location)
    before = {name: sorted(map(str, stored.table(name).collect())) for name in TABLES}

    # Two different rows for order 1: the key check stops the build.
    sales(spark, str(tmp_path / "second"), store_orders=[order(1, "A", "2020-01-01"), order(1, "B", "2020-01-01")])
    with pytest.raises(KeyViolationError, match="store_orders:1"):
        stored.build()
    # The cleaned tables are written, then the fact fails.
    sales(spark, str(tmp_path / "second"), store_orders=[])
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "join_fact", lambda clean: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored.build()
    assert {name: sorted(map(str, stored.table(name).collect())) for name in TABLES} == before

    stored.build()
    assert stored.orders().count() == stored.fact().count() == 0


def test_jobs_replace_their_own_table_only(spark, tmp_path):
    folder, location = sales(spark, str(tmp_path / "export")), str(tmp_path / "warehouse")
    stored = SalesWarehouse(spark, folder, location)
    stored.build()
    first = reports.customer_scorecard(spark, folder, location)
    assert first.count() == 2
    sales(spark, folder, store_customers=[customer("A")])
    assert reports.clean_customers(spark, folder, location).count() == 1
    assert stored.table("clean_customers").count() == 1
    assert stored.orders().count() == 3
    # What was read before keeps its version.
    assert reports.customer_scorecard(spark, folder, location).count() == 1
    assert first.count() == 2
    assert reports.quarantine_bad_rows(spark, folder, location).count() == stored.table("quarantined_rows").count() > 0


def test_reports_follow_a_replaced_export(spark, small, odd, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    answers = []
    for source in (small, odd):
        for table in os.listdir(source):
            shutil.copyfile(f"{source}/{table}", folder / table)
        answers.append(reports.total_revenue(spark, str(folder)).collect())
        assert answers[-1] == reports.total_revenue(spark, source).collect()
    assert answers[0] != answers[1]
