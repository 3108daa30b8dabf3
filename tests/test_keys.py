"""Copies of a row collapse, two different rows for one key stop the job, and
the check shuffles only the columns that a report uses."""

from __future__ import annotations

import pytest

from helpers import customer, line, order, product, write_export
from tillroll.operators.keys import collapse_copies_strict
from tillroll.operators.profiling import KeyViolationError
from tillroll.plans import reports
from tillroll.plans.warehouse import SalesWarehouse
from pyspark.sql import functions as F


def test_copies_collapse_and_are_counted(spark):
    rows = spark.createDataFrame([(1, "a", None)] * 3 + [(2, None, "b"), (None, "c", "c")] * 2,
                                 "id int, x string, y string")
    found = collapse_copies_strict(rows, ["id"], "rows", copies=F.count(F.lit(1))).collect()
    assert sorted(map(tuple, found), key=str) == [(1, "a", None, 3), (2, None, "b", 2), (None, "c", "c", 2)]


@pytest.mark.parametrize("other", [(1, "a", "b"), (1, None, "a"), (1, "", "a")])
def test_two_different_rows_for_a_key_stop_the_job(spark, other):
    rows = spark.createDataFrame([(1, "a", None), other], "id int, x string, y string")
    with pytest.raises(Exception, match="rows: key 1 has more than one distinct row"):
        collapse_copies_strict(rows, ["id"], "rows").collect()


def test_a_report_shuffles_only_the_columns_it_uses(spark, small):
    plan = reports.total_revenue(spark, small)._jdf.queryExecution().executedPlan().toString()
    grouped = [text for text in plan.splitlines() if "partial_max(__row" in text]
    assert len(grouped) == 3  # orders, customers, products
    assert sum("first(" in text for text in grouped) == 1  # an order's customer
    assert not any(column in text for text in grouped for column in ("freight", "company_name", "product_name"))


def test_strict_build_stops_for_corrected_lines(spark, tmp_path):
    folder = write_export(
        spark, str(tmp_path / "export"), store_orders=[order(1, "A", "2020-01-01")],
        store_customers=[customer("A")], products=[product(1, "Tea")],
        order_details=[line(1, 1, "2.0000", 1), line(1, 1, "2.0000", 3, ingested="2020-02-01T00:00:00")])
    warehouse = SalesWarehouse(spark, folder, str(tmp_path / "warehouse"))
    with pytest.raises(KeyViolationError, match=r"order_details:1\|1"):
        warehouse.build(strict=True)
    warehouse.build()
    assert [row["quantity"] for row in warehouse.fact().collect()] == [3]
