"""The published reports equal the single ones and come from one build."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from tillroll.plans import report_pack, reports
from tillroll.plans.warehouse import SalesWarehouse


def test_reports_equal_the_single_queries(spark, odd, tmp_path, monkeypatch):
    counts = dict(map(tuple, report_pack.report_pack(spark, odd, str(tmp_path)).collect()))
    published = SalesWarehouse(spark, odd, str(tmp_path)).published
    assert len(counts) == 35
    for name, count in counts.items():
        written, single = published.read(name), getattr(reports, name)(spark, odd)
        assert written.columns == single.columns
        found = [tuple(row) for row in written.collect()]
        assert len(found) == count
        assert_same_rows(found, [tuple(row) for row in single.collect()])
    total = published.read("total_revenue").first()[0]
    for name, column in (("monthly_revenue", 2), ("quarterly_revenue", 2), ("yearly_revenue", 1),
                         ("customer_lifetime_value", 1), ("employee_sales", 1)):
        assert sum(row[column] for row in published.read(name).collect()) == pytest.approx(total), name

    # One report fails: none of the others is replaced.
    monkeypatch.setitem(report_pack.SALES_REPORTS, "employee_sales", lambda fact: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        report_pack.report_pack(spark, f"{odd}/../sf0.001", str(tmp_path))
    assert published.read("total_revenue").first()[0] == total
