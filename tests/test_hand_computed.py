"""Answers worked out by hand on tiny exports made up for the test: thresholds,
ties, gaps, half cents and rows without a partner."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import customer, day, line, order, product, write_export
from tillroll.plans import reports
from tillroll.plans.report_pack import ORDER_REPORTS, SALES_REPORTS


def rows(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture(scope="module")
def thresholds(spark, tmp_path_factory):
    """Customers at the edges: (orders, revenue, days before the newest order)."""
    edges = {"A": (15, "5000.0000", 29), "B": (14, "4999.9900", 30), "C": (30, "10000.0000", 60),
             "D": (31, "10000.0100", 61), "E": (21, "1000.0100", 29), "F": (20, "1000.0100", 29),
             "G": (21, "1000.0000", 29), "H": (1, "1.0000", 90), "I": (1, "1.0000", 91), "J": (1, "1.0000", 0)}
    orders, lines = [], []
    for name, (count, revenue, ago) in edges.items():
        last = day("2022-01-01") - dt.timedelta(days=ago)
        for i in range(count):
            number = len(orders)
            orders.append(order(number, name, (last - dt.timedelta(days=i)).isoformat()))
            lines.append(line(number, 1, revenue if i == 0 else "0.0000", 1))
    return write_export(spark, str(tmp_path_factory.mktemp("edges")), store_orders=orders, order_details=lines,
                        store_customers=[customer(name) for name in edges], products=[product(1, "Tea")])


def test_customer_segments_at_their_thresholds(spark, thresholds):
    value = {row[0]: row[2] for row in rows(reports.revenue_segments(spark, thresholds))}
    assert [value[name] for name in "ABCD"] == ["Medium Value", "Low Value", "Medium Value", "High Value"]
    often = {row[0]: row[2] for row in rows(reports.frequency_segments(spark, thresholds))}
    assert [often[name] for name in "ABCD"] == ["Occasional Buyer", "Rare Buyer", "Occasional Buyer", "Frequent Buyer"]
    active = {row[0]: row[2:] for row in rows(reports.recency_segments(spark, thresholds))}
    assert [active[name] for name in "ABCD"] == [(29, "Active"), (30, "Warm"), (60, "Warm"), (61, "Inactive")]


def test_rfm_segments_at_their_thresholds(spark, thresholds):
    """VIPs need all three; a recent customer who lacks one is Inactive."""
    segment = {row[0]: row[4] for row in rows(reports.rfm_segments(spark, thresholds))}
    assert segment == {"A": "Inactive", "B": "Regular", "C": "Regular", "D": "Regular", "E": "VIP", "F": "Inactive",
                       "G": "Inactive", "H": "Regular", "I": "Inactive", "J": "Inactive"}


def test_ties_gaps_and_a_year_boundary(spark, tmp_path):
    """November sells Tea, December nothing, January Salt for as much and Rice."""
    folder = write_export(
        spark, str(tmp_path), store_customers=[customer("A"), customer("B")],
        products=[product(1, "Tea"), product(2, "Salt"), product(3, "Rice"), product(4, "Free")],
        store_orders=[order(1, "A", "2020-11-05"), order(2, "A", "2021-01-10"), order(3, "A", "2021-01-20"),
                      order(4, "B", "2021-01-30")],
        order_details=[line(1, 1, "30.0000", 1), line(2, 2, "30.0000", 1), line(3, 3, "40.0000", 1),
                       line(4, 4, "0.0000", 1)])
    assert rows(reports.month_over_month(spark, folder)) == [
        (2020, 11, 30.0, None, None), (2021, 1, 70.0, 30.0, 133.33)]
    share = rows(reports.product_cumulative_share(spark, folder))
    assert share == [("Rice", 40.0, 40.0, 40.0), ("Salt", 30.0, 30.0, 100.0), ("Tea", 30.0, 30.0, 100.0),
                     ("Free", 0.0, 0.0, 100.0)]
    assert [row[0] for row in rows(reports.pareto_products(spark, folder))] == ["Rice"]
    assert len(rows(reports.slow_moving_products(spark, folder))) == 4  # all sold one unit: rank 1
    # A bought before; B is new. Two orders in A's first month would count once.
    assert rows(reports.new_vs_returning(spark, folder)) == [(2020, 11, 1, 0), (2021, 1, 1, 1)]


def test_one_product_above_the_pareto_cut_and_growth_from_zero(spark, tmp_path):
    folder = write_export(
        spark, str(tmp_path), store_customers=[customer("A")], products=[product(1, "Tea"), product(2, "Salt")],
        store_orders=[order(1, "A", "2020-01-05"), order(2, "A", "2020-01-06"), order(3, "A", "2021-02-01")],
        order_details=[line(1, 1, "0.0000", 1), line(2, 1, "0.0000", 1), line(3, 1, "90.0000", 1),
                       line(3, 2, "10.0000", 1)])
    assert rows(reports.pareto_products(spark, folder)) == []
    assert rows(reports.month_over_month(spark, folder))[1] == (2021, 2, 100.0, 0.0, None)
    assert rows(reports.year_over_year(spark, folder))[1] == (2021, 100.0, 0.0, None)
    assert rows(reports.new_vs_returning(spark, folder))[0] == (2020, 1, 1, 0)


def test_half_cents_line_prices_and_missing_partners(spark, tmp_path):
    """0.15 off 0.70 is 10.5 cents, rounded to 11. The catalogue price is 10."""
    folder = write_export(
        spark, str(tmp_path), store_customers=[customer("A")], products=[product(1, "Tea")],
        store_orders=[order(1, "A", "2020-01-05"), order(2, "nobody", "2020-01-05")],
        order_details=[line(1, 1, "0.7000", 1, 0.15), line(1, 9, "5.0000", 1), line(2, 1, "5.0000", 1),
                       line(3, 1, "5.0000", 1)])
    assert rows(reports.total_revenue(spark, folder)) == [(0.59,)]
    assert rows(reports.price_waterfall(spark, folder)) == [(2020, 1, 10.0, 0.7, 0.11, 0.59, 1, pytest.approx(5.9))]


def test_delivery_on_the_required_day_and_pending_countries(spark, tmp_path):
    folder = write_export(spark, str(tmp_path), store_orders=[
        order(1, "A", "2020-01-01", "2020-01-10", "2020-01-10"), order(2, "A", "2020-01-01", "2020-01-11", "2020-01-10"),
        order(3, "A", "2020-01-01", country="Chile"), order(4, "A", "2020-01-01", "2020-01-02", None)])
    status = {row[0]: row[3] for row in rows(reports.shipment_status(spark, folder))}
    assert status == {1: "On Time", 2: "Delayed", 3: "Pending", 4: "Delayed"}
    country = rows(reports.country_shipping(spark, folder))
    assert country[0][:2] == ("Chile", None) and country[1][0] == "Germany"


def test_reports_on_an_empty_export(spark, tmp_path):
    folder = write_export(spark, str(tmp_path))
    whole = {"total_revenue", "repeat_purchase_rate", "avg_shipping_days"}
    for name in [*SALES_REPORTS, *ORDER_REPORTS, "revenue_restatement", "sales_cube", "reorders_due", "price_waterfall"]:
        assert getattr(reports, name)(spark, folder).count() == (name in whole), name


def test_restated_months(spark, tmp_path):
    """January: one line on time, one late, one corrected, one on a late order,
    and a copy. February: untouched."""
    folder = write_export(
        spark, str(tmp_path), store_customers=[customer("A")], products=[product(1, "Tea"), product(2, "Salt")],
        store_orders=[order(1, "A", "2020-01-05"), order(2, "A", "2020-01-31", ingested=dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)),
                      order(3, "A", "2020-01-08"), order(4, "A", "2020-02-08")],
        order_details=[
            line(1, 1, "10.0000", 1, ingested="2020-01-05T00:00:00"), line(1, 1, "10.0000", 1, ingested="2020-01-05T00:00:00"),
            line(1, 2, "5.0000", 1, ingested="2020-02-01T00:00:00"), line(2, 1, "7.0000", 1, ingested="2020-01-31T00:00:00"),
            line(3, 1, "10.0000", 2, ingested="2020-01-31T23:59:59"), line(3, 1, "10.0000", 3, ingested="2020-01-30T00:00:00"),
            line(3, 1, "10.0000", 1, ingested="2020-06-01T00:00:00"), line(4, 1, "1.0000", 1, ingested="2020-02-08T00:00:00")])
    assert rows(reports.revenue_restatement(spark, folder)) == [
        (2020, 1, 30.0, 32.0, 2.0, 2, 1), (2020, 2, 1.0, 1.0, 0.0, 0, 0)]


def test_cube_counts_orders_and_customers_once(spark, tmp_path):
    """A buys in both categories and years; a product has no category."""
    folder = write_export(
        spark, str(tmp_path), store_customers=[customer("A", "Chile"), customer("B", "Chile")],
        products=[product(1, "Tea", 1), product(2, "Salt", None)],
        store_orders=[order(1, "A", "2020-01-05"), order(2, "A", "2021-01-05"), order(3, "B", "2021-01-05")],
        order_details=[line(1, 1, "1.0000", 1), line(1, 2, "2.0000", 1), line(2, 1, "4.0000", 1), line(3, 1, "8.0000", 1)])
    found = {row[:4]: row[4:] for row in rows(reports.sales_cube(spark, folder))}
    assert found[("", None, None, None)] == (15.0, 4, 3, 2)
    assert found[("category_id", None, None, None)] == (2.0, 1, 1, 1)
    assert found[("category_id", None, None, 1)] == (13.0, 3, 3, 2)
    assert found[("order_year", 2020, None, None)] == (3.0, 2, 1, 1)
    assert found[("order_year,customer_country,category_id", 2021, "Chile", 1)] == (12.0, 2, 2, 2)
    assert len(found) == 1 + 2 + 1 + 2 + 2 + 3 + 2 + 3


def test_reorders_due(spark, tmp_path):
    """Tea on days 0, 5 and 11: every 5.5 days, so again on day 17 of 20. The
    second order on day 5 and a corrected line change nothing."""
    days = [0, 5, 5, 11, 20]
    orders = [order(i, "A", f"2020-03-{1 + number:02}") for i, number in enumerate(days)]
    folder = write_export(
        spark, str(tmp_path), store_customers=[customer("A")], store_orders=orders,
        products=[product(1, "Tea"), product(2, "Tea"), product(3, "Old", discontinued=True), product(4, "New")],
        order_details=[*[line(i, p, "1.0000", 1) for i in range(4) for p in (1, 3)], line(3, 1, "1.0000", 2),
                       line(0, 2, "1.0000", 1), line(3, 2, "1.0000", 1), line(4, 4, "1.0000", 1)])
    assert rows(reports.reorders_due(spark, folder)) == [("A", 1, day("2020-03-12"), 5.5, day("2020-03-18"), 3)]
