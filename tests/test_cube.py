"""Order and customer counts of the sales cube."""

from __future__ import annotations

from decimal import Decimal

from tillroll.operators import cube

SALES = ("order_id long, customer_id string, order_year int, customer_country string, category_id int, "
         "net_revenue decimal(18,2), quantity int")


def test_orders_are_counted_without_a_table_of_all_orders(spark):
    sales = [(1, "A", 2020, "Peru", category, Decimal(2), 1) for category in (None, None, 4, 4, 5)]
    sales += [(2, "A", 2020, "Peru", 4, Decimal(3), 2), (3, "B", 2021, "Peru", None, Decimal(5), 1)]
    found = cube.sales_cube(spark.createDataFrame(sales, SALES))
    counts = {(row.grouped_by, row.category_id): (row.revenue, row.quantity, row.order_count, row.customer_count)
              for row in found.where("grouped_by IN ('', 'category_id')").collect()}
    assert counts == {("", None): (18.0, 8, 3, 2), ("category_id", None): (9.0, 3, 2, 2),
                      ("category_id", 4): (7.0, 4, 2, 1), ("category_id", 5): (2.0, 1, 1, 1)}
    # A hash table of the orders takes memory for every order of a partition.
    assert "Aggregate(keys=[order_id" not in found._jdf.queryExecution().executedPlan().toString()
