"""All sales, customer, shipping and employee reports from one build.

The export is cleaned and joined once. The reports read that build, so they all
show the same state of the export, and run side by side: most are small, and
one alone would leave a cluster idle. They are published together at the end.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import advanced, basket, customers, employees, revenue, shipping
from tillroll.plans.warehouse import SalesWarehouse, default_location

#: Reports on order lines, by name.
SALES_REPORTS = {
    "total_revenue": revenue.total_revenue,
    "monthly_revenue": revenue.monthly_revenue,
    "quarterly_revenue": revenue.quarterly_revenue,
    "yearly_revenue": revenue.yearly_revenue,
    "top_products": revenue.top_products,
    "bottom_products": revenue.bottom_products,
    "product_share": revenue.product_share,
    "best_month_per_product": revenue.best_month_per_product,
    "slow_moving_products": revenue.slow_moving_products,
    "basket_pairs": basket.basket_pairs,
    "top_customers": customers.top_customers,
    "repeat_customers": customers.repeat_customers,
    "revenue_segments": customers.revenue_segments,
    "frequency_segments": customers.frequency_segments,
    "recency_segments": customers.recency_segments,
    "rfm_segments": customers.rfm_segments,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "new_vs_returning": customers.new_vs_returning,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "monthly_order_value": customers.monthly_order_value,
    "running_monthly_revenue": advanced.running_monthly_revenue,
    "month_over_month": advanced.month_over_month,
    "year_over_year": advanced.year_over_year,
    "top_products_per_year": advanced.top_products_per_year,
    "top_customers_per_country": advanced.top_customers_per_country,
    "product_rank_in_category": advanced.product_rank_in_category,
    "product_cumulative_share": advanced.product_cumulative_share,
    "pareto_products": advanced.pareto_products,
    "employee_sales": employees.employee_sales,
}
#: Reports on orders, with or without lines.
ORDER_REPORTS = {
    "avg_shipping_days": shipping.avg_shipping_days,
    "shipment_status": shipping.shipment_status_by_order,
    "country_shipping": shipping.country_shipping,
    "monthly_delay_trend": shipping.monthly_delay_trend,
    "country_delay_rate": shipping.country_delay_rate,
    "employee_delay": shipping.employee_delay,
}


def report_pack(spark: SparkSession, folder: str, location: str | None = None,
                side_by_side: int = 8) -> DataFrame:
    """Build the warehouse, write every report as a table of its own in place of
    earlier ones, and return how many rows each has.

    If a report fails, the error is raised and the earlier reports stay.
    """
    warehouse = SalesWarehouse(spark, folder, location or default_location(spark, folder))
    warehouse.build()
    fact, orders, published = warehouse.fact(), warehouse.orders(), warehouse.published
    version = published.new_version()

    def write(job: tuple) -> tuple:
        name, report, table = job
        found = report(table)
        written = f"{version}/{name}", found.schema
        found.write.parquet(written[0])
        return name, written, published.read_version(*written).count()

    jobs = [(name, report, fact) for name, report in SALES_REPORTS.items()]
    jobs += [(name, report, orders) for name, report in ORDER_REPORTS.items()]
    with ThreadPoolExecutor(side_by_side) as pool:
        done = list(pool.map(write, jobs))
    published.publish({name: written for name, written, _ in done})
    return spark.createDataFrame([(name, count) for name, _, count in done], "report string, row_count bigint")
