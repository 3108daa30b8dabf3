"""Ready-to-run reports: each function takes a session and the folder of a
raw export and returns the answer as a lazy DataFrame.

They wire the readers, the cleaning steps, the fact and one operator
together; nothing runs until the caller acts on the result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (advanced, approx, basket, catalog, cleaning, cube, customers,
                                dashboard, employees, models, profiling, reorders, restatement,
                                revenue, shipping)
from tillroll.operators.fact import FACT_COLUMNS
from tillroll.plans.incremental import IncrementalFact, arrival_cutoffs
from tillroll.plans.warehouse import SalesWarehouse, default_location
from tillroll.session import work_root
from tillroll.sources import RawTables
from tillroll.sources.published import PublishedTables


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return SalesWarehouse(spark, folder).fact()


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return SalesWarehouse(spark, folder).orders()


def _written(spark: SparkSession, folder: str, name: str, table: DataFrame,
             location: str | None) -> DataFrame:
    """Write a table in place of an earlier run's, and read it."""
    return PublishedTables(spark, location or default_location(spark, folder)).replace(name, table)


# Profiling and validation
def null_profile_orders(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(_raw(spark, folder).store_orders,
                                  profiling.PROFILED["store_orders"])


def null_profile_order_details(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(_raw(spark, folder).order_details,
                                  profiling.PROFILED["order_details"])


def null_profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(_raw(spark, folder).store_customers,
                                  profiling.PROFILED["store_customers"])


def null_profile_products(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(_raw(spark, folder).products,
                                  profiling.PROFILED["products"])


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return profiling.unique_key_violations(
        {name: raw.table(name)
         for name in ("store_orders", "order_details", "store_customers", "products")})


def quarantine_bad_rows(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Rows that can't enter the fact or break a rule, written to a table of their own."""
    raw = _raw(spark, folder)
    bad = profiling.quarantine_bad_rows(raw.store_orders, raw.order_details,
                                        raw.store_customers, raw.products)
    return _written(spark, folder, "quarantined_rows", bad, location)


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return profiling.country_name_variants(raw.store_orders, raw.store_customers)


def preview_rows(spark: SparkSession, folder: str, table: str = "fact_sales",
                 n: int = 20) -> DataFrame:
    """First ``n`` rows of a raw, cleaned or fact table in key order."""
    raw = _raw(spark, folder)
    builders = {
        "fact_sales": (lambda: _fact(spark, folder), ["order_id", "product_id"]),
        "clean_orders": (lambda: cleaning.clean_orders(raw.store_orders), ["order_id"]),
        "clean_customers": (lambda: cleaning.clean_customers(raw.store_customers),
                            ["customer_id"]),
        "clean_products": (lambda: cleaning.clean_products(raw.products), ["product_id"]),
        "clean_order_details": (lambda: cleaning.clean_order_details(raw.order_details),
                                ["order_id", "product_id"]),
        "store_orders": (lambda: raw.store_orders, ["order_id"]),
        "order_details": (lambda: raw.order_details, ["order_id", "product_id"]),
        "store_customers": (lambda: raw.store_customers, ["customer_id"]),
        "products": (lambda: raw.products, ["product_id"]),
        "categories": (lambda: raw.categories, ["category_id"]),
        "employees": (lambda: raw.employees, ["employee_id"]),
    }
    build, keys = builders[table]
    return profiling.preview(build(), keys, n)


# Cleaning and the fact. These jobs write their tables; without a location
# they go to the session's shared work folder.
def _clean(spark: SparkSession, folder: str, name: str, location: str | None) -> DataFrame:
    return _written(spark, folder, name, SalesWarehouse(spark, folder).plan(name), location)


def clean_orders(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _clean(spark, folder, "clean_orders", location)


def clean_customers(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _clean(spark, folder, "clean_customers", location)


def clean_products(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _clean(spark, folder, "clean_products", location)


def clean_order_details(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _clean(spark, folder, "clean_order_details", location)


def fact_sales(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The whole build: profiles, key checks, the cleaned tables and the fact."""
    warehouse = SalesWarehouse(spark, folder, location or default_location(spark, folder))
    warehouse.build()
    return warehouse.fact().select(*FACT_COLUMNS)


def fact_sales_incremental(spark: SparkSession, folder: str, runs: int = 4,
                           location: str | None = None) -> DataFrame:
    """Replay the export's arrival history as ``runs`` incremental refreshes
    of a written fact (cutoffs at quantiles of the arrival times, the last at
    the newest arrival) and return the fact after the last merge.

    Without a ``location`` the fact is written to a new folder under the
    session's shared work folder.
    """
    target = location or f"{work_root(spark)}/incremental-{uuid.uuid4().hex}"
    job = IncrementalFact(spark, folder, target)
    # An export without rows gets one run at the epoch: an empty fact.
    cutoffs = arrival_cutoffs(job.raw, runs) or [dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)]
    for cutoff in cutoffs:
        result = job.refresh(cutoff)
    return result


# Revenue and products
def total_revenue(spark, folder):
    return revenue.total_revenue(_fact(spark, folder))


def monthly_revenue(spark, folder):
    return revenue.monthly_revenue(_fact(spark, folder))


def quarterly_revenue(spark, folder):
    return revenue.quarterly_revenue(_fact(spark, folder))


def yearly_revenue(spark, folder):
    return revenue.yearly_revenue(_fact(spark, folder))


def top_products(spark, folder):
    return revenue.top_products(_fact(spark, folder))


def bottom_products(spark, folder):
    return revenue.bottom_products(_fact(spark, folder))


def product_revenue(spark, folder):
    return revenue.product_revenue(_fact(spark, folder))


def product_share(spark, folder):
    return revenue.product_share(_fact(spark, folder))


def best_month_per_product(spark, folder):
    return revenue.best_month_per_product(_fact(spark, folder))


def slow_moving_products(spark, folder):
    return revenue.slow_moving_products(_fact(spark, folder))


def price_waterfall(spark, folder):
    return revenue.price_waterfall(_fact(spark, folder),
                                   cleaning.clean_products(_raw(spark, folder).products))


def revenue_restatement(spark, folder):
    raw = _raw(spark, folder)
    return restatement.revenue_restatement(raw.store_orders, raw.order_details,
                                           raw.store_customers, raw.products)


def sales_cube(spark, folder):
    return cube.sales_cube(_fact(spark, folder))


def basket_pairs(spark, folder):
    return basket.basket_pairs(_fact(spark, folder))


def basket_rules(spark, folder):
    return basket.basket_rules(_fact(spark, folder))


def category_revenue(spark, folder):
    return catalog.category_revenue(_fact(spark, folder), _raw(spark, folder).categories)


def restock_alerts(spark, folder):
    return catalog.restock_alerts(_raw(spark, folder).products, _fact(spark, folder))


# Customers
def top_customers(spark, folder):
    return customers.top_customers(_fact(spark, folder))


def reorders_due(spark, folder):
    return reorders.reorders_due(_fact(spark, folder))


def repeat_customers(spark, folder):
    return customers.repeat_customers(_fact(spark, folder))


def revenue_segments(spark, folder):
    return customers.revenue_segments(_fact(spark, folder))


def frequency_segments(spark, folder):
    return customers.frequency_segments(_fact(spark, folder))


def recency_segments(spark, folder):
    return customers.recency_segments(_fact(spark, folder))


def rfm_segments(spark, folder):
    return customers.rfm_segments(_fact(spark, folder))


def repeat_purchase_rate(spark, folder):
    return customers.repeat_purchase_rate(_fact(spark, folder))


def new_vs_returning(spark, folder):
    return customers.new_vs_returning(_fact(spark, folder))


def customer_lifetime_value(spark, folder):
    return customers.customer_lifetime_value(_fact(spark, folder))


def monthly_order_value(spark, folder):
    return customers.monthly_order_value(_fact(spark, folder))


def customer_scorecard(spark, folder, location=None):
    """One row per customer, written as a table for export."""
    scorecard = customers.customer_scorecard(_fact(spark, folder),
                                             SalesWarehouse(spark, folder).table("clean_customers"))
    return _written(spark, folder, "customer_scorecard", scorecard, location)


def cohort_retention(spark, folder):
    return customers.cohort_retention(_fact(spark, folder))


def monthly_kpis(spark, folder):
    return dashboard.monthly_kpis(_fact(spark, folder), _orders(spark, folder))


# Estimates
def approx_distinct_customers_monthly(spark, folder):
    return approx.approx_distinct_customers_monthly(_fact(spark, folder))


def approx_order_value_quantiles(spark, folder):
    return approx.approx_order_value_quantiles(_fact(spark, folder))


def approx_frequent_products(spark, folder):
    return approx.approx_frequent_products(_fact(spark, folder))


# Shipping
def avg_shipping_days(spark, folder):
    return shipping.avg_shipping_days(_orders(spark, folder))


def shipment_status(spark, folder):
    return shipping.shipment_status_by_order(_orders(spark, folder))


def country_shipping(spark, folder):
    return shipping.country_shipping(_orders(spark, folder))


def monthly_delay_trend(spark, folder):
    return shipping.monthly_delay_trend(_orders(spark, folder))


def country_delay_rate(spark, folder):
    return shipping.country_delay_rate(_orders(spark, folder))


def shipper_performance(spark, folder):
    return shipping.shipper_performance(_orders(spark, folder))


def freight_to_revenue(spark, folder):
    return shipping.freight_to_revenue(_fact(spark, folder), _orders(spark, folder))


# Employees
def employee_sales(spark, folder):
    return employees.employee_sales(_fact(spark, folder))


def employee_delay(spark, folder):
    return shipping.employee_delay(_orders(spark, folder))


def employee_scorecard(spark, folder):
    raw = _raw(spark, folder)
    return employees.employee_scorecard(raw.employees, _orders(spark, folder),
                                        _fact(spark, folder))


def manager_rollup_revenue(spark, folder):
    work_root(spark)  # the tree walk checkpoints each level there
    return employees.manager_rollup_revenue(_raw(spark, folder).employees,
                                            _fact(spark, folder))


# Running totals, growth, ranks and Pareto
def running_monthly_revenue(spark, folder):
    return advanced.running_monthly_revenue(_fact(spark, folder))


def month_over_month(spark, folder):
    return advanced.month_over_month(_fact(spark, folder))


def year_over_year(spark, folder):
    return advanced.year_over_year(_fact(spark, folder))


def top_products_per_year(spark, folder):
    return advanced.top_products_per_year(_fact(spark, folder))


def top_customers_per_country(spark, folder):
    return advanced.top_customers_per_country(_fact(spark, folder))


def product_rank_in_category(spark, folder):
    return advanced.product_rank_in_category(_fact(spark, folder))


def product_cumulative_share(spark, folder):
    return advanced.product_cumulative_share(_fact(spark, folder))


def pareto_products(spark, folder):
    return advanced.pareto_products(_fact(spark, folder))


# Models
def customer_rfm_clusters(spark, folder):
    return models.rfm_clusters(_fact(spark, folder))


def customer_churn_model(spark, folder):
    return models.churn_scores(_fact(spark, folder))


def product_demand_forecast(spark, folder):
    return models.demand_forecast(_fact(spark, folder),
                                  cleaning.clean_products(_raw(spark, folder).products))


def shipment_delay_model(spark, folder):
    return models.shipment_delay_scores(_orders(spark, folder), _fact(spark, folder))


def product_recommendations(spark, folder):
    return models.recommendations(_fact(spark, folder),
                                  cleaning.clean_products(_raw(spark, folder).products))
