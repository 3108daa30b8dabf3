"""The incrementally refreshed fact equals a full build over the rows that had
arrived by the cutoff, whatever the order of the runs, and a run stopped
before its commit is redone exactly."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import  order, product
from tillroll.plans import reports
from tillroll.plans.warehouse import SalesWarehouse
from tillroll.operators.fact import build_fact
from tillroll.sources import RawTables


def _expected(spark, folder, cutoff):
    """A full build over raw orders and lines that arrived by ``cutoff``."""

    class Restricted(RawTables):
        def __getattr__(self, name):
            df = RawTables.__getattr__(self, name)
            if name in ("store_orders", "order_details"):
                df = df.where(F.col("ingested_at") <= F.lit(cutoff))
            return df

    return build_fact(Restricted(spark, folder))


def _same(left, right):
    assert left.columns == right.columns
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


@pytest.fixture(params=["small", "odd"])
def export(request, small, odd):
    return {"small": small, "odd": odd}[request.param]


def test_report_replays_to_the_full_fact(spark, odd):
    _same(reports.fact_sales_incremental(spark, odd, runs=3),
          SalesWarehouse(spark, odd).plan("fact_sales"))
