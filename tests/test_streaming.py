"""Streaming jobs end equal to the same rule applied to the whole table in
one batch, also when stopped and restarted between arrivals and when the
last micro-batch is run a second time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.operators.fact import fact_from_folder
from tillroll.schemas import RAW_SCHEMAS
from tillroll.sources import RawTables
from tillroll.streaming import jobs


def _slices(df, parts):
    """``df`` cut into ``parts`` arrival slices by ingested_at quantiles."""
    cuts = [i / parts for i in range(1, parts)]
    q = df.agg(F.percentile_approx(F.unix_micros("ingested_at"), cuts, 10000)).first()[0]
    bounds = sorted(set(int(v) for v in q))
    t = F.unix_micros("ingested_at")
    out, lower = [], None
    for upper in bounds + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (t > F.lit(lower))
        if upper is not None:
            cond = cond & (t <= F.lit(upper))
        out.append(df.where(cond))
        lower = upper
    return out


def _land(slices, landing):
    for part in slices:
        part.coalesce(1).write.mode("append").parquet(landing)


def _stream(spark, landing, table):
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxFilesPerTrigger", 1).parquet(landing))


def _same(left, right):
    assert sorted(left.columns) == sorted(right.columns)
    right = right.select(*left.columns)
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


def _drop_last_commit(checkpoint):
    """Forget that the last micro-batch finished, as after a failure just
    before its commit: the restart runs that batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.fixture(params=["small", "odd"])
def export(request, small, odd):
    return {"small": small, "odd": odd}[request.param]


def test_upsert_survives_restarts_and_replays(spark, export, tmp_path):
    raw = RawTables(spark, export)
    slices = _slices(raw.order_details, 4)
    landing, tables, ckpt = (str(tmp_path / n) for n in ("landing", "tables", "ckpt"))
    _land(slices[:2], landing)
    jobs.upsert_order_lines(_stream(spark, landing, "order_details"), tables, ckpt,
                            most_parts=2).awaitTermination()
    _same(jobs.order_lines_table(spark, tables).read(),
          cleaning.latest_lines(raw.order_details.where(
              F.col("ingested_at") <= slices[1].agg(F.max("ingested_at")).first()[0])))
    _land(slices[2:], landing)
    jobs.upsert_order_lines(_stream(spark, landing, "order_details"), tables, ckpt,
                            most_parts=2).awaitTermination()
    _drop_last_commit(ckpt)
    jobs.upsert_order_lines(_stream(spark, landing, "order_details"), tables, ckpt,
                            most_parts=2).awaitTermination()
    result = jobs.order_lines_table(spark, tables).read()
    _same(result, cleaning.latest_lines(raw.order_details))
    assert result.groupBy("order_id", "product_id").count().where("count > 1").count() == 0


def test_daily_revenue_matches_the_fact(spark, export, tmp_path):
    raw = RawTables(spark, export)
    orders_landing = str(tmp_path / "orders")
    lines_landing = str(tmp_path / "lines")
    tables, ckpt = str(tmp_path / "tables"), str(tmp_path / "ckpt")
    # Lines land before their orders: a line may arrive long before its order.
    _land(_slices(raw.order_details, 3), lines_landing)
    _land(_slices(raw.store_orders, 3)[:1], orders_landing)

    def run():
        jobs.daily_revenue(_stream(spark, orders_landing, "store_orders"),
                           _stream(spark, lines_landing, "order_details"),
                           cleaning.clean_customers(raw.store_customers),
                           cleaning.clean_products(raw.products),
                           tables, ckpt, most_parts=2).awaitTermination()

    run()
    _land(_slices(raw.store_orders, 3)[1:], orders_landing)
    run()
    _drop_last_commit(ckpt)
    run()
    fact = fact_from_folder(spark, export)
    expected = fact.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("orders_count"),
        F.count(F.lit(1)).alias("lines_count"),
        F.sum("net_revenue").cast("double").alias("revenue"))
    _same(jobs.DailyRevenueState(spark, tables).daily(), expected)


def test_arrival_lateness_matches_batch(spark, odd, tmp_path):
    raw = RawTables(spark, odd)
    landing, tables, ckpt = (str(tmp_path / n) for n in ("landing", "tables", "ckpt"))
    slices = _slices(raw.store_orders, 4)
    _land(slices[:2], landing)
    jobs.arrival_lateness(_stream(spark, landing, "store_orders"), tables,
                          ckpt).awaitTermination()
    _land(slices[2:], landing)
    jobs.arrival_lateness(_stream(spark, landing, "store_orders"), tables,
                          ckpt).awaitTermination()
    result = jobs.lateness_table(spark, tables)
    _same(result, jobs.hourly_lateness(raw.store_orders))
    assert result.agg(F.sum("rows_arrived")).first()[0] == raw.store_orders.count()
