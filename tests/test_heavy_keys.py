"""Joins that cut heavy keys into pieces give the rows of the plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators.heavy_keys import join_heavy


@pytest.fixture(scope="module")
def tables(spark):
    """A third of the rows share one key, another third have none."""
    left = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("key"),
        F.col("id").alias("row"), F.lit("x").alias("other"))
    right = spark.createDataFrame([(7, "a"), (7, "b"), (10, "c"), (None, "d"), (-1, "e")], "key long, name string")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_rows_equal_the_plain_join(tables, how):
    left, right = tables
    for rows in (left, left.where("key != 7"), left.limit(0)):
        want = rows.join(right, "key", how)
        got = join_heavy(rows, right, ["key"], how)
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_heavy_key_is_spread_over_tasks(spark, tables):
    left, right = tables
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "50"}
    before = {name: spark.conf.get(name) for name in settings}

    def largest(joined):
        return joined.where("key = 7").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert largest(left.join(right, "key")) == 4002
        assert largest(join_heavy(left, right, ["key"])) < 500
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
