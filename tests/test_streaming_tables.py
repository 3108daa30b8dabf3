"""Tables of the streaming jobs keep their rows when a write fails."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.streaming.tables import LatestTable, create_plain, read_plain, replace_rows

SCHEMA = StructType([StructField("day", LongType()), StructField("n", LongType())])


def test_a_failed_write_loses_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    create_plain(spark, path, SCHEMA)
    create_plain(spark, path, SCHEMA)
    first = spark.createDataFrame([(i, i) for i in range(10)], SCHEMA)
    replace_rows(spark, path, SCHEMA, ["day"], first, first)
    batch = spark.createDataFrame([(9, 90), (10, 100)], SCHEMA)
    broken = batch.withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        replace_rows(spark, path, SCHEMA, ["day"], batch, broken)
    for _ in range(2):  # running a batch again changes nothing
        replace_rows(spark, path, SCHEMA, ["day"], batch, batch)
        rows = {r.day: r.n for r in read_plain(spark, path, SCHEMA).collect()}
        assert rows == {**{i: i for i in range(9)}, 9: 90, 10: 100}


def _table(spark, path, **options):
    table = LatestTable(spark, str(path), SCHEMA, ["day"], [F.desc("n")], **options)
    table.create()
    return table


def _content(df):
    rows = df.collect()
    assert len({r.day for r in rows}) == len(rows)
    return {r.day: r.n for r in rows}


@pytest.mark.parametrize("incoming_wins", [False, True])
def test_merges_and_rewrites_keep_the_latest_rows(spark, tmp_path, incoming_wins):
    table = _table(spark, tmp_path / "t", most_parts=3, incoming_wins=incoming_wins)
    assert _content(table.read()) == {}
    expected = {}
    for batch in range(12):
        # Every batch brings new days and a lower or higher number for old ones.
        rows = {day: (day * 7 + batch * 5) % 11 for day in range(batch * 2, batch * 2 + 6)}
        table.merge(spark.createDataFrame(list(rows.items()), SCHEMA))
        for day, n in rows.items():
            expected[day] = n if incoming_wins else max(n, expected.get(day, n))
    assert _content(table.read()) == expected
    assert len(table._current()[1]) <= 6
    wanted = spark.createDataFrame([(3,), (20,), (999,), (None,)], "day long")
    assert _content(table.rows_for(wanted)) == {3: expected[3], 20: expected[20]}
    assert _content(table.rows_for(wanted.limit(0))) == {}
    table.merge(spark.createDataFrame([], SCHEMA))
    assert _content(table.read()) == expected


def test_a_merge_writes_its_batch_only(spark, tmp_path):
    table = _table(spark, tmp_path / "t")
    table.merge(spark.range(50_000).selectExpr("id AS day", "id AS n"))
    before = set(os.listdir(tmp_path / "t"))
    table.merge(spark.createDataFrame([(5, 99), (40_000, 99_999)], SCHEMA))
    (new,) = set(os.listdir(tmp_path / "t")) - before
    assert spark.read.parquet(str(tmp_path / "t" / new)).count() == 2


@pytest.mark.parametrize("step", ["_write", "_compacted"])
def test_a_merge_stopped_midway_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch, step):
    table = _table(spark, tmp_path / "t", most_parts=1)
    table.merge(spark.createDataFrame([(i, i) for i in range(10)], SCHEMA))
    batch = spark.createDataFrame([(i, 50) for i in range(5, 30)], SCHEMA)
    work = getattr(table, step)

    def stopped(*args):
        work(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, step, stopped)
    with pytest.raises(RuntimeError):
        table.merge(batch)
    monkeypatch.undo()
    assert _content(table.read()) == {i: i for i in range(10)}
    for _ in range(2):
        table.merge(batch)
        assert _content(table.read()) == {**{i: i for i in range(5)}, **{i: 50 for i in range(5, 30)}}


def test_wanted_rows_are_shuffled_once(spark, tmp_path):
    table = _table(spark, tmp_path / "table")
    for n in range(3):
        table.merge(spark.createDataFrame([(day, 10 * n + day) for day in range(n, 6)], SCHEMA))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many keys
    try:
        found = table.rows_for(spark.createDataFrame([(0,), (1,), (5,), (9,)], "day long"))
        assert _content(found) == {0: 0, 1: 11, 5: 25}
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The join brings the versions of a key together; nothing else moves them.
    assert "REPARTITION" not in plan
