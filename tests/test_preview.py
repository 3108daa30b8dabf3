"""Previews: the first rows in key order, without building the others."""

from __future__ import annotations

from tillroll.operators.profiling import preview


def test_preview_reads_only_up_to_the_last_key_it_shows(spark):
    rows = [(None, 1), (3, 2), (3, 1), (1, 9), (7, 0), (8, 0)]
    df = spark.createDataFrame(rows, "a int, b int")
    assert [tuple(r) for r in preview(df, ["a", "b"], 3).collect()] == [(None, 1), (1, 9), (3, 1)]
    assert [tuple(r) for r in preview(df, ["a"], 1).collect()] == [(None, 1)]
    assert preview(df, ["a", "b"], 20).count() == 6
    assert preview(df.limit(0), ["a", "b"], 3).count() == 0

    # Without the limit, the plan still leaves out the rows after the third key.
    plan = preview(spark.range(1000), ["id"], 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "<= 2" in plan
