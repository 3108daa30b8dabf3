"""Curve order and shard cuts, on small made-up tables."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from tillroll.llm.hilbert_shards import hilbert_index, shard_by_curve


def test_curve_visits_every_cell_and_only_neighbours(spark):
    for n, bits in ((1, 3), (2, 3), (3, 2), (5, 1)):
        cells = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=n)), [f"c{i}" for i in range(n)])
        rows = cells.withColumn("at", hilbert_index([F.col(c) for c in cells.columns], bits)).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(1 << n * bits))
        assert all(sum(abs(a[i] - b[i]) for i in range(n)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards(spark):
    rows = [(i if i % 50 else None, None if i % 7 == 0 else f"lang{i % 5}", float(i * 37 % 1000), "clash", i)
            for i in range(3001)] + [(5, "lang1", 3.0, "clash", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, lang string, length double, shard string, rank int")
    found = shard_by_curve(docs, ["lang", "length"], 7).collect()
    assert sorted(map(str, (tuple(r.row) for r in found))) == sorted(map(str, rows))
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append((r.slot, r.row.length))
    assert sorted(slots) == list(range(7))
    assert all(sorted(s for s, _ in own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # A narrow filter on the second column touches few shards' stretches.
    touched = sum(any(100 <= x < 110 for _, x in own) for own in slots.values())
    assert touched < 7
    # Each shard covers few of the 35 combinations of language and a fifth of the lengths.
    areas = {}
    for r in found:
        areas.setdefault(r.shard, set()).add((r.row.lang, r.row.length // 200))
    assert max(map(len, areas.values())) <= 12
    assert shard_by_curve(docs.limit(0), ["lang", "length"], 7).collect() == []


def test_texts_with_a_long_common_prefix_get_ranges_of_their_own(spark):
    rows = [(i, f"common_crawl_{i % 10}" if i % 11 else "books" if i % 2 else None) for i in range(2200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    places = {}
    for r in shard_by_curve(docs, ["source"], 8).collect():
        places.setdefault(r.row.source, set()).add(r.shard)
    assert len(places) == 12 and all(len(own) <= 2 for own in places.values())
    same = spark.createDataFrame([(i, "one") for i in range(20)], docs.schema)
    assert shard_by_curve(same, ["source"], 4).count() == 20
