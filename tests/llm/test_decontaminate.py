"""Leak search on made-up items and documents."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm import decontaminate


def brute_force(item, window):
    """Plain Smith-Waterman over every cell."""
    score = np.zeros((len(item) + 1, len(window) + 1), dtype=int)
    for i, a in enumerate(item):
        for j, b in enumerate(window):
            score[i + 1, j + 1] = max(0, score[i, j] + (2 if a == b else -1), score[i, j + 1] - 1, score[i + 1, j] - 1)
    return score.max() / (2 * len(item))


def test_alignment_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(30):
        item = rng.integers(0, 6, 12).astype(np.uint64)
        windows = rng.integers(0, 6, (5, 30)).astype(np.uint64)
        assert decontaminate.align(item, windows).tolist() == [brute_force(item, w) for w in windows]


def test_leaks(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(2000)]
    items = [rng.choices(words, k=40) for _ in range(6)]
    filler = lambda n: rng.choices(words, k=n)
    edited = [w for i, w in enumerate(items[1]) if i % 9] + ["end"]
    edited[10] = "changed"
    texts = {1: filler(300) + items[0] + filler(50), 2: filler(3) + edited + filler(9), 3: items[2], 4: filler(500),
             5: items[3][:5] + filler(100), 6: filler(20000) + items[4] + items[4] + items[5]}
    rows = [(i, " ".join(t).upper(), "clash", 1) for i, t in texts.items()]
    rows += [(7, None, "clash", 1), (8, "", "clash", 1), (3, rows[2][1], "clash", 1), (None, rows[2][1], "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string, score int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(10, None), (11, ""), (12, "two words"), (None, "w1 w2")],
                                  "item_id long, text string")
    expected = [(-1, 2), (1, 0), (2, 1), (3, 2), (3, 2), (6, 4), (6, 5)]
    for block in (8 << 20, 300):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = decontaminate.find_leaks(docs, bench).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.item_id) for r in found) == expected
    assert {round(r.score, 2) for r in found if r.doc_id != 2} == {1.0}
    assert decontaminate.find_leaks(docs.limit(0), bench).collect() == []
    assert decontaminate.find_leaks(docs, bench.limit(0)).collect() == []


def test_copy_after_repeated_lines(spark):
    item = [f"w{i}" for i in range(48)]
    line = item[:3] + [f"x{i}" for i in range(8)]
    text = ["start"] * 200 + line * 60 + item + ["end"] * 50
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(1, 1, 1.0)]


def test_leaks_do_not_depend_on_the_other_documents(spark):
    """A three-word item has one n-gram only, and an edited copy may keep one."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    item = rng.sample(words, 12)
    edited = item[:3] + ["x"] + item[4:6] + ["y"] + item[7:9] + ["z"] + item[10:]
    texts = {1: ["one", *item[:3], "two"], 2: ["one", *edited, "two"]}
    bench = spark.createDataFrame([(1, " ".join(item[:3])), (2, " ".join(item))], "item_id long, text string")
    for others in (0, 100, 5000):
        rows = [(i, " ".join(text)) for i, text in texts.items()]
        rows += [(i + 10, " ".join(rng.choices(words, k=20))) for i in range(others)]
        found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (2, 2)]


def test_places_left_after_a_perfect_copy(spark, monkeypatch):
    """Many places with one common seed, in small groups, and one copy."""
    monkeypatch.setattr(decontaminate, "TRIED", 2)
    item = [f"w{i}" for i in range(10)]
    near = item[:3] + ["x"] * 2 + item[5:]
    rows = [(1, " ".join((near + ["y"] * 20) * 9 + item)), (2, " ".join((near + ["y"] * 20) * 9))]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.score) for r in found) == [(1, 1.0), (2, 0.7)]
