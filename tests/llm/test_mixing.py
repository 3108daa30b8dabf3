"""Source weights and their realisation, on small made-up tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tillroll.llm import mixing

SCHEMA = "doc_id long, source string, text string, epoch int, block string"


@pytest.fixture()
def docs(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    rows = [(i, "big", "a b c d", 0, "clash") for i in range(1600)]
    rows += [(5000 + i, "small", "a b c d", 0, "clash") for i in range(100)]
    rows += [(7000 + i, None, "a b c d", 0, "clash") for i in range(400)]
    rows += [(None, "empty", None, 0, "clash"), (9000, "empty", " ", 0, "clash")]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeats(docs):
    found = mixing.mix_sources(docs, most_repeats=2.5).collect()
    seen = Counter((r.source, r.row.doc_id, r.epoch) for r in found)
    assert max(seen.values()) == 1
    per_source = Counter(r.source for r in found)
    # The exponent makes repeats a power of the size ratio: 16 ** x = 2.5, 4 ** x = 1.58.
    assert per_source["big"] == 1600 and per_source["small"] == 250 and per_source["empty"] == 2
    assert abs(per_source[None] - 400 * math.sqrt(2.5)) <= 1
    assert len({r.row.doc_id for r in found if r.source == "small"}) == 100
    assert all(0 <= r.progress <= 1 for r in found)


def test_entropy_and_budget(docs):
    found = mixing.mix_sources(docs, target_entropy=1.0, budget=4000).collect()
    tokens = Counter()
    for r in found:
        tokens[r.source] += r.tokens
    total = sum(tokens.values())
    assert abs(total - 4000) <= 12
    entropy = -sum(t / total * math.log(t / total) for t in tokens.values() if t)
    assert abs(entropy - 1.0) < 0.01


def test_empty_table(docs):
    assert mixing.mix_sources(docs.limit(0), most_repeats=2).collect() == []
