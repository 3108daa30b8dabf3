"""Spot signatures against plain Python, on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm.spot_signatures import COMMON_WORDS, fingerprint, length_partitions, signature_sets, similar_documents

TEXTS = ["The quick fox is in the old barn, and a dog was at the gate of the farm.",
         "the quick fox is in the OLD barn and a dog was at the gate of the farm",
         "The quick fox is in the old barn, and a cat was at the gate of the farm.",
         "menu home shop about", "shop menu", "", None, "der Hund ist in dem großen Haus", "the", "a b c " * 20000]


def plain(text):
    words = [w for w in re.split(r"[^a-z0-9\x80-\U0010ffff]+", (text or "").lower()) if w]
    found = set()
    for i, word in enumerate(words):
        chain = [w for w in words[i + 1:i + 200] if w not in COMMON_WORDS][:2]
        if word in COMMON_WORDS and len(chain) == 2:
            found.add((word, *chain))
    return found or ({tuple(words)} if words else set())


def test_signatures_equal_plain_python():
    expected, found = [plain(t) for t in TEXTS], signature_sets(pa.array(TEXTS))
    for i in range(len(TEXTS)):
        for j in range(len(TEXTS)):
            assert len(expected[i] & expected[j]) == len(set(found[i].tolist()) & set(found[j].tolist()))


def test_fingerprints(spark):
    rows = [(i, t, TEXTS[i - 1], "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, component_id string")
    found = {r.doc_id: r for r in fingerprint(docs, "text", ["other"]).collect()}
    assert found[0].text_fingerprint == found[1].text_fingerprint != found[2].text_fingerprint
    assert found[1].other_likeness == 1.0 and 0.3 < found[2].other_likeness < 1 and found[3].other_likeness == 0
    assert found[5].text_fingerprint == found[6].text_fingerprint == ""
    assert fingerprint(docs.limit(0)).collect() == []
    groups = {r.doc_id: r.component_id for r in similar_documents(docs, percent=60).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[3] == 3 and groups[4] == 4


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_sets_that_can_be_alike_share_a_partition(spark, percent):
    rows = spark.range(1, 400).select("id", length_partitions(F.col("id"), percent).alias("own")).collect()
    own = {r.id: set(r.own) for r in rows}
    assert max(map(len, own.values())) <= 3
    for longer in own:
        assert all(own[longer] & own[n] for n in range(-(-longer * percent // 100), longer))
    assert not own[10] & own[399]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = list(TEXTS)
    for _ in range(15):
        words = [rng.choice(["the", "is", "of", *(f"w{rng.randrange(300)}" for _ in range(5))]) for _ in range(rng.choice([30, 200]))]
        for edits in (0, 1, 2, 5, 12):
            copy = words[:len(words) - edits]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similar_documents(docs).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    assert 20 < len(set(group)) < len(texts) - 20
