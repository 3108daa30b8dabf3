"""Fingerprints and their groups against plain Python. Texts and bits are made
up for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
import xxhash

from tillroll.llm import simhash
from tillroll.llm.components import components
from tillroll.llm.simhash import fingerprints, print_links, similar_prints


def plain(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, distance=2):
    """Smallest position reachable over near fingerprints."""
    found = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and found[i] != found[j]:
                old, new = max(found[i], found[j]), min(found[i], found[j])
                found = [new if name == old else name for name in found]
    return found


def test_fingerprints_against_plain_python(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rng = random.Random(1)
    texts = ["", None, " ", "One", "Two  words ", "\tThree\nmore\x0bwords\r\f", "é\xa0ÉA b C d"]
    texts += ["".join(rng.choice(["a", "B", "cd", " ", "\n ", "é"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    for array in (pa.array(texts), pa.array(texts)[3:20]):
        found = [value % (1 << 64) for value in fingerprints(array, 3).tolist()]
        assert found == [plain(text.as_py()) for text in array]
    assert fingerprints(pa.array([], pa.string()), 3).tolist() == []


@pytest.mark.parametrize("crowd, distance", [(0, 2), (3, 2), (64, 2), (3, 4)])
def test_links_lose_no_near_pair(spark, monkeypatch, crowd, distance):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(crowd)
    prints = {0, (1 << 64) - 1, 3, 1 << 63}
    for _ in range(20 if distance == 4 else 60):
        centre = rng.getrandbits(64)
        for _ in range(6):
            centre ^= sum(1 << bit for bit in rng.sample(range(64), rng.randrange(distance + 2)))
            prints.add(centre)
    prints = sorted(prints, key=simhash._signed)
    table = spark.createDataFrame([(simhash._signed(value),) for value in prints], "print long")
    labels = dict(map(tuple, components(print_links(table, distance), "a", "b").collect()))
    signed = [simhash._signed(value) for value in prints]
    assert [labels.get(value, value) for value in signed] == [signed[i] for i in groups(prints, distance)]


def test_documents_and_odd_rows(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=400)) for _ in range(5)]
    texts = [text + end for text in base for end in ("", " end", " more words here")] + [None, "", "\n", "a b"] * 2
    rows = [(None if i == 3 else i // 2, text, "x", "y") for i, text in enumerate(rng.sample(texts, len(texts)))]
    rows += rows[:4] + [(99, "long text " * 200_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, label string")
    found = similar_prints(docs, size=3).collect()
    prints = [plain(row[1]) for row in rows[:-1]] + [plain("long text " * 10)]
    labels = groups(prints)
    want = []
    for row, value, label in zip(rows, prints, labels):
        ids = [other[0] for other, same in zip(rows, labels) if same == label and other[0] is not None]
        want.append((row[0], f"{value:016x}", min(ids, default=None)))
    assert sorted(map(str, map(tuple, found[:]))) == sorted(map(str, want))
    assert similar_prints(docs.limit(0)).count() == 0
