"""Filter effects against running the filters in every order, one by one. The
texts and labels are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from tillroll.llm.filter_audit import failure_cells, filter_effects

DOCS = "doc_id long, lang string, text string, part string"
LABELS = "doc_id long, quality int, toxic int, part string"


def texts(rng, count):
    words = [f"w{i}" for i in range(400)]
    for _ in range(count):
        found = rng.choices(words[:rng.choice([60, 400])], k=rng.choice([150, 199, 200, 260]))
        yield " ".join(found) + rng.choice(["", "", " 50 %", " AB" * 20, " #"])


def fails(row, docs):
    text = row[2] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other[2] or "") == text and other[0] < row[0] for other in docs)}


def one_by_one(docs, labels):
    label = {row[0]: row[1:3] for row in labels}
    parts = defaultdict(list)
    for row in docs:
        parts[row[1] or ""].append((fails(row, docs), *label.get(row[0], (0, 0))))
    for part, rows in parts.items():
        steps, shares = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if row[0][name]]
                left = [row for row in left if not row[0][name]]
                shares[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone),
                              sum(row[0][name] for row in rows) - len(gone),
                              sum(row[0][name] and sum(row[0].values()) == 1 for row in rows),
                              sum(row[1] == 1 for row in gone), sum(row[2] == 1 for row in gone)))
        yield from ((*row, shares[row[1][row[2] - 1]]) for row in steps)


def test_every_order_of_the_filters(spark):
    rng = random.Random(9)
    pool = [*texts(rng, 60), None, ""]
    docs = [(i * 7 % 300, rng.choice(["en", "de", "", None]), rng.choice(pool), "x") for i in range(300)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), "y") for i in range(0, 400, 3)]
    found = filter_effects(failure_cells(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)))
    assert sorted(map(tuple, found.collect())) == sorted(one_by_one(docs, labels))


def test_odd_rows(spark):
    long = "word " * 300_000
    docs = [(None, "en", "a", None), (None, "en", "a", None), (3, "en", "a", None), (3, "en", "a", None),
            (4, None, long, None), (4, None, long + "#", None)]
    labels = [(3, 0, None, None), (3, 1, None, None), (None, 1, 1, None)]
    cells = failure_cells(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    # A is bit 0, B 1, D 3 and E 4. One row of document 3 is the original.
    assert {tuple(row) for row in cells.where("documents > 0").collect()} == {
        ("en", 1, 1, 1, 0), ("en", 17, 3, 1, 0), ("", 2, 1, 0, 0), ("", 10, 1, 0, 0)}
    nothing = failure_cells(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_effects(nothing).count() == 0
