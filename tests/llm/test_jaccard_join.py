"""Near-duplicate groups against a brute-force version on small made-up texts."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import jaccard_join
from tillroll.llm.jaccard_join import near_duplicate_groups

SCHEMA = "doc_id long, text string, set_id string, label int"


def brute_force(rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, row in zip(group, rows):
        if row[0] is not None:
            smallest[g] = min(smallest.get(g, row[0]), row[0])
    return sorted(((r[0] if r[0] is not None else -1), len(s), smallest.get(g, -1))
                  for r, s, g in zip(rows, sets, group))


def made_up_rows():
    rng = random.Random(5)
    words = [f"W{i}" for i in range(60)] + ["é", "ß,", "x" * 40]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([5, 20, 80, 300]))
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n\t", "\x0b"]).join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE "), (905, "one two"),
             (906, "a b"), (None, rows[0][1]), (3, rows[7][1]), (0, rows[0][1]), (907, "far " * 30000)]
    return [(i, t, "clash", 1) for i, t in rows]


@pytest.mark.parametrize("size,percent,region_size", [(4, 85, 256), (3, 60, 1)])
def test_groups_equal_brute_force(spark, size, percent, region_size):
    rows = made_up_rows()
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), size=size, percent=percent,
                                region_size=region_size).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_shingles,
                   r.component_id if r.component_id is not None else -1) for r in got) \
        == brute_force(rows, size, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_copies_linked_through_each_other_are_not_all_compared(spark, monkeypatch):
    """Made-up copies of one text with five edits each: two are linked only if
    they have an edit at the same place, so no pivot is linked to all."""
    rng = random.Random(7)
    rows = []
    for i in range(300):
        words = [f"w{j}" for j in range(60)]
        for place in rng.sample(range(60), 5):
            words[place] = f"edit{i}x{place}"
        rows.append((i, " ".join(words), "clash", 1))
    measured = []
    measure = jaccard_join._Measure.__call__
    monkeypatch.setattr(jaccard_join._Measure, "__call__", lambda self, pairs: (
        measured.append(pairs.distinct().count()), measure(self, pairs))[1])
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), size=1, percent=73).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, 1, 73)
    assert sum(measured) < 40 * len(rows), measured
