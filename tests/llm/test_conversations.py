"""Conversation repair against a search over all ways to edit. The turns are
made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from tillroll.llm.conversations import cheapest_edits, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def searched(codes: str) -> str:
    """The cheapest edits, then the first in ASCII order, by trying them out."""
    heap, best = [(0, "", 0, "")], {}
    while True:
        cost, letters, at, roles = heapq.heappop(heap)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return letters
        if best.setdefault((at, roles[-1:]), letters) != letters:
            continue
        options = [("I", 3, at, "u"), ("I", 3, at, "a")]
        if at < len(codes):
            code = codes[at]
            options.append(("D", 4, at + 1, ""))
            if code != "x":
                more = 3 * code.isupper()
                options += [("R", 3 + more, at + 1, "u"), ("R", 3 + more, at + 1, "a"),
                            ("K", more, at + 1, code.lower())]
        for letter, price, then, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, letters + letter, then, roles + role))


def test_edits_equal_a_full_search():
    rng = random.Random(3)
    short = ("".join(codes) for n in range(4) for codes in itertools.product("suaoSUAx", repeat=n))
    long = ("".join(rng.choices("suaoSUAOx", k=rng.randrange(5, 15))) for _ in range(100))
    for codes in itertools.chain(short, long):
        assert cheapest_edits(codes) == searched(codes), codes


def test_a_long_conversation():
    assert cheapest_edits("s" + "ua" * 50_000 + "xu") == "K" * 100_001 + "DKI"


def repaired(spark, rows):
    return repair_conversations(spark.createDataFrame(rows, SCHEMA))


def test_turns_and_texts_of_a_repair(spark):
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", None), (1, 1, "user", "Hi.", None),
            (1, 2, "user", "Hello you.", None), (1, 5, "user", "and then", None), (1, 6, "tool", " \t", None)]
    found = repaired(spark, rows)
    assert [tuple(row) for row in found.collect()] == [
        (1, 0, "system", None, "K", "system", "Be kind."),
        (1, 1, "user", None, "K", "user", "Hi."),
        (1, 1, "user", "duplicate", "D", None, None),
        (1, 2, "user", None, "R", "assistant", "Hello you."),
        (1, 5, "user", "truncated", "D", None, None),
        (1, 6, "tool", "blank", "D", None, None)]
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello you."
    assert [tuple(row) for row in summarise_repairs(found).collect()] == [
        (1, 2, 1, 1, 1, 4, 15, "KKDRDD", hashlib.sha256(text.encode()).hexdigest())]


def test_odd_rows(spark):
    long = "word " * 200_000 + "end."
    rows = [(None, 1, "user", "No id.", None), (None, 2, "assistant", long, None),
            (2, None, None, None, None), (3, None, "assistant", "Late.", None), (3, 4, "user", "Early?", None)]
    found = {row["id"]: row for row in summarise_repairs(repaired(spark, rows)).collect()}
    assert found[None]["audit"] == "KK" and found[None]["cost"] == 0
    assert found[None]["repaired_sha256"] == hashlib.sha256(f"user:No id.\nassistant:{long}".encode()).hexdigest()
    assert (found[2]["audit"], found[2]["blank"], found[2]["gaps"]) == ("D", 1, 0)
    assert found[2]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert (found[3]["audit"], found[3]["illegal"], found[3]["cost"]) == ("IKKI", 0, 6)
    assert summarise_repairs(repaired(spark, [])).count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_conversations_may_span_batches(spark, partitions):
    rows = [(i % 3, i, "user" if i // 3 % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(3000)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(partitions))
        assert {(row["id"], row["audit"]) for row in summarise_repairs(edits).collect()} == {
            (i, "K" * 1000) for i in range(3)}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
