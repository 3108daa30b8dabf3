"""Surrogates for personal data; all persons, numbers and keys are made up."""

from __future__ import annotations

import re

from tillroll.llm import surrogates

SCHEMA = "doc_id long, text string, kind string, new int"


def test_surrogates(spark):
    token = "4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e"
    texts = ["Mail ann.42@mail7.example.com, or ANN.42@MAIL7.EXAMPLE.COM!", "Call +1 (017) 555-7713 or +1 017 555 7713.",
             "10.2.33.4 and 10.2.33.5.", "5927243073274351 5927-2430-7327-4351", f'token = "{token}"', "Anna Smith met Ольга Иванова, Peter Jones and Anna Smith.",
             "nothing here 1.2.3 2024", None, "", "x" * 200000, "a@b.c " * 3000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(0, texts[0], "clash", 1), (None, texts[0], "clash", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = surrogates.replace_personal_data(docs, "test key").collect()
    assert len(found) == len(rows)
    new = {r.doc_id: r.text for r in found}
    assert {r.doc_id: r.n_replaced for r in found} == {0: 2, 1: 2, 2: 2, 3: 2, 4: 1, 5: 4, 6: 0, 7: 0, 8: 0, 9: 0, 10: 3000, None: 2}
    first, second = re.fullmatch(r"Mail ([a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com), or (\S+)!", new[0]).groups()
    assert second == first.upper() and first != "ann.42@mail7.example.com" and new[None] == new[0]
    a, b = re.fullmatch(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4})\.", new[1]).groups()
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) != "10175557713"
    a, b = re.fullmatch(r"([\d.]+) and ([\d.]+)\.", new[2]).groups()
    assert a != b and {a, b}.isdisjoint({"10.2.33.4", "10.2.33.5"}) and all(0 < int(x) < 256 for x in a.split("."))
    a, b = new[3].split()
    assert a == b.replace("-", "") and a[0] == "5" and a != "5927243073274351"
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[4]) and token not in new[4]
    a, b, c, d = re.fullmatch(r"(.+) met (.+), (.+) and (.+)\.", new[5]).groups()
    assert a == d and a.split()[0] in surrogates.GIVEN_NAMES["female latin"]
    assert b.split()[0] in surrogates.GIVEN_NAMES["female cyrillic"] and c.split()[0] in surrogates.GIVEN_NAMES["male latin"]
    assert [new[i] for i in (6, 7, 8, 9)] == texts[6:10]
    assert {r.text for r in surrogates.replace_personal_data(docs, "other key").where("doc_id = 0").collect()} != {new[0]}
    assert surrogates.replace_personal_data(docs.limit(0), "test key").collect() == []


def test_collisions_are_drawn_again(spark):
    # One-letter local parts at one domain name leave few surrogates.
    rows = [("email", f"{a}@{b}.c") for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    entities = spark.createDataFrame(rows, "kind string, identity string")
    found = surrogates.assign_surrogates(entities, "k").collect()
    assert {r.identity for r in found} == {i for _, i in rows} and len(found) == len(rows)
    assert len({r.surrogate for r in found} | {i for _, i in rows}) == 2 * len(rows)


def test_phone_forms_and_later_mentions(spark):
    phones = ["(212) 555-0123", "212-555-0123", "06 12 34 56 78", "+33 1 23 45 67 89", "+34 912 34 56 78", "020 7946 0958", "0612345678"]
    other = ["on 01.02.2024 12:30", "ISBN 978-0-306-40615-7", "in 2023-2024", "1 000 000 000 people", "San Antonio Texas", "Dr. no"]
    people = ["Fiona Kent met Peter Holm. Kent's plan convinced Holm; Kentish did not.", "Mrs. Xandra Quill and Dr. Brandt. Quill left, Brandt stayed.",
              "Anna Kent spoke. Kent sat. Peter Kent spoke. Kent sat.", "John F. Kent and Maria van der Holm, then van der Holm."]
    texts = [f"Call {p}, please" for p in phones] + other + people
    found = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test key").collect()
    new = [r.text for r in sorted(found, key=lambda r: r.doc_id)]
    for old, text in zip(texts[:len(phones)], new):
        assert text != old and re.sub(r"\d", "9", text) == re.sub(r"\d", "9", old)
    assert new[len(phones):-4] == other
    a, b = re.fullmatch(r"\w+ (\w+) met \w+ (\w+)\. \1's plan convinced \2; Kentish did not\.", new[-4]).groups()
    c, d = re.fullmatch(r"Mrs\. \w+ (\w+) and Dr\. (\w+)\. \1 left, \2 stayed\.", new[-3]).groups()
    e, f = re.fullmatch(r"\w+ (\w+) spoke\. \1 sat\. \w+ (\w+) spoke\. \2 sat\.", new[-2]).groups()
    g, h = re.fullmatch(r"\w+ (\w+) and \w+ (\w+), then \2\.", new[-1]).groups()
    assert {a, b, c, d, e, f, g, h}.isdisjoint({"Kent", "Holm", "Quill", "Brandt"}) and e != f
