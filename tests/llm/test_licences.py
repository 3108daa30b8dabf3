"""Licence search in made-up documents."""

from __future__ import annotations

from tillroll.llm import licence_texts
from tillroll.llm.licences import TEMPLATES, find_licences


def test_licences(spark):
    mit, gpl = TEMPLATES[0][1], TEMPLATES[3][1]
    texts = {1: "Some words here.\nReleased under the MIT license!\nmore words", 2: mit.replace("any person", "every person"),
             3: "intro\n\n" + gpl.replace("\n", " ") + "\n\nthe end " * 30, 4: "released under the terms of the agreement", 5: None, 6: "",
             7: "filler words " * 20000 + "\nLICENSED*** under### CC BY-NC 4.0", 8: "mit license", 9: "\n\n\n"}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(1, texts[1], "clash"), (None, texts[1], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    found = find_licences(docs).collect()
    assert sorted((r.doc_id or 0, r.licence) for r in found) == [
        (0, "MIT"), (1, "MIT"), (1, "MIT"), (2, "MIT"), (3, "GPL-3.0"), (7, "CC-BY-NC-4.0")]
    assert {r.doc_id: r.first_word for r in found} == {None: 3, 1: 3, 2: 0, 3: 1, 7: 40000}
    assert find_licences(docs.limit(0)).collect() == []


def test_breaks_and_surroundings_do_not_matter(spark):
    texts = dict(TEMPLATES[:11])
    code = "\nint total = count + 1; // add one\n" * 200
    header = {name: "/*\n * " + text.replace("\n", "\n *\n * ") + "\n */" for name, text in texts.items()}
    rows = [(name, code + text + code) for name, text in header.items()]
    rows += [("MIT", "Copyright Example Ltd. Released under the MIT License. All rights reserved."),
             ("Apache-2.0", licence_texts.APACHE_2), ("GPL-2.0", licence_texts.GPL_2 + code), ("GPL-3.0", code + licence_texts.GPL_3),
             ("LGPL-2.1", licence_texts.LGPL_2_1), ("BSD-2-Clause,GPL-3.0,MIT", "".join(header[n] + code for n in ("GPL-3.0", "BSD-2-Clause", "MIT"))),
             ("", "This software is provided as is." + code), ("", texts["MIT"][:500])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {}
    for r in find_licences(docs).collect():
        found.setdefault(r.doc_id, []).append(r.licence)
    assert [",".join(sorted(found.get(i, []))) for i in range(len(rows))] == [name for name, _ in rows]
