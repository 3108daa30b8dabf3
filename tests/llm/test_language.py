"""Language identification on made-up languages with held-out texts."""

from __future__ import annotations

import random

from tillroll.llm import language


def test_languages(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ba", "do", "ki", "lu"], "bb": ["ßen", "üft", "org", "sch"], "cc": ["сло", "во", "ни", "ка"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)).title() for _ in range(rng.randint(3, 60)))

    rows = [(i, text(lang), lang, 0.5) for i, lang in enumerate(rng.choices(list(syllables), k=900))]
    rows += [(1000, None, "aa", 0.5), (1001, "", "aa", 0.5), (1002, "12 $$$ 34", "bb", 0.5), (1003, "x", None, 0.5),
             (None, text("cc"), "cc", 0.5), (1004, text("aa") * 2000, "aa", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language.train(docs.where(~language.held_out()))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert len(found) == len(rows)
    held = {r.doc_id for r in docs.where(language.held_out()).collect()}
    tested = [r for r in rows if r[0] in held and r[0] < 1000]
    assert len(tested) > 100
    assert sum(found[r[0]].lang_pred == r[2] for r in tested) / len(tested) > 0.98
    for unknown in (1000, 1001, 1002):
        assert (found[unknown].lang_pred, found[unknown].score, found[unknown].accepted) == ("und", 0.0, False)
    assert found[1003].lang_pred in syllables and found[1004].lang_pred == "aa" and found[None].lang_pred == "cc"
    assert all(0 <= r.score <= 1 for r in found.values())
    none = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).collect() == []


def test_condition_equals_the_predictions(spark):
    rows = [(i, ["der und mit Haus", "the and with house", "12 34", None, ""][i % 5] * (i % 3 + 1), "de" if i % 5 == 0 else "en")
            if i % 5 != 3 else (i, None, None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    want = {row["doc_id"] for row in language.identify(docs, model).where("accepted").collect()}
    assert want and {row["doc_id"] for row in docs.where(language.is_known(model)).collect()} == want
    assert docs.limit(0).where(language.is_known(model)).count() == 0
