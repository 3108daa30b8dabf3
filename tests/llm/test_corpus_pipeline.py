"""Stages of the corpus pipeline on made-up documents with missing and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def texts(count):
    rng = random.Random(5)
    return [" ".join(rng.choices([f"w{i}" for i in range(3000)], k=60)) for _ in range(count)]


def test_groups_keep_one_row_each(spark):
    a, b, c, d, e = texts(5)
    rows = [(None, a), (1, b), (1, b), (2, c), (2, d), (3, d + " end"), (None, e), (4, e), (None, None)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (1, b), (2, c), (2, d), (4, e), (None, None)], key=str)


def test_leaks_go_by_row(spark, tmp_path):
    a, b, item = texts(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, a), (None, f"{a} {item}"), (1, b), (1, f"{item} {b}"), (2, None)]
    kept = corpus_pipeline.without_benchmarks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (1, b), (2, None)], key=str)


DOCS = "doc_id long, text string, lang string, source string, n_chars int, shard string, slot int"


def written(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "one two three four")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


def test_documents_without_labels_and_with_clashing_columns(spark, tmp_path):
    """Missing values, a repeated row and an id used twice; one source is small
    and may be read twice."""
    a, b, c, d, e, f = texts(6)
    rows = [(1, a, None, "x", 5, "s", 1), (1, a, None, "x", 5, "s", 1), (1, b, None, "x", None, None, None),
            (None, c, None, None, 5, "s", 1), (3, d + " one two three four", None, "x", 5, "s", 1),
            (4, None, None, "x", 5, "s", 1), (5, e * 50, None, "x", 5, "s", 1), (6, f, None, "y", 5, "s", 1)]
    found = corpus_pipeline.run(spark, written(spark, tmp_path, rows))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot", "shard_", "slot_"]
    rows.pop(4)
    assert {tuple(row)[:7] for row in found.collect()} == set(rows)
    assert set(row["shard_"] for row in found.collect()) <= set(range(8))


def test_documents_in_unknown_languages_go(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words, k=40)), lang) for i, (lang, words) in enumerate(
        [("en", ["the", "and", "with", "house"]), ("de", ["der", "und", "mit", "Haus"])] * 40)]
    docs = spark.createDataFrame(rows + [(99, "12 34 --", "en"), (98, None, None)], "doc_id long, text string, lang string")
    kept = {row["doc_id"] for row in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert len(kept) >= 79 and not kept & {98, 99}


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).count() == 0
