"""How text filters act on each other: what every filter removes in every order.

What is left after some filters depends on which ones ran, not on their order,
so the survivors of all 2^n subsets answer for all n! orders. The subsets are
visited in Gray-code order, which switches one filter on or off at a time.
Documents that fail the same filters form one cell with a counter of its
failures among the filters that are on: a cell leaves the survivors when its
counter leaves 0 and returns when it is 0 again. Each step of an order is then
the difference of two stored subsets.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.staging import stage

#: Too short, repetitive, shouting, with symbols of markup, a copy of another text.
FILTERS = "ABCDE"
COPIES = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
_COUNTS = ["documents", "good", "toxic"]


def text_failures(text: str) -> int:
    """The filters from A to D that a text fails, one bit each. Words are what
    ASCII white space separates; upper and lower case differ."""
    data = text.encode()
    words = data.split()
    failed = (len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * len(text),
              len(data) > len(data.translate(None, SYMBOLS)))
    return sum(fails << bit for bit, fails in enumerate(failed))


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or "" for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), pa.array(map(text_failures, texts), pa.int32()),
             pa.array((hashlib.sha256(text.encode()).digest() for text in texts), pa.binary())],
            ["id", "part", "failed", "digest"])


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """How many documents of each part fail the same filters: ``part``,
    ``failed`` (one bit per filter), ``documents``, and how many of them are
    labelled ``good`` (quality 1) and ``toxic`` (toxic 1).

    Of equal texts the one with the smallest id is no copy; a null id comes
    last, and of rows that also share the id one is taken. A null text is
    empty; a null part is ''. If labels repeat an id, one that says 1 is enough.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        *[F.max((F.col(column) == 1).cast("long")).alias(name)
          for name, column in (("good", "quality"), ("toxic", "toxic"))])
    examined = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                            F.col(text_col).alias("text"))
                .mapInArrow(_examine, f"id {id_type}, part string, failed int, digest binary"))
    rows = stage(examined.join(marks, "id", "left").fillna(0, ["good", "toxic"])
                 .withColumn("documents", F.lit(1).cast("long")), "examined")
    # One row per text, however many copies it has: they meet in partial sums.
    originals = rows.groupBy("digest").agg(F.min(F.struct(
        F.isnull("id"), "id", "part", "failed", *_COUNTS)).alias("first")).select("first.*")
    copies = rows.unionByName(originals.select(
        "part", "failed", *[(-F.col(name)).alias(name) for name in _COUNTS]), allowMissingColumns=True)
    return (copies.withColumn("failed", F.col("failed").bitwiseOR(COPIES))
            .unionByName(originals, allowMissingColumns=True)
            .groupBy("part", "failed").agg(*[F.sum(name).alias(name) for name in _COUNTS]))


def survivors(cells: dict[int, np.ndarray], filters: int) -> list[np.ndarray]:
    """The counts that are left for every subset of the filters; bit i of the
    subset's number is filter i. ``cells`` has the counts by failed filters."""
    left = sum(cells.values())
    found = [left] * (1 << filters)
    failures, subset = defaultdict(int), 0
    for number in range(1, 1 << filters):
        changed = number & -number
        subset ^= changed
        switched_on = bool(subset & changed)
        for failed, counts in cells.items():
            if failed & changed:
                failures[failed] += 1 if switched_on else -1
                if failures[failed] == switched_on:
                    left = left - counts if switched_on else left + counts
        found[subset] = left
    return found


def _walk(filters: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """From the cells of one part to a row per order and step."""
    def walk(cells: pd.DataFrame) -> pd.DataFrame:
        left = survivors(dict(zip(cells["failed"], cells[_COUNTS].to_numpy())), len(filters))
        everything = len(left) - 1
        rows, shares = [], defaultdict(int)
        for order in permutations(range(len(filters))):
            subset = 0
            for step, number in enumerate(order, 1):
                bit = 1 << number
                removed = left[subset] - left[subset | bit]
                subset |= bit
                shares[number] += removed[0]
                rows.append((cells["part"].iloc[0], "".join(filters[i] for i in order), step, left[subset][0],
                             removed[0], left[0][0] - left[bit][0] - removed[0],
                             left[everything ^ bit][0] - left[everything][0], removed[1], removed[2], number))
        found = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant",
                                            "unique_fails", "good_lost", "toxic_lost", "shapley"])
        return found.assign(shapley=found["shapley"].map(shares))
    return walk


def filter_effects(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order of the filters, step by step, for each part of the cells.

    ``kept`` documents are left after the step, which ``removed`` some;
    ``redundant`` ones fail its filter too, but were gone already;
    ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are
    labelled documents among the removed. ``shapley`` is what the filter
    removes in all orders together. A part has at most 2^n cells, whatever its
    number of documents. Without cells there are no rows.
    """
    return cells.groupBy("part").applyInPandas(_walk(filters), (
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long"))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters on all documents, by language."""
    return filter_effects(failure_cells(*[spark.read.parquet(f"{folder}/{name}.parquet")
                                          for name in ("documents", "labels")]))
