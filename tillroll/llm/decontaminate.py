"""Find test items that leaked into training documents, also edited ones.

Word n-grams of the items are the seeds: each place in a document that holds one
is a candidate for its item. Places with the rarest seeds are tried first, as
they most likely hold a copy; once a document has a perfect one, its other places
are left. A place with too few of the item's words can't score enough and is
passed over. Smith-Waterman alignment over words scores the others, so changed,
missing and added words only lower the score.

The items travel with the tasks in blocks of bounded size, one pass over the
documents per block; the documents themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import ngram_hashes, slices, split_words

#: Bytes of item text that are sent to the tasks at once.
BLOCK_BYTES = 8 << 20
#: Places that are aligned with an item at a time.
TRIED = 1000

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class Seeds:
    """The n-grams of a block of items, sorted by hash, with their places."""

    grams: np.ndarray
    item: np.ndarray
    at: np.ndarray
    item_words: list[np.ndarray]
    size: int

    @staticmethod
    def of(texts: list[str | None], size: int) -> Seeds:
        words = split_words(pa.array(texts, pa.string()))
        items = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        grams = [ngram_hashes(w, size) for w in items]
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        at = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]])
        return Seeds(every[order], item[order], at[order], items, size)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions in ``grams`` that hold a seed."""
        maybe = np.zeros(1 << 20, dtype=bool)
        shift = np.uint64(44)
        maybe[self.grams >> shift] = True
        found = np.flatnonzero(maybe[grams >> shift])
        at = np.minimum(np.searchsorted(self.grams, grams[found]), len(self.grams) - 1)
        return found[self.grams[at] == grams[found]]


def _inside(words, size: int, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hits that don't run over the end of a text, and their texts."""
    text = np.searchsorted(words.first, hits, side="right") - 1
    keep = hits + size <= words.first[text + 1]
    return hits[keep], text[keep]


def _document_counts(seeds: Seeds) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                grams = ngram_hashes(words.hashes, seeds.size)
                hits, text = _inside(words, seeds.size, seeds.hits(grams))
                pairs = np.unique(np.stack([grams[hits], text.astype(np.uint64)]), axis=1)
                found, n = np.unique(pairs[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])
    return count


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of one item with each row of ``windows``
    (word hashes), as a share of the score of a perfect copy."""
    step = np.arange(windows.shape[1] + 1) * -GAP
    above = np.zeros((len(windows), windows.shape[1] + 1), dtype=np.int64)
    best = np.zeros(len(windows), dtype=np.int64)
    for word in item:
        row = np.maximum(above + GAP, 0)
        np.maximum(row[:, 1:], above[:, :-1] + np.where(windows == word, MATCH, MISMATCH), out=row[:, 1:])
        # A gap along the window costs the same per word, so one running
        # maximum covers gaps of every length.
        above = np.maximum.accumulate(row + step, axis=1) - step
        np.maximum(best, above.max(axis=1), out=best)
    return best / (MATCH * len(item))


def _candidates(seeds: Seeds, documents: np.ndarray, words, grams: np.ndarray) -> np.ndarray:
    """Rows of (text, item, first word of the supposed copy), rarest seeds first.
    ``documents`` is how many documents hold each seed."""
    hits, text = _inside(words, seeds.size, seeds.hits(grams))
    low = np.searchsorted(seeds.grams, grams[hits], side="left")
    count = np.searchsorted(seeds.grams, grams[hits], side="right") - low
    entry = np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    hits, text = np.repeat(hits, count), np.repeat(text, count)
    item, begin = seeds.item[entry], hits - seeds.at[entry]
    order = np.lexsort((begin, item, text))
    text, item, begin, documents = text[order], item[order], begin[order], documents[entry][order]
    length = np.array([len(w) for w in seeds.item_words])[item] if len(item) else item
    # Hits whose supposed copies start close to each other are one place.
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > length[1:] // 4)
    first = np.flatnonzero(new)
    if not len(first):
        return np.empty((0, 3), dtype=np.int64)
    rarest = np.minimum.reduceat(documents, first)
    # A window reaches half an item to both sides of its place. Repeated lines
    # make longer chains of hits, which get one window per half item as well.
    chain = np.cumsum(new) - 1
    cell = (begin - begin[first][chain]) // np.maximum(length // 2, 1)
    cut = new.copy()
    cut[1:] |= cell[1:] != cell[:-1]
    middle = np.unique(np.concatenate([at + np.diff(np.append(at, len(text))) // 2 for at in (first, np.flatnonzero(cut))]))
    middle = middle[np.argsort(rarest[chain[middle]], kind="stable")]
    return np.stack([text[middle], item[middle], begin[middle]], axis=1)


def _score(seeds: Seeds, documents: np.ndarray, least: float) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                places = _candidates(seeds, documents, words, ngram_hashes(words.hashes, seeds.size))
                scores = np.zeros(len(places))
                for item in np.unique(places[:, 1]):
                    own = np.flatnonzero(places[:, 1] == item)
                    target = seeds.item_words[item]
                    perfect = np.zeros(part.num_rows, dtype=bool)
                    for rows in np.split(own, range(TRIED, len(own), TRIED)):
                        rows = rows[~perfect[places[rows, 0]]]
                        span = np.arange(-(len(target) // 2) - 2, len(target) + len(target) // 2 + 3)
                        at = places[rows, 2][:, None] + span
                        text = places[rows, 0]
                        outside = (at < words.first[text][:, None]) | (at >= words.first[text + 1][:, None])
                        window = words.hashes[np.clip(at, 0, len(words.hashes) - 1)]
                        # A copy scores at most the share of words it can have kept.
                        kept = (np.isin(window, target) & ~outside).sum(axis=1) >= least * len(target)
                        rows, window, outside = rows[kept], window[kept], outside[kept]
                        # Words outside the text match nothing.
                        scores[rows] = align(target, np.where(outside, ~target[0], window))
                        perfect[places[rows[scores[rows] == 1], 0]] = True
                found = scores >= least
                places, scores = places[found], scores[found]
                order = np.lexsort((-scores, places[:, 1], places[:, 0]))
                places, scores = places[order], scores[order]
                best = np.ones(len(places), dtype=bool)
                best[1:] = (places[1:, :2] != places[:-1, :2]).any(axis=1)
                places, scores = places[best], scores[best]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(places[:, 0])), pa.array(places[:, 1]), pa.array(scores),
                     pa.array(places[:, 2] - words.first[places[:, 0]])], ["id", "item", "score", "first_word"])
    return score


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = 3,
               least: float = 0.5) -> DataFrame:
    """``(id, item, score, first_word)``: each document with each item it holds.

    ``score`` is the best alignment as a share of a perfect copy's (1.0) and at
    least ``least``; ``first_word`` is about where the copy starts. Words are
    compared after lower-casing A-Z. Documents or items that are null, empty or
    (items) shorter than ``size`` words match nothing; repeated rows are each
    reported; an item without an id is reported with a null one. Other columns
    are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    id_type, item_type = (d.schema[0].dataType.simpleString() for d in (texts, items))
    found = [docs.sparkSession.createDataFrame([], f"id {id_type}, item_id {item_type}, score double, first_word long")]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        seeds = Seeds.of([r.text for r in rows], size)
        if not len(seeds.grams):
            continue
        counts = (texts.select("text").mapInArrow(_document_counts(seeds), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
        counts = counts.set_index(counts["gram"].to_numpy(dtype=np.int64).view(np.uint64))["n"]
        documents = counts.reindex(seeds.grams, fill_value=0).to_numpy(dtype=np.int64)
        names = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {item_type}")
        found.append(texts.mapInArrow(_score(seeds, documents, least),
                                      f"id {id_type}, item long, score double, first_word long")
                     .join(F.broadcast(names), "item").select("id", "item_id", "score", "first_word"))
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"id": id_col, "item_id": item_col})


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its score."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
