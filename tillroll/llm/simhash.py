"""Near duplicates by SimHash fingerprints, found with the pigeonring principle.

A fingerprint has one bit per bit of its shingles' hashes: the one that most of
them have. Similar texts differ in few bits. Lay the 64 bits of two fingerprints
on a ring of 2d + 1 segments. If they differ in at most d bits, there is a
segment from which every chain of consecutive segments stays within its share
of the differences: no more than l * d / (2d + 1) in the first l segments. For
the first two segments that is none at all, so fingerprints meet where two
neighbouring segments are equal, and longer chains rule out most of the pairs
that meet by chance before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.staging import stage
from tillroll.llm.words import slices, text_bytes
from tillroll.operators.heavy_keys import join_heavy

BITS = 64
SEED = 42
#: Fingerprints with equal segments are compared in pairs up to this number.
CROWD = 64
#: Shingles that are hashed at a time.
BLOCK = 1 << 16
#: A-Z in lower case, and one kind of white space.
_PLAIN = bytes(32 if b in b"\t\n\x0b\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _shingles(column: pa.Array, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with one space between them, where each shingle
    starts and stops there, and the text it belongs to."""
    data, bounds = text_bytes(column)
    letters = np.frombuffer(data.translate(_PLAIN), dtype=np.uint8)
    inside = np.append(letters != 32, False)
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    edges = bounds[:-1][np.diff(bounds) > 0]
    starts[edges] = inside[edges]
    stops = inside[:-1] & (~inside[1:] | np.isin(np.arange(1, len(inside)), edges))
    kept = inside[:-1] | np.append(starts[1:], False)
    places = np.cumsum(kept) - kept
    first, last = np.flatnonzero(starts), np.flatnonzero(stops)
    words = np.diff(np.searchsorted(first, bounds))
    # The last word of each shingle; a shorter text is one shingle.
    text = np.repeat(np.arange(len(words)), words)
    place = np.arange(len(text)) - np.repeat(np.cumsum(words) - words, words)
    ends = (place >= size - 1) | ((place == words[text] - 1) if len(text) else False)
    begin = np.arange(len(text)) - np.minimum(place, size - 1)
    return letters[kept].tobytes(), places[first[begin[ends]]], places[last[ends]] + 1, text[ends]


def fingerprints(column: pa.Array, size: int) -> np.ndarray:
    """The SimHash of each text over its shingles of ``size`` lower-cased words,
    repeats included; 0 for a text without words."""
    data, starts, stops, texts = _shingles(column, size)
    ones = np.zeros((len(column), BITS), dtype=np.int64)
    for at in range(0, len(texts), BLOCK):
        part = slice(at, at + BLOCK)
        hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in
                              zip(starts[part].tolist(), stops[part].tolist())), dtype=">u8", count=len(texts[part]))
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        begins = np.flatnonzero(np.diff(texts[part], prepend=-1))
        ones[texts[part][begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    count = np.bincount(texts, minlength=len(column))
    return np.packbits(2 * ones > count[:, None], axis=1).view(">i8").astype(np.int64).reshape(-1)


def _fingerprint_texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(fingerprints(part.column("text"), size))],
                                                 ["id", "print"])
    return run


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _chains(distance: int) -> list[list[int]]:
    """``[length - 1][start]``: the bits of every chain of segments."""
    count = 2 * distance + 1
    edges = [BITS * i // count for i in range(count + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [[sum(segments[(start + i) % count] for i in range(length)) for start in range(count)]
            for length in range(1, count + 1)]


def _within_shares(distance: int) -> Column:
    """Whether all chains from the common segments on stay within their share
    of the differences. The longest chain is the whole fingerprint."""
    found = F.lit(True)
    for length, masks in enumerate(_chains(distance)[2:], 3):
        mask = F.element_at(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]), F.col("start") + 1)
        differences = F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(mask))
        found = found & (differences <= length * distance // (2 * distance + 1))
    return found


def _crowded_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints that share segments with too many others to be
    compared in pairs. Two fingerprints differ in at most ``distance`` bits if
    and only if some third one is within half of that of both. So each is sent
    to all numbers that near, where only as many can meet as there are."""
    flips = [sum(1 << bit for bit in bits) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    near = F.explode(F.array(*[F.lit(_signed(flip)).cast("long") for flip in flips]))
    met = (prints.select("print", near.alias("flip"))
           .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("near")).agg(F.collect_list("print").alias("all"))
           .where(F.size("all") > 1))
    return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b").distinct()


def print_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``print``) that
    connect all those which differ in at most ``distance`` bits, an even number."""
    if distance % 2 or distance < 2:
        raise ValueError("distance must be even and above 0")
    masks = F.array(*[F.lit(_signed(mask)).cast("long") for mask in _chains(distance)[1]])
    meeting = stage(prints.select("print", F.posexplode(masks).alias("start", "mask"))
                    .select("print", "start", F.col("print").bitwiseAND(F.col("mask")).alias("segments")), "segments")
    sizes = meeting.groupBy("start", "segments").agg(F.count("*").alias("size")).where("size > 1")
    crowds = sizes.where(F.col("size") > CROWD)
    few = join_heavy(meeting, sizes.where(F.col("size") <= CROWD), ["start", "segments"])
    pairs = (few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), ["start", "segments"])
             .where((F.col("a") < F.col("b")) & _within_shares(distance)).select("a", "b"))
    crowded = join_heavy(meeting, crowds, ["start", "segments"], "left_semi").select("print").distinct()
    return pairs.unionByName(_crowded_links(crowded, distance))


def similar_prints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                   distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: the id, its ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id that links lead to.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits. A text of fewer than ``size`` words is one shingle. Null
    and wordless texts have fingerprint zero, which is linked like any other. A
    null id joins a group but never names it; rows that repeat an id are each
    grouped by their own text. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    printed = stage(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(_fingerprint_texts(size), f"id {id_type}, print long"), "prints")
    points = stage(printed.groupBy("print").agg(F.min("id").alias("smallest")), "points")
    labels = components(print_links(points.select("print"), distance), "a", "b").withColumnRenamed("node", "print")
    grouped = stage(points.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print")), "grouped")
    names = grouped.groupBy("label").agg(F.min("smallest").alias("component_id"))
    found = stage(join_heavy(grouped.select("print", "label"), names, ["label"]), "named")
    return join_heavy(printed, found, ["print"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_prints(spark: SparkSession, folder: str) -> DataFrame:
    """All documents by fingerprints over three-word shingles, two bits apart."""
    return similar_prints(spark.read.parquet(f"{folder}/documents.parquet"), size=3)
