"""Exact near-duplicate groups by a metric-space join on word shingles.

Documents are points in the Jaccard space of their shingle sets. Most pairs
are at distance 1, where no pivot tells them apart, so a region is formed by
what near points must share: with the shingles of every set in one common
order, rare ones first, two sets within the threshold share one of their first
few. Inside each region

1. the most typical document is the pivot, and every other is measured
   against it;
2. documents linked to the pivot are one group and are not compared further;
3. where many are left, these are measured against a few more typical ones,
   which joins most of them into groups;
4. of the rest, only pairs whose distances to the pivot differ by no more than
   the threshold can be near (triangle inequality); they are measured directly,
   or, where a region still has many of them, after another pivot has split it.

So a group of many copies costs one comparison per copy, not one per pair, and
every link between two groups is still found. Equal sets are one point.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.membership import keep_wanted, maybe_in, membership
from tillroll.llm.staging import scratch, stage
from tillroll.llm.words import mix, shingle_sets, slices, split_words
from tillroll.operators.heavy_keys import join_heavy

#: Counters of the frequency sketch that puts rare shingles first, as a power
#: of two: 4 MB. With fewer, common shingles of a large table look like rare ones.
SKETCH_BITS = 20
#: Counters that are added up together.
BLOCK = 1 << 12
#: Typical members that the rest of a crowded region is measured against first.
PROBES = 16

#: From a column of texts to one sorted set of 64-bit numbers per text.
SetsOf = Callable[[pa.Array], list[np.ndarray]]
#: From the size of a set to the partitions that it takes part in, an array.
PartitionsOf = Callable[[Column], Column]


def word_shingles(column: pa.Array, size: int) -> list[np.ndarray]:
    return shingle_sets(split_words(column), size)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _count_shingles(sets_of: SetsOf) -> Callable:
    """Blocks of counters over all texts of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = sets_of(part.column("text"))
                total += np.bincount(_slots(np.concatenate(sets)), minlength=len(total))
        yield _as_rows({number: block for number, block in enumerate(total.reshape(-1, BLOCK)) if block.any()})
    return count


def _as_rows(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(blocks.keys(), pa.int32()),
                                       pa.array([block.tobytes() for block in blocks.values()], pa.binary())],
                                      ["block", "counts"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = defaultdict(int)
    for batch in batches:
        for number, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
            total[number] = total[number] + np.frombuffer(counts, dtype=np.int64)
    yield _as_rows(total)


def _frequency_sketch(texts: DataFrame, sets_of: SetsOf) -> np.ndarray:
    """How many documents' shingles fall on each of a fixed number of counters
    (over all texts). It only decides an order, so shared counters are harmless."""
    kind = "block int, counts binary"
    rows = (texts.select("text").mapInArrow(_count_shingles(sets_of), kind).repartition("block")
            .mapInArrow(_add_blocks, kind).collect())
    sketch = np.zeros(((1 << SKETCH_BITS) // BLOCK, BLOCK), dtype=np.uint32)
    for row in rows:
        sketch[row["block"]] = np.minimum(np.frombuffer(row["counts"], dtype=np.int64), np.iinfo(np.uint32).max)
    return sketch.reshape(-1)


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit number for a set of shingles."""
    with np.errstate(over="ignore"):
        total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _describe_sets(sets_of: SetsOf, percent: int, sketch: np.ndarray) -> Callable:
    """Per document: set size, set id and the first shingles in common order."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = sets_of(part.column("text"))
                firsts = []
                for shingles in sets:
                    n = len(shingles)
                    keep = n - -(-percent * n // 100) + 1 if n else 0
                    order = np.lexsort((shingles, sketch[_slots(shingles)]))[:keep]
                    firsts.append(shingles[order].view(np.int64))
                offsets = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(firsts)))],
                    ["id", "text_key", "n_shingles", "set_id", "firsts"])
    return describe


def _whole_sets(sets_of: SetsOf, wanted: np.ndarray) -> Callable:
    """The sets of the texts that pass the filter ``wanted``."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = maybe_in(wanted, batch.column("example").to_numpy())
            for part in slices(batch.filter(pa.array(passed)), "text"):
                sets = sets_of(part.column("text"))
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets),
                                              pa.array(np.concatenate(sets).view(np.int64)))],
                    ["set_id", "shingles"])
    return whole


def _may_link(percent: int, n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """False if the sizes of two sets, and what follows their common shingle
    in each, already rule out the threshold."""
    needed = F.ceil((n + other_n) * percent / (100 + percent) - F.lit(1e-9))
    return ((F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent)
            & (F.least(n - at, other_n - other_at) >= needed))


class _Measure:
    """Exact distances between sets, from the whole texts of the sets in question.

    The first shingles of both sets already rule out most pairs: of two sets,
    the one whose first shingles end earlier in the common order lacks none of
    the other's up to there, so those it doesn't share are missing for good.
    For the rest, a filter goes with the tasks that read the texts, so about
    only the texts in question leave them."""

    def __init__(self, texts: DataFrame, points: DataFrame, sets_of: SetsOf, percent: int):
        self.texts, self.points, self.sets_of, self.percent = texts, points, sets_of, percent

    def _possible(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose first shingles allow the threshold, with their examples."""
        points = keep_wanted(self.points, "set_id", membership(pairs.select(F.explode(F.array("a", "b")))))
        ends = [points.select(F.col("set_id").alias(side), F.struct("n_shingles", "firsts", "example").alias(f"{side}_"))
                for side in ("a", "b")]
        shared = F.size(F.array_intersect("a_.firsts", "b_.firsts"))
        n, m = F.col("a_.n_shingles"), F.col("b_.n_shingles")
        most = F.greatest(n - F.size("a_.firsts"), m - F.size("b_.firsts")) + shared
        return pairs.join(ends[0], "a").join(ends[1], "b").where(
            most >= F.ceil((n + m) * self.percent / (100 + self.percent) - F.lit(1e-9))).select(
                "a", "b", F.col("a_.example").alias("a_example"), F.col("b_.example").alias("b_example"))

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """``(a, b, distance, linked)`` of each pair ``(a, b)`` of set ids that
        may be linked."""
        with scratch(pairs.sparkSession, "measure") as folder:
            pairs = stage(self._possible(stage(pairs.distinct(), "named", folder)), "pairs", folder)
            examples = pairs.select(F.explode(F.array("a_example", "b_example")).alias("example"))
            wanted = membership(examples.select(F.xxhash64("example.id", "example.text_key")))
            sets = stage(self.texts.select(F.xxhash64("id", "text_key").alias("example"), "text")
                         .mapInArrow(_whole_sets(self.sets_of, wanted), "set_id long, shingles array<long>"), "sets", folder)
            shared = F.size(F.array_intersect("left", "right"))
            both = F.size("left") + F.size("right")
            # A text that passes by chance may repeat a set, hence the last step.
            return stage(pairs.select("a", "b")
                         .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
                         .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
                         .select("a", "b", shared.alias("shared"), both.alias("both"))
                         .select("a", "b", (1 - F.col("shared") / (F.col("both") - F.col("shared"))).alias("distance"),
                                 (F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * self.percent)
                                 .alias("linked")).distinct(), "distances")


def _regions(points: DataFrame, partitions_of: PartitionsOf | None) -> DataFrame:
    """One row per region and member, for regions of at least two, with the
    region's pivot: the member with the fewest unusual shingles."""
    members = points.select("set_id", F.col("n_shingles").alias("n"),
                            F.posexplode("firsts").alias("at", "region"))
    if partitions_of:
        members = (members.withColumn("partition", F.explode(partitions_of(F.col("n"))))
                   .withColumn("region", F.xxhash64("region", "partition")).drop("partition"))
    order = Window.partitionBy("region").orderBy("at", "set_id")
    first = F.first(F.struct("set_id", "n", "at")).over(order)
    return (members.withColumn("pivot", first).withColumn("place", F.row_number().over(order))
            .withColumn("alone", F.lag("set_id").over(order).isNull() & F.lead("set_id").over(order).isNull())
            .where(~F.col("alone")).drop("alone"))


def _with_groups(regions: DataFrame, labels: DataFrame) -> DataFrame:
    """Members with the ``label`` of their group, and whether it is outside the pivot's."""
    groups = labels.select(F.col("node").alias("set_id"), "label")
    pivots = labels.select(F.col("node").alias("pivot_id"), F.col("label").alias("pivot_label"))
    return (regions.withColumn("pivot_id", F.col("pivot.set_id"))
            .join(groups, "set_id", "left").join(pivots, "pivot_id", "left")
            .withColumn("label", F.coalesce("label", "set_id"))
            .withColumn("outside", F.col("label") != F.coalesce("pivot_label", "pivot_id")))


def _probe_pairs(regions: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs that bring together the groups of crowded regions.

    Edited copies of one text are often linked through each other and not to the
    pivot. Comparing all of them would take pairs by the square of their number.
    So where more than ``PROBES`` members are outside the pivot's group, these are
    first measured against as many typical members; most then are in one group."""
    members = _with_groups(regions, labels)
    crowded = members.where("outside").groupBy("region").agg(F.count(F.lit(1)).alias("n_outside")).where(
        F.col("n_outside") > PROBES).select("region")
    outside = members.where("outside").join(crowded, "region").select("region", "set_id", "n", "at", "label")
    probes = members.where(F.col("place").between(2, PROBES + 1)).select(
        "region", *[F.col(c).alias(f"{c}_") for c in ("set_id", "n", "at", "label")])
    return outside.join(probes, "region").where(
        (F.col("label") != F.col("label_")) & _may_link(percent, F.col("n"), F.col("at"), F.col("n_"), F.col("at_"))
    ).select(F.least("set_id", "set_id_").alias("a"), F.greatest("set_id", "set_id_").alias("b")).distinct()


def _split_again(regions: DataFrame, measured: DataFrame, labels: DataFrame,
                 percent: int, region_size: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """What the pivots left open: pairs to measure, and regions to split again.

    ``regions`` has members with their pivot. Members outside the pivot's group
    are compared with members of other groups inside the window; where more
    than ``region_size`` are outside, one of them becomes the next pivot."""
    known = measured.select(F.col("a").alias("pivot_id"), F.col("b").alias("set_id"), "distance")
    members = _with_groups(regions, labels).join(known, ["pivot_id", "set_id"], "left")
    open_regions = (members.groupBy("region").agg(F.sum(F.col("outside").cast("long")).alias("n_outside"),
                                                  F.min(F.when(F.col("outside"), F.struct("at", "set_id", "n", "label")))
                                                  .alias("next"))
                    .where("n_outside > 0"))
    members = stage(members.where(F.col("set_id") != F.col("pivot_id")).join(open_regions, "region")
                    .select("region", "set_id", "n", "at", "label", "outside", "distance", "n_outside", "next"),
                    "regions", folder)
    small = members.where(F.col("n_outside") <= region_size)
    other = small.select("region", *[F.col(c).alias(f"{c}_") for c in
                                     ("set_id", "n", "at", "label", "outside", "distance")])
    window = F.coalesce(F.abs(F.col("distance") - F.col("distance_")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    near = (small.where("outside").join(other, "region")
            .where((F.col("label") != F.col("label_")) & (~F.col("outside_") | (F.col("set_id") < F.col("set_id_")))
                   & window & _may_link(percent, F.col("n"), F.col("at"), F.col("n_"), F.col("at_")))
            .select(F.col("set_id").alias("a"), F.col("set_id_").alias("b")))
    large = members.where(F.col("n_outside") > region_size).select(
        "region", "set_id", "n", "at", "label",
        F.struct(F.col("next.set_id").alias("set_id"), F.col("next.n").alias("n"),
                 F.col("next.at").alias("at")).alias("pivot"), F.col("next.label").alias("pivot_label"))
    again = large.where(F.col("label") != F.col("pivot_label"))
    return near.unionByName(_pivot_pairs(again, percent)), large.drop("label", "pivot_label")


def _pivot_pairs(regions: DataFrame, percent: int) -> DataFrame:
    return regions.where((F.col("set_id") != F.col("pivot.set_id")) & _may_link(
        percent, F.col("n"), F.col("at"), F.col("pivot.n"), F.col("pivot.at"))).select(
            F.col("pivot.set_id").alias("a"), F.col("set_id").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = 5, percent: int = 80, region_size: int = 5000,
                          sets_of: SetsOf | None = None, partitions_of: PartitionsOf | None = None) -> DataFrame:
    """Group documents whose shingle sets are near, directly or through others.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct
    ``size``-word shingles of the lower-cased text) and ``component_id``, the
    smallest id in its group. Two documents are linked when 100 * shared >=
    ``percent`` * union. A text of fewer than ``size`` words is one shingle; a
    null or wordless text has none and stays alone. Rows that repeat an id are
    each grouped by their own text; a null id joins a group but never names it.
    Other columns of ``docs`` are not read. ``sets_of`` compares other sets
    than word shingles. With ``partitions_of``, only sets that share a partition
    meet, so it must bring all sets together whose sizes allow a link.
    """
    sets_of = sets_of or partial(word_shingles, size=size)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_key"))
    sketch = _frequency_sketch(texts, sets_of)
    id_type = texts.schema["id"].dataType.simpleString()
    described = stage(texts.mapInArrow(
        _describe_sets(sets_of, percent, sketch),
        f"id {id_type}, text_key long, n_shingles long, set_id long, firsts array<long>"), "described")
    with scratch(docs.sparkSession, "groups") as folder:
        points = stage(described.where("set_id IS NOT NULL").groupBy("set_id", "n_shingles")
                       .agg(F.min(F.struct("id", "text_key")).alias("example"), F.first("firsts").alias("firsts")),
                       "points", folder)
        measure = _Measure(texts, points, sets_of, percent)
        regions = stage(_regions(points, partitions_of), "regions", folder)
        measured = measure(_pivot_pairs(regions, percent))
        links = measured.where("linked").select("a", "b")
        labels = components(links, "a", "b")
        probes = stage(_probe_pairs(regions, labels, percent), "probes", folder)
        if not probes.isEmpty():
            links = links.unionByName(measure(probes).where("linked").select("a", "b"))
            labels = components(links, "a", "b")
        while not regions.isEmpty():
            pairs, regions = _split_again(regions, measured, labels, percent, region_size, folder)
            measured = measure(pairs)
            links = links.unionByName(measured.where("linked").select("a", "b"))
            labels = components(links, "a", "b")
    labels = labels.select(F.col("node").alias("set_id"), "label")
    # Names are found per set and then given to its documents, of which a set
    # can have any number.
    sets = described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("smallest"))
    grouped = stage(sets.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")), "grouped")
    names = grouped.groupBy("label").agg(F.min("smallest").alias("name"))
    named = stage(join_heavy(grouped.select("set_id", "label"), names, ["label"]).select("set_id", "name"), "named")
    return join_heavy(described.select("id", "n_shingles", "set_id"), named, ["set_id"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("name"))
        .alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: four-word shingles, Jaccard 0.85 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
