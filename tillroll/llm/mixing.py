"""Mix sources to target weights by temperature.

Token shares are raised to an exponent between 0 (all sources equal) and 1 (as
they are). The exponent is found by bisection: the mix must reach a target
entropy, or may repeat no source more than a given number of times. The weights
are then realised exactly: each source is cut into blocks, every pass over it
visits the blocks in another order, and the last pass stops where the source's
token budget ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import stage

#: Documents per block, about; a block is the most that one window sorts.
BLOCK_ROWS = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] from which on ``holds`` is true."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def _entropy(sources: DataFrame, exponent: float) -> float:
    """Entropy in nats of the shares raised to ``exponent``."""
    log = F.log("tokens") * exponent
    total, weighted = sources.agg(F.sum(F.exp(log)), F.sum(F.exp(log) * log)).first()
    return math.log(total) - weighted / total


def temper(sources: DataFrame, most_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """The exponent for a table of sources with their ``tokens``.

    ``most_repeats``: the flattest mix in which, when the largest source is
    read once, no source is read more often than that. ``target_entropy``: the
    mix closest to the original with at least that entropy in nats."""
    if (most_repeats is None) == (target_entropy is None):
        raise ValueError("give either most_repeats or target_entropy")
    some = sources.where("tokens > 0")
    least, most = some.agg(F.min("tokens"), F.max("tokens")).first()
    if least is None:
        return 1.0
    if most_repeats is not None:
        return _bisect(lambda x: (most / least) ** (1 - x) <= most_repeats)
    return 1 - _bisect(lambda x: _entropy(some, 1 - x) >= target_entropy)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                most_repeats: float | None = None, target_entropy: float | None = None,
                budget: int | None = None, seed: int = 1) -> DataFrame:
    """The documents as often as the mix reads them.

    Returns ``(row, source, tokens, epoch, progress)``: ``row`` is the input
    row as a struct, ``tokens`` its words, ``epoch`` the pass over the source
    (from 1) and ``progress`` the place in training order, from 0 to 1; sorting
    by it interleaves the sources by their weights. ``budget`` is the number of
    tokens in all; by default the most-read source's share is such that the
    least-read source is read exactly once, so no document is lost. A null
    source is a source of its own; one without any tokens is read once; repeated
    rows are documents of their own.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("tokens"))
    key = F.xxhash64("source").alias("key")
    sources = stage(rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
                    .select(key, F.col("tokens"), F.ceil(F.col("n") / BLOCK_ROWS).alias("n_blocks")), "sources")
    exponent = temper(sources, most_repeats, target_entropy)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    fit = sources.where("tokens > 0").agg(F.max(F.col("tokens") / weight), F.sum(weight)).first()
    per_weight = (budget / fit[1] if budget is not None else fit[0]) if fit[0] else 1.0
    plan = sources.select("key", "n_blocks", F.col("tokens").alias("source_tokens"), F.when(
        F.col("tokens") > 0, F.round(weight * per_weight / F.col("tokens"), 9)).otherwise(1.0).alias("epochs"))

    placed = (rows.withColumn("key", key).join(plan, "key")
              .withColumn("block", F.pmod(F.xxhash64("id", "tokens", F.lit(seed)), F.col("n_blocks"))))
    blocks = (placed.groupBy("key", "block", "epochs", "source_tokens").agg(F.sum("tokens").alias("block_tokens"))
              .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.greatest(F.ceil("epochs"), F.lit(1)).cast("int")))))
    # One row per block: a new order of the source's blocks for every pass.
    order = Window.partitionBy("key", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    blocks = stage(blocks.withColumn("before", F.sum("block_tokens").over(order) - F.col("block_tokens"))
                   .withColumn("left", F.when(F.col("epoch") > F.col("epochs"),
                                              F.round((F.col("epochs") - F.col("epoch") + 1) * F.col("source_tokens"))
                                              - F.col("before")))
                   .where("left IS NULL OR left > 0")
                   .select("key", "block", "epoch", "before", "block_tokens", "left"), "blocks")

    whole = placed.join(blocks.where("left IS NULL OR left >= block_tokens"), ["key", "block"])
    # Only the block in which a source's budget ends is read in part.
    inside = Window.partitionBy("key", "block", "epoch").orderBy(F.xxhash64("id", "epoch", F.lit(seed)), "id")
    part = (placed.join(blocks.where("left < block_tokens"), ["key", "block"])
            .withColumn("read", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
            .where("read < left").drop("read"))
    random = F.pmod(F.xxhash64("id", "epoch", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    done = (F.col("before") + random * F.least("block_tokens", "left")) / F.greatest("source_tokens", F.lit(1))
    return whole.unionByName(part).select(
        "row", "source", "tokens", "epoch", ((F.col("epoch") - 1 + done) / F.col("epochs")).alias("progress"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Reading plan of all documents: smaller sources up to twice, the largest once."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), most_repeats=2)
    return mixed.select("row.doc_id", "source", "tokens", "epoch", "progress")
