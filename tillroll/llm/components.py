"""Connected components of a link table, by alternating star contraction.

Each pass first ties every node's larger neighbours to the smallest node it
knows, then every node's smaller neighbours to the smallest of them. Chains
shrink exponentially, so a few passes are enough; links and labels stay
distributed tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import stage
from tillroll.operators.heavy_keys import join_heavy


def _summary(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, label)`` for every node that has a link to another one:
    ``label`` is the smallest node of its component, which has no row itself.
    Links to itself and null ends are ignored; repeated links count once."""
    edges = stage(links.where(F.col(left) != F.col(right))
                  .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("label"))
                  .distinct(), "links")
    seen = _summary(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.least(F.min("label"), F.first("node")).alias("least"))
        # Each link from its smaller end. The centre of a large group has many.
        outward = edges.select(F.col("label").alias("node"), F.col("node").alias("label"))
        larger = (join_heavy(outward, least, ["node"])
                  .select(F.col("label").alias("node"), F.col("least").alias("label")))
        lowest = larger.groupBy("node").agg(F.min("label").alias("least"))
        smaller = (larger.join(lowest, "node").where("label != least")
                   .select(F.col("label").alias("node"), F.col("least").alias("label")))
        edges = stage(smaller.unionByName(lowest.withColumnRenamed("least", "label")).distinct(), "links")
        now = _summary(edges)
        if now == seen:
            break
        seen = now
    return edges
