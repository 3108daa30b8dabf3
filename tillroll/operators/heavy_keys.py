"""Joins where a few keys hold a large share of the rows.

A shuffled join sends all rows of a key to one task. Adaptive execution splits
such a task only once it holds hundreds of megabytes; narrow rows that cost a
lot of work stay together. Here the heavy keys are counted first, and only they
are cut into pieces: the left rows are dealt over the pieces, and the right
rows of the key are repeated for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it holds more than one row in so many. There are fewer
#: heavy keys than this, so their list is small at any scale.
ONE_IN = 1000
_PIECE, _PIECES = "__piece", "__pieces"


def join_heavy(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` (inner, left, left_semi or left_anti) where keys may be
    frequent on the left. ``left`` is read twice more to count, so it should be
    a written table. Rows and columns are those of the plain join."""
    keys = list(keys)
    present = F.lit(True)
    for key in keys:
        present = present & F.col(key).isNotNull()
    least = left.count() // ONE_IN + 1
    heavy = (left.where(present).groupBy(*keys).agg(F.count("*").alias(_PIECES)).where(F.col(_PIECES) > least)
             .select(*keys, F.ceil(F.col(_PIECES) / least).cast("int").alias(_PIECES)).collect())
    if not heavy and how in ("inner", "left_semi"):
        return left.join(right, keys, how)
    schema = left.select(*keys, F.lit(0).alias(_PIECES)).schema
    pieces = F.broadcast(left.sparkSession.createDataFrame(heavy, schema))
    # The piece follows from the row itself, so a repeated task deals its rows
    # alike. NULL keys match nothing; they only have to be spread.
    dealt = (left.join(pieces, keys, "left")
             .withColumn(_PIECE, F.pmod(F.xxhash64(*left.columns), F.when(present, F.coalesce(_PIECES, F.lit(1)))
                                        .otherwise(ONE_IN)).cast("int")).drop(_PIECES))
    repeated = (right.join(pieces, keys, "left")
                .withColumn(_PIECE, F.explode(F.sequence(F.lit(0), F.coalesce(_PIECES, F.lit(1)) - 1))).drop(_PIECES))
    return dealt.join(repeated, [*keys, _PIECE], how).drop(_PIECE)
