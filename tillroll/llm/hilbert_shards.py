"""Shards whose files can be pruned on several columns at once.

Each metadata column is cut into ranges of about equal row counts. The ranges
of a row are a point on a grid, the Hilbert curve visits neighbouring points one
after another, and shards are equal runs along the curve. So every file covers
a narrow range of each column, and a filter on any of them skips most files.

Ranks along the curve come from row counts per grid point, not from one sorted
partition; a crowded point is cut into parts of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import scratch, stage

#: Bits of all dimensions together: the grid has at most 2**15 points.
GRID_BITS = 15
#: Rows of one grid point that are ranked together.
PART_ROWS = 25_000
#: Neighbours on the curve that are written side by side.
FILE_ROWS = 100_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a grid point with ``bits`` bits per axis."""
    n = len(cells)

    def at(axes: Column, k) -> Column:
        return F.element_at(axes, F.lit(k) + 1)

    def turn(axes: Column, step: Column) -> Column:
        """Undo one of the rotations and reflections of the curve's sub-squares."""
        side = F.call_function("shiftleft", F.lit(1), F.lit(bits - 1) - F.floor(step / n).cast("int"))
        axis = (step % n).cast("int")
        own, low = at(axes, axis), side - 1
        swap = at(axes, 0).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(axes, lambda x, k: F.when(
            own.bitwiseAND(side) != 0, F.when(k == 0, x.bitwiseXOR(low)).otherwise(x)
        ).otherwise(F.when((k == 0) | (k == axis), x.bitwiseXOR(F.when(axis == 0, 0).otherwise(swap))).otherwise(x)))

    axes = F.array(*[c.cast("int") for c in cells])
    if bits > 1:
        axes = F.aggregate(F.sequence(F.lit(0), F.lit(n * (bits - 1) - 1)), axes, turn)
    # Gray code along the axes.
    gray = F.aggregate(axes, F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all")),
                       lambda s, x: F.struct(s["last"].bitwiseXOR(x).alias("last"),
                                             F.concat(s["all"], F.array(s["last"].bitwiseXOR(x))).alias("all")))["all"]

    def flip(gray: Column) -> Column:
        last = F.element_at(gray, -1)
        return F.aggregate(F.sequence(F.lit(1), F.lit(bits)), F.lit(0), lambda t, b: F.when(
            (b < bits) & (F.call_function("getbit", last, b) != 0),
            t.bitwiseXOR(F.call_function("shiftleft", F.lit(1), b) - 1)).otherwise(t))

    def interleave(point: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(n * bits - 1)), F.lit(0).cast("long"), lambda total, k: total * 2
                           + F.call_function("getbit", at(point, (k % n).cast("int")),
                                             F.lit(bits - 1) - F.floor(k / n).cast("int")))
    return _once(_once(gray, lambda g: _once(flip(g), lambda f: F.transform(g, lambda x: x.bitwiseXOR(f)))), interleave)


def _text_bounds(df: DataFrame, name: str, ranges: int) -> list:
    """The last value of each range but the highest, where ``ranges`` ranges of a
    text column hold about equal row counts. Whole values are compared."""
    with scratch(df.sparkSession, "values") as folder:
        # Ids follow the order of the values; written, they stay as they are.
        counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
        values = stage(counts.orderBy("value").withColumn("id", F.monotonically_increasing_id())
                       .withColumn("task", F.shiftright("id", 33)), "values", folder)
        # One row per task of the sort.
        tasks = values.groupBy("task").agg(F.sum("n").alias("rows"))
        before = F.sum("rows").over(Window.orderBy("task")) - F.col("rows")
        tasks = tasks.select("task", before.alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
        own = F.sum("n").over(Window.partitionBy("task").orderBy("id")) - F.col("n")
        found = (values.withColumn("own", own).join(F.broadcast(tasks), "task")
                 .groupBy(F.expr(f"(before + own) * {ranges} div total").alias("range"))
                 .agg(F.max("value").alias("last")).orderBy("range").collect())
    return [row["last"] for row in found[:-1]]


def _grid(df: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """The range number of each column; nulls are in the first range."""
    ranges = 1 << bits
    texts = [c for c in columns if df.schema[c].dataType.typeName() in ("string", "binary")]
    numbers = [c for c in columns if c not in texts]
    bounds = {c: _text_bounds(df, c, ranges) for c in texts}
    if numbers:
        cuts = [i / ranges for i in range(1, ranges)]
        found = df.agg(*[F.percentile_approx(F.col(c).cast("double"), cuts, 10_000) for c in numbers]).first()
        bounds |= {c: sorted(set(own or [])) for c, own in zip(numbers, found)}

    def cell(name: str) -> Column:
        value = F.col(name) if name in texts else F.col(name).cast("double")
        if not bounds[name]:
            return F.lit(0)
        lower = F.array(*[F.lit(b) for b in bounds[name]])
        # The function takes one argument: a second one would be the place in the array.
        return F.when(value.isNull(), 0).otherwise(F.size(F.filter(lower, lambda b: b < value)))

    return [cell(name) for name in columns]


def shard_by_curve(df: DataFrame, columns: list[str], shards: int, id_col: str = "doc_id") -> DataFrame:
    """Give every row a ``shard`` and its ``slot`` there, in curve order of ``columns``.

    Returns ``(row, shard, slot)``: ``row`` is the input row as a struct, so
    its columns may have any names. Shard sizes differ by at most one row and
    slots have no gaps. Rows at the same grid point are ordered by ``id_col``,
    then by a hash of their values; repeated rows each get a slot. Null values
    count as smallest. The result is laid out for writing: neighbours on the
    curve share a partition, in order. The partition at the border of two shards
    can hold rows of both, so write with ``partitionBy("shard")`` for separate files.
    """
    if not 0 < len(columns) <= GRID_BITS:
        raise ValueError(f"give 1 to {GRID_BITS} columns")
    bits = min(8, GRID_BITS // len(columns))
    # Maps have no order and can't be hashed.
    hashed = [F.col(f.name) for f in df.schema if not re.search("map<|variant", f.dataType.simpleString())]
    rows = df.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(*hashed).alias("tie"),
                     F.xxhash64(id_col, *columns).alias("spread"), F.array(*_grid(df, columns, bits)).alias("point"))
    # At most one row per grid point, so the curve is worked out for points and not for rows.
    points = rows.groupBy("point").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).withColumn(
        "curve", hilbert_index([F.element_at("point", i + 1) for i in range(len(columns))], bits))
    rows = (rows.join(F.broadcast(points), "point")
            .withColumn("part", F.pmod("spread", "parts")).drop("parts", "point", "spread"))
    # One row per part: few enough for one window, which gives each part its first rank.
    every = Window.orderBy("curve", "part")
    counts = rows.groupBy("curve", "part").agg(F.count("*").alias("n"))
    starts = counts.select("curve", "part", (F.sum("n").over(every) - F.col("n")).alias("start"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    starts = starts.withColumn("near", F.expr(f"start * {shards} div total")).withColumn(
        "stretch", F.expr(f"(start - near * total div {shards}) div {FILE_ROWS}"))
    # Whole rows are shuffled once, to where they will be written. A part lies
    # in one stretch, so it can be ranked there.
    within = Window.partitionBy("near", "stretch", "curve", "part").orderBy("id", "tie")
    return (rows.join(F.broadcast(starts), ["curve", "part"]).repartition("near", "stretch")
            .withColumn("rank", F.col("start") + F.row_number().over(within) - 1)
            .withColumn("shard", F.expr(f"int(rank * {shards} div total)"))
            .withColumn("slot", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}"))
            .select("row", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in shards of equal row counts, along language, source and length."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    slim = docs.select("doc_id", "lang", "source", "n_chars",
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_by_curve(slim, ["lang", "source", "n_chars"], shards).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
