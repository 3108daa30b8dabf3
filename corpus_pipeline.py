"""From raw documents to training shards.

Each stage takes the documents that its predecessor kept and returns documents;
the last adds the shard and the place in it. Every stage's result is written
to the shared work folder and read again; the one before it is then removed.

Documents may lack an id, a text, a language or a source, and rows may repeat.
An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, hilbert_shards, jaccard_join, language, mixing
from tillroll.llm.staging import new_folder, remove, stage


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told. The model learns from the
    labelled documents themselves; without any labels all documents stay."""
    model = language.train(docs)
    return docs.where(language.is_known(model)) if model.languages else docs


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as ``row`` with a ``key`` of its own, as ids can be missing
    or repeated: its id, then its place in the files that it is read from. Keys
    sort by id, missing ones last. Documents from elsewhere are written first."""
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        docs = stage(docs, "documents")
        place = docs.metadataColumn("_metadata")
    return docs.select(F.struct("*").alias("row"), F.struct(
        F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("line")).alias("key"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the
    smallest id, or any if none has an id."""
    keyed = _keyed(docs)
    groups = jaccard_join.near_duplicate_groups(keyed.select("key", "row.text"), id_col="key")
    # The group is named after its smallest key.
    copies = stage(groups.where("key != component_id").select("key"), "copies")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or edited."""
    keyed = _keyed(docs)
    leaks = decontaminate.find_leaks(keyed.select("key", "row.text"), spark.read.parquet(f"{folder}/benchmark.parquet"),
                                     id_col="key")
    return keyed.join(stage(leaks.select("key").distinct(), "leaks"), "key", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of smaller sources, at most twice; none is dropped."""
    return mixing.mix_sources(docs, most_repeats=2).select("row.*")


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Eight shards along language, source and length. The new columns ``shard``
    and ``slot`` get an underscore at the end while the documents have such a column."""
    names = []
    for name in ("shard", "slot"):
        while name in docs.columns:
            name += "_"
        names.append(name)
    found = hilbert_shards.shard_by_curve(docs, ["lang", "source", "n_chars"], 8)
    return found.select("row.*", F.col("shard").alias(names[0]), F.col("slot").alias(names[1]))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, function in STAGES:
        own = new_folder(spark, name.replace(" ", "-"))
        docs = stage(function(spark, docs, folder), "documents", own)
        if before:
            remove(spark, before)
        before = own
    return docs
