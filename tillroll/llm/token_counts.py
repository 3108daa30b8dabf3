"""Token counts of whole corpora without encoding every text.

A tokenizer that drops white space splits a text into words first and never
merges across them, so a text's token count is the sum over its words. Each
distinct word of the corpus is encoded once; documents only contribute word
frequencies, and no token ids are kept.

Words that make up a fixed share of the corpus are few by definition, so their
counts travel with the tasks; the frequencies of all other words are joined to
the table of counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.staging import stage
from tillroll.llm.words import slices, split_words

#: A word is common if it is at least one in this many words of the corpus, so
#: there are at most this many common words.
COMMON_ONE_IN = 1 << 20


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), table=None)
            hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            start, stop = words.start[first], words.start[first] + words.length[first]
            text = [words.data[a:b].decode() for a, b in zip(start.tolist(), stop.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(text, pa.string()), pa.array(n)],
                ["hash", "word", "n"])


def _encode(tokenizer_json: str) -> Callable:
    """Number of tokens of each distinct word."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch.column("word").to_pylist(),
                                                  add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), pa.array([len(e) for e in encoded], pa.int64()),
                 batch.column("n")], ["hash", "tokens", "n"])
    return encode


def _frequencies(common: np.ndarray, tokens: np.ndarray) -> Callable:
    """Per document one row with its size and the tokens of its common words,
    and one row for each other distinct word with its frequency."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), table=None)
                count = part.num_rows
                owner = np.repeat(np.arange(count), words.count())
                at = np.minimum(np.searchsorted(common, words.hashes), len(common) - 1)
                known = common[at] == words.hashes
                sums = np.bincount(owner[known], weights=tokens[at[known]], minlength=count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(count) + row), part.column("id"), part.column("n_bytes"),
                     pa.nulls(count, pa.int64()), pa.array(sums.astype(np.int64))],
                    ["row", "id", "n_bytes", "hash", "n"])
                owner, rare = owner[~known], words.hashes[~known]
                order = np.lexsort((rare, owner))
                owner, rare = owner[order], rare[order]
                new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (rare[1:] != rare[:-1])][:len(rare)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner[new] + row), pa.nulls(len(new), part.column("id").type),
                     pa.nulls(len(new), pa.int64()), pa.array(rare[new].view(np.int64)),
                     pa.array(np.diff(np.append(new, len(rare))))],
                    ["row", "id", "n_bytes", "hash", "n"])
                row += count
    return frequencies


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for each row of ``docs``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose
    pre-tokenizer drops white space. Counts are those of the library without
    added special tokens, truncation or padding; special strings inside a text
    count as the library takes them by default. A null text counts as empty;
    repeated rows and ids are counted row by row; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    vocabulary = (texts.select("text").mapInArrow(_distinct_words, "hash long, word string, n long")
                  .groupBy("hash", "word").agg(F.sum("n").alias("n")))
    words = stage(vocabulary.mapInArrow(_encode(tokenizer_json), "hash long, tokens long, n long"), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") * COMMON_ONE_IN >= total).select("hash", "tokens").toPandas()
    hashes = common["hash"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    # One unused entry keeps the lookup simple when there are no common words.
    table = np.append(hashes[order], np.uint64(2 ** 64 - 1))
    tokens = np.append(common["tokens"].to_numpy(dtype=np.int64)[order], 0)
    id_type = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(_frequencies(table, tokens),
                            f"row long, id {id_type}, n_bytes long, hash long, n long")
    # Rows without a word are spread by their own number, and match nothing.
    rows = rows.withColumn("spread", F.coalesce("hash", F.xxhash64("row")))
    joined = rows.join(words.select(F.col("hash").alias("spread"), "tokens"), "spread", "left")
    counted = F.col("n") * F.when(F.col("hash").isNull(), 1).otherwise(F.col("tokens"))
    return (joined.groupBy("row").agg(F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"),
                                      F.sum(counted).alias("n_tokens")).drop("row"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                    context: int = 2048) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of ``context``."""
    file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), file.read_text())
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
