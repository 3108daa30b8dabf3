"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its byte 3- and 4-grams, hashed into a
fixed number of rows, followed by a linear softmax. Embeddings and softmax are
trained together by stochastic gradient descent on a bounded sample of labelled
texts. Both are linear, so prediction needs only their product: one small row
of scores per subword, summed over the whole text.

Confidence is calibrated on sampled texts kept out of training: a temperature
makes the scores honest, and the threshold for rejection is set so that only a
given share of known texts falls below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import slices, text_bytes

UNKNOWN = "und"
BUCKET_BITS = 14
_SIZES = (3, 4)
#: ASCII letters in lower case, every other ASCII byte a space; bytes of other
#: scripts and accents as they are.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """``scores[b]`` are the softmax inputs that subword bucket b adds."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def _subwords(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram size: the bucket of each subword, and the bounds of each
    text's subwords. Runs of spaces are skipped."""
    data, bounds = text_bytes(column)
    codes = np.frombuffer(data.translate(_LETTERS), dtype=np.uint8)
    for size in _SIZES:
        count = max(len(codes) - size + 1, 0)
        keep = codes[1:count + 1] != 32
        # No subword runs from one text into the next.
        for k in range(size - 1):
            at = bounds[1:] - 1 - k
            keep[at[(at >= 0) & (at < count)]] = False
        hashed = np.full(count, size, dtype=np.uint32)
        for k in range(size):
            hashed *= np.uint32(0x01000193)
            hashed ^= codes[k:count + k]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        kept = np.append(0, np.cumsum(keep))
        yield (hashed[keep] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), kept[np.minimum(bounds, count)]


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subwords of each text and their shares, for training, in small types."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            found = list(_subwords(part.column("text")))
            buckets, shares = [], []
            for row in range(part.num_rows):
                own = np.concatenate([b[at[row]:at[row + 1]] for b, at in found])
                bucket, n = np.unique(own, return_counts=True)
                buckets.append(bucket)
                shares.append(n / max(n.sum(), 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array([b.astype(np.int16) for b in buckets], pa.list_(pa.int16())),
                 pa.array([x.astype(np.float32) for x in shares], pa.list_(pa.float32()))],
                ["lang", "buckets", "shares"])


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit("  "))


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 2000,
          dimensions: int = 16, epochs: int = 12, rate: float = 20.0, reject_share: float = 0.001,
          seed: int = 7) -> LanguageModel:
    """Fit a model on about ``per_language`` whole texts of each language
    (all, where there are fewer). Rows without text or language are left out;
    without any labelled row the model knows no language."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0, 0.0)
    parts = 1 << 30
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (
        lang, min(parts, per_language * parts // sizes[lang]))]), F.col("lang"))
    sample = (rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share)
              .select("lang", _padded(F.col("text")).alias("text"))
              .mapInArrow(_histograms, "lang string, buckets array<short>, shares array<float>").toArrow())
    sizes = np.array(pa.compute.list_value_length(sample["buckets"]).to_pylist(), dtype=np.int64)
    label = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()], dtype=np.int64)[sizes > 0]
    buckets, shares = (pa.concat_arrays([c.flatten() for c in sample[name].chunks]).to_numpy() if len(sizes)
                       else np.empty(0) for name in ("buckets", "shares"))
    ends = np.cumsum(sizes[sizes > 0])
    texts = [(buckets[end - n:end], shares[end - n:end]) for end, n in zip(ends, sizes[sizes > 0])]
    del sample

    def features(chosen: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(chosen), 1 << BUCKET_BITS), dtype=np.float32)
        for row, text in enumerate(chosen):
            dense[row, texts[text][0]] = texts[text][1]
        return dense

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            if not len(batch):
                continue
            x = features(batch)
            mean = x @ embeddings
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), label[batch]] -= 1
            error *= (1 - epoch / epochs) / len(batch)
            step = mean.T @ error
            # The mean spreads the gradient over many embeddings, so they take
            # the larger steps.
            embeddings -= rate * (x.T @ (error @ weights.T))
            weights -= step
            bias -= 0.1 * error.sum(axis=0)
    scores = embeddings @ weights
    temperature, threshold = 1.0, 0.0
    if len(held):
        raw = np.concatenate([features(part) @ scores for part in np.array_split(held, len(held) // 200 + 1)]) + bias
        truth = label[held]
        temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(
            _softmax(raw / t)[np.arange(len(held)), truth] + 1e-12).sum())
        threshold = float(np.quantile(_softmax(raw / temperature).max(axis=1), reject_share))
    return LanguageModel(languages, scores, bias, float(temperature), threshold)


def _predict(model: LanguageModel) -> Callable:
    names = pa.array([*model.languages, UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                total = np.zeros((part.num_rows, len(model.languages)))
                n = np.zeros(part.num_rows)
                for buckets, at in _subwords(part.column("text")):
                    n += np.diff(at)
                    some = np.flatnonzero(np.diff(at))
                    for k in range(len(model.languages)):
                        if len(some):
                            total[some, k] += np.add.reduceat(model.scores[:, k][buckets], at[some], dtype=np.float64)
                raw = total / np.maximum(n, 1)[:, None] + model.bias
                best = np.full(part.num_rows, len(model.languages))
                score = np.zeros(part.num_rows)
                if model.languages:
                    chance = _softmax(raw / model.temperature)
                    letters = part.column("letters").to_numpy(zero_copy_only=False)
                    best = np.where(letters, chance.argmax(axis=1), best)
                    score = np.where(letters, chance.max(axis=1), 0.0)
                columns = [part.column(c) for c in part.schema.names if c not in ("text", "letters")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, names.take(pa.array(best)), pa.array(score),
                     pa.array((best < len(model.languages)) & (score >= model.threshold))],
                    [*[c for c in part.schema.names if c not in ("text", "letters")],
                     "lang_pred", "score", "accepted"])
    return predict


def _inputs(text_col: str) -> tuple[Column, Column]:
    """What a prediction reads: the text, and whether it has any letter."""
    return (_padded(F.coalesce(text_col, F.lit(""))),
            F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, accepted)`` for each row of ``docs``.

    ``score`` is the calibrated chance of ``lang_pred``. A null text or one
    without any letter is ``und`` with score 0. ``accepted`` is false for those
    and for texts below the model's threshold. Repeated rows are each
    predicted; other columns are not read.
    """
    text, letters = _inputs(text_col)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), letters.alias("letters"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_predict(model), f"id {id_type}, lang_pred string, score double, accepted boolean"
                            ).withColumnRenamed("id", id_col)


def is_known(model: LanguageModel, text_col: str = "text") -> Column:
    """Whether ``identify`` would accept a row's language, as a condition. Only
    the text goes to Python; the other columns stay where they are."""
    predict = _predict(model)

    @F.arrow_udf("boolean")
    def accepted(text: pa.Array, letters: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, letters], ["text", "letters"])
        return pa.concat_arrays([pa.array([], pa.bool_()), *[found.column("accepted") for found in predict([batch])]])

    return accepted(*_inputs(text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that
    are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
