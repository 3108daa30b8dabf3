"""Document fingerprints from spot signatures.

Common words (articles, prepositions, forms of "to be") are spread evenly over
natural prose but rare in menus, lists and tags. Each one is an anchor; the
anchor and the next content words after it form a signature. The set of a
text's signatures is its fingerprint: edits change only the signatures around
them.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.jaccard_join import near_duplicate_groups
from tillroll.llm.words import LETTERS_AND_DIGITS, mix, ngram_hashes, slices, split_words

#: Anchors: the most common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be by for from in is it of on or that the this to was were with
auf das dem den der des die ein eine ist im in mit nicht sich und von war zu
au aux dans de des du elle en est et il la le les ne pas pour que qui sur un une
al como con de del el en es la las lo los no para por que se su un una y
""".split()
#: Content words in a signature.
CHAIN = 2
#: Steps of the allowed length ratio in a partition. About one set in so many
#: is sent to a second partition.
STEPS = 4

_ANCHORS = np.unique(split_words(pa.array([" ".join(COMMON_WORDS)])).hashes)


def signature_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct signatures of each text. A text with words but no
    anchor that is followed by enough content has one signature, of all its words."""
    words = split_words(column, LETTERS_AND_DIGITS)
    at = np.minimum(np.searchsorted(_ANCHORS, words.hashes), len(_ANCHORS) - 1)
    is_anchor = _ANCHORS[at] == words.hashes
    content = words.hashes[~is_anchor]
    chains = ngram_hashes(content, CHAIN)
    anchors = np.flatnonzero(is_anchor)
    # Content words before a position are also the number of the next one.
    before = np.append(0, np.cumsum(~is_anchor))
    text = np.searchsorted(words.first, anchors, side="right") - 1
    complete = before[anchors] + CHAIN <= before[words.first[text + 1]]
    anchors = anchors[complete]
    signatures = mix(words.hashes[anchors] ^ (chains[before[anchors]] << np.uint64(1)))
    bounds = np.searchsorted(anchors, words.first)
    sets = []
    for i, (start, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        own = signatures[start:stop]
        if not len(own):
            whole = words.hashes[words.first[i]:words.first[i + 1]]
            own = ngram_hashes(whole, len(whole)) if len(whole) else own
        sets.append(np.unique(own))
    return sets


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; two empty sets are alike. Sets
    whose lengths alone keep them under ``least`` are not compared: 0."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def _encode(signatures: np.ndarray) -> str:
    """The high halves of all signatures, in order, in base64."""
    return base64.b64encode((signatures >> np.uint64(32)).astype("<u4").tobytes()).decode()


def _fingerprint(text_col: str, others: list[str]) -> Callable:
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 1 << 20):
                own = signature_sets(part.column(text_col))
                added = {f"{text_col}_fingerprint": pa.array(map(_encode, own), pa.string())}
                for other in others:
                    sets = signature_sets(part.column(other))
                    added[f"{other}_fingerprint"] = pa.array(map(_encode, sets), pa.string())
                    added[f"{other}_likeness"] = pa.array(map(likeness, own, sets), pa.float64())
                keep = [c for c in part.schema.names if c not in (text_col, *others)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], *added.values()], [*keep, *added])
    return fingerprint


def fingerprint(df: DataFrame, text_col: str = "text", others: list[str] | None = None) -> DataFrame:
    """Replace ``text_col`` by ``<text_col>_fingerprint``, and each column of
    ``others`` by its fingerprint and its ``_likeness`` (0 to 1) to the text.

    Null and empty texts have an empty fingerprint. Equal texts have equal
    fingerprints. Further columns are kept and must not have the new names.
    """
    others = others or []
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in (text_col, *others)]
    added = [f"`{text_col}_fingerprint` string"] + [
        x for o in others for x in (f"`{o}_fingerprint` string", f"`{o}_likeness` double")]
    return df.mapInArrow(_fingerprint(text_col, others), ", ".join([*kept, *added]))


def length_partitions(length: Column, percent: int) -> Column:
    """The partitions that a set of ``length`` signatures takes part in.

    Two alike sets differ in length by a factor of at most 100 / ``percent``, and
    a partition spans ``STEPS`` such factors. A set belongs to the partition of its
    own length, and is sent to the one below if a set there is long enough to
    reach ``percent`` per cent likeness with it.
    So any two sets that can be alike meet in the partition of the shorter one."""
    span = STEPS * math.log(max(100 / percent, 1.01))

    def partition(n: Column) -> Column:
        return F.floor(F.log(n.cast("double")) / span)

    return F.sequence(partition(F.ceil(length * percent / 100 - F.lit(1e-9))), partition(length))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Groups of documents whose signature sets have at least ``percent`` per
    cent Jaccard likeness, directly or through others: the id, the set's length
    (``n_signatures``) and the smallest id of the group (``component_id``).

    Sets are partitioned by length. Inside a partition only sets that share one
    of their rarest signatures are compared, and only while their lengths and the
    signatures left allow the likeness. Null and wordless texts have no signature
    and stay alone. Rows that repeat an id are each grouped by their own text.
    """
    return near_duplicate_groups(docs, id_col, text_col, percent=percent, sets_of=signature_sets,
                                 partitions_of=lambda n: length_partitions(n, percent)
                                 ).withColumnRenamed("n_shingles", "n_signatures")
