"""Words and word n-grams of whole Arrow text columns, as 64-bit hashes.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``)
after lower-casing A-Z. The column is handled as one byte buffer, so the cost
per word is a few vectorised operations and memory follows the Arrow batch,
whatever the length of a single text. A null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2 ** 64 - 1], dtype=np.uint64)
#: A-Z to a-z.
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Letters and digits in lower case; ASCII punctuation separates words.
LETTERS_AND_DIGITS = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                           for b in range(256))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    values = (values ^ (values >> _SHIFT)) * _MIX_B
    values = (values ^ (values >> _SHIFT)) * _MIX_B
    return values ^ (values >> _SHIFT)


@dataclass(frozen=True)
class Words:
    """The words of a text column in reading order.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``length``
    locate each word in ``data``, the bytes of all texts;
    ``hashes`` holds one 64-bit hash per word.
    """

    data: bytes
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if values is None or not len(column):
        return b"", np.zeros(len(column) + 1, dtype=np.int64)
    data = memoryview(values)[bounds[0]:bounds[-1]].tobytes()
    return data, bounds - bounds[0]


def split_words(column: pa.Array, table: bytes | None = LOWER_CASE) -> Words:
    """Find and hash the words of every text of an Arrow string column, after
    replacing bytes by ``table``; None keeps them as they are."""
    data, bounds = text_bytes(column)
    if table:
        data = data.translate(table)
    space = _SPACE[np.frombuffer(data, dtype=np.uint8)]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:] = ~space
    # A word starts after white space or where its text starts.
    starts = inside[1:] & ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    starts[edges] = inside[1:][edges]
    start = np.flatnonzero(starts)
    ends = np.flatnonzero(space)
    stop = np.append(ends, len(data))[np.searchsorted(ends, start)]
    first = np.searchsorted(start, bounds)
    stop = np.minimum(stop, np.repeat(bounds[1:], np.diff(first)))
    length = stop - start
    return Words(data, start, length, first, _hash_spans(data, start, length))


def _hash_spans(data: bytes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time; only long spans take more steps."""
    # A view with one 64-bit number per byte position; the padding lets the
    # last positions read past the end.
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=data + bytes(8), strides=(1,))
    hashes = length.astype(np.uint64) * _MIX_A
    rows = np.arange(len(start))
    at, left = start, length
    while len(rows):
        part = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        mixed = (hashes[rows] ^ part) * _MIX_A
        hashes[rows] = mixed ^ (mixed >> _SHIFT)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return mix(hashes)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each position on; the result is
    shorter than ``words`` by ``size - 1``."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    hashes = words[:count].copy()
    for k in range(1, size):
        hashes = hashes * _MIX_A + words[k:count + k]
        hashes ^= hashes >> _SHIFT
    return mix(hashes)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text. A text with fewer than
    ``size`` words has its whole sequence as its only shingle; a text without
    words has none."""
    grams = ngram_hashes(words.hashes, size)
    sets = []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - begin >= size:
            values = np.sort(grams[begin:end - size + 1])
            keep = np.ones(len(values), dtype=bool)
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            sets.append(values[keep])
        else:
            sets.append(ngram_hashes(words.hashes[begin:end], end - begin) if end > begin
                        else np.empty(0, dtype=np.uint64))
    return sets


def slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> list[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of text: the
    working arrays stay bounded when a batch holds very long texts. Every row
    is in exactly one slice."""
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0)
    total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(total // limit)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]
