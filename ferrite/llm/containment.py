"""Fingerprints of documents that tell how much of one text stands in another.

A fingerprint keeps every word-shingle hash of a text below a fixed fraction of
the hash range. Which hashes are kept doesn't depend on the text they come from,
so a short text's fingerprint is a part of that of any text that holds it, and
the share of common hashes estimates containment however unequal the two are.
For the same reason fingerprints merge: that of a collection is the union of its
documents' fingerprints.

A fingerprint is text: the kept hashes in ascending order, ``DIGITS`` lower-case
hex digits each. A text whose hashes all lie above the bound keeps its smallest
one, so only a text without words has an empty fingerprint. Shingles are five
words in a row, A-Z read as a-z; a text of fewer words is one shingle. NULL
counts as empty. Whole texts are read, in runs of bounded size.

The functions take and return columns, so ids, ties and other columns are the
caller's, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrite.llm.common import flat_words, runs

SHINGLE_WORDS = 5
#: One hash in so many is kept.
KEPT_IN = 4
#: Hex digits of a hash, and the bound below which hashes are kept.
DIGITS = 12
BOUND = (1 << 4 * DIGITS) // KEPT_IN
RUN_BYTES = 2 << 20
_ODD = 0x9E3779B97F4A7C15


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every shingle."""
    rows, words = flat_words(texts)
    numbered = words.dictionary_encode()
    # One text of all distinct words is read and cut much faster than word by word.
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(numbered.dictionary)], numbered.dictionary), " ")[0]
    distinct = np.fromiter(map(xxhash.xxh64_intdigest, joined.as_buffer().to_pybytes().split(b" ")), np.uint64) if len(rows) else None
    hashes = distinct[numbered.indices.to_numpy()] if len(rows) else np.zeros(0, np.uint64)
    mixed = np.zeros(len(rows), np.uint64)
    whole = np.ones(len(rows), bool)
    for n in range(size):
        inside = np.zeros(len(rows), bool)
        inside[: max(len(rows) - n, 0)] = rows[n:] == rows[: max(len(rows) - n, 0)]
        ahead = np.zeros(len(rows), np.uint64)
        ahead[: max(len(rows) - n, 0)] = hashes[n:]
        mixed = mixed * np.uint64(_ODD) + np.where(inside, ahead, np.uint64(0))
        whole = inside
    first = np.ones(len(rows), bool)
    first[1:] = rows[1:] != rows[:-1]
    # Places with a full shingle ahead, and the start of texts that are too short for one.
    used = whole | first
    mixed = mixed[used]
    for _ in range(2):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_ODD)
    return rows[used], mixed >> np.uint64(64 - 4 * DIGITS)


def _kept(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes below the bound by row, in order; a row without any keeps its smallest."""
    low = hashes < BOUND
    bare = ~np.isin(rows, rows[low])
    order = np.lexsort((hashes[bare], rows[bare]))
    least = np.unique(rows[bare][order], return_index=True)[1]
    rows = np.concatenate([rows[low], rows[bare][order][least]])
    hashes = np.concatenate([hashes[low], hashes[bare][order][least]])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _written(rows: np.ndarray, hashes: np.ndarray, count: int) -> pa.Array:
    """Fingerprints of ``count`` rows as text."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=count))]).astype(np.int32)
    digits = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - DIGITS // 2 :].tobytes().hex().encode()
    return pa.StringArray.from_buffers(count, pa.py_buffer(ends * np.int32(DIGITS)), pa.py_buffer(digits))


def _read(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of everything that fingerprints hold."""
    prints = pc.fill_null(prints.cast(pa.string()), "")
    sizes = pc.binary_length(prints).to_numpy(zero_copy_only=False) // DIGITS
    held = np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), np.uint8).reshape(-1, DIGITS // 2)
    padded = np.zeros((len(held), 8), np.uint8)
    padded[:, 8 - DIGITS // 2 :] = held
    return np.repeat(np.arange(len(prints)), sizes), padded.view(">u8").ravel().astype(np.uint64)


def _of_run(columns: list[pa.Array], shingle_words: int) -> list[pa.Array]:
    """The fingerprints of equally long columns; texts that they or their rows share are read once."""
    run = pa.concat_arrays([pc.fill_null(c, "") for c in columns]).dictionary_encode()
    prints = _written(*_kept(*_shingles(run.dictionary, shingle_words)), len(run.dictionary)).take(run.indices)
    return [prints.slice(n * len(columns[0]), len(columns[0])) for n in range(len(columns))]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column."""
    def made(texts: pa.Array) -> pa.Array:
        parts = [_of_run([texts.slice(a, n)], shingle_words)[0] for a, n in runs(texts, RUN_BYTES)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return F.arrow_udf(made, "string")(text)


def compared(text: Column, *others: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A text column against others of the same rows: ``struct<prints, likeness>``.

    ``prints`` holds the fingerprints of all columns in order, ``likeness``
    that of the first to each of the others.
    """
    def made(*columns: pa.Array) -> pa.Array:
        parts = []
        for start, count in runs(columns[0], RUN_BYTES, *columns[1:]):
            prints = _of_run([c.slice(start, count) for c in columns], shingle_words)
            parts.append(pa.StructArray.from_arrays([_side_by_side(prints), _side_by_side([likenesses(prints[0], p) for p in prints[1:]])], fields=fields))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    fields = [pa.field("prints", pa.list_(pa.string())), pa.field("likeness", pa.list_(pa.float64()))]
    return F.arrow_udf(made, "struct<prints: array<string>, likeness: array<double>>")(text, *others)


def _side_by_side(columns: list[pa.Array]) -> pa.ListArray:
    """One list a row, of what the columns hold there."""
    places = np.arange(len(columns) * len(columns[0])).reshape(len(columns), -1).T.ravel()
    offsets = np.arange(len(columns[0]) + 1, dtype=np.int32) * len(columns)
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(columns).take(pa.array(places)))


def merged(one: Column, other: Column) -> Column:
    """The fingerprint of two texts or collections together, from theirs."""
    def made(one: pa.Array, other: pa.Array) -> pa.Array:
        (rows, hashes), (more_rows, more) = _read(one), _read(other)
        return _written(*_kept(np.concatenate([rows, more_rows]), np.concatenate([hashes, more])), len(one))

    return F.arrow_udf(made, "string")(one, other)


def likenesses(one: pa.Array, other: pa.Array) -> pa.Array:
    """For each pair of fingerprints the part of the smaller that is in the larger, 0 to 1."""
    (rows, hashes), (more_rows, more), count = _read(one), _read(other), len(one)
    both_rows, both = np.concatenate([rows, more_rows]), np.concatenate([hashes, more])
    order = np.lexsort((both, both_rows))
    both_rows, both = both_rows[order], both[order]
    same = (both_rows[1:] == both_rows[:-1]) & (both[1:] == both[:-1])
    smaller = np.minimum(np.bincount(rows, minlength=count), np.bincount(more_rows, minlength=count))
    common = np.bincount(both_rows[1:][same], minlength=count)
    # Texts without words are alike to each other and to nothing else.
    return pa.array(np.where(smaller > 0, common / np.maximum(smaller, 1), pc.equal(pc.fill_null(one, ""), pc.fill_null(other, "")).to_numpy(zero_copy_only=False)))


def likeness(one: Column, other: Column) -> Column:
    """How much of the text with the smaller fingerprint stands in the other, from 0 to 1."""
    return F.arrow_udf(likenesses, "double")(one, other)
