"""Small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run without spaces, tabs or line breaks (the six ASCII white-space characters).
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """The text column with NULL read as empty."""
    return F.coalesce(F.col(f"`{name}`"), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so (case is ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def first_per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """``df.groupBy(key).agg(...)`` whose result is shuffled anew by a later join on ``key``.

    A join that reuses the partitioning of an aggregate cannot have its
    skewed partitions split by adaptive execution. Grouping by the key
    wrapped in a struct keeps the two apart, so one hot key on the other
    side of the join is spread over many tasks.
    """
    wrapped = free_name(df, "wrapped_key")
    grouped = df.groupBy(F.struct(F.col(key)).alias(wrapped)).agg(*aggregates)
    return grouped.select(F.col(wrapped)[key].alias(key), *[c for c in grouped.columns if c != wrapped])


def runs(texts: pa.Array, most_bytes: int, *beside: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that hold about ``most_bytes`` of text each, one row at least.

    Texts of the same rows in further columns, given as ``beside``, count too.
    """
    sizes = sum(np.asarray(pc.fill_null(pc.binary_length(t), 0), dtype=np.int64) for t in (texts, *beside))
    ends = np.cumsum(sizes) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    return ((a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


#: Bytes as they are, but for A-Z, which become a-z.
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def flat_words(texts: pa.Array, letters: bytes = LOWER_CASE) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts end to end, after the row that each one stands in.

    ``letters`` gives what every byte of the texts is read as, a space where it
    separates words; it may change ASCII characters only. NULL has no words.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    read = bytes(memoryview(data)[ends[0] : ends[-1]]).translate(letters) if data else b""
    lists = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(read)))
    words, rows = lists.flatten(), pc.list_parent_indices(lists)
    found = pc.greater(pc.binary_length(words), 0)
    return rows.filter(found).to_numpy(), words.filter(found)
