"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

A text's fingerprint has a bit set where more than half of its word shingles
have that bit set in their XXH64 hash (seed 42). Two documents are linked
when their fingerprints differ in at most ``max_bits`` bits, and linked
documents form one component.

Links are found by multi-index hashing. A fingerprint is divided into segments,
and a table is keyed by segment and value. Fingerprints within ``max_bits``
have a segment that differs in no more than that segment's share of the bits, so
each fingerprint enumerates the small Hamming ball around every segment's value,
fetches what the table holds there, and verifies complete distances.

Very many near copies of one text can share a segment, and would all pair up
there. Fingerprints that reach such a full entry are linked another way: each
enumerates the ball of half the radius around its whole value. Two that are near
enough meet half way, and those that meet are tied to the smallest one there, so
links grow with the number of fingerprints only.

NULL and wordless texts have fingerprint zero and are linked like any other.
Texts with fewer words than a shingle count as one shingle. A row without an
id gets the component of its fingerprint and is never chosen to name it. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrite.llm import bloom
from ferrite.llm.common import first_per_key
from ferrite.llm.components import connected_components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 2
#: Fingerprints under one table entry above which they don't pair up.
FULL = 256
#: Shingles hashed at a time, which bounds the memory a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, n, None) for n in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    while part := [digest(s, SEED) for s in islice(shingles, CHUNK)]:
        bits = np.unpackbits(np.frombuffer(b"".join(part), dtype=np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``(doc_id, print)`` per document, the fingerprint as a signed long."""
    def hashed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch), np.uint64, len(batch))
            yield pa.array(prints.view(np.int64))

    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.arrow_udf(hashed, "long")(F.col(f"`{text_col}`")).alias("print"))


def ball(radius: int, width: int = 64) -> dict[int, int]:
    """Masks of up to ``radius`` set bits out of ``width``, with the number of their bits."""
    return {sum(1 << b for b in chosen): n for n in range(radius + 1) for chosen in combinations(range(width), n)}


def _keys(prints: DataFrame, radius: int, segments: int) -> DataFrame:
    """``print, key`` for every segment and each member of the ball around its value; a key holds segment and value."""
    width = 64 // segments
    members = [
        F.struct(F.lit(width * n).alias("shift"), F.lit((n << width) + mask).cast("long").alias("mask"))
        for n in range(segments) for mask in ball(radius, width)
    ]
    value = F.expr(f"shiftrightunsigned(print, shift) & {(1 << width) - 1}L")
    return prints.select("print", F.inline(F.array(*members))).select("print", value.bitwiseXOR(F.col("mask")).alias("key"))


def links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, full: int = FULL) -> DataFrame:
    """Links ``(high, low)`` between distinct fingerprints that connect all within ``max_bits``.

    ``prints`` has one row per distinct fingerprint; ``segments`` is at least 2.
    """
    table, probes = _keys(prints, 0, segments), _keys(prints, max_bits // segments, segments)
    full_keys = table.groupBy("key").count().where(F.col("count") > full).select("key")
    entries = table.join(full_keys, "key", "left_anti").withColumnRenamed("print", "low")
    pairs = probes.withColumnRenamed("print", "high").join(entries, "key").where("high > low")
    close = pairs.where(F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_bits).select("high", "low")
    return close.unionByName(_links_half_way(probes.join(full_keys, "key", "left_semi").select("print").distinct(), max_bits))


def _links_half_way(prints: DataFrame, max_bits: int) -> DataFrame:
    """What :func:`links` gives, by keys of whole fingerprints that hold few fingerprints each.

    For an odd ``max_bits`` one partner comes a bit further than the other, so a
    key's smallest fingerprint is taken among those within the shorter radius.
    """
    near = max_bits // 2
    members = [
        F.struct(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long").alias("mask"), F.lit(n <= near).alias("near"))
        for mask, n in ball(max_bits - near).items()
    ]
    keyed = prints.select("print", F.inline(F.array(*members)))
    keyed = keyed.select("print", "near", F.col("print").bitwiseXOR(F.col("mask")).alias("key"))
    least = F.min(F.when(F.col("near"), F.col("print"))).over(Window.partitionBy("key"))
    met = keyed.withColumn("least", least).where("print <> least")
    close = met.where(F.bit_count(F.col("print").bitwiseXOR(F.col("least"))) <= max_bits)
    return close.select(F.greatest("print", "least").alias("high"), F.least("print", "least").alias("low"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest id that the document reaches over links, its own included.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = first_per_key(rooted, "root", F.min("first_id").alias("component_id"))
    named = first_per_key(rooted.join(smallest, "root"), "print", F.min("component_id").alias("component_id"))
    shown = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(named, "print").select("doc_id", shown, "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents left when each component keeps the one with its smallest id, columns unchanged.

    Ids are taken to be unique; rows that share one stay or go together, and
    rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).checkpoint()
    return bloom.without_keys(docs, dropped, id_col)
