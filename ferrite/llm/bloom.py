"""A Bloom filter held as a small table, built and read with column expressions.

The filter is kept as rows ``(word, bits)`` of 64 bits each, words without a set
bit left out: ``2 ** log2_bits / 64`` rows at most. ``log2_bits_for`` sizes it by
the number of keys, so it tells as much about a billion keys as about a
thousand. Up to ``BROADCAST_LOG2`` bits it is copied to every task. A larger one
is joined by word instead, which shuffles the rows it is asked about, so only
narrow rows should be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrite.llm.common import free_name

#: 2 ** 26 bits: at most 1,048,576 rows of 16 bytes.
LOG2_BITS = 26
#: At most 4,194,304 rows.
BROADCAST_LOG2 = 28
#: Bits for each key, which let about one in 70 pass that wasn't put in.
BITS_PER_KEY = 16
#: Positions that one key sets.
PROBES = 2


def log2_bits_for(keys: int) -> int:
    """The size of a filter for so many keys."""
    return min(62, max(16, (max(keys, 1) * BITS_PER_KEY - 1).bit_length()))


def positions(key: Column, log2_bits: int = LOG2_BITS) -> list[Column]:
    """The bit positions of a key, from independent hashes of it."""
    return [F.shiftrightunsigned(F.xxhash64(key, F.lit(n)), 64 - log2_bits) for n in range(PROBES)]


def repeated_positions(df: DataFrame, key: Column, log2_bits: int = LOG2_BITS) -> DataFrame:
    """First pass: one row ``position`` for each bit that two or more rows set.

    Counts combine inside each task before they are shuffled, and no text
    travels.
    """
    each = df.select(F.explode(F.array(*positions(key, log2_bits))).alias("position"))
    return each.groupBy("position").count().where("count > 1").select("position")


def as_words(bit_positions: DataFrame) -> DataFrame:
    """Pack rows ``position`` into the filter's 64-bit words."""
    bit = F.expr("shiftleft(1L, cast(position & 63 as int))")
    return bit_positions.groupBy(F.shiftright("position", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def of_keys(df: DataFrame, key: Column, log2_bits: int = LOG2_BITS) -> DataFrame:
    """The filter of all keys in ``df``."""
    return as_words(df.select(F.explode(F.array(*positions(key, log2_bits))).alias("position")))


def with_membership(df: DataFrame, words: DataFrame, key: Column, name: str, log2_bits: int = LOG2_BITS) -> DataFrame:
    """Second pass: add boolean ``name``, false only where the key is surely not in the filter."""
    columns = df.columns
    found = F.lit(True)
    for n, position in enumerate(positions(key, log2_bits)):
        word, bits, at = (free_name(df, f"{name}_{part}{n}") for part in ("word", "bits", "at"))
        table = words.select(F.col("word").alias(word), F.col("bits").alias(bits))
        table = F.broadcast(table) if log2_bits <= BROADCAST_LOG2 else table
        df = df.withColumn(at, position).join(table, F.shiftright(at, 6) == F.col(word), "left")
        found = found & F.coalesce(F.expr(f"getbit(`{bits}`, cast(`{at}` & 63 as int)) = 1"), F.lit(False))
    return df.select(*[F.col(f"`{c}`") for c in columns], found.alias(name))


def without_keys(df: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in the one-column frame ``dropped``.

    Only rows that the filter takes for possibly dropped are shuffled and
    checked exactly; the rest pass straight through. Rows with a NULL key
    stay.
    """
    mark = free_name(df, "possibly_dropped")
    name = f"`{key}`"
    marked = with_membership(df, of_keys(dropped, F.col(name)), F.col(name), mark)
    checked = marked.where(F.col(mark)).join(dropped.select(name), key, "left_anti")
    return marked.where(~F.col(mark)).unionByName(checked.select(*[F.col(f"`{c}`") for c in marked.columns])).drop(mark)
