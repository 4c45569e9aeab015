"""Tokens per document, counted without keeping any ids.

A byte-level tokenizer first splits a text into pre-tokens and encodes each on
its own, so a document's count is the sum over its pre-tokens of how often
each occurs times the pieces it has. One reading of the table gives the
frequencies: for each run of documents, its distinct pre-tokens with the
documents that hold them. Every distinct pre-token is then encoded once for the
whole table and joined to its frequencies, and only sums travel back to the
documents.

Pre-tokens that very many documents hold would meet in one task. Few can do so,
so their piece counts are copied to every task and their frequencies stay where
they are. All others are shuffled and sorted by pre-token.

Counts equal those of the ``tokenizers`` library for whole texts without
added special tokens, truncation or padding; strings of special tokens inside
a text are read as the library does by default. NULL text counts as empty and
has 0 tokens. Repeated ids keep a row each. An empty table gives an empty
result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from ferrite.llm.common import runs
from ferrite.session import work_dir

#: How byte-level tokenizers split a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that may lie inside a run of white space taken as one pre-token.
INNER_SPACE = r"[\p{Z}\t-\r\x{85}] ([\p{Z}\t-\r\x{85}]|\z)"
#: A pre-token is common if it is in this many documents for each byte of all texts. A document that holds it has at
#: least its length, so all common pre-tokens together are no longer than one through this: ten million bytes.
COMMON_SHARE = 1e-7
#: Runs that hold a pre-token in fewer documents don't count towards that.
COMMON_DOCUMENTS = 8
#: Text tallied as one run.
RUN_BYTES = 8 << 20
#: Frequencies summed at once.
SUM_BYTES = 4 << 20


class PieceCounter:
    """Counts the tokens of single pre-tokens; one per Python process and file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex"):
            raise ValueError("the tokenizer must split texts as byte-level tokenizers do, without a normaliser or a leading space")
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = frozenset(special)
        self.special_pattern = re.compile("|".join(f"({re.escape(s)})" for s in special) or r"(?!)")

    def pieces(self, pre_tokens: list[str]) -> np.ndarray:
        """Tokens in each pre-token."""
        return np.fromiter(map(len, self.tokenizer.encode_batch(pre_tokens, add_special_tokens=False)), np.int64, len(pre_tokens))

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text, special tokens among them."""
        parts = filter(None, self.special_pattern.split(text)) if self.special else [text]
        return [p for part in parts for p in ([part] if part in self.special else PRE_TOKEN.findall(part))]


@lru_cache(maxsize=4)
def piece_counter(path: str) -> PieceCounter:
    """The counter for a file, loaded once per process."""
    return PieceCounter(path)


def _spaced(counter: PieceCounter, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts as chunks, cut where a pre-token surely starts: the distinct chunks, then each one's number and text.

    A pre-token starts at every space, unless white space stands on both sides
    of it. Texts with such spaces or with special tokens come as their
    pre-tokens instead.
    """
    odd = np.asarray(pc.match_substring(texts, "  ")) | np.asarray(pc.match_substring_regex(texts, INNER_SPACE))
    for special in counter.special:
        odd = odd | np.asarray(pc.match_substring(texts, special))
    cut = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
    numbered = cut.values.dictionary_encode()
    number = numbered.indices.to_numpy().astype(np.int64) * 2
    offsets = np.asarray(cut.offsets)
    number[offsets[:-1]] += 1  # the first chunk of a text has no space before it
    used = np.flatnonzero(np.bincount(number))
    words = numbered.dictionary.to_pylist()
    chunks = [words[n >> 1] if n & 1 else " " + words[n >> 1] for n in used.tolist()]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    number = np.searchsorted(used, number)

    rest = {int(n): counter.split(texts[int(n)].as_py()) for n in np.flatnonzero(odd)}
    codes: dict[str, int] = {}
    more = np.fromiter((codes.setdefault(c, len(codes)) for c in chain.from_iterable(rest.values())), np.int64)
    more_text = np.repeat(np.fromiter(rest, np.int64, len(rest)), [len(r) for r in rest.values()])
    return chunks + list(codes), np.concatenate([number, more + len(chunks)]), np.concatenate([text, more_text]).astype(np.int64)


def tally(counter: PieceCounter, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """How often each pre-token occurs in each text: the distinct pre-tokens, then (pre-token, text, times)."""
    chunks, chunk, text = _spaced(counter, texts)
    split = [[c] if c in counter.special or c.removeprefix(" ").isalpha() else PRE_TOKEN.findall(c) for c in chunks]
    pre_tokens: dict[str, int] = {}
    parts = np.fromiter((pre_tokens.setdefault(p, len(pre_tokens)) for p in chain.from_iterable(split)), np.int64)
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    # Write out the parts of every chunk: the place of its first part, then those after it.
    times = sizes[chunk]
    inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    part = parts[np.repeat((np.cumsum(sizes) - sizes)[chunk], times) + inside]
    pairs, often = np.unique(part * len(texts) + np.repeat(text, times), return_counts=True)
    return list(pre_tokens), pairs // len(texts), pairs % len(texts), often


#: What one reading of the table gives: a row for each document, and a row for each pre-token of a run. ``places``
#: holds pairs of 32-bit integers: a document's place after ``row``, and how often it has the pre-token.
TALLIED = ["row", "doc_id", "n_bytes", "pre_token", "places"]


def _packed(place: np.ndarray, times: np.ndarray, ends: np.ndarray) -> pa.Array:
    pairs = np.stack([place, times], axis=1).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 8).astype(np.int32)), pa.py_buffer(pairs)])


def _tallies(path: str):
    def run(counter: PieceCounter, rows: np.ndarray, ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        sizes = pc.binary_length(texts).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(rows), ids, sizes, pa.nulls(len(rows), pa.string()), pa.nulls(len(rows), pa.binary())], TALLIED)
        pre_tokens, code, text, often = tally(counter, texts)
        ends = np.searchsorted(code, np.arange(len(pre_tokens) + 1))
        none = [pa.nulls(len(pre_tokens), kind) for kind in (ids.type, pa.int64())]
        first = pa.array(np.full(len(pre_tokens), rows[0]))
        found = [first, *none, pa.array(pre_tokens, pa.string()), _packed(rows[text] - rows[0], often, ends)]
        yield pa.RecordBatch.from_arrays(found, TALLIED).sort_by("pre_token")  # sorted, they take less room

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(path)
        for batch in batches:
            rows, ids, texts = batch.column(0).to_numpy(), batch.column(1), pc.fill_null(batch.column(2), "")
            for start, length in runs(texts, RUN_BYTES):
                yield from run(counter, rows[start : start + length], ids.slice(start, length), texts.slice(start, length))

    return tallied


def _encoded(path: str):
    """Adds ``pieces`` to distinct pre-tokens."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = piece_counter(path).pieces(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pieces)], ["common", "pieces"])

    return encoded


def _document_sums(first: pa.Array, places: pa.Array, pieces: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Tokens by document, from the places of pre-tokens and the pieces each has."""
    for start, length in runs(places, SUM_BYTES):
        part = places.slice(start, length)
        lengths = np.asarray(pc.binary_length(part)) // 8
        place, times = np.frombuffer(b"".join(part.to_pylist()), np.int32).reshape(-1, 2).T
        rows = np.repeat(first.slice(start, length).to_numpy(), lengths) + place
        distinct, at = np.unique(rows, return_inverse=True)
        sums = np.bincount(at, weights=times * np.repeat(pieces[start : start + length], lengths), minlength=len(distinct))
        yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.int64()), pa.array(sums.astype(np.int64))], ["row", "tokens"])


def _sums_of_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _document_sums(batch.column(0), batch.column(1), batch.column(2).to_numpy())


def _sums_of_sorted(path: str):
    """Rows of one pre-token follow each other, so only the last batch's counts need to be remembered."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            distinct = names.dictionary.to_pylist()
            new = [name for name in distinct if name not in known]
            known |= zip(new, piece_counter(path).pieces(new).tolist())
            known = {name: known[name] for name in distinct}
            pieces = np.fromiter(known.values(), np.int64, len(known))
            yield from _document_sums(batch.column(0), batch.column(2), pieces[names.indices.to_numpy()])

    return counted


def common_pre_tokens(found: DataFrame, all_bytes: int) -> DataFrame:
    """The pre-tokens, as ``common``, that are in at least ``COMMON_SHARE`` documents for each of ``all_bytes``."""
    held = found.select("pre_token", F.expr("octet_length(places) div 8").alias("documents")).where(F.col("documents") >= COMMON_DOCUMENTS)
    totals = held.groupBy("pre_token").agg(F.sum("documents").alias("documents"))
    return totals.where(F.col("documents") >= all_bytes * COMMON_SHARE).select(F.col("pre_token").alias("common"))


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens``.

    ``n_bytes`` is the text's length in UTF-8. Row numbers tell documents
    apart. The table is read once, and its numbered rows and pre-tokens are
    written under ``spark.checkpoint.dir`` before they are joined, so a number
    means the same document even if a task runs again or the input comes in
    another order.
    """
    spark = docs.sparkSession
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    kinds = [LongType(), numbered.schema["doc_id"].dataType, LongType(), StringType(), BinaryType()]
    kind = StructType([StructField(name, of) for name, of in zip(TALLIED, kinds)])
    path = work_dir(spark, "token-counts")
    numbered.mapInArrow(_tallies(tokenizer_path), kind).write.option("compression", "zstd").parquet(path)
    written = spark.read.schema(kind).parquet(path)
    documents = written.where("pre_token is null").select("row", "doc_id", "n_bytes")
    found = written.where("pre_token is not null").select("row", "pre_token", "places")

    common = common_pre_tokens(found, documents.agg(F.sum("n_bytes")).first()[0] or 0)
    encoded = F.broadcast(common.mapInArrow(_encoded(tokenizer_path), "common string, pieces long").checkpoint())
    is_common = F.col("pre_token") == F.col("common")
    sums = "row long, tokens long"
    in_place = found.join(encoded, is_common).select("row", "places", "pieces").mapInArrow(_sums_of_common, sums)
    others = found.join(encoded, is_common, "left_anti").repartition("pre_token").sortWithinPartitions("pre_token")
    tokens = in_place.unionByName(others.mapInArrow(_sums_of_sorted(tokenizer_path), sums))
    return documents.unionByName(tokens, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("n_tokens")
    ).drop("row")
