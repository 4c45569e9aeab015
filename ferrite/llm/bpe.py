"""Byte-pair encoding of whole texts over certain cuts, and decoding.

A byte pair that occurs inside no token of the vocabulary can never be merged
across, so the text may be cut there and the fragments encoded on their own.
White space gives such cuts between words when no token holds any; inside a
word the pair table gives more. Each distinct word of a task is encoded once,
as its fragments, and a text's ids are the ids of its words end to end. The
ids equal those of the ``tokenizers`` library for the whole text, without
added special tokens, truncation or padding; strings of special tokens inside
a text are read as the library does by default. Repeated rows are encoded alike,
and an empty table gives an empty result.

The operator takes tokenizers whose words end in a suffix and whose white
space is dropped. NULL text counts as empty and gives no ids. Tokenizer files
are read by path on every executor.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from ferrite.llm.common import runs

#: The end of the Latin letters with lower-case forms of one letter each.
LATIN_END = "\u0250"
#: Distinct words that a task remembers; past it only the latest run's stay.
MEMORY_WORDS = 250_000
#: Text encoded at a time, which bounds the memory a batch takes.
RUN_BYTES = 2 << 20


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(rest)}


class CutEncoder:
    """Encodes words as fragments between certain cuts; one per Python process and file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        pre = json.dumps([spec["normalizer"], spec["pre_tokenizer"]])
        if not self.suffix or '"Removed"' not in pre or model.get("continuing_subword_prefix"):
            raise ValueError("the tokenizer must mark word ends with a suffix and drop white space")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: The same merges for fragments that don't end a word.
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.final = self.tokenizer.model
        letters = byte_letters()
        self.joined: set[tuple[str, str]] = set()
        for token in model["vocab"]:
            token = token.removesuffix(self.suffix)
            if all(c in letters for c in token):
                self.joined.update(zip(token, token[1:]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(f"({re.escape(s)})" for s in self.special) or r"(?!)")
        self.tokens = None if spec.get("decoder") else pa.array([self.tokenizer.id_to_token(n) for n in range(max(self.tokenizer.get_vocab().values()) + 1)])
        self.letters = {b: letter for letter, b in letters.items()}
        self.latin = self._latin_pattern(spec)
        self.parts: dict[str, list[int]] = {}
        self.memory: dict[str, bytes] = {}

    @staticmethod
    def _latin_pattern(spec: dict) -> regex.Pattern | None:
        """The split pattern, if words of Latin letters can be lowered and split without calling the library.

        That holds for normalisers of NFC, white space and lower case, whose
        effect on those letters Python's own functions share.
        """
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        first = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
        same = steps == ["NFC", "Replace", "Lowercase"] and first.get("type") == "Split" and "Regex" in first["pattern"]
        return regex.compile(first["pattern"]["Regex"]) if same else None

    def fragments(self, letters: str) -> list[str]:
        """Cut a word, written in byte letters, wherever no token holds the two bytes side by side."""
        cuts = [n for n in range(1, len(letters)) if (letters[n - 1], letters[n]) not in self.joined]
        return [letters[a:b] for a, b in zip([0, *cuts], [*cuts, len(letters)])]

    def pre_token(self, letters: str) -> list[int]:
        """The ids of one pre-token, fragment by fragment."""
        if (ids := self.parts.get(letters)) is None:
            *inner, last = [letters] if self.joined.issuperset(zip(letters, letters[1:])) else self.fragments(letters)
            ids = [t.id for f in inner for t in self.inner.tokenize(f)] + [t.id for t in self.final.tokenize(last)]
            self.parts[letters] = ids
        return ids

    def pre_tokens(self, text: str) -> list[str]:
        """The pre-tokens of a text without white space or special tokens, in byte letters."""
        if self.latin and max(text) < LATIN_END and is_normalized("NFC", text):
            return [p.encode().decode("latin-1").translate(self.letters) for p in self.latin.findall(text.lower())]
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [letters for letters, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def word(self, text: str) -> bytes:
        """The ids of a text without white space, as 32-bit integers end to end."""
        ids: list[int] = []
        for part in filter(None, self.special_pattern.split(text)) if self.special_pattern.search(text) else [text]:
            ids.extend([self.special[part]] if part in self.special else chain.from_iterable(map(self.pre_token, self.pre_tokens(part))))
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of whole texts."""
        words = pc.ascii_split_whitespace(texts)
        numbered = words.values.dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        self.memory.update({w: self.word(w) if w else b"" for w in distinct if w not in self.memory})
        ids = [self.memory[w] for w in distinct]
        if len(self.memory) > MEMORY_WORDS:
            self.memory = dict(zip(distinct, ids))
            self.parts.clear()
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        # Write out the ids of every word: the place of its first id, then those after it.
        word = numbered.indices.to_numpy()
        times = sizes[word]
        before = np.concatenate([[0], np.cumsum(times)])
        places = np.repeat((np.cumsum(sizes) - sizes)[word] - before[:-1], times) + np.arange(before[-1])
        flat = np.frombuffer(b"".join(ids), np.int32)[places]
        return pa.ListArray.from_arrays(pa.array(before[np.asarray(words.offsets)], pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts that the tokenizer gives for lists of ids.

        A vocabulary without a decoder of its own has its tokens joined by
        spaces, which needs no call per text.
        """
        if self.tokens is None:
            return pa.array([self.tokenizer.decode(i.as_py(), skip_special_tokens=False) for i in ids], pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


@lru_cache(maxsize=4)
def cut_encoder(path: str) -> CutEncoder:
    """The encoder for a file, loaded once per process."""
    return CutEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """One row ``(doc_id, ids)`` per document, ``ids`` an ``array<int>``.

    With ``decoded`` a third column holds the text that the tokenizer gives
    for those ids, special tokens written out. It is made in the same task, so
    ids don't travel to another Python process.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cut_encoder(tokenizer_path)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for start, length in runs(texts, RUN_BYTES):
                ids = encoder.encode(texts.slice(start, length))
                columns = {"doc_id": batch.column(0).slice(start, length), "ids": ids}
                if decoded:
                    columns["decoded"] = encoder.decode(ids)
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(encoded, kind + ", decoded string" * decoded)


def digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of rows ``(doc_id, ids, decoded)``.

    The ids are digested as decimal numbers joined by one space, the decoded
    text as UTF-8.
    """
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
