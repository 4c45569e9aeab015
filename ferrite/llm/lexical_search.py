"""Ranked lexical search: the best documents for each query, exact scores.

Terms are runs of ASCII letters, digits and any characters beyond ASCII, A-Z
read as a-z. A term found ``tf`` times in a document has the impact
``w * ((10^9 * tf) div (1000 * tf + 12 * m))``: ``w`` grows with the term's
rarity among all documents, ``m`` with the document's length against the mean.
A document's score for a query is the sum of the impacts of the query's terms,
each as often as the query says it.

Documents are scanned once into lists of their terms that any query asks for,
and the corpus's statistics are counted from those. To rank them, each
document's impacts are folded into a sketch: terms are hashed to ``SKETCH``
places, and a place holds the largest impact among its terms. Looking up a
query's terms there gives a score that the true one can't exceed, for a whole
block of documents and all queries in one matrix product. Documents are then
scored exactly from the highest such bound downwards, until the next bound is
below the query's k-th best score so far. What is left out can't be among the
best, so the result is exact. Each task hands on at most k documents a query.

Queries are taken in blocks of bounded size, each a scan of its own, so neither
the driver nor a task holds more than a block of them. A NULL text has no terms.
Documents without an id count in the statistics but can't be named in a result.
Queries that repeat, or share an id, are ranked one by one. Without documents
or queries the result is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrite.llm.common import LOWER_CASE, flat_words, runs
from ferrite.session import work_dir

#: Bytes read as part of a term, lower-cased; all others separate terms.
TERM_LETTERS = bytes(LOWER_CASE[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BEST = 20
#: Places of a document's sketch.
SKETCH = 1024
#: A block of queries ends at so many queries or characters.
BLOCK_QUERIES, BLOCK_CHARACTERS = 1000, 1 << 22
#: Documents bounded together, and those scored between two looks at the bound.
BLOCK_DOCUMENTS, STEP = 2048, 64
RUN_BYTES = 8 << 20


def terms(text: str | None) -> list[str]:
    """The terms of one text, in order."""
    return flat_words(pa.array([text], pa.string()), TERM_LETTERS)[1].to_pylist()


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Queries as lists of ``(id, text)``, each list of bounded size."""
    block, size = [], 0
    for query in queries.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).toLocalIterator():
        block.append(tuple(query))
        size += len(query[1] or "")
        if len(block) == BLOCK_QUERIES or size > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def found_terms(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``length`` in terms, and which ``terms`` of the vocabulary it has how many ``times``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            for start, length in runs(batch.column(1), RUN_BYTES):
                rows, words = flat_words(batch.column(1).slice(start, length), TERM_LETTERS)
                numbered = words.dictionary_encode()
                place = pc.fill_null(pc.index_in(numbered.dictionary, known), -1).to_numpy()[numbered.indices.to_numpy()]
                pairs, times = np.unique((rows * len(known) + place)[place >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(length + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(start, length),
                    "length": np.bincount(rows, minlength=length),
                    "terms": pa.ListArray.from_arrays(ends, (pairs % max(len(known), 1)).astype(np.int32)),
                    "times": pa.ListArray.from_arrays(ends, times.astype(np.int32)),
                })

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, length long, terms array<int>, times array<int>")


class Ranking:
    """Ranks blocks of documents for a block of queries, keeping each query's best."""

    def __init__(self, queries: list[Counter], weights: np.ndarray, documents: int, total_length: int, best: int):
        self.weights, self.documents, self.total_length, self.best = weights, documents, total_length, best
        self.terms = [np.fromiter(q.keys(), np.int64, len(q)) for q in queries]
        self.times = [np.fromiter(q.values(), np.int64, len(q)) for q in queries]
        self.lookups = np.zeros((SKETCH, len(queries)))
        for n, (term, times) in enumerate(zip(self.terms, self.times)):
            np.add.at(self.lookups[:, n], term % SKETCH, times)
        self.scores = [np.zeros(0, np.int64) for _ in queries]
        self.ids = [np.zeros(0, np.int64) for _ in queries]

    def add(self, ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Take in a block of documents, whose terms lie between consecutive ``ends``."""
        rows = np.repeat(np.arange(len(ids)), np.diff(ends))
        m = 75 + 25 * lengths * self.documents // self.total_length
        impacts = self.weights[terms] * (10**9 * times // (1000 * times + 12 * m[rows]))
        # Of impacts written to one place the last stays, which is the largest.
        order = np.argsort(impacts, kind="stable")
        sketch = np.zeros((len(ids), SKETCH))
        sketch[rows[order], terms[order] % SKETCH] = impacts[order]
        bounds = sketch @ self.lookups * (1 + 1e-9)
        keys = rows * len(self.weights) + terms
        for query in range(len(self.terms)):
            self._rescore(query, ids, bounds[:, query], keys, impacts)

    def _rescore(self, query: int, ids: np.ndarray, bounds: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> None:
        open_rows = np.flatnonzero(bounds >= max(self._least(query), 1))
        open_rows = open_rows[np.argsort(-bounds[open_rows], kind="stable")]
        for start in range(0, len(open_rows), STEP):
            rows = open_rows[start : start + STEP]
            # An equal score can still win by its id.
            if bounds[rows[0]] < self._least(query):
                break
            wanted = rows[:, None] * len(self.weights) + self.terms[query]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            scores = np.where(keys[at] == wanted, impacts[at], 0) @ self.times[query]
            scores = np.concatenate([self.scores[query], scores])
            named = np.concatenate([self.ids[query], ids[rows]])
            best = np.lexsort((named, -scores))[: self.best]
            best = best[scores[best] > 0]
            self.scores[query], self.ids[query] = scores[best], named[best]

    def _least(self, query: int) -> int:
        """The score that a document must reach to be among the best."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.best else 0


def _ranked_block(found: DataFrame, queries: list[Counter], vocabulary_size: int, best: int) -> DataFrame | None:
    """The best documents of each task: ``query`` (its place in the block), ``doc_id, score``."""
    documents, total = found.agg(F.sum((F.col("length") > 0).cast("long")), F.sum("length")).first()
    if not total:
        return None
    weights = np.full(vocabulary_size, 0, np.int64)
    for term, holders in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries, weights, documents, total, best)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                block = batch.slice(start, BLOCK_DOCUMENTS)
                sizes = pc.list_value_length(block.column("terms")).to_numpy()
                if sizes.sum():
                    ranking.add(
                        block.column("doc_id").to_numpy(), block.column("length").to_numpy(), np.concatenate([[0], np.cumsum(sizes)]),
                        block.column("terms").flatten().to_numpy().astype(np.int64), block.column("times").flatten().to_numpy().astype(np.int64),
                    )
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(queries)), [len(s) for s in ranking.scores]),
            "doc_id": np.concatenate(ranking.ids), "score": np.concatenate(ranking.scores),
        })

    named = found.where("doc_id is not null and size(terms) > 0")
    return named.mapInArrow(ranked, "query long, doc_id long, score long")


def search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", best: int = BEST,
) -> DataFrame:
    """The ``best`` documents for each query with a score above 0: ``query id, rank, doc_id, score``.

    Document ids are whole numbers; of equal scores the smaller id ranks first.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_id_col].dataType.simpleString()
    results = [spark.createDataFrame([], f"id {kind}, rank int, doc_id long, score long")]
    for block in query_blocks(queries, query_id_col, query_text_col):
        asked = [Counter(terms(text)) for _, text in block]
        places = {term: n for n, term in enumerate(sorted(set().union(*asked)))}
        path = work_dir(spark, "found-terms")
        found_terms(docs, list(places), id_col, text_col).write.parquet(path)
        numbered = [Counter({places[t]: times for t, times in q.items()}) for q in asked]
        ranked = _ranked_block(spark.read.parquet(path), numbered, len(places), best)
        if ranked is None:
            continue
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(n, query[0]) for n, query in enumerate(block)], f"query long, id {kind}")
        results.append(top.join(F.broadcast(names), "query").select("id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, results).withColumnRenamed("id", query_id_col)
