"""Exact deduplication: documents with equal texts, one of each group kept.

Two passes find the repeats. The first counts the Bloom-filter positions of
every text digest and keeps those that were set twice or more. The second
tests each document against that filter: a document whose positions were not
all repeated has a text of its own and passes straight through; only the
others are shuffled and compared by their full SHA-256 digests.

The filter's size follows the number of documents. ``drop_repeats`` carries whole
rows past it, so there it is no larger than what can be copied to every task:
beyond some 17 million documents more and more unique ones are shuffled too. That
costs time and changes no result.

Of equal texts the document with the largest id stays. NULL text counts as
empty, so all NULL and empty texts form one group. Rows without an id lose
to any row with one. Rows that repeat both id and text count in the group's
size, and one of them is kept. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrite.llm import bloom
from ferrite.llm.common import first_per_key, free_name, text_or_empty


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", log2_bits: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id of the row that stays for this text. The texts are
    read once; their digests are written under ``spark.checkpoint.dir`` and
    everything after works on those.
    """
    digests = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.sha2(text_or_empty(text_col), 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    log2_bits = log2_bits or bloom.log2_bits_for(digests.count())
    repeated = bloom.as_words(bloom.repeated_positions(digests, F.col("text_sha256"), log2_bits))
    marked = bloom.with_membership(digests, repeated, F.col("text_sha256"), "possible", log2_bits)
    shuffled = marked.where("possible")
    groups = first_per_key(shuffled, "text_sha256", F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size"))
    alone = marked.where("not possible").withColumns({"stays": F.struct("doc_id", "row"), "group_size": F.lit(1).cast("long")})
    columns = ["doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"]
    return alone.select(*columns).unionByName(shuffled.join(groups, "text_sha256").select(*columns))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", log2_bits: int | None = None) -> DataFrame:
    """The documents that stay, with all their columns unchanged.

    Each task combines the repeats it holds before the shuffle, so a text
    that a third of all rows share sends one row per task.
    """
    log2_bits = log2_bits or min(bloom.log2_bits_for(docs.count()), bloom.BROADCAST_LOG2)
    digest, possible, row = (free_name(docs, n) for n in ("text_digest", "possibly_repeated", "whole_row"))
    digested = docs.withColumn(digest, F.sha2(text_or_empty(text_col), 256))
    repeated = bloom.as_words(bloom.repeated_positions(digested, F.col(digest), log2_bits))
    marked = bloom.with_membership(digested, repeated, F.col(digest), possible, log2_bits)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    winner = F.max_by(F.struct(*columns), F.struct(F.col(f"`{id_col}`"))).alias(row)
    winners = marked.where(F.col(possible)).groupBy(digest).agg(winner).select(f"{row}.*")
    return marked.where(~F.col(possible)).select(*columns).unionByName(winners)
