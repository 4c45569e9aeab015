"""Mixing sources to target weights.

Each source's texts, joined end to end, are cut into blocks of a fixed number
of words. The mix is a sequence of slots, divided into output shards, and each
slot takes one block:

* All slots are dealt to the sources by one pseudorandom permutation, so the
  source counts of a shard are a multinomial draw, held to the sources'
  totals. Those totals meet the targets to the word.
* A source's own slots go through its blocks by a pseudorandom permutation of
  their indices, a new one for each pass over the source. The last pass stops
  where the target is reached, inside a block if need be.
* Slots and blocks are joined by source and block index.

Targets follow the weights; a source's target stops at ``max_repeats`` times
its size, and what is above is shared out again by weight. So no document is
taken more than ``max_repeats`` times, and the same input gives the same mix
at any number of partitions.

Documents without words (NULL texts too) take no part and have ``taken`` 0.
NULL is a source of its own, ordered last. An empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ferrite.llm.common import WORD, first_per_key, free_name, text_or_empty

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
#: A source's documents are laid end to end in this many parts, so that no task orders a whole source.
PARTS = 4096
#: Slots made from one row at a time.
SLOT_RUN = 8192


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size-1``, chosen by ``key``, sends ``index``.

    A Feistel network over the next even number of bits; results outside the
    range go through it again until they fall inside.
    """
    out = index.astype(np.uint64)
    size = size.astype(np.uint64)
    half = np.uint64(1) + (np.ceil(np.log2(np.maximum(size, 2).astype(np.float64))).astype(np.uint64) >> np.uint64(1))
    low = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(out))
    while len(todo):
        bits, mask, right = half[todo], low[todo], out[todo] & low[todo]
        left = out[todo] >> bits
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def permute(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    """``permuted`` over columns."""
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sized(source, size)``: ``source, source_size, weight, target``.

    Sources are taken in the order in which they reach their limit as the
    common share per weight grows. One is limited if it lies below the share
    that is left after those before it.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(Window.partitionBy()) - before) / left_weight
    limited = weighed.withColumn("share", share).withColumn("limited", F.col("most") <= F.col("share") * F.col("weight"))
    # Sources that aren't limited all share what the limited ones leave: the first such row's share, the largest of them.
    common = F.max(F.when(~F.col("limited"), F.col("share"))).over(Window.partitionBy())
    target = F.when(F.col("limited"), F.col("most")).otherwise(common * F.col("weight"))
    return limited.select("source", "source_size", "weight", target.alias("target"))


@dataclass
class Mix:
    """A drawn mix.

    ``documents``: one row per input row, ``row, doc_id, source, size, text_hash, source_size, target``.
    ``picks``: what each slot holds, ``shard, slot, source, row, doc_id, from_word, n_words``;
    a slot that spans several documents has a row for each.
    """

    documents: DataFrame
    picks: DataFrame

    def taken(self) -> DataFrame:
        """``documents`` with ``taken``, the number of its words in the mix, repeats counted."""
        columns = self.documents.columns
        none = self.documents.select(*columns, F.lit(0).cast("long").alias("taken"))
        some = self.picks.select("row", F.col("n_words").alias("taken"))
        both = none.unionByName(some, allowMissingColumns=True)
        values = [F.max(c).alias(c) for c in columns if c != "row"]
        return both.groupBy("row").agg(*values, F.sum("taken").cast("long").alias("taken"))


def _laid_out(sized: DataFrame) -> DataFrame:
    """Add ``start``, the place of a document's first word among its source's words.

    Parts of a source are summed first, then each part's documents, so the
    busiest source is spread over ``PARTS`` groups.
    """
    parted = sized.where("size > 0").withColumn("part", F.expr(f"pmod(xxhash64(doc_id, text_hash), {PARTS})"))
    parts = parted.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    up_to = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("part_size").over(up_to), F.lit(0)).alias("part_start")
    )
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "text_hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = parted.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return joined.withColumn("start", F.col("part_start") + F.col("inside"))


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Every slot of the mix: ``shard, slot, source, block, take``, ``take`` the words it uses of the block."""
    blocks = F.ceil(F.col("source_size") / block_words)
    words = F.round("target").cast("long")
    planned = targets.where("source_size > 0").withColumns({"blocks": blocks, "full": F.expr(f"source_size div {block_words}"), "words": words})
    planned = planned.withColumn("passes", F.expr("words div source_size")).withColumn("rest", F.expr("words % source_size"))
    planned = planned.withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)).where("slots > 0")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    planned = planned.withColumns({
        "before": F.coalesce(F.sum("slots").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "all_slots": F.sum("slots").over(Window.partitionBy()),
        "key": F.xxhash64("source", F.lit(seed)),
    })
    runs = planned.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOT_RUN})"))).repartition("source", "run")
    last = F.least(F.col("slots"), (F.col("run") + 1) * SLOT_RUN) - 1
    dealt = runs.withColumn("n", F.explode(F.sequence(F.col("run") * SLOT_RUN, last)))
    place = permute(F.col("before") + F.col("n"), F.col("all_slots"), F.lit(seed).cast("long"))
    in_pass, turn = F.expr("n % blocks"), F.expr("n div blocks")
    # The last, shorter block keeps the last place of every pass, so the words before a place are known.
    moved = permute(F.least(F.expr("n % blocks"), F.greatest(F.col("full") - 1, F.lit(0))), F.greatest("full", F.lit(1)), F.col("key") + turn)
    block = F.when(in_pass < F.col("full"), moved).otherwise(F.col("full"))
    take = F.when(turn < F.col("passes"), F.lit(block_words)).otherwise(F.least(F.lit(block_words), F.col("rest") - in_pass * block_words))
    return dealt.select("source", place.alias("place"), block.alias("block"), take.cast("long").alias("take")).select(
        F.expr(f"place div {shard_slots}").alias("shard"), F.expr(f"place % {shard_slots}").alias("slot"), "source", "block", "take"
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> Mix:
    """Draw a mix as large as all documents together.

    The texts are read once; their sizes are written under
    ``spark.checkpoint.dir``. Row numbers are given after that, so they hold
    when a task runs again.
    """
    text = text_or_empty(text_col)
    sized = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.col(f"`{source_col}`").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_hash"),
    ).checkpoint().withColumn("row", F.monotonically_increasing_id())
    targets = source_targets(sized, weights, max_repeats).checkpoint()
    named = targets.select(F.col("source").alias("of"), "source_size", "target")
    documents = sized.join(named, F.col("source").eqNullSafe(F.col("of"))).select("row", "doc_id", "source", "size", "text_hash", "source_size", "target")

    ends = F.col("start") + F.col("size")
    pieces = _laid_out(sized).withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    pieces = pieces.select(
        F.col("source").alias("of"), F.col("block").alias("index"), "row", "doc_id",
        (first - F.col("start")).alias("from_word"),
        (first - F.col("block") * block_words).alias("at"),
        (F.least(ends, (F.col("block") + 1) * block_words) - first).alias("length"),
    )
    # The planner takes the slots for as few as the sources they were made from, and would broadcast them.
    slots = _slots(targets, block_words, shard_slots, seed).hint("merge")
    met = slots.join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("index")))
    picks = met.withColumn("n_words", F.least("length", F.col("take") - F.col("at"))).where("n_words > 0")
    return Mix(documents, picks.select("shard", "slot", "source", "row", "doc_id", "from_word", "n_words"))


def copies(seed: int = 0) -> Column:
    """How often a whole document comes in the mix: words taken over its size, a fraction rounded up as often as it says."""
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("text_hash", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    chance = F.shiftrightunsigned(drawn, 11) / float(1 << 53)
    return F.floor(F.col("taken") / F.col("size") + chance).cast("int")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0, **options) -> DataFrame:
    """The mix as whole documents, columns unchanged: each comes as often as ``copies`` says, not at all for 0.

    Documents are told apart by id, source and text, so those without an id
    take part too. Rows equal in all three share what was taken of them.
    """
    times, key = free_name(docs, "times"), free_name(docs, "key")
    taken = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed, **options).taken().where("size > 0")
    keyed = taken.select(F.struct("doc_id", "source", "text_hash").alias(key), "taken", "size")
    shared = first_per_key(keyed, key, F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    counted = shared.select(key, f"{key}.*", "taken", "size").withColumn(times, copies(seed)).where(F.col(times) > 0).select(key, times)
    same = F.struct(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").alias("source"), F.xxhash64(text_or_empty(text_col)).alias("text_hash"))
    repeated = docs.withColumn(key, same).join(counted, key).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
