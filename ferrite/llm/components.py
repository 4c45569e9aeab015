"""Connected components of a graph given as links, by alternating star steps."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrite.llm.common import first_per_key
from ferrite.session import work_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = first_per_key(both, "node", F.min("other").alias("least"))
    joined = both.where("other > node").join(least, "node")
    return joined.select(F.col("other").alias("high"), F.least("node", "least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = first_per_key(links, "high", F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``links(high, low)``, its root the smallest node it reaches.

    Links need ``high > low``; repeated links are allowed. A node that is
    itself a root gives no row. The number of rounds grows with the logarithm
    of the longest chain, not with its length. Each round's links are written
    under ``spark.checkpoint.dir``, so a lost executor costs one round at
    most. They are read back from files, whose size the planner knows. For a
    checkpoint it would carry on its estimate, which joins multiply in every
    round, until that number alone fills the driver's memory.
    """
    spark, folder, rounds = links.sparkSession, work_dir(links.sparkSession, "links"), count()

    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{next(rounds)}"
        frame.distinct().write.parquet(path)
        kept = spark.read.schema(frame.schema).parquet(path)
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        return kept, tuple(state)

    links, state = settled(links.select("high", "low"))
    while state[0]:
        links, after = settled(_small_star(_large_star(links)))
        if after == state:
            break
        state = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
