"""Top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col`` (first column).

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best k, only those meet in one task), never a full sort. The final
    numbering runs over at most k rows. ``order`` must be a total order for
    the ranks to be deterministic.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[c for c in df.columns])
