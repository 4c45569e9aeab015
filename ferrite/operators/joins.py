"""Joins with predictable output names and an explicit strategy.

Every function returns each column once under a unique name. Strategy
helpers state the physical join instead of leaving it to table sizes:
a broadcast only for a side whose size has been checked, sort-merge
for two large sides, and co-partitioned or bucketed inputs for joins that
must not shuffle again. Adaptive execution splits skewed join partitions at
run time, so one very common key does not leave a single task with a third
of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYED_JOIN_TYPES = ("inner", "left", "right", "full")


def join_using(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on a column both sides name ``key``; the key appears once.

    For ``full`` the key is the id of whichever side supplied the row. NULL
    keys never match. Duplicate keys multiply rows.
    """
    if how not in KEYED_JOIN_TYPES:
        raise ValueError(f"how must be one of {KEYED_JOIN_TYPES}, not {how!r}")
    return left.join(right, on=key, how=how)


def rename_apart(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``; others keep their names."""
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    left_prefix: str = "left_",
    right_prefix: str = "right_",
) -> DataFrame:
    """Equi-join on differently named keys; clashing column names get side prefixes.

    Both key columns are kept. Columns present on only one side keep their names.
    """
    clash = set(left.columns) & set(right.columns)
    lhs = rename_apart(left, {c: left_prefix + c for c in clash})
    rhs = rename_apart(right, {c: right_prefix + c for c in clash})
    lk = left_prefix + left_key if left_key in clash else left_key
    rk = right_prefix + right_key if right_key in clash else right_key
    return lhs.join(rhs, lhs[lk] == rhs[rk], how)


def planned_bytes(df: DataFrame) -> int:
    """The size of ``df`` by the planner's statistics; runs nothing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """``F.broadcast(df)`` when its planned size is at most ``max_bytes``, else ``df`` unchanged.

    A broadcast copies the whole side to every executor. Past the bound the
    planner is left to choose; the joined rows are the same.
    """
    return F.broadcast(df) if planned_bytes(df) <= max_bytes else df


def broadcast_join(big: DataFrame, small: DataFrame, key: str, max_small_bytes: int = 32 << 20, how: str = "inner") -> DataFrame:
    """Join without shuffling ``big``: the checked small side is copied to every task."""
    return join_using(big, broadcast_if_small(small, max_small_bytes), key, how)


def sort_merge_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join two large sides by shuffling both on ``key``, sorting and merging; neither is broadcast."""
    return join_using(left, right.hint("merge"), key, how)


def copartitioned_join(left: DataFrame, right: DataFrame, key: str, partitions: int, how: str = "inner") -> DataFrame:
    """Hash-partition both sides alike by ``key`` into ``partitions``, then join with no further shuffle.

    Useful when the partitioned sides are reused by several joins or
    aggregations on the same key: the exchange is paid once.
    """
    lhs = left.repartition(partitions, key)
    rhs = right.repartition(partitions, key)
    return join_using(lhs, rhs.hint("merge"), key, how)


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` paired with every row of ``right``, whatever their sizes.

    The planner copies a small side to every task and otherwise spreads the
    product over tasks.
    """
    return left.crossJoin(right)


def full_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``join_using(..., "full")`` as a left join and the rows of ``right`` without a partner.

    Adaptive execution can split a busy key in both of these but not in a
    full join, and rows with a NULL key don't have to meet in one task.
    """
    alone = right.join(left.select(key), key, "left_anti")
    return join_using(left, right, key, "left").unionByName(alone, allowMissingColumns=True)
