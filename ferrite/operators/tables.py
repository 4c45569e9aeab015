"""General table summaries: group means, rates, and rates learned from other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def group_means(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Mean of each non-key numeric column per group, named ``avg_<column>``.

    Grouping keys are never averaged, even when numeric. NULLs are skipped;
    a group with no value gets NULL.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in keys]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"avg_{c}") for c in columns])


def rate_by_group(df: DataFrame, keys: list[str], flag: str, mean_of: str | None = None) -> DataFrame:
    """Rows, rows with ``flag`` = 1 and their share per group; optionally the mean of ``mean_of``."""
    aggs = [
        F.count("*").alias("rows"),
        F.sum(F.when(F.col(flag) == 1, 1).otherwise(0)).cast("bigint").alias("hits"),
    ]
    if mean_of:
        aggs.append(F.avg(mean_of).alias(f"avg_{mean_of}"))
    return df.groupBy(*keys).agg(*aggs).withColumn("rate", F.col("hits") / F.col("rows"))


def rates_from_other_folds(df: DataFrame, flag: str, fold: str, levels: list[list[str]], prior: float = 20.0) -> DataFrame:
    """Add ``rate``: how often ``flag`` is 1 among rows like this one, learned only from other folds.

    Each entry of ``levels`` adds columns that make rows more alike. The rate
    of a finer group starts as that of the coarser one, counted as ``prior``
    rows, so a small group says little and a missing one nothing. Rows are
    counted per fold and finest group first; all else works on those counts.
    """
    columns = [c for level in levels for c in level]
    cells = df.groupBy(fold, *columns).agg(F.count(flag).alias("_n"), F.sum((F.col(flag) == 1).cast("long")).alias("_hits"))
    rate = F.lit(0.5)
    for depth in range(len(levels) + 1):
        alike = [c for level in levels[:depth] for c in level]

        def elsewhere(count: str) -> Column:
            own = F.sum(count).over(Window.partitionBy(fold, *alike))
            return F.coalesce(F.sum(count).over(Window.partitionBy(*alike)) - own, F.lit(0))

        rate = (elsewhere("_hits") + prior * rate) / (elsewhere("_n") + prior)
    # Inside a struct NULL equals NULL, so rows without a value find their group too.
    cell = F.struct(fold, *columns)
    return df.withColumn("_cell", cell).join(cells.select(cell.alias("_cell"), rate.alias("rate")), "_cell").drop("_cell")
