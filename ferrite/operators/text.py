"""Tokens and word frequencies of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrite.functions import split_literal
from ferrite.operators.ranking import top_k


def tokenize(lines: DataFrame, value: str = "value", sep: str = " ", drop_empty: bool = False) -> DataFrame:
    """One ``word`` row per token, cutting each line at every single ``sep``.

    Consecutive, leading or trailing separators give empty tokens and an
    empty line gives one, as a plain split does; ``drop_empty=True`` leaves
    them out. Case, punctuation, tabs and non-ASCII letters are kept. NULL
    lines give no row. Works on streaming frames too.
    """
    words = lines.select(F.explode(split_literal(F.col(value), sep)).alias("word"))
    return words.where(F.col("word") != "") if drop_empty else words


def word_count(lines: DataFrame, value: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences of every distinct token (exact code points), empty token included.

    Counting is partial per task before the shuffle, so a very common word
    costs one row per task.
    """
    return tokenize(lines, value, sep).groupBy("word").agg(F.count("*").alias("count"))


def top_words(lines: DataFrame, k: int = 20, value: str = "value") -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in code point order; ranked 1..k."""
    counts = word_count(lines, value)
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def char_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``chars``, the length of each line in characters (not bytes)."""
    return lines.withColumn("chars", F.length(F.col(value)))
