"""Jobs over prose lines (table ``word_lines``, one ``value`` line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrite.operators import text as ops
from ferrite.sources import read_table


def line_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line as its own row."""
    return ops.tokenize(read_table(spark, folder, "word_lines"))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each space-separated token."""
    return ops.word_count(read_table(spark, folder, "word_lines"))


def top_words_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens."""
    return ops.top_words(read_table(spark, folder, "word_lines"), k)


# DuckDB: string_split cuts at every literal space and keeps empty tokens.
LINE_TOKENS_SQL = """
SELECT unnest(string_split(value, ' ')) AS word FROM word_lines WHERE value IS NOT NULL
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({LINE_TOKENS_SQL}) t GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) c
ORDER BY count DESC, word
LIMIT 20
"""
