"""Batch jobs over the quote feed (table ``quote_lines``: ``batch_id``, raw ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrite.operators import quotes as ops
from ferrite.sources import read_table


def parsed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_quotes(read_table(spark, folder, "quote_lines"))


def quote_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quotes with malformed lines set aside in ``corrupt``."""
    return parsed_quotes(spark, folder)


def ticker_quotes_job(spark: SparkSession, folder: str, ticker: str = "QRZA") -> DataFrame:
    """All valid quotes of one ticker."""
    quotes = ops.valid_quotes(parsed_quotes(spark, folder))
    return ops.for_ticker(quotes, ticker).select(*ops.QUOTE_COLUMNS)


def high_volume_quotes_job(spark: SparkSession, folder: str, threshold: int = 213738500) -> DataFrame:
    """Valid quotes traded above ``threshold``."""
    quotes = ops.valid_quotes(parsed_quotes(spark, folder))
    return ops.volume_above(quotes, threshold).select(*ops.QUOTE_COLUMNS)


def ticker_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Date span, price range and total volume per ticker over the whole feed."""
    return ops.ticker_summary(ops.valid_quotes(parsed_quotes(spark, folder)))


def ticker_price_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Settled daily prices of every ticker with returns and a moving average."""
    return ops.price_trend(ops.valid_quotes(ops.parse_quotes(read_table(spark, folder, "quote_lines"))))


# DuckDB restatement of parse_quotes over the raw table ``quote_lines``.
QUOTE_PARSE_SQL = r"""
WITH lines AS (
  SELECT batch_id, regexp_replace(value, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS t
  FROM quote_lines WHERE value IS NOT NULL
), cut AS (
  SELECT batch_id, t, string_split(t, ',') AS f FROM lines WHERE t <> ''
), typed AS (
  SELECT batch_id, t, len(f) = 8 AS eight, f[1] AS ticker,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(f[2], '%Y.%m.%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS adj_close,
    CASE WHEN regexp_full_match(f[8], '[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS volume
  FROM cut
), checked AS (
  SELECT *, coalesce(eight AND ticker <> '' AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
                     AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL, false) AS ok
  FROM typed
)
SELECT batch_id,
  CASE WHEN ok THEN ticker END AS ticker, CASE WHEN ok THEN date END AS date,
  CASE WHEN ok THEN open END AS open, CASE WHEN ok THEN high END AS high,
  CASE WHEN ok THEN low END AS low, CASE WHEN ok THEN close END AS close,
  CASE WHEN ok THEN adj_close END AS adj_close, CASE WHEN ok THEN volume END AS volume,
  CASE WHEN NOT ok THEN t END AS corrupt
FROM checked
"""

VALID_QUOTES_SQL = f"""
SELECT batch_id, ticker, date, open, high, low, close, adj_close, volume
FROM ({QUOTE_PARSE_SQL}) q WHERE corrupt IS NULL
"""

TICKER_QUOTES_SQL = f"""
SELECT ticker, date, open, high, low, close, adj_close, volume FROM ({VALID_QUOTES_SQL}) v WHERE ticker = 'QRZA'
"""

HIGH_VOLUME_QUOTES_SQL = f"""
SELECT ticker, date, open, high, low, close, adj_close, volume FROM ({VALID_QUOTES_SQL}) v WHERE volume > 213738500
"""

TICKER_SUMMARY_SQL = f"""
SELECT ticker, count(*) AS quotes, min(date) AS first_date, max(date) AS last_date,
       min(low) AS min_low, max(high) AS max_high, CAST(sum(volume) AS BIGINT) AS total_volume
FROM ({VALID_QUOTES_SQL}) v GROUP BY ticker
"""

QUOTE_BATCH_TICKER_COUNTS_SQL = f"""
SELECT batch_id, ticker, count(*) AS quotes FROM ({VALID_QUOTES_SQL}) v GROUP BY batch_id, ticker
"""

QUOTE_BATCH_VOLUME_BY_DATE_SQL = f"""
SELECT batch_id, date, CAST(sum(volume) AS BIGINT) AS total_volume FROM ({VALID_QUOTES_SQL}) v GROUP BY batch_id, date
"""

QUOTE_FEED_TO_JSON_SQL = VALID_QUOTES_SQL

TICKER_PRICE_TREND_SQL = f"""
SELECT ticker, date, adj_close, adj_close / nullif(lag(adj_close) OVER w, 0) - 1 AS daily_return,
       avg(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS mean_20
FROM (SELECT * FROM ({VALID_QUOTES_SQL}) v
      QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch_id DESC, volume DESC, adj_close DESC) = 1) q
WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""
