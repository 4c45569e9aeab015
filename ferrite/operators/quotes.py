"""Daily stock quote feed: parsing, filters and summaries.

A quote line is ``ticker,date,open,high,low,close,adj_close,volume`` with
the date as ``yyyy.M.d``. Feeds also carry header lines, short lines and
``n/a`` volumes; :func:`parse_quotes` keeps those with their text in
``corrupt`` instead of failing, so one bad line cannot stop a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrite.functions import split_literal, strip_ws

QUOTE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]
_PRICES = ["open", "high", "low", "close", "adj_close"]
# A well-formed line: a non-empty ticker, a yyyy.M.d date, five plain
# decimal prices and an ASCII-digit volume, cut by commas into eight fields.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_QUOTE_LINE = rf"^[^,]+,[0-9]{{4}}\.[0-9]{{1,2}}\.[0-9]{{1,2}}(?:,{_NUMBER}){{5}},[0-9]+$"


def parse_quotes(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Typed quotes plus ``corrupt``, one row per non-blank line.

    The stripped line must cut into exactly eight comma fields: a non-empty
    ticker, a real ``yyyy.M.d`` date, five plain decimal prices and an
    ASCII-digit volume that fits 64 bits. For such a line the typed fields
    are set and ``corrupt`` is NULL; for any other line every typed field is
    NULL and ``corrupt`` holds the stripped line. NULL and blank lines give
    no row.

    The shape is checked by one pattern over the whole line, so a filter on
    the result (which Catalyst pushes into the parse) tests one pattern and
    two values per line rather than one pattern per field.
    """
    text = F.col("_text")
    fields = split_literal(text, ",")
    date = F.try_to_date(F.get(fields, 1), "yyyy.M.d")
    volume = F.get(fields, 7).try_cast("bigint")
    valid = text.rlike(_QUOTE_LINE) & date.isNotNull() & volume.isNotNull()
    typed = {
        "ticker": F.get(fields, 0),
        "date": date,
        **{name: F.get(fields, i + 2).try_cast("double") for i, name in enumerate(_PRICES)},
        "volume": volume,
    }
    extra = [c for c in keep if c in lines.columns]
    staged = lines.select(*extra, strip_ws(F.col(value)).alias("_text")).where(text != "")
    return staged.select(
        *extra,
        *[F.when(valid, typed[n]).alias(n) for n in QUOTE_COLUMNS],
        F.when(~valid, text).alias("corrupt"),
    )


def valid_quotes(parsed: DataFrame) -> DataFrame:
    """Only the well-formed quotes of :func:`parse_quotes`."""
    return parsed.where(F.col("corrupt").isNull())


def require_valid(parsed: DataFrame) -> DataFrame:
    """Strict mode: fail the job on the first malformed line instead of setting it aside."""
    message = F.concat(F.lit("malformed quote line: "), F.col("corrupt"))
    return parsed.where(F.when(F.col("corrupt").isNotNull(), F.raise_error(message)).isNull())


def for_ticker(quotes: DataFrame, ticker: str) -> DataFrame:
    """Quotes of one ticker (exact text)."""
    return quotes.where(F.col("ticker") == ticker)


def volume_above(quotes: DataFrame, threshold: int) -> DataFrame:
    """Quotes with volume strictly above ``threshold``."""
    return quotes.where(F.col("volume") > F.lit(threshold))


def ticker_counts(quotes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Quotes per ticker, within each value of the ``by`` columns (such as an arriving batch)."""
    return quotes.groupBy(*by, "ticker").agg(F.count("*").alias("quotes"))


def volume_by_date(quotes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Total volume per quote date, within each value of the ``by`` columns."""
    return quotes.groupBy(*by, "date").agg(F.sum("volume").alias("total_volume"))


def ticker_summary(quotes: DataFrame) -> DataFrame:
    """Per ticker: quote count, first and last date, lowest low, highest high, total volume."""
    return quotes.groupBy("ticker").agg(
        F.count("*").alias("quotes"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.sum("volume").alias("total_volume"),
    )


def price_trend(quotes: DataFrame, days: int = 20) -> DataFrame:
    """One closing price per ticker and date, its return on the date before, and its mean over ``days`` quoted dates.

    Of several quotes for a date the one from the latest batch stands, then
    the one with the largest volume, then the largest price.
    """
    latest = F.max_by("adj_close", F.struct("batch_id", "volume", "adj_close"))
    settled = quotes.groupBy("ticker", "date").agg(latest.alias("adj_close"))
    order = Window.partitionBy("ticker").orderBy("date")
    before = F.nullif(F.lag("adj_close").over(order), F.lit(0.0))
    return settled.select(
        "ticker", "date", "adj_close", (F.col("adj_close") / before - 1).alias("daily_return"),
        F.avg("adj_close").over(order.rowsBetween(1 - days, 0)).alias(f"mean_{days}"),
    )
