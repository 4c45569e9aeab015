"""Domain traffic events: JSON parsing and event-time window totals.

Windows are ``[start, end)`` aligned to the Unix epoch, so hour windows
start on whole UTC hours. Every function works on batch frames and on
streaming frames; the stream jobs in :mod:`ferrite.streaming` add
watermarks and output modes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrite.functions import parse_iso_time
from ferrite.schemas import TRAFFIC_JSON

EVENT_COLUMNS = ["id", "domain", "count", "time"]


# The declared record with its texts as they are typed in the line; a string field would take numbers too.
_ANY_TEXT = T.StructType([T.StructField(f.name, T.VariantType() if f.name in ("id", "domain") else f.dataType) for f in TRAFFIC_JSON.fields])


def _json_string(name: str) -> Column:
    value = F.col(f"r.{name}")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).alias(name)


def _once(value: Column, name: str) -> Column:
    """A column that is worked out once a row: a later filter on it isn't moved below an explode, where it would repeat ``value``."""
    return F.explode_outer(F.array(value)).alias(name)


def parse_traffic_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """JSON text lines to ``id, domain, count, time`` (plus kept columns), one row per line.

    Fields are read by name with a declared schema; a line that is not one
    complete JSON object gives NULL in all four, a missing field NULL in
    that one. ``id`` and ``domain`` must be JSON strings.
    ``count`` must be a JSON integer (a quoted count is NULL). ``time`` is
    an ISO date-time with optional fraction and ``Z``, read as UTC.
    """
    extra = [c for c in keep if c in lines.columns]
    # As the only element of an array, an object with anything after it doesn't parse.
    records = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), T.ArrayType(_ANY_TEXT))
    only = F.when(F.size(records) == 1, F.get(records, F.lit(0)))
    fields = F.struct(_json_string("id"), _json_string("domain"), F.col("r.count"), parse_iso_time(F.col("r.time")).alias("time"))
    return lines.select(_once(only, "r"), *extra).select(_once(fields, "event"), *extra).select("event.*", *extra)


def _flatten_window(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        "total_count",
    )


def window_totals(events: DataFrame, duration: str = "1 hour", slide: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum of ``count`` per event-time window (and per ``by`` columns).

    Rows with NULL time are left out; a window whose counts are all NULL
    gets a NULL total. With ``slide`` shorter than ``duration`` each row
    falls in ``duration / slide`` windows.
    """
    window = F.window("time", duration, slide) if slide else F.window("time", duration)
    totals = (
        events.where(F.col("time").isNotNull())
        .groupBy(window.alias("window"), *by)
        .agg(F.sum("count").alias("total_count"))
    )
    return _flatten_window(totals, *by)


def top_per_window(totals: DataFrame, key: str = "domain") -> DataFrame:
    """Every ``key`` whose total equals the largest of its window (ties kept).

    Rows with NULL total or NULL key are ignored. Each task keeps only its
    own best rows of a window before they are shuffled.
    """
    kept = totals.where(F.col("total_count").isNotNull() & F.col(key).isNotNull())
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("total_count"))
    ranked = kept.withColumn("place", F.rank().over(order)).where("place = 1")
    return ranked.select("window_start", "window_end", key, "total_count")
