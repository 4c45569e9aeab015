"""Query strings of requested paths, as sent by web forms and scripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEX_PAIR = r"^[0-9A-Fa-f]{2}"


def percent_decoded(text: Column) -> Column:
    """``+`` as a space and ``%`` with two hex digits as a byte of UTF-8; any other ``%`` stays.

    Text whose bytes then aren't valid UTF-8 stays as it was written.
    """
    def piece(part: Column, place: Column) -> Column:
        encoded = F.concat(F.substring(part, 1, 2), F.hex(F.substr(part, F.lit(3))))
        return F.when(place == 0, F.hex(part)).when(part.rlike(_HEX_PAIR), encoded).otherwise(F.concat(F.lit("25"), F.hex(part)))

    pieces = F.transform(F.split(F.replace(text, F.lit("+"), F.lit(" ")), "%", -1), piece)
    decoded = F.try_validate_utf8(F.unhex(F.array_join(pieces, "")).cast("string"))
    return F.when(text.rlike("[%+]"), F.coalesce(decoded, text)).otherwise(text)


def query_parameters(endpoint: Column) -> Column:
    """The distinct parameters after an endpoint's first ``?``: ``array<struct<parameter, value>>``, decoded.

    Parameters are cut at ``&`` and at their first ``=``, empty ones dropped; one without ``=`` has an empty value.
    """
    query = F.substr(endpoint, F.instr(endpoint, "?") + 1)
    pieces = F.filter(F.split(query, "&", -1), lambda p: p != "")

    def named(piece: Column) -> Column:
        parts = F.split(piece, "=", 2)
        return F.struct(percent_decoded(parts[0]).alias("parameter"), percent_decoded(F.coalesce(F.get(parts, F.lit(1)), F.lit(""))).alias("value"))

    return F.array_distinct(F.transform(pieces, named))


def parameter_values(log: DataFrame) -> DataFrame:
    """How many requests send each value of each parameter to each path: ``path, parameter, value, requests``.

    A request counts once for a value, however often it repeats it.
    """
    asked = log.where(F.col("endpoint").contains("?")).select(F.substring_index("endpoint", "?", 1).alias("path"), F.inline(query_parameters(F.col("endpoint"))))
    return asked.groupBy("path", "parameter", "value").agg(F.count("*").alias("requests"))
