"""Web request log (pipe form): parsing, filters and summaries.

A line looks like ``ip | [d/MMM/yyyy:H:m:s] | "METHOD /path PROTO" | status | ...``.
:func:`parse_access_lines` cuts it into typed columns with column
expressions only, so the parse is fused into the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrite.functions import parse_clf_time, split_literal, strip_ws, utc_hour, utc_minute

PARSED_COLUMNS = ["ip", "ts", "request", "method", "status_code"]


def parse_access_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse pipe-form lines into ip, ts, request, method, status_code and raw.

    The line is stripped of surrounding spaces, tabs and carriage returns and cut at every
    ``" | "``; fields past the fourth are ignored and missing ones are NULL.
    ``ts`` drops the brackets and reads a UTC time; ``request`` drops double
    quotes; ``method`` is the request up to its first space. ``raw`` keeps the
    line when ``ts`` or ``status_code`` is NULL, so bad lines are kept, not
    dropped. NULL lines give no row.
    """
    fields = split_literal(strip_ws(F.col(value), " \t\r"), " | ")
    request = F.translate(F.get(fields, 2), '"', "")
    parsed = lines.where(F.col(value).isNotNull()).select(
        F.get(fields, 0).alias("ip"),
        parse_clf_time(F.translate(F.get(fields, 1), "[]", "")).alias("ts"),
        request.alias("request"),
        F.substring_index(request, " ", 1).alias("method"),
        F.get(fields, 3).alias("status_code"),
        F.col(value).alias("_line"),
    )
    bad = F.col("ts").isNull() | F.col("status_code").isNull()
    return parsed.select(*PARSED_COLUMNS, F.when(bad, F.col("_line")).alias("raw"))


def with_status(parsed: DataFrame, status: str) -> DataFrame:
    """Lines whose status text equals ``status``."""
    return parsed.where(F.col("status_code") == status)


def with_status_class(parsed: DataFrame, first_digit: str = "2") -> DataFrame:
    """Lines whose status text starts with ``first_digit`` (``2`` for success)."""
    return parsed.where(F.col("status_code").startswith(first_digit))


def with_request(parsed: DataFrame, method: str = "POST", path_part: str = "/playbooks") -> DataFrame:
    """Lines whose request starts with ``method`` and contains ``path_part`` anywhere (case-sensitive)."""
    return parsed.where(F.col("request").startswith(method) & F.col("request").contains(path_part))


def requests_by_method(parsed: DataFrame) -> DataFrame:
    """Lines per exact method text; lines without a request field are left out."""
    return parsed.where(F.col("method").isNotNull()).groupBy("method").agg(F.count("*").alias("requests"))


def requests_by_minute(parsed: DataFrame) -> DataFrame:
    """Lines per UTC (hour, minute) of the day, dates pooled; unreadable times left out.

    Lines without a time fall into one NULL group that counts no ``ts`` and
    is dropped after the aggregate. A ``ts IS NOT NULL`` filter before it
    would be pushed under the parse and run the time parser twice per line.
    """
    return (
        parsed.groupBy(utc_hour(F.col("ts")).alias("hour"), utc_minute(F.col("ts")).alias("minute"))
        .agg(F.count("ts").alias("requests"))
        .where(F.col("requests") > 0)
    )


def ip_counts_by_status_method(parsed: DataFrame) -> DataFrame:
    """Long form of the address lists: lines per (status_code, method, ip).

    One row per address, so no value grows with the log; this is the form
    to use when a (status, method) pair has too many requests for one list.
    """
    return (
        parsed.where(F.col("status_code").isNotNull() & F.col("method").isNotNull())
        .groupBy("status_code", "method", "ip")
        .agg(F.count("*").alias("requests"))
    )


def ips_by_status_method(parsed: DataFrame) -> DataFrame:
    """Every line's address per (status_code, method), repeats kept, sorted by code point.

    Built from :func:`ip_counts_by_status_method`, so the shuffle carries one
    row per distinct address and count rather than one per request; the list
    is then expanded from the counts. A NULL address stays a NULL entry.
    """
    counts = ip_counts_by_status_method(parsed)
    sorted_counts = F.sort_array(F.collect_list(F.struct("ip", "requests")))
    expanded = F.flatten(F.transform(sorted_counts, lambda c: F.array_repeat(c["ip"], c["requests"].cast("int"))))
    return counts.groupBy("status_code", "method").agg(expanded.alias("ips"))


def ips_concat_by_status_method(parsed: DataFrame, sep: str = ", ") -> DataFrame:
    """The address lists of :func:`ips_by_status_method` as one ``sep``-joined text."""
    lists = ips_by_status_method(parsed)
    return lists.select("status_code", "method", F.array_join("ips", sep).alias("ips_text"))
