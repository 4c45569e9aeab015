"""Web request log (comma form): typing, filters and summaries.

The raw log holds text only. :func:`type_request_log` turns it into the
typed log every other function here reads: ``ts`` a UTC timestamp,
``latency`` integer milliseconds, each NULL when its text is unreadable.
Rows are never dropped for bad fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrite.functions import digits_to_int, parse_ymd_hms, utc_hour, utc_hour_start, utc_minute
from ferrite.operators.delimited import parse_delimited
from ferrite.operators.ranking import top_k
from ferrite.schemas import REQUEST_LOG_TEXT

TYPED_COLUMNS = ["ip", "ts", "method", "endpoint", "status_code", "latency"]


def type_request_log(raw: DataFrame, keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Type the six text fields of the comma log.

    ``ts`` is the ``timestamp`` text (trimmed, ``yyyy-M-d H:m:s``, a real
    date and time) read as UTC; ``latency`` the integer of trimmed ASCII
    digits; ``latency_seconds`` latency / 1000. Other text gives NULL. Text
    fields stay as they are, case and spaces included. Columns named in
    ``keep`` that exist are carried along at the end.
    """
    latency = digits_to_int(F.col("latency"))
    extra = [c for c in keep if c in raw.columns]
    return raw.select(
        "ip",
        parse_ymd_hms(F.col("timestamp")).alias("ts"),
        "method",
        "endpoint",
        "status_code",
        latency.alias("latency"),
        (latency / F.lit(1000.0)).alias("latency_seconds"),
        *extra,
    )


def type_request_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Type raw comma-log lines (a ``value`` column, e.g. from a socket or text stream).

    Cuts each line into the six text fields by position (no quoting), then
    applies :func:`type_request_log`.
    """
    return type_request_log(parse_delimited(lines, REQUEST_LOG_TEXT, value, ",", keep), keep)


def requests_with_status_endpoint(log: DataFrame, status: str = "400", endpoint: str = "/users") -> DataFrame:
    """Rows whose status text and endpoint text equal the given values exactly.

    Case and spaces count, and NULL never matches. Both predicates are plain
    comparisons, so they reach the Parquet scan as pushed filters.
    """
    return log.where((F.col("status_code") == status) & (F.col("endpoint") == endpoint))


def server_errors(log: DataFrame) -> DataFrame:
    """Requests that the server failed: status text of three digits from 500 on."""
    return log.where(F.col("status_code").rlike(r"^5[0-9]{2}\z"))


def latency_stats(log: DataFrame) -> DataFrame:
    """Largest, smallest and mean integer latency per exact (method, endpoint).

    NULL method or endpoint is a group value of its own; groups with no
    readable latency get NULLs. Partial aggregation runs before the shuffle,
    so a hot endpoint costs one row per task, not one per request.
    """
    return log.groupBy("method", "endpoint").agg(
        F.max("latency").alias("max_latency"),
        F.min("latency").alias("min_latency"),
        F.avg("latency").alias("mean_latency"),
    )


def with_minute_of_day(log: DataFrame) -> DataFrame:
    """Add UTC ``hour`` and ``minute`` of ``ts`` (NULL when ts is NULL)."""
    return log.withColumn("hour", utc_hour(F.col("ts"))).withColumn("minute", utc_minute(F.col("ts")))


def ip_counts_by_minute(log: DataFrame) -> DataFrame:
    """Long form of the per-minute address sets: requests per (hour, minute, ip), dates pooled.

    One row per address and minute of the day, so no value grows with the
    log however many addresses a minute sees. Rows with unreadable time
    form the NULL hour and minute; rows without an address the NULL ip.
    """
    return with_minute_of_day(log).groupBy("hour", "minute", "ip").agg(F.count("*").alias("requests"))


def ips_by_minute(log: DataFrame) -> DataFrame:
    """Per minute of the day (dates pooled): distinct addresses, request count, distinct count.

    Rows are first reduced to one per (hour, minute, ip) with its count.
    That step shuffles on all three keys, so a busy address or minute is
    spread and pre-aggregated, and the final step collects each minute's
    distinct addresses only - the list the result has to hold anyway.
    """
    per_ip = ip_counts_by_minute(log).withColumnRenamed("requests", "n")
    return per_ip.groupBy("hour", "minute").agg(
        F.sort_array(F.collect_list("ip")).alias("ip_list"),
        F.sum(F.when(F.col("ip").isNotNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("ip_count"),
        F.count("ip").alias("distinct_ip_count"),
    )


def distinct_ips_per_minute_approx(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct addresses per minute of the day, plus exact request counts.

    Each task keeps one DataSketches HLL sketch per minute (at most
    2^lg_config_k small registers, 16 KiB for the default), so memory does not
    grow with the number of addresses; sketches merge across tasks. The
    sketch stores exact hashes while a minute has few addresses, so small
    counts come out exact; at 2^14 registers the relative standard error of
    large counts is under 1%.
    """
    return (
        with_minute_of_day(log)
        .groupBy("hour", "minute")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).alias("approx_distinct_ips"),
            F.count("*").alias("requests"),
        )
    )


def hourly_requests_by_status(log: DataFrame) -> DataFrame:
    """Requests per whole UTC hour (date kept) and exact status text.

    Rows without a readable time fall into a NULL hour that counts no
    ``ts`` and is dropped after the aggregate; filtering ``ts`` first would
    be pushed under the parse and run the time parser twice per row.
    """
    return (
        log.where(F.col("status_code").isNotNull())
        .groupBy(utc_hour_start(F.col("ts")).alias("hour_start"), "status_code")
        .agg(F.count("ts").alias("requests"))
        .where(F.col("requests") > 0)
    )


def top_ips_by_requests(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with most requests, ties broken by address; ranked 1..k."""
    counts = log.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count("*").alias("requests"))
    ranked = top_k(counts, k, [F.col("requests").desc(), F.col("ip").asc()])
    return ranked.select(F.col("rank").cast("int"), "ip", "requests")


def slowest_endpoints(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (method, endpoint) pairs with the highest mean latency; ranked 1..k."""
    means = (
        log.where(F.col("method").isNotNull() & F.col("endpoint").isNotNull() & F.col("latency").isNotNull())
        .groupBy("method", "endpoint")
        .agg(F.avg("latency").alias("mean_latency"), F.count("*").alias("requests"))
    )
    order = [F.col("mean_latency").desc(), F.col("method").asc(), F.col("endpoint").asc()]
    ranked = top_k(means, k, order)
    return ranked.select(F.col("rank").cast("int"), "method", "endpoint", "mean_latency", "requests")


def error_rate_by_endpoint(log: DataFrame, error_prefix: str = "5") -> DataFrame:
    """Share of requests per exact endpoint whose status starts with ``error_prefix``."""
    is_error = F.col("status_code").startswith(error_prefix).cast("long")
    return (
        log.where(F.col("endpoint").isNotNull() & F.col("status_code").isNotNull())
        .groupBy("endpoint")
        .agg(F.count("*").alias("requests"), F.sum(is_error).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 95th and 99th percentile latency per (method, endpoint), and how many latencies there are.

    Each group keeps a summary of bounded size instead of its latencies; ranks
    are off by at most one part in ``accuracy``.
    """
    quantiles = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    groups = log.groupBy("method", "endpoint").agg(quantiles.alias("q"), F.count("latency").alias("requests"))
    named = [F.get("q", F.lit(n)).alias(f"p{p}_latency") for n, p in enumerate((50, 95, 99))]
    return groups.select("method", "endpoint", *named, "requests")


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Untyped log lines that occur more than once, with how often; the file they arrived in doesn't count."""
    fields = REQUEST_LOG_TEXT.fieldNames()
    return raw.groupBy(*fields).agg(F.count("*").alias("occurrences")).where("occurrences > 1")


def client_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each address's requests cut into sessions wherever more than ``gap_minutes`` pass between two of them.

    Requests of an address within one stretch of the clock of that length always
    belong together. So each stretch is summed up first, and only stretches are
    put in order, however many requests they hold. Rows are dealt out by address
    and stretch before they are counted: nearly every row has a count of its own,
    and counting while reading would hold those of a whole file split in memory.
    """
    gap = gap_minutes * 60_000_000
    # Never NULL, so that both uses of the dealt rows have one plan and share one shuffle.
    stretch = F.coalesce(F.floor(F.unix_micros("ts") / max(gap, 1)), F.lit(0)).alias("stretch")
    dealt = log.where(F.col("ip").isNotNull()).select("ip", "ts", "endpoint", stretch).repartition("ip", "stretch")
    spans = [F.min("ts").alias("first"), F.max("ts").alias("last")]
    parts = dealt.groupBy("ip", "stretch", "endpoint").agg(*spans, F.count("ts").alias("n")).where(F.col("first").isNotNull())

    order = Window.partitionBy("ip").orderBy("stretch")
    whole = parts.groupBy("ip", "stretch").agg(F.min("first").alias("begin"), F.max("last").alias("end"))
    pause = F.unix_micros("begin") - F.unix_micros(F.lag("end").over(order))
    numbered = whole.withColumn("starts", F.coalesce((pause > gap).cast("int"), F.lit(0)))
    sessions = numbered.select("ip", "stretch", F.sum("starts").over(order).alias("session"))
    return parts.join(sessions, ["ip", "stretch"]).groupBy("ip", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").alias("requests"), F.countDistinct("endpoint").alias("endpoints"),
    ).drop("session")
