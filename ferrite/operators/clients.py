"""Who uses the site: active clients, heavy clients and clients hit by outages.

Client numbers come from sketches of bounded size, which merge across tasks and
days, so none of these keeps a count or a set per client and endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrite.functions import utc_day
from ferrite.operators.timelines import interval_join, spells
from ferrite.sources.sinks import BatchFunction, partitioned_batch_writer

DAY_SUMMARY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("requests", T.LongType()), T.StructField("clients", T.BinaryType()),
])
#: 2^14 registers: estimates have a standard error under 1%, a day's summary 16 KiB at most.
LOG2_REGISTERS = 14


def day_summaries(log: DataFrame) -> DataFrame:
    """Per UTC day the number of requests and a sketch of the clients' addresses; rows without either are left out."""
    days = log.where("ip is not null").groupBy(utc_day(F.col("ts")).alias("day"))
    return days.agg(F.count("ts").alias("requests"), F.hll_sketch_agg("ip", LOG2_REGISTERS).alias("clients")).where("day is not null")


def day_summary_writer(path: str) -> BatchFunction:
    """Adds portions of the log to the summaries kept by day in ``path``.

    Called with a portion and its number. Only the days that the portion has
    rows for are written, each beside what other portions gave it, and a
    portion that is added again replaces itself.
    """
    return partitioned_batch_writer(path, day_summaries, "day")


def active_clients(summaries: DataFrame) -> DataFrame:
    """For each day with requests their number and the clients of the last 1, 7 and 30 days, from day summaries alone."""
    days = summaries.groupBy("day").agg(F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients"))
    ahead = days.select("requests", "clients", "day", F.explode(F.sequence(F.lit(0), F.lit(29))).alias("later"))
    told = ahead.groupBy(F.date_add("day", F.col("later")).alias("day"))
    own = F.sum(F.when(F.col("later") == 0, F.col("requests"))).alias("requests")
    merged = [F.hll_union_agg(F.when(F.col("later") < n, F.col("clients"))).alias(f"c{n}") for n in (1, 7, 30)]
    # Only days with a summary of their own have requests.
    wide = told.agg(own, *merged).where("requests is not null")
    return wide.select("day", "requests", *[F.hll_sketch_estimate(f"c{n}").alias(f"clients_{n}d") for n in (1, 7, 30)])


def heavy_clients(log: DataFrame, share: float = 0.01, least_requests: int = 500, tracked: int = 10_000) -> DataFrame:
    """Clients that send over ``share`` of an endpoint's requests: ``endpoint, ip, requests, endpoint_requests``.

    Each endpoint keeps a frequent-items sketch of at most ``tracked``
    addresses. Its counts are off by under 3.5 / ``tracked`` of the endpoint's
    requests, and exact up to three quarters of ``tracked`` addresses. No
    heavy client is missed; one that is short of the share by a few times that
    error may appear. Endpoints with fewer than ``least_requests`` are left out.
    """
    error = 5 / tracked
    if share <= 2 * error:
        raise ValueError(f"a share of {share} needs more than {10 / share:.0f} tracked addresses")
    most = int(1 / (share - 2 * error)) + 1
    known = log.where("ip is not null and endpoint is not null").groupBy("endpoint")
    sketched = known.agg(F.count("*").alias("endpoint_requests"), F.expr(f"approx_top_k(ip, {most}, {tracked})").alias("top"))
    listed = sketched.where(F.col("endpoint_requests") >= least_requests).select("endpoint", "endpoint_requests", F.inline("top").alias("ip", "requests"))
    heavy = listed.where(F.col("requests") > F.col("endpoint_requests") * (share - error))
    return heavy.select("endpoint", "ip", "requests", "endpoint_requests")


def outage_clients(log: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """The clients that used an endpoint during a spell of server errors, with their requests and failures.

    A spell goes on while the endpoint's next server error comes within
    ``gap_seconds``; ``errors`` counts all of them, those without an address
    too. A status that starts with 5 is a server error.
    """
    failed = F.coalesce(F.col("status_code").startswith("5"), F.lit(False))
    outages = spells(log.where(failed).select("endpoint", "ts"), "endpoint", "ts", gap_seconds, "errors")
    sent = log.where("ip is not null and endpoint is not null").select("endpoint", "ts", "ip", failed.cast("int").alias("failed"))
    during = interval_join(sent, outages, "endpoint", "ts", "spell_start", "spell_end")
    return during.groupBy("endpoint", "spell_start", "spell_end", "errors", "ip").agg(
        F.count("*").alias("requests"), F.sum("failed").alias("failed")
    ).select("endpoint", "spell_start", "spell_end", "errors", "ip", "requests", "failed")
