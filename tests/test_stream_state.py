"""Stream jobs that keep state per key, on random made-up feeds and against plain versions; each run is stopped halfway and restarted."""

from __future__ import annotations

import datetime as dt
import json
import random
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ferrite.sources.sinks import compact_changelog, read_changelog
from ferrite.streaming import jobs, reports
from ferrite.streaming.runner import setting
from tests.test_streaming import _folders, _land

START = dt.datetime(2024, 3, 4)
HOUR = 3600


def moment(seconds):
    return START + dt.timedelta(seconds=seconds)


def told(value):
    """Seconds since the start of a collected timestamp."""
    return None if value is None else round((value.replace(tzinfo=None) - START).total_seconds())


def halves(batches, land):
    """Land half of the batches, hand over, land the rest, hand over again."""
    for part in (batches[: len(batches) // 2], batches[len(batches) // 2 :]):
        for batch in part:
            land(batch)
        yield


def plain_alerts(rows):
    """Alerts by walking through the log batch by batch."""
    latest, clients, out = None, {}, []
    for batch in sorted({b for b, *_ in rows}):
        now = [r for r in rows if r[0] == batch]
        before = {ip: c["last"] for ip, c in clients.items()}
        for _, ip, at, status in sorted(now, key=lambda r: (r[2], r[3][0] not in "45")):
            if (latest is not None and at <= latest - 24 * HOUR) or at < before.get(ip, at):
                continue
            client = clients.get(ip)
            if client is None or at - client["last"] > 24 * HOUR:
                client = clients[ip] = {"streak": 0, "failing": False}
            client["last"] = at
            if status[0] in "45":
                client["streak"] += 1
                if client["streak"] == 5:
                    client["failing"] = True
                    out.append((ip, "failing", at, batch))
            else:
                if client["failing"]:
                    out.append((ip, "recovered", at, batch))
                client.update(streak=0, failing=False)
        latest = max([r[2] for r in now] + ([latest] if latest is not None else []))
    return sorted(out)


def test_books_without_an_author_come_once(spark):
    rng = random.Random(9)
    books_in, sink, checkpoint = _folders(spark, "left-join")
    authors_in = books_in + "-authors"
    books, authors = [], []
    for batch in range(10):
        for n in range(12):
            sent = batch * 6 * HOUR + rng.randrange(6 * HOUR)
            books.append((batch, rng.randrange(40), f"b{batch}-{n}", None if n == 0 else sent))
            authors.append((batch, 100 * batch + n, rng.choice([rng.randrange(50), None]), batch * 6 * HOUR + rng.randrange(6 * HOUR)))
    iso = lambda s: None if s is None else moment(s).isoformat()

    def land(batch):
        _land(books_in, batch, [json.dumps({"id": i, "name": n, "year": 1, "sent_at": iso(s)}) for b, i, n, s in books if b == batch], "json")
        _land(authors_in, batch, [json.dumps({"id": i, "name": "x", "book_id": k, "sent_at": iso(s)}) for b, i, k, s in authors if b == batch], "json")

    for _ in halves(range(10), land):
        run = jobs.book_author_timed_join(spark, books_in, authors_in, sink, checkpoint, delay="6 hours", how="left").wait(600)
    got = [(r.book_name, told(r.book_sent_at), r.author_id) for r in run.result(spark).collect()]
    assert len(got) == len(set(got))
    end = min(max(b[3] or 0 for b in books), max(a[3] for a in authors))
    expected, open_ones = set(), set()
    for _, book, name, sent in books:
        partners = {a for _, a, k, s in authors if sent is not None and k == book and abs(s - sent) <= 12 * HOUR}
        expected |= {(name, sent, a) for a in partners}
        if not partners:
            (open_ones if sent is not None and sent > end - 18 * HOUR - 1 else expected).add((name, sent, None))
    assert expected <= set(got) <= expected | open_ones and any(a is None and s is not None for _, s, a in got)


def test_bursts_join_over_late_rows_and_come_once(spark):
    rng = random.Random(10)
    source, sink, checkpoint = _folders(spark, "bursts")
    events = []
    for batch in range(16):
        for _ in range(14):
            at = batch * 5 * HOUR + rng.randrange(20) * 900 - rng.choice([0, 0, 0, 20 * HOUR])
            events.append((batch, rng.choice(["a", "b"]), max(at, 0), rng.choice([1, 5, None])))
    # Exactly the quiet time apart, closed by a row that comes a day later; one second more is another burst.
    events += [(0, "c", 0, 1), (0, "c", 3600, 2), (4, "c", 1800, 4), (0, "c", 3600 + 1801, 8), (1, "d", 5, None)]

    def land(batch):
        rows = [{"id": "e", "domain": d, "count": n, "time": moment(at).isoformat()} for b, d, at, n in events if b == batch]
        _land(source, batch, [json.dumps(r) for r in rows] + ['{"id": "e", "domain": "a", "count": 1}', "{"], "json")

    for _ in halves(range(16), land):
        run = jobs.domain_bursts_stream(spark, source, sink, checkpoint).wait(600)
    got = {(r.domain, told(r.burst_start), told(r.burst_end), r.events, r.total_count) for r in run.result(spark).collect()}
    assert run.result(spark).count() == len(got)
    times = defaultdict(list)
    for _, domain, at, count in events:
        times[domain].append((at, count))
    whole, end = set(), max(e[2] for e in events)
    for domain, rows in times.items():
        rows.sort(key=lambda r: r[0])
        burst = []
        for at, count in [*rows, (10**9, None)]:
            if burst and at - burst[-1][0] > 1800:
                counts = [c for _, c in burst if c is not None]
                whole.add((domain, burst[0][0], burst[-1][0], len(burst), sum(counts) if counts else None))
                burst = []
            burst.append((at, count))
    due = {b for b in whole if b[2] <= end - 49 * HOUR}
    assert due <= got <= whole and ("c", 0, 3600, 3, 7) in got and ("c", 5401, 5401, 1, 8) in got and ("d", 5, 5, 1, None) in got


def test_a_daily_report_takes_late_and_repeated_files(spark):
    """Made-up log files: a late row changes its own day alone, and a file delivered again changes nothing."""
    source, report, checkpoint = _folders(spark, "endpoint-days")
    shares, aside = report + "-shares", report + "-aside"
    day = 24 * HOUR
    files = {
        0: [f"a,{moment(5)},GET,/x,200,10", f"b,{moment(6)},GET,/x,500,", f"a,{moment(7)},GET,/y,503,-", "a,never,GET,/x,200,1"],
        1: [f"a,{moment(day)},GET,/x,200,5", f",{moment(day)},GET,/x,200,7"],
        2: [f"c,{moment(9)},GET,/x,200,20", f"c,{moment(2 * day)},GET,,200,20"],
    }

    def rows():
        run = reports.daily_endpoint_report_stream(spark, source, report, shares, aside, checkpoint).wait(600)
        return {(r.day.day, r.endpoint): tuple(r)[2:] for r in run.result(spark).collect()}

    for batch in (0, 1):
        _land(source, batch, files[batch], "csv")
    first = {(4, "/x"): (2, 2, 1, 10.0, 0), (4, "/y"): (1, 1, 1, None, 0), (5, "/x"): (2, 1, 0, 6.0, 1)}
    assert rows() == first
    untouched = spark.read.parquet(report).where("endpoint = '/x' and requests = 2 and errors = 0").inputFiles()
    for batch in (2, 0):
        _land(source, batch, files[batch], "csv")
        assert rows() == first | {(4, "/x"): (3, 3, 1, 15.0, 2)}
    assert {f for f in untouched if "day=2024-03-05" in f} <= set(spark.read.parquet(report).inputFiles())
    assert {(r.batch_id, r.timestamp, r.endpoint) for r in spark.read.parquet(aside).collect()} == {(0, "never", "/x"), (2, str(moment(2 * day)), None)}


def test_shares_of_a_file_are_written_to_few_files(spark):
    """However many tasks there are: each would write a file of its own for every day and arriving file."""
    columns = ["concat('c', id) AS ip", "timestamp_seconds(id) AS ts", "concat('/', id % 3) AS endpoint", "'200' AS status_code", "id AS latency", "int(id div 1000) AS batch_id"]
    log = spark.range(400).selectExpr(*columns)
    with setting(spark, "spark.sql.shuffle.partitions", "40"), setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        tasks = reports.file_shares(log).select("ip", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 400 and len({r.task for r in tasks}) <= reports.SHARE_PARTS


def test_a_changelog_is_compacted_between_restarts(spark):
    """Made-up latencies: totals stay right while old changes are merged, removed, and merged again after a cut-off try."""
    source, sink, checkpoint = _folders(spark, "compacted")
    keys, sent = ["method", "endpoint"], defaultdict(list)
    for batch in range(9):
        for n in range(3):
            sent[f"/{(batch + n) % 5}"].append(10 * batch + n)
        lines = [f"a,{moment(0)},GET,/{(batch + n) % 5},200,{10 * batch + n}" for n in range(3)]
        _land(source, batch, lines, "csv")
        run = jobs.latency_stats_stream(spark, source, sink, checkpoint, max_files_per_trigger=1).wait(600)
        if batch % 3 == 2:
            done = compact_changelog(spark, sink, keys)
            assert done and compact_changelog(spark, sink, keys) == []
            if batch == 5:
                for folder in done:
                    shutil.rmtree(folder.removeprefix("file:"))
        elif batch == 6:
            # One that was cut off has no mark of success and isn't read.
            read_changelog(spark, sink, keys).limit(0).write.parquet(f"{sink}/_compacted/upto=99")
            (spark.sparkContext._jvm.java.io.File(f"{sink}/_compacted/upto=99/_SUCCESS")).delete()
        got = {r.endpoint: (r.max_latency, r.min_latency, r.mean_latency) for r in run.result(spark).collect()}
        assert got == {e: (max(v), min(v), sum(v) / len(v)) for e, v in sent.items()}
