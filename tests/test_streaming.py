"""Stream jobs on small arriving files written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from ferrite.session import work_dir
from ferrite.streaming import jobs

_CLOCK = [time.time() - 100_000]


def _land(root: str, batch: int, lines: list[str], suffix: str) -> None:
    """Drop one arriving file for ``batch`` under ``root/batch_id=<batch>``, newer than all before it."""
    folder = os.path.join(root, f"batch_id={batch}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{uuid.uuid4().hex}.{suffix}")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("".join(line + "\n" for line in lines))
    _CLOCK[0] += 10
    os.utime(path, (_CLOCK[0], _CLOCK[0]))


def _folders(spark, name):
    root = work_dir(spark, name)
    return root + "/in", root + "/out", root + "/checkpoint"


def _event(domain: str, count: int | None, time_text: str) -> str:
    return json.dumps({"id": f"{domain}-{time_text}", "domain": domain, "count": count, "time": time_text})


# Made-up events, one per arriving batch: time and count. With ten minutes of delay and five-minute windows
# 14:09 comes after its window was closed, 14:12 is late but counts, and the window of 14:17 ends exactly at
# the watermark that 14:30 sets, so it is dropped.
LATE_EVENTS = [("14:02", 3), ("14:21", 2), ("14:09", 5), ("14:12", 1), ("14:30", 4), ("14:17", 7), ("14:24", 6)]
ON_TIME_TOTALS = {("14:00", 3), ("14:10", 1), ("14:20", 8), ("14:30", 4)}


def _late_totals(spark, name):
    source, sink, checkpoint = _folders(spark, name)
    for batch, (hhmm, count) in enumerate(LATE_EVENTS):
        _land(source, batch, [_event("a.example", count, f"2024-03-06T{hhmm}:00")], "json")
    run = jobs.traffic_watermark_stream(spark, source, sink, checkpoint).wait(600)
    return {(r.window_start.strftime("%H:%M"), r.total_count) for r in run.result(spark).collect()}


def test_late_rows_follow_the_watermark_of_earlier_batches(spark):
    assert _late_totals(spark, "late-rows") == ON_TIME_TOTALS


def test_late_rows_with_state_in_rocksdb(spark):
    from ferrite.session import ROCKSDB_STATE_STORE

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        assert _late_totals(spark, "late-rows-rocksdb") == ON_TIME_TOTALS
    finally:
        spark.conf.set(key, before)


def test_late_rows_in_one_batch_all_count(spark):
    source, sink, checkpoint = _folders(spark, "one-batch")
    _land(source, 0, [_event("a.example", n, f"2024-03-06T{t}:00") for t, n in LATE_EVENTS], "json")
    run = jobs.traffic_watermark_stream(spark, source, sink, checkpoint).wait(600)
    got = {(r.window_start.strftime("%H:%M"), r.total_count) for r in run.result(spark).collect()}
    assert got == {("14:00", 3), ("14:05", 5), ("14:10", 1), ("14:15", 7), ("14:20", 8), ("14:30", 4)}


def _land_quotes(spark, source, batch, files):
    """Several files of one arriving batch."""
    lines = [f"AAA,2024.3.4,1,2,0.5,1.5,1.5,{n}" for n in range(2 * files)]
    before = set(glob.glob(f"{source}/*/*.parquet"))
    spark.createDataFrame([(line,) for line in lines], "value string").repartition(files).write.mode("append").parquet(f"{source}/batch_id={batch}")
    for path in set(glob.glob(f"{source}/*/*.parquet")) - before:
        _CLOCK[0] += 10
        os.utime(path, (_CLOCK[0], _CLOCK[0]))


@pytest.mark.parametrize("files, per_trigger", [(3, 1), (40, jobs.FILES_PER_TRIGGER)])
def test_files_of_one_batch_keep_all_rows_over_several_micro_batches(spark, files, per_trigger):
    source, sink, checkpoint = _folders(spark, f"split-batch-{files}")
    _land_quotes(spark, source, 0, files)
    run = lambda: jobs.quote_json_stream(spark, source, sink, checkpoint, max_files_per_trigger=per_trigger).wait(600)
    assert run().result(spark).count() == 2 * files
    _land_quotes(spark, source, 0, 1)
    assert run().result(spark).count() == 2 * files + 2
    counts = jobs.quote_batch_counts_stream(spark, source, sink + "-counts", checkpoint + "-counts", max_files_per_trigger=per_trigger)
    assert [tuple(r) for r in counts.wait(600).result(spark).collect()] == [(0, "AAA", 2 * files + 2)]


def test_a_retried_micro_batch_adds_no_rows(spark):
    from ferrite.sources.sinks import partitioned_batch_writer

    path = _folders(spark, "retried")[1]
    write = partitioned_batch_writer(path, lambda batch: batch)
    for run in (0, 1, 1):
        write(spark.createDataFrame([(5, run)], "batch_id int, value int"), run)
    assert sorted(r.value for r in spark.read.parquet(path).collect()) == [0, 1]


def test_a_file_with_an_old_time_is_read(spark):
    source, sink, checkpoint = _folders(spark, "old-file")
    _land(source, 0, LOG_ROWS[0], "csv")
    jobs.bad_user_requests_stream(spark, source, sink, checkpoint).wait(600)
    _land(source, 1, LOG_ROWS[1], "csv")
    old = glob.glob(f"{source}/batch_id=1/*")[0]
    os.utime(old, (_CLOCK[0] - 10 * 86_400,) * 2)
    for _ in range(2):
        run = jobs.bad_user_requests_stream(spark, source, sink, checkpoint).wait(600)
    assert sorted(r.ip for r in run.result(spark).collect()) == ["10.0.0.1", "10.0.0.3"]


def test_an_always_on_run_takes_in_files_until_stopped(spark):
    source, sink, checkpoint = _folders(spark, "always-on")
    _land(source, 0, [_event("a.example", 1, "2024-03-06T10:00:00")], "json")
    run = jobs.traffic_window_stream(spark, source, sink, checkpoint, max_files_per_trigger=1, trigger={"processingTime": "1 second"})
    try:
        run.query.processAllAvailable()
        _land(source, 1, [_event("a.example", 2, "2024-03-06T10:30:00")], "json")
        run.query.processAllAvailable()
        assert run.query.isActive
        assert [r.total_count for r in run.result(spark).collect()] == [3]
        assert len([p for p in run.query.recentProgress if p["numInputRows"]]) == 2
    finally:
        run.stop()


LOG_ROWS = [
    ["10.0.0.1,2024-03-04 10:00:00,GET,/users,400,87", "10.0.0.2,2024-03-04 10:00:01,GET,/users ,400,5"],
    ["10.0.0.3,2024-03-04 11:00:00,POST,/users,400,", "10.0.0.4,bad,GET,/users,200,9"],
    ["10.0.0.5,2024-03-04 12:00:00,GET,/users,400, 100"],
    ["10.0.0.6,2024-03-04 13:00:00,GET,/Users,400,1"],
    ["10.0.0.7,2024-03-04 14:00:00,GET,/users,400,9"],
]


def test_log_filter_resumes_without_loss_or_repeat(spark):
    source, sink, checkpoint = _folders(spark, "log-filter")
    for batch in range(3):
        _land(source, batch, LOG_ROWS[batch], "csv")
    first = jobs.bad_user_requests_stream(spark, source, sink, checkpoint).wait(600)
    assert sorted(r.ip for r in first.result(spark).collect()) == ["10.0.0.1", "10.0.0.3", "10.0.0.5"]
    for batch in range(3, 5):
        _land(source, batch, LOG_ROWS[batch], "csv")
    again = jobs.bad_user_requests_stream(spark, source, sink, checkpoint).wait(600)
    rows = again.result(spark).collect()
    assert sorted(r.ip for r in rows) == ["10.0.0.1", "10.0.0.3", "10.0.0.5", "10.0.0.7"]
    by_ip = {r.ip: r for r in rows}
    assert by_ip["10.0.0.5"].latency == 100 and by_ip["10.0.0.3"].latency is None
    assert by_ip["10.0.0.7"].batch_id == 4


def test_running_latency_stats_survive_restart(spark):
    source, sink, checkpoint = _folders(spark, "latency")
    for batch in range(2):
        _land(source, batch, LOG_ROWS[batch], "csv")
    jobs.latency_stats_stream(spark, source, sink, checkpoint).wait(600)
    for batch in range(2, 5):
        _land(source, batch, LOG_ROWS[batch], "csv")
    run = jobs.latency_stats_stream(spark, source, sink, checkpoint).wait(600)
    stats = {(r.method, r.endpoint): (r.max_latency, r.min_latency, r.mean_latency) for r in run.result(spark).collect()}
    assert stats[("GET", "/users")] == (100, 9, (87 + 9 + 100 + 9) / 4)
    assert stats[("POST", "/users")] == (None, None, None)
    assert stats[("GET", "/users ")] == (5, 5, 5.0)


QUOTES = [
    ["Ticker,Date,Open,High,Low,Close,Adj Close,Volume", "AAA,2024.3.4,1,2,0.5,1.5,1.5,100", "BBB,2024.3.4,1,2,0.5,1.5,1.5,7"],
    ["AAA,2024.3.5,1,2,0.5,1.5,1.5,50", "AAA,2024.3.5,1,2,0.5,1.5,1.5,50"],
    ["AAA,2024.3.6,1,2,0.5", ""],
    ["AAA,2024.3.6,1,2,0.5,1.5,1.5,1"],
]


def _quote_files(spark, name):
    source, sink, checkpoint = _folders(spark, name)
    for batch, lines in enumerate(QUOTES):
        frame = spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1)
        path = f"{source}/batch_id={batch}"
        frame.write.parquet(path)
        _CLOCK[0] += 10
        for name_ in os.listdir(path):
            os.utime(os.path.join(path, name_), (_CLOCK[0], _CLOCK[0]))
    return source, sink, checkpoint


def test_quote_counts_are_per_batch(spark):
    source, sink, checkpoint = _quote_files(spark, "quote-counts")
    run = jobs.quote_batch_counts_stream(spark, source, sink, checkpoint, "ticker").wait(600)
    got = sorted((r.batch_id, r.ticker, r.quotes) for r in run.result(spark).collect())
    assert got == [(0, "AAA", 1), (0, "BBB", 1), (1, "AAA", 2), (3, "AAA", 1)]


def test_quote_json_writes_one_folder_per_batch_with_quotes(spark):
    source, sink, checkpoint = _quote_files(spark, "quote-json")
    run = jobs.quote_json_stream(spark, source, sink, checkpoint).wait(600)
    assert sorted(d for d in os.listdir(sink) if d.startswith("batch_id=")) == ["batch_id=0", "batch_id=1", "batch_id=3"]
    rows = run.result(spark).collect()
    assert sorted((r.batch_id, r.ticker, r.date, r.volume) for r in rows) == [
        (0, "AAA", dt.date(2024, 3, 4), 100),
        (0, "BBB", dt.date(2024, 3, 4), 7),
        (1, "AAA", dt.date(2024, 3, 5), 50),
        (1, "AAA", dt.date(2024, 3, 5), 50),
        (3, "AAA", dt.date(2024, 3, 6), 1),
    ]


def test_quote_json_resumes_after_a_stop_without_loss_or_repeat(spark):
    source, sink, checkpoint = _folders(spark, "quote-json-restart")

    def land(batch):
        frame = spark.createDataFrame([(line,) for line in QUOTES[batch]], "value string").coalesce(1)
        path = f"{source}/batch_id={batch}"
        frame.write.parquet(path)
        _CLOCK[0] += 10
        for name_ in os.listdir(path):
            os.utime(os.path.join(path, name_), (_CLOCK[0], _CLOCK[0]))

    for batch in (0, 1):
        land(batch)
    first = jobs.quote_json_stream(spark, source, sink, checkpoint, max_files_per_trigger=1).wait(600)
    assert first.result(spark).count() == 4
    for batch in (2, 3):
        land(batch)
    second = jobs.quote_json_stream(spark, source, sink, checkpoint, max_files_per_trigger=1).wait(600)
    processed = [p["numInputRows"] for p in second.query.recentProgress if p["numInputRows"] > 0]
    assert processed == [2, 1]
    rows = second.result(spark).collect()
    assert sorted((r.batch_id, r.volume) for r in rows) == [(0, 7), (0, 100), (1, 50), (1, 50), (3, 1)]


BOOKS = [[{"id": 1, "name": "One", "year": 1900}], [{"id": 2, "name": "Two", "year": None}], [{"id": 1, "name": "One", "year": 1900}]]
AUTHORS = [[{"id": 10, "name": "Ann", "book_id": 2}], [{"id": 11, "name": "Bo", "book_id": 1}, {"id": 12, "name": "Cy", "book_id": None}]]


def test_stream_static_join_refuses_unsupported_types(spark):
    source, sink, checkpoint = _folders(spark, "refuse")
    authors = spark.createDataFrame([(1, "a", 1)], "id bigint, name string, book_id bigint")
    for how in ("right", "full"):
        with pytest.raises(ValueError):
            jobs.book_author_stream_join(spark, source, authors, sink, checkpoint, how)
    assert not os.path.exists(checkpoint)


def test_stream_static_left_join_keeps_every_book(spark):
    source, sink, checkpoint = _folders(spark, "left")
    for batch, rows in enumerate(BOOKS):
        _land(source, batch, [json.dumps(r) for r in rows], "json")
    authors = spark.createDataFrame([(11, "Bo", 1), (12, "Cy", 1), (13, "Di", None)], "id bigint, name string, book_id bigint")
    run = jobs.book_author_stream_join(spark, source, authors, sink, checkpoint, "left").wait(600)
    got = sorted((r.book_id, r.author_id) for r in run.result(spark).collect())
    assert got == [(1, 11), (1, 11), (1, 12), (1, 12), (2, None)]


def test_stream_stream_join_matches_across_batches(spark):
    root = work_dir(spark, "two-streams")
    books_in, authors_in = root + "/books", root + "/authors"
    for batch, rows in enumerate(BOOKS):
        _land(books_in, batch, [json.dumps(r) for r in rows], "json")
    for batch, rows in enumerate(AUTHORS):
        _land(authors_in, batch, [json.dumps(r) for r in rows], "json")
    # One file per trigger, so the matching book and author rows arrive in different batches.
    run = jobs.book_author_stream_stream_join(
        spark, books_in, authors_in, root + "/out", root + "/checkpoint", max_files_per_trigger=1
    ).wait(600)
    got = sorted((r.book_id, r.book_name, r.author_name) for r in run.result(spark).collect())
    assert got == [(1, "One", "Bo"), (1, "One", "Bo"), (2, "Two", "Ann")]
    assert len([p for p in run.query.recentProgress if p["numInputRows"] > 0]) >= 3


def test_stream_stream_join_in_large_batches_equals_one_file_per_batch(spark):
    root = work_dir(spark, "two-streams-bulk")
    books_in, authors_in = root + "/books", root + "/authors"
    for batch, rows in enumerate(BOOKS):
        _land(books_in, batch, [json.dumps(r) for r in rows], "json")
    for batch, rows in enumerate(AUTHORS):
        _land(authors_in, batch, [json.dumps(r) for r in rows], "json")
    run = jobs.book_author_stream_stream_join(spark, books_in, authors_in, root + "/out", root + "/checkpoint").wait(600)
    got = sorted((r.book_id, r.book_name, r.author_name) for r in run.result(spark).collect())
    assert got == [(1, "One", "Bo"), (1, "One", "Bo"), (2, "Two", "Ann")]


def test_word_stream_equals_batch_tokens(spark):
    source, sink, checkpoint = _folders(spark, "words")
    _land(source, 0, ["IT is  It", ""], "txt")
    _land(source, 1, ["data, data\tß "], "txt")
    run = jobs.word_split_stream(spark, source, sink, checkpoint, fmt="text").wait(600)
    words = sorted(r.word for r in run.result(spark).collect())
    assert words == sorted(["IT", "is", "", "It", "", "data,", "data\tß", ""])


def test_processing_time_counts_total_every_character(spark):
    source, sink, checkpoint = _folders(spark, "chars")
    _land(source, 0, ["abc", "ß데"], "txt")
    _land(source, 1, [""], "txt")
    run = jobs.char_counts_stream(spark, source, sink, checkpoint, fmt="text").wait(600)
    totals = run.result(spark).agg(F.sum("lines"), F.sum("chars")).first()
    assert tuple(totals) == (3, 5)


def test_quote_filters_on_a_stream(spark):
    source, sink, checkpoint = _folders(spark, "quote-filter")
    _land(source, 0, ["Ticker,Date,Open,High,Low,Close,Adj Close,Volume", "ABC,2024.3.4,1,2,0.5,1.5,1.5,300"], "txt")
    _land(source, 1, ["ABC,2024.3.5,1,2,0.5,1.5,1.5,100", "XYZ,2024.3.5,1,2,0.5,1.5,1.5,900", "ABC,2024.3.6,1,2,1,1,1,n/a"], "txt")
    text = spark.read.text(source)
    staged = work_dir(spark, "quote-filter-parquet")
    text.write.partitionBy("batch_id").parquet(staged)
    run = jobs.quote_filter_stream(spark, staged, sink, checkpoint, ticker="ABC", min_volume=200).wait(600)
    got = sorted((r.batch_id, r.ticker, str(r.date), r.volume) for r in run.result(spark).collect())
    assert got == [(0, "ABC", "2024-03-04", 300)]


def test_window_totals_with_a_watermark_release_old_windows(spark):
    source, sink, checkpoint = _folders(spark, "hourly-watermark")
    _land(source, 0, [_event("a.example", 2, "2024-03-04T10:10:00"), _event("b.example", 1, "2024-03-04T10:20:00")], "json")
    _land(source, 1, [_event("a.example", 3, "2024-03-04T13:05:00")], "json")
    # Three hours behind the latest event: past the one-hour watermark, so dropped.
    _land(source, 2, [_event("a.example", 5, "2024-03-04T10:30:00"), _event("a.example", 1, "2024-03-04T12:45:00")], "json")
    run = jobs.traffic_window_stream(
        spark, source, sink, checkpoint, "1 hour", watermark="1 hour", max_files_per_trigger=1
    ).wait(600)
    got = {(r.window_start.strftime("%H:%M"), r.total_count) for r in run.result(spark).collect()}
    assert got == {("10:00", 3), ("12:00", 1), ("13:00", 3)}
    state = run.query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] <= 2
    with pytest.raises(ValueError):
        jobs.traffic_window_stream(spark, source, sink, checkpoint, by=("domain",), top=True, watermark="1 hour")


def test_stream_static_join_broadcasts_a_small_author_table(spark, capsys):
    source, sink, checkpoint = _folders(spark, "static-broadcast")
    for batch, rows in enumerate(BOOKS):
        _land(source, batch, [json.dumps(r) for r in rows], "json")
    authors = spark.createDataFrame([(11, "Bo", 1), (12, "Cy", 2)], "id bigint, name string, book_id bigint")
    run = jobs.book_author_stream_join(spark, source, authors, sink, checkpoint, "inner").wait(600)
    run.query.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert sorted((r.book_id, r.author_id) for r in run.result(spark).collect()) == [(1, 11), (1, 11), (2, 12)]
    big = jobs.book_author_stream_join(
        spark, source, authors, sink + "-big", checkpoint + "-big", "inner", max_broadcast_bytes=0
    ).wait(600)
    assert sorted((r.book_id, r.author_id) for r in big.result(spark).collect()) == [(1, 11), (1, 11), (2, 12)]


# Made-up access lines: two readable days, one line without a status, an empty one and an unreadable time.
ACCESS_LINES = [
    '1.1.1.1 | [5/Mar/2024:23:59:59] | "GET /a HTTP/1.1" | 200 | 5', '1.1.1.1 | [06/Mar/2024:00:00:00] | "GET /a" | 404',
    "1.1.1.2 | [06/Mar/2024:10:00:00]", "", '1.1.1.3 | [99/Mar/2024:10:00:00] | "GET /b" | 200',
]


def _taken_in(spark, table, set_aside):
    return {(str(r.day) if r.day else None, r.lines) for r in jobs.access_log_intake_report(spark, table, set_aside).collect()}


def test_access_lines_are_all_accounted_for_across_restarts(spark):
    source, table, checkpoint = _folders(spark, "intake")
    aside = table + "-aside"
    os.makedirs(source)
    start = lambda **more: jobs.access_log_intake_stream(spark, source, table, aside, checkpoint, **more)
    assert _taken_in(spark, table, aside) == set()
    _land(source, 0, ACCESS_LINES, "txt")
    for _ in range(2):
        start().wait(600)
        assert _taken_in(spark, table, aside) == {("2024-03-05", 1), ("2024-03-06", 1), (None, 3)}
    always_on = start(trigger={"processingTime": "2 seconds"})
    try:
        _land(source, 1, ACCESS_LINES[:1] * 3, "txt")
        always_on.query.processAllAvailable()
    finally:
        always_on.stop()
    assert _taken_in(spark, table, aside) == {("2024-03-05", 4), ("2024-03-06", 1), (None, 3)}
    raw = {r.raw for r in spark.read.parquet(aside).collect()}
    assert raw == set(ACCESS_LINES[2:])


def test_traffic_events_pass_once_whenever_their_copies_arrive(spark):
    source, sink, checkpoint = _folders(spark, "events-once")
    a, b, late = _event("a.example", 1, "2024-03-04T10:00:00"), _event("b.example", None, "2024-03-04T11:00:00"), _event("c.example", 1, "2024-03-07T12:00:00")
    other = a.replace('"count": 1', '"count": 2')
    no_id = '{"domain": "a.example", "count": 1, "time": "2024-03-04T10:00:00"}'
    run = lambda: {(r.domain, r["count"], r.batch_id) for r in jobs.traffic_events_once_stream(spark, source, sink, checkpoint).wait(600).result(spark).collect()}
    _land(source, 0, [a, a, b, no_id], "json")
    _land(source, 1, [a, other, "not json"], "json")
    first = {("a.example", 1, 0), ("b.example", None, 0), ("a.example", 2, 1)}
    assert run() == first
    # After a restart, and after its event was forgotten, a copy still adds nothing.
    for batch, lines in enumerate([[b, late], [late], [a, b]], 2):
        _land(source, batch, lines, "json")
    rows = jobs.traffic_events_once_stream(spark, source, sink, checkpoint).wait(600).result(spark).collect()
    assert {(r.domain, r["count"], r.batch_id) for r in rows} == first | {("c.example", 1, 2)} and len(rows) == 4


def test_books_and_authors_match_only_within_the_time_bound(spark):
    books, sink, checkpoint = _folders(spark, "timed-join")
    authors = books + "-authors"
    _land(books, 0, [json.dumps({"id": n, "name": f"b{n}", "year": None, "sent_at": t}) for n, t in [(1, "2024-03-04T12:00:00"), (2, None), (None, "2024-03-04T12:00:00")]], "json")
    times = {10: "2024-03-04T00:00:00", 11: "2024-03-03T23:59:59.999999", 12: "2024-03-05T00:00:00", 13: "2024-03-05T00:00:00.000001", 14: None}
    _land(authors, 0, [json.dumps({"id": k, "name": "x", "book_id": 1, "sent_at": t}) for k, t in times.items() if k < 12], "json")
    _land(authors, 1, [json.dumps({"id": k, "name": "x", "book_id": 1, "sent_at": t}) for k, t in times.items() if k >= 12], "json")
    _land(books, 1, [json.dumps({"id": 1, "name": "again", "year": 5, "sent_at": "2024-03-05T12:00:00"})], "json")
    run = jobs.book_author_timed_join(spark, books, authors, sink, checkpoint).wait(600)
    got = sorted((r.book_name, r.author_id) for r in run.result(spark).collect())
    assert got == [("again", 12), ("again", 13), ("b1", 10), ("b1", 12)]


def test_server_errors_from_raw_lines(spark):
    source, sink, checkpoint = _folders(spark, "test-server-errors")
    # Made-up lines: a cut one, one with an extra field, a status that only starts like an error.
    _land(source, 0, ["10.0.0.1,2024-03-05 10:00:00,GET,/a,503,12", "10.0.0.2,x,GET,/a,500", "10.0.0.3,,,/b,5000,1", ""], "txt")
    _land(source, 1, ["10.0.0.4,2024-03-05 10:00:01,POST,/c,599,7,more", "10.0.0.5,2024-03-05 10:00:01,GET,/c,200,7"], "txt")
    run = jobs.server_errors_stream(spark, source, sink, checkpoint, max_files_per_trigger=1).wait(120)
    got = {r.ip: (r.ts is not None, r.status_code, r.latency) for r in run.result(spark).collect()}
    assert got == {"10.0.0.1": (True, "503", 12), "10.0.0.2": (False, "500", None), "10.0.0.4": (True, "599", 7)}


def test_a_snapshot_sink_keeps_what_it_has_not_written(spark, tmp_path):
    from ferrite.sources.sinks import latest_snapshot, snapshot_writer

    (tmp_path / "notes.txt").write_text("not of this sink")
    write = snapshot_writer(str(tmp_path))
    assert latest_snapshot(spark, str(tmp_path)) is None
    for batch in range(4):
        write(spark.range(batch + 1), batch)
    write(spark.range(9), 3)  # the last batch again, as after a failure
    assert spark.read.parquet(latest_snapshot(spark, str(tmp_path))).count() == 9
    assert sorted(p.name for p in tmp_path.iterdir()) == ["_batch=2", "_batch=3", "notes.txt"]


def test_one_micro_batch_gives_the_totals_after_each_arriving_batch(spark):
    source, sink, checkpoint = _folders(spark, "each-batch")
    hours = [("10", 1), ("10", 2), ("11", None), ("10", 4), ("11", 8)]
    tables = [{"10": 1}, {"10": 3}, {"10": 3, "11": None}, {"10": 7, "11": None}, {"10": 7, "11": 8}]

    def table(rows):
        return {r.window_start.strftime("%H"): r.total_count for r in rows.collect()}

    for first, upto in ((0, 3), (3, 5)):
        for batch in range(first, upto):
            _land(source, batch, [_event("a.example", hours[batch][1], f"2024-03-06T{hours[batch][0]}:30:00")], "json")
        run = jobs.traffic_window_stream(spark, source, sink, checkpoint, each_batch=True).wait(600)
        assert [p["numInputRows"] for p in run.query.recentProgress if p["numInputRows"]] == [upto - first]
        written = f"{sink}/_batch={run.query.lastProgress['batchId']}"
        assert {n: table(spark.read.parquet(f"{written}/after={n}")) for n in range(first, upto)} == dict(enumerate(tables[first:upto], first))
        assert table(run.result(spark)) == tables[upto - 1]
    # A further file of an earlier batch counts in the latest table.
    _land(source, 1, [_event("a.example", 16, "2024-03-06T10:40:00")], "json")
    run = jobs.traffic_window_stream(spark, source, sink, checkpoint, each_batch=True).wait(600)
    assert table(run.result(spark)) == {"10": 23, "11": 8}
