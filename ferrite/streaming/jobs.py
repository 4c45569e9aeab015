"""Stream jobs over arriving files.

Every job takes the folder files arrive in, a sink folder and a checkpoint
folder, starts the query and returns a :class:`StreamRun`. Sources read
with declared schemas. A run stops once it has read what has arrived, unless
``trigger`` says otherwise, such as ``{"processingTime": "2 seconds"}`` for one
that goes on until it is stopped.

``max_files_per_trigger`` bounds how many arriving files one micro-batch
reads. Jobs whose result does not depend on where batches start and end
(running totals, complete-mode windows, joins, results keyed by the
``batch_id`` the files arrive under) default to :data:`FILES_PER_TRIGGER`,
so a backlog is worked off in a few large batches rather than one per file,
while each batch's input stays bounded. The late-data job reads one file
per trigger, because its watermark is defined by arriving files; with a
watermark, which rows are late depends on where batches end, so watermarked
window streams should be given ``max_files_per_trigger=1`` for the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrite.functions import parse_iso_time, strip_ws, utc_day
from ferrite.operators import access_log as access_ops
from ferrite.operators import quotes as quote_ops
from ferrite.operators.joins import broadcast_if_small
from ferrite.operators import request_log as log_ops
from ferrite.operators import text as text_ops
from ferrite.operators import traffic as traffic_ops
from ferrite.schemas import AUTHOR, BOOK, LINE, QUOTE, REQUEST_LOG_TEXT, with_field
from ferrite.sources import stream_files, stream_lines
from ferrite.sources.sinks import changelog_writer, partitioned_batch_writer, running_snapshot_writer, snapshot_writer
from ferrite.streaming.runner import STATE_PARTITIONS, StreamRun, read_sink, setting, start_stream

BATCH_ID = T.StructField("batch_id", T.IntegerType())
# Files one micro-batch may read in jobs whose results ignore batch boundaries.
FILES_PER_TRIGGER = 32
STREAM_STATIC_JOIN_TYPES = ("inner", "left")
# A static side of a stream join is broadcast only up to this size.
MAX_STATIC_BROADCAST_BYTES = 32 << 20
_LATE_ROWS_BY_PREVIOUS_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"
_MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def _late_rows_by_latest_watermark(spark: SparkSession):
    """Start a single-aggregate watermarked query that judges late rows by the latest watermark.

    Spark judges late rows by the watermark one batch older than the one it
    evicts state with; that lag only serves chains of stateful operators.
    A query with one aggregate can judge lateness by the watermark of all
    earlier batches.
    """
    return setting(spark, _LATE_ROWS_BY_PREVIOUS_WATERMARK, "false")


def request_log_stream(spark: SparkSession, source: str, max_files: int, **csv_options: str) -> DataFrame:
    """The typed request log from arriving comma files."""
    schema = with_field(REQUEST_LOG_TEXT, "batch_id", T.IntegerType())
    return log_ops.type_request_log(stream_files(spark, source, "csv", schema, max_files, **csv_options))


def bad_user_requests_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    status: str = "400",
    endpoint: str = "/users",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    trigger: dict | None = None,
    **csv_options: str,
) -> StreamRun:
    """Append requests failing with ``status`` on ``endpoint`` as comma-log files arrive.

    A stateless filter: each batch's matches are appended to a Parquet file
    sink, which commits files per batch id, so a restart neither loses nor
    repeats rows.
    """
    log = request_log_stream(spark, source, max_files_per_trigger, **csv_options)
    hits = log_ops.requests_with_status_endpoint(log, status, endpoint)
    out = hits.select("ip", "ts", "method", "endpoint", "status_code", "latency", "batch_id")
    return start_stream(out, sink, checkpoint, "files", "append", trigger=trigger)


def server_errors_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_TRIGGER, trigger: dict | None = None
) -> StreamRun:
    """Append the requests that the server failed as raw comma-log lines arrive in text files.

    Lines are cut by position, so a missing field at the end is NULL and an
    empty one stays empty text.
    """
    lines = stream_lines(spark, path=source, lineSep="\n", maxFilesPerTrigger=str(max_files_per_trigger))
    errors = log_ops.server_errors(log_ops.type_request_lines(lines))
    return start_stream(errors.select(*log_ops.TYPED_COLUMNS), sink, checkpoint, "files", "append", trigger=trigger)


def latency_stats_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_TRIGGER, trigger: dict | None = None, **csv_options: str
) -> StreamRun:
    """Running max, min and mean latency per (method, endpoint), updated after every batch.

    Update mode emits only the groups a batch changed; the changelog sink
    keeps them per batch and the result is each group's latest row. The
    running totals live in the state store and survive a restart.
    """
    stats = log_ops.latency_stats(request_log_stream(spark, source, max_files_per_trigger, **csv_options))
    return start_stream(
        stats, sink, checkpoint, "changelog", "update", changelog_writer(sink), keys=["method", "endpoint"], trigger=trigger,
        state_partitions=STATE_PARTITIONS,
    )


ACCEPTED = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("ts", T.TimestampType()), T.StructField("request", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("status_code", T.StringType()), T.StructField("day", T.DateType()),
])
SET_ASIDE = T.StructType([T.StructField("raw", T.StringType())])


def access_log_intake_stream(
    spark: SparkSession,
    source: str,
    table: str,
    set_aside: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    trigger: dict | None = None,
) -> StreamRun:
    """Take in arriving pipe-form access lines: readable requests by UTC day in ``table``, other lines in ``set_aside``.

    A line is readable if it has a time and a status. Each micro-batch is
    parsed once and writes folders of its own in both places, so one that is
    retried after a stop replaces what it had written.
    """
    accept = partitioned_batch_writer(table, lambda parsed: parsed.where("raw is null").drop("raw").withColumn("day", utc_day(F.col("ts"))), "day")
    reject = changelog_writer(set_aside)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = access_ops.parse_access_lines(batch).persist()
        try:
            accept(parsed, batch_id)
            reject(parsed.where("raw is not null").select("raw"), batch_id)
        finally:
            parsed.unpersist()

    lines = stream_files(spark, source, "text", LINE, max_files_per_trigger, lineSep="\n")
    return start_stream(lines, table, checkpoint, "batches", "append", write, schema=ACCEPTED, trigger=trigger)


def access_log_intake_report(spark: SparkSession, table: str, set_aside: str) -> DataFrame:
    """Lines taken in per day, and in a row without a day those set aside, if there are any."""
    accepted = read_sink(spark, table, ACCEPTED).groupBy("day").agg(F.count("*").alias("lines"))
    others = read_sink(spark, set_aside, SET_ASIDE).agg(F.count("*").alias("lines")).where("lines > 0")
    return accepted.unionByName(others.select(F.lit(None).cast("date").alias("day"), "lines"))


def word_split_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int = FILES_PER_TRIGGER, trigger: dict | None = None) -> StreamRun:
    """Append the space-separated tokens of arriving text lines."""
    lines = stream_files(spark, source, fmt, LINE, max_files_per_trigger)
    return start_stream(text_ops.tokenize(lines), sink, checkpoint, "files", "append", trigger=trigger)


def char_counts_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, window: str = "5 seconds", fmt: str = "parquet", max_files_per_trigger: int = FILES_PER_TRIGGER, trigger: dict | None = None
) -> StreamRun:
    """Lines and characters received per ``window`` of arrival (processing) time.

    Arrival time is the micro-batch's clock time, so which window a line
    lands in depends on when it is read; the totals over all windows do
    not. The full table is re-emitted after every batch (complete mode).
    """
    lines = stream_files(spark, source, fmt, LINE, max_files_per_trigger)
    arrived = text_ops.char_count(lines.where(F.col("value").isNotNull())).withColumn("arrived_at", F.current_timestamp())
    counts = (
        arrived.groupBy(F.window("arrived_at", window).alias("window"))
        .agg(F.count("*").alias("lines"), F.sum("chars").alias("chars"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "lines", "chars")
    )
    return start_stream(counts, sink, checkpoint, "snapshot", "complete", snapshot_writer(sink), trigger=trigger)


def _quote_stream(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    schema = T.StructType([BATCH_ID, T.StructField("value", T.StringType())])
    return stream_files(spark, source, "parquet", schema, max_files)


def quote_batch_counts_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, measure: str = "ticker", max_files_per_trigger: int = FILES_PER_TRIGGER, trigger: dict | None = None
) -> StreamRun:
    """Per arriving batch: quotes per ticker (``measure="ticker"``) or volume per date (``"date"``).

    Each micro-batch is aggregated on its own inside ``foreachBatch``, so
    batches are never added together, and written below the batch's
    ``batch_id=<n>`` folder.
    """
    if measure == "ticker":
        schema = T.StructType([BATCH_ID, T.StructField("ticker", T.StringType()), T.StructField("quotes", T.LongType())])
    elif measure == "date":
        schema = T.StructType([BATCH_ID, T.StructField("date", T.DateType()), T.StructField("total_volume", T.LongType())])
    else:
        raise ValueError("measure must be 'ticker' or 'date'")

    def per_batch(batch: DataFrame) -> DataFrame:
        quotes = quote_ops.valid_quotes(quote_ops.parse_quotes(batch))
        if measure == "ticker":
            return quote_ops.ticker_counts(quotes, by=("batch_id",))
        return quote_ops.volume_by_date(quotes, by=("batch_id",))

    lines = _quote_stream(spark, source, max_files_per_trigger)
    writer = partitioned_batch_writer(sink, per_batch)
    return start_stream(lines, sink, checkpoint, "batches", "append", writer, keys=["batch_id", measure], schema=schema, trigger=trigger)


def quote_json_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_TRIGGER, trigger: dict | None = None) -> StreamRun:
    """Parse each arriving batch of the quote feed and save its valid quotes as JSON, one folder per batch.

    Folders are ``batch_id=<n>``; a batch without valid quotes writes
    nothing, and a retried batch replaces its own folder.
    """

    def per_batch(batch: DataFrame) -> DataFrame:
        return quote_ops.valid_quotes(quote_ops.parse_quotes(batch)).select("batch_id", *quote_ops.QUOTE_COLUMNS)

    lines = _quote_stream(spark, source, max_files_per_trigger)
    writer = partitioned_batch_writer(sink, per_batch, fmt="json")
    schema = T.StructType([BATCH_ID, *QUOTE.fields])
    return start_stream(lines, sink, checkpoint, "batches", "append", writer, fmt="json", schema=schema, trigger=trigger)


def quote_filter_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    ticker: str | None = None,
    min_volume: int | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    trigger: dict | None = None,
) -> StreamRun:
    """Append the valid quotes of arriving quote files that pass the given filters.

    ``ticker`` keeps one ticker (exact text); ``min_volume`` keeps quotes
    traded strictly above it. A stateless filter: each batch's matches are
    appended to a Parquet file sink with the ``batch_id`` they arrived in.
    """
    quotes = quote_ops.valid_quotes(quote_ops.parse_quotes(_quote_stream(spark, source, max_files_per_trigger)))
    if ticker is not None:
        quotes = quote_ops.for_ticker(quotes, ticker)
    if min_volume is not None:
        quotes = quote_ops.volume_above(quotes, min_volume)
    out = quotes.select("batch_id", *quote_ops.QUOTE_COLUMNS)
    return start_stream(out, sink, checkpoint, "files", "append", trigger=trigger)


def traffic_events_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Typed traffic events from arriving JSON Lines files, parsed by the same rules as batch lines."""
    schema = T.StructType([*LINE.fields, BATCH_ID])
    return traffic_ops.parse_traffic_lines(stream_files(spark, source, "text", schema, max_files_per_trigger, lineSep="\n"))


def traffic_events_once_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, lateness: str = "48 hours", max_files_per_trigger: int = 1, trigger: dict | None = None
) -> StreamRun:
    """Append each traffic event when it first arrives, and none of its copies.

    Copies are equal in id, domain, count and time. An event is remembered
    until its time lies ``lateness`` behind the latest one seen; copies that
    arrive after that are dropped as late, so none slips through. Events
    without an id or a time are left out.
    """
    events = traffic_events_stream(spark, source, max_files_per_trigger).where("id is not null and time is not null")
    once = events.withWatermark("time", lateness).dropDuplicates(traffic_ops.EVENT_COLUMNS)
    return start_stream(once, sink, checkpoint, "files", "append", trigger=trigger, state_partitions=STATE_PARTITIONS)


def traffic_window_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    duration: str = "1 hour",
    slide: str | None = None,
    by: tuple[str, ...] = (),
    top: bool = False,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    watermark: str | None = None,
    same_spelling: bool = False,
    each_batch: bool = False,
    trigger: dict | None = None,
) -> StreamRun:
    """Traffic totals per event-time window (and ``by`` columns), full table after every batch.

    Complete mode keeps every window in state, which is what re-emitting the
    full table requires. With ``top=True`` each snapshot is reduced to the
    busiest ``by`` value of every window (ties kept) before it is written.

    ``watermark`` (such as ``"2 hours"``) bounds the state instead: rows
    more than that behind the latest event time seen are dropped, windows
    the watermark has passed are released, and the query runs in update
    mode, emitting only changed windows. The result read back is each
    window's latest total. The watermark advances once per micro-batch, so
    ``max_files_per_trigger=1`` judges lateness file by file. Ranking needs every total of a window at once,
    so ``top`` cannot be combined with a watermark.

    ``same_spelling`` counts domains together that differ only in case or
    outer white space.

    ``each_batch`` writes the full table as it stands after each arriving
    ``batch_id``, however many of them a micro-batch reads. The state then
    holds a total for each batch that a window has rows from.
    """
    if each_batch and (top or watermark):
        raise ValueError("each_batch gives plain totals of complete mode; it cannot be combined with top or a watermark")
    events = traffic_events_stream(spark, source, max_files_per_trigger)
    if same_spelling:
        events = events.withColumn("domain", F.lower(strip_ws(F.col("domain"))))
    if watermark:
        if top:
            raise ValueError("top needs complete mode; it cannot be combined with a watermark")
        events = events.withWatermark("time", watermark)
    if each_batch:
        numbered = events.withColumn("batch_id", F.coalesce("batch_id", F.lit(-1)))
        shares = traffic_ops.window_totals(numbered, duration, slide, (*by, "batch_id"))
        writer = running_snapshot_writer(sink, ["window_start", "window_end", *by], "total_count")
        return start_stream(
            shares, sink, checkpoint, "snapshot", "complete", writer, schema=shares.drop("batch_id").schema, trigger=trigger,
            state_partitions=STATE_PARTITIONS,
        )
    totals = traffic_ops.window_totals(events, duration, slide, by)
    if watermark:
        keys = ["window_start", "window_end", *by]
        with _late_rows_by_latest_watermark(spark):
            return start_stream(totals, sink, checkpoint, "changelog", "update", changelog_writer(sink), keys=keys, trigger=trigger, state_partitions=STATE_PARTITIONS)
    if top:
        if len(by) != 1:
            raise ValueError("top needs exactly one 'by' column")

        def busiest(snapshot: DataFrame) -> DataFrame:
            return traffic_ops.top_per_window(snapshot, by[0])

        writer = snapshot_writer(sink, transform=busiest)
        return start_stream(totals, sink, checkpoint, "snapshot", "complete", writer, trigger=trigger, state_partitions=STATE_PARTITIONS)
    return start_stream(totals, sink, checkpoint, "snapshot", "complete", snapshot_writer(sink), trigger=trigger, state_partitions=STATE_PARTITIONS)


def domain_bursts_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    quiet: str = "30 minutes", lateness: str = "48 hours", max_files_per_trigger: int = 1, trigger: dict | None = None,
) -> StreamRun:
    """Append each burst of a domain's traffic once no row can change it: ``domain, burst_start, burst_end, events, total_count``.

    A burst goes on while the domain's next event comes within ``quiet``. Late
    events join the burst they belong to, and two bursts if they close the
    gap; events more than ``lateness`` behind the latest one are dropped. Each
    task merges its own events first, so a busy domain sends few rows on.
    """
    events = traffic_events_stream(spark, source, max_files_per_trigger).where("domain is not null and time is not null")
    bursts = events.withWatermark("time", lateness).groupBy("domain", F.session_window("time", quiet)).agg(
        F.min("time").alias("burst_start"), F.max("time").alias("burst_end"), F.count("*").alias("events"), F.sum("count").alias("total_count"))
    with setting(spark, _MERGE_BEFORE_SHUFFLE, "true"):
        return start_stream(bursts.drop("session_window"), sink, checkpoint, "files", "append", trigger=trigger, state_partitions=STATE_PARTITIONS)


def traffic_watermark_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    window: str = "5 minutes",
    delay: str = "10 minutes",
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamRun:
    """Window totals that accept rows up to ``delay`` late, in update mode.

    The watermark is the largest event time of earlier batches minus
    ``delay``; a row whose window ends at or before it is dropped, and a
    window's state is released once the watermark passes its end. Only
    the windows a batch changed are emitted.
    """
    events = traffic_events_stream(spark, source, max_files_per_trigger).withWatermark("time", delay)
    totals = traffic_ops.window_totals(events, window)
    with _late_rows_by_latest_watermark(spark):
        return start_stream(totals, sink, checkpoint, "changelog", "update", changelog_writer(sink), keys=["window_start"], trigger=trigger, state_partitions=STATE_PARTITIONS)


def _books(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    schema = T.StructType([*BOOK.fields, BATCH_ID])
    books = stream_files(spark, source, "json", schema, max_files)
    return books.select(F.col("id").alias("book_id"), F.col("name").alias("book_name"), "year")


def _authors(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("author_id"), F.col("name").alias("author_name"), "book_id")


def book_author_stream_join(
    spark: SparkSession,
    books_source: str,
    authors: DataFrame,
    sink: str,
    checkpoint: str,
    how: str = "inner",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    max_broadcast_bytes: int = MAX_STATIC_BROADCAST_BYTES,
    trigger: dict | None = None,
) -> StreamRun:
    """Match arriving books with a fixed author table; ``how`` is ``inner`` or ``left``.

    A stream-static join keeps no state: each batch of books is joined with
    the author table as it is. Join types that would need the stream's
    past rows (right, full) are refused here, before anything starts. An
    author table of at most ``max_broadcast_bytes`` (by the planner's
    statistics when the query starts) is broadcast, so no batch shuffles
    either side; a larger one is left to the planner.
    """
    if how not in STREAM_STATIC_JOIN_TYPES:
        raise ValueError(f"a stream joined to a static table supports {STREAM_STATIC_JOIN_TYPES}, not {how!r}")
    books = _books(spark, books_source, max_files_per_trigger)
    static = broadcast_if_small(_authors(authors), max_broadcast_bytes)
    joined = books.join(static, "book_id", how)
    out = joined.select("book_id", "book_name", "year", "author_id", "author_name")
    return start_stream(out, sink, checkpoint, "files", "append", trigger=trigger)


def book_author_stream_stream_join(
    spark: SparkSession,
    books_source: str,
    authors_source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    trigger: dict | None = None,
) -> StreamRun:
    """Inner join of two arriving streams; a match is emitted once, when its later side arrives.

    Both sides are kept in state without expiry, as matches may come any
    number of batches apart. Where records carry the time they were sent,
    :func:`book_author_timed_join` holds a bounded state instead.
    """
    books = _books(spark, books_source, max_files_per_trigger)
    author_schema = T.StructType([*AUTHOR.fields, BATCH_ID])
    authors = _authors(stream_files(spark, authors_source, "json", author_schema, max_files_per_trigger))
    joined = books.join(authors, "book_id", "inner")
    out = joined.select("book_id", "book_name", "year", "author_id", "author_name")
    return start_stream(out, sink, checkpoint, "files", "append", trigger=trigger)


def book_author_timed_join(
    spark: SparkSession,
    books_source: str,
    authors_source: str,
    sink: str,
    checkpoint: str,
    apart: str = "12 hours",
    delay: str = "10 minutes",
    how: str = "inner",
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamRun:
    """Join arriving books and authors that were sent at most ``apart`` from each other; ``how`` is ``inner`` or ``left``.

    Both sides carry ``sent_at``, an ISO time read as UTC, and may arrive up
    to ``delay`` behind the latest time of their own side. With that and the
    bound between the two times, Spark releases rows that can no longer match.

    A left join also gives each book without an author, with NULLs, once its
    time has passed on both sides. A book that wasn't given a time or an id can't
    match and comes at once.
    """
    if how not in STREAM_STATIC_JOIN_TYPES:
        raise ValueError(f"how must be one of {STREAM_STATIC_JOIN_TYPES}, not {how!r}")

    def sent(source: str, schema: T.StructType) -> DataFrame:
        schema = T.StructType([*schema.fields, T.StructField("sent_at", T.StringType()), BATCH_ID])
        records = stream_files(spark, source, "json", schema, max_files_per_trigger)
        return records.withColumn("sent_at", parse_iso_time(F.col("sent_at")))

    books = sent(books_source, BOOK).select(
        F.col("id").alias("book_id"), F.col("name").alias("book_name"), "year", F.col("sent_at").alias("book_sent_at"))
    authors = sent(authors_source, AUTHOR).where("book_id is not null and sent_at is not null").select(
        F.col("book_id").alias("of_book"), F.col("id").alias("author_id"), F.col("name").alias("author_name"), F.col("sent_at").alias("author_sent_at"))
    near = F.expr(f"author_sent_at between book_sent_at - interval {apart} and book_sent_at + interval {apart}")
    placed = F.col("book_id").isNotNull() & F.col("book_sent_at").isNotNull()
    joined = books.where(placed).withWatermark("book_sent_at", delay).join(
        authors.withWatermark("author_sent_at", delay), (F.col("book_id") == F.col("of_book")) & near, how).drop("of_book")
    if how == "left":
        nothing = [F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in ("author_id", "author_name", "author_sent_at")]
        joined = joined.unionByName(books.where(~placed).select("*", *nothing))
    return start_stream(joined, sink, checkpoint, "files", "append", trigger=trigger, state_partitions=STATE_PARTITIONS)
