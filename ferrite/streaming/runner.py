"""Starting, draining and reading back streaming queries."""

from __future__ import annotations

from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferrite.sources.sinks import BatchFunction, hadoop_path, latest_snapshot, read_changelog

# Sink kinds: "files" (append-mode file sink), "snapshot" (complete result,
# written anew every batch), "changelog" (changed rows per batch) and "batches"
# (per-batch folders written by partitioned_batch_writer).
SINK_KINDS = ("files", "snapshot", "changelog", "batches")
#: Enough partitions for the state of streams whose micro-batches are small. Each is committed after every micro-batch.
STATE_PARTITIONS = 4
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Start a query with a session setting; it keeps that setting, and the session gets its own value back."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@dataclass
class StreamRun:
    """A started streaming query and where its result lands."""

    query: StreamingQuery
    sink: str
    kind: str
    schema: T.StructType
    keys: list[str] = field(default_factory=list)
    fmt: str = "parquet"

    def wait(self, timeout_seconds: float = 3600) -> StreamRun:
        """Block until a bounded (available-now) run has finished; re-raise its failure."""
        finished = self.query.awaitTermination(timeout_seconds)
        if not finished:
            self.query.stop()
            raise TimeoutError(f"stream {self.query.name or self.query.id} still running after {timeout_seconds}s")
        error = self.query.exception()
        if error is not None:
            raise error
        return self

    def stop(self) -> None:
        self.query.stop()

    def result(self, spark: SparkSession) -> DataFrame:
        """The result the sink holds now, as a batch DataFrame."""
        if self.kind == "changelog" and (latest := read_changelog(spark, self.sink, self.keys)) is not None:
            return latest.select(*self.schema.fieldNames())
        sink = latest_snapshot(spark, self.sink) or self.sink if self.kind == "snapshot" else self.sink
        rows = read_sink(spark, sink, self.schema, self.fmt)
        if self.kind == "batches" and self.keys:
            # An arriving batch read in several micro-batches has a part of its counts or sums from each.
            totals = [F.sum(c).alias(c) for c in self.schema.fieldNames() if c not in self.keys]
            return rows.groupBy(*self.keys).agg(*totals)
        return rows


def read_sink(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """What a stream has written to ``path`` so far; no rows if it has written nothing yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def start_stream(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    kind: str,
    mode: str = "append",
    batch_function: BatchFunction | None = None,
    keys: list[str] | None = None,
    fmt: str = "parquet",
    trigger: dict | None = None,
    schema: T.StructType | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamRun:
    """Start ``df`` writing to ``sink`` with its checkpoint at ``checkpoint``.

    ``trigger`` defaults to ``{"availableNow": True}``: process what has
    arrived, honouring the source's per-trigger file limit, then stop. Pass
    ``{"processingTime": "5 seconds"}`` for an always-on query. The
    checkpoint makes the run restartable: offsets, state and sink commits
    survive a failure or stop.

    ``state_partitions`` is the most partitions that the query's state is kept
    in, if the session's shuffles have more. The first start settles it for
    the checkpoint's life. On a local disk, checkpoint files are written with
    plain file calls, as the default way starts a process for each.
    """
    if kind not in SINK_KINDS:
        raise ValueError(f"kind must be one of {SINK_KINDS}")
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch_function is not None:
        writer = writer.foreachBatch(batch_function)
    else:
        writer = writer.format(fmt).option("path", sink)
    spark = df.sparkSession
    with ExitStack() as settings:
        if state_partitions and state_partitions < int(spark.conf.get(_SHUFFLE_PARTITIONS)):
            settings.enter_context(setting(spark, _SHUFFLE_PARTITIONS, str(state_partitions)))
        if hadoop_path(spark, checkpoint)[0].getUri().getScheme() == "file" and not spark.conf.get(_CHECKPOINT_FILES, None):
            settings.enter_context(setting(spark, _CHECKPOINT_FILES, _PLAIN_FILES))
        query = writer.start()
    return StreamRun(query, sink, kind, schema or df.schema, list(keys or []), fmt)
