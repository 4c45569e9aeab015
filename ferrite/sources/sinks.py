"""Stream sinks built on ``foreachBatch``.

``foreachBatch`` hands each micro-batch to a function as a plain DataFrame
together with its batch id. The writers below make every write idempotent
per batch id, so a batch Spark retries after a failure replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "_batch"

BatchFunction = Callable[[DataFrame, int], None]


def snapshot_writer(path: str, fmt: str = "parquet", transform: Callable[[DataFrame], DataFrame] | None = None, partition_by: str | None = None) -> BatchFunction:
    """For complete mode: each batch writes the whole (optionally transformed) result to ``path/_batch=<id>``.

    The snapshot before the latest stays, for readers that have begun with
    it; older ones that this writer wrote are deleted. Nothing else in
    ``path`` is touched. :func:`latest_snapshot` finds the one to read.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        folder = f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"
        writer = out.write.mode("overwrite").format(fmt)
        (writer.partitionBy(partition_by) if partition_by else writer).save(folder)
        if folder not in written:
            written.append(folder)
        while len(written) > 2:
            fs, old = hadoop_path(batch.sparkSession, written.pop(0))
            fs.delete(old, True)

    return write


#: Below a snapshot that holds several tables: each as it stood after one arriving batch, in ``after=<id>``.
AFTER_COL = "after"


def running_snapshot_writer(path: str, keys: list[str], total: str, by: str = "batch_id") -> BatchFunction:
    """For complete mode with sums per arriving batch: the whole result as it stands after each of them.

    ``total`` is summed up over the batches ``by``, in their order. So one
    micro-batch can read many of them, and writes the table after each to
    ``path/_batch=<id>/after=<by>``. A batch that adds no row gives none. Rows
    that come later for an earlier batch count from the next table on.
    """
    write_snapshot = snapshot_writer(path, partition_by=AFTER_COL)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        in_turn = Window.partitionBy(*keys).orderBy(by)
        running = batch.select(*keys, by, F.sum(total).over(in_turn).alias(total), F.lead(by).over(in_turn).alias("until")).persist()
        try:
            earlier = [p for n, p in _batches(spark, path, BATCH_COL).items() if n < batch_id]
            seen = max(_numbered(spark, earlier[-1], AFTER_COL), default=None) if earlier else None
            arrived = sorted(r[0] for r in running.select(by).distinct().collect())
            new = [n for n in arrived if seen is None or n > seen] or arrived[-1:]
            if new:
                after = F.explode(F.filter(F.lit(new), lambda n: (n >= F.col(by)) & (F.col("until").isNull() | (n < F.col("until")))))
                write_snapshot(running.select(*keys, total, after.alias(AFTER_COL)), batch_id)
        finally:
            running.unpersist()

    return write


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """The folders ``name=<id>`` in ``path`` by id, in its order."""
    fs, root = hadoop_path(spark, path)
    found = [item.getPath() for item in fs.listStatus(root)] if fs.exists(root) else []
    return dict(sorted((int(p.getName().split("=")[1]), p.toString()) for p in found if p.getName().startswith(f"{name}=")))


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """The folder of the last table written whole to ``path``, or None if there is none yet."""
    written = _batches(spark, path, BATCH_COL)
    if not written:
        return None
    latest = written[max(written)]
    tables = _numbered(spark, latest, AFTER_COL)
    return tables[max(tables)] if tables else latest


def changelog_writer(path: str) -> BatchFunction:
    """For update mode: keep each batch's changed rows in ``path/_batch=<id>``.

    Each batch writes its own folder, so a retried batch overwrites only
    that folder, and no write has to list or rename the folders of earlier
    batches. Read the latest value of every key with :func:`read_changelog`,
    and keep the log short with :func:`compact_changelog`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")

    return write


#: Below a changelog: the latest rows of all batches up to one, in ``upto=<id>``. Readers of the whole folder skip it.
COMPACTED = "_compacted"


def _batches(spark: SparkSession, path: str, name: str, after: int = -1) -> dict[int, str]:
    """The folders ``name=<id>`` in ``path`` that were written whole, by id, from the one after ``after`` on."""
    numbered = _numbered(spark, path, name)
    return {n: p for n, p in numbered.items() if n > after and hadoop_path(spark, p)[0].exists(hadoop_path(spark, f"{p}/_SUCCESS")[1])}


def _changes(spark: SparkSession, path: str, keys: list[str], last: int | None = None) -> tuple[DataFrame | None, list[int]]:
    """The latest row per key up to batch ``last``, with the batch it came in, and the batches read since the last compaction."""
    compacted = _batches(spark, f"{path.rstrip('/')}/{COMPACTED}", "upto")
    upto = max(compacted, default=-1)
    since = {n: p for n, p in _batches(spark, path, BATCH_COL, upto).items() if last is None or n <= last}
    parts = [spark.read.parquet(compacted[upto])] if compacted else []
    if since:
        parts.append(spark.read.option("basePath", path).parquet(*since.values()).withColumn(BATCH_COL, F.col(BATCH_COL).cast("long")))
    if not parts:
        return None, []
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_last"))
    return latest.select(*keys, "_last.*"), list(since)


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The latest row of every key, from the last compaction and the batches after it; None if nothing was written."""
    rows, _ = _changes(spark, path, keys)
    return None if rows is None else rows.drop(BATCH_COL)


def compact_changelog(spark: SparkSession, path: str, keys: list[str]) -> list[str]:
    """Put the latest row of every key of all finished batches in one place; returns the folders no longer read.

    The stream may go on meanwhile. Its latest batch is left out, as a restart
    may write that one again. A compaction that was cut off isn't read, and can
    simply be run again. The folders returned can be deleted once no reader
    uses them.
    """
    batches = list(_batches(spark, path, BATCH_COL))
    if len(batches) < 2:
        return []
    rows, merged = _changes(spark, path, keys, batches[-2])
    if not merged:
        return []
    root = path.rstrip("/")
    rows.write.mode("overwrite").parquet(f"{root}/{COMPACTED}/upto={merged[-1]}")
    earlier = [p for n, p in _batches(spark, f"{root}/{COMPACTED}", "upto").items() if n < merged[-1]]
    return [*earlier, *(f"{root}/{BATCH_COL}={n}" for n in merged)]


RUN_COL = "run"


def partitioned_batch_writer(
    path: str,
    transform: Callable[[DataFrame], DataFrame],
    partition_col: str = "batch_id",
    fmt: str = "parquet",
) -> BatchFunction:
    """Write ``transform(batch)`` into ``path/<partition_col>=<value>/run=<micro-batch>`` folders.

    The files of one arriving batch can fall into several micro-batches;
    each of those has a folder of its own below the batch's, so none
    replaces the rows of another. Dynamic partition overwrite replaces only
    the folders a micro-batch writes, so one that is retried replaces its
    own output. A micro-batch whose result has no rows writes no folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            transform(batch)
            .withColumn(RUN_COL, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col, RUN_COL)
            .format(fmt)
            .save(path)
        )

    return write
