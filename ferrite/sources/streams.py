"""Stream readers.

Arriving files are the scalable feed: Spark lists the folder each trigger,
takes files it has not seen (oldest first) and records them in the query's
checkpoint, so a restarted query neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: How far a file's modification time may lie behind the newest one's.
MAX_FILE_AGE = "90d"


def stream_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
    **options: str,
) -> DataFrame:
    """A streaming frame over files arriving in ``path`` (csv, json, text or parquet).

    A declared schema is required: a stream cannot infer one without
    re-reading its input. ``max_files_per_trigger=1`` makes every arriving
    file its own micro-batch, which per-batch results depend on.
    ``max_bytes_per_trigger`` bounds a micro-batch by input size instead,
    the better bound when file sizes vary; it takes precedence over the file
    count, as Spark accepts only one of the two. Sub-folders named
    ``key=value`` fill the partition columns the schema names.

    Spark remembers the files it has read for ``max_file_age``, counted from
    the newest file's modification time, and skips files older than that. So
    an always-on stream's memory has a bound, but a copy that keeps the time
    of a much older original needs a larger value. The option ``cleanSource``
    with ``sourceArchiveDir`` moves finished files out of ``path``, which keeps
    listing it fast.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", max_file_age)
    if fmt == "csv":
        reader = reader.options(
            header="false", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
        )
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**options).load(path)


def stream_lines(spark: SparkSession, fmt: str = "text", **options: str) -> DataFrame:
    """Unbounded raw lines in a ``value`` column from any line source.

    ``fmt="text"`` with ``path=...`` watches a folder as :func:`stream_files` does; ``fmt="socket"`` with
    ``host`` and ``port`` reads a TCP feed for demonstrations (a socket source
    keeps no offsets, so it cannot resume after a failure).
    """
    reader = spark.readStream.format(fmt).option("maxFileAge", MAX_FILE_AGE)
    path = options.pop("path", None)
    reader = reader.options(**options)
    return reader.load(path) if path else reader.load()
