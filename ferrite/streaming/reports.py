"""Reports that are kept up to date by day as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrite.functions import utc_day
from ferrite.operators.request_log import type_request_log
from ferrite.schemas import REQUEST_LOG_TEXT, with_field
from ferrite.sources import stream_files
from ferrite.streaming.jobs import FILES_PER_TRIGGER
from ferrite.streaming.runner import StreamRun, start_stream

ENDPOINT_DAY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("endpoint", T.StringType()), T.StructField("requests", T.LongType()),
    T.StructField("clients", T.LongType()), T.StructField("errors", T.LongType()), T.StructField("mean_latency", T.DoubleType()),
    T.StructField("last_batch_id", T.IntegerType()),
])


#: Into how many files at most goes what one arriving file adds to a day.
SHARE_PARTS = 4


def file_shares(log: DataFrame) -> DataFrame:
    """What each arriving file adds to a day: one row per day, file, endpoint and client.

    Rows are dealt out by day, file and a part of the clients, so that writing
    by day and file gives few files however many tasks there are.
    """
    failed = F.coalesce(F.col("status_code").startswith("5"), F.lit(False)).cast("long")
    part = F.pmod(F.hash("ip"), F.lit(SHARE_PARTS))
    rows = log.select(utc_day(F.col("ts")).alias("day"), "batch_id", part.alias("part"), "endpoint", "ip", failed.alias("failed"), "latency")
    return rows.repartition("day", "batch_id", "part").groupBy("day", "batch_id", "part", "endpoint", "ip").agg(
        F.count("*").alias("requests"), F.sum("failed").alias("errors"), F.sum("latency").alias("latency"), F.count("latency").alias("timed")).drop("part")


def endpoint_days(shares: DataFrame) -> DataFrame:
    """The report of the days in ``shares``; clients are counted exactly, one row per client before they meet."""
    sums = [F.sum(c).alias(c) for c in ("requests", "errors", "latency", "timed")]
    clients = shares.groupBy("day", "endpoint", "ip").agg(*sums, F.max("batch_id").alias("last_batch_id"))
    report = clients.groupBy("day", "endpoint").agg(*sums, F.count("ip").alias("clients"), F.max("last_batch_id").alias("last_batch_id"))
    mean = F.try_divide(F.col("latency"), F.col("timed")).alias("mean_latency")
    return report.select("day", "endpoint", "requests", "clients", "errors", mean, "last_batch_id")


def daily_endpoint_report_stream(
    spark: SparkSession, source: str, report: str, shares: str, set_aside: str, checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER, trigger: dict | None = None, **csv_options: str,
) -> StreamRun:
    """Keep a report per day and endpoint in ``report`` while comma-log files arrive.

    A file is known by its ``batch_id``. What it adds to each day is kept in
    ``shares`` below the day and the file, so a file that is delivered again
    replaces its own part. Only the days that new files have rows for are
    computed again, from their shares, not from the log. Rows without a time
    or an endpoint go to ``set_aside`` as they came.
    """
    def replace(rows: DataFrame, path: str, *folders: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)

    def write(batch: DataFrame, _: int) -> None:
        placed = F.col("ts").isNotNull() & F.col("endpoint").isNotNull()
        typed = type_request_log(batch.withColumn("line", F.struct(*REQUEST_LOG_TEXT.fieldNames())), ("batch_id", "line"))
        log = typed.withColumn("line", F.when(~placed, F.col("line"))).persist()
        try:
            read = log.where(placed)
            replace(file_shares(read), shares, "day", "batch_id")
            replace(log.where(~placed).select("line.*", "batch_id"), set_aside, "batch_id")
            days = [r.day for r in read.select(utc_day(F.col("ts")).alias("day")).distinct().collect()]
            if days:
                replace(endpoint_days(spark.read.parquet(shares).where(F.col("day").isin(days))), report, "day")
        finally:
            log.unpersist()

    lines = stream_files(spark, source, "csv", with_field(REQUEST_LOG_TEXT, "batch_id", T.IntegerType()), max_files_per_trigger, **csv_options)
    return start_stream(lines, report, checkpoint, "batches", "append", write, schema=ENDPOINT_DAY, trigger=trigger)
