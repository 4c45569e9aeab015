"""Table layout: partitioning, bucketing, caching and partition profiles."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def repartition_even(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over exactly ``partitions`` partitions of near-equal size."""
    return df.repartition(partitions)


def repartition_by_key(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Hash-partition into ``partitions`` so equal keys share a partition (NULL keys included)."""
    return df.repartition(partitions, *keys)


def coalesce_partitions(df: DataFrame, partitions: int) -> DataFrame:
    """Merge whole partitions down to ``partitions`` without a shuffle."""
    return df.coalesce(partitions)


def partition_profile(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows per partition, one row for every partition including empty ones.

    Columns: ``partition_id``, ``rows`` and ``share`` (of all rows). Counting
    is a per-partition aggregate; only one number per partition moves.
    ``partitions`` is the frame's partition count when the caller knows it
    (after ``repartition(n, ...)`` it is ``n``). Without it the count is
    taken from ``df.rdd``, which for a shuffled frame under adaptive
    execution first runs the shuffle's map stage as a job of its own.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count("*").alias("rows"))
    ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    profile = ids.join(F.broadcast(counts), "partition_id", "left").fillna(0, ["rows"])
    total = F.sum("rows").over(Window.partitionBy())
    return profile.withColumn("share", F.col("rows") / F.greatest(total, F.lit(1)))


def write_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int,
    path: str | None = None,
    files_per_bucket: int = 4,
) -> None:
    """Save ``df`` as a Parquet catalog table in ``buckets`` buckets by ``key``, sorted within files.

    The table is replaced if it exists. ``path`` makes the table external
    at that location. Each bucket is written by ``files_per_bucket`` tasks,
    so a key with a large share of the rows is too; raise it for large
    tables. Joins on ``key`` still read bucket by bucket without a shuffle.
    """
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_bucket))
    shaped = df.repartitionById(buckets * files_per_bucket, (bucket * files_per_bucket + salt).cast("int"))
    writer = shaped.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` cached for the ``with`` block, then release it.

    MEMORY_AND_DISK spills partitions that do not fit instead of recomputing them.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_table(spark: SparkSession, df: DataFrame, name: str):
    """Register ``df`` as view ``name`` and cache it eagerly (``CACHE TABLE``) for the block."""
    df.createOrReplaceTempView(name)
    spark.sql(f"CACHE TABLE `{name}`")
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"UNCACHE TABLE IF EXISTS `{name}`")
        spark.catalog.dropTempView(name)
