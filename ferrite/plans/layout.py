"""Layout jobs over the purchase and user tables: partitioning, bucketing, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrite.functions import wall_clock_as_utc
from ferrite.operators import joins
from ferrite.operators import layout as ops
from ferrite.plans.joins import ORDER_COLUMNS, USER_COLUMNS
from ferrite.session import work_dir
from ferrite.sources import read_table

BUCKETED_TABLES = {"users": "users_bucketed", "purchases": "purchases_bucketed"}
SOURCE_PROPERTY = "ferrite.source"


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The order table with ``ordered_at`` as a UTC timestamp (it is stored without a zone)."""
    purchases = read_table(spark, folder, "purchases")
    return purchases.withColumn("ordered_at", wall_clock_as_utc(F.col("ordered_at")))


def repartition_even_job(spark: SparkSession, folder: str, partitions: int = 20) -> DataFrame:
    """The order table spread round-robin over ``partitions`` near-equal partitions."""
    return ops.repartition_even(read_purchases(spark, folder), partitions)


def repartition_by_key_job(spark: SparkSession, folder: str, partitions: int = 10, key: str = "user_id") -> DataFrame:
    """The order table hash-partitioned so each user's orders share one partition."""
    return ops.repartition_by_key(read_purchases(spark, folder), partitions, key)


def coalesce_partitions_job(spark: SparkSession, folder: str, start: int = 20, end: int = 5) -> DataFrame:
    """The order table in ``start`` partitions, merged down to ``end`` without a second shuffle."""
    return ops.coalesce_partitions(ops.repartition_even(read_purchases(spark, folder), start), end)


def partition_profile_job(spark: SparkSession, folder: str, partitions: int = 10, key: str = "user_id") -> DataFrame:
    """Rows per partition of the order table hash-partitioned by ``key``.

    Shows what a keyed shuffle does to a skewed key: the partition holding
    the busiest user stands out, and empty partitions are listed with 0.
    """
    return ops.partition_profile(ops.repartition_by_key(read_purchases(spark, folder), partitions, key), partitions)


#: Folders that this process made for bucketed tables, the latest last.
_MADE: list[str] = []


def source_state(spark: SparkSession, folder: str, name: str) -> str:
    """A digest of the names, sizes and times of a table's files; their contents are not read."""
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{name}.parquet")
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{state[0]}:{state[1]}"


def remove_replaced_copies(spark: SparkSession) -> int:
    """Delete the bucketed copies that this process made and has replaced since; return their number.

    Call it when no DataFrame read from an earlier copy is in use any more.
    Copies made by other processes or in a location of the caller's are left
    alone.
    """
    replaced, _MADE[:] = _MADE[:-1], _MADE[-1:]
    for made in replaced:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return len(replaced)


def write_bucketed_tables(
    spark: SparkSession, folder: str, buckets: int = 8, location: str | None = None, files_per_bucket: int = 4
) -> DataFrame:
    """Save users and purchases as Parquet catalog tables, ``buckets`` buckets by user id.

    Both tables are replaced. They are external tables under ``location``
    (a fresh folder under the session's checkpoint root by default) and
    remember the state of their source files in a table property, so readers
    can tell whether the input has changed since. ``files_per_bucket`` tasks
    write each bucket. Copies that a run replaces stay on disk until
    :func:`remove_replaced_copies`. Returns one row per table: source, row_count (read back from the
    written table) and bucket_count.
    """
    root = location or work_dir(spark, "bucketed")
    if not location:
        _MADE.append(root)
    state = {source: source_state(spark, folder, source) for source in BUCKETED_TABLES}
    counts = []
    for source, table in BUCKETED_TABLES.items():
        ops.write_bucketed(
            read_table(spark, folder, source), table, "user_id", buckets, path=f"{root}/{table}", files_per_bucket=files_per_bucket
        )
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{state[source]}')")
        counts.append(
            spark.table(table).agg(F.count("*").alias("row_count")).select(
                F.lit(source).alias("source"), "row_count", F.lit(buckets).alias("bucket_count")
            )
        )
    return counts[0].unionByName(counts[1])


def _built_from(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == SOURCE_PROPERTY).collect()
    return rows[0]["value"] if rows else None


def bucketed_tables_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the two bucketed tables and report their row counts."""
    return write_bucketed_tables(spark, folder)


def purchases_users_bucketed_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their users, read from the bucketed tables: neither side is shuffled.

    The tables are (re)written first when missing or when the source files differ from those they were built from.
    Equal bucket counts on the join key let Spark join bucket to bucket.
    """
    if any(_built_from(spark, t) != source_state(spark, folder, s) for s, t in BUCKETED_TABLES.items()):
        write_bucketed_tables(spark, folder)
    orders = spark.table(BUCKETED_TABLES["purchases"]).select(*ORDER_COLUMNS)
    users = spark.table(BUCKETED_TABLES["users"]).select("user_id", *USER_COLUMNS)
    return joins.sort_merge_join(orders, users, "user_id").select(*ORDER_COLUMNS, *USER_COLUMNS)


PURCHASES_ROWS_SQL = """
SELECT transaction_id, user_id, channel_id, sku, amount, ordered_at, order_state FROM purchases
"""

BUCKETED_TABLES_WRITE_SQL = """
SELECT 'users' AS source, count(*) AS row_count, 8 AS bucket_count FROM users
UNION ALL
SELECT 'purchases', count(*), 8 FROM purchases
"""
