"""Join jobs over user, visit, channel, purchase, book and author tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrite.functions import wall_clock_as_utc
from ferrite.operators import joins as ops
from ferrite.operators.timelines import as_of_join
from ferrite.schemas import BOOK
from ferrite.sources import read_json, read_table

ORDER_COLUMNS = ["transaction_id", "user_id", "sku", "amount", "order_state"]
USER_COLUMNS = ["login", "name", "email", "user_state"]


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users").select("user_id", "name")


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visits").select("user_id", "visits")


def visits_join_job(spark: SparkSession, folder: str, how: str) -> DataFrame:
    """User names and visit counts joined on user id with join type ``how``."""
    joined = ops.join_using(_names(spark, folder), _visits(spark, folder), "user_id", how)
    return joined.select("user_id", "name", "visits")


def visits_inner_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names with visit counts where both sides have the id."""
    return visits_join_job(spark, folder, "inner")


def visits_left_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every name, with visit counts where there are any."""
    return visits_join_job(spark, folder, "left")


def visits_right_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit count, with the user's name where there is one."""
    return visits_join_job(spark, folder, "right")


def visits_full_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """All names and all visit counts, matched where possible."""
    joined = ops.full_join(_names(spark, folder), _visits(spark, folder), "user_id")
    return joined.select("user_id", "name", "visits")


def named_user_visits_job(spark: SparkSession, folder: str, name: str = "Chris") -> DataFrame:
    """Visit counts of users with exactly the given name.

    The name filter is applied to the user side before the join, so it
    reaches the Parquet scan and only matching users are shuffled.
    """
    names = _names(spark, folder).where(F.col("name") == name)
    return ops.join_using(names, _visits(spark, folder), "user_id", "inner").select("user_id", "name", "visits")


def visits_sorted_by_user_job(spark: SparkSession, folder: str) -> DataFrame:
    """All visit rows in ascending user id order, NULL ids first.

    A global sort: Spark samples the keys, range-partitions the rows and
    sorts each range, so no single task sorts everything. Rows of one user
    may come in any order, so the visit count breaks ties: the range
    boundaries can then fall inside a user with very many rows instead of
    sending all of them to one task.
    """
    return in_user_order(_visits(spark, folder))


def in_user_order(visits: DataFrame) -> DataFrame:
    """Visit rows sorted by user id (NULL first), ties broken by visit count (NULL first)."""
    return visits.orderBy(F.col("user_id").asc_nulls_first(), F.col("visits").asc_nulls_first())


def users_channels_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user paired with every sales channel (the channel table is a small, bounded dimension)."""
    channels = read_table(spark, folder, "channels").select("channel_id", F.col("name").alias("channel_name"))
    paired = ops.cross_join(_names(spark, folder), channels)
    return paired.select("user_id", "name", "channel_id", "channel_name")


def purchases_channel_broadcast_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their channel's name, the channel table broadcast so orders never shuffle."""
    orders = read_table(spark, folder, "purchases").select("transaction_id", "channel_id", "amount")
    channels = read_table(spark, folder, "channels").select("channel_id", F.col("name").alias("channel_name"))
    joined = ops.broadcast_join(orders, channels, "channel_id")
    return joined.select("transaction_id", "channel_id", "channel_name", "amount")


def _orders_and_users(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, folder, "purchases").select(*ORDER_COLUMNS)
    users = read_table(spark, folder, "users").select("user_id", *USER_COLUMNS)
    return orders, users


def purchases_users_sort_merge_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their users, both sides shuffled on user id and merged in key order."""
    orders, users = _orders_and_users(spark, folder)
    return ops.sort_merge_join(orders, users, "user_id").select(*ORDER_COLUMNS, *USER_COLUMNS)


def purchases_users_copartitioned_join_job(spark: SparkSession, folder: str, partitions: int = 10) -> DataFrame:
    """Orders with their users after partitioning both alike by user id; the join adds no shuffle."""
    orders, users = _orders_and_users(spark, folder)
    joined = ops.copartitioned_join(orders, users, "user_id", partitions)
    return joined.select(*ORDER_COLUMNS, *USER_COLUMNS)


def user_purchase_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and spend per user, users without orders included.

    Orders are aggregated per user before the join, so the join sees one row
    per user on each side however many orders the busiest user has.
    """
    users = read_table(spark, folder, "users").where(F.col("user_id").isNotNull()).select("user_id").distinct()
    totals = (
        read_table(spark, folder, "purchases")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("total_amount"))
    )
    joined = ops.join_using(users, totals, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


def channel_sales_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and sales per channel, channels without orders included."""
    channels = read_table(spark, folder, "channels").select("channel_id", "name")
    totals = (
        read_table(spark, folder, "purchases")
        .where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("total_amount"))
    )
    joined = ops.join_using(channels, totals, "channel_id", "left")
    return joined.select(
        "channel_id",
        "name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


def _authors(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("author_id"), F.col("name").alias("author_name"), "book_id")


def _books(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("book_id"), F.col("name").alias("book_name"), "year")


def authors_books_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Authors with the books they wrote: ``authors.book_id`` matched to ``books.id``.

    Both tables have ``id`` and ``name``; they come out as author_id,
    author_name, book_id, book_name.
    """
    authors = _authors(read_table(spark, folder, "authors"))
    books = _books(read_table(spark, folder, "books"))
    joined = ops.join_using(authors, books, "book_id", "inner")
    return joined.select("author_id", "author_name", "book_id", "book_name", "year")


def book_author_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors per book, books without authors included.

    A re-sent book counts once, with the name and year of its earliest copy.
    """
    books = (
        read_table(spark, folder, "books")
        .groupBy("id")
        .agg(F.min_by(F.struct("name", "year"), "batch_id").alias("first"))
        .select(F.col("id").alias("book_id"), "first.name", "first.year")
    )
    counts = (
        read_table(spark, folder, "authors")
        .where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count_distinct("id").alias("author_count"))
    )
    joined = ops.join_using(books, counts, "book_id", "left")
    return joined.select("book_id", "name", "year", F.coalesce("author_count", F.lit(0)).cast("bigint").alias("author_count"))


def author_book_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each author record with the version of its book that stood when the author record was sent."""
    authors, books = (read_table(spark, folder, t).withColumn("sent_at", wall_clock_as_utc(F.col("sent_at"))) for t in ("author_feed", "book_feed"))
    sent = authors.select(F.col("id").alias("author_id"), F.col("name").alias("author_name"), F.col("sent_at").alias("author_sent_at"), "book_id")
    values = {"name": "book_name", "year": "year", "sent_at": "book_sent_at"}
    return as_of_join(sent, books.withColumnRenamed("id", "book_id"), "book_id", "author_sent_at", "sent_at", values, ties=("batch_id", "name", "year"))


def books_by_decade(spark: SparkSession, books_path: str, folder: str) -> DataFrame:
    """Books per decade of publication, how many have no known author, and their mean number of authors.

    Book records are JSON Lines at ``books_path``; one that was sent again
    counts once. Books without a year have a row of their own, without a decade.
    """
    decade = (F.floor(F.col("year") / 10) * 10).alias("decade")
    books = read_json(spark, books_path, BOOK).groupBy("id").agg(F.max("year").alias("year")).select(F.col("id").alias("book_id"), decade)
    authors = read_table(spark, folder, "authors").where("book_id is not null").groupBy("book_id").agg(F.count_distinct("id").alias("authors"))
    return ops.join_using(books, authors, "book_id", "left").groupBy("decade").agg(
        F.count("*").alias("books"),
        F.count_if(F.col("authors").isNull()).alias("without_author"),
        F.avg(F.coalesce("authors", F.lit(0))).alias("mean_authors"),
    )


VISITS_INNER_JOIN_SQL = """
SELECT u.user_id, u.name, v.visits FROM users u JOIN visits v ON u.user_id = v.user_id
"""

VISITS_LEFT_JOIN_SQL = """
SELECT u.user_id, u.name, v.visits FROM users u LEFT JOIN visits v ON u.user_id = v.user_id
"""

VISITS_RIGHT_JOIN_SQL = """
SELECT v.user_id, u.name, v.visits FROM users u RIGHT JOIN visits v ON u.user_id = v.user_id
"""

VISITS_FULL_JOIN_SQL = """
SELECT coalesce(u.user_id, v.user_id) AS user_id, u.name, v.visits
FROM users u FULL JOIN visits v ON u.user_id = v.user_id
"""

NAMED_USER_VISITS_SQL = """
SELECT u.user_id, u.name, v.visits FROM users u JOIN visits v ON u.user_id = v.user_id WHERE u.name = 'Chris'
"""

VISITS_SORTED_BY_USER_SQL = """
SELECT user_id, visits FROM visits ORDER BY user_id NULLS FIRST
"""

USERS_CHANNELS_CROSS_SQL = """
SELECT u.user_id, u.name, c.channel_id, c.name AS channel_name FROM users u CROSS JOIN channels c
"""

PURCHASES_CHANNEL_BROADCAST_JOIN_SQL = """
SELECT p.transaction_id, p.channel_id, c.name AS channel_name, p.amount
FROM purchases p JOIN channels c ON p.channel_id = c.channel_id
"""

PURCHASES_USERS_JOIN_SQL = """
SELECT p.transaction_id, p.user_id, p.sku, p.amount, p.order_state, u.login, u.name, u.email, u.user_state
FROM purchases p JOIN users u ON p.user_id = u.user_id
"""

USER_PURCHASE_TOTALS_SQL = """
SELECT u.user_id, count(p.transaction_id) AS orders, coalesce(sum(p.amount), 0.0) AS total_amount
FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL) u
LEFT JOIN purchases p ON p.user_id = u.user_id
GROUP BY u.user_id
"""

CHANNEL_SALES_SUMMARY_SQL = """
SELECT c.channel_id, c.name, count(p.transaction_id) AS orders, coalesce(sum(p.amount), 0.0) AS total_amount
FROM channels c LEFT JOIN purchases p ON p.channel_id = c.channel_id
GROUP BY c.channel_id, c.name
"""

AUTHORS_BOOKS_JOIN_SQL = """
SELECT a.id AS author_id, a.name AS author_name, b.id AS book_id, b.name AS book_name, b.year
FROM authors a JOIN books b ON a.book_id = b.id
"""

BOOK_AUTHOR_COUNTS_SQL = """
SELECT b.book_id, b.name, b.year, count(DISTINCT a.id) AS author_count
FROM (SELECT id AS book_id, arg_min(name, batch_id) AS name, arg_min(year, batch_id) AS year FROM books GROUP BY id) b
LEFT JOIN authors a ON a.book_id = b.book_id
GROUP BY b.book_id, b.name, b.year
"""

BOOKS_BY_DECADE_SQL = """
SELECT b.year // 10 * 10 AS decade, count(*) AS books, count(*) FILTER (WHERE a.authors IS NULL) AS without_author,
       avg(coalesce(a.authors, 0)) AS mean_authors
FROM (SELECT id, max(year) AS year FROM books GROUP BY id) b
LEFT JOIN (SELECT book_id, count(DISTINCT id) AS authors FROM authors GROUP BY book_id) a ON a.book_id = b.id
GROUP BY 1
"""

AUTHOR_BOOK_VERSIONS_SQL = """
SELECT author_id, author_name, author_sent_at, book_id, book_name, year, book_sent_at
FROM (SELECT a.id AS author_id, a.name AS author_name, a.sent_at AS author_sent_at, a.book_id, b.name AS book_name, b.year, b.sent_at AS book_sent_at,
             row_number() OVER (PARTITION BY a.id ORDER BY b.sent_at DESC, b.batch_id DESC, b.name DESC, b.year DESC NULLS LAST) AS place
      FROM author_feed a LEFT JOIN book_feed b ON b.id = a.book_id AND b.sent_at <= a.sent_at)
WHERE place = 1
"""
