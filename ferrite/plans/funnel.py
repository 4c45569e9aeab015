"""The funnel from accounts to visitors to buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrite.sources import read_key_value, read_table


def funnel_by_state(users: DataFrame, visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Users, visitors, buyers, visits and orders per account state.

    Visits and orders are each added up per user before they meet, so they
    don't multiply each other, and the busiest user is one row in the joins.
    An id that several accounts share counts once in each of their states.
    """
    accounts = users.where("user_id is not null").select("user_id", "user_state").distinct()
    visited = visits.where("user_id is not null").groupBy("user_id").agg(F.sum("visits").alias("visits"))
    bought = purchases.where("user_id is not null").groupBy("user_id").agg(F.count("*").alias("orders"))
    each = accounts.join(visited, "user_id", "left").join(bought, "user_id", "left")
    states = each.groupBy("user_state").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("visits") > 0).alias("visitors"),
        F.count("orders").alias("buyers"),
        F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
    )
    return states.withColumn("orders_per_visit", F.col("orders") / F.nullif("visits", F.lit(0)))


def user_funnel(spark: SparkSession, folder: str, visits_path: str) -> DataFrame:
    """:func:`funnel_by_state` with the visits read from headerless ``user,visits`` text files."""
    visits = read_key_value(spark, visits_path, "user_id", "visits", value_type="int")
    return funnel_by_state(read_table(spark, folder, "users"), visits, read_table(spark, folder, "purchases"))


USER_FUNNEL_BY_STATE_SQL = """
SELECT user_state, count(*) AS users, count(*) FILTER (v.visits > 0) AS visitors, count(o.orders) AS buyers,
       CAST(coalesce(sum(v.visits), 0) AS BIGINT) AS visits, CAST(coalesce(sum(o.orders), 0) AS BIGINT) AS orders,
       coalesce(sum(o.orders), 0) / nullif(coalesce(sum(v.visits), 0), 0) AS orders_per_visit
FROM (SELECT DISTINCT user_id, user_state FROM users WHERE user_id IS NOT NULL) u
LEFT JOIN (SELECT user_id, sum(visits) AS visits FROM visits GROUP BY user_id) v USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS orders FROM purchases GROUP BY user_id) o USING (user_id)
GROUP BY user_state
"""
