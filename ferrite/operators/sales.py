"""Orders and their sums, grouped several ways at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrite.functions import utc_day
from ferrite.operators.joins import broadcast_if_small


def sales_with_subtotals(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Orders and sales per day, channel and order state, with every subtotal and the grand total.

    A column that a row totals over is NULL and its ``all_`` flag true, which
    keeps totals apart from orders whose channel isn't known. Orders are
    counted in the finest groups first; the subtotals are built from those.
    """
    finest = orders.groupBy(utc_day(F.col("ordered_at")).alias("day"), "channel_id", "order_state").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("sales"))
    known = broadcast_if_small(channels.select("channel_id", F.col("name").alias("channel_name"), F.col("channel_id").alias("known_id")))
    named = finest.join(known, "channel_id", "left").select("day", F.struct("known_id", "channel_name").alias("channel"), "order_state", "orders", "sales")
    cube = named.cube("day", "channel", "order_state").agg(
        *[F.grouping(c).cast("boolean").alias(flag) for c, flag in (("day", "all_days"), ("channel", "all_channels"), ("order_state", "all_states"))],
        F.sum("orders").alias("orders"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
    )
    return cube.select(
        "day", F.col("channel.known_id").alias("channel_id"), F.col("channel.channel_name"), "order_state",
        "all_days", "all_channels", "all_states", "orders", "sales",
    )
