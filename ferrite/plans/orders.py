"""Jobs over orders: sudden spending, and sales with all their subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrite.operators import sales
from ferrite.operators.timelines import totals_before
from ferrite.plans.layout import read_purchases
from ferrite.sources import read_table


def spend_before_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each buyer ordered in the 24 hours before each order."""
    orders = read_purchases(spark, folder).select("transaction_id", "user_id", "ordered_at", "amount")
    return totals_before(orders, "user_id", "ordered_at", "amount", "orders_24h", "spend_24h")


def sales_with_subtotals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and sales per day, channel and order state, every subtotal and the grand total."""
    return sales.sales_with_subtotals(read_purchases(spark, folder), read_table(spark, folder, "channels"))


SPEND_BEFORE_ORDER_SQL = """
SELECT transaction_id, user_id, ordered_at, amount,
       CASE WHEN user_id IS NOT NULL THEN count(*) OVER before END AS orders_24h,
       CASE WHEN user_id IS NOT NULL THEN round(coalesce(sum(CAST(amount AS DECIMAL(18, 4))) OVER before, 0), 4) END AS spend_24h
FROM purchases
WINDOW before AS (PARTITION BY user_id ORDER BY ordered_at RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

SALES_WITH_SUBTOTALS_SQL = """
SELECT day, g.channel_id, name AS channel_name, order_state, all_days, all_channels, all_states, orders, sales
FROM (SELECT day, channel_id, order_state, grouping(day) = 1 AS all_days, grouping(channel_id) = 1 AS all_channels,
             grouping(order_state) = 1 AS all_states, count(*) AS orders, coalesce(sum(amount), 0) AS sales
      FROM (SELECT CAST(ordered_at AS DATE) AS day, c.channel_id, order_state, amount
            FROM purchases p LEFT JOIN channels c ON c.channel_id = p.channel_id) o
      GROUP BY CUBE (day, channel_id, order_state)) g
LEFT JOIN channels n ON n.channel_id = g.channel_id
"""
