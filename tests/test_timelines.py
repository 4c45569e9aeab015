"""Rows related by time, against plain versions on made-up rows and DuckDB on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ferrite.operators import timelines
from ferrite.plans import clients, joins, orders
from tests.compare import assert_same, data_dir, duck

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def at(hours):
    return None if hours is None else START + hours * HOUR


@pytest.mark.parametrize("job, sql", [
    (joins.author_book_versions_job, joins.AUTHOR_BOOK_VERSIONS_SQL),
    (orders.spend_before_order_job, orders.SPEND_BEFORE_ORDER_SQL),
    (orders.sales_with_subtotals_job, orders.SALES_WITH_SUBTOTALS_SQL),
    (clients.outage_clients_job, clients.OUTAGE_CLIENTS_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_jobs_equal_duckdb(spark, job, sql):
    folder = data_dir("sf0.01")
    df = job(spark, folder)
    # Sums of doubles depend on their order in the last digits.
    rounded = df.selectExpr(*[f"round({c}, 4) as {c}" if c in ("spend_24h", "sales") else c for c in df.columns])
    assert_same(rounded, duck(folder), f"SELECT {', '.join(f'round({c}, 4) AS {c}' if c in ('spend_24h', 'sales') else c for c in df.columns)} FROM ({sql})")


def test_latest_version_stands(spark):
    """Made-up versions: ties by batch, a later one, one without a time, and a gap of days."""
    left = spark.createDataFrame(
        [(1, "a", at(5)), (2, "a", at(0.5)), (3, "a", at(200)), (4, "b", at(5)), (5, None, at(5)), (6, "a", None), (7, "a", at(1))], "id int, key string, t timestamp")
    right = spark.createDataFrame(
        [("a", at(1), 1, "first"), ("a", at(1), 2, "tie"), ("a", at(6), 3, "later"), ("a", None, 9, "never"), (None, at(1), 1, "none"), ("c", at(1), 1, "c")],
        "key string, sent timestamp, batch int, name string")
    found = timelines.as_of_join(left, right, "key", "t", "sent", {"name": "version", "sent": "sent"}, ties=("batch",))
    assert {r.id: r.version for r in found.collect()} == {1: "tie", 2: None, 3: "later", 4: None, 5: None, 6: None, 7: "tie"}
    with pytest.raises(ValueError):
        timelines.as_of_join(left, right, "key", "t", "sent", {"name": "id"})


def test_totals_before_equal_a_plain_sum(spark):
    """A made-up busy buyer whose orders fall on the same seconds and exactly a day apart."""
    rng = random.Random(1)
    rows = [(n, rng.choice([1, 1, 1, 2, None]), at(rng.randrange(80)), rng.choice([None, -2.5, 4.0, 10.25])) for n in range(400)]
    frame = spark.createDataFrame([*rows, (400, 1, None, 1.0)], "id int, user int, t timestamp, amount double")
    got = {r.id: (r.n, r.spent) for r in timelines.totals_before(frame, "user", "t", "amount", "n", "spent").collect()}
    for n, user, t, _ in rows:
        before = [a for _, u, s, a in rows if user is not None and u == user and t - 24 * HOUR <= s < t]
        assert got[n] == ((None, None) if user is None else (len(before), sum(a or 0 for a in before)))
    assert got[400] == (None, None) and len(got) == 401


def test_spells_cross_midnight_and_end_after_the_gap(spark):
    moments = [23.5, 23.9, 24.0, 24.4, 26.0, 26.5, 26.5, 48.0, 72.0]
    frame = spark.createDataFrame([("a", at(h)) for h in moments] + [("b", at(1)), (None, at(1)), ("b", None)], "key string, t timestamp")
    got = {(r.key, r.spell_start.timestamp(), r.spell_end.timestamp(), r.rows) for r in timelines.spells(frame, "key", "t", 1800).collect()}
    expected = [("a", 23.5, 24.4, 4), ("a", 26.0, 26.5, 3), ("a", 48.0, 48.0, 1), ("a", 72.0, 72.0, 1), ("b", 1, 1, 1)]
    assert got == {(k, at(a).timestamp(), at(b).timestamp(), n) for k, a, b, n in expected}


def test_interval_join_gives_each_pair_once_without_a_nested_loop(spark):
    rng = random.Random(2)
    points = [(n, rng.choice("ab"), at(rng.randrange(300) / 10)) for n in range(200)]
    intervals = [(n, rng.choice("abc"), at(s := rng.randrange(250) / 10), at(s + rng.choice([0, 0.1, 6]))) for n in range(30)]
    joined = timelines.interval_join(
        spark.createDataFrame(points, "p int, key string, t timestamp"), spark.createDataFrame(intervals, "i int, key string, a timestamp, b timestamp"), "key", "t", "a", "b")
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.p, r.i) for r in joined.collect())
    assert got == sorted((p, i) for p, k, t in points for i, key, a, b in intervals if k == key and a <= t <= b)


def test_empty_tables(spark):
    rows = spark.createDataFrame([], "key string, t timestamp, v double")
    other = rows.withColumnRenamed("t", "s").withColumnRenamed("v", "w")
    assert timelines.as_of_join(rows, other, "key", "t", "s", {"w": "w"}).count() == timelines.totals_before(rows, "key", "t", "v", "n", "sum").count() == 0
    assert timelines.spells(rows, "key", "t", 60).count() == 0
