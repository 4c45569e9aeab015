"""Join jobs against DuckDB, and the join strategies they promise."""

import pytest

from ferrite.operators import joins as ops
from ferrite.plans import joins as plans
from ferrite.plans import layout
from tests.compare import assert_same, data_dir, duck, spark_rows

CASES = [
    (plans.visits_inner_join_job, plans.VISITS_INNER_JOIN_SQL),
    (plans.visits_left_join_job, plans.VISITS_LEFT_JOIN_SQL),
    (plans.visits_right_join_job, plans.VISITS_RIGHT_JOIN_SQL),
    (plans.visits_full_join_job, plans.VISITS_FULL_JOIN_SQL),
    (plans.named_user_visits_job, plans.NAMED_USER_VISITS_SQL),
    (plans.visits_sorted_by_user_job, plans.VISITS_SORTED_BY_USER_SQL),
    (plans.users_channels_cross_job, plans.USERS_CHANNELS_CROSS_SQL),
    (plans.purchases_channel_broadcast_join_job, plans.PURCHASES_CHANNEL_BROADCAST_JOIN_SQL),
    (plans.purchases_users_sort_merge_join_job, plans.PURCHASES_USERS_JOIN_SQL),
    (plans.purchases_users_copartitioned_join_job, plans.PURCHASES_USERS_JOIN_SQL),
    (plans.user_purchase_totals_job, plans.USER_PURCHASE_TOTALS_SQL),
    (plans.channel_sales_summary_job, plans.CHANNEL_SALES_SUMMARY_SQL),
    (plans.authors_books_join_job, plans.AUTHORS_BOOKS_JOIN_SQL),
    (plans.book_author_counts_job, plans.BOOK_AUTHOR_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def _plan(df) -> str:
    """The physical plan that ran (adaptive execution's final plan)."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_sorted_visits_come_in_order(spark):
    rows = plans.visits_sorted_by_user_job(spark, data_dir("odd")).collect()
    ids = [r.user_id for r in rows]
    nulls = sum(1 for i in ids if i is None)
    assert nulls > 0 and all(i is None for i in ids[:nulls])
    rest = ids[nulls:]
    assert rest == sorted(rest)


def test_join_laws(spark):
    folder = data_dir("odd")
    n = {how: plans.visits_join_job(spark, folder, how).count() for how in ops.KEYED_JOIN_TYPES}
    assert n["full"] == n["left"] + n["right"] - n["inner"]
    assert n["left"] > n["inner"] and n["right"] > n["inner"]


def test_strategies(spark):
    folder = data_dir("sf0.001")
    bhj = plans.purchases_channel_broadcast_join_job(spark, folder)
    bhj.collect()
    assert "BroadcastHashJoin" in _plan(bhj)
    smj = plans.purchases_users_sort_merge_join_job(spark, folder)
    smj.collect()
    assert "SortMergeJoin" in _plan(smj) and "Broadcast" not in _plan(smj)
    co = plans.purchases_users_copartitioned_join_job(spark, folder)
    co.collect()
    plan = _plan(co)
    assert plan.count("Exchange hashpartitioning(user_id#") == 2
    assert "Broadcast" not in plan


def test_bucketed_join_reads_without_shuffle(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    assert_same(layout.bucketed_tables_write_job(spark, folder), con, layout.BUCKETED_TABLES_WRITE_SQL)
    joined = layout.purchases_users_bucketed_join_job(spark, folder)
    assert_same(joined, con, plans.PURCHASES_USERS_JOIN_SQL)
    assert "Exchange" not in _plan(joined)
    written = spark.table(layout.BUCKETED_TABLES["purchases"])
    assert spark_rows(written) == spark_rows(spark.read.parquet(f"{folder}/purchases.parquet"))


def test_cross_join_returns_every_pair_at_any_size(spark):
    assert ops.cross_join(spark.range(3), spark.range(20_000).withColumnRenamed("id", "other")).count() == 60_000


def test_bucketed_join_follows_changed_orders(spark, tmp_path):
    source = data_dir("sf0.001")
    users, orders = (spark.read.parquet(f"{source}/{n}.parquet") for n in ("users", "purchases"))
    users.write.parquet(str(tmp_path / "users.parquet"))
    for part in (orders, orders.where("transaction_id % 2 = 0")):
        part.write.mode("overwrite").parquet(str(tmp_path / "purchases.parquet"))
        joined = layout.purchases_users_bucketed_join_job(spark, str(tmp_path))
        assert spark_rows(joined) == spark_rows(plans.purchases_users_sort_merge_join_job(spark, str(tmp_path)))
        assert "Exchange" not in _plan(joined)
    assert layout.remove_replaced_copies(spark) >= 1
    assert layout.purchases_users_bucketed_join_job(spark, str(tmp_path)).count() == joined.count()


def test_join_on_keys_names_apart(spark):
    a = spark.createDataFrame([(1, "x", 10), (2, "y", None)], "id bigint, name string, book_id bigint")
    b = spark.createDataFrame([(10, "B")], "id bigint, name string")
    out = ops.join_on_keys(a, b, "book_id", "id", left_prefix="author_", right_prefix="b_")
    assert out.columns == ["author_id", "author_name", "book_id", "b_id", "b_name"]
    assert [tuple(r) for r in out.collect()] == [(1, "x", 10, 10, "B")]


def test_global_sort_splits_a_busy_user_across_ranges(spark):
    from pyspark.sql import functions as F

    # Made-up visits: one user with most of the rows, visit counts varying.
    rows = [(7, v % 50) for v in range(4000)] + [(u, 1) for u in range(100)] + [(None, 3)]
    visits = spark.createDataFrame(rows, "user_id bigint, visits int")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ordered = plans.in_user_order(visits).withColumn("p", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(key, before)
    assert len({r.p for r in ordered if r.user_id == 7}) > 1
    ids = [r.user_id for r in ordered]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_books_by_decade_from_json_records(spark, tmp_path):
    from ferrite.plans import joins as plans

    # Made-up records: one sent twice, one without a year.
    (tmp_path / "books.json").write_text('{"id":1,"name":"a","year":1999}\n{"id":1,"name":"a","year":1999}\n{"id":2,"name":"b","year":1990}\n{"id":3,"name":"c"}\n')
    spark.createDataFrame([(1, 1), (2, 1), (3, None)], "id long, book_id long").write.parquet(str(tmp_path / "authors.parquet"))
    rows = plans.books_by_decade(spark, str(tmp_path / "books.json"), str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {(1990, 2, 1, 1.0), (None, 1, 1, 0.0)}
