"""Partitioning jobs keep every row and give the promised layout."""

from pyspark.sql import functions as F

from ferrite.plans import layout
from ferrite.plans import passengers
from tests.compare import assert_same, data_dir, duck, spark_rows


def test_repartition_even(spark):
    folder = data_dir("sf0.001")
    df = layout.repartition_even_job(spark, folder)
    assert df.rdd.getNumPartitions() == 20
    sizes = [r.rows for r in layout.partition_profile_job(spark, folder, 20, "transaction_id").collect()]
    profile = df.groupBy(F.spark_partition_id()).count().collect()
    counts = [r["count"] for r in profile]
    assert len(counts) == 20 and max(counts) - min(counts) <= 1
    assert sum(sizes) == 670
    assert_same(df, duck(folder), layout.PURCHASES_ROWS_SQL)


def test_repartition_by_key_keeps_users_together(spark):
    folder = data_dir("odd")
    df = layout.repartition_by_key_job(spark, folder)
    assert df.rdd.getNumPartitions() == 10
    placed = df.select("user_id", F.spark_partition_id().alias("p"))
    spread = placed.groupBy("user_id").agg(F.countDistinct("p").alias("n")).where("n > 1")
    assert spread.count() == 0
    assert_same(df, duck(folder), layout.PURCHASES_ROWS_SQL)


def test_coalesce_partitions(spark):
    folder = data_dir("odd")
    df = layout.coalesce_partitions_job(spark, folder)
    assert df.rdd.getNumPartitions() == 5
    assert "Coalesce" in df._jdf.queryExecution().executedPlan().toString()
    assert_same(df, duck(folder), layout.PURCHASES_ROWS_SQL)


def test_partition_profile_lists_every_partition(spark):
    profile = layout.partition_profile_job(spark, data_dir("odd"), 10, "user_id").collect()
    assert sorted(r.partition_id for r in profile) == list(range(10))
    assert sum(r.rows for r in profile) == 6700
    assert abs(sum(r.share for r in profile) - 1.0) < 1e-9


def test_passenger_jobs(spark):
    for scale in ("odd", "sf0.001"):
        folder = data_dir(scale)
        con = duck(folder)
        adults = passengers.first_class_adults_job(spark, folder)
        assert adults.rdd.getNumPartitions() == 5
        assert_same(adults, con, passengers.FIRST_CLASS_ADULTS_SQL)
        assert_same(passengers.survival_rate_by_class_sex_job(spark, folder), con, passengers.SURVIVAL_RATE_BY_CLASS_SEX_SQL)
        means = passengers.passenger_group_means(spark.read.parquet(f"{folder}/passengers.parquet"))
        assert_same(means, con, passengers.PASSENGER_GROUP_MEANS_SQL)


def test_group_means_from_csv_infers_types(spark, tmp_path):
    rows = [(1, 0, 3, "male", 22.0, 7.25), (2, 1, 1, "female", 38.0, 71.28), (3, 0, 3, "male", None, 0.0), (4, 0, 3, "male", 30.0, None)]
    df = spark.createDataFrame(rows, "passenger_id int, survived int, pclass int, sex string, age double, fare double")
    path = str(tmp_path / "passengers")
    df.write.option("header", "true").csv(path)
    out = passengers.passenger_group_means_from_csv(spark, path).collect()
    assert [(r.survived, r.pclass, r.avg_fare) for r in out] == [(0, 3, 3.625)]
    assert spark_rows(passengers.passenger_group_means(df)) == spark_rows(passengers.passenger_group_means_from_csv(spark, path))


def test_order_time_reads_as_utc_in_any_session_zone(spark):
    folder = data_dir("sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = layout.repartition_even_job(spark, folder)
        assert dict(df.dtypes)["ordered_at"] == "timestamp"
        got = {r.transaction_id: r.s for r in df.select("transaction_id", F.unix_micros("ordered_at").alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = dict(
        duck(folder)
        .execute("SELECT transaction_id, epoch_us(ordered_at) FROM purchases")
        .fetchall()
    )
    assert got == want


def test_cached_table_is_scanned_from_memory_and_released(spark):
    from ferrite.operators.layout import cached, cached_table

    visits = spark.read.parquet(f"{data_dir('sf0.001')}/visits.parquet")
    with cached_table(spark, visits, "visits_cached") as table:
        assert "InMemoryRelation" in table.groupBy("user_id").count()._jdf.queryExecution().optimizedPlan().toString()
        assert spark.catalog.isCached("visits_cached")
        assert table.count() == visits.count()
    assert not spark.catalog.tableExists("visits_cached")
    with cached(visits.where("visits > 0")) as kept:
        assert kept.is_cached
        kept.count()
    assert not kept.is_cached


def test_partition_profile_with_known_count_runs_nothing_until_asked(spark):
    from ferrite.operators.layout import partition_profile, repartition_by_key

    tracker = spark.sparkContext.statusTracker()
    orders = spark.read.parquet(f"{data_dir('odd')}/purchases.parquet")
    before = len(tracker.getJobIdsForGroup(None))
    profile = partition_profile(repartition_by_key(orders, 10, "user_id"), 10)
    assert len(tracker.getJobIdsForGroup(None)) == before
    unknown = partition_profile(repartition_by_key(orders, 10, "user_id"))
    assert sorted(tuple(r) for r in profile.collect()) == sorted(tuple(r) for r in unknown.collect())


def test_bucketed_write_spreads_a_busy_key_over_several_files(spark):
    from ferrite.operators.layout import write_bucketed
    from ferrite.session import work_dir

    folder = data_dir("sf0.01")
    orders = spark.read.parquet(f"{folder}/purchases.parquet")
    location = work_dir(spark, "bucketed-spread")
    write_bucketed(orders, "purchases_bucketed_spread", "user_id", 8, path=location, files_per_bucket=4)
    written = spark.table("purchases_bucketed_spread")
    assert spark_rows(written) == spark_rows(orders)
    busiest = orders.groupBy("user_id").count().orderBy(F.desc("count")).first().user_id
    files = written.where(F.col("user_id") == busiest).select(F.input_file_name()).distinct().count()
    assert files > 1
    users = spark.read.parquet(f"{folder}/users.parquet")
    write_bucketed(users, "users_bucketed_spread", "user_id", 8, path=work_dir(spark, "bucketed-users"))
    from ferrite.operators.joins import sort_merge_join

    joined = sort_merge_join(written, spark.table("users_bucketed_spread"), "user_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == orders.join(users, "user_id").count()
