"""Request log jobs against DuckDB statements of the same results."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ferrite.operators import request_log as ops
from ferrite.plans import request_log as plans
from tests.compare import assert_same, data_dir, duck

CASES = [
    (plans.bad_user_requests_job, plans.BAD_USER_REQUESTS_SQL),
    (plans.latency_stats_job, plans.LATENCY_STATS_SQL),
    (plans.ips_by_minute_job, plans.IPS_BY_MINUTE_SQL),
    (plans.ip_counts_by_minute_job, plans.IP_COUNTS_BY_MINUTE_SQL),
    (plans.hourly_requests_by_status_job, plans.HOURLY_REQUESTS_BY_STATUS_SQL),
    (plans.top_ips_by_requests_job, plans.TOP_IPS_BY_REQUESTS_SQL),
    (plans.slowest_endpoints_job, plans.SLOWEST_ENDPOINTS_SQL),
    (plans.error_rate_by_endpoint_job, plans.ERROR_RATE_BY_ENDPOINT_SQL),
    (plans.request_log_repeats_job, plans.REQUEST_LOG_REPEATS_SQL),
    (plans.client_sessions_job, plans.CLIENT_SESSIONS_SQL),
    (plans.request_log_row_count_job, plans.REQUEST_LOG_ROW_COUNT_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_typing_rules(spark):
    rows = [
        ("a", "2024-3-5 9:5:41", "GET", "/users", "400", " 87"),
        ("b", " 2024-03-06 11:00:00\t", "get", "/users ", "200", "9.5"),
        ("c", "2024-02-30 10:00:00", "GET", "/users", "400", "NaN"),
        ("d", "07/Mar/2024:10:00:00", None, None, None, "-"),
        ("e", "", "GET", "/Users", "400", ""),
        ("f", None, "GET", "/users", "400", "100"),
    ]
    raw = spark.createDataFrame(rows, "ip string, timestamp string, method string, endpoint string, status_code string, latency string")
    typed = ops.type_request_log(raw).select("ip", F.unix_seconds("ts").alias("s"), "latency", "latency_seconds")
    got = {r.ip: (r.s, r.latency, r.latency_seconds) for r in typed.collect()}
    assert got["a"] == (1709629541, 87, 0.087)
    assert got["b"] == (1709722800, None, None)
    assert got["c"] == (None, None, None)
    assert got["d"] == (None, None, None)
    assert got["e"] == (None, None, None)
    assert got["f"] == (None, 100, 0.1)
    bad = ops.requests_with_status_endpoint(ops.type_request_log(raw))
    assert sorted(r.ip for r in bad.collect()) == ["a", "c", "f"]


def test_latency_compares_numbers_not_text(spark):
    raw = spark.createDataFrame(
        [("x", None, "GET", "/a", "200", "9"), ("y", None, "GET", "/a", "200", "100"), ("z", None, "GET", "/b", "200", "x")],
        "ip string, timestamp string, method string, endpoint string, status_code string, latency string",
    )
    stats = {(r.endpoint): r for r in ops.latency_stats(ops.type_request_log(raw)).collect()}
    assert (stats["/a"].max_latency, stats["/a"].min_latency, stats["/a"].mean_latency) == (100, 9, 54.5)
    assert stats["/b"].max_latency is None and stats["/b"].mean_latency is None


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_approx_distinct_within_bound(spark, scale):
    folder = data_dir(scale)
    approx = plans.distinct_ips_per_minute_approx_job(spark, folder)
    exact = plans.ips_by_minute_job(spark, folder)
    on = approx["hour"].eqNullSafe(exact["hour"]) & approx["minute"].eqNullSafe(exact["minute"])
    joined = approx.join(exact, on, "full").select("approx_distinct_ips", "distinct_ip_count").collect()
    assert joined
    if scale == "sf0.1":
        assert sum(r.distinct_ip_count >= 10 for r in joined) > 1000
    for r in joined:
        n = r.distinct_ip_count
        if n < 10:
            assert r.approx_distinct_ips == n
        else:
            assert abs(r.approx_distinct_ips - n) <= 0.05 * n


def test_time_parsing_is_strict_and_ignores_session_zone(spark):
    rows = [
        ("ok", "2024-03-04 00:00:00"),
        ("leap", "2024-02-29 23:59:59"),
        ("no-leap", "2023-02-29 10:00:00"),
        ("hour-24", "2024-03-04 24:00:00"),
        ("second-60", "2024-03-04 10:00:60"),
        ("five-digit-year", "12024-03-04 10:00:00"),
        ("iso-t", "2024-03-04T10:00:00"),
        ("three-digit-minute", "2024-03-04 10:000:00"),
    ]
    raw = spark.createDataFrame(
        [(ip, ts, "GET", "/", "200", "1") for ip, ts in rows],
        "ip string, timestamp string, method string, endpoint string, status_code string, latency string",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        typed = ops.type_request_log(raw).select("ip", F.unix_seconds("ts").alias("s"))
        got = {r.ip: r.s for r in typed.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {
        "ok": 1709510400,
        "leap": 1709251199,
        "no-leap": None,
        "hour-24": None,
        "second-60": None,
        "five-digit-year": None,
        "iso-t": None,
        "three-digit-minute": None,
    }


def test_sessions_run_over_midnight_without_ordering_all_days_at_once(spark):
    times = ["2024-03-04 10:00:00", "2024-03-04 23:40:00", "2024-03-05 00:10:00", "2024-03-05 00:20:00", "2024-03-05 23:50:00", "2024-03-06 00:20:01", "2024-03-08 00:00:00"]
    log = spark.createDataFrame([("a", t, f"/{n % 2}") for n, t in enumerate(times)], "ip string, ts string, endpoint string").withColumn("ts", F.to_timestamp("ts"))
    sessions = ops.client_sessions(log)
    got = sorted((str(r.session_start), str(r.session_end), r.requests, r.endpoints) for r in sessions.collect())
    assert got == [(times[a], times[b], b - a + 1, min(2, b - a + 1)) for a, b in ((0, 0), (1, 3), (4, 4), (5, 5), (6, 6))]
    plan = sessions._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(ip#" in plan and not re.search(r"windowspecdefinition\(ip#\d+, ts#", plan)


def test_sessions_deal_rows_out_before_counting_them(spark):
    """A count per row, held while a file is read, would take memory with the size of the file."""
    log = spark.createDataFrame([("a", None, "/"), ("a", "1970-01-01 00:00:05", "/")], "ip string, ts string, endpoint string")
    sessions = ops.client_sessions(log.withColumn("ts", F.to_timestamp("ts")))
    plan = sessions._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_COL" in plan[plan.rindex("Aggregate"):]
    assert [(r.requests, r.endpoints) for r in sessions.collect()] == [(1, 1)]
    assert "ReusedExchange" in sessions._jdf.queryExecution().executedPlan().toString()


def test_hourly_counts_parse_each_row_once(spark):
    df = plans.hourly_requests_by_status_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 1


def test_long_form_sums_to_the_minute_lists(spark):
    folder = data_dir("odd")
    lists = plans.ips_by_minute_job(spark, folder)
    long_form = plans.ip_counts_by_minute_job(spark, folder)
    summed = long_form.where(F.col("ip").isNotNull()).groupBy("hour", "minute").agg(
        F.sum("requests").alias("ip_count"), F.count("*").alias("distinct_ip_count")
    )
    want = {(r.hour, r.minute): (r.ip_count, r.distinct_ip_count) for r in lists.collect() if r.ip_count}
    got = {(r.hour, r.minute): (r.ip_count, r.distinct_ip_count) for r in summed.collect()}
    assert got == want


def test_latency_quantiles_stay_within_their_rank_error(spark):
    folder = data_dir("sf0.01")
    exact = defaultdict(list)
    for r in plans.typed_request_log(spark, folder).select("method", "endpoint", "latency").collect():
        exact[r.method, r.endpoint] += [] if r.latency is None else [r.latency]
    rows = plans.latency_quantiles_by_endpoint_job(spark, folder).collect()
    assert {(r.method, r.endpoint): r.requests for r in rows} == {k: len(v) for k, v in exact.items()}
    for r in rows:
        values = exact[r.method, r.endpoint]
        slack = max(1, len(values) / 1000)
        for share, got in ((0.5, r.p50_latency), (0.95, r.p95_latency), (0.99, r.p99_latency)):
            if not values:
                assert got is None
                continue
            assert sum(v <= got for v in values) >= share * len(values) - slack
            assert sum(v < got for v in values) <= share * len(values) + slack
