"""Physical plans: filters reach the scan, scans read only needed columns, no Python runs."""

import re

import pytest

from ferrite.plans import access_log, joins, layout, passengers, quotes, request_log, text, traffic
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[set[str]]:
    return [{f.split(":")[0] for f in m.split(",")} for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_status_and_endpoint_filters_reach_the_scan(spark):
    plan = _plan(request_log.bad_user_requests_job(spark, data_dir("sf0.001")))
    assert "EqualTo(status_code,400)" in plan and "EqualTo(endpoint,/users)" in plan


def test_latency_stats_reads_three_columns_and_shuffles_once(spark):
    plan = _plan(request_log.latency_stats_job(spark, data_dir("sf0.001")))
    assert _read_schemas(plan) == [{"method", "endpoint", "latency"}]
    assert plan.count("Exchange hashpartitioning") == 1


def test_age_filter_passes_the_repartition_into_the_scan(spark):
    plan = _plan(passengers.first_class_adults_job(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(age,20.0)" in plan and "EqualTo(pclass,1)" in plan
    assert _read_schemas(plan) == [{"passenger_id", "survived", "pclass", "age"}]


def test_named_user_filter_reaches_the_user_scan(spark):
    plan = _plan(joins.named_user_visits_job(spark, data_dir("sf0.001")))
    assert "EqualTo(name,Chris)" in plan


BATCH_JOBS = [
    request_log.latency_stats_job, request_log.ips_by_minute_job, request_log.hourly_requests_by_status_job,
    request_log.distinct_ips_per_minute_approx_job, request_log.top_ips_by_requests_job,
    access_log.access_log_parse_job, access_log.ips_by_status_method_job, access_log.requests_by_minute_job,
    text.word_count_job, text.top_words_job, quotes.quote_parse_job, quotes.ticker_summary_job,
    traffic.traffic_parse_job, joins.user_purchase_totals_job, joins.book_author_counts_job,
    layout.partition_profile_job, passengers.survival_rate_by_class_sex_job,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not re.search(r"Python|ArrowEval|BatchEval|MapInPandas|FlatMapGroupsInPandas", plan)
