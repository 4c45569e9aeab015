"""Pipe-form access line jobs against DuckDB statements of the same results."""

import pytest
from pyspark.sql import functions as F

from ferrite.operators import access_log as ops
from ferrite.plans import access_log as plans
from tests.compare import assert_same, data_dir, duck

CASES = [
    (plans.access_log_parse_job, plans.ACCESS_LOG_PARSE_SQL),
    (plans.status_404_requests_job, plans.STATUS_404_REQUESTS_SQL),
    (plans.status_2xx_requests_job, plans.STATUS_2XX_REQUESTS_SQL),
    (plans.post_playbooks_requests_job, plans.POST_PLAYBOOKS_REQUESTS_SQL),
    (plans.requests_by_method_job, plans.REQUESTS_BY_METHOD_SQL),
    (plans.requests_by_minute_job, plans.REQUESTS_BY_MINUTE_SQL),
    (plans.ips_by_status_method_job, plans.IPS_BY_STATUS_METHOD_SQL),
    (plans.ips_concat_by_status_method_job, plans.IPS_CONCAT_BY_STATUS_METHOD_SQL),
    (plans.ip_counts_by_status_method_job, plans.IP_COUNTS_BY_STATUS_METHOD_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_parse_rules(spark):
    lines = [
        '\t10.0.0.7 | [03/Jan/2024:09:05:41] | "POST /playbooks/run HTTP/1.1" | 201 | 17 \r',
        "10.0.0.8 | [6/Mar/2024:8:4:1] | \"GET /users\" | 200",
        "10.0.0.9 | [05/Mar/2024:20:51:04]",
        "",
        None,
        "10.0.0.1 | [31/Feb/2024:10:00:00] | \"get /x\" | 404",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = ops.parse_access_lines(df).withColumn("s", F.unix_seconds("ts")).collect()
    assert len(rows) == 5
    by_ip = {r.ip: r for r in rows}
    first = by_ip["10.0.0.7"]
    assert (first.s, first.request, first.method, first.status_code, first.raw) == (
        1704272741, "POST /playbooks/run HTTP/1.1", "POST", "201", None)
    assert by_ip["10.0.0.8"].s == 1709712241 and by_ip["10.0.0.8"].raw is None
    cut = by_ip["10.0.0.9"]
    assert cut.request is None and cut.method is None and cut.raw == lines[2]
    empty = by_ip[""]
    assert empty.ts is None and empty.raw == ""
    assert by_ip["10.0.0.1"].ts is None and by_ip["10.0.0.1"].method == "get"


def test_address_lists_keep_repeats_in_order(spark):
    lines = [
        '10.0.0.9 | [03/Jan/2024:09:05:41] | "GET /a" | 200',
        '10.0.0.10 | [03/Jan/2024:09:05:41] | "GET /a" | 200',
        '10.0.0.9 | [03/Jan/2024:09:05:42] | "GET /b" | 200',
    ]
    parsed = ops.parse_access_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    (row,) = ops.ips_concat_by_status_method(parsed).collect()
    assert row.ips_text == "10.0.0.10, 10.0.0.9, 10.0.0.9"
