"""Traffic parsing and window totals in batch form."""

import datetime as dt

import pytest

from ferrite.operators import traffic as ops
from ferrite.plans import traffic as plans
from ferrite.streaming.jobs import traffic_window_stream
from tests.compare import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_parse_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(plans.traffic_parse_job(spark, folder), duck(folder), plans.TRAFFIC_PARSE_SQL)


@pytest.mark.parametrize(
    "build,sql",
    [
        (lambda e: ops.window_totals(e, "1 hour"), plans.TRAFFIC_HOURLY_TOTAL_SQL),
        (lambda e: ops.window_totals(e, "2 hours", "1 hour"), plans.TRAFFIC_SLIDING_TOTAL_SQL),
        (lambda e: ops.window_totals(e, "1 hour", by=("domain",)), plans.DOMAIN_HOURLY_TOTAL_SQL),
        (lambda e: ops.top_per_window(ops.window_totals(e, "1 hour", by=("domain",))), plans.TOP_DOMAIN_PER_HOUR_SQL),
    ],
    ids=["hourly", "sliding", "domain", "top"],
)
def test_windows_match_sql(spark, build, sql):
    folder = data_dir("odd")
    events = plans.traffic_parse_job(spark, folder)
    assert_same(build(events), duck(folder), sql)


def test_parse_rules(spark):
    lines = [
        '{"id":"a","domain":"Shop.Example ","count":3,"time":"2024-03-04T10:00:00"}',
        '{"id":"b","domain":"x","count":"4","time":"2024-03-04T10:59:59.250Z"}',
        '{"id":"c","domain":"x","cnt":1,"time":"yesterday"}',
        '{"id":"d","domain":"x.ex',
        "",
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "batch_id int, value string")
    rows = {r.batch_id: r for r in ops.parse_traffic_lines(df).collect()}
    assert len(rows) == 6
    assert (rows[0].domain, rows[0]["count"], rows[0].time) == ("Shop.Example ", 3, dt.datetime(2024, 3, 4, 10))
    assert rows[1]["count"] is None and rows[1].time == dt.datetime(2024, 3, 4, 10, 59, 59, 250000)
    assert rows[2].id == "c" and rows[2]["count"] is None and rows[2].time is None
    assert all(rows[i].id is None and rows[i].time is None for i in (3, 4, 5))


def test_lines_that_are_not_one_complete_object_are_null(spark, tmp_path):
    # Deliberately damaged lines, made up for the test.
    whole = '{"id":"a","domain":"x","count":1,"time":"2024-03-04T10:00:00"}'
    lines = [whole + " trailing", whole + "," + whole, f"[{whole}]", whole.replace('"a"', "7"), whole.replace("00:00", "00:60"), whole.replace(':00"', ':00\\n"')]
    ids = [None, None, None, None, "a", "a"]
    df = spark.createDataFrame([(n, v) for n, v in enumerate(lines)], "batch_id int, value string")
    rows = sorted(ops.parse_traffic_lines(df).collect(), key=lambda r: r.batch_id)
    assert [r.id for r in rows] == ids
    assert [r.time is not None for r in rows] == [False, False, False, True, False, False]
    folder = tmp_path / "in" / "batch_id=0"
    folder.mkdir(parents=True)
    (folder / "part.json").write_text("\n".join(lines) + "\n")
    run = traffic_window_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).wait(600)
    assert [r.total_count for r in run.result(spark).collect()] == [1]


def test_ties_are_kept_and_sliding_doubles(spark):
    lines = [
        '{"id":"1","domain":"a","count":5,"time":"2024-03-04T10:00:00"}',
        '{"id":"2","domain":"b","count":5,"time":"2024-03-04T10:30:00"}',
        '{"id":"3","domain":"c","count":1,"time":"2024-03-04T10:59:59"}',
        '{"id":"4","domain":"a","count":null,"time":"2024-03-04T12:00:00"}',
    ]
    events = ops.parse_traffic_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    top = sorted((r.domain, r.total_count) for r in ops.top_per_window(ops.window_totals(events, by=("domain",))).collect())
    assert top == [("a", 5), ("b", 5)]
    hourly = ops.window_totals(events)
    assert {r.window_start.hour: r.total_count for r in hourly.collect()} == {10: 11, 12: None}
    sliding = ops.window_totals(events, "2 hours", "1 hour").collect()
    assert sum(r.total_count or 0 for r in sliding) == 22


def test_filters_on_parsed_events_do_not_parse_lines_again(spark):
    """Windows leave out events without a time, which is known after parsing only. The lines are made up."""
    lines = spark.range(3).selectExpr("""concat('{"domain": "a", "count": ', id, ', "time": "2024-03-06T10:00:00"}') as value""")
    totals = ops.window_totals(ops.parse_traffic_lines(lines), by=("domain",))
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2
    assert [(r.domain, r.total_count) for r in totals.collect()] == [("a", 3)]
