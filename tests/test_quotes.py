"""Quote feed parsing and batch summaries."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from ferrite.operators import quotes as ops
from ferrite.plans import quotes as plans
from tests.compare import assert_same, data_dir, duck

CASES = [
    (plans.quote_parse_job, plans.QUOTE_PARSE_SQL),
    (plans.ticker_quotes_job, plans.TICKER_QUOTES_SQL),
    (plans.high_volume_quotes_job, plans.HIGH_VOLUME_QUOTES_SQL),
    (plans.ticker_summary_job, plans.TICKER_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


LINES = [
    (0, "Ticker,Date,Open,High,Low,Close,Adj Close,Volume"),
    (0, "AAA,2023.1.3,1.5,2,1,1.75,1.7,213738500"),
    (0, " AAA,2023.01.04,1.5,2,1,1.75,1.7,213738501\r"),
    (1, "AAA,2023.1.3,1.5"),
    (1, "AAA,2023.2.30,1.5,2,1,1.75,1.7,10"),
    (1, "AAA,2023.2.3,1.5,2,1,1.75,1.7,n/a"),
    (1, "AAA,2023.2.3,1.5,2,1,1.75,1.7,10,"),
    (1, "   "),
    (1, None),
]


def test_parse_sets_bad_lines_aside(spark):
    df = spark.createDataFrame(LINES, "batch_id int, value string")
    rows = ops.parse_quotes(df).collect()
    assert len(rows) == 7
    good = [r for r in rows if r.corrupt is None]
    assert [(r.date, r.volume) for r in good] == [(dt.date(2023, 1, 3), 213738500), (dt.date(2023, 1, 4), 213738501)]
    bad = [r for r in rows if r.corrupt is not None]
    assert all(r.ticker is None and r.volume is None for r in bad)
    assert "AAA,2023.2.3,1.5,2,1,1.75,1.7,10," in {r.corrupt for r in bad}
    high = ops.volume_above(ops.valid_quotes(ops.parse_quotes(df)), 213738500).collect()
    assert [r.volume for r in high] == [213738501]


def test_strict_mode_raises(spark):
    df = spark.createDataFrame(LINES, "batch_id int, value string")
    with pytest.raises(PySparkException):
        ops.require_valid(ops.parse_quotes(df)).collect()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_price_trend_matches_sql(spark, scale):
    folder = data_dir(scale)
    key = lambda r: (r[0], r[1])
    got = sorted(map(tuple, plans.ticker_price_trend_job(spark, folder).collect()), key=key)
    want = sorted(duck(folder).execute(plans.TICKER_PRICE_TREND_SQL).fetchall(), key=key)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for mine, theirs in zip(got, want):
        assert (mine[3] is None) == (theirs[3] is None)
        assert (mine[3] or 0, mine[4]) == pytest.approx((theirs[3] or 0, theirs[4]), rel=1e-9, abs=1e-9)
