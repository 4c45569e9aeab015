"""Token and word count jobs."""

import pytest

from ferrite.operators import text as ops
from ferrite.plans import text as plans
from tests.compare import assert_same, data_dir, duck

CASES = [
    (plans.line_tokens_job, plans.LINE_TOKENS_SQL),
    (plans.word_count_job, plans.WORD_COUNT_SQL),
    (plans.top_words_job, plans.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_split_keeps_empty_tokens(spark):
    lines = ["IT is  It", "   ", "", None, "data, data\tß"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    counts = {r.word: r["count"] for r in ops.word_count(df).collect()}
    assert counts == {"IT": 1, "is": 1, "": 1 + 4 + 1, "It": 1, "data,": 1, "data\tß": 1}
    kept = {r.word for r in ops.tokenize(df, drop_empty=True).collect()}
    assert "" not in kept


def test_top_words_order(spark):
    df = spark.createDataFrame([("b a b c a b",)], "value string")
    got = [(r["rank"], r.word, r["count"]) for r in ops.top_words(df, 2).collect()]
    assert got == [(1, "b", 3), (2, "a", 2)]
