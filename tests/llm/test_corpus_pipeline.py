"""The stages from documents to token ids, on made-up documents with odd rows and clashing columns."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ferrite.session import work_dir

#: Columns of ``documents``, then some that the stages use as names of their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, measured string, times int, row long, size int, Text_Digest string, `whole.row` string"
WORDS = "river stone window garden letter winter music engine paper silver market bridge candle forest signal harbor".split()


def _prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.choice(WORDS)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {n: _prose(n) for n in range(40)}
    texts |= {40: _prose(1), 41: _prose(1), 42: _prose(2, 4000), 43: _prose(2, 4000) + " more", 44: None, 45: "", 46: "buy $$$ " * 50, 47: _prose(47, 30_000)}
    rows = [(n, t, None, [None, "a", "b"][n % 3], None, "m", 1, None, 2, None, "w") for n, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _after(spark, docs, stages):
    for _, stage in corpus_pipeline.STAGES[:stages]:
        path = work_dir(spark, "test-stage")
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def test_each_stage_keeps_what_it_should(spark, docs):
    ids = lambda frame: sorted(r.doc_id for r in frame.select("doc_id").collect())
    good = _after(spark, docs, 1)
    assert good.columns == docs.columns and ids(good) == [*range(44), 47]
    unlike = good
    for _, stage in corpus_pipeline.STAGES[1:3]:
        unlike = stage(spark, unlike, "")
        assert unlike.columns == docs.columns
    # 41 stands for the three equal texts; 42 and 43 differ by one word in thousands.
    assert ids(unlike) == [0, *range(2, 40), 41, 42, 47]


def test_the_whole_run_gives_the_library_s_ids(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in rows)


def test_no_documents(spark, docs):
    assert _after(spark, docs.where("false"), len(corpus_pipeline.STAGES)).count() == 0
