"""Lexical search against a plain scorer, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ferrite.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, query int"
QUERIES = "item_id long, text string, rank int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, best=20):
    counts = {d: Counter(terms(t)) for d, t in docs}
    lengths = {d: sum(c.values()) for d, c in counts.items()}
    n, total = sum(v > 0 for v in lengths.values()), sum(lengths.values())
    holders = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for d, c in counts.items():
            m = 100 - 25 + 25 * lengths[d] * n // total if total else 1
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), d))
        out |= {(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:best]) if s < 0}
    return out


def found(spark, docs, queries, **options):
    docs = spark.createDataFrame([(d, t, "s", 1) for d, t in docs], DOCS).repartition(3)
    queries = spark.createDataFrame([(i, t, 1) for i, t in queries], QUERIES)
    return {tuple(r) for r in lexical_search.search(docs, queries, **options).collect()}


def test_terms():
    text = "It's A_b  naïve—ÉCOLE x1\x7f데이터\x00½ #tag\n"
    assert lexical_search.terms(text) == terms(text) and lexical_search.terms(None) == []


@pytest.mark.parametrize("blocks", [(1000, 2048), (3, 7)])
def test_equals_plain_scores(spark, monkeypatch, blocks):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", blocks[0])
    rng = random.Random(blocks[0])
    words = [f"w{n}" for n in range(3000)]
    weights = [1 / (n + 1) for n in range(3000)]
    say = lambda n: " ".join(rng.choices(words, weights, k=n))
    texts = [say(rng.choice([1, 5, 60, 300])) for _ in range(400)] + [say(30)] * 60 + [None, "", "!!", "W1 " * 3000]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    queries = [(n, say(rng.choice([1, 10, 80]))) for n in range(8)] + [(8, texts[410]), (9, None), (10, "unseen"), (11, "w1 W1 w2"), (11, "w3")]
    assert found(spark, docs, queries) == plain(docs, queries)


def test_documents_without_id_only_count_in_the_statistics(spark):
    docs = [(1, "a b"), (None, "a a a"), (2, "c")]
    got = found(spark, docs, [(1, "a")])
    assert {r[2] for r in got} == {1}


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == found(spark, [(1, None)], [(1, "a")]) == set()
