"""Containment fingerprints against exact shingle sets, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ferrite.llm import containment

SCHEMA = "doc_id long, text string, other string"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} if words else set()


def compared(spark, pairs):
    frame = spark.createDataFrame([(n, *pair) for n, pair in enumerate(pairs)], SCHEMA).repartition(2)
    prints = frame.select("doc_id", containment.fingerprint(F.col("text")).alias("a"), containment.fingerprint(F.col("other")).alias("b"))
    likeness = containment.likeness(F.col("a"), F.col("b")).alias("likeness")
    merged = containment.merged(F.col("a"), F.col("b")).alias("merged")
    return {r.doc_id: r for r in prints.select("*", likeness, merged).collect()}


def test_likeness_estimates_containment(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    pairs = []
    for size, common in [(4000, 0), (4000, 2000), (4000, 4000), (40_000, 900), (3000, 300)]:
        part = say(common)
        pairs.append((f"{part} {say(size - common)}", f"{say(500)} {part}"))
    got = compared(spark, pairs)
    for n, (text, other) in enumerate(pairs):
        a, b = shingles(text), shingles(other)
        assert abs(got[n].likeness - len(a & b) / min(len(a), len(b))) < 0.1
        assert abs(len(got[n].a) / containment.DIGITS * containment.KEPT_IN / len(a) - 1) < 0.15


def test_odd_texts(spark):
    long = "a b c d e f g h i j k " * 20_000
    pairs = [("one", "ONE"), ("one", "two"), ("", None), ("", "one"), (None, " \t\n"), ("a b", "b a"), (long, long), ("a  b\nc d e", "a b c d e"),
             ("é ß 데이터 É x", "é ß 데이터 É x"), ("same " * 9, "same " * 900)]
    got = compared(spark, pairs)
    assert [got[n].likeness for n in range(len(pairs))] == [1, 0, 1, 0, 1, 0, 1, 1, 1, 1]
    assert [bool(got[n].a) for n in range(3)] == [True, True, False]
    assert got[0].a == got[1].a == got[0].b


def test_merged_fingerprint_is_that_of_the_collection(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(3000)]
    one, other = (" ".join(rng.choices(words, k=600)) for _ in range(2))
    row = compared(spark, [(one, other)])[0]
    hashes = lambda text: {text[n : n + containment.DIGITS] for n in range(0, len(text), containment.DIGITS)}
    assert hashes(row.merged) == hashes(row.a) | hashes(row.b) and len(row.merged) == containment.DIGITS * len(hashes(row.merged))


def test_empty_table(spark):
    assert compared(spark, []) == {}


def test_columns_compared_together_equal_those_compared_apart(spark):
    pairs = [("a b c d e f g", "x a b c d e"), (None, "a"), ("a " * 300, "a " * 300), ("", None)]
    apart = compared(spark, pairs)
    frame = spark.createDataFrame([(n, *pair) for n, pair in enumerate(pairs)], SCHEMA)
    for r in frame.select("doc_id", containment.compared(F.col("text"), F.col("other"), F.col("text")).alias("c")).collect():
        assert r.c.prints == [apart[r.doc_id].a, apart[r.doc_id].b, apart[r.doc_id].a] and r.c.likeness == [apart[r.doc_id].likeness, 1.0]
