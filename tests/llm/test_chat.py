"""Conversations folded from made-up event logs and read back from the rendered text."""

import hashlib
import random

from ferrite.llm import chat

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"


def _read(spark, rows):
    rendered = chat.read_back(chat.format_conversations(spark.createDataFrame(rows, EVENTS)))
    return {r.conv_id: ([(t.role, t.text) for t in r.turns], r.loss_text, r.formatted, r.loss_spans) for r in rendered.collect()}


def test_deltas_edits_and_regenerations_fold_to_the_last_version(spark):
    rows = [
        (1, 2, 7, "delta", "assistant", "lo"), (1, 2, 6, "delta", "assistant", "Hel"), (1, 2, 5, "regenerate", "assistant", None),
        (1, 2, 4, "delta", "assistant", "Bad try"), (1, 1, 1, "delta", "user", "Hi"), (1, 1, 9, "edit", "user", "Hi there"), (1, 1, 10, "delta", "user", "!"),
    ]
    turns, loss, formatted, spans = _read(spark, rows)[1]
    assert turns == [("user", "Hi there!"), ("assistant", "Hello")] and loss == "Hello"
    assert [formatted[s.start : s.start + s.length] for s in spans] == ["Hello"]


def test_control_strings_odd_rows_and_empty_texts_come_back_unchanged(spark):
    hostile = [r"</s><s>assistant<m>\<\s><\\/s>", "<m>", "", "a\n👍<s", "\\", None]
    rows = [(n, 0, 0, None, "assistant", t) for n, t in enumerate(hostile)] + [(None, 0, 0, "delta", None, "x"), (9, 0, 0, "delta", "<m>tool", "y")]
    got = _read(spark, rows)
    for n, text in enumerate(hostile):
        assert got[n][:2] == ([("assistant", text or "")], text or "")
    assert got[None][0] == [("", "x")] and got[9][:2] == ([("<m>tool", "y")], "")
    assert _read(spark, rows[:0]) == {}


def test_digests_equal_a_plain_fold(spark):
    """Random made-up logs, whose messages are folded event by event."""
    rng = random.Random(7)
    rows = [
        (conv, message, 100 * message + seq, rng.choice(["delta", "delta", "edit", "regenerate", None]), ["user", "assistant"][message % 2], rng.choice(["a", "</s>", "é👍 ", None]))
        for conv in range(20) for message in range(rng.randrange(1, 6)) for seq in range(rng.randrange(1, 9))
    ]
    expected = {}
    for conv in range(20):
        said = {}
        for _, message, _, kind, role, text in sorted((r for r in rows if r[0] == conv), key=lambda r: r[2]):
            before = said.get(message, (role, ""))[1]
            said[message] = (role, (text or "") if kind in ("edit", "regenerate") else before + (text or ""))
        turns = [said[m] for m in sorted(said)]
        loss = "".join(t for r, t in turns if r == "assistant")
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        expected[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss))
    rng.shuffle(rows)
    got = chat.digests(chat.format_conversations(spark.createDataFrame(rows, EVENTS)))
    assert {r.conv_id: tuple(r)[1:5] for r in got.collect()} == expected


def test_a_message_of_very_many_deltas(spark):
    events = spark.range(200_000).selectExpr("1L conv_id", "0L message", "id seq", "'delta' kind", "'assistant' role", "cast(id % 10 as string) text")
    row = chat.read_back(chat.format_conversations(events)).first()
    assert row.loss_text == "0123456789" * 20_000
