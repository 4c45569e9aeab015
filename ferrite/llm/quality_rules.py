"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was
measured and one long whose bit ``n`` says that rule ``n`` failed. A policy is
a named version of a set of rules, applied as a bit mask, so changing a policy
or asking what one rule costs never reads the texts again.

NULL text has no words and fails ``min_words``. Measurements cover whole
texts. An empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrite.llm.common import free_name

#: Words in a window that is looked for a second time in the same text.
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Each rule's failure, in the order of its bit. One or two repeated lines prove nothing in a short text. New rules go at the end, so old ledgers keep their meaning.
RULES = {
    "min_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols_per_word": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

#: Versioned policies: the rules that reject a document under each.
POLICIES = {
    "base-1": ["min_words", "repeated_windows"],
    "web-1": list(RULES),
}
POLICY = "web-1"


def repeated_window_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a ``window``-word passage found twice or more in ``words``, the first one included.

    Passages are numbered exactly: equal numbers for equal passages of 1, 2,
    4, ... words, each length from pairs of the one before it.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    length = 1
    while length < window:
        step = min(length, window - length)
        pairs = codes[:-step] * (int(codes.max()) + 1) + codes[step:]
        distinct, codes = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        length += step
    again = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    covered[: len(again)] += again
    covered[window : window + len(again)] -= again
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    seen: set[str] = set()
    n_lines = n_dup_lines = 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            n_lines += 1
            n_dup_lines += line in seen
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        n_lines,
        n_dup_lines,
        repeated_window_words(words),
    )


def _measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=MEASURES, dtype="int64")


def _measures(text_col: str) -> Column:
    """The measurements as one struct; marked so that filters on it don't run it again."""
    kind = ", ".join(f"{m} long" for m in MEASURES)
    return F.pandas_udf(_measured, kind).asNondeterministic()(F.col(f"`{text_col}`"))


def mask(policy: str | list[str]) -> int:
    """The bits of a policy's rules; ``policy`` is a name in ``POLICIES`` or a list of rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in (POLICIES[policy] if isinstance(policy, str) else policy))


def failure_bits(measures: str | None = None) -> Column:
    """The rules' failures as one long, from the measurements in the struct column ``measures`` or in the row."""
    def value(rule: str) -> Column:
        if not measures:
            return F.expr(rule)
        return F.expr(" ".join(f"`{measures}`.{w}" if w in MEASURES else w for w in rule.split()))

    bits = [F.when(value(rule), F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failures``."""
    measured = docs.select(F.col(f"`{id_col}`").alias("doc_id"), _measures(text_col).alias("measured"))
    return measured.select("doc_id", "measured.*").withColumn("failures", failure_bits())


def passes(failures: Column, policy: str | list[str] = POLICY) -> Column:
    """Whether a document with these failure bits is kept under the policy."""
    return failures.bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str | list[str] = POLICY) -> DataFrame:
    """What each rule of the policy costs: ``rule, rejected, rejected_alone``.

    ``rejected_alone`` documents would be kept if that rule were dropped from
    the policy. The ledger is first counted per pattern of failures, of which
    there are at most two to the number of rules.
    """
    rules = POLICIES[policy] if isinstance(policy, str) else policy
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")).alias("failed")
    patterns = ledger.groupBy(failed).count()
    named = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in rules])
    each = patterns.select("failed", "count", F.inline(named))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count"))), F.lit(0)).alias("rejected_alone"),
    )


def keep_passing(docs: DataFrame, policy: str | list[str] = POLICY, text_col: str = "text") -> DataFrame:
    """The documents that the policy keeps, columns unchanged."""
    measured = free_name(docs, "measured")
    ledger = docs.withColumn(measured, _measures(text_col))
    return ledger.where(passes(failure_bits(measured), policy)).drop(measured)
