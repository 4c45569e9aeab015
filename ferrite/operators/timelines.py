"""Rows related by time: latest version, trailing totals, spells and the rows inside them.

Each operator cuts a key's time line into spans first, so a busy key is worked
on by many tasks, and puts the results together from one small row per span.
None pairs rows up to compare their times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _span(time: str, seconds: int) -> Column:
    """The number of the span of ``seconds`` that a timestamp lies in, counted from the Unix epoch."""
    at = F.unix_seconds(F.col(time))
    return ((at - F.pmod(at, F.lit(seconds))) / seconds).cast("long")


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
    values: dict[str, str], ties: tuple[str, ...] = (), span_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` for its key at or before its own time.

    Both sides name the key alike. ``values`` says which columns of ``right``
    are added and under which name; they are NULL where no row stands. Of rows
    with equal times the one with the largest ``ties`` columns stands, NULL the
    smallest. Rows of ``right`` without a time never stand.

    Both sides are sorted together and the last version is carried forward,
    inside each span and then from span to span.
    """
    clash = set(values.values()) & set(left.columns)
    if clash:
        raise ValueError(f"columns of both sides: {sorted(clash)}")
    version = F.struct(right_time, *ties, F.struct(*[F.col(c).alias(name) for c, name in values.items()]).alias("values"))
    versions = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    placed = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    events = left.where(placed).select(F.col(key).alias("key"), F.col(left_time).alias("at"), F.struct(*left.columns).alias("row")).unionByName(
        versions.select(F.col(key).alias("key"), F.col(right_time).alias("at"), version.alias("version")), allowMissingColumns=True
    ).withColumn("span", _span("at", span_seconds))
    inside = Window.partitionBy("key", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = events.groupBy("key", "span").agg(F.max("version").alias("last")).withColumn("carried", F.max("last").over(earlier)).drop("last")
    found = events.withColumn("latest", F.max("version").over(inside)).where("row is not null").join(spans, ["key", "span"])
    joined = found.select("row.*", F.coalesce("latest", "carried")["values"].alias("values")).select(*left.columns, "values.*")
    return joined.unionByName(left.where(~placed), allowMissingColumns=True)


def totals_before(df: DataFrame, key: str, time: str, value: str, count_as: str, sum_as: str, span_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the number of earlier rows of the same key, at most ``span_seconds`` earlier, and the sum of their values.

    Rows at the very same time aren't earlier. NULL values count as rows but
    add nothing; rows without a key or a time get NULLs.

    The rows looked for lie in a row's own span, before it, or in the span
    before, from the same place on. So each row is also sent to the next span,
    where it is taken off the total once its place is passed. One running
    total per span gives both parts, however many rows a span has.
    """
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    copies = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    dealt = df.where(placed).select("*", copies).withColumns({
        "span": _span(time, span_seconds) + F.col("later"),
        "place": F.pmod(F.unix_micros(F.col(time)), F.lit(span_seconds * 1_000_000)),
        "sign": 1 - 2 * F.col("later"),
    })
    whole = Window.partitionBy(key, "span")
    passed = whole.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)

    def total(amount: Column) -> Column:
        carried = F.sum(F.when(F.col("later") == 1, amount)).over(whole)
        return F.coalesce(carried, F.lit(0)) + F.coalesce(F.sum(amount * F.col("sign")).over(passed), F.lit(0))

    counted = dealt.withColumn(count_as, total(F.lit(1)).cast("long")).withColumn(sum_as, total(F.col(value)))
    # Adding and taking off the same doubles can leave a trace.
    exact = counted.where("later = 0").withColumn(sum_as, F.when(F.col(count_as) == 0, F.lit(0)).otherwise(F.col(sum_as)).cast("double"))
    return exact.drop("later", "span", "place", "sign").unionByName(df.where(~placed), allowMissingColumns=True)


def spells(points: DataFrame, key: str, time: str, gap_seconds: int, count_as: str = "rows") -> DataFrame:
    """Runs of rows of one key that follow each other within ``gap_seconds``: ``key, spell_start, spell_end`` and their number.

    Rows of the same time are counted together first. Spells are found inside
    each day and then joined over midnight; a day can't hold more of them than
    gaps, so that second step is small whatever the number of rows.
    """
    def numbered(rows: DataFrame, first: str, last: str, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first)
        pause = F.unix_micros(first) - F.unix_micros(F.lag(last).over(order))
        begins = rows.withColumn("begins", F.coalesce((pause > gap_seconds * 1_000_000).cast("int"), F.lit(0)))
        return begins.withColumn("spell", F.sum("begins").over(order))

    def joined(rows: DataFrame, first: str, last: str, keys: list[str]) -> DataFrame:
        spans = [F.min(first).alias("spell_start"), F.max(last).alias("spell_end"), F.sum("n").alias("n")]
        return numbered(rows, first, last, keys).groupBy(*keys, "spell").agg(*spans).drop("spell")

    moments = points.groupBy(key, time).agg(F.count("*").alias("n")).where(F.col(key).isNotNull() & F.col(time).isNotNull())
    by_day = joined(moments.withColumn("day", _span(time, DAY_SECONDS)), time, time, [key, "day"]).drop("day")
    whole = by_day.withColumnsRenamed({"spell_start": "part_start", "spell_end": "part_end"})
    return joined(whole, "part_start", "part_end", [key]).withColumnRenamed("n", count_as)


def interval_join(points: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str, bucket_seconds: int = 600) -> DataFrame:
    """Pair every row of ``points`` with the intervals of its key that hold its time, both ends included.

    Intervals are cut into buckets of time and joined by key and bucket, then
    checked exactly. A point lies in one bucket, so each pair comes once.
    """
    dated = points.withColumn("bucket", _span(time, bucket_seconds))
    cut = intervals.withColumn("bucket", F.explode(F.sequence(_span(start, bucket_seconds), _span(end, bucket_seconds))))
    return dated.join(cut, [key, "bucket"]).where(F.col(time).between(F.col(start), F.col(end))).drop("bucket")
