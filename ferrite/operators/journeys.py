"""How clients move through the site, section by section."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def section(endpoint: Column) -> Column:
    """The part of an endpoint before its query string and its second slash: ``/users`` of ``/users/417``."""
    return F.substring_index(F.substring_index(endpoint, "?", 1), "/", 2)


def section_flow(log: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Moves between sections within visits: ``from_section, to_section, moves, share``.

    A visit ends where a client's next request comes more than
    ``pause_minutes`` later; requests of one time are taken by section. A visit
    begins with a move from NULL and ends with one to NULL. ``share`` is a
    move's part of all moves from its section.

    Each client's requests are put in order day by day. Only the first and
    last ones of a day meet those of the days around it, so no task orders all
    requests of a busy client.
    """
    seen = log.where("ip is not null and endpoint is not null").groupBy("ip", "ts", section(F.col("endpoint")).alias("at"))
    steps = seen.agg(F.count("*").alias("n")).where("ts is not null").withColumn("day", F.expr("unix_seconds(ts) div 86400"))

    nothing = F.lit(None).cast("string")

    def move(origin: Column, target: Column, times: Column) -> Column:
        return F.struct(origin.alias("from_section"), target.alias("to_section"), times.cast("long").alias("n"))

    def arrival(order: WindowSpec) -> Column:
        """The moves that lead to a row: from the one before it, if that is of the same visit, and on itself where it was asked for again."""
        before, pause = F.lag("at").over(order), F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(order))
        parted = F.array(move(before, nothing, F.lit(1)), move(nothing, F.col("at"), F.lit(1)))
        came = F.when(before.isNull(), F.array(move(nothing, F.col("at"), F.lit(1)))).when(pause > pause_minutes * 60_000_000, parted)
        return F.concat(came.otherwise(F.array(move(before, F.col("at"), F.lit(1)))), F.array(move(F.col("at"), F.col("at"), F.col("n") - 1)))

    by_day = Window.partitionBy("ip", "day").orderBy("ts", "at")
    placed = steps.withColumns({"first": F.lag("ts").over(by_day).isNull(), "last": F.lead("ts").over(by_day).isNull(), "moves": arrival(by_day)})
    # A day's first row is led to from the day before, and the last row of all leaves the site.
    overall = Window.partitionBy("ip").orderBy("ts", "at")
    edges = placed.where("first or last").withColumns({"moves": arrival(overall), "leaves": F.lead("ts").over(overall).isNull()})
    leaving = F.when(F.col("leaves"), F.array(move(F.col("at"), nothing, F.lit(1)))).otherwise(F.array())
    joined = edges.select(F.concat(F.when(F.col("first"), F.col("moves")).otherwise(F.array()), leaving).alias("moves"))
    moves = placed.where("not first").select("moves").unionByName(joined).select(F.inline("moves")).where("n > 0")
    counted = moves.groupBy("from_section", "to_section").agg(F.sum("n").alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_section")))
