"""Delimited text lines cut into typed columns by position.

For lines that arrive as plain text (a socket feed, a text folder, a
``value`` column) rather than through Spark's CSV reader. The cut is a
column expression, so it works on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrite.functions import split_literal


def parse_delimited(
    lines: DataFrame,
    schema: T.StructType,
    value: str = "value",
    sep: str = ",",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cut each line at every literal ``sep`` and give field *i* the name and type of schema field *i*.

    There is no quoting: every ``sep`` cuts. Missing fields are NULL, extra
    fields are ignored, and a field that does not convert to its type is
    NULL rather than failing the job, so one bad line cannot stop a stream.
    A NULL line gives a row of NULLs. Columns named in ``keep`` that exist
    are carried along at the end.
    """
    fields = split_literal(F.col(value), sep)
    typed = [F.get(fields, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    extra = [c for c in keep if c in lines.columns]
    return lines.select(*typed, *extra)
