"""Record schemas, one constant per record kind.

Declared schemas save Spark a scan for inference and keep a file stream's
columns fixed across arriving files.
"""

from pyspark.sql import types as T

# Comma form of the web request log: six text fields, no header.
REQUEST_LOG_TEXT = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("latency", T.StringType()),
    ]
)


# Domain traffic events as sent on the wire (JSON Lines); time is parsed afterwards.
TRAFFIC_JSON = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("time", T.StringType()),
    ]
)

# One daily stock quote.
QUOTE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# A single text line, as Spark's text source gives it.
LINE = T.StructType([T.StructField("value", T.StringType())])

# Book and author records.
BOOK = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)
AUTHOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("book_id", T.LongType()),
    ]
)


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field at the end."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])
