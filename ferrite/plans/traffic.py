"""Batch jobs over raw traffic lines (table ``traffic_lines``: ``batch_id``, JSON ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrite.operators import traffic as ops
from ferrite.sources import read_table


def traffic_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed traffic events, one row per raw line."""
    return ops.parse_traffic_lines(read_table(spark, folder, "traffic_lines"))


# DuckDB restatement of parse_traffic_lines over the raw table ``traffic_lines``.
TRAFFIC_PARSE_SQL = r"""
WITH j AS (
  SELECT batch_id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v FROM traffic_lines
), f AS (
  SELECT batch_id,
    CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN json_extract_string(v, '$.id') END AS id,
    CASE WHEN json_type(v, '$.domain') = 'VARCHAR' THEN json_extract_string(v, '$.domain') END AS domain,
    CASE WHEN json_type(v, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.count') AS INTEGER) END AS count,
    CASE WHEN json_type(v, '$.time') = 'VARCHAR' THEN json_extract_string(v, '$.time') END AS t
  FROM j
)
SELECT id, domain, count,
  CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
       THEN try_strptime(regexp_replace(rtrim(t, 'Z'), '(\.[0-9]{1,6})[0-9]*$', '\1'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS time,
  batch_id
FROM f
"""

PARSED_TRAFFIC_SQL = f"SELECT * FROM ({TRAFFIC_PARSE_SQL}) p WHERE time IS NOT NULL"

#: Every event once, with the first batch that brought it.
DISTINCT_TRAFFIC_EVENTS_SQL = f"""
SELECT id, domain, count, time, min(batch_id) AS batch_id
FROM ({PARSED_TRAFFIC_SQL}) p WHERE id IS NOT NULL GROUP BY ALL
"""

TRAFFIC_HOURLY_TOTAL_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, time) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(count) AS BIGINT) AS total_count
FROM ({PARSED_TRAFFIC_SQL}) p GROUP BY 1, 2
"""

TRAFFIC_SLIDING_TOTAL_SQL = f"""
SELECT window_start, window_start + INTERVAL 2 HOUR AS window_end, CAST(sum(count) AS BIGINT) AS total_count
FROM (SELECT time_bucket(INTERVAL 1 HOUR, time) - INTERVAL (o.h) HOUR AS window_start, count
      FROM ({PARSED_TRAFFIC_SQL}) p CROSS JOIN (SELECT unnest([0, 1]) AS h) o) s
GROUP BY 1, 2
"""

DOMAIN_HOURLY_TOTAL_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, time) + INTERVAL 1 HOUR AS window_end,
       domain, CAST(sum(count) AS BIGINT) AS total_count
FROM ({PARSED_TRAFFIC_SQL}) p GROUP BY 1, 2, 3
"""

TOP_DOMAIN_PER_HOUR_SQL = f"""
SELECT window_start, window_end, domain, total_count
FROM (SELECT *, rank() OVER (PARTITION BY window_start ORDER BY total_count DESC) AS r
      FROM ({DOMAIN_HOURLY_TOTAL_SQL}) d WHERE total_count IS NOT NULL AND domain IS NOT NULL) x
WHERE r = 1
"""

# Late rows: before batch b the watermark is the latest event time of all
# earlier batches minus 10 minutes; a row whose 5-minute window ends at or
# before it is not counted.
def watermarked_totals_sql(window: str, delay: str) -> str:
    """DuckDB statement of watermarked window totals, one arriving file per batch.

    ``window`` and ``delay`` are DuckDB interval texts such as ``'5 MINUTE'``.
    Before each batch the watermark is the latest time of all earlier
    batches minus ``delay``; a row counts unless its window ends at or
    before that watermark.
    """
    return f"""
WITH p AS ({PARSED_TRAFFIC_SQL}),
b AS (SELECT batch_id, max(time) AS latest FROM p GROUP BY batch_id),
w AS (SELECT batch_id,
             max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {delay} AS watermark
      FROM b),
k AS (SELECT p.count, time_bucket(INTERVAL {window}, p.time) AS window_start, w.watermark
      FROM p JOIN w USING (batch_id))
SELECT window_start, window_start + INTERVAL {window} AS window_end, CAST(sum(count) AS BIGINT) AS total_count
FROM k
WHERE watermark IS NULL OR window_start + INTERVAL {window} > watermark
GROUP BY 1, 2
"""


TRAFFIC_WATERMARK_SUM_SQL = watermarked_totals_sql("5 MINUTE", "10 MINUTE")
TRAFFIC_HOURLY_TOTAL_BOUNDED_SQL = watermarked_totals_sql("1 HOUR", "2 HOUR")
