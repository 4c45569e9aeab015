"""Jobs over the comma-form web request log (table ``request_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrite.operators import request_log as ops
from ferrite.schemas import REQUEST_LOG_TEXT, with_field
from ferrite.sources import read_csv_schema, read_table

from pyspark.sql import types as T

# Catalog name of the typed request log that load_request_log keeps.
TYPED_LOG_TABLE = "request_log_typed"


def typed_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed request log straight from the raw table."""
    return ops.type_request_log(read_table(spark, folder, "request_log"))


def load_request_log(
    spark: SparkSession,
    source: str,
    table_path: str,
    table: str = TYPED_LOG_TABLE,
    **csv_options: str,
) -> DataFrame:
    """Read arriving comma-log files, type them and keep the typed log as a catalog table.

    ``source`` holds headerless six-field comma text, in sub-folders
    ``batch_id=<n>`` named after the arriving file; ``csv_options`` pass
    reader settings such as ``nullValue``. Rows with unreadable time
    or latency are kept with NULL there. The typed log is saved as the
    Parquet table ``table`` stored at ``table_path`` (both replaced if
    present) and returned as read from the catalog, so later log jobs
    (``spark.table(table)`` into the operators of
    :mod:`ferrite.operators.request_log`) start from typed columns instead
    of re-parsing text.
    """
    raw = read_csv_schema(spark, source, with_field(REQUEST_LOG_TEXT, "batch_id", T.IntegerType()), **csv_options)
    typed = ops.type_request_log(raw)
    typed.write.mode("overwrite").format("parquet").option("path", table_path).saveAsTable(table)
    return spark.table(table)


def bad_user_requests_job(spark: SparkSession, folder: str, status: str = "400", endpoint: str = "/users") -> DataFrame:
    """Requests that failed with ``status`` on exactly ``endpoint``."""
    log = typed_request_log(spark, folder)
    hits = ops.requests_with_status_endpoint(log, status, endpoint)
    return hits.select("ip", "ts", "method", "endpoint", "status_code", "latency", "batch_id")


def latency_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Largest, smallest and mean latency per method and endpoint."""
    return ops.latency_stats(typed_request_log(spark, folder))


def ips_by_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses, request count and distinct count per minute of the day."""
    return ops.ips_by_minute(typed_request_log(spark, folder))


def ip_counts_by_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per minute of the day and client address, one row each."""
    return ops.ip_counts_by_minute(typed_request_log(spark, folder))


def distinct_ips_per_minute_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses and exact request count per minute of the day."""
    return ops.distinct_ips_per_minute_approx(typed_request_log(spark, folder))


def hourly_requests_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per clock hour and status code."""
    return ops.hourly_requests_by_status(typed_request_log(spark, folder))


def latency_quantiles_by_endpoint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and tail latencies per method and endpoint."""
    return ops.latency_quantiles(typed_request_log(spark, folder))


def request_log_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that were sent more than once."""
    return ops.repeated_lines(read_table(spark, folder, "request_log"))


def client_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each client came, how long it stayed and how much it used."""
    return ops.client_sessions(typed_request_log(spark, folder))


def top_ips_by_requests_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses."""
    return ops.top_ips_by_requests(read_table(spark, folder, "request_log"), k)


def slowest_endpoints_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` method and endpoint pairs with the highest mean latency."""
    return ops.slowest_endpoints(typed_request_log(spark, folder), k)


def error_rate_by_endpoint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of 5xx responses per endpoint."""
    return ops.error_rate_by_endpoint(read_table(spark, folder, "request_log"))


def request_log_row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the raw request log, repeats and malformed rows included."""
    return ops.row_count(read_table(spark, folder, "request_log"))


# DuckDB statements over the raw table ``request_log``. The typed view below
# restates type_request_log: trimmed yyyy-M-d H:m:s text as a real UTC
# timestamp, trimmed ASCII digits as integer latency.
TYPED_REQUEST_LOG_SQL = r"""
SELECT ip,
       CASE WHEN regexp_full_match(trim(timestamp, E' \t\r\n\f\v'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(trim(timestamp, E' \t\r\n\f\v'), '%Y-%m-%d %H:%M:%S') END AS ts,
       method, endpoint, status_code,
       CASE WHEN regexp_full_match(trim(latency, ' '), '[0-9]+') THEN TRY_CAST(trim(latency, ' ') AS INTEGER) END AS latency,
       batch_id
FROM request_log
"""

BAD_USER_REQUESTS_SQL = f"""
SELECT ip, ts, method, endpoint, status_code, latency, batch_id
FROM ({TYPED_REQUEST_LOG_SQL}) t
WHERE status_code = '400' AND endpoint = '/users'
"""

#: Of lines joined from the columns, in which a missing value is empty text.
SERVER_ERRORS_SQL = f"""
SELECT coalesce(ip, '') AS ip, ts, coalesce(method, '') AS method, coalesce(endpoint, '') AS endpoint, status_code, latency
FROM ({TYPED_REQUEST_LOG_SQL}) t
WHERE regexp_full_match(status_code, '5[0-9][0-9]')
"""

LATENCY_STATS_SQL = f"""
SELECT method, endpoint, max(latency) AS max_latency, min(latency) AS min_latency,
       avg(latency) AS mean_latency
FROM ({TYPED_REQUEST_LOG_SQL}) t
GROUP BY method, endpoint
"""

IPS_BY_MINUTE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       coalesce(list_sort(list(DISTINCT ip) FILTER (WHERE ip IS NOT NULL)), []) AS ip_list,
       count(ip) AS ip_count,
       count(DISTINCT ip) AS distinct_ip_count
FROM ({TYPED_REQUEST_LOG_SQL}) t
GROUP BY 1, 2
"""

IP_COUNTS_BY_MINUTE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute, ip, count(*) AS requests
FROM ({TYPED_REQUEST_LOG_SQL}) t
GROUP BY 1, 2, 3
"""

HOURLY_REQUESTS_BY_STATUS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, status_code, count(*) AS requests
FROM ({TYPED_REQUEST_LOG_SQL}) t
WHERE ts IS NOT NULL AND status_code IS NOT NULL
GROUP BY 1, 2
"""

TOP_IPS_BY_REQUESTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests
FROM (SELECT ip, count(*) AS requests FROM request_log WHERE ip IS NOT NULL GROUP BY ip)
ORDER BY requests DESC, ip
LIMIT 10
"""

SLOWEST_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_latency DESC, method, endpoint) AS INTEGER) AS rank,
       method, endpoint, mean_latency, requests
FROM (SELECT method, endpoint, avg(latency) AS mean_latency, count(*) AS requests
      FROM ({TYPED_REQUEST_LOG_SQL}) t
      WHERE method IS NOT NULL AND endpoint IS NOT NULL AND latency IS NOT NULL
      GROUP BY method, endpoint)
ORDER BY mean_latency DESC, method, endpoint
LIMIT 10
"""

ERROR_RATE_BY_ENDPOINT_SQL = """
SELECT endpoint, count(*) AS requests,
       CAST(sum(CASE WHEN starts_with(status_code, '5') THEN 1 ELSE 0 END) AS BIGINT) AS errors,
       sum(CASE WHEN starts_with(status_code, '5') THEN 1 ELSE 0 END) / count(*) AS error_rate
FROM request_log
WHERE endpoint IS NOT NULL AND status_code IS NOT NULL
GROUP BY endpoint
"""

REQUEST_LOG_ROW_COUNT_SQL = """
SELECT count(*) AS row_count FROM request_log
"""

REQUEST_LOG_REPEATS_SQL = """
SELECT ip, timestamp, method, endpoint, status_code, latency, count(*) AS occurrences
FROM request_log GROUP BY ALL HAVING count(*) > 1
"""

CLIENT_SESSIONS_SQL = f"""
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, count(DISTINCT endpoint) AS endpoints
FROM (SELECT *, sum(CASE WHEN pause > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (PARTITION BY ip ORDER BY ts) AS session
      FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS pause
            FROM ({TYPED_REQUEST_LOG_SQL}) t WHERE ip IS NOT NULL AND ts IS NOT NULL) p) s
GROUP BY ip, session
"""

DAILY_ENDPOINT_REPORT_SQL = f"""
SELECT CAST(ts AS DATE) AS day, endpoint, count(*) AS requests, count(DISTINCT ip) AS clients,
       CAST(sum(CASE WHEN starts_with(status_code, '5') THEN 1 ELSE 0 END) AS BIGINT) AS errors, avg(latency) AS mean_latency, max(batch_id) AS last_batch_id
FROM ({TYPED_REQUEST_LOG_SQL}) t WHERE ts IS NOT NULL AND endpoint IS NOT NULL GROUP BY ALL
"""
