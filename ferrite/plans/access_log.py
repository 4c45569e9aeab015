"""Jobs over pipe-form access lines (table ``access_lines``, one ``value`` line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrite.operators import access_log as ops
from ferrite.sources import read_lines, read_table


def parsed_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed access lines; the stored table is the text source's ``value`` column."""
    return ops.parse_access_lines(read_table(spark, folder, "access_lines"))


def parse_access_files(spark: SparkSession, path: str) -> DataFrame:
    """Parsed access lines from plain text files; only a line feed ends a line, so others stay in the raw text."""
    return ops.parse_access_lines(read_lines(spark, path))


def access_log_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL line cut into address, time, request, method, status and raw text."""
    return parsed_access_lines(spark, folder)


def status_404_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines with status exactly 404."""
    return ops.with_status(parsed_access_lines(spark, folder), "404").select(*ops.PARSED_COLUMNS)


def status_2xx_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines with a status starting with 2."""
    return ops.with_status_class(parsed_access_lines(spark, folder), "2").select(*ops.PARSED_COLUMNS)


def post_playbooks_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """POST requests touching the playbooks API."""
    return ops.with_request(parsed_access_lines(spark, folder), "POST", "/playbooks").select(*ops.PARSED_COLUMNS)


def requests_by_method_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per HTTP method."""
    return ops.requests_by_method(parsed_access_lines(spark, folder))


def requests_by_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per minute of the day, dates pooled."""
    return ops.requests_by_minute(parsed_access_lines(spark, folder))


def ips_by_status_method_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every address, repeats kept, per status and method."""
    return ops.ips_by_status_method(parsed_access_lines(spark, folder))


def ips_concat_by_status_method_job(spark: SparkSession, folder: str) -> DataFrame:
    """The address lists as ``", "``-joined text per status and method."""
    return ops.ips_concat_by_status_method(parsed_access_lines(spark, folder))


def ip_counts_by_status_method_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per status, method and address."""
    return ops.ip_counts_by_status_method(parsed_access_lines(spark, folder))


# DuckDB restatement of parse_access_lines over the raw table ``access_lines``.
PARSED_ACCESS_LINES_SQL = r"""
SELECT ip,
       CASE WHEN regexp_full_match(t, '[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(t, '%d/%b/%Y:%H:%M:%S') END AS ts,
       request, split_part(request, ' ', 1) AS method, status_code, value
FROM (SELECT value, f[1] AS ip, replace(replace(f[2], '[', ''), ']', '') AS t,
             replace(f[3], '"', '') AS request, f[4] AS status_code
      FROM (SELECT value, string_split(regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g'), ' | ') AS f
            FROM access_lines WHERE value IS NOT NULL))
"""

ACCESS_LOG_PARSE_SQL = f"""
SELECT ip, ts, request, method, status_code,
       CASE WHEN ts IS NULL OR status_code IS NULL THEN value END AS raw
FROM ({PARSED_ACCESS_LINES_SQL}) p
"""

STATUS_404_REQUESTS_SQL = f"""
SELECT ip, ts, request, method, status_code FROM ({PARSED_ACCESS_LINES_SQL}) p WHERE status_code = '404'
"""

STATUS_2XX_REQUESTS_SQL = f"""
SELECT ip, ts, request, method, status_code FROM ({PARSED_ACCESS_LINES_SQL}) p WHERE starts_with(status_code, '2')
"""

POST_PLAYBOOKS_REQUESTS_SQL = f"""
SELECT ip, ts, request, method, status_code FROM ({PARSED_ACCESS_LINES_SQL}) p
WHERE starts_with(request, 'POST') AND contains(request, '/playbooks')
"""

#: Readable lines per day, and one row without a day for the lines that are not.
ACCESS_LINES_ACCOUNTED_SQL = f"""
SELECT CASE WHEN status_code IS NOT NULL THEN CAST(ts AS DATE) END AS day, count(*) AS lines
FROM ({PARSED_ACCESS_LINES_SQL}) p GROUP BY 1
"""

REQUESTS_BY_METHOD_SQL = f"""
SELECT method, count(*) AS requests FROM ({PARSED_ACCESS_LINES_SQL}) p WHERE method IS NOT NULL GROUP BY method
"""

REQUESTS_BY_MINUTE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute, count(*) AS requests
FROM ({PARSED_ACCESS_LINES_SQL}) p WHERE ts IS NOT NULL GROUP BY 1, 2
"""

IPS_BY_STATUS_METHOD_SQL = f"""
SELECT status_code, method, list_sort(list(ip)) AS ips
FROM ({PARSED_ACCESS_LINES_SQL}) p
WHERE status_code IS NOT NULL AND method IS NOT NULL
GROUP BY status_code, method
"""

IPS_CONCAT_BY_STATUS_METHOD_SQL = f"""
SELECT status_code, method, array_to_string(list_sort(list(ip)), ', ') AS ips_text
FROM ({PARSED_ACCESS_LINES_SQL}) p
WHERE status_code IS NOT NULL AND method IS NOT NULL
GROUP BY status_code, method
"""

IP_COUNTS_BY_STATUS_METHOD_SQL = f"""
SELECT status_code, method, ip, count(*) AS requests
FROM ({PARSED_ACCESS_LINES_SQL}) p
WHERE status_code IS NOT NULL AND method IS NOT NULL
GROUP BY status_code, method, ip
"""
