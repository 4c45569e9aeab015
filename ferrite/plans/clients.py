"""Jobs on who uses the site and what they ask for, over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrite.operators import clients as ops
from ferrite.operators.journeys import section_flow
from ferrite.operators.query_strings import parameter_values
from ferrite.plans.request_log import TYPED_REQUEST_LOG_SQL, typed_request_log
from ferrite.session import work_dir
from ferrite.sources import read_table
from ferrite.streaming.runner import read_sink


def active_clients_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clients of the last 1, 7 and 30 days for each day; the log is summed up by day in a table, which alone is then read."""
    path = work_dir(spark, "client-days")
    ops.day_summary_writer(path)(typed_request_log(spark, folder), 0)
    return ops.active_clients(read_sink(spark, path, ops.DAY_SUMMARY))


def heavy_clients_by_endpoint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that send over one percent of a busy endpoint's requests."""
    return ops.heavy_clients(read_table(spark, folder, "request_log"))


def outage_clients_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which clients each spell of server errors of an endpoint hit, and how hard."""
    return ops.outage_clients(typed_request_log(spark, folder))


def section_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where clients come in, which section they go to next and where they leave."""
    return section_flow(typed_request_log(spark, folder))


def query_parameter_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each value of each query parameter is sent to each path."""
    return parameter_values(read_table(spark, folder, "request_log"))


OUTAGE_CLIENTS_SQL = f"""
WITH log AS (SELECT *, coalesce(starts_with(status_code, '5'), false) AS failed FROM ({TYPED_REQUEST_LOG_SQL}) t WHERE endpoint IS NOT NULL AND ts IS NOT NULL),
pauses AS (SELECT endpoint, ts, ts - lag(ts) OVER (PARTITION BY endpoint ORDER BY ts) AS pause FROM log WHERE failed),
numbered AS (SELECT *, sum(CASE WHEN pause > INTERVAL 60 SECOND THEN 1 ELSE 0 END) OVER (PARTITION BY endpoint ORDER BY ts) AS spell FROM pauses),
spells AS (SELECT endpoint, min(ts) AS spell_start, max(ts) AS spell_end, count(*) AS errors FROM numbered GROUP BY endpoint, spell)
SELECT s.endpoint, spell_start, spell_end, errors, ip, count(*) AS requests, CAST(sum(CASE WHEN failed THEN 1 ELSE 0 END) AS BIGINT) AS failed
FROM spells s JOIN log l ON l.endpoint = s.endpoint AND l.ts BETWEEN spell_start AND spell_end
WHERE ip IS NOT NULL GROUP BY ALL
"""

SECTION_FLOW_SQL = f"""
WITH asked AS (SELECT ip, ts, regexp_extract(endpoint, '^[^/?]*(/[^/?]*)?') AS section FROM ({TYPED_REQUEST_LOG_SQL}) t
               WHERE ip IS NOT NULL AND ts IS NOT NULL AND endpoint IS NOT NULL),
steps AS (SELECT *, lag(section) OVER visit AS before, ts - lag(ts) OVER visit > INTERVAL 30 MINUTE AS starts,
                 lead(ts) OVER visit IS NULL OR lead(ts) OVER visit - ts > INTERVAL 30 MINUTE AS ends
          FROM asked WINDOW visit AS (PARTITION BY ip ORDER BY ts, section)),
moves AS (SELECT CASE WHEN NOT starts THEN before END AS from_section, section AS to_section FROM steps
          UNION ALL SELECT section, NULL FROM steps WHERE ends)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_section) AS share
FROM (SELECT from_section, to_section, count(*) AS moves FROM moves GROUP BY ALL) m
"""
