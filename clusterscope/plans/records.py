"""Jobs over the delivered records themselves: the clean table, duplicates, late arrivals, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterscope.operators import records as rec
from clusterscope.plans.common import clean, clean_records_sql, read_records
from clusterscope.schema import CONN_RECORD_COLUMNS, NUMERIC_COLUMNS


def clean_records_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table: first delivery of every conn_id with usable fields, columns unchanged."""
    return clean(spark, base_dir, *CONN_RECORD_COLUMNS)


def record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """First deliveries set aside, with the first reason: null_text, null_number, not_finite."""
    return rec.record_quarantine(read_records(spark, base_dir))


def write_clean_tables(spark: SparkSession, base_dir: str, clean_path: str,
                       quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write the clean table and its quarantine; every conn_id lands in exactly one."""
    rec.write_clean_tables(read_records(spark, base_dir), clean_path, quarantine_path, mode)


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """conn_ids stored more than once, with delivery times and whether the copies agree."""
    return rec.duplicate_report(read_records(spark, base_dir))


def late_arrival_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of event time: deliveries, deliveries over two hours late, longest delay."""
    return rec.late_arrival_daily(read_records(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery loaded more than two hours after its connection started."""
    return rec.late_arrivals(read_records(spark, base_dir))


def records_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table keyed by conn_id after merging every delivery, the latest one winning."""
    return rec.merge_latest(None, read_records(spark, base_dir))


# The results of the jobs above stated in SQL (DuckDB dialect), for the tests.
CLEAN_RECORDS_BUILD_SQL = "WITH " + clean_records_sql() + "\nSELECT * FROM clean"

DUPLICATE_REPORT_SQL = """
SELECT conn_id, count(*)::INTEGER AS n_rows, count(DISTINCT ingest_ts)::INTEGER AS n_deliveries,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
       count(DISTINCT (sensor, event_ts, duration, protocol_type, service, flag, src_bytes, dst_bytes,
             land, wrong_fragment, urgent, hot, num_failed_logins, logged_in, num_compromised,
             root_shell, su_attempted, num_root, num_file_creations, num_shells, num_access_files,
             num_outbound_cmds, is_host_login, is_guest_login, count, srv_count, serror_rate,
             srv_serror_rate, rerror_rate, srv_rerror_rate, same_srv_rate, diff_srv_rate,
             srv_diff_host_rate, dst_host_count, dst_host_srv_count, dst_host_same_srv_rate,
             dst_host_diff_srv_rate, dst_host_same_src_port_rate, dst_host_srv_diff_host_rate,
             dst_host_serror_rate, dst_host_srv_serror_rate, dst_host_rerror_rate,
             dst_host_srv_rerror_rate, label)::VARCHAR) = 1 AS same_payload
FROM conn_records GROUP BY conn_id HAVING count(*) > 1"""

LATE_ARRIVAL_DAILY_SQL = """
WITH deliveries AS (SELECT DISTINCT conn_id, ingest_ts, event_ts FROM conn_records)
SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 7200000000)::BIGINT AS n_late,
       max((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6) AS max_delay_s
FROM deliveries GROUP BY day"""

RECORD_QUARANTINE_SQL = """WITH firsts AS (
    SELECT * FROM conn_records
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingest_ts) = 1
),
probed AS (
    SELECT conn_id, service, label, """ + " + ".join(f"{c} * 0.0" for c in NUMERIC_COLUMNS) + """ AS probe
    FROM firsts
)
SELECT conn_id,
       CASE WHEN service IS NULL OR label IS NULL THEN 'null_text'
            WHEN probe IS NULL THEN 'null_number'
            ELSE 'not_finite' END AS reason
FROM probed
WHERE service IS NULL OR label IS NULL OR probe IS NULL OR isnan(probe)"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT conn_id, sensor, event_ts, ingest_ts,
       (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay_s
FROM conn_records WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 7200000000"""

RECORDS_UPSERT_SQL = """
SELECT * FROM conn_records
QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingest_ts DESC) = 1"""
