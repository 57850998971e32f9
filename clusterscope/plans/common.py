"""Shared inputs of the named jobs: the clean records and their SQL definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterscope.operators.records import clean_records, first_deliveries
from clusterscope.schema import NUMERIC_COLUMNS
from clusterscope.sources.tables import read_table

DEFAULT_MODEL = "raw38_k8"

# Session setting, followed by a dot and a folder of tables, that names the
# clean-record table written for that folder by ``records.write_clean_tables``.
CLEAN_TABLE_SETTING = "clusterscope.cleanRecordsPath"


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "conn_records")


def clean(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Clean records, projected to ``columns`` (all record columns when none are named).

    If the session setting ``clusterscope.cleanRecordsPath.<base_dir>`` names a
    clean table written once by ``records.write_clean_tables``, that table is
    read (with column pruning) instead of repeating the de-duplicating shuffle.
    Other folders are not affected.
    """
    prebuilt = spark.conf.get(f"{CLEAN_TABLE_SETTING}.{base_dir}", None)
    df = spark.read.parquet(prebuilt) if prebuilt else clean_records(read_records(spark, base_dir))
    return df.select(*columns) if columns else df


def first_arrivals(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """First delivery of every conn_id, without any validity filter."""
    df = first_deliveries(read_records(spark, base_dir))
    return df.select(*columns) if columns else df


def numeric_array_sql(prefix: str = "") -> str:
    """SQL list literal of the 38 numeric columns, in record order."""
    return "[" + ", ".join(f"{prefix}{c}" for c in NUMERIC_COLUMNS) + "]"


def clean_records_sql() -> str:
    """SQL (DuckDB dialect) CTEs ``firsts`` and ``clean`` over table ``conn_records``."""
    finite = " AND ".join(f"isfinite({c})" for c in NUMERIC_COLUMNS)
    return f"""firsts AS (
    SELECT * FROM conn_records
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingest_ts) = 1
),
clean AS (
    SELECT * FROM firsts
    WHERE service IS NOT NULL AND label IS NOT NULL AND {finite}
)"""


def assigned_sql(model_id: str = DEFAULT_MODEL) -> str:
    """SQL CTEs adding ``assigned`` (conn_id, cluster, distance) after ``clean``."""
    return clean_records_sql() + f""",
pairs AS (
    SELECT c.conn_id, m.cluster,
           list_sum(list_transform(list_zip({numeric_array_sql('c.')}, m.centroid),
                                   lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
    FROM clean c, model_centroids m
    WHERE m.model_id = '{model_id}'
),
assigned AS (
    SELECT conn_id, cluster, sqrt(d2) AS distance, d2 FROM pairs
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY d2, cluster) = 1
)"""
