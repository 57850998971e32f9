"""Jobs around landed feeds, the clustered export and 3-D projections.

Feeds: landed CSV lines become typed records or quarantined lines with a
reason.  Export: clean records assigned to a saved model are written as
``cluster,f0,...,f37`` text lines, read back, counted and projected to 3-D
with a saved random matrix for plotting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.operators.projection import load_basis, project
from clusterscope.plans.common import DEFAULT_MODEL, assigned_sql
from clusterscope.plans.saved_model import assigned_records
from clusterscope.schema import NUMERIC_COLUMNS, RECORD_FIELDS, TEXT_FIELDS
from clusterscope.sources import export as exp
from clusterscope.sources import feed
from clusterscope.sources.tables import read_table


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed connection records from the good landed lines (a re-delivered file counts once)."""
    return feed.ingest(read_table(spark, base_dir, "feed_lines"))


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed line failing validation, as stored, with its first failing rule."""
    return feed.quarantine(read_table(spark, base_dir, "feed_lines"))


def feed_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: deliveries and counts of good, bad, header and blank lines."""
    return feed.file_summary(read_table(spark, base_dir, "feed_lines"))


def export_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines read back into cluster ids and 38-wide vectors; malformed lines skipped."""
    return exp.parsed_rows(read_table(spark, base_dir, "export_lines"))


def export_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """``file_name, line_no`` of the malformed export lines."""
    return exp.rejected_rows(read_table(spark, base_dir, "export_lines"))


def cluster_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported rows kept, distinct clusters among them, and lines skipped."""
    classified = exp.classify_export(read_table(spark, base_dir, "export_lines"))
    return classified.agg(
        F.count(F.when(F.col("kept"), 1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("kept"), F.col("cluster"))).cast("int").alias("n_clusters"),
        F.count(F.when(~F.col("kept"), 1)).alias("n_skipped"),
    )


def project_clusters_3d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported points projected to 3-D with the saved row-normalised matrix, cluster kept."""
    basis = load_basis(read_table(spark, base_dir, "projection_basis"))
    rows = export_parse(spark, base_dir)
    cols = [F.col("features")[i] for i in range(basis.width)]
    return rows.select("file_name", "line_no", "cluster", *project(cols, basis))


def records_projection_3d(spark: SparkSession, base_dir: str,
                          model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Clean records projected to 3-D, tagged with their cluster under a saved model."""
    basis = load_basis(read_table(spark, base_dir, "projection_basis"))
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", *NUMERIC_COLUMNS))
    return assigned.select("conn_id", "cluster",
                           *project([F.col(c) for c in NUMERIC_COLUMNS], basis))


def export_with_saved_model(spark: SparkSession, base_dir: str,
                            model_id: str = DEFAULT_MODEL) -> DataFrame:
    """``conn_id, cluster, line``: the export line of every clean record under a saved model."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", *NUMERIC_COLUMNS))
    return assigned.select(
        "conn_id", "cluster",
        exp.export_line(F.col("cluster"), [F.col(c) for c in NUMERIC_COLUMNS]).alias("line"))


def write_export_with_saved_model(spark: SparkSession, base_dir: str, path: str,
                                  model_id: str = DEFAULT_MODEL, overwrite: bool = False) -> None:
    """Write the export lines as text part files under ``path``."""
    exp.write_export(export_with_saved_model(spark, base_dir, model_id), path, overwrite)


# The results of the jobs above stated in SQL (DuckDB dialect), for the tests.
_DECIMAL = feed.DECIMAL_PATTERN
_NON_FINITE = feed.NON_FINITE_PATTERN


def _field(i: int) -> str:
    return f"trim(f[{i + 1}], ' ')"


def _feed_classified_sql(distinct: bool) -> str:
    source = ("(SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM feed_lines)"
              if distinct else "feed_lines")
    numeric = feed.NUMERIC_POSITIONS
    empty = " OR ".join(f"{_field(i)} = ''" for i in range(feed.FIELD_COUNT))
    not_finite = " OR ".join(f"regexp_matches({_field(i)}, '{_NON_FINITE}')" for i in numeric)
    not_numeric = " OR ".join(f"NOT regexp_matches({_field(i)}, '{_DECIMAL}')" for i in numeric)
    return f"""WITH s AS (
    SELECT file_name, line_no, line,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, (length(line) - 1)::INTEGER)
                             ELSE line END, ',') AS f
    FROM {source}
),
c AS (
    SELECT *, len(f)::INTEGER AS n_fields,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN trim(f[1], ' ') = 'duration' THEN 'header'
                WHEN len(f) <> 42 THEN 'field_count'
                WHEN {empty} THEN 'empty_field'
                WHEN {not_finite} THEN 'not_finite'
                WHEN {not_numeric} THEN 'not_numeric'
                ELSE 'good' END AS cls
    FROM s
)"""


def _typed_sql() -> str:
    cols = []
    for i, name in enumerate(RECORD_FIELDS):
        cols.append(f"{_field(i)} AS {name}" if name in TEXT_FIELDS
                    else f"CAST({_field(i)} AS DOUBLE) AS {name}")
    return ", ".join(cols)


FEED_INGEST_SQL = _feed_classified_sql(True) + f"""
SELECT file_name, line_no, {_typed_sql()} FROM c WHERE cls = 'good'"""

FEED_QUARANTINE_SQL = _feed_classified_sql(True) + """
SELECT file_name, line_no, line, cls AS reason, n_fields FROM c
WHERE cls NOT IN ('good', 'header', 'blank')"""

FEED_FILE_SUMMARY_SQL = _feed_classified_sql(False) + """,
per_line AS (SELECT file_name, line_no, count(*) AS copies, any_value(cls) AS cls FROM c GROUP BY ALL)
SELECT file_name,
       sum(CASE WHEN line_no = 1 THEN copies ELSE 0 END)::INTEGER AS deliveries,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE cls = 'good')::BIGINT AS n_good,
       count(*) FILTER (WHERE cls NOT IN ('good', 'header', 'blank'))::BIGINT AS n_bad,
       count(*) FILTER (WHERE cls = 'header')::BIGINT AS n_header,
       count(*) FILTER (WHERE cls = 'blank')::BIGINT AS n_blank
FROM per_line GROUP BY file_name"""

_EXPORT_KEPT = f"""WITH s AS (
    SELECT file_name, line_no, string_split(line, ',') AS f FROM export_lines
),
k AS (
    SELECT *, len(f) = 39 AND {' AND '.join(
        f"regexp_matches({_field(i)}, '{_DECIMAL}') AND isfinite(TRY_CAST({_field(i)} AS DOUBLE))"
        for i in range(39))} AS kept
    FROM s
),
rows AS (
    SELECT file_name, line_no, trunc(CAST(trim(f[1], ' ') AS DOUBLE))::INTEGER AS cluster,
           [{', '.join(f"CAST({_field(i)} AS DOUBLE)" for i in range(1, 39))}] AS features
    FROM k WHERE kept
)"""

EXPORT_PARSE_SQL = _EXPORT_KEPT + "\nSELECT file_name, line_no, cluster, features FROM rows"

EXPORT_REJECTS_SQL = _EXPORT_KEPT + "\nSELECT file_name, line_no FROM k WHERE NOT coalesce(kept, false)"

CLUSTER_COUNT_SQL = _EXPORT_KEPT + """
SELECT (SELECT count(*) FROM rows)::BIGINT AS n_rows,
       (SELECT count(DISTINCT cluster) FROM rows)::INTEGER AS n_clusters,
       (SELECT count(*) FROM k WHERE NOT kept)::BIGINT AS n_skipped"""

_BASIS = """basis AS (
    SELECT list(px / sqrt(px * px + py * py + pz * pz) ORDER BY dim) AS bx,
           list(py / sqrt(px * px + py * py + pz * pz) ORDER BY dim) AS by_,
           list(pz / sqrt(px * px + py * py + pz * pz) ORDER BY dim) AS bz
    FROM projection_basis
)"""

PROJECT_CLUSTERS_3D_SQL = _EXPORT_KEPT + ",\n" + _BASIS + """
SELECT file_name, line_no, cluster,
       list_dot_product(features, bx) AS x, list_dot_product(features, by_) AS y,
       list_dot_product(features, bz) AS z
FROM rows, basis"""

RECORDS_PROJECTION_3D_SQL = "WITH " + assigned_sql(DEFAULT_MODEL) + ",\n" + _BASIS + f""",
vec AS (SELECT conn_id, {'['+', '.join(NUMERIC_COLUMNS)+']'} AS v FROM clean)
SELECT a.conn_id, a.cluster, list_dot_product(v, bx) AS x, list_dot_product(v, by_) AS y,
       list_dot_product(v, bz) AS z
FROM assigned a JOIN vec USING (conn_id), basis"""
