"""Jobs that apply a saved K-means model to the clean records.

A saved model is the set of rows of ``model_centroids`` with one ``model_id``.
Each job assigns every clean record to its nearest centroid (ties to the
lowest id) and reports on the result: assignments, distances, contingency
tables, label entropy, per-cluster profiles, outliers and 3-D projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterscope.operators import scoring
from clusterscope.operators.assign import Centroids, assign_to_centroids, load_centroids
from clusterscope.operators.incidents import group_incidents
from clusterscope.operators.quantiles import value_at_rank
from clusterscope.plans.common import DEFAULT_MODEL, assigned_sql, clean
from clusterscope.schema import NUMERIC_COLUMNS
from clusterscope.session import store
from clusterscope.sources.tables import read_table


def saved_model(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> Centroids:
    centroids = load_centroids(read_table(spark, base_dir, "model_centroids"), model_id)
    if centroids.k == 0:
        raise ValueError(f"no saved model named {model_id!r}")
    return centroids


def assigned_records(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL,
                     columns: tuple[str, ...] = ("conn_id",)) -> DataFrame:
    """Clean records with ``cluster``, ``d2`` and ``distance`` under the saved model."""
    centroids = saved_model(spark, base_dir, model_id)
    records = clean(spark, base_dir, *dict.fromkeys(list(columns) + NUMERIC_COLUMNS))
    assigned = assign_to_centroids(records, centroids, feature_columns=NUMERIC_COLUMNS)
    return assigned.select(*columns, "cluster", "d2", "distance")


def model_centroid_listing(spark: SparkSession, base_dir: str,
                           model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Centroids of one saved model with their width and Euclidean norm (no rows if unknown)."""
    squares = F.aggregate(F.col("centroid"), F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        read_table(spark, base_dir, "model_centroids")
        .filter(F.col("model_id") == F.lit(model_id))
        .select("cluster", "centroid", F.size("centroid").cast("int").alias("width"),
                F.sqrt(squares).alias("norm"))
    )


def cluster_assign(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """``conn_id, cluster`` for every clean record."""
    return assigned_records(spark, base_dir, model_id).select("conn_id", "cluster")


def centroid_distance(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """``conn_id, cluster, distance`` (Euclidean, unsquared) for every clean record."""
    return assigned_records(spark, base_dir, model_id).select("conn_id", "cluster", "distance")


def distance_preview(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL,
                     n: int = 10) -> DataFrame:
    """The first ``n`` clean records in conn_id order with their distance (not the largest)."""
    first = clean(spark, base_dir, "conn_id", *NUMERIC_COLUMNS).orderBy("conn_id").limit(n)
    assigned = assign_to_centroids(first, saved_model(spark, base_dir, model_id), feature_columns=NUMERIC_COLUMNS)
    return assigned.select("conn_id", "cluster", "distance").orderBy("conn_id")


def cluster_label_counts(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """``cluster, label, n`` for every non-empty cell, ordered by cluster then label."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", "label"))
    return scoring.contingency(assigned).orderBy("cluster", "label")


def cluster_label_multiset(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per non-empty cluster: ``n`` and the map of its labels to their counts."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", "label"))
    return scoring.label_multiset(scoring.contingency(assigned))


def mean_distance_score(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """One row: model id, k, clean records, mean unsquared distance and cost (sum of squares)."""
    k = saved_model(spark, base_dir, model_id).k
    summary = scoring.distance_summary(assigned_records(spark, base_dir, model_id))
    return summary.select(F.lit(model_id).alias("model_id"), F.lit(k).cast("int").alias("k"),
                          "n", "mean_distance", "cost")


def entropy_score(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """One row: model id, clean records and the weighted label entropy given cluster."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", "label"))
    result = scoring.conditional_entropy(scoring.contingency(assigned))
    return result.select(F.lit(model_id).alias("model_id"), "n", "entropy")


def contingency_report_lines(spark: SparkSession, base_dir: str,
                             model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Cluster-by-label counts as numbered fixed-width report lines."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", "label"))
    return scoring.contingency_report(scoring.contingency(assigned))


def cluster_profile(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per cluster: size, share, distances, dominant label and its share, label entropy."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", "label"))
    return scoring.cluster_profile(assigned)


def label_cluster_spread(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per label: how its records spread over the clusters."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", "label"))
    return scoring.label_spread(scoring.contingency(assigned))


def distance_outliers(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL,
                      quantile: float = 0.99) -> DataFrame:
    """Clean records farther from their centroid than the exact ``quantile`` distance.

    The threshold is the distance at position ceil(quantile * N) in ascending
    order, found by distributed selection; records tied with it are not output.
    """
    assigned = store(assigned_records(spark, base_dir, model_id, ("conn_id", "sensor", "label")), "assigned-records")
    per_million = int(round(quantile * 1_000_000))
    threshold = value_at_rank(assigned, "distance", lambda n: -(-per_million * n // 1_000_000))
    return (
        assigned.filter(F.col("distance") > F.lit(threshold))
        .select("conn_id", "sensor", "label", "cluster", "distance",
                F.lit(threshold).cast("double").alias("threshold"))
    )


def anomaly_incidents(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL, threshold: float = 5000.0,
                      gap_seconds: int = 3600) -> DataFrame:
    """Alerts (clean records farther than ``threshold`` from their centroid) grouped into incidents per sensor."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", "sensor", "event_ts", "label"))
    return group_incidents(assigned.filter(F.col("distance") > threshold), gap_seconds)


def top_distance_outliers(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL,
                          n: int = 100) -> DataFrame:
    """The ``n`` clean records farthest from their centroids, ranked (ties by conn_id)."""
    assigned = assigned_records(spark, base_dir, model_id, ("conn_id", "sensor", "label"))
    top = assigned.orderBy(F.desc("distance"), F.asc("conn_id")).limit(n)
    w = Window.orderBy(F.desc("distance"), F.asc("conn_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "conn_id", "sensor", "label", "cluster", "distance")


def approx_distance_quantiles(spark: SparkSession, base_dir: str, model_id: str = DEFAULT_MODEL,
                              accuracy: int = 10_000) -> DataFrame:
    """Per cluster: exact size and approximate median, 90th and 99th percentile distance.

    ``percentile_approx`` merges mergeable summaries per task, so a large
    cluster never has to be gathered; rank error is at most n / accuracy.
    """
    assigned = assigned_records(spark, base_dir, model_id)
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return (
        assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("cluster", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


# The results of the deterministic jobs above stated in SQL (DuckDB dialect),
# over tables registered under their names; the tests compare both.
_ASSIGNED = "WITH " + assigned_sql(DEFAULT_MODEL)

CLUSTER_ASSIGNMENT_SQL = _ASSIGNED + "\nSELECT conn_id, cluster FROM assigned"

CENTROID_DISTANCE_SQL = _ASSIGNED + "\nSELECT conn_id, cluster, distance FROM assigned"

DISTANCE_PREVIEW_SQL = _ASSIGNED + (
    "\nSELECT conn_id, cluster, distance FROM assigned ORDER BY conn_id LIMIT 10")

CLUSTER_LABEL_COUNTS_SQL = _ASSIGNED + """
SELECT a.cluster, c.label, count(*)::BIGINT AS n
FROM assigned a JOIN clean c USING (conn_id)
GROUP BY a.cluster, c.label ORDER BY a.cluster, c.label"""

MEAN_DISTANCE_SCORE_SQL = _ASSIGNED + f"""
SELECT '{DEFAULT_MODEL}' AS model_id,
       (SELECT count(*) FROM model_centroids WHERE model_id = '{DEFAULT_MODEL}')::INTEGER AS k,
       count(*)::BIGINT AS n, avg(distance) AS mean_distance, sum(d2) AS cost
FROM assigned"""

_COUNTS = _ASSIGNED + """,
counts AS (
    SELECT a.cluster, c.label, count(*) AS n
    FROM assigned a JOIN clean c USING (conn_id) GROUP BY a.cluster, c.label
),
sized AS (SELECT *, sum(n) OVER (PARTITION BY cluster) AS n_c FROM counts)"""

ENTROPY_SCORE_SQL = _COUNTS + f"""
SELECT '{DEFAULT_MODEL}' AS model_id, sum(n)::BIGINT AS n,
       sum(n * (ln(n_c) - ln(n))) / sum(n) AS entropy
FROM sized"""

CONTINGENCY_REPORT_SQL = _COUNTS + """
SELECT cluster, label, n::BIGINT AS n,
       (row_number() OVER (ORDER BY cluster, label))::INTEGER AS seq,
       lpad(cluster::VARCHAR, greatest(1, length(cluster::VARCHAR))::INTEGER, ' ')
       || lpad(label, greatest(18, length(label))::INTEGER, ' ')
       || lpad(n::VARCHAR, greatest(8, length(n::VARCHAR))::INTEGER, ' ') AS line
FROM counts ORDER BY cluster, label"""

CLUSTER_PROFILE_SQL = _COUNTS + """,
dist AS (
    SELECT cluster, count(*) AS n, avg(distance) AS mean_distance, max(distance) AS max_distance
    FROM assigned GROUP BY cluster
),
top AS (
    SELECT cluster, label AS top_label, n AS top_n FROM counts
    QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY n DESC, label) = 1
),
ent AS (SELECT cluster, sum(n * (ln(n_c) - ln(n))) / sum(n) AS entropy FROM sized GROUP BY cluster)
SELECT d.cluster, d.n::BIGINT AS n, d.n / sum(d.n) OVER () AS share, d.mean_distance, d.max_distance,
       t.top_label, t.top_n / d.n AS top_share, e.entropy
FROM dist d JOIN top t USING (cluster) JOIN ent e USING (cluster)"""

LABEL_CLUSTER_SPREAD_SQL = _COUNTS + """
SELECT label, sum(n)::BIGINT AS n, count(*)::INTEGER AS n_clusters,
       arg_min(cluster, (-n, cluster)) AS top_cluster, max(n) / sum(n) AS top_share
FROM counts GROUP BY label"""

DISTANCE_OUTLIERS_SQL = _ASSIGNED + """,
ranked AS (SELECT distance, row_number() OVER (ORDER BY distance) AS pos FROM assigned),
thr AS (
    SELECT distance AS threshold FROM ranked
    WHERE pos = (SELECT ceil(0.99 * count(*)) FROM assigned)
)
SELECT a.conn_id, c.sensor, c.label, a.cluster, a.distance, t.threshold
FROM assigned a JOIN clean c USING (conn_id), thr t
WHERE a.distance > t.threshold"""

TOP_DISTANCE_OUTLIERS_SQL = _ASSIGNED + """
SELECT (row_number() OVER (ORDER BY a.distance DESC, a.conn_id))::INTEGER AS rank,
       a.conn_id, c.sensor, c.label, a.cluster, a.distance
FROM assigned a JOIN clean c USING (conn_id)
ORDER BY a.distance DESC, a.conn_id LIMIT 100"""

ANOMALY_INCIDENTS_SQL = _ASSIGNED + """,
alerts AS (
    SELECT c.sensor, c.event_ts, a.conn_id, c.label, a.distance,
           coalesce(c.event_ts - lag(c.event_ts) OVER w > INTERVAL 60 MINUTE, true) AS begins
    FROM assigned a JOIN clean c USING (conn_id) WHERE a.distance > 5000
    WINDOW w AS (PARTITION BY c.sensor ORDER BY c.event_ts)
),
numbered AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY sensor ORDER BY event_ts) AS incident FROM alerts)
SELECT sensor, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*)::BIGINT AS n, count(DISTINCT label)::BIGINT AS n_labels,
       max(distance) AS max_distance, arg_max(conn_id, (distance, -conn_id)) AS conn_id
FROM numbered GROUP BY sensor, incident"""

MODEL_CENTROID_LISTING_SQL = f"""
SELECT cluster, centroid, len(centroid)::INTEGER AS width,
       sqrt(list_sum(list_transform(centroid, lambda x: x * x))) AS norm
FROM model_centroids WHERE model_id = '{DEFAULT_MODEL}'"""
