"""Jobs that apply a model saved with its dictionary and scaling to the clean records.

The table ``scaled_model`` holds categories, scaling and centroids per
dimension, so new records are assigned without refitting anything.  On top of
the scores: the fields that explain an outlier, and a daily watch of whether
traffic still fits the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterscope.operators.quantiles import value_at_rank
from clusterscope.operators.records import utc_date
from clusterscope.operators.scaled_model import model_vector, score_records, silhouettes, with_parts
from clusterscope.plans.common import clean, clean_records_sql
from clusterscope.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from clusterscope.session import store
from clusterscope.sources.tables import read_table


def scored_records(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Clean records with ``cluster``, ``d2``, ``distance`` and ``n_unseen``, beside the named columns."""
    records = clean(spark, base_dir, *dict.fromkeys([*columns, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]))
    scored = score_records(records, read_table(spark, base_dir, "scaled_model"))
    return scored.select(*columns, "cluster", "d2", "distance", "n_unseen")


def score_new_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every clean record, its distance, and how many of its categories the model doesn't know."""
    return scored_records(spark, base_dir, "conn_id").select("conn_id", "cluster", "distance", "n_unseen")


def explain_outliers(spark: SparkSession, base_dir: str, quantile: float = 0.99, n_fields: int = 3) -> DataFrame:
    """The fields that put each outlier so far from its cluster, greatest share of the squared distance first.

    Outliers lie farther from their centroid than the exact ``quantile``
    distance.  Records are scored once; only outliers are split by field.
    """
    fields = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    scored = store(scored_records(spark, base_dir, "conn_id", *fields), "scored-records")
    per_million = round(quantile * 1_000_000)
    threshold = value_at_rank(scored, "distance", lambda n: -(-per_million * n // 1_000_000))
    outliers = with_parts(scored.filter(F.col("distance") > F.lit(threshold)), read_table(spark, base_dir, "scaled_model"))
    # Structs sort by their first field, then by the next: greatest part first, then by name.
    ranked = F.array_sort(F.transform("parts", lambda p: F.struct((-p["part"]).alias("less"), p["column_name"].alias("column_name"))))
    return (outliers.select("conn_id", "cluster", "distance", "d2", F.posexplode(F.slice(ranked, 1, n_fields)).alias("at", "field"))
            .select("conn_id", (F.col("at") + 1).alias("rank"), "field.column_name", (-F.col("field.less") / F.col("d2")).alias("share"),
                    "cluster", "distance"))


def model_drift_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: records, mean distance, share with unknown categories, and shift of the cluster mix.

    ``mix_shift`` is half the sum over all clusters of the difference between
    the day's share and the share of all earlier days; null on the first day.
    Everything after the count per day and cluster runs on that small table.
    """
    cells = (scored_records(spark, base_dir, "event_ts").groupBy(utc_date("event_ts").alias("day"), "cluster")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("distance"), F.count_if(F.col("n_unseen") > 0).alias("n_unseen")))
    cells = store(cells, "clusters-by-day")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (cells.groupBy("day").agg(F.sum("n").alias("n"), F.sum("distance").alias("distance"), F.sum("n_unseen").alias("n_unseen"))
            .withColumn("n_before", F.sum("n").over(earlier)))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("cluster").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = (cells.select("day", "cluster", F.col("n").alias("n_cluster"), before.alias("n_cluster_before")).join(days, "day")
              .withColumns({"p": F.col("n_cluster") / F.col("n"), "q": F.col("n_cluster_before") / F.col("n_before")}))
    # Clusters without records on the day differ by their whole earlier share: what the others leave of 1.
    shift = (F.sum(F.abs(F.col("p") - F.col("q"))) + F.greatest(F.lit(0.0), 1 - F.sum("q"))) / 2
    return (shares.groupBy("day", "n", "distance", "n_unseen").agg(F.least(F.lit(1.0), shift).alias("mix_shift"), F.sum("q").alias("q"))
            .select("day", "n", (F.col("distance") / F.col("n")).alias("mean_distance"), (F.col("n_unseen") / F.col("n")).alias("unseen_share"),
                    F.when(F.col("q").isNotNull(), F.col("mix_shift")).alias("mix_shift")))


def cluster_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster of the saved model: its clean records and their mean silhouette."""
    scored = scored_records(spark, base_dir, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
    vector = model_vector(read_table(spark, base_dir, "scaled_model"))
    return silhouettes(store(scored.select("cluster", vector.alias("features")), "scored-vectors"))


# The results of the jobs above stated in SQL (DuckDB dialect) over the same
# tables: every record is compared with every centroid in every dimension.
_NUMBER = "CASE m.column_name " + " ".join(f"WHEN '{c}' THEN c.{c}" for c in NUMERIC_COLUMNS) + " ELSE 0 END"
_SLOT = "CASE m.column_name " + " ".join(f"WHEN '{c}' THEN c.{c} = m.value" for c in CATEGORICAL_COLUMNS) + " ELSE false END"

_SCORED = f"WITH {clean_records_sql()}" + f""",
terms AS (
    SELECT c.conn_id, m.column_name, m.centroids,
           ({_NUMBER} + ({_SLOT})::INTEGER - m.mean) / CASE WHEN m.std = 0 THEN 1 ELSE m.std END AS x
    FROM clean c, scaled_model m
),
differences AS (
    SELECT conn_id, column_name, unnest(range(len(centroids))) AS cluster, (x - unnest(centroids)) ** 2 AS part FROM terms
),
totals AS (SELECT conn_id, cluster::INTEGER AS cluster, sum(part) AS d2 FROM differences GROUP BY ALL),
nearest AS (
    SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY round(d2, 9), cluster) = 1
),
scored AS (
    SELECT conn_id, cluster, d2, sqrt(d2) AS distance,
           (""" + " + ".join(
    f"(c.{c} NOT IN (SELECT value FROM scaled_model WHERE column_name = '{c}'))::INTEGER" for c in CATEGORICAL_COLUMNS) + """)::INTEGER AS n_unseen
    FROM nearest JOIN clean c USING (conn_id)
)"""

SCORE_NEW_RECORDS_SQL = _SCORED + "\nSELECT conn_id, cluster, distance, n_unseen FROM scored"

EXPLAIN_OUTLIERS_SQL = _SCORED + """,
outliers AS (
    SELECT * FROM scored WHERE distance > (
        SELECT distance FROM scored ORDER BY distance LIMIT 1 OFFSET (SELECT ceil(0.99 * count(*))::BIGINT - 1 FROM scored))
),
parts AS (
    SELECT o.conn_id, column_name, sum(part) / any_value(d2) AS share, o.cluster, any_value(distance) AS distance
    FROM outliers o JOIN differences d ON o.conn_id = d.conn_id AND o.cluster = d.cluster
    GROUP BY o.conn_id, column_name, o.cluster
)
SELECT conn_id, (row_number() OVER (PARTITION BY conn_id ORDER BY share DESC, column_name))::INTEGER AS rank,
       column_name, share, cluster, distance
FROM parts QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY share DESC, column_name) <= 3"""

MODEL_DRIFT_DAILY_SQL = _SCORED + """,
dated AS (SELECT s.*, (event_ts AT TIME ZONE 'UTC')::DATE AS day FROM scored s JOIN clean USING (conn_id)),
clusters AS (SELECT DISTINCT cluster FROM dated),
days AS (SELECT DISTINCT day FROM dated),
shares AS (
    SELECT day, cluster,
           (SELECT count(*) FROM dated d WHERE d.day = a.day AND d.cluster = c.cluster)
           / (SELECT count(*) FROM dated d WHERE d.day = a.day) AS p,
           (SELECT count(*) FROM dated d WHERE d.day < a.day AND d.cluster = c.cluster)
           / nullif((SELECT count(*) FROM dated d WHERE d.day < a.day), 0) AS q
    FROM days a, clusters c
)
SELECT day, count(*)::BIGINT AS n, avg(distance) AS mean_distance, avg((n_unseen > 0)::INTEGER) AS unseen_share,
       (SELECT sum(abs(p - q)) / 2 FROM shares s WHERE s.day = d.day) AS mix_shift
FROM dated d GROUP BY day"""
