"""Jobs that profile connection records: labels, sensors, services, field distributions.

Every job aggregates with partial (map-side) aggregation first; windows and
ranking run only on the aggregated tables, whose size is bounded by the number
of distinct labels, sensors or services, not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterscope.operators import scoring
from clusterscope.plans.common import clean, clean_records_sql, first_arrivals
from clusterscope.schema import NUMERIC_COLUMNS


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per label (verbatim; null labels as one row), ranked most frequent first."""
    counts = first_arrivals(spark, base_dir, "conn_id", "label").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last("label"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def per_label_feature_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (label, numeric field): the label's records and the field's mean, min and max."""
    records = clean(spark, base_dir, "label", *NUMERIC_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in NUMERIC_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = records.groupBy("label").agg(*aggs)
    long = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in NUMERIC_COLUMNS]))
    return wide.select("label", "n", long.alias("f")).select(
        "label", "f.feature", "n", "f.mean", "f.min", "f.max")


def sensor_label_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: records, distinct labels, most frequent label and label entropy."""
    records = first_arrivals(spark, base_dir, "conn_id", "sensor", "label").filter(
        F.col("label").isNotNull())
    counts = scoring.contingency(records, "sensor", "label")
    entropy = scoring.group_entropy(counts, "sensor")
    top = scoring.top_by_count(counts, "sensor", "label")
    distinct = counts.groupBy("sensor").agg(F.count(F.lit(1)).cast("int").alias("n_labels"))
    return (
        entropy.join(distinct, "sensor").join(top, "sensor")
        .select("sensor", "n", "n_labels", F.col("top_label"), "entropy")
    )


def service_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (protocol, service, label): records and their share of the label's records."""
    counts = clean(spark, base_dir, "protocol_type", "service", "label").groupBy(
        "protocol_type", "service", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn(
        "share_of_label", F.col("n") / F.sum("n").over(Window.partitionBy("label")))


def approx_feature_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per numeric field: exact n, min and max, approximate median, 90th and 99th percentile."""
    records = clean(spark, base_dir, *NUMERIC_COLUMNS)
    cells = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in NUMERIC_COLUMNS
    ])).alias("c")).select("c.feature", "c.x")
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return cells.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"), F.max("x").alias("max"), q.alias("q"),
    ).select("feature", "n", "min", "max", F.col("q")[0].alias("p50"),
             F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_services_per_sensor(spark: SparkSession, base_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Per sensor: exact record count and HyperLogLog estimates of distinct services and labels."""
    return clean(spark, base_dir, "sensor", "service", "label").groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("service", rsd).alias("services_est"),
        F.approx_count_distinct("label", rsd).alias("labels_est"),
    )


def approx_top_services(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """(protocol, service) pairs holding more than ``support`` of the clean records.

    Counting every pair exactly costs one partially aggregated group-by (the
    number of pairs, not of records, reaches the shuffle), so the reported
    counts are exact, well inside the allowed error of a heavy-hitter sketch.
    """
    pairs = clean(spark, base_dir, "protocol_type", "service").groupBy(
        "protocol_type", "service").agg(F.count(F.lit(1)).alias("n_est"))
    total = pairs.agg(F.sum("n_est")).first()[0] or 0
    return pairs.filter(F.col("n_est") > F.lit(support) * F.lit(total))


# The results of the jobs above stated in SQL (DuckDB dialect), for the tests.
_CLEAN = "WITH " + clean_records_sql()

LABEL_COUNTS_SQL = """WITH firsts AS (
    SELECT * FROM conn_records
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingest_ts) = 1
),
counts AS (SELECT label, count(*)::BIGINT AS n FROM firsts GROUP BY label)
SELECT label, n, (row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST))::INTEGER AS rank
FROM counts"""

PER_LABEL_FEATURE_MEANS_SQL = _CLEAN + ",\ncells AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT label, '{c}' AS feature, {c} AS x FROM clean" for c in NUMERIC_COLUMNS) + """
)
SELECT label, feature, count(*)::BIGINT AS n, avg(x) AS mean, min(x) AS min, max(x) AS max
FROM cells GROUP BY label, feature"""

SENSOR_LABEL_ENTROPY_SQL = """WITH firsts AS (
    SELECT * FROM conn_records
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingest_ts) = 1
),
counts AS (SELECT sensor, label, count(*) AS n FROM firsts WHERE label IS NOT NULL GROUP BY sensor, label),
sized AS (SELECT *, sum(n) OVER (PARTITION BY sensor) AS n_s FROM counts)
SELECT sensor, sum(n)::BIGINT AS n, count(*)::INTEGER AS n_labels,
       arg_min(label, (-n, label)) AS top_label,
       sum(n * (ln(n_s) - ln(n))) / sum(n) AS entropy
FROM sized GROUP BY sensor"""

SERVICE_LABEL_COUNTS_SQL = _CLEAN + """,
counts AS (SELECT protocol_type, service, label, count(*)::BIGINT AS n FROM clean GROUP BY ALL)
SELECT protocol_type, service, label, n, n / sum(n) OVER (PARTITION BY label) AS share_of_label
FROM counts"""
