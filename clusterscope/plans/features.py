"""Jobs that turn clean records into feature vectors and describe them.

Vectors are ``array<double>`` columns.  The numeric vector holds the 38
numeric fields in record order; the mixed vector puts one one-hot block per
categorical field (protocol, service, TCP state) after ``duration``.
Dictionaries are learned from the clean records (values verbatim, ordered by
code point) or read from a saved dictionary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.operators import features as feat
from clusterscope.plans.common import clean, clean_records_sql, numeric_array_sql
from clusterscope.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from clusterscope.session import store
from clusterscope.sources.tables import read_table


def numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """``conn_id, label, features``: the 38 numerics of every clean record."""
    return clean(spark, base_dir).select("conn_id", "label",
                                         feat.numeric_vector().alias("features"))


def category_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """``column_name, value, idx`` learned from the clean records."""
    return feat.learn_dictionary(clean(spark, base_dir, *CATEGORICAL_COLUMNS))


def category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per categorical field: the number of distinct values and the sorted values."""
    dictionary = category_dictionary(spark, base_dir)
    return dictionary.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_values"),
        F.sort_array(F.collect_list("value")).alias("values"),
    )


def learned_dictionary(spark: SparkSession, base_dir: str) -> dict[str, list[str]]:
    return feat.collect_dictionary(category_dictionary(spark, base_dir))


def one_hot_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean record: one-hot arrays for protocol, service and TCP state, no slot dropped."""
    dictionary = learned_dictionary(spark, base_dir)
    return clean(spark, base_dir, "conn_id", *CATEGORICAL_COLUMNS).select(
        "conn_id",
        feat.one_hot(F.col("protocol_type"), dictionary["protocol_type"]).alias("protocol_oh"),
        feat.one_hot(F.col("service"), dictionary["service"]).alias("service_oh"),
        feat.one_hot(F.col("flag"), dictionary["flag"]).alias("flag_oh"),
    )


def mixed_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """``conn_id, label, features``: mixed vectors with dictionaries learned from the records."""
    dictionary = learned_dictionary(spark, base_dir)
    return clean(spark, base_dir).select(
        "conn_id", "label", feat.mixed_vector(dictionary).alias("features"))


def feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dimension of the mixed vectors: n, sum, sum of squares, mean, population std.

    One pass: numeric moments and category counts are aggregated together and
    the one-hot slots' statistics follow from the counts.
    """
    return feat.mixed_feature_stats(clean(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixed vectors z-scored per dimension (one-hot slots included), population statistics."""
    records = clean(spark, base_dir)
    encoder = feat.fit_mixed_encoder(records)
    return records.select("conn_id", "label", encoder.scaled_vector().alias("features"))


def standardize_numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 38 numerics z-scored per position with population statistics."""
    records = clean(spark, base_dir)
    scaling = feat.fit_numeric_scaling(records)
    slots = feat.scaled_slots([F.col(c) for c in NUMERIC_COLUMNS], scaling)
    return records.select("conn_id", "label", F.array(*slots).alias("features"))


def saved_dictionary(spark: SparkSession, base_dir: str) -> dict[str, list[str]]:
    return feat.collect_dictionary(read_table(spark, base_dir, "category_dict"))


def encode_with_saved_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixed vectors with the saved dictionary; an unseen value gives an all-zero block."""
    dictionary = saved_dictionary(spark, base_dir)
    n_unseen = sum((feat.unseen_flag(F.col(c), dictionary[c]) for c in CATEGORICAL_COLUMNS),
                   F.lit(0))
    return clean(spark, base_dir).select(
        "conn_id", feat.mixed_vector(dictionary).alias("features"),
        n_unseen.cast("int").alias("n_unseen"))


def weighted_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scaled vector per set of clean records alike in all features, with their number and labels.

    ``label`` is the commonest among them (ties: the smallest), ``conn_id`` the
    least.  Records are counted by features and label first, on every task
    before the shuffle, so a very common record costs one row per task.
    """
    # The encoder reads them twice more.
    records = store(clean(spark, base_dir, "conn_id", "label", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS), "clean-records")
    fields = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    by_label = records.groupBy(*fields, "label").agg(F.count("*").alias("n"), F.min("conn_id").alias("conn_id"))
    alike = by_label.groupBy(*fields).agg(
        F.min("conn_id").alias("conn_id"), F.sum("n").alias("weight"), F.count("*").alias("n_labels"),
        F.min(F.struct((-F.col("n")).alias("less"), F.col("label").alias("label"))).alias("top"))
    return alike.select("conn_id", "weight", "top.label", "n_labels", feat.fit_mixed_encoder(records).scaled_vector().alias("features"))


def unseen_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical values of the clean records that the saved dictionary lacks.

    Values are counted first (partial aggregation leaves one row per value
    per task); only that small table is compared with the dictionary.
    """
    values = clean(spark, base_dir, "event_ts", *CATEGORICAL_COLUMNS).select(
        "event_ts",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                            for c in CATEGORICAL_COLUMNS])).alias("p"),
    ).select("p.column_name", "p.value", "event_ts")
    counted = values.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_event_ts"))
    known = read_table(spark, base_dir, "category_dict").select("column_name", "value")
    return counted.join(known, ["column_name", "value"], "left_anti")


# The results of the jobs above stated in SQL (DuckDB dialect), for the tests.
_CLEAN = "WITH " + clean_records_sql()

_DICTIONARY = _CLEAN + ",\npairs AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, {c} AS value FROM clean" for c in CATEGORICAL_COLUMNS
) + """
),
dict AS (
    SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS idx
    FROM (SELECT DISTINCT column_name, value FROM pairs WHERE value IS NOT NULL)
),
vals AS (SELECT column_name, list(value ORDER BY value) AS v FROM dict GROUP BY column_name)"""

NUMERIC_FEATURES_SQL = _CLEAN + f"\nSELECT conn_id, label, {numeric_array_sql()} AS features FROM clean"

CATEGORY_DICTIONARY_SQL = _DICTIONARY + "\nSELECT column_name, value, idx FROM dict"

CATEGORY_CARDINALITY_SQL = _DICTIONARY + """
SELECT column_name, len(v)::INTEGER AS n_values, v AS "values" FROM vals"""


def _one_hot_sql(column: str) -> str:
    return (f"list_transform((SELECT v FROM vals WHERE column_name = '{column}'), "
            f"lambda x: CASE WHEN x = c.{column} THEN 1.0 ELSE 0.0 END)")


def _mixed_sql() -> str:
    head = "[c.duration]"
    blocks = " || ".join(_one_hot_sql(col) for col in CATEGORICAL_COLUMNS)
    tail = "[" + ", ".join(f"c.{x}" for x in NUMERIC_COLUMNS[1:]) + "]"
    return f"{head} || {blocks} || {tail}"


ONE_HOT_BLOCKS_SQL = _DICTIONARY + f"""
SELECT c.conn_id, {_one_hot_sql('protocol_type')}::DOUBLE[] AS protocol_oh,
       {_one_hot_sql('service')}::DOUBLE[] AS service_oh, {_one_hot_sql('flag')}::DOUBLE[] AS flag_oh
FROM clean c"""

MIXED_FEATURES_SQL = _DICTIONARY + f"""
SELECT c.conn_id, c.label, ({_mixed_sql()})::DOUBLE[] AS features FROM clean c"""

_MIXED = _DICTIONARY + f""",
mixed AS (SELECT c.conn_id, c.label, ({_mixed_sql()})::DOUBLE[] AS features FROM clean c),
cells AS (SELECT generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS x FROM mixed),
stats AS (
    SELECT dim::INTEGER AS dim, count(*)::BIGINT AS n, sum(x) AS sum, sum(x * x) AS sum_sq,
           avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0.0 ELSE stddev_pop(x) END AS std
    FROM cells GROUP BY dim
)"""

FEATURE_STATS_SQL = _MIXED + "\nSELECT dim, n, sum, sum_sq, mean, std FROM stats"

STANDARDIZE_FEATURES_SQL = _MIXED + """,
fitted AS (SELECT list(mean ORDER BY dim) AS m, list(std ORDER BY dim) AS s FROM stats)
SELECT conn_id, label,
       list_transform(range(len(features)), lambda i:
           CASE WHEN s[i + 1] = 0 THEN 0.0 ELSE (features[i + 1] - m[i + 1]) / s[i + 1] END) AS features
FROM mixed, fitted"""

STANDARDIZE_NUMERIC_FEATURES_SQL = _CLEAN + f""",
vec AS (SELECT conn_id, label, {numeric_array_sql()} AS features FROM clean),
cells AS (SELECT generate_subscripts(features, 1) AS pos, unnest(features) AS x FROM vec),
stats AS (
    SELECT pos, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0.0 ELSE stddev_pop(x) END AS std
    FROM cells GROUP BY pos
),
fitted AS (SELECT list(mean ORDER BY pos) AS m, list(std ORDER BY pos) AS s FROM stats)
SELECT conn_id, label,
       list_transform(range(len(features)), lambda i:
           CASE WHEN s[i + 1] = 0 THEN 0.0 ELSE (features[i + 1] - m[i + 1]) / s[i + 1] END) AS features
FROM vec, fitted"""

_SAVED_VALS = """,
vals AS (SELECT column_name, list(value ORDER BY idx) AS v FROM category_dict GROUP BY column_name)"""

ENCODE_WITH_SAVED_DICTIONARY_SQL = _CLEAN + _SAVED_VALS + f"""
SELECT c.conn_id, ({_mixed_sql()})::DOUBLE[] AS features,
       ({' + '.join(f"CASE WHEN list_contains((SELECT v FROM vals WHERE column_name = '{col}'), c.{col}) THEN 0 ELSE 1 END" for col in CATEGORICAL_COLUMNS)})::INTEGER AS n_unseen
FROM clean c"""

UNSEEN_CATEGORIES_SQL = _CLEAN + ",\npairs AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, {c} AS value, event_ts FROM clean" for c in CATEGORICAL_COLUMNS
) + """
)
SELECT column_name, value, count(*)::BIGINT AS n, min(event_ts) AS first_event_ts
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM category_dict d WHERE d.column_name = p.column_name AND d.value = p.value)
GROUP BY column_name, value"""
