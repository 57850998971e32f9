"""Jobs that train on earlier traffic and judge the result on later traffic.

Models are kept as tables with one row per dimension (column, category, mean,
deviation, coordinate of every centroid), the layout that
``operators.scaled_model`` scores with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterscope.operators import lloyd, scoring
from clusterscope.operators.assign import Centroids
from clusterscope.operators.features import MixedEncoder, fit_mixed_encoder
from clusterscope.operators.scaled_model import score_records
from clusterscope.plans.common import clean
from clusterscope.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from clusterscope.session import store
from clusterscope.sources.tables import read_table

MODEL_SCHEMA = "dim long, column_name string, value string, mean double, std double, centroids array<double>"


def split_by_time(records: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Records that started more than ``days`` days before the latest one, and the others."""
    latest = records.agg(F.max(F.unix_micros("event_ts"))).first()[0] or 0
    earlier = F.unix_micros("event_ts") < latest - days * 86_400_000_000
    return records.filter(earlier), records.filter(~earlier)


def stored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean records, written once for jobs that read them many times."""
    return store(clean(spark, base_dir, "conn_id", "event_ts", "label", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS), "clean-records")


def train_then_classify(spark: SparkSession, base_dir: str, k: int = 100, steps: int = 20) -> DataFrame:
    """How often new records of each label are taken for each label, by clusters of earlier traffic.

    Clusters are refined from the ``k`` earliest ids and named by the commonest
    label of their training records; those without any are dropped.  Labels of
    new records are only counted, never used.
    """
    training, new = split_by_time(stored_records(spark, base_dir))
    if training.isEmpty():
        raise ValueError("no records are old enough to train on")
    encoder = fit_mixed_encoder(training)
    vectors = lloyd.persisted_vectors(training.select("conn_id", "label", encoder.new_vector().alias("features")))
    try:
        final = lloyd.refine(vectors, lloyd.initial_centroids(vectors, k, "conn_id"), steps, final_evaluation=False).final
        by_count = Window.partitionBy("cluster").orderBy(F.desc("n"), "label")
        names = {r.cluster: r.label for r in lloyd.assign_batches(lloyd.unpacked(vectors), final).groupBy("cluster", "label").agg(F.count("*").alias("n"))
                 .withColumn("place", F.row_number().over(by_count)).filter("place = 1").collect()}
    finally:
        vectors.unpersist()
    named = Centroids(sorted(names), [v for i, v in zip(final.ids, final.vectors) if i in names])
    table = spark.createDataFrame(list(names.items()), "cluster int, predicted string")
    return (lloyd.assign_batches(new.select("label", encoder.new_vector().alias("features")), named).join(F.broadcast(table), "cluster")
            .groupBy("label", "predicted").agg(F.count("*").alias("n")))


def moved_centroids(model: DataFrame, encoder: MixedEncoder) -> Centroids:
    """The centroids of a saved model in the dimensions and scaling of a new encoder.

    Categories are matched by their exact text.  A new category starts at 0, as
    if no record of a cluster had it; a vanished one is left out.
    """
    saved = {(r.column_name, r.value): [c * (r.std or 1.0) + r["mean"] for c in r.centroids] for r in model.collect()}
    k = len(next(iter(saved.values())))
    coordinates = [[(x - mean) / std if std else 0.0 for x in saved.get(dimension, [0.0] * k)]
                   for dimension, mean, std in zip(encoder.dimensions(), encoder.scaling.mean, encoder.scaling.std)]
    return Centroids(list(range(k)), [list(c) for c in zip(*coordinates)])


def retrained(records: DataFrame, model: DataFrame, steps: int = 20) -> DataFrame:
    """The model after ``steps`` refinements on ``records``, with their categories and scaling; clusters keep their ids."""
    encoder = fit_mixed_encoder(records)
    vectors = lloyd.persisted_vectors(records.select(encoder.scaled_vector().alias("features")))
    try:
        final = lloyd.refine(vectors, moved_centroids(model, encoder), steps, final_evaluation=False).final
    finally:
        vectors.unpersist()
    rows = [(dim, *dimension, mean, std, list(coordinates)) for dim, (dimension, mean, std, coordinates) in enumerate(
        zip(encoder.dimensions(), encoder.scaling.mean, encoder.scaling.std, zip(*final.vectors)))]
    return records.sparkSession.createDataFrame([(*r[:3], float(r[3]), float(r[4]), r[5]) for r in rows], MODEL_SCHEMA)


def refresh_saved_model(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Retrain the saved model on all clean records, from its own centroids; also write it to ``path`` if given."""
    model = retrained(stored_records(spark, base_dir), read_table(spark, base_dir, "scaled_model"))
    if path is not None:
        model.write.parquet(path)
    return model


def keep_or_replace_model(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Compare the saved model with one retrained on earlier traffic, by how well their clusters separate the last week's labels.

    The model with the lower label entropy is kept, the saved one if both are
    equal; it is also written to ``path`` if given.
    """
    training, new = split_by_time(stored_records(spark, base_dir))
    saved = read_table(spark, base_dir, "scaled_model")
    models = {"saved": saved, "retrained": retrained(training, saved)}
    found = []
    for name, model in models.items():
        cells = store(score_records(new, model).groupBy("cluster", "label").agg(
            F.count("*").alias("n"), F.count_if(F.col("n_unseen") > 0).alias("n_unseen")), "labels-by-cluster")
        n, unseen = cells.agg(F.sum("n"), F.sum("n_unseen")).first()
        found.append((name, n, unseen / n, scoring.conditional_entropy(cells.select("cluster", "label", "n")).first().entropy))
    kept = min(found, key=lambda row: row[3])[0]  # the first of equals is the saved one
    if path is not None:
        models[kept].write.parquet(path)
    return spark.createDataFrame([(*row, row[0] == kept) for row in found], "model string, n long, unseen_share double, entropy double, keep boolean")
