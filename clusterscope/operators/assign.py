"""Nearest-centroid assignment against a small, fitted set of centroids.

A K-means model is a handful of centroids.  It is loaded once on the Spark
driver (its size is checked first) and enters the plan as literals; every row
is then assigned by an unrolled distance expression, a narrow projection that
needs neither a join nor a shuffle.  Ties go to the lowest cluster id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.vectors import (
    MAX_UNROLLED_TERMS,
    element_columns,
    nearest_centroid,
)

# Largest model (centroids) that is loaded onto the driver.
MAX_CENTROIDS = 10_000


@dataclass(frozen=True)
class Centroids:
    """Cluster ids and their centroid coordinates, ordered by id."""

    ids: list[int]
    vectors: list[list[float]]

    @property
    def k(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        return len(self.vectors[0]) if self.vectors else 0

    def as_dataframe(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(int(i), [float(x) for x in v]) for i, v in zip(self.ids, self.vectors)],
            "cluster int, centroid array<double>")


def load_centroids(model_centroids: DataFrame, model_id: str,
                   max_centroids: int = MAX_CENTROIDS) -> Centroids:
    """Centroids of one saved model, ordered by cluster id (empty for an unknown id)."""
    rows = (
        model_centroids.filter(F.col("model_id") == F.lit(model_id))
        .select("cluster", "centroid")
        .limit(max_centroids + 1)
        .collect()
    )
    if len(rows) > max_centroids:
        raise ValueError(f"model {model_id!r} has more than {max_centroids} centroids")
    rows.sort(key=lambda r: r["cluster"])
    vectors = [list(map(float, r["centroid"])) for r in rows]
    if len({len(v) for v in vectors}) > 1:
        raise ValueError(f"model {model_id!r} has centroids of unequal width")
    return Centroids([int(r["cluster"]) for r in rows], vectors)


def assign_to_centroids(vectors: DataFrame, centroids: Centroids,
                        features_col: str = "features",
                        feature_columns: list[str] | None = None) -> DataFrame:
    """Add ``cluster``, ``d2`` (squared distance) and ``distance`` to each row.

    The vector is read either from ``feature_columns`` (scalar columns) or
    from the array column ``features_col``.  Models up to
    ``MAX_UNROLLED_TERMS`` coordinates are unrolled into column expressions;
    larger ones are assigned per Arrow batch.
    """
    if centroids.k == 0:
        raise ValueError("cannot assign rows to a model without centroids")
    if centroids.k * centroids.width > MAX_UNROLLED_TERMS:
        # Too large to unroll: assign batch by batch with vectorised arithmetic.
        from clusterscope.operators.lloyd import nearest_in_batches

        features = F.col(features_col) if feature_columns is None else F.array(*map(F.col, feature_columns))
        return with_nearest(vectors, nearest_in_batches(features, centroids))
    cols = ([F.col(c) for c in feature_columns] if feature_columns is not None
            else element_columns(features_col, centroids.width))
    return with_nearest(vectors, nearest_centroid(cols, centroids.vectors, centroids.ids))


def with_nearest(vectors: DataFrame, nearest: Column) -> DataFrame:
    """Add ``cluster``, ``d2`` and ``distance`` from a struct ``(d2, cluster)``."""
    return (
        vectors.withColumn("_nearest", nearest)
        .withColumn("cluster", F.col("_nearest.cluster"))
        .withColumn("d2", F.col("_nearest.d2"))
        .withColumn("distance", F.sqrt(F.col("_nearest.d2")))
        .drop("_nearest")
    )
