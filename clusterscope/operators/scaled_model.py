"""Scoring with a K-means model saved together with its dictionary and scaling.

The model is a table with one row per dimension of the mixed vectors it was
fitted on: ``dim``, ``column_name``, ``value`` (the category a one-hot slot
stands for, empty for a numeric), ``mean``, ``std`` and ``centroids`` (the
scaled coordinate of every centroid in this dimension).

A record is never expanded into its one-hot slots.  What a category adds to
the squared distance from each centroid is a property of the model alone, so
it is worked out once per category and joined to the records; only the
numerics are compared record by record.  Dictionaries may therefore be of any
size: small ones are broadcast, large ones joined by a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterscope.operators.assign import Centroids
from clusterscope.operators.lloyd import nearest_in_batches
from clusterscope.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def rescaled(x: Column, mean: Column, std: Column) -> Column:
    """``(x - mean) / std``, or ``x - mean`` in a dimension that was constant at the fit."""
    return (x - mean) / F.when(std == 0.0, F.lit(1.0)).otherwise(std)


@dataclass(frozen=True)
class NumericPart:
    """The numeric dimensions of a model and what unknown categories cost, per centroid."""

    scaling: dict[str, tuple[float, float]]
    centroids: dict[str, list[float]]
    unseen_costs: dict[str, list[float]]
    k: int

    def scaled(self, column: str) -> Column:
        mean, std = self.scaling[column]
        return (F.col(column) - F.lit(mean)) / F.lit(std or 1.0)


def slot_costs(model: DataFrame) -> DataFrame:
    """``column_name, value, cluster, zero, cost`` of every one-hot slot and centroid.

    ``zero`` is the squared difference of the slot from the centroid when it is
    not set; ``cost`` is what the whole block of the field adds to the squared
    distance when just this slot is set.
    """
    slots = (model.filter(F.col("column_name").isin(CATEGORICAL_COLUMNS))
             .select("column_name", "value", "dim", "mean", "std", F.posexplode("centroids").alias("cluster", "_c")))
    unset = rescaled(F.lit(0.0), F.col("mean"), F.col("std")) - F.col("_c")
    is_set = rescaled(F.lit(1.0), F.col("mean"), F.col("std")) - F.col("_c")
    block = Window.partitionBy("column_name", "cluster").orderBy("dim")
    # The other slots are summed from both sides rather than subtracted from a
    # total, which would lose the small costs beside very large ones.
    before = F.sum("zero").over(block.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum("zero").over(block.rowsBetween(1, Window.unboundedFollowing))
    return (slots.withColumn("zero", unset * unset)
            .withColumn("cost", F.coalesce(before, F.lit(0.0)) + F.coalesce(after, F.lit(0.0)) + is_set * is_set)
            .select("column_name", "value", "cluster", "zero", "cost"))


def numeric_part(model: DataFrame) -> NumericPart:
    """Collect the numeric dimensions (one row per numeric column) and the costs of unknown categories."""
    rows = model.filter(F.col("column_name").isin(NUMERIC_COLUMNS)).select("column_name", "mean", "std", "centroids").collect()
    by_name = {r["column_name"]: r for r in rows}
    if len(rows) != len(by_name) or set(by_name) != set(NUMERIC_COLUMNS):
        raise ValueError("a saved model needs one dimension for every numeric column")
    widths = {len(r["centroids"]) for r in rows}
    if len(widths) != 1 or widths == {0}:
        raise ValueError("all dimensions of a saved model need the same centroids")
    k = widths.pop()
    unseen = {c: [0.0] * k for c in CATEGORICAL_COLUMNS}
    for r in slot_costs(model).groupBy("column_name", "cluster").agg(F.sum("zero").alias("zero")).collect():
        unseen[r["column_name"]][r["cluster"]] = r["zero"]
    return NumericPart({c: (by_name[c]["mean"], by_name[c]["std"]) for c in NUMERIC_COLUMNS},
                       {c: list(by_name[c]["centroids"]) for c in NUMERIC_COLUMNS}, unseen, k)


def with_costs(records: DataFrame, model: DataFrame, part: NumericPart) -> DataFrame:
    """Add the scaled numerics, and per categorical field the matching category and its costs."""
    costs = (slot_costs(model).groupBy("column_name", "value")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("cluster", "cost"))), lambda s: s["cost"]).alias("costs")))
    for c in CATEGORICAL_COLUMNS:
        known = costs.filter(F.col("column_name") == c).select(F.col("value").alias(f"_value_{c}"), F.col("costs").alias(f"_known_{c}"))
        records = records.join(known, F.col(c) == F.col(f"_value_{c}"), "left")
    return records.withColumns(
        {f"_costs_{c}": F.coalesce(f"_known_{c}", F.array(*map(F.lit, part.unseen_costs[c]))) for c in CATEGORICAL_COLUMNS}
        | {f"_scaled_{c}": part.scaled(c) for c in NUMERIC_COLUMNS})


def score_records(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``cluster``, ``d2``, ``distance`` and ``n_unseen`` to clean records.

    The nearest centroid wins, and of equally near ones that with the lowest
    id.  ``n_unseen`` counts the categorical fields whose text has no slot in
    the model; they are compared as if all slots of the field were zero.
    """
    part = numeric_part(model)
    numerics = F.array(*[F.col(f"_scaled_{c}") for c in NUMERIC_COLUMNS])
    centroids = Centroids(list(range(part.k)), [[part.centroids[c][i] for c in NUMERIC_COLUMNS] for i in range(part.k)])
    costs = F.col(f"_costs_{CATEGORICAL_COLUMNS[0]}")
    for c in CATEGORICAL_COLUMNS[1:]:
        costs = F.zip_with(costs, f"_costs_{c}", lambda a, b: a + b)
    scored = with_costs(records, model, part).withColumn("_nearest", nearest_in_batches(numerics, centroids, costs))
    unseen = [F.col(f"_value_{c}").isNull().cast("int") for c in CATEGORICAL_COLUMNS]
    return scored.select(*records.columns, F.col("_nearest.cluster").alias("cluster"), F.col("_nearest.d2").alias("d2"),
                         F.sqrt("_nearest.d2").alias("distance"), sum(unseen[1:], unseen[0]).alias("n_unseen"))


def with_parts(scored: DataFrame, model: DataFrame) -> DataFrame:
    """Split the squared distance of scored records by field, as an array ``parts`` of (column_name, part).

    The slots of a categorical field count together.
    """
    part = numeric_part(model)

    def numeric(c: str) -> Column:
        away = F.col(f"_scaled_{c}") - F.array(*map(F.lit, part.centroids[c]))[F.col("cluster")]
        return away * away

    parts = {c: numeric(c) for c in NUMERIC_COLUMNS} | {c: F.col(f"_costs_{c}")[F.col("cluster")] for c in CATEGORICAL_COLUMNS}
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), d2.alias("part")) for c, d2 in parts.items()])
    return with_costs(scored, model, part).select(*scored.columns, named.alias("parts"))


def model_vector(model: DataFrame) -> Column:
    """The scaled vector of a record in the dimensions of the model, in order of ``dim`` (one row of the model each)."""
    def slot(column: str, value: str) -> Column:
        return F.coalesce((F.col(column) == F.lit(value)).cast("double"), F.lit(0.0)) if column in CATEGORICAL_COLUMNS else F.col(column)

    rows = model.orderBy("dim").select("column_name", "value", "mean", "std").collect()
    return F.array(*[(slot(r.column_name, r["value"]) - F.lit(r["mean"])) / F.lit(r["std"] or 1.0) for r in rows])


def silhouettes(scored: DataFrame) -> DataFrame:
    """``cluster, n, silhouette``: how much nearer records lie to their own cluster than to the next, on average.

    ``scored`` has cluster and features.  The mean squared distance from a
    record to all records of a cluster is its squared distance from their mean
    plus their variance, so no two records are ever compared.  Null if there is
    only one cluster; a record alone in its cluster counts as 0.
    """
    metrics = Summarizer.metrics("mean", "variance", "count").summary(array_to_vector("features"))
    found = scored.groupBy("cluster").agg(metrics.alias("m")).select(
        "cluster", "m.count", vector_to_array("m.mean").alias("mean"), vector_to_array("m.variance").alias("variance")).collect()
    ids = np.array([r.cluster for r in found])
    sizes = np.array([r["count"] for r in found], float)
    means = np.array([r["mean"] for r in found])
    spreads = np.array([sum(r["variance"]) for r in found]) * (sizes - 1) / np.maximum(sizes, 1)

    @F.arrow_udf("double")
    def silhouette(features: pa.Array, cluster: pa.Array) -> pa.Array:
        x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
        away = np.stack([((x - mean) ** 2).sum(1) for mean in means], 1) + spreads
        own = (cluster.to_numpy(zero_copy_only=False)[:, None] == ids).argmax(1)
        rows = np.arange(len(x))
        within = away[rows, own] * sizes[own] / np.maximum(sizes[own] - 1, 1)
        away[rows, own] = np.inf
        nearest = away.min(1)
        top = np.maximum(within, nearest)
        return pa.array(np.where((sizes[own] > 1) & (top > 0), (nearest - within) / np.where(top > 0, top, 1), 0.0))

    score = F.avg(silhouette("features", "cluster")) if len(found) > 1 else F.lit(None).cast("double")
    return scored.groupBy("cluster").agg(F.count("*").alias("n"), score.alias("silhouette"))
