"""Scoring a clustering: contingency counts, label entropy, distance summaries.

All scorers start from rows carrying ``cluster``, ``label`` and ``distance``.
Label work first counts by (cluster, label) with partial aggregation, leaving
at most clusters x labels rows; everything after that operates on that small
table, so no cluster's records are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def contingency(assigned: DataFrame, group: str = "cluster", label: str = "label") -> DataFrame:
    """``(group, label, n)`` for every pair that occurs; empty cells are absent."""
    return assigned.groupBy(group, label).agg(F.count(F.lit(1)).alias("n"))


def label_multiset(counts: DataFrame, group: str = "cluster", label: str = "label") -> DataFrame:
    """Per group: ``n`` and the map label -> count (groups without rows are absent)."""
    return counts.groupBy(group).agg(
        F.sum("n").alias("n"),
        F.map_from_entries(F.collect_list(F.struct(F.col(label), F.col("n")))).alias("labels"),
    )


def _entropy_terms(counts: DataFrame, group: str) -> DataFrame:
    """Adds ``n_group`` and ``term = n * (ln n_group - ln n)`` to contingency rows."""
    w = Window.partitionBy(group)
    return (
        counts.withColumn("n_group", F.sum("n").over(w))
        .withColumn("term", F.col("n") * (F.log(F.col("n_group")) - F.log(F.col("n"))))
    )


def group_entropy(counts: DataFrame, group: str = "cluster") -> DataFrame:
    """Per group: size ``n`` and label entropy (natural log), 0 for a single label.

    H = -sum p ln p = (1/n) * sum n_l (ln n - ln n_l).
    """
    return (
        _entropy_terms(counts, group).groupBy(group)
        .agg(F.first("n_group").alias("n"), (F.sum("term") / F.first("n_group")).alias("entropy"))
    )


def conditional_entropy(counts: DataFrame, group: str = "cluster") -> DataFrame:
    """One row: ``n`` and the size-weighted mean of per-group label entropy.

    sum_c (n_c/N) H_c = (1/N) sum_{c,l} n_cl (ln n_c - ln n_cl): the conditional
    entropy of label given group.
    """
    return _entropy_terms(counts, group).agg(
        F.sum("n").alias("n"), (F.sum("term") / F.sum("n")).alias("entropy"))


def distance_summary(assigned: DataFrame) -> DataFrame:
    """One row: ``n``, ``mean_distance`` (unsquared) and ``cost`` (sum of squares)."""
    return assigned.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("distance").alias("mean_distance"),
        F.sum("d2").alias("cost"),
    )


def report_line(cluster: Column, label: Column, n: Column) -> Column:
    """Cluster right-aligned in width 1, label in 18 and count in 8; longer values print whole."""
    return F.format_string("%1s%18s%8s", cluster.cast("string"), label, n.cast("string"))


def contingency_report(counts: DataFrame) -> DataFrame:
    """Contingency rows numbered by (cluster, label) with their fixed-width report line.

    The numbering window runs over the already-aggregated table, whose size is
    bounded by clusters x labels.
    """
    w = Window.orderBy("cluster", "label")
    return (
        counts.withColumn("seq", F.row_number().over(w).cast("int"))
        .withColumn("line", report_line(F.col("cluster"), F.col("label"), F.col("n")))
        .select("cluster", "label", "n", "seq", "line")
    )


def top_by_count(counts: DataFrame, group: str, item: str) -> DataFrame:
    """Per group, the item with most rows; ties go to the smallest item."""
    return counts.groupBy(group).agg(
        F.min_by(F.col(item), F.struct(-F.col("n"), F.col(item))).alias(f"top_{item}"),
        F.max("n").alias("_top_n"),
    )


def cluster_profile(assigned: DataFrame, label: str = "label") -> DataFrame:
    """Per cluster: size, share, mean and max distance, dominant label and label entropy."""
    sizes = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )
    counts = contingency(assigned, "cluster", label)
    top = top_by_count(counts, "cluster", label)
    entropy = group_entropy(counts, "cluster").select("cluster", "entropy")
    total = Window.partitionBy()
    return (
        sizes.join(top, "cluster").join(entropy, "cluster")
        .withColumn("share", F.col("n") / F.sum("n").over(total))
        .withColumn("top_share", F.col("_top_n") / F.col("n"))
        .select("cluster", "n", "share", "mean_distance", "max_distance",
                F.col(f"top_{label}").alias("top_label"), "top_share", "entropy")
    )


def label_spread(counts: DataFrame, label: str = "label") -> DataFrame:
    """Per label: records, clusters holding any, the largest cluster (lowest id on ties), its share."""
    return (
        counts.groupBy(label).agg(
            F.sum("n").alias("n"),
            F.count(F.lit(1)).cast("int").alias("n_clusters"),
            F.min_by(F.col("cluster"), F.struct(-F.col("n"), F.col("cluster"))).alias("top_cluster"),
            F.max("n").alias("_top_n"),
        )
        .withColumn("top_share", F.col("_top_n") / F.col("n"))
        .select(label, "n", "n_clusters", "top_cluster", "top_share")
    )
