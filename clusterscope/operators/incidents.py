"""Grouping of alerts into incidents: runs of alerts of one sensor without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_incidents(alerts: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """One row per incident of a sensor: first and last alert, their number and labels, and the farthest alert.

    An alert at most ``gap_seconds`` after the one before belongs to the same
    incident.  Alerts within one cell of the clock as long as the gap always
    do, so they are counted per cell first, on every task before the shuffle.
    What is then ordered per sensor is one row per cell and label, a number
    that depends on the time covered, not on how many alerts a sensor raises.
    """
    gap = gap_seconds * 1_000_000
    farthest = F.struct(F.col("distance"), (-F.col("conn_id")).alias("less"))
    cells = (alerts.withColumn("_at", F.unix_micros("event_ts"))
             .groupBy("sensor", (F.col("_at") - F.pmod("_at", F.lit(gap))).alias("_cell"), "label")
             .agg(F.min("_at").alias("_start"), F.max("_at").alias("_end"), F.count(F.lit(1)).alias("n"), F.max(farthest).alias("_far")))
    in_time = Window.partitionBy("sensor").orderBy("_start", "_end")
    reached = F.max("_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("_start") - reached > gap).cast("int"), F.lit(1))
    numbered = cells.withColumn("_begins", begins).withColumn(
        "_incident", F.sum("_begins").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("sensor", "_incident")
            .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("n").alias("n"),
                 F.count_distinct("label").alias("n_labels"), F.max("_far").alias("_far"))
            .select("sensor", F.timestamp_micros("_start").alias("start_ts"), F.timestamp_micros("_end").alias("end_ts"), "n", "n_labels",
                    F.col("_far.distance").alias("max_distance"), (-F.col("_far.less")).alias("conn_id")))
