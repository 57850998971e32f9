"""Landed feed files, loaded as they arrive.

Two ways to follow a landing area:

* ``start_feed_files``: a Structured Streaming query over the landed files;
  each micro-batch is loaded like a scheduled run, so a file that lands again
  under a name already loaded adds nothing, whatever it holds.
* ``load_new_files``: a batch run to repeat on a schedule.  It loads only
  files whose name is not yet in the ledger, writes their rows under a fresh
  run folder, and records the file names in the ledger last.  A run stopped
  anywhere leaves either a committed ledger entry or an ignored orphan folder,
  so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterscope.sources import feed
from clusterscope.streaming.sources import feed_line_stream, start_batches


def start_feed_files(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Stream landed feed files into typed ``records`` and a ``quarantine`` of bad lines.

    Every micro-batch is a run of ``load_new_files``; read the result with ``loaded``.
    """
    lines = feed_line_stream(spark, landing_dir, max_files_per_trigger)
    return start_batches(lines, lambda batch, i: load_new_files(batch.sparkSession, batch, out_dir, f"batch-{i}"),
                         checkpoint, available_now=available_now)


def _ledger(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out_dir}/ledger")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def load_new_files(spark: SparkSession, lines: DataFrame, out_dir: str,
                   run_id: str | None = None) -> str | None:
    """Load the files of ``lines`` not yet in the ledger; return the run id (None if nothing new).

    Rows go to ``records/run=<id>`` and ``quarantine/run=<id>``; the ledger
    entry ``ledger/run=<id>`` (one row per loaded file name) is written last and
    is what makes the run count.
    """
    run_id = run_id or uuid.uuid4().hex
    ledger = _ledger(spark, out_dir)
    if ledger is not None:
        if not ledger.filter(F.col("run").cast("string") == run_id).isEmpty():
            return run_id  # a replay of a run that is complete
        lines = lines.join(ledger.select("file_name").distinct(), "file_name", "left_anti")
    classified = feed.classify_lines(feed.distinct_lines(lines)).persist()
    try:
        files = classified.select("file_name").distinct()
        if files.isEmpty():
            return None
        feed.good_records(classified).write.mode("overwrite").parquet(f"{out_dir}/records/run={run_id}")
        feed.quarantined_lines(classified).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/run={run_id}")
        files.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/ledger/run={run_id}")
    finally:
        classified.unpersist()
    return run_id


def loaded(spark: SparkSession, out_dir: str, table: str = "records") -> DataFrame | None:
    """Rows of ``table`` from committed runs only (runs listed in the ledger)."""
    ledger = _ledger(spark, out_dir)
    if ledger is None:
        return None
    runs = ledger.select(F.col("run").cast("string").alias("run")).distinct()
    rows = spark.read.parquet(f"{out_dir}/{table}").withColumn("run", F.col("run").cast("string"))
    return rows.join(runs, "run", "left_semi").drop("run")
