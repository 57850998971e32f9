"""Streaming sources and idempotent sinks.

Sources are file streams over a landing folder with an explicit schema.
Sinks write every micro-batch under ``<table>/batch_id=<n>`` with overwrite:
a batch replayed after a failure rewrites the same folder, so together with
the query checkpoint each batch lands exactly once.  Tables that keep
running results (counts, statistics) are append-only logs of updated rows;
``latest_rows`` reads the newest version of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clusterscope.schema import conn_record_schema

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])


def record_stream(spark: SparkSession, landing_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Connection records landing as Parquet files, read in arrival order."""
    reader = spark.readStream.schema(conn_record_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def feed_line_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed lines (``file_name, line_no, line``) as a stream."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of ``table``.

    A folder that is complete stays as it is, so a replayed batch gives no new
    files to jobs that follow the table as a stream.
    """
    folder = f"{table.rstrip('/')}/batch_id={batch_id}"
    spark = df.sparkSession
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not done.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(done):
        df.write.mode("overwrite").parquet(folder)


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """All rows written by ``write_batch`` to ``table``, or those of batches ``before`` one (empty when nothing was written)."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])).parquet(table)
        return (rows if before is None else rows.filter(F.col("batch_id") < before)).drop("batch_id")
    except Exception as err:  # a table with no batch yet has no files to infer from
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.range(0).select(F.from_json(F.lit(None), schema).alias("row")).select("row.*")
        raise


def latest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest written version of every key in a table of per-batch updates."""
    df = spark.read.parquet(table)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_v", F.row_number().over(w)).filter("_v = 1").drop("_v", "batch_id")


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", available_now: bool = True,
                  name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` as its sink.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps running.  Restarting with the same checkpoint resumes where it left off.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
