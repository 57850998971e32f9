"""Session helpers for running the jobs locally and for locating durable storage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "clusterscope", extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Give up whole-stage fusion for stages whose generated method is too
        # large for the JIT; the split per-expression code then runs compiled.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.driver.memory", os.environ.get("CLUSTERSCOPE_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Rows with more fields than this count as wide.
WIDE_ROW_FIELDS = 30


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Plan steps on wide rows without whole-stage code.

    That code copies all fields of a row in one method, which the JVM takes
    long to compile or only interprets.  Steps on few columns keep it.  It
    applies to what is run or started inside, not to results that are read later.
    """
    key = "spark.sql.codegen.maxFields"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), WIDE_ROW_FIELDS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only where none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read to the shared checkpoint folder, and read it back.

    Later steps read only the columns they need, and a lost executor costs no
    more than its own tasks.  Only a local session may go without a configured
    folder; it then gets a temporary one.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="clusterscope-"))
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
