"""Streaming jobs on small landing folders written by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clusterscope.schema import NUMERIC_COLUMNS, conn_record_schema
from clusterscope.streaming import feed as sfeed

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _record(conn_id, ingest_min, label="normal.", service="http", duration=1.0, event_min=None):
    event = T0 + dt.timedelta(minutes=ingest_min if event_min is None else event_min)
    values = {c: 0.0 for c in NUMERIC_COLUMNS}
    values["duration"] = duration
    row = {"conn_id": conn_id, "sensor": "sn01", "event_ts": event,
           "ingest_ts": T0 + dt.timedelta(minutes=ingest_min), "protocol_type": "tcp",
           "service": service, "flag": "SF", "label": label, **values}
    return tuple(row[f.name] for f in conn_record_schema().fields)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, conn_record_schema()).coalesce(1).write.parquet(folder)


def test_wide_records_are_copied_without_whole_stage_code(spark):
    from clusterscope.session import wide_rows

    def is_whole_stage(df):
        return df._jdf.queryExecution().executedPlan().toString().startswith("*(")

    def records():
        return spark.range(5).select("id", *[(F.col("id") + i).alias(f"c{i}") for i in range(45)])

    assert is_whole_stage(records())
    before = spark.conf.get("spark.sql.codegen.maxFields")
    with wide_rows(spark):
        assert not is_whole_stage(records())
        assert is_whole_stage(spark.range(5).filter("id > 1"))
    assert spark.conf.get("spark.sql.codegen.maxFields") == before


GOOD = "0,tcp,http,SF," + ",".join(["1"] * 37) + ",normal."


def test_feed_file_stream_ignores_relanded_files(spark, tmp_path):
    landing = tmp_path / "landing"
    rows = [("a.csv", 1, GOOD), ("a.csv", 2, GOOD)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1) \
        .write.parquet(f"{landing}/f1")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sfeed.start_feed_files(spark, f"{landing}/*", out, ck).awaitTermination()
    spark.createDataFrame([*rows, ("a.csv", 3, GOOD)], "file_name string, line_no long, line string").coalesce(1) \
        .write.parquet(f"{landing}/f2")
    sfeed.start_feed_files(spark, f"{landing}/*", out, ck).awaitTermination()
    assert sfeed.loaded(spark, out).count() == 2


def test_a_replayed_batch_leaves_its_folder_alone(spark, tmp_path):
    from clusterscope.streaming.sources import write_batch

    table = str(tmp_path / "table")
    write_batch(spark.range(5), table, 0)
    before = sorted(p.name for p in (tmp_path / "table" / "batch_id=0").iterdir())
    write_batch(spark.range(5), table, 0)
    assert sorted(p.name for p in (tmp_path / "table" / "batch_id=0").iterdir()) == before
