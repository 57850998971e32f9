"""Saved models with their dictionary and scaling, and what is built on their scores; all rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clusterscope.operators import scaled_model
from clusterscope.operators.incidents import group_incidents
from clusterscope.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

START = datetime.datetime(2026, 3, 5, 23, 30, tzinfo=datetime.timezone.utc)


def model_rows(services: list[str], k: int = 2) -> list[tuple]:
    """A model whose cluster 0 lies at zero everywhere and whose cluster 1 has ``src_bytes`` 10."""
    slots = [("protocol_type", "tcp"), *[("service", s) for s in services], ("flag", "SF")]
    names = [(NUMERIC_COLUMNS[0], ""), *slots, *[(c, "") for c in NUMERIC_COLUMNS[1:]]]
    return [(i, c, v, 0.0, 0.0, [10.0 if c == "src_bytes" and j else 0.0 for j in range(k)]) for i, (c, v) in enumerate(names)]


MODEL_SCHEMA = "dim long, column_name string, value string, mean double, std double, centroids array<double>"


def record(spark, **values):
    fields = {c: 0.0 for c in NUMERIC_COLUMNS} | dict(zip(CATEGORICAL_COLUMNS, ["tcp", "http", "SF"])) | values
    return spark.createDataFrame([tuple(fields.values())], ", ".join(f"{c} {'string' if isinstance(v, str) else 'double'}" for c, v in fields.items()))


def test_unknown_categories_leave_their_block_at_zero(spark):
    model = spark.createDataFrame(model_rows(["http", "smtp"]), MODEL_SCHEMA)
    known = scaled_model.score_records(record(spark, src_bytes=9.0), model).first()
    assert (known.cluster, known.d2, known.n_unseen) == (1, pytest.approx(1 + 3), 0)
    unknown = scaled_model.score_records(record(spark, service="HTTP", flag="SF "), model).first()
    assert (unknown.cluster, unknown.d2, unknown.n_unseen) == (0, pytest.approx(1), 2)


def test_equal_centroids_give_the_lowest_cluster_and_other_columns_stay(spark):
    model = spark.createDataFrame(model_rows(["http"], k=4), MODEL_SCHEMA)
    row = scaled_model.score_records(record(spark, src_bytes=10.0).withColumn("note", F.lit(float("nan"))), model).first()
    assert row.cluster == 1 and row.note != row.note


def test_a_model_with_twenty_thousand_categories_scores_records(spark):
    model = spark.createDataFrame(model_rows([f"svc{i}" for i in range(20_000)]), MODEL_SCHEMA)
    row = scaled_model.score_records(record(spark, service="svc19999"), model).first()
    assert (row.cluster, row.d2, row.n_unseen) == (0, pytest.approx(3), 0)


def test_parts_of_the_distance_add_up(spark):
    model = spark.createDataFrame(model_rows(["http", "smtp"]), MODEL_SCHEMA)
    row = scaled_model.with_parts(scaled_model.score_records(record(spark, src_bytes=13.0, hot=2.0), model), model).first()
    parts = {p.column_name: p.part for p in row.parts}
    assert len(parts) == 41 and sum(parts.values()) == pytest.approx(row.d2)
    assert (parts["src_bytes"], parts["hot"], parts["service"]) == (pytest.approx(9), pytest.approx(4), pytest.approx(1))


def test_incidents_cross_midnight_and_end_after_a_long_pause(spark):
    # Minutes after 23:30: exactly one hour apart still belongs together, a microsecond more does not.
    minutes = [0, 60, 61, 121.0000001 + 0.0000001, 400, 400]
    alerts = [("a", START + datetime.timedelta(minutes=m), 10 - i, "x" if i % 2 else "y", 7000.0 + (i == 1)) for i, m in enumerate(minutes)]
    alerts[3] = ("a", START + datetime.timedelta(minutes=121, microseconds=1), 7, "x", 7000.0)
    alerts += [("b", START, 99, "y", 6000.0)]
    df = spark.createDataFrame(alerts, "sensor string, event_ts timestamp, conn_id long, label string, distance double")
    rows = {(r.sensor, r.n): r for r in group_incidents(df).collect()}
    assert len(rows) == 4 and {r.n for r in rows.values()} == {1, 2, 3}
    first = rows["a", 3]
    assert (first.n_labels, first.max_distance, first.conn_id) == (2, 7001.0, 9)
    assert first.end_ts - first.start_ts == datetime.timedelta(minutes=61)
    assert rows["a", 2].conn_id == 5


def test_a_sensor_with_many_alerts_is_counted_before_the_shuffle(spark):
    df = spark.range(200_000).select(F.lit("busy").alias("sensor"), F.timestamp_micros(F.col("id") * 1_000_000).alias("event_ts"),
                                     F.col("id").alias("conn_id"), F.lit("x").alias("label"), F.lit(1.0).alias("distance"))
    row = group_incidents(df).first()
    assert (row.n, row.conn_id) == (200_000, 0)
