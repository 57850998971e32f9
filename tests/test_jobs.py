"""Jobs without an SQL statement, checked against brute force, round trips or bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from clusterscope.plans import features, profiling, saved_model
from clusterscope.plans.common import clean
from clusterscope.schema import NUMERIC_COLUMNS
from tests.oracle import duckdb_frame

GOOD = "0,tcp,http,SF," + ",".join(["1"] * 37) + ",normal."


def _exact_rank_ok(values, q, estimate, n):
    ordered = sorted(values)
    lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
    return any(v == estimate and lo - 1 <= i + 1 <= hi + 1 for i, v in enumerate(ordered))


def test_approx_feature_quantiles_within_rank_error(spark, sf001):
    got = {r["feature"]: r for r in profiling.approx_feature_quantiles(spark, sf001).collect()}
    data = clean(spark, sf001, *NUMERIC_COLUMNS).toPandas()
    for c in ["duration", "src_bytes", "count", "dst_host_srv_rerror_rate"]:
        vals = data[c].tolist()
        row = got[c]
        assert row["n"] == len(vals) and row["min"] == min(vals) and row["max"] == max(vals)
        for q, key in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _exact_rank_ok(vals, q, row[key], len(vals))


def test_approx_distance_quantiles_within_rank_error(spark, sf001):
    got = {r["cluster"]: r for r in saved_model.approx_distance_quantiles(spark, sf001).collect()}
    dist = saved_model.centroid_distance(spark, sf001).toPandas()
    for cluster, group in dist.groupby("cluster"):
        vals = group["distance"].tolist()
        assert got[cluster]["n"] == len(vals)
        for q, key in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _exact_rank_ok(vals, q, got[cluster][key], len(vals))


def test_approx_distinct_and_heavy_hitters(spark, sf001):
    data = clean(spark, sf001, "sensor", "service", "label", "protocol_type").toPandas()
    est = {r["sensor"]: r for r in profiling.approx_distinct_services_per_sensor(spark, sf001).collect()}
    for sensor, g in data.groupby("sensor"):
        for col, key in (("service", "services_est"), ("label", "labels_est")):
            true = g[col].nunique()
            assert abs(est[sensor][key] - true) <= max(0.05 * true, 0) + 1e-9 and est[sensor][key] >= 1
    n = len(data)
    counts = data.groupby(["protocol_type", "service"]).size()
    top = {(r["protocol_type"], r["service"]): r["n_est"] for r in profiling.approx_top_services(spark, sf001).collect()}
    for pair, c in counts.items():
        if c > 0.01 * n:
            assert pair in top and abs(top[pair] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert pair not in top


def _brute_lloyd(x, k, steps):
    cents = x[:k].copy()
    for _ in range(steps):
        d2 = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        arg = d2.argmin(axis=1)
        for j in range(k):
            if (arg == j).any():
                cents[j] = x[arg == j].mean(axis=0)
    d2 = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    return cents, d2.argmin(axis=1)


def test_encode_with_saved_dictionary_widths(spark, sf001):
    rows = features.encode_with_saved_dictionary(spark, sf001).select("features", "n_unseen").collect()
    width = 38 + len(duckdb_frame(sf001, "SELECT * FROM category_dict"))
    assert {len(r["features"]) for r in rows} == {width}
    assert all(0 <= r["n_unseen"] <= 3 for r in rows)


def test_jobs_read_a_prebuilt_clean_table(spark, sf001, tmp_path):
    from clusterscope.plans import records
    from clusterscope.plans.common import CLEAN_TABLE_SETTING

    clean_path, bad_path = str(tmp_path / "clean"), str(tmp_path / "bad")
    records.write_clean_tables(spark, sf001, clean_path, bad_path)
    expected = sorted(tuple(r) for r in saved_model.cluster_label_counts(spark, sf001).collect())
    setting = f"{CLEAN_TABLE_SETTING}.{sf001}"
    other = str(sf001).replace("sf0.01", "sf0.001")
    untouched = saved_model.cluster_label_counts(spark, other).collect()
    spark.conf.set(setting, clean_path)
    try:
        got = sorted(tuple(r) for r in saved_model.cluster_label_counts(spark, sf001).collect())
        assert saved_model.cluster_label_counts(spark, other).collect() == untouched
    finally:
        spark.conf.unset(setting)
    assert got == expected
    total = duckdb_frame(sf001, "SELECT count(DISTINCT conn_id) AS n FROM conn_records")["n"][0]
    assert spark.read.parquet(clean_path).count() + spark.read.parquet(bad_path).count() == total


def test_upsert_is_independent_of_batches_and_repeats(spark, sf001):
    from clusterscope.operators.records import merge_latest

    rows = spark.read.parquet(f"{sf001}/conn_records.parquet")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=11)
    target = None
    for part in [parts[2], parts[0], parts[2], parts[1]]:
        target = merge_latest(target, part)
    whole = merge_latest(None, rows)
    key = ["conn_id", "ingest_ts"]
    a = sorted((r["conn_id"], r["ingest_ts"]) for r in target.select(*key).collect())
    b = sorted((r["conn_id"], r["ingest_ts"]) for r in whole.select(*key).collect())
    assert a == b and len(a) == rows.select("conn_id").distinct().count()
