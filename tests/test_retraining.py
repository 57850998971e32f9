"""Training on earlier traffic, retraining of saved models and the job from text to text, against NumPy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from clusterscope.plans import features, retraining, scaled_model
from clusterscope.plans.common import clean_records_sql
from clusterscope.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tests.oracle import duckdb_frame


def slots(frame, known: dict) -> np.ndarray:
    """Mixed vectors before scaling: duration, one slot per known category, the other numerics."""
    blocks = [(frame[c].to_numpy()[:, None] == np.array(known[c], dtype=object)).astype(float) for c in CATEGORICAL_COLUMNS]
    return np.hstack([frame[NUMERIC_COLUMNS[:1]].to_numpy(), *blocks, frame[NUMERIC_COLUMNS[1:]].to_numpy()])


def nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], 1).argmin(1)


def lloyd(x: np.ndarray, centroids: np.ndarray, steps: int) -> np.ndarray:
    for _ in range(steps):
        cluster = nearest(x, centroids)
        centroids = np.stack([x[cluster == i].mean(0) if (cluster == i).any() else c for i, c in enumerate(centroids)])
    return centroids


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def records(tables):
    return duckdb_frame(tables, f"WITH {clean_records_sql()} SELECT * FROM clean ORDER BY conn_id")


def test_new_traffic_is_classified_by_clusters_of_earlier_traffic(spark, tables, records):
    earlier = records.event_ts < records.event_ts.max() - np.timedelta64(7, "D")
    training, new = records[earlier], records[~earlier]
    known = {c: sorted(training[c].unique()) for c in CATEGORICAL_COLUMNS}
    raw = slots(training, known)
    mean, std = raw.mean(0), np.where(raw.min(0) == raw.max(0), 1, raw.std(0))
    x = (raw - mean) / std
    centroids = lloyd(x, x[:20], 5)
    members = {i: Counter(training.label[nearest(x, centroids) == i]) for i in range(20)}
    names = {i: min(c, key=lambda label: (-c[label], label)) for i, c in members.items() if c}
    predicted = [names[sorted(names)[i]] for i in nearest((slots(new, known) - mean) / std, centroids[sorted(names)])]
    got = retraining.train_then_classify(spark, tables, k=20, steps=5).collect()
    assert {(r.label, r.predicted): r.n for r in got} == Counter(zip(new.label, predicted))


def test_a_refreshed_model_starts_from_the_saved_centroids(spark, tables, records):
    saved = duckdb_frame(tables, "SELECT * FROM scaled_model")
    at = {(r.column_name, r.value): np.array(r.centroids) * (r.std or 1) + r.mean for r in saved.itertuples()}
    known = {c: sorted(records[c].unique()) for c in CATEGORICAL_COLUMNS}
    names = [(NUMERIC_COLUMNS[0], ""), *((c, v) for c in CATEGORICAL_COLUMNS for v in known[c]), *((c, "") for c in NUMERIC_COLUMNS[1:])]
    raw = slots(records, known)
    constant = raw.min(0) == raw.max(0)
    mean, std = raw.mean(0), np.where(constant, 1, raw.std(0))
    start = (np.stack([at.get(name, np.zeros(20)) for name in names], 1) - mean) / std
    expected = lloyd((raw - mean) / std * ~constant, start * ~constant, 20)
    got = sorted(retraining.refresh_saved_model(spark, tables).collect())
    assert [(r.dim, r.column_name, r["value"]) for r in got] == [(i, *name) for i, name in enumerate(names)]
    assert np.allclose([r.centroids for r in got], expected.T, atol=1e-6)
    assert np.allclose([r.std for r in got], np.where(constant, 0, std))


def test_the_model_that_separates_labels_better_is_kept(spark, tables, tmp_path):
    rows = {r.model: r for r in retraining.keep_or_replace_model(spark, tables, str(tmp_path / "kept")).collect()}
    kept = min(("saved", "retrained"), key=lambda name: rows[name].entropy)
    assert [name for name, r in rows.items() if r.keep] == [kept] and rows["saved"].n == rows["retrained"].n
    assert set(spark.read.parquet(str(tmp_path / "kept")).columns) == {"dim", "column_name", "value", "mean", "std", "centroids"}


def test_silhouettes_equal_a_comparison_of_all_records(spark, tables, records):
    model = duckdb_frame(tables, "SELECT * FROM scaled_model ORDER BY dim")
    raw = np.stack([(records[r.column_name] == r.value).astype(float) if r.value else records[r.column_name] for r in model.itertuples()], 1)
    x = (raw - model["mean"].to_numpy()) / np.where(model["std"] == 0, 1, model["std"])
    cluster = nearest(x, np.stack(model.centroids, 1))
    away = np.stack([((x - row) ** 2).sum(1) for row in x])
    scores = np.zeros(len(x))
    for i, own in enumerate(cluster):
        sums = np.bincount(cluster, away[i], 20) / np.maximum(np.bincount(cluster, minlength=20) - (np.arange(20) == own), 1)
        others = min(sums[c] for c in set(cluster) if c != own)
        if (cluster == own).sum() > 1:
            scores[i] = (others - sums[own]) / max(others, sums[own])
    got = {r.cluster: (r.n, r.silhouette) for r in scaled_model.cluster_silhouette(spark, tables).collect()}
    assert got == {c: ((cluster == c).sum(), pytest.approx(scores[cluster == c].mean(), abs=1e-6)) for c in set(cluster)}


def test_alike_records_become_one_weighted_vector(spark, tables, records):
    fields = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    expected = {}
    for _, group in records.groupby(fields):
        labels = Counter(group.label)
        expected[group.conn_id.min()] = (len(group), min(labels, key=lambda label: (-labels[label], label)), len(labels))
    got = features.weighted_training_set(spark, tables).collect()
    assert {r.conn_id: (r.weight, r.label, r.n_labels) for r in got} == expected
    weights, x = np.array([r.weight for r in got]), np.array([r.features for r in got])
    assert np.allclose(weights @ x / weights.sum(), 0, atol=1e-9) and np.allclose(weights @ x**2 / weights.sum(), x.any(0))
