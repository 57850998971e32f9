"""Hand-computed cases for the operators, on small tables built by the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterscope.functions.vectors import nearest_centroid
from clusterscope.operators import features as feat
from clusterscope.operators import lloyd, records, scoring
from clusterscope.operators.assign import Centroids, assign_to_centroids
from clusterscope.operators.projection import normalise_rows, project
from clusterscope.operators.quantiles import value_at_rank

SIX_POINTS = [(1, [0.0, 0.0], "a"), (2, [0.0, 2.0], "a"), (3, [2.0, 0.0], "a"),
              (4, [2.0, 2.0], "b"), (5, [10.0, 10.0], "b"), (6, [10.0, 12.0], "b")]


@pytest.fixture()
def six(spark):
    return spark.createDataFrame(SIX_POINTS, "id long, features array<double>, label string")


def test_population_scaling_of_three_rows(spark):
    df = spark.createDataFrame([([1.0, 7.0],), ([2.0, 7.0],), ([3.0, 7.0],)], "features array<double>")
    stats = {r["dim"]: r for r in feat.feature_stats(df).collect()}
    assert stats[0]["sum"] == 6 and stats[0]["sum_sq"] == 14 and stats[1]["sum_sq"] == 147
    assert stats[0]["std"] == pytest.approx(0.816497, abs=1e-6)
    assert stats[1]["std"] == 0.0
    scaled = sorted(r["features"] for r in feat.standardize(df).collect())
    assert scaled[0] == pytest.approx([-1.224745, 0.0], abs=1e-6)
    assert scaled[1] == pytest.approx([0.0, 0.0], abs=1e-12)
    assert scaled[2] == pytest.approx([1.224745, 0.0], abs=1e-6)


def test_statistics_do_not_depend_on_partitioning(spark):
    values = [([0.1 * (i % 7) + i,],) for i in range(200)]
    df = spark.createDataFrame(values, "features array<double>")
    one = feat.feature_stats(df.coalesce(1)).first()
    many = feat.feature_stats(df.repartition(7)).first()
    assert one["std"] == pytest.approx(many["std"], rel=1e-12)
    assert one["sum_sq"] == pytest.approx(many["sum_sq"], rel=1e-12)


def test_small_deviation_and_constant_column(spark):
    df = spark.createDataFrame([([0.1, 0.1],), ([0.2, 0.1],), ([0.3, 0.1],)], "features array<double>")
    stats = {r["dim"]: r["std"] for r in feat.feature_stats(df).collect()}
    assert stats[0] == pytest.approx(0.081650, abs=1e-6)
    assert stats[1] == 0.0
    assert all(r["features"][1] == 0.0 for r in feat.standardize(df).collect())


def test_six_points_two_clusters(spark, six):
    cents = Centroids([0, 1], [[1.0, 1.0], [10.0, 11.0]])
    ev = lloyd.evaluate(six, cents, label_col="label")
    assert ev.cost == pytest.approx(10.0)
    assert ev.mean_distance == pytest.approx(1.276142, abs=1e-6)
    assert ev.entropy() == pytest.approx(0.374890, abs=1e-6)
    assert ev.contingency == {(0, "a"): 3, (0, "b"): 1, (1, "b"): 2}
    # One Lloyd step from the two centroids leaves them in place.
    trace = lloyd.refine(six, cents, 1)
    assert trace.moves == [0.0]


def test_expression_and_batch_assignment_agree(spark, six):
    cents = Centroids([0, 1], [[1.0, 1.0], [10.0, 11.0]])
    by_expr = {r["id"]: (r["cluster"], r["distance"]) for r in assign_to_centroids(six, cents).collect()}
    by_batch = {r["id"]: (r["cluster"], r["distance"]) for r in lloyd.assign_batches(six, cents).collect()}
    assert by_expr.keys() == by_batch.keys()
    for key, (c, d) in by_expr.items():
        assert by_batch[key][0] == c and by_batch[key][1] == pytest.approx(d)
    assert sorted(round(d, 6) for _, d in by_expr.values()) == [1.0, 1.0] + [round(math.sqrt(2), 6)] * 4


def test_ties_go_to_the_lowest_cluster(spark):
    df = spark.createDataFrame([([1.0],)], "features array<double>")
    cents = Centroids([0, 1], [[0.0], [2.0]])
    row = assign_to_centroids(df, cents).first()
    assert (row["cluster"], row["distance"]) == (0, 1.0)
    dup = Centroids([4, 9], [[5.0], [5.0]])
    assert assign_to_centroids(df, dup).first()["cluster"] == 4
    assert lloyd.assign_batches(df, dup).first()["cluster"] == 4
    struct = df.select(nearest_centroid([F.col("features")[0]], [[2.0], [0.0]]).alias("n")).first()["n"]
    assert struct["cluster"] == 0 and struct["d2"] == 1.0


def test_large_models_fall_back_to_batch_assignment(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    cents = rng.normal(size=(400, 40))
    pts = rng.normal(size=(50, 40))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "id long, features array<double>")
    got = {r["id"]: r["cluster"] for r in assign_to_centroids(df, Centroids(list(range(400)), cents.tolist())).collect()}
    want = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert [got[i] for i in range(50)] == want.tolist()


def test_entropy_is_zero_for_pure_clusters(spark):
    counts = spark.createDataFrame([(0, "a", 5), (1, "b", 3)], "cluster int, label string, n long")
    assert scoring.conditional_entropy(counts).first()["entropy"] == 0.0


def test_contingency_report_line_layout(spark):
    counts = spark.createDataFrame([(0, "normal.", 97278)], "cluster int, label string, n long")
    line = scoring.contingency_report(counts).first()["line"]
    assert line == "0" + " " * 11 + "normal." + " " * 3 + "97278"


def test_projection_normalises_rows(spark):
    basis = normalise_rows([(3.0, 4.0, 0.0), (0.0, 0.0, 2.0)])
    assert basis.rows == [(0.6, 0.8, 0.0), (0.0, 0.0, 1.0)]
    df = spark.createDataFrame([(10.0, 5.0)], "a double, b double")
    row = df.select(*project([F.col("a"), F.col("b")], basis)).first()
    assert (row["x"], row["y"], row["z"]) == pytest.approx((6.0, 8.0, 5.0))


def test_mixed_vector_of_the_two_documented_records(spark):
    # Two records in the 42-field layout (only the fields used here).
    df = spark.createDataFrame(
        [(1.0, "tcp", "smtp", "SF", 950.0, 493.0), (0.0, "icmp", "ecr_i", "SF", 1032.0, 0.0)],
        "duration double, protocol_type string, service string, flag string, src_bytes double, dst_bytes double")
    dictionary = {"protocol_type": ["icmp", "tcp"], "service": ["ecr_i", "smtp"], "flag": ["SF"]}
    vec = feat.mixed_vector(dictionary, ["duration", "src_bytes", "dst_bytes"])
    rows = [r[0] for r in df.select(vec).collect()]
    assert rows[0] == [1.0, 0.0, 1.0, 0.0, 1.0, 1.0, 950.0, 493.0]
    assert rows[1] == [0.0, 1.0, 0.0, 1.0, 0.0, 1.0, 1032.0, 0.0]
    unseen = df.select(feat.unseen_flag(F.col("service"), ["smtp"]).alias("u")).collect()
    assert [r["u"] for r in unseen] == [0, 1]


def test_first_delivery_and_reasons(spark):
    rows = [
        (1, "2026-03-02 00:00:02", "s", "l.", 1.0),
        (1, "2026-03-02 00:00:01", "s", "l.", 1.0),
        (2, "2026-03-02 00:00:01", None, "l.", 1.0),
        (3, "2026-03-02 00:00:01", "s", "l.", None),
        (4, "2026-03-02 00:00:01", "s", "l.", float("nan")),
        (5, "2026-03-02 00:00:01", "s", "l.", float("inf")),
    ]
    df = spark.createDataFrame(rows, "conn_id long, ingest_ts string, service string, label string, duration double") \
        .withColumn("ingest_ts", F.to_timestamp("ingest_ts"))
    reason = records.invalid_reason(["duration"])
    firsts = records.first_deliveries(df).withColumn("reason", reason)
    got = {r["conn_id"]: (str(r["ingest_ts"]), r["reason"]) for r in firsts.collect()}
    assert got[1] == ("2026-03-02 00:00:01", None)
    assert [got[i][1] for i in (2, 3, 4, 5)] == ["null_text", "null_number", "not_finite", "not_finite"]


def test_first_delivery_with_a_hot_key(spark):
    hot = [(7, i) for i in range(3000)] + [(i, 0) for i in range(100)]
    df = spark.createDataFrame(hot, "conn_id long, ingest_ts long").repartition(6)
    firsts = {r["conn_id"]: r["ingest_ts"] for r in records.first_deliveries(df).collect()}
    assert len(firsts) == 100 and firsts[7] == 0


def test_value_at_rank_matches_sorting(spark):
    values = [float((i * 7919) % 1000) / 7 for i in range(5000)] + [3.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "d double")
    ordered = sorted(values)
    for rank in (1, 2500, 4950, 5500):
        assert value_at_rank(df, "d", rank, collect_limit=100) == ordered[rank - 1]


def test_signed_zeros_are_one_payload(spark):
    from clusterscope.operators.records import duplicate_report

    rows = spark.createDataFrame([(1, 0.0, 1), (1, -0.0, 2)], "conn_id long, x double, t int")
    rows = rows.selectExpr("conn_id", "x", "timestamp_seconds(t) AS ingest_ts")
    assert duplicate_report(rows).first().same_payload


def test_many_fits_keep_no_sums_of_past_steps(spark, six):
    cents = Centroids([0, 1], [[1.0, 1.0], [10.0, 10.0]])
    trace = lloyd.refine(six, cents, 3, final_evaluation=False)
    assert trace.final.vectors == [[1.0, 1.0], [10.0, 11.0]]
    assert len(trace.evaluations) == 3 and not any(ev.sums for ev in trace.evaluations)


def test_packed_vectors_are_small_and_give_their_rows_back(spark):
    slots = F.array(*[(F.col("id") % 100 == i).cast("double") for i in range(100)])
    df = spark.range(5000).select("id", F.when(F.col("id") > 9, "x").alias("label"), slots.alias("features"))
    blocks = lloyd.packed(df)
    assert blocks.agg(F.sum(F.octet_length("features"))).first()[0] < 5000 * 100 * 8 / 20
    assert sorted(lloyd.unpacked(blocks).select(*df.columns).collect()) == sorted(df.collect())
    assert [r.id for r in lloyd.unpacked(blocks, lambda i: i == 4321).collect()] == [4321]
    assert lloyd.initial_centroids(blocks, 3, "id") == lloyd.initial_centroids(df, 3, "id")


def test_nearest_centroids_far_from_the_origin_are_exact():
    # Made-up points whose squared lengths swallow the differences between their distances.
    rng = np.random.default_rng(1)
    x, cents = 1e9 + rng.integers(0, 4, (500, 5)), 1e9 + rng.integers(0, 4, (40, 5))
    d2 = ((x[:, None] - cents) ** 2).sum(2)
    arg, best = lloyd.nearest_kernel()(cents)(x)
    assert (arg == d2.argmin(1)).all() and (best == d2.min(1)).all()


def test_near_vectors_share_a_block_and_far_centroids_are_ruled_out_exactly(spark):
    rng = np.random.default_rng(3)
    groups = rng.integers(0, 8, 20_000)
    x = groups[:, None] * 100.0 + rng.integers(0, 5, (20_000, 3))
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, features array<double>").coalesce(1)
    read = lloyd.block_reader()
    blocks = [read(r.features) for r in lloyd.packed(df).collect()]
    assert sum(map(len, blocks)) == len(x)
    assert np.mean([len(np.unique(b[:, 0] // 100)) for b in blocks]) < 4
    # Whole numbers, so that distances are exact and many are equal; some centroids occur twice.
    cents = np.concatenate([x[:40], x[:5], x[40:60] + 1])
    nearest = lloyd.nearest_kernel()(cents)
    for block in map(np.ascontiguousarray, blocks):
        d2 = ((block[:, None] - cents) ** 2).sum(2)
        arg, best = nearest(block)
        assert (arg == d2.argmin(1)).all() and (best == d2.min(1)).all()


def test_vectors_are_stored_at_once_under_the_setting_for_wide_rows(spark, monkeypatch):
    from clusterscope.session import WIDE_ROW_FIELDS

    def stored():
        return {info.id() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo() if info.numCachedPartitions()}

    seen, pack, before = [], lloyd.packed, stored()

    def watched(*args):
        seen.append(int(spark.conf.get("spark.sql.codegen.maxFields")))
        return pack(*args)

    monkeypatch.setattr(lloyd, "packed", watched)
    vectors = lloyd.persisted_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (2, [2.0, 3.0])], "id long, features array<double>"))
    assert seen == [WIDE_ROW_FIELDS]
    assert stored() - before
    vectors.unpersist()
