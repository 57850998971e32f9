"""Every job whose result is stated in SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from clusterscope.plans import exports, features, profiling, records, saved_model, scaled_model
from tests.oracle import duckdb_frame, mismatches

CASES = [
    ("model_centroid_listing", saved_model.model_centroid_listing, saved_model.MODEL_CENTROID_LISTING_SQL),
    ("cluster_assign", saved_model.cluster_assign, saved_model.CLUSTER_ASSIGNMENT_SQL),
    ("centroid_distance", saved_model.centroid_distance, saved_model.CENTROID_DISTANCE_SQL),
    ("distance_preview", saved_model.distance_preview, saved_model.DISTANCE_PREVIEW_SQL),
    ("cluster_label_counts", saved_model.cluster_label_counts, saved_model.CLUSTER_LABEL_COUNTS_SQL),
    ("mean_distance_score", saved_model.mean_distance_score, saved_model.MEAN_DISTANCE_SCORE_SQL),
    ("entropy_score", saved_model.entropy_score, saved_model.ENTROPY_SCORE_SQL),
    ("contingency_report_lines", saved_model.contingency_report_lines, saved_model.CONTINGENCY_REPORT_SQL),
    ("cluster_profile", saved_model.cluster_profile, saved_model.CLUSTER_PROFILE_SQL),
    ("label_cluster_spread", saved_model.label_cluster_spread, saved_model.LABEL_CLUSTER_SPREAD_SQL),
    ("distance_outliers", saved_model.distance_outliers, saved_model.DISTANCE_OUTLIERS_SQL),
    ("top_distance_outliers", saved_model.top_distance_outliers, saved_model.TOP_DISTANCE_OUTLIERS_SQL),
    ("anomaly_incidents", saved_model.anomaly_incidents, saved_model.ANOMALY_INCIDENTS_SQL),
    ("score_new_records", scaled_model.score_new_records, scaled_model.SCORE_NEW_RECORDS_SQL),
    ("explain_outliers", scaled_model.explain_outliers, scaled_model.EXPLAIN_OUTLIERS_SQL),
    ("model_drift_daily", scaled_model.model_drift_daily, scaled_model.MODEL_DRIFT_DAILY_SQL),
    ("numeric_features", features.numeric_features, features.NUMERIC_FEATURES_SQL),
    ("category_dictionary", features.category_dictionary, features.CATEGORY_DICTIONARY_SQL),
    ("category_cardinality", features.category_cardinality, features.CATEGORY_CARDINALITY_SQL),
    ("one_hot_blocks", features.one_hot_blocks, features.ONE_HOT_BLOCKS_SQL),
    ("mixed_features", features.mixed_features, features.MIXED_FEATURES_SQL),
    ("feature_stats", features.feature_stats, features.FEATURE_STATS_SQL),
    ("standardize_features", features.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    ("standardize_numeric_features", features.standardize_numeric_features,
     features.STANDARDIZE_NUMERIC_FEATURES_SQL),
    ("encode_with_saved_dictionary", features.encode_with_saved_dictionary,
     features.ENCODE_WITH_SAVED_DICTIONARY_SQL),
    ("unseen_categories", features.unseen_categories, features.UNSEEN_CATEGORIES_SQL),
    ("label_counts", profiling.label_counts, profiling.LABEL_COUNTS_SQL),
    ("per_label_feature_means", profiling.per_label_feature_means, profiling.PER_LABEL_FEATURE_MEANS_SQL),
    ("sensor_label_entropy", profiling.sensor_label_entropy, profiling.SENSOR_LABEL_ENTROPY_SQL),
    ("service_label_counts", profiling.service_label_counts, profiling.SERVICE_LABEL_COUNTS_SQL),
    ("clean_records_build", records.clean_records_build, records.CLEAN_RECORDS_BUILD_SQL),
    ("duplicate_report", records.duplicate_report, records.DUPLICATE_REPORT_SQL),
    ("late_arrival_daily", records.late_arrival_daily, records.LATE_ARRIVAL_DAILY_SQL),
    ("records_upsert", records.records_upsert, records.RECORDS_UPSERT_SQL),
    ("record_quarantine", records.record_quarantine, records.RECORD_QUARANTINE_SQL),
    ("late_arrivals", records.late_arrivals, records.LATE_ARRIVALS_SQL),
    ("export_rejects", exports.export_rejects, exports.EXPORT_REJECTS_SQL),
    ("feed_ingest", exports.feed_ingest, exports.FEED_INGEST_SQL),
    ("feed_quarantine", exports.feed_quarantine, exports.FEED_QUARANTINE_SQL),
    ("feed_file_summary", exports.feed_file_summary, exports.FEED_FILE_SUMMARY_SQL),
    ("export_parse", exports.export_parse, exports.EXPORT_PARSE_SQL),
    ("cluster_count", exports.cluster_count, exports.CLUSTER_COUNT_SQL),
    ("project_clusters_3d", exports.project_clusters_3d, exports.PROJECT_CLUSTERS_3D_SQL),
    ("records_projection_3d", exports.records_projection_3d, exports.RECORDS_PROJECTION_3D_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_its_sql(spark, data_dir, scale, name, query, sql):
    tables = str(data_dir / scale)
    got = query(spark, tables).toPandas()
    expected = duckdb_frame(tables, sql)
    assert mismatches(got, expected) == []
