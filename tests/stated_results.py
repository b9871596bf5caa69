"""Maps each job whose output can be expressed exactly in SQL to its reference query."""

from driftwatch.plans import (
    audits,
    audits_sql,
    diagnosis,
    diagnosis_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    operations,
    operations_sql,
    profiles,
    profiles_sql,
    promotion,
    promotion_sql,
    requests,
    requests_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
    validation,
    validation_sql,
)
from driftwatch.streaming import (
    inference_log,
    inference_log_sql,
    monitors,
    monitors_sql,
    serving,
    serving_sql,
    traffic,
    traffic_sql,
)

BATCH_JOBS = {
    ingestion.ingest_census: ingestion_sql.RAW_RECORDS_SQL,
    ingestion.check_source_headers: ingestion_sql.HEADER_REPORT_SQL,
    ingestion.clean_source_features: ingestion_sql.CLEANED_SOURCE_SQL,
    validation.validate_raw_table: validation_sql.VALIDATION_REPORT_SQL,
    validation.validate_batches: validation_sql.BATCH_VALIDATION_SQL,
    validation.quarantine_rows: validation_sql.INVALID_RECORDS_SQL,
    validation.unexpected_values: validation_sql.OFFENDING_VALUES_SQL,
    features.init_feature_store: features_sql.STORE_LISTING_SQL,
    features.append_feature_table: features_sql.APPENDED_TRAINING_TABLE_SQL,
    features.read_inference_window: features_sql.INFERENCE_WINDOW_SQL,
    features.clip_features: features_sql.CLIPPED_FEATURES_SQL,
    profiles.class_distribution: profiles_sql.CLASS_SHARES_SQL,
    profiles.column_moments: profiles_sql.SUMMARY_STATS_SQL,
    profiles.category_dictionary: profiles_sql.CATEGORY_CODES_SQL,
    profiles.encode_test_features: profiles_sql.ENCODED_TEST_TABLE_SQL,
    profiles.category_code_skew: profiles_sql.ENCODING_SKEW_SQL,
    profiles.unseen_categories: profiles_sql.UNSEEN_CATEGORIES_SQL,
    evaluation.evaluate_challenger: evaluation_sql.EVALUATION_RECORD_SQL,
    evaluation.evaluate_by_segment: evaluation_sql.SEGMENT_AUCS_SQL,
    evaluation.logloss_by_round: evaluation_sql.LOSS_AFTER_EACH_TREE_SQL,
    evaluation.holdout_auc: evaluation_sql.HOLDOUT_AUC_SQL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX_SQL,
    evaluation.promotion_replay: evaluation_sql.GATE_REPLAY_SQL,
    promotion.model_info: promotion_sql.LOADABLE_VERSIONS_SQL,
    promotion.register_challengers: promotion_sql.STAGES_AFTER_STAGING_SQL,
    promotion.promote_challengers: promotion_sql.STAGES_AFTER_PROMOTION_SQL,
    scoring.score_raw_records: scoring_sql.RAW_RECORD_SCORES_SQL,
    scoring.score_batch_to_log: scoring_sql.LOGGED_BATCH_SQL,
    scoring.replay_challenger: scoring_sql.DAILY_REPLAY_SQL,
    requests.validate_requests: requests_sql.REQUEST_VALIDATION_SQL,
    requests.request_default_usage: requests_sql.DEFAULT_USAGE_SQL,
    monitoring.drift_check: monitoring_sql.DRIFT_DECISION_SQL,
    monitoring.drift_column_report: monitoring_sql.FEATURE_DRIFT_SQL,
    monitoring.drift_history: monitoring_sql.DAILY_DISTANCES_SQL,
    monitoring.drift_episodes: monitoring_sql.EPISODES_SQL,
    diagnosis.drift_value_profile: diagnosis_sql.VALUE_PROFILE_SQL,
    diagnosis.drift_top_values: diagnosis_sql.LARGEST_SHARE_CHANGES_SQL,
    diagnosis.drift_by_caller: diagnosis_sql.CALLER_SCORES_SQL,
    diagnosis.drift_by_batch: diagnosis_sql.BATCH_SCORES_SQL,
    diagnosis.drift_production_only: diagnosis_sql.SCOPE_DISTANCES_SQL,
    diagnosis.prediction_drift: diagnosis_sql.SCORE_DISTANCES_SQL,
    diagnosis.train_test_drift: diagnosis_sql.SPLIT_DISTANCES_SQL,
    segments.drift_test_selection: segments_sql.CHOSEN_TESTS_SQL,
    segments.drift_ks: segments_sql.KS_TESTS_SQL,
    segments.drift_chi_square: segments_sql.CHI_SQUARE_TESTS_SQL,
    segments.drift_proportion_z: segments_sql.PROPORTION_TESTS_SQL,
    segments.drift_segment_report: segments_sql.SEGMENT_DRIFT_SQL,
    audits.shadow_divergence: audits_sql.DIVERGENCE_BY_VERSIONS_SQL,
    audits.shadow_divergence_running: audits_sql.RUNNING_DIVERGENCE_SQL,
    audits.lost_inference_logs: audits_sql.MISSING_LOG_ROWS_SQL,
    audits.served_version_audit: audits_sql.SERVED_VERSIONS_SQL,
    operations.dashboard_snapshot: operations_sql.DASHBOARD_PANELS_SQL,
    operations.request_counts: operations_sql.REQUEST_COUNTS_SQL,
    operations.prediction_distribution: operations_sql.DAILY_PREDICTIONS_SQL,
    operations.latency_histogram: operations_sql.LATENCY_BUCKETS_SQL,
    operations.scraped_request_rate: operations_sql.COUNTER_RATES_SQL,
    operations.scraped_latency_p95: operations_sql.FLEET_PERCENTILE_SQL,
    operations.scraped_counter_totals: operations_sql.COUNTER_TOTALS_SQL,
    operations.gauge_last_readings: operations_sql.LATEST_GAUGES_SQL,
}

STREAM_JOBS = {
    serving.serve_predictions_stream: serving_sql.RESPONSES_SQL,
    serving.serve_shadow_stream: serving_sql.SHADOW_COMPARISONS_SQL,
    serving.serving_metrics_stream: serving_sql.SERVING_COUNTERS_SQL,
    inference_log.inference_log_stream: inference_log_sql.DAILY_LOG_COUNTS_SQL,
    inference_log.dedup_inference_stream: inference_log_sql.FIRST_WRITES_SQL,
    inference_log.shadow_divergence_stream: inference_log_sql.HOURLY_DIVERGENCE_SQL,
    monitors.validate_inference_stream: monitors_sql.DAILY_FEATURE_CHECKS_SQL,
    monitors.registry_upsert_stream: monitors_sql.CURRENT_STAGES_SQL,
    monitors.drift_monitor_stream: monitors_sql.DAILY_DRIFT_SCORES_SQL,
    traffic.request_rate_stream: traffic_sql.REQUEST_RATES_SQL,
    traffic.latency_p95_stream: traffic_sql.WINDOW_PERCENTILES_SQL,
}
