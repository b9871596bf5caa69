"""Jobs that diagnose drift: shifted feature values, their sources, and prediction score drift."""

from pyspark.sql import DataFrame, SparkSession

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.functions.labels import is_shadow
from driftwatch.functions.times import to_event_date
from driftwatch.operators import drift, histograms
from driftwatch.operators.cleaning import clean_features
from driftwatch.operators.distances import compute_drift_statistics
from driftwatch.operators.inferences import deduplicate_inferences
from driftwatch.operators.profiling import union_tables
from driftwatch.operators.score_drift import score_drift
from driftwatch.operators.value_counts import (
    unpivot_features,
    replicate_per_key,
    largest_share_changes,
    build_profile,
    reference_counts,
    merge_counts,
    value_shares,
)
from driftwatch.plans.monitoring import read_reference_and_window
from driftwatch.schema import (
    FEATURES,
    LABEL,
    MONITORED_FEATURES,
    MONITORED_NUMERIC,
    CATEGORICAL_FEATURES,
)
from driftwatch.sources.inputs import read_input, read_inputs


def drift_value_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each monitored feature's values in the reference and in recent inferences."""
    profile = build_profile(
        *read_reference_and_window(spark, data_dir, settings), MONITORED_FEATURES
    )
    return value_shares(profile).selectExpr(
        "feature",
        "coalesce(text, string(bigint(number))) AS feature_value",
        "in_reference AS reference_count",
        "in_current AS current_count",
        "reference_share",
        "current_share",
    )


def drift_top_values(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 5,
) -> DataFrame:
    """List each categorical feature's values with the largest share change from the reference."""
    profile = build_profile(
        *read_reference_and_window(spark, data_dir, settings), CATEGORICAL_FEATURES
    )
    return largest_share_changes(profile, count)


def drift_by_caller(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score drift separately for each calling application to identify its source."""
    reference, recent_inferences = read_reference_and_window(spark, data_dir, settings)
    threshold = settings.monitoring.drift_threshold
    return drift.score_drift_by_group(
        reference, recent_inferences, MONITORED_FEATURES, "caller_id", threshold
    )


def drift_by_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean each ingested batch as in training and score its drift from the reference snapshot.

    A batch can pass every validation rule and still differ from the training distribution.
    """
    reference, raw = read_inputs(
        spark, data_dir, "reference_snapshot", "census_raw"
    ).values()
    cleaned = clean_features(raw)
    threshold = settings.monitoring.drift_threshold
    return drift.score_drift_by_group(
        reference, cleaned, MONITORED_FEATURES, "batch_id", threshold
    )


def drift_production_only(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure drift over deduplicated production inferences alongside drift over all rows."""
    reference, recent_inferences = read_reference_and_window(spark, data_dir, settings)
    scopes = {
        "all": recent_inferences,
        "production": deduplicate_inferences(recent_inferences.filter(~is_shadow())),
    }
    profile = merge_counts(
        replicate_per_key(
            reference_counts(reference, MONITORED_FEATURES),
            "scope_name",
            scopes,
            "string",
        ),
        unpivot_features(
            union_tables(scopes, "scope_name"), MONITORED_FEATURES, ["scope_name"]
        ),
        ["scope_name"],
    )
    drift_results = drift.with_drift_results(
        compute_drift_statistics(profile, ["scope_name"])
    )
    return drift.with_drift_score(drift_results, "scope_name").selectExpr(
        "scope_name",
        "feature",
        "current_rows",
        "result AS distance",
        "drifted",
        "drift_score",
    )


def drift_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily drift against the full training table using fixed-size histograms."""
    train, inferences = read_inputs(
        spark, data_dir, "features_train", "inference_log"
    ).values()
    edges = histograms.bin_edges(train, MONITORED_NUMERIC)
    dated_inferences = inferences.withColumn("event_date", to_event_date("logged_at"))
    estimates = histograms.estimate_ks(
        histograms.histograms(train, edges),
        histograms.histograms(dated_inferences, edges, ["event_date"]),
        ["event_date"],
    )
    return estimates.withColumnRenamed("baseline_values", "train_values")


def prediction_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect score drift per model version by comparing each day with the preceding days."""
    inferences = read_input(spark, data_dir, "inference_log")
    return score_drift(inferences, settings.monitoring.window_days)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the training and test tables have the same feature and label distributions."""
    train, test = read_inputs(
        spark, data_dir, "features_train", "features_test"
    ).values()
    return drift.with_drift_results(
        compute_drift_statistics(build_profile(train, test, (*FEATURES, LABEL)))
    ).selectExpr(
        "feature AS column_name",
        "test_name",
        "distinct_values",
        "result AS distance",
        f"IF({drift.IS_CONTINUOUS}, ks_statistic, NULL) AS ks_statistic",
        "drifted",
    )
