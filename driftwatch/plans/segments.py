"""Drift detection per population segment, by default per education level.

Most segments have small reference samples, for which significance tests replace distance metrics.
A segment is included only if it has rows in both the reference data and the recent inferences.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.operators import drift
from driftwatch.operators.distances import compute_drift_statistics
from driftwatch.operators.value_counts import unpivot_features, merge_counts
from driftwatch.plans.monitoring import read_reference_and_window
from driftwatch.schema import MONITORED_FEATURES, MONITORED_NUMERIC

_KEY_COLUMNS = ("segment", "feature")
_SAMPLE_SIZE_COLUMNS = ("reference_values", "current_values")
_TEST_RESULT_COLUMNS = ("p_value", f"p_value < {drift.SIGNIFICANCE}D AS drifted")


def drift_test_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select a drift test per segment and feature by type, cardinality and reference size."""
    results_df = drift.with_drift_results(
        _compute_segment_statistics(spark, data_dir, settings), small_sample_tests=True
    )
    return results_df.select(
        *_KEY_COLUMNS,
        *_SAMPLE_SIZE_COLUMNS,
        "distinct_values",
        "test_name",
        "threshold",
    )


def drift_ks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on each numeric feature, per segment."""
    stats_df = _compute_segment_statistics(spark, data_dir, settings, MONITORED_NUMERIC)
    results_df = stats_df.filter(drift.HAS_BOTH_SIDES).withColumn(
        "p_value", drift.ks_p_value()
    )
    return results_df.selectExpr(
        *_KEY_COLUMNS,
        *_SAMPLE_SIZE_COLUMNS,
        "ks_statistic AS statistic",
        *_TEST_RESULT_COLUMNS,
    )


def drift_chi_square(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the chi-square test on categorical and low-cardinality features, per segment."""
    is_applicable = (
        f"{drift.HAS_BOTH_SIDES} AND distinct_values > 2 AND NOT {drift.IS_CONTINUOUS}"
    )
    stats_df = _compute_segment_statistics(spark, data_dir, settings).filter(
        is_applicable
    )
    return stats_df.withColumn("p_value", drift.chi_square_p_value()).selectExpr(
        *_KEY_COLUMNS,
        "chi_square AS statistic",
        "distinct_values - 1 AS degrees",
        "unseen_rows",
        *_TEST_RESULT_COLUMNS,
    )


def drift_proportion_z(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the two-proportion z-test on constant and binary features, per segment."""
    is_applicable = f"{drift.HAS_BOTH_SIDES} AND distinct_values <= 2"
    stats_df = drift.with_proportions(
        _compute_segment_statistics(spark, data_dir, settings).filter(is_applicable)
    )
    return stats_df.withColumn("p_value", drift.z_p_value()).selectExpr(
        *_KEY_COLUMNS,
        "reference_share",
        "current_share",
        "z_statistic AS statistic",
        *_TEST_RESULT_COLUMNS,
    )


def drift_segment_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the applicable test per segment and feature, and compute each segment's drift score."""
    results_df = drift.with_drift_results(
        _compute_segment_statistics(spark, data_dir, settings), small_sample_tests=True
    )
    return drift.with_drift_score(results_df, "segment").select(
        *_KEY_COLUMNS,
        "test_name",
        "result",
        "drifted",
        F.col("drift_score").alias("segment_score"),
        (F.col("drift_score") > settings.monitoring.drift_threshold).alias(
            "segment_drifted"
        ),
    )


def _compute_segment_statistics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    features: Sequence[str] = MONITORED_FEATURES,
) -> DataFrame:
    segment_col = settings.monitoring.segment_by
    feature_cols = [name for name in features if name != segment_col]
    unpivoted_dfs = (
        unpivot_features(
            df.dropna(subset=segment_col).withColumn("segment", F.col(segment_col)),
            feature_cols,
            ["segment"],
        )
        for df in read_reference_and_window(spark, data_dir, settings)
    )
    stats_df = compute_drift_statistics(
        merge_counts(*unpivoted_dfs, ["segment"]), ["segment"]
    )
    return stats_df.filter("reference_rows > 0 AND current_rows > 0")
