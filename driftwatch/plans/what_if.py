"""Jobs that inject synthetic drift into the test set to measure the drift monitor's sensitivity.

None of them writes to the production inference log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.operators import drift
from driftwatch.operators.distances import compute_drift_statistics
from driftwatch.operators.perturbation import perturb
from driftwatch.operators.shifts import min_detectable_shift
from driftwatch.operators.value_counts import (
    unpivot_features,
    replicate_per_key,
    build_profile,
    reference_counts,
    merge_counts,
)
from driftwatch.schema import (
    LABEL,
    MONITORED_FEATURES,
    MONITORED_NUMERIC,
    CATEGORICAL_FEATURES,
)
from driftwatch.sources.inputs import read_input, read_inputs


def perturb_numerics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    noise_factor: float = 0.3,
) -> DataFrame:
    """Add a shift and noise to the test set's numeric features, scaled by their mean and spread."""
    test_df = read_input(spark, data_dir, "features_test")
    perturbed_df = perturb(
        test_df, "row_id", [noise_factor], settings.data.seed, text=()
    )
    return perturbed_df.select("row_id", *MONITORED_NUMERIC, "fnlwgt", LABEL)


def perturb_categoricals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    noise_factor: float = 0.3,
) -> DataFrame:
    """Set all categorical features to atypical values in an exact random fraction of test rows."""
    test_df = read_input(spark, data_dir, "features_test")
    perturbed_df = perturb(
        test_df, "row_id", [noise_factor], settings.data.seed, numeric=()
    )
    return perturbed_df.select("row_id", "replaced", *CATEGORICAL_FEATURES)


def drift_sensitivity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    noise_factors: Sequence[float] = (0.0, 0.1, 0.3, 0.5, 1.0),
) -> DataFrame:
    """Compute drift at each noise factor to show how much perturbation triggers the monitor."""
    reference_df, test_df = read_inputs(
        spark, data_dir, "reference_snapshot", "features_test"
    ).values()
    perturbed_df = perturb(test_df, "row_id", noise_factors, settings.data.seed)
    reference_counts_df = reference_counts(reference_df, MONITORED_FEATURES)
    profile = merge_counts(
        replicate_per_key(
            reference_counts_df, "noise_factor", set(noise_factors), "double"
        ),
        unpivot_features(perturbed_df, MONITORED_FEATURES, ["noise_factor"]),
        ["noise_factor"],
    )
    results_df = drift.with_drift_results(
        compute_drift_statistics(profile, ["noise_factor"])
    )
    return drift.with_drift_score(results_df, "noise_factor").selectExpr(
        "noise_factor", "feature", "result AS distance", "drifted", "drift_score"
    )


def drift_detection_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest upward integer shift of each numeric feature that is flagged as drift."""
    reference_df, test_df = read_inputs(
        spark, data_dir, "reference_snapshot", "features_test"
    ).values()
    return min_detectable_shift(build_profile(reference_df, test_df, MONITORED_NUMERIC))
