"""Statistical test selection and drift detection at the feature and table level."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions import tails
from driftwatch.operators.distances import (
    compute_drift_statistics,
    compute_group_distances,
)
from driftwatch.operators.value_counts import (
    count_values,
    unpivot_features,
    replicate_per_key,
    expand_to_check_windows,
    merge_counts,
)

WASSERSTEIN = "wasserstein"
JENSEN_SHANNON = "jensen_shannon"
KS, CHI_SQUARE, Z = "ks", "chi_square", "z"

DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE = 0.05

# A numeric feature with at most this many distinct values is treated as categorical.
MAX_DISCRETE_VALUES = 5
# With more reference values than this, a significance test would flag changes too small to matter.
SMALL_SAMPLE_SIZE = 1000

IS_CONTINUOUS = f"distinct_numbers > {MAX_DISCRETE_VALUES}"
HAS_BOTH_SIDES = "reference_values > 0 AND current_values > 0"

SUMMARY_SCHEMA = (
    "drift_score double, drift_detected boolean, drifted_columns int, total_columns int, "
    "drift_threshold double, current_rows bigint, reference_rows bigint, features array<struct<"
    "feature string, test_name string, result double, threshold double, drifted boolean, "
    "current_values bigint>>"
)


def ks_p_value() -> Column:
    """Return the Kolmogorov-Smirnov p-value, with Stephens' finite-sample correction."""
    n = F.col("reference_values").cast("double")
    m = F.col("current_values")
    sqrt_effective_n = F.sqrt(n * m / (n + m))
    scaled_statistic = (sqrt_effective_n + 0.12 + 0.11 / sqrt_effective_n) * F.col(
        "ks_statistic"
    )
    return tails.zero_negligible_p_value(tails.kolmogorov_tail(scaled_statistic))


def chi_square_p_value() -> Column:
    """Return the goodness-of-fit p-value, or 0 if any value is missing from the reference."""
    p_value = tails.chi_square_tail(F.col("chi_square"), F.col("distinct_values") - 1)
    return F.when(F.col("unseen_rows") > 0, 0.0).otherwise(
        tails.zero_negligible_p_value(p_value)
    )


def with_proportions(statistics: DataFrame) -> DataFrame:
    """Add each sample's proportion of values above the overall minimum, and the `z_statistic`."""
    pooled = "try_divide(lowest.r + lowest.c, reference_values + current_values)"
    std_err = f"""sqrt({pooled} * (1 - {pooled})
        * (try_divide(1, reference_values) + try_divide(1, current_values)))"""
    return statistics.selectExpr(
        "*",
        "try_divide(reference_values - lowest.r, reference_values) AS reference_share",
        "try_divide(current_values - lowest.c, current_values) AS current_share",
    ).selectExpr(
        "*",
        f"coalesce(try_divide(reference_share - current_share, {std_err}), 0) AS z_statistic",
    )


def z_p_value() -> Column:
    """Return the p-value of the two-proportion z-test."""
    return tails.zero_negligible_p_value(
        tails.normal_two_sided_p_value(F.col("z_statistic"))
    )


def with_drift_results(
    statistics: DataFrame, small_sample_tests: bool = False
) -> DataFrame:
    """Add `test_name`, `threshold`, `result` and `drifted` to each feature's statistics.

    The result is a distance, which indicates drift at or above the threshold. With
    `small_sample_tests`, a small reference uses a p-value instead, which indicates drift below the
    threshold. Drift is never flagged if either sample is empty.
    """
    test_name = f"IF({IS_CONTINUOUS}, '{WASSERSTEIN}', '{JENSEN_SHANNON}')"
    results = {WASSERSTEIN: F.col(WASSERSTEIN), JENSEN_SHANNON: F.col(JENSEN_SHANNON)}
    if small_sample_tests:
        statistics = with_proportions(statistics)
        results |= {KS: ks_p_value(), CHI_SQUARE: chi_square_p_value(), Z: z_p_value()}
        test_name = f"""CASE
            WHEN reference_values > {SMALL_SAMPLE_SIZE} THEN {test_name}
            WHEN {IS_CONTINUOUS} THEN '{KS}'
            WHEN distinct_values > 2 THEN '{CHI_SQUARE}'
            ELSE '{Z}'
        END"""
    result_exprs = (
        F.when(F.col("test_name") == name, result) for name, result in results.items()
    )
    is_distance = f"test_name IN ('{WASSERSTEIN}', '{JENSEN_SHANNON}')"
    return (
        statistics.withColumn("test_name", F.expr(test_name))
        .withColumns(
            {
                "threshold": F.expr(
                    f"IF({is_distance}, {DISTANCE_THRESHOLD}D, {SIGNIFICANCE}D)"
                ),
                "result": F.when(F.expr(HAS_BOTH_SIDES), F.coalesce(*result_exprs)),
            }
        )
        .withColumn(
            "drifted",
            F.expr(
                f"IF({is_distance}, result >= threshold, result < threshold) IS TRUE"
            ),
        )
    )


def with_drift_score(results: DataFrame, by: str) -> DataFrame:
    """Add `drift_score`, the fraction of drifted features in the group, to each feature's row."""
    drifted_fraction = F.avg(F.col("drifted").cast("int")).over(Window.partitionBy(by))
    return results.withColumn("drift_score", drifted_fraction)


def summarize_drift(
    results: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check with its score, drift flag and per-feature results in `features`.

    Drift is detected when the unrounded score exceeds the threshold. A check with no current rows
    reports zero compared columns.
    """
    result_struct = (
        "struct(feature, test_name, result, threshold, drifted, current_values)"
    )
    agg_exprs = (
        "round(avg(int(drifted)), 6) AS drift_score",
        f"avg(int(drifted)) > {threshold}D AND max(current_rows) > 0 AS drift_detected",
        "int(count_if(drifted)) AS drifted_columns",
        "int(count_if(current_rows > 0)) AS total_columns",
        f"{threshold}D AS drift_threshold",
        "max(current_rows) AS current_rows",
        "max(reference_rows) AS reference_rows",
        f"sort_array(collect_list({result_struct})) AS features",
    )
    return results.groupBy(*by).agg(*map(F.expr, agg_exprs))


def score_drift_by_group(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: str,
    threshold: float,
) -> DataFrame:
    """Score each group's drift against the full reference. Supports any number of groups."""
    statistics = compute_group_distances(
        unpivot_features(reference, features), count_values(current, features, [by]), by
    )
    return (
        with_drift_results(statistics)
        .groupBy(by)
        .agg(
            F.expr("max(current_rows) AS current_rows"),
            F.expr(
                "sort_array(collect_list(IF(drifted, feature, NULL))) AS drifted_features"
            ),
            F.expr("avg(int(drifted)) AS drift_score"),
        )
        .withColumn("drift_detected", F.col("drift_score") > threshold)
    )


def compute_daily_drift(
    reference: DataFrame,
    daily_counts: DataFrame,
    check_dates: Sequence[date],
    window_days: int,
    small_sample_tests: bool = False,
) -> DataFrame:
    """Compute drift results per feature and `check_date` from value counts per `event_date`.

    Overlapping windows reuse the daily counts, so the log itself is read only once.
    """
    profile = merge_counts(
        replicate_per_key(reference, "check_date", check_dates, "date"),
        expand_to_check_windows(daily_counts, check_dates, window_days),
        ["check_date"],
    )
    return with_drift_results(
        compute_drift_statistics(profile, ["check_date"]), small_sample_tests
    )


def find_drift_episodes(results: DataFrame, last_check_date: date) -> DataFrame:
    """Group each feature's consecutive days of drift into episodes (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("feature").orderBy("check_date")
    )
    return (
        results.filter("drifted")
        .withColumn("episode", F.date_sub("check_date", row_number))
        .groupBy("feature", "episode")
        .agg(
            F.min("check_date").alias("first_date"),
            F.max("check_date").alias("last_date"),
            F.count("*").cast("int").alias("check_count"),
            F.max("result").alias("peak_distance"),
            F.expr(f"max(check_date) = DATE '{last_check_date}' AS ongoing"),
        )
        .drop("episode")
    )
