"""DuckDB queries that compute the expected results of the segment drift jobs for tests."""

from driftwatch.plans.monitoring_sql import RECENT_INFERENCES, with_distances
from driftwatch.schema import MONITORED_FEATURES, MONITORED_NUMERIC


def _upper_incomplete_gamma_sql(shape: str, x: str) -> str:
    """Build SQL for the regularised upper incomplete gamma function via the lower gamma series."""
    term = f"exp(({shape} + k) * ln({x}) - {x} - lgamma({shape} + k + 1))"
    return f"IF({x} <= 0, 1, IF({x} > 1000, 0, 1 - list_sum([{term} FOR k IN range(2000)])))"


_WITH_DISTANCES = with_distances(
    "SELECT education AS part, * FROM reference_snapshot",
    f"SELECT education AS part, * FROM {RECENT_INFERENCES}",
    [name for name in MONITORED_FEATURES if name != "education"],
)

_WITH_TESTS = f"""
{_WITH_DISTANCES},
measured AS (
    SELECT *, sqrt(reference_values * current_values / (reference_values + current_values)) AS root,
        (root + 0.12 + 0.11 / root) * largest_gap AS scaled,
        IF(distinct_values = 2 AND has_both, (reference_share - current_share) * root
            / sqrt(pooled * (1 - pooled)), 0) AS z,
        CASE
            WHEN reference_values > 1000 THEN distance_name
            WHEN continuous THEN 'ks'
            WHEN distinct_values > 2 THEN 'chi_square'
            ELSE 'z'
        END AS test_name
    FROM distances LEFT JOIN (
        SELECT part, feature,
            sum((c - p * current_values) ** 2 / (p * current_values)) FILTER (r > 0) AS chi_square,
            sum(IF(r = 0, c, 0))::BIGINT AS unseen_rows,
            sum(IF(place > 1, p, 0)) AS reference_share,
            sum(IF(place > 1, q, 0)) AS current_share,
            sum(IF(place > 1, r + c, 0)) / sum(r + c) AS pooled
        FROM shares WHERE p + q IS NOT NULL GROUP BY 1, 2
    ) USING (part, feature)
    WHERE reference_rows > 0 AND current_rows > 0
),
tails AS (
    SELECT *, part AS segment,
        IF(scaled < 0.01, 1,
            2 * list_sum([(-1) ** (k - 1) * exp(-2 * (k * scaled) ** 2) FOR k IN range(1, 2000)]))
            AS ks_tail,
        {_upper_incomplete_gamma_sql("(distinct_values - 1) / 2", "chi_square / 2")} AS chi_square_tail,
        {_upper_incomplete_gamma_sql("0.5", "z * z / 2")} AS z_tail
    FROM measured
),
tests AS (
    SELECT *, IF(ks_tail < 1e-9, 0, ks_tail) AS ks_p,
        IF(unseen_rows > 0 OR chi_square_tail < 1e-9, 0, chi_square_tail) AS chi_square_p,
        IF(z_tail < 1e-9, 0, z_tail) AS z_p
    FROM tails
)"""

CHOSEN_TESTS_SQL = f"""
{_WITH_TESTS}
SELECT segment, feature, reference_values, current_values, distinct_values, test_name,
    IF(reference_values > 1000, 0.1, 0.05)::DOUBLE AS threshold
FROM tests
"""

KS_TESTS_SQL = f"""
{_WITH_TESTS}
SELECT segment, feature, reference_values, current_values, largest_gap AS statistic,
    ks_p AS p_value, ks_p < 0.05 AS drifted
FROM tests WHERE has_both AND feature IN {MONITORED_NUMERIC}
"""

CHI_SQUARE_TESTS_SQL = f"""
{_WITH_TESTS}
SELECT segment, feature, chi_square AS statistic, distinct_values - 1 AS degrees, unseen_rows,
    chi_square_p AS p_value, chi_square_p < 0.05 AS drifted
FROM tests WHERE has_both AND distinct_values > 2 AND NOT continuous
"""

PROPORTION_TESTS_SQL = f"""
{_WITH_TESTS}
SELECT segment, feature, reference_share, current_share, z AS statistic, z_p AS p_value,
    z_p < 0.05 AS drifted
FROM tests WHERE has_both AND distinct_values <= 2
"""

SEGMENT_DRIFT_SQL = f"""
{_WITH_TESTS},
verdicts AS (
    SELECT segment, feature, test_name,
        IF(has_both, CASE test_name
            WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_square_p WHEN 'z' THEN z_p ELSE distance
        END, NULL) AS result,
        coalesce(IF(reference_values > 1000, result >= 0.1, result < 0.05), false) AS drifted
    FROM tests
)
SELECT *, avg(drifted::INT) OVER (PARTITION BY segment) AS segment_score,
    segment_score > 0.15 AS segment_drifted
FROM verdicts
"""
