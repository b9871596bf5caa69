"""DuckDB reference queries that compute the expected results for the drift monitoring job tests."""

from collections.abc import Sequence

from driftwatch.schema import MONITORED_FEATURES, CATEGORICAL_FEATURES

RECENT_INFERENCES = "(FROM inference_log WHERE logged_at >= TIMESTAMP '2025-04-24')"


def with_distances(
    reference_sql: str, current_sql: str, features: Sequence[str] = MONITORED_FEATURES
) -> str:
    """Build the `shares` and `distances` CTEs comparing two queries, each with a `part` column."""
    numeric_exprs = ", ".join(
        "NULL" if name in CATEGORICAL_FEATURES else name for name in features
    )
    string_exprs = ", ".join(f"{name}::VARCHAR" for name in features)
    unpivot_exprs = f"""part, unnest({list(features)}) AS feature,
        unnest([{numeric_exprs}])::DOUBLE AS number, unnest([{string_exprs}]) AS value"""
    return f"""
    WITH observed AS MATERIALIZED (
        SELECT true AS is_reference, {unpivot_exprs} FROM ({reference_sql})
        UNION ALL SELECT false, {unpivot_exprs} FROM ({current_sql})
    ),
    sizes AS (
        SELECT part, feature, count(*) FILTER (is_reference) AS reference_rows,
            count(*) FILTER (NOT is_reference) AS current_rows,
            count(value) FILTER (is_reference) AS reference_values,
            count(value) FILTER (NOT is_reference) AS current_values,
            count(DISTINCT value) AS distinct_values, count(DISTINCT number) > 5 AS continuous,
            greatest(stddev_pop(number) FILTER (is_reference), 0.001) AS deviation
        FROM observed GROUP BY 1, 2
    ),
    shares AS (
        SELECT *, r / nullif(reference_values, 0) AS p, c / nullif(current_values, 0) AS q,
            abs(sum(r) OVER rising / nullif(reference_values, 0)
                - sum(c) OVER rising / nullif(current_values, 0)) AS gap,
            lead(number) OVER rising - number AS width, row_number() OVER rising AS place
        FROM (
            SELECT part, feature, number, value, count(*) FILTER (is_reference) AS r,
                count(*) FILTER (NOT is_reference) AS c
            FROM observed WHERE value IS NOT NULL GROUP BY ALL
        ) JOIN sizes USING (part, feature)
        WINDOW rising AS (PARTITION BY part, feature ORDER BY number, value)
    ),
    distances AS (
        SELECT *, reference_values > 0 AND current_values > 0 AS has_both,
            IF(continuous, 'wasserstein', 'jensen_shannon') AS distance_name,
            IF(has_both, IF(continuous, area / deviation, sqrt(greatest(divergence, 0))), NULL)
                AS distance,
            coalesce(distance >= 0.1, false) AS drifted,
            avg(drifted::INT) OVER (PARTITION BY part) AS drift_score
        FROM sizes LEFT JOIN (
            SELECT part, feature, sum(gap * width) AS area, max(gap) AS largest_gap,
                sum(IF(p > 0, p * ln(2 * p / (p + q)), 0) + IF(q > 0, q * ln(2 * q / (p + q)), 0))
                    / 2 AS divergence
            FROM shares GROUP BY 1, 2
        ) USING (part, feature)
    )"""


WITH_RECENT_DISTANCES = with_distances(
    "SELECT 0 AS part, * FROM reference_snapshot",
    f"SELECT 0 AS part, * FROM {RECENT_INFERENCES}",
)

_CHECK_DATES = "(SELECT DATE '2025-04-01' + range::INT AS part FROM range(31))"
WITH_DAILY_DISTANCES = with_distances(
    f"FROM {_CHECK_DATES}, reference_snapshot",
    f"FROM {_CHECK_DATES} JOIN inference_log ON logged_at >= part - 7 AND logged_at < part",
)

DRIFT_DECISION_SQL = f"""
{WITH_RECENT_DISTANCES}
SELECT round(max(drift_score), 6) AS drift_score, max(drift_score) > 0.15 AS drift_detected,
    count(*) FILTER (drifted)::INT AS drifted_columns,
    IF(max(current_rows) > 0, 13, 0) AS total_columns, 0.15::DOUBLE AS drift_threshold,
    7 AS check_window_days, max(current_rows) AS current_rows, max(reference_rows) AS reference_rows
FROM distances
"""

FEATURE_DRIFT_SQL = f"""
{WITH_RECENT_DISTANCES}
SELECT feature, IF(feature IN {CATEGORICAL_FEATURES}, 'text', 'numeric') AS kind,
    distance_name AS test_name, reference_values, current_values, distance,
    0.1::DOUBLE AS threshold, drifted
FROM distances
"""

DAILY_DISTANCES_SQL = f"""
{WITH_DAILY_DISTANCES}
SELECT part AS check_date, feature, current_values, distance, drifted, drift_score FROM distances
"""

EPISODES_SQL = f"""
{WITH_DAILY_DISTANCES}
SELECT feature, min(part) AS first_date, max(part) AS last_date, count(*)::INT AS check_count,
    max(distance) AS peak_distance, max(part) = DATE '2025-05-01' AS ongoing
FROM (
    SELECT *, count(*) FILTER (NOT drifted) OVER (PARTITION BY feature ORDER BY part) AS calm_checks
    FROM distances
) WHERE drifted GROUP BY feature, calm_checks
"""

# Report paths are excluded because they depend on the output directory.
ALERTS_SQL = f"""
{WITH_DAILY_DISTANCES}
SELECT DISTINCT part::TIMESTAMP AS triggered_at, round(drift_score, 6) AS drift_score,
    'drift-detected' AS event_type
FROM distances WHERE distances.drift_score > 0.15
"""
