"""DuckDB reference queries used in tests to verify the final output of the traffic streams."""

from driftwatch.plans.operations_sql import SERVED_REQUESTS, bucket_percentile_sql

_WINDOWED = f"""(
    SELECT *, time_bucket(INTERVAL 15 SECONDS, finished_at) + to_seconds(15 * later) AS window_end
    FROM {SERVED_REQUESTS}, range(1, 5) AS ticks(later))"""

REQUEST_RATES_SQL = f"""
SELECT window_end, endpoint, status_code, count(*) AS request_count, count(*) / 60 AS per_second
FROM {_WINDOWED} GROUP BY 1, 2, 3
"""

WINDOW_PERCENTILES_SQL = (
    f"SELECT * FROM {bucket_percentile_sql(_WINDOWED, 'window_end, endpoint')}"
)
