"""DuckDB reference queries that compute the expected results for the feature store job tests."""

from driftwatch.plans.ingestion_sql import trim_sql
from driftwatch.schema import FEATURES, MONITORED_FEATURES, NUMERIC_FEATURES

CLEANED_FEATURES = ", ".join(
    (
        f"coalesce({name}, 0) AS {name}"
        if name in NUMERIC_FEATURES
        else f"coalesce({trim_sql(name)}, 'Unknown') AS {name}"
    )
    for name in FEATURES
)

STORE_LISTING_SQL = """
SELECT 'features_train' AS table_name, count(*) AS row_count, min(row_id) AS min_id,
    max(row_id) AS max_id
FROM features_train
UNION ALL SELECT 'features_test', count(*), min(row_id), max(row_id) FROM features_test
UNION ALL SELECT 'features_inference', count(*), min(inference_id), max(inference_id)
FROM inference_log
"""

APPENDED_TRAINING_TABLE_SQL = f"""
SELECT * FROM features_train
UNION ALL
SELECT (SELECT coalesce(max(row_id), -1) FROM features_train)
    + row_number() OVER (ORDER BY record_id), {CLEANED_FEATURES}, income
FROM census_raw WHERE income IN (0, 1)
"""

INFERENCE_WINDOW_SQL = f"""
SELECT inference_id, logged_at, {", ".join(MONITORED_FEATURES)}, model_version
FROM inference_log WHERE logged_at >= TIMESTAMP '2025-04-24'
"""

CLIPPED_FEATURES_SQL = """
SELECT record_id,
    IF(age < 17, 17, IF(age > 90, 90, age)) AS age,
    IF(education_num < 1, 1, IF(education_num > 16, 16, education_num)) AS education_num,
    IF(capital_gain < 0, 0, capital_gain) AS capital_gain,
    IF(capital_loss < 0, 0, capital_loss) AS capital_loss,
    IF(hours_per_week < 1, 1, IF(hours_per_week > 99, 99, hours_per_week)) AS hours_per_week,
    IF(age NOT BETWEEN 17 AND 90, 1, 0) + IF(education_num NOT BETWEEN 1 AND 16, 1, 0)
        + IF(capital_gain < 0, 1, 0) + IF(capital_loss < 0, 1, 0)
        + IF(hours_per_week NOT BETWEEN 1 AND 99, 1, 0) AS clipped_count
FROM census_raw
"""
