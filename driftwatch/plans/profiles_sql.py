"""DuckDB queries that compute the expected results of the profiling jobs for tests."""

from driftwatch.plans.ingestion_sql import trim_sql
from driftwatch.schema import NUMERIC_FEATURES, CATEGORICAL_FEATURES


def _unpivot_categories_sql(table: str) -> str:
    return f"(UNPIVOT {table} ON {', '.join(CATEGORICAL_FEATURES)} INTO NAME feature VALUE category)"


def _dictionary(table: str) -> str:
    return f"""(
        SELECT feature, category,
            (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
            count(*) AS train_rows
        FROM {_unpivot_categories_sql(table)} GROUP BY 1, 2)"""


def _code(name: str) -> str:
    return (
        f"(SELECT code FROM codes WHERE feature = '{name}' AND category = test.{name})"
    )


CLASS_SHARES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, income, count(*) AS row_count,
        round(count(*) / sum(count(*)) OVER (), 3) AS class_share,
        (SELECT round(avg(income), 4) FROM {table}) AS positive_rate
    FROM {table} WHERE income IS NOT NULL GROUP BY income"""
    for table in ("census_raw", "features_train", "features_test", "reference_snapshot")
)

SUMMARY_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS feature, count({name}) AS value_count,
        count(*) - count({name}) AS null_count, avg({name}) AS mean_value,
        stddev_samp({name}) AS std_value, min({name}) AS min_value, max({name}) AS max_value
    FROM {table}"""
    for table in ("census_raw", "features_train", "inference_log")
    for name in NUMERIC_FEATURES
    if (table, name) != ("inference_log", "fnlwgt")
)

CATEGORY_CODES_SQL = f"SELECT * FROM {_dictionary('features_train')}"

_ENCODED = ", ".join(
    f"coalesce({_code(name)}, (SELECT count(*) FROM codes WHERE feature = '{name}'))::INT AS {name}"
    for name in CATEGORICAL_FEATURES
)

ENCODED_TEST_TABLE_SQL = f"""
WITH codes AS {_dictionary("features_train")}
SELECT row_id, {", ".join(NUMERIC_FEATURES)}, {_ENCODED}, income,
    (8 - list_count([{", ".join(map(_code, CATEGORICAL_FEATURES))}]))::INT AS unseen_features
FROM features_test AS test
"""

ENCODING_SKEW_SQL = " UNION ALL ".join(f"""SELECT '{table}' AS table_name, feature,
        coalesce(sum(own.train_rows), 0)::BIGINT AS filled_rows, count(own.code) AS distinct_values,
        coalesce(sum(own.train_rows) FILTER (train.code IS NULL), 0)::BIGINT AS unseen_rows,
        coalesce(sum(own.train_rows) FILTER (train.code != own.code), 0)::BIGINT AS shifted_rows,
        (unseen_rows + shifted_rows) / nullif(filled_rows, 0) AS skew_share
    FROM (SELECT unnest({list(CATEGORICAL_FEATURES)}) AS feature)
    LEFT JOIN {_dictionary(table)} AS own USING (feature)
    LEFT JOIN {_dictionary("features_train")} AS train USING (feature, category)
    GROUP BY feature""" for table in ("features_test", "inference_log"))

UNSEEN_CATEGORIES_SQL = f"""
WITH known AS {_dictionary("features_train")},
logged AS (
    SELECT feature, category, count(*) AS row_count, count(DISTINCT caller_id) AS caller_count,
        min(logged_at) AS first_seen, max(logged_at) AS last_seen
    FROM {_unpivot_categories_sql("inference_log")} WHERE model_version NOT LIKE 'shadow-v%' GROUP BY 1, 2
)
SELECT *, EXISTS (
    FROM known AS k WHERE k.feature = logged.feature AND k.category = {trim_sql("logged.category")}
) AS known_when_stripped
FROM logged ANTI JOIN known USING (feature, category)
"""
