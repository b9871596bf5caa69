"""DuckDB reference queries that compute the validation jobs' expected results for tests."""

from driftwatch.schema import ALLOWED_VALUES

# Minimum percentage of values that must satisfy each rule.
_NOT_NULL_THRESHOLDS = {
    "age": 100,
    "education": 100,
    "income": 100,
    "hours_per_week": 100,
    "sex": 100,
    "education_num": 100,
    "workclass": 90,
    "occupation": 90,
    "native_country": 90,
}
_IN_SET_THRESHOLDS = {
    "workclass": 98,
    "education": 98,
    "marital_status": 98,
    "relationship": 98,
    "race": 98,
    "sex": 100,
    "income": 100,
}
_RANGES = {"age": (17, 90), "hours_per_week": (1, 99), "education_num": (1, 16)}
_RULES = [
    *(
        ("not_null", col, f"{col} IS NULL", pct)
        for col, pct in _NOT_NULL_THRESHOLDS.items()
    ),
    *(
        ("in_set", col, f"{col} NOT IN {ALLOWED_VALUES[col]}", pct)
        for col, pct in _IN_SET_THRESHOLDS.items()
    ),
    *(
        ("between", col, f"{col} NOT BETWEEN {lo} AND {hi}", 100)
        for col, (lo, hi) in _RANGES.items()
    ),
]


def rule_outcomes_sql(
    table: str, passthrough_cols: str, with_label: bool = True
) -> str:
    """Build SQL for one row per record and rule. `broken` is null if the rule skips the value."""
    return " UNION ALL ".join(
        f"""SELECT {passthrough_cols}, '{check_name}' AS check_name, '{col}' AS column_name, {violation_expr} AS broken,
            {col}::VARCHAR AS value, {pct} AS required FROM {table}"""
        for check_name, col, violation_expr, pct in _RULES
        if with_label or col != "income"
    )


RULE_RESULTS = """count(broken) AS checked, count(*) FILTER (broken) AS unexpected,
    100 * count(*) FILTER (NOT broken) >= max(required) * count(broken) AS success"""

_OUTCOMES = rule_outcomes_sql("census_raw", "record_id, batch_id")
_IS_BALANCED = (
    "coalesce(5 * sum(income) BETWEEN count(income) AND 2 * count(income), false)"
)

VALIDATION_REPORT_SQL = f"""
SELECT check_name, column_name, checked, unexpected, observed, success,
    bool_and(success) OVER () AS suite_passed
FROM (
    SELECT check_name, column_name, {RULE_RESULTS}, avg((NOT broken)::INT) AS observed
    FROM (VALUES {", ".join(str((check_name, col, pct)) for check_name, col, _, pct in _RULES)})
        AS rules(check_name, column_name, required)
    LEFT JOIN ({_OUTCOMES}) USING (check_name, column_name, required) GROUP BY 1, 2
    UNION ALL
    SELECT 'class_balance', 'income', count(income), NULL, {_IS_BALANCED}, round(avg(income), 4)
    FROM census_raw
    UNION ALL
    SELECT 'column_order', '*', NULL, NULL, true, NULL
)
"""

BATCH_VALIDATION_SQL = f"""
WITH results AS (
    SELECT batch_id, check_name || ':' || column_name AS name, {RULE_RESULTS}
    FROM ({_OUTCOMES}) GROUP BY 1, 2
    UNION ALL
    SELECT batch_id, 'class_balance:income', count(*), NULL, {_IS_BALANCED}
    FROM census_raw GROUP BY 1
)
SELECT batch_id, max(checked) AS row_count, (1 + count(*) FILTER (success))::INT AS passed_checks,
    coalesce(list(name ORDER BY name) FILTER (NOT success), []) AS failed_checks,
    bool_and(success) AS passed
FROM results GROUP BY 1
"""

INVALID_RECORDS_SQL = f"""
SELECT record_id, batch_id, list_sort(list(check_name || ':' || column_name)) AS violations,
    max(required) = 100 AS is_strict
FROM ({_OUTCOMES}) WHERE broken GROUP BY 1, 2
"""

OFFENDING_VALUES_SQL = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS value_rank,
    value AS bad_value, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count
FROM ({_OUTCOMES}) WHERE broken AND value IS NOT NULL
GROUP BY column_name, value QUALIFY value_rank <= 20
"""
