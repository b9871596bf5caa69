"""DuckDB queries that compute the expected results of the request jobs for tests."""

from driftwatch.operators.requests import DEFAULTS_BY_FIELD
from driftwatch.schema import FEATURES, NUMERIC_FEATURES, VALID_RANGES


def _range_rule_sql(name: str) -> str:
    low, high = VALID_RANGES.get(name, ("NULL", "NULL"))
    return f"('{name}', {low}, {high})"


def _field_value_sql(name: str) -> str:
    value_expr = "TRY_CAST(number AS INT)" if name in NUMERIC_FEATURES else "text"
    default = repr(DEFAULTS_BY_FIELD[name]) if name in DEFAULTS_BY_FIELD else "NULL"
    return f"IF(accepted, coalesce(max({value_expr}) FILTER (key = '{name}'), {default}), NULL) AS {name}"


# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them outside strings.
VALIDATED_REQUESTS = rf"""
bodies AS (
    SELECT DISTINCT *, coalesce(
        json_valid(body) AND regexp_matches(body, '^\s*\{{') AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}}\]]|nan|inf'),
        false) AS well_formed
    FROM predict_requests
),
sent AS (
    SELECT request_id, field.key, field.type = 'VARCHAR' AS is_string,
        json_extract_string(field.value, '$') AS text,
        IF(NOT is_string OR regexp_full_match(text, '[0-9]+'), TRY_CAST(text AS DOUBLE), NULL)
            AS number
    FROM bodies, json_each(IF(well_formed, body, '{{}}')) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY request_id, field.key)
),
faults AS (
    SELECT *, CASE
        WHEN low IS NULL THEN IF(is_string, NULL, key || ':type')
        WHEN number IS NULL OR number != floor(number) THEN key || ':type'
        WHEN number NOT BETWEEN low AND high THEN key || ':range'
    END AS fault
    FROM sent JOIN (VALUES {", ".join(map(_range_rule_sql, FEATURES))}) AS rules(key, low, high) USING (key)
),
checked_requests AS (
    SELECT request_id, received_at, caller_id, endpoint, list(key) AS sent_keys,
        IF(well_formed,
            list_sort(list_distinct(
                list_append(list(fault), IF(bool_or(key = 'age'), NULL, 'age:missing')))),
            ['body:malformed']) AS violations,
        len(violations) = 0 AS accepted, {", ".join(map(_field_value_sql, FEATURES))}
    FROM bodies LEFT JOIN faults USING (request_id)
    GROUP BY request_id, received_at, caller_id, endpoint, well_formed
)"""

REQUEST_VALIDATION_SQL = f"""
WITH {VALIDATED_REQUESTS}
SELECT request_id, accepted, violations, {", ".join(FEATURES)} FROM checked_requests
"""

DEFAULT_USAGE_SQL = f"""
WITH {VALIDATED_REQUESTS}
SELECT caller_id, feature, count(*) AS requests,
    count(*) FILTER (NOT list_contains(sent_keys, feature)) AS defaulted,
    defaulted / requests AS default_share
FROM (SELECT *, unnest({list(DEFAULTS_BY_FIELD)}) AS feature FROM checked_requests WHERE accepted)
GROUP BY 1, 2
"""
