"""DuckDB reference queries that compute the expected results for the ingestion job tests."""

from driftwatch.schema import (
    FEATURES,
    MONITORED_NUMERIC,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
)

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _typed_field_sql(name: str) -> str:
    if name not in NUMERIC_FEATURES:
        return f"nullif({_field_sql(name)}, '?') AS {name}"
    integer_expr = f"regexp_extract({trim_sql(_field_sql(name))}, '^[+-]?[0-9]+$')"
    return f"TRY_CAST({integer_expr} AS INT) AS {name}"


def _cleaned_field_sql(name: str) -> str:
    trimmed_expr = trim_sql(_field_sql(name))
    if name not in NUMERIC_FEATURES:
        return f"coalesce({trimmed_expr}, 'Unknown') AS {name}"
    decimal_expr = rf"regexp_extract({trimmed_expr}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return f"coalesce(TRY_CAST(trunc(TRY_CAST({decimal_expr} AS DOUBLE)) AS INT), 0) AS {name}"


_HEADER_NAMES = "string_split(translate(lower(header_line), '- ', '__'), ',')"
_EXPECTED_COLUMNS = [*FEATURES, "class"]
_FROM_PARSEABLE_RECORDS = f"""
FROM (SELECT *, {_HEADER_NAMES} AS names, string_split(record_line, ',') AS fields FROM census_source)
WHERE len(fields) = len(names) AND len(list_distinct(names)) = len(names)
"""

RAW_RECORDS_SQL = f"""
SELECT record_id, batch_id, {", ".join(map(_typed_field_sql, FEATURES))},
    coalesce(replace({trim_sql(_field_sql("class"))}, '.', '') = '>50K', false)::INT AS income
{_FROM_PARSEABLE_RECORDS}
"""

CLEANED_SOURCE_SQL = f"SELECT record_id, {', '.join(map(_cleaned_field_sql, FEATURES))} {_FROM_PARSEABLE_RECORDS}"

HEADER_REPORT_SQL = f"""
SELECT batch_id, header_line, record_count, names AS column_names, names = {_EXPECTED_COLUMNS} AS in_order,
    [name FOR name IN {_EXPECTED_COLUMNS} IF NOT list_contains(names, name)] AS missing_columns,
    list_sort(list_distinct([name FOR name IN names IF NOT list_contains({_EXPECTED_COLUMNS}, name)]))
        AS extra_columns,
    len(list_distinct(names)) < len(names) AS has_collision,
    [name FOR name IN {list(MONITORED_NUMERIC)} IF list_contains(names, name)] AS monitored_numeric,
    [name FOR name IN {list(CATEGORICAL_FEATURES)} IF list_contains(names, name)] AS monitored_text
FROM (
    SELECT batch_id, header_line, count(*) AS record_count, {_HEADER_NAMES} AS names
    FROM census_source GROUP BY 1, 2
)
"""
