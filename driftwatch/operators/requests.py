"""Validation of prediction request JSON bodies, using one strict native parse per body.

A body must be exactly one standard JSON object. Keys are case-sensitive, unknown keys are ignored,
and duplicate keys use the last value. Categorical fields accept JSON strings; numeric fields accept
an integer-valued number or a string of digits. `age` is required and the other fields have
defaults. An escaped unpaired surrogate, which UTF-8 can't encode, is decoded as `?`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.literals import sql_value
from driftwatch.schema import (
    FEATURES,
    NUMERIC_FEATURES,
    VALID_RANGES,
    build_feature_ddl,
)
from driftwatch.session import checkpoint

# Default values for fields omitted from a request.
DEFAULTS_BY_FIELD = {
    "workclass": "Private",
    "fnlwgt": 0,
    "education": "HS-grad",
    "education_num": 9,
    "marital_status": "Never-married",
    "occupation": "Other-service",
    "relationship": "Not-in-family",
    "race": "White",
    "sex": "Male",
    "capital_gain": 0,
    "capital_loss": 0,
    "hours_per_week": 40,
    "native_country": "United-States",
}
MALFORMED = "body:malformed"

_OMITTED_COLUMNS = tuple(f"omitted_{name}" for name in DEFAULTS_BY_FIELD)
_ENVELOPE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, caller_id bigint, endpoint string"
)
ACCEPTED_SCHEMA = f"{_ENVELOPE_SCHEMA}, {build_feature_ddl(FEATURES)}"
REJECTED_SCHEMA = f"{_ENVELOPE_SCHEMA}, body string, violations array<string>"

# Match a JSON string, even if unterminated, or a null or number that is not in key position.
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRING_OR_LITERAL_PATTERN = (
    rf'(?s)"((?:[^"\\]++|\\.?)*+)(?:"|\z)|(null|{_NUMBER_PATTERN})(?!\s*+:)'
)

# `from_json` ignores anything after the first value, so wrap the body in an array with a sentinel.
# A body is a single complete value only if the sentinel is the second item. A body can't spoof the
# sentinel, because its key lacks the leading space that `_mark_strings` adds.
_WRAPPER = ('{"items":[', ',{"closed":true}]}')
_FIELDS = ", ".join(f"` {name}` string" for name in FEATURES)
_WRAPPER_SCHEMA = f"items array<struct<{_FIELDS}, closed boolean>>, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_WELL_FORMED = """(parsed.unreadable IS NULL AND get(parsed.items, 0) IS NOT NULL
    AND get(parsed.items, 1).closed) IS TRUE"""


def check_bodies(requests_df: DataFrame) -> DataFrame:
    """Validate bodies and add `accepted`, sorted `violations`, features and `omitted_<name>` flags.

    Accepted requests have all features, with defaults applied; rejected ones have null features.
    """
    prefix, suffix = map(F.lit, _WRAPPER)
    wrapped = F.concat(prefix, _mark_strings(F.col("body")), suffix)
    # The generator blocks predicate pushdown, so the parse is never duplicated into a filter.
    parsed = F.explode(
        F.array(F.from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    checks_sql = ", ".join(
        _violation_sql(name) for name in sorted(FEATURES, key=lambda name: f"{name}:")
    )
    # `array_compact` also splits the codegen method, which would otherwise be too long for the JIT.
    violations_sql = (
        f"IF(well_formed, array_compact(array({checks_sql})), array('{MALFORMED}'))"
    )
    accepted_sql = "size(violations) = 0"
    return (
        requests_df.withColumn("parsed", parsed)
        .selectExpr(
            *requests_df.columns,
            f"{_WELL_FORMED} AS well_formed",
            *(f"get(parsed.items, 0).` {name}` AS sent_{name}" for name in FEATURES),
        )
        .selectExpr("*", *(f"{_decode_field_sql(name)} AS {name}" for name in FEATURES))
        .selectExpr("*", f"{violations_sql} AS violations")
        .selectExpr(
            *requests_df.columns,
            f"{accepted_sql} AS accepted",
            "violations",
            *(
                f"IF({accepted_sql}, {_with_default(name)}, NULL) AS {name}"
                for name in FEATURES
            ),
            *(f"sent_{name} IS NULL AS omitted_{name}" for name in DEFAULTS_BY_FIELD),
        )
    )


def split_rejected_requests(requests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accepted and rejected requests from one parse. Only rejected ones keep their body."""
    validated_df = check_bodies(requests_df).withColumn(
        "body", F.expr("IF(accepted, NULL, body)")
    )
    validated_df = checkpoint(validated_df.drop(*_OMITTED_COLUMNS))
    return validated_df.filter("accepted"), validated_df.filter("NOT accepted")


def default_usage(validated_df: DataFrame) -> DataFrame:
    """Count the accepted requests that omitted each optional field, per caller.

    Redeliveries are deduplicated after parsing, so the shuffle moves flags instead of bodies.
    """
    omitted_counts = (
        f"count_if(accepted AND omitted_{name}) AS {name}" for name in DEFAULTS_BY_FIELD
    )
    return (
        validated_df.select("request_id", "caller_id", "accepted", *_OMITTED_COLUMNS)
        .distinct()
        .groupBy("caller_id")
        .agg(F.count_if("accepted").alias("requests"), *map(F.expr, omitted_counts))
        .filter("requests > 0")
        .unpivot(
            ["caller_id", "requests"], list(DEFAULTS_BY_FIELD), "feature", "defaulted"
        )
        .selectExpr(
            "caller_id",
            "feature",
            "requests",
            "defaulted",
            "defaulted / requests AS default_share",
        )
    )


def _mark_strings(body: Column) -> Column:
    """Prefix every JSON string with a space, and quote literals as in "null " and "1.5 ".

    Without these markers, `from_json` can't distinguish 5 from "5" or null from a missing key, and
    rounds decimals to double precision. Most bodies have only integer numbers and skip the regex:
    a plain replace is enough, because a space after a closing quote is harmless.
    """
    needs_regex = body.contains("\\") | body.contains("null") | body.rlike("[0-9][.eE]")
    regex_marked = F.regexp_replace(body, _STRING_OR_LITERAL_PATTERN, '"$2 $1"')
    return F.when(needs_regex, regex_marked).otherwise(
        F.replace(body, F.lit('"'), F.lit('" '))
    )


def _decode_field_sql(name: str) -> str:
    """Build SQL that decodes the field, yielding null if it is missing or has the wrong type."""
    raw_col = f"sent_{name}"
    if name not in NUMERIC_FEATURES:
        return f"IF(startswith({raw_col}, ' '), substr({raw_col}, 2), NULL)"
    return rf"""CASE
        WHEN NOT startswith({raw_col}, ' ') THEN try_cast({raw_col} AS DOUBLE)
        WHEN {raw_col} RLIKE r'\A [0-9]++\z' THEN try_cast(substr({raw_col}, 2) AS DOUBLE)
    END"""


def _violation_sql(name: str) -> str:
    """Build SQL that yields the field's violation code, or null if the field is valid."""
    missing_sql = "NULL" if name in DEFAULTS_BY_FIELD else f"'{name}:missing'"
    cases = f"WHEN sent_{name} IS NULL THEN {missing_sql} WHEN {name} IS NULL THEN '{name}:type'"
    if name in NUMERIC_FEATURES:
        low, high = VALID_RANGES[name]
        cases += f" WHEN {_has_fraction(f'sent_{name}')} THEN '{name}:type'"
        cases += f" WHEN {name} < {low} OR {name} > {high} THEN '{name}:range'"
    return f"CASE {cases} END"


def _has_fraction(raw_col: str) -> str:
    """Build SQL that checks a number for a nonzero fractional part after applying its exponent."""
    mantissa = f"regexp_extract({raw_col}, '[0-9.]+', 0)"
    exponent = f"zeroifnull(try_cast(regexp_extract({raw_col}, '[eE](.+)') AS DOUBLE))"
    decimal_position = (
        f"greatest(length(substring_index({mantissa}, '.', 1)) + {exponent}, 0)"
    )
    digits = f"trim(TRAILING '0' FROM replace({mantissa}, '.'))"
    return f"endswith({raw_col}, ' ') AND length({digits}) > {decimal_position}"


def _with_default(name: str) -> str:
    value_sql = f"try_cast({name} AS INT)" if name in NUMERIC_FEATURES else name
    if name not in DEFAULTS_BY_FIELD:
        return value_sql
    return f"coalesce({value_sql}, {sql_value(DEFAULTS_BY_FIELD[name])})"
