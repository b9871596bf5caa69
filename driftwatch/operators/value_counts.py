"""Per-feature value counts, computed in one shuffle and used by all drift metrics.

A value is stored in `number` or `text`; both are null for a missing value. Map-side aggregation
means that even a heavily skewed value contributes only one row per task to the shuffle.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
)

from driftwatch.functions.literals import array_literal
from driftwatch.functions.times import to_event_date
from driftwatch.operators.ordered import with_quantile_blocks, top_n_per_group
from driftwatch.session import checkpoint

VALUE_COLUMNS = ("feature", "number", "text")
IS_PRESENT = "(number IS NOT NULL OR text IS NOT NULL)"
COUNTS_SCHEMA = "feature string, number double, text string, rows bigint"

_TYPED_NULLS = {"number": "double(NULL)", "text": "string(NULL)"}
_NULL_PLACEHOLDERS = {"number": "0D", "text": "''"}


def shared_features(features: Iterable[str], *dfs: DataFrame) -> list[str]:
    """Return the requested features that are present in every DataFrame."""
    common_cols = set.intersection(*(set(df.columns) for df in dfs))
    return [name for name in features if name in common_cols]


def unpivot_features(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to the counts schema: one row per input row and feature, with `rows` set to 1.

    The column type determines whether a feature is numeric or text. NaN and infinities become null.
    """
    stack_rows = []
    for name in features:
        kind, value_expr = _value_kind_and_sql(df.schema[name])
        stack_rows.append(
            "'{}', {number}, {text}".format(name, **_TYPED_NULLS | {kind: value_expr})
        )
    unpivot_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, number, text)"
    )
    return df.selectExpr(*group_cols, unpivot_expr, "1L AS rows")


def count_values(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the `rows` per group, feature and value.

    Unlike `unpivot_features`, this groups by feature index without materializing a row per value.
    The unused value column (`number` or `text`) holds a placeholder during aggregation, because
    lookups on non-null keys are faster.
    """
    kinds, value_exprs = zip(
        *(_value_kind_and_sql(df.schema[name]) for name in features)
    )
    key_cols, output_cols = {}, []
    for kind, placeholder in _NULL_PLACEHOLDERS.items():
        cases = (
            f"WHEN {i} THEN {value_exprs[i]}"
            for i, feature_kind in enumerate(kinds)
            if feature_kind == kind
        )
        key_expr = (
            f"CASE _place {' '.join(cases)} ELSE {placeholder} END"
            if kind in kinds
            else placeholder
        )
        key_cols[kind] = F.expr(key_expr)
        matches_kind = F.lit([feature_kind == kind for feature_kind in kinds])[
            F.col("_place")
        ]
        output_cols.append(F.when(matches_kind, F.col(kind)).alias(kind))
    return (
        df.withColumn("_place", F.explode(F.lit(list(range(len(features))))))
        .withColumns(key_cols)
        .groupBy(*group_cols, "_place", *key_cols)
        .agg(F.count("*").alias("rows"))
        .select(
            *group_cols,
            F.lit(list(features))[F.col("_place")].alias("feature"),
            *output_cols,
            "rows",
        )
    )


def pad_feature_counts(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a zero-count row for each feature so that reports list it even for empty tables."""
    zero_counts = replicate_per_key(
        counts.sparkSession.sql("SELECT 0L AS rows"), "feature", features, "string"
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def reference_counts(reference: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the value counts of a reference table, padded to include every feature."""
    return pad_feature_counts(count_values(reference, features), features)


def daily_counts(inferences: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count logged feature values per `event_date`."""
    dated_inferences = inferences.withColumn("event_date", to_event_date("logged_at"))
    return count_values(dated_inferences, features, ["event_date"])


def replicate_per_key(
    counts: DataFrame, key_col: str, keys: Iterable[Any], key_type: str
) -> DataFrame:
    """Replicate the counts for each of a small set of keys, such as the dates of a backfill."""
    return counts.withColumn(key_col, F.explode(array_literal(keys, key_type)))


def expand_to_check_windows(
    counts: DataFrame, check_dates: Sequence[date], window_days: int
) -> DataFrame:
    """Replicate daily counts for each `check_date` whose lookback window covers `event_date`."""
    day_offset = F.expr(f"explode(sequence(1, {window_days}))")
    return (
        counts.withColumn("check_date", day_offset)
        .withColumn("check_date", F.expr("date_add(event_date, check_date)"))
        .filter(
            F.array_contains(array_literal(check_dates, "date"), F.col("check_date"))
        )
        .drop("event_date")
    )


def union_counts(
    reference: DataFrame, current: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Union two sets of counts as `in_reference` and `in_current`, without aggregating."""
    key_cols = [*group_cols, *VALUE_COLUMNS]
    return reference.selectExpr(
        *key_cols, "rows AS in_reference", "0L AS in_current"
    ).unionByName(
        current.selectExpr(*key_cols, "0L AS in_reference", "rows AS in_current")
    )


def merge_counts(
    reference: DataFrame, current: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a *profile*: one row per group and value with `in_reference` and `in_current` counts."""
    return (
        union_counts(reference, current, group_cols)
        .groupBy(*group_cols, *VALUE_COLUMNS)
        .agg(
            F.expr("sum(in_reference) AS in_reference"),
            F.expr("sum(in_current) AS in_current"),
        )
    )


def build_profile(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Build the profile of two tables in one pass over each.

    If given, `counted` supplies precomputed counts for `current`, which is then not scanned.
    Fractional and 64-bit values can be skewed in any range, so they are assigned quantile blocks.
    """
    if counted is None:
        current_values = unpivot_features(current, features)
    else:
        current_values = counted.filter(F.col("feature").isin(*features))
    reference_values = pad_feature_counts(
        unpivot_features(reference, features), features
    )
    profile = merge_counts(reference_values, current_values)
    data_types = (
        df.schema[name].dataType for df in (reference, current) for name in features
    )
    if any(
        isinstance(data_type, FractionalType | LongType) for data_type in data_types
    ):
        return with_quantile_blocks(checkpoint(profile), "number")
    return profile


def value_shares(profile: DataFrame) -> DataFrame:
    """Return a profile's non-null values with reference and current feature totals and shares."""
    non_null_counts = profile.filter(IS_PRESENT)
    feature_totals = non_null_counts.groupBy("feature").agg(
        F.expr("sum(in_reference) AS reference_values"),
        F.expr("sum(in_current) AS current_values"),
    )
    return non_null_counts.join(F.broadcast(feature_totals), "feature").selectExpr(
        "*",
        "try_divide(in_reference, reference_values) AS reference_share",
        "try_divide(in_current, current_values) AS current_share",
    )


def largest_share_changes(profile: DataFrame, top_n: int) -> DataFrame:
    """Return each feature's top categories by absolute share change, compared as exact fractions."""
    exact_change = """abs(CAST(in_current AS DECIMAL(18)) * reference_values
        - CAST(in_reference AS DECIMAL(18)) * current_values)"""
    shares = value_shares(profile).filter("reference_values > 0 AND current_values > 0")
    order_by = [F.expr(exact_change).desc(), "text"]
    return top_n_per_group(
        shares, ["feature"], order_by, top_n, "value_rank"
    ).selectExpr(
        "feature",
        "value_rank",
        "text AS category",
        "reference_share",
        "current_share",
        "current_share - reference_share AS share_change",
    )


def _value_kind_and_sql(field: StructField) -> tuple[str, str]:
    """Return the field's value kind (`number` or `text`) and the SQL expression for its value."""
    name = field.name
    if isinstance(field.dataType, IntegralType):
        return "number", f"double({name})"
    if isinstance(field.dataType, NumericType):
        return "number", f"IF(abs({name}) < double('Infinity'), double({name}), NULL)"
    return "text", f"string({name})"
