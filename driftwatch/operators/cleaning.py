"""Clean raw records and impute missing values to produce model features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.text import strip, truncate_decimal
from driftwatch.schema import (
    FEATURES,
    LABEL,
    MISSING_CATEGORY,
    MONITORED_NUMERIC,
    NUMERIC_FEATURES,
    VALID_RANGES,
)

# Fill value for each feature, as a SQL literal.
_FILL_VALUES = {
    name: "0" if name in NUMERIC_FEATURES else f"'{MISSING_CATEGORY}'"
    for name in FEATURES
}


def has_valid_label() -> Column:
    """Return a predicate for records usable in training, whose label is 0 or 1."""
    return F.expr(f"{LABEL} IS NOT NULL AND {LABEL} IN (0, 1)")


def fill_features(df: DataFrame) -> DataFrame:
    """Fill null or absent features with `Unknown` if categorical and 0 if numeric."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: F.expr(
                f"coalesce({name}, {fill})" if name in existing_columns else fill
            )
            for name, fill in _FILL_VALUES.items()
        }
    )


def clean_features(df: DataFrame) -> DataFrame:
    """Trim strings, truncate numeric features of any type to integers, and fill missing values."""
    feature_dtypes = ((name, dtype) for name, dtype in df.dtypes if name in FEATURES)
    return fill_features(
        df.withColumns(
            {name: _clean_feature(name, dtype) for name, dtype in feature_dtypes}
        )
    )


def clamp(value: Column, feature: str) -> Column:
    """Clamp the value to the feature's valid range. Unlike `least`, this preserves nulls."""
    low, high = VALID_RANGES[feature]
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clip_to_ranges(
    df: DataFrame, features: Sequence[str] = MONITORED_NUMERIC
) -> DataFrame:
    """Clamp the features and record the number of changed values in `clipped_count`."""
    clamped = {name: clamp(F.col(name), name) for name in features}
    clipped_count = sum(
        (~value.eqNullSafe(F.col(name))).cast("int") for name, value in clamped.items()
    )
    return df.withColumns({**clamped, "clipped_count": clipped_count})


def _clean_feature(feature: str, dtype: str) -> Column:
    value = F.col(feature)
    if feature not in NUMERIC_FEATURES:
        return strip(value.cast("string"))
    return truncate_decimal(value) if dtype == "string" else value.try_cast("int")
