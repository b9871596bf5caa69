"""Parse lines from delivered census files, whose column names and order vary by file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.literals import array_literal
from driftwatch.functions.text import (
    parse_income_label,
    normalize_header,
    parse_integer,
)
from driftwatch.operators.lookup import Lookup
from driftwatch.schema import (
    FEATURES,
    LABEL,
    MONITORED_NUMERIC,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
)

SOURCE_LABEL = "class"
SOURCE_COLUMNS = (*FEATURES, SOURCE_LABEL)
MISSING_VALUE_MARKER = "?"

_HAS_DUPLICATE_COLUMNS = "size(array_distinct(column_names)) < size(column_names)"


def describe_headers(source_df: DataFrame) -> DataFrame:
    """Compare normalized column names to the expected schema, with one row per batch and header."""
    actual = F.col("column_names")
    expected = array_literal(SOURCE_COLUMNS, "string")

    def filter_present(features: Sequence[str]) -> Column:
        return F.filter(
            array_literal(features, "string"),
            lambda name: F.array_contains(actual, name),
        )

    headers_df = source_df.groupBy("batch_id", "header_line").agg(
        F.count("*").alias("record_count")
    )
    return headers_df.withColumn(
        "column_names", normalize_header("header_line")
    ).withColumns(
        {
            "in_order": actual == expected,
            "missing_columns": F.filter(
                expected, lambda name: ~F.array_contains(actual, name)
            ),
            "extra_columns": F.sort_array(F.array_except(actual, expected)),
            "has_collision": F.expr(_HAS_DUPLICATE_COLUMNS),
            "monitored_numeric": filter_present(MONITORED_NUMERIC),
            "monitored_text": filter_present(CATEGORICAL_FEATURES),
        }
    )


def parse_records(source_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid records as named string columns, and the rejected lines with a `reason`.

    Columns missing from the header are null. Each distinct header is parsed once, not once per line.
    """
    headers_df = source_df.select("header_line").distinct()
    layouts_df = headers_df.withColumn(
        "column_names", normalize_header("header_line")
    ).select(
        "header_line",
        F.size("column_names").alias("width"),
        F.expr(_HAS_DUPLICATE_COLUMNS).alias("has_collision"),
        F.transform(
            array_literal(SOURCE_COLUMNS, "string"),
            lambda name: (F.array_position("column_names", name) - 1).cast("int"),
        ).alias("places"),
    )
    lines_df = Lookup.of(layouts_df).join(
        source_df, ["header_line"], "inner", "record_id"
    )
    reason_expr = """CASE
        WHEN record_line IS NULL THEN 'null_line'
        WHEN has_collision THEN 'repeated_column'
        WHEN octet_length(record_line) - octet_length(replace(record_line, ',')) + 1 != width
            THEN 'field_count'
    END"""
    lines_df = lines_df.withColumn("reason", F.expr(reason_expr))
    valid_df = lines_df.filter("reason IS NULL").withColumn(
        "fields", F.split("record_line", ",")
    )
    field_exprs = (
        f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(SOURCE_COLUMNS)
    )
    return (
        valid_df.selectExpr("record_id", "batch_id", *field_exprs),
        lines_df.filter("reason IS NOT NULL").select(*source_df.columns, "reason"),
    )


def cast_records(parsed_df: DataFrame) -> DataFrame:
    """Cast string fields to raw records: numerics to integer or null, `?` to null, the label to 0/1."""
    typed_columns = {name: parse_integer(F.col(name)) for name in NUMERIC_FEATURES}
    typed_columns |= {
        name: F.expr(f"nullif({name}, '{MISSING_VALUE_MARKER}')")
        for name in CATEGORICAL_FEATURES
    }
    typed_columns[LABEL] = parse_income_label(F.col(SOURCE_LABEL))
    return parsed_df.withColumns(typed_columns).drop(SOURCE_LABEL)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize the column names of a table, such as a CSV file, using the same rules as headers."""
    names = [name.lower().translate(str.maketrans("- ", "__")) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names collide once normalised: {df.columns}")
    return df.toDF(*names)


def source_field_columns(df: DataFrame) -> list[Column]:
    """Return the feature and class columns as strings, null if absent. Expects normalized names."""
    existing_columns = set(df.columns)
    return [
        (F.col(name) if name in existing_columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in SOURCE_COLUMNS
    ]
