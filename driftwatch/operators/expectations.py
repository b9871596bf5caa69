"""Declarative data quality checks. Each suite runs as a single batch or streaming aggregation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.literals import sql_value
from driftwatch.operators.ordered import top_n_per_group
from driftwatch.schema import ALLOWED_VALUES, FEATURES, LABEL, VALID_RANGES

RESULT_SCHEMA = (
    "check_name string, column_name string, checked bigint, unexpected bigint, observed double, "
    "success boolean"
)


@dataclass(frozen=True)
class CheckMetrics:
    """SQL aggregate expressions that compute a check's result."""

    success: str
    checked: str = "NULL"
    unexpected: str = "NULL"
    observed: str = "NULL"


class Check(Protocol):
    """Interface for the checks in a suite."""

    kind: str
    column: str

    def measures(self, columns: Sequence[str]) -> CheckMetrics:
        """Return the metric expressions for a table with the given columns."""


@dataclass(frozen=True)
class RowRule:
    """A row-level rule that at least `required_share` of a column's values must satisfy.

    `broken_if` is a SQL predicate matching violations. Nulls are ignored unless `sees_nulls`.
    """

    kind: str
    column: str
    broken_if: str
    required_share: float = 1.0
    sees_nulls: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"

    def measures(self, columns: Sequence[str]) -> CheckMetrics:
        if self.column not in columns:
            return CheckMetrics(success="false")
        checked = "count(*)" if self.sees_nulls else f"count({self.column})"
        unexpected = f"count(IF({self.broken_if}, 1, NULL))"
        pass_rate = f"try_divide({checked} - {unexpected}, {checked})"
        return CheckMetrics(
            f"coalesce({pass_rate} >= {self.required_share}D, true)",
            checked,
            unexpected,
            pass_rate,
        )


@dataclass(frozen=True)
class ClassBalance:
    """Check that the label mean is within an inclusive range. Fails if there are no labels."""

    column: str
    low: float
    high: float
    kind: str = "class_balance"

    def measures(self, columns: Sequence[str]) -> CheckMetrics:
        if self.column not in columns:
            return CheckMetrics(success="false")
        mean = f"avg({self.column})"
        return CheckMetrics(
            success=f"coalesce({mean} >= {self.low}D AND {mean} <= {self.high}D, false)",
            checked=f"count({self.column})",
            observed=f"round({mean}, 4)",
        )


@dataclass(frozen=True)
class ColumnOrder:
    """Check that the table has exactly the expected columns, in order."""

    expected: tuple[str, ...]
    kind: str = "column_order"
    column: str = "*"

    def measures(self, columns: Sequence[str]) -> CheckMetrics:
        return CheckMetrics(success=str(tuple(columns) == self.expected))


def not_null(column: str, required_share: float = 1.0) -> RowRule:
    """Build a rule requiring the column to be non-null."""
    return RowRule(
        "not_null", column, f"{column} IS NULL", required_share, sees_nulls=True
    )


def in_set(
    column: str, values: Iterable[str | int], required_share: float = 1.0
) -> RowRule:
    """Build a rule requiring the column to exactly match one of `values`."""
    literals = ", ".join(map(sql_value, values))
    return RowRule("in_set", column, f"{column} NOT IN ({literals})", required_share)


def between(
    column: str, low: float, high: float, required_share: float = 1.0
) -> RowRule:
    """Build a rule requiring the column to be between `low` and `high`, inclusive."""
    return RowRule(
        "between", column, f"({column} < {low} OR {column} > {high})", required_share
    )


FEATURE_RULES = (
    *(
        not_null(name)
        for name in ("age", "education", "education_num", "sex", "hours_per_week")
    ),
    *(not_null(name, 0.90) for name in ("workclass", "occupation", "native_country")),
    *(
        in_set(name, ALLOWED_VALUES[name], 0.98)
        for name in ("workclass", "education", "marital_status", "relationship", "race")
    ),
    in_set("sex", ALLOWED_VALUES["sex"]),
    *(
        between(name, *VALID_RANGES[name])
        for name in ("age", "education_num", "hours_per_week")
    ),
)
RECORD_RULES = (*FEATURE_RULES, not_null(LABEL), in_set(LABEL, ALLOWED_VALUES[LABEL]))
RAW_TABLE_SUITE = (
    ColumnOrder(("record_id", "batch_id", *FEATURES, LABEL)),
    *RECORD_RULES,
    ClassBalance(LABEL, 0.20, 0.40),
)


def run_suite(
    df: DataFrame, suite: Sequence[Check], by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return `row_count` and an array of check `results` per group, or overall if ungrouped."""
    results = []
    for check in suite:
        metrics = check.measures(df.columns)
        results.append(
            f"CAST(struct({sql_value(check.kind)}, {sql_value(check.column)}, {metrics.checked}, "
            f"{metrics.unexpected}, {metrics.observed}, {metrics.success}) AS struct<{RESULT_SCHEMA}>)"
        )
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.expr(f"array({', '.join(results)})").alias("results"),
    )


def suite_report(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Validate the whole table and return one row per check, with the overall `suite_passed`."""
    return run_suite(df, suite).selectExpr(
        "inline(results)", "forall(results, result -> result.success) AS suite_passed"
    )


def validate_groups(df: DataFrame, suite: Sequence[Check], by: str) -> DataFrame:
    """Return each group's passed check count, failed check names and overall pass status."""
    failed_checks = """sort_array(transform(
        filter(results, result -> NOT result.success),
        result -> result.check_name || ':' || result.column_name))"""
    return (
        run_suite(df, suite, [by])
        .withColumn("failed_checks", F.expr(failed_checks))
        .selectExpr(
            by,
            "row_count",
            f"{len(suite)} - size(failed_checks) AS passed_checks",
            "failed_checks",
            "size(failed_checks) = 0 AS passed",
        )
    )


def violates_any(rules: Iterable[RowRule]) -> Column:
    """Return a predicate that is true if a row violates any rule. It is never null."""
    return F.expr(
        f"({' OR '.join(rule.broken_if for rule in rules) or 'false'}) IS TRUE"
    )


def split_invalid_rows(
    df: DataFrame, rules: Sequence[RowRule]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows and invalid rows annotated with their `violations`.

    `is_strict` flags rows that violate a zero-tolerance rule, which is enough to fail the table.
    """
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    exprs = ", ".join(
        f"IF({rule.broken_if}, {sql_value(rule.name)}, NULL)" for rule in sorted_rules
    )
    invalid_df = df.filter(violates_any(rules)).withColumns(
        {
            "violations": F.expr(f"array_compact(array({exprs}))"),
            "is_strict": violates_any(
                rule for rule in rules if rule.required_share == 1
            ),
        }
    )
    return df.filter(~violates_any(rules)), invalid_df


def top_invalid_values(df: DataFrame, rules: Sequence[RowRule], n: int) -> DataFrame:
    """Return the `n` most frequent non-null invalid values for each column."""
    rules = [rule for rule in rules if not rule.sees_nulls]
    stack_args = ", ".join(
        f"'{rule.column}', IF({rule.broken_if}, CAST({rule.column} AS STRING), NULL)"
        for rule in rules
    )
    counts = (
        df.filter(violates_any(rules))
        .selectExpr(
            "batch_id", f"stack({len(rules)}, {stack_args}) AS (column_name, bad_value)"
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_id").alias("batch_count"),
        )
    )
    sort_cols = [F.desc("row_count"), "bad_value"]
    return top_n_per_group(counts, ["column_name"], sort_cols, n, "value_rank").select(
        "column_name", "value_rank", "bad_value", "row_count", "batch_count"
    )
