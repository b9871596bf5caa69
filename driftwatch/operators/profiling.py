"""Summary statistics for labels and numeric features across one or more tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.schema import LABEL


def union_tables(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union tables that have the same columns, tagging each row with its source table's name."""
    tagged_dfs = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def class_shares(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's positive rate and the row count and share of each non-null label."""
    labels_df = union_tables(
        {name: df.select(LABEL).dropna() for name, df in tables.items()}
    )
    counts_df = labels_df.groupBy("table_name", LABEL).agg(
        F.count("*").alias("row_count")
    )
    totals_df = counts_df.groupBy("table_name").agg(
        F.expr("sum(row_count) AS labelled"),
        F.expr(f"sum(double({LABEL}) * row_count) AS total"),
    )
    return counts_df.join(F.broadcast(totals_df), "table_name").selectExpr(
        *counts_df.columns,
        "round(row_count / labelled, 3) AS class_share",
        "round(total / labelled, 4) AS positive_rate",
    )


def compute_summary_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's counts, mean, sample standard deviation, min and max in one pass."""
    stats_sql = ", ".join(
        f"""struct(
            '{name}' AS feature, count({name}) AS value_count,
            count(*) - count({name}) AS null_count, avg({name}) AS mean_value,
            stddev_samp({name}) AS std_value, min({name}) AS min_value, max({name}) AS max_value)"""
        for name in features
    )
    return df.selectExpr(f"array({stats_sql}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of the table's content, independent of row order and file layout."""
    # xxhash64 skips nulls, so hash the null flags too to distinguish (x, NULL) from (NULL, x).
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return "{}:{}".format(
        *df.agg(F.count("*"), F.sum(row_hash.cast("decimal(28)"))).first()
    )
