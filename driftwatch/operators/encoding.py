"""Ordinal encoding of categorical features, fitted on training data and applied to other tables.

A free-text feature can have as many categories as rows, so dictionaries are always DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.text import strip
from driftwatch.operators.lookup import Lookup, estimate_size_in_bytes
from driftwatch.operators.ordered import (
    prefix_scan,
    with_sorted_blocks,
    top_n_per_group,
)
from driftwatch.operators.profiling import union_tables
from driftwatch.schema import LABEL, CATEGORICAL_FEATURES
from driftwatch.session import collect_bounded, create_dataframe

DICTIONARY_SCHEMA = "feature string, category string, code int, train_rows bigint"
COMMON_CATEGORIES = 1000

# A category's label rate gets 50% weight when it has this many rows beyond its first.
SMOOTHING_WEIGHT = 10

_CATEGORY_KEY = ["feature", "category"]


def categories(rows: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot non-null categorical values into `feature` and `category`, keeping `id_cols`."""
    return rows.unpivot(
        list(id_cols), list(CATEGORICAL_FEATURES), *_CATEGORY_KEY
    ).filter("category IS NOT NULL")


def count_categories(train: DataFrame) -> DataFrame:
    """Count the training rows for each feature and category."""
    return (
        categories(train).groupBy(*_CATEGORY_KEY).agg(F.count("*").alias("train_rows"))
    )


def fit_dictionary(train: DataFrame) -> DataFrame:
    """Assign each category a zero-based `code` within its feature, in code point order."""
    counts = with_sorted_blocks(count_categories(train), _CATEGORY_KEY).withColumn(
        "seen", F.lit(1)
    )
    return prefix_scan(counts, ["feature"], ["category"], sums=["seen"]).selectExpr(
        *_CATEGORY_KEY, "int(running_seen - 1) AS code", "train_rows"
    )


def fit_target_ordered_dictionary(train: DataFrame) -> DataFrame:
    """Assign each category a unique `code`, in ascending order of its high-income label rate.

    Rates are smoothed toward the global mean, more strongly for rare categories. A single-row
    category gets zero weight to avoid target leakage. The null category represents values unseen
    in training and is ranked at the global mean.
    """
    prior = train.agg(F.avg(LABEL)).first()[0] or 0.0
    weight = (F.count("*") - 1) / (F.count("*") - 1 + SMOOTHING_WEIGHT)
    category_stats = (
        categories(train, [LABEL])
        .groupBy(*_CATEGORY_KEY)
        .agg(
            F.count("*").alias("train_rows"),
            ((F.avg(LABEL) - prior) * weight).alias("lift"),
        )
    )
    fallbacks = (
        {"feature": name, "train_rows": 0, "lift": 0.0} for name in CATEGORICAL_FEATURES
    )
    schema = "feature string, category string, train_rows bigint, lift double"
    entries = category_stats.unionByName(
        create_dataframe(train.sparkSession, fallbacks, schema)
    )
    sort_cols = ["lift", "category"]
    blocks = with_sorted_blocks(entries, ["feature", *sort_cols]).withColumn(
        "seen", F.lit(1)
    )
    return prefix_scan(blocks, ["feature"], sort_cols, sums=["seen"]).selectExpr(
        *_CATEGORY_KEY, "int(running_seen - 1) AS code", "train_rows"
    )


def with_codes(
    rows: DataFrame,
    dictionary: DataFrame,
    output_cols: Mapping[str, str],
    row_id: Column | str,
) -> DataFrame:
    """Add a code column for each feature in `output_cols`, using a materialized dictionary.

    Values missing from the dictionary fall back to the null category's code, or to the next unused
    code if there is none, and are counted in `unseen_features`.
    """
    fallback = F.coalesce(
        F.max(F.when(F.col("category").isNull(), F.col("code"))), F.count("*")
    )
    stats_df = dictionary.groupBy("feature").agg(
        fallback, estimate_size_in_bytes(dictionary)
    )
    stats = {
        row[0]: row[1:]
        for row in collect_bounded(stats_df, len(CATEGORICAL_FEATURES), "features")
    }
    code_exprs = {}
    for name, column in output_cols.items():
        fallback_code, size_bytes = stats.get(name, (0, 0))
        entries = dictionary.filter(f"feature = '{name}'")
        entries = entries.selectExpr(f"category AS {name}", f"code AS {column}")
        rows = Lookup(entries, size_bytes).join(rows, [name], "left", row_id)
        code_exprs[column] = F.expr(f"coalesce({column}, {fallback_code})")
    unseen_count = F.expr(" + ".join(f"int({column} IS NULL)" for column in code_exprs))
    return rows.withColumns({**code_exprs, "unseen_features": unseen_count})


def encode(rows: DataFrame, dictionary: DataFrame, row_id: str) -> DataFrame:
    """Replace categories with codes from a materialized dictionary and add `unseen_features`."""
    code_cols = {name: f"{name}_code" for name in CATEGORICAL_FEATURES}
    encoded = with_codes(rows, dictionary, code_cols, row_id)
    replaced = encoded.withColumns(
        {name: F.col(column) for name, column in code_cols.items()}
    )
    return replaced.drop(*code_cols.values())


def compute_encoding_skew(
    train: DataFrame, others: Mapping[str, DataFrame]
) -> DataFrame:
    """Count, per table and feature, the rows whose code would change if refitted on that table."""
    spark = train.sparkSession
    tables = {"training": train, **others}
    counts = (
        union_tables({name: categories(df) for name, df in tables.items()})
        .groupBy(*_CATEGORY_KEY)
        .agg(*(F.expr(f"count_if(table_name = '{name}') AS {name}") for name in tables))
    )
    presence_flags = {f"in_{name}": F.expr(f"int({name} > 0)") for name in tables}
    blocks = with_sorted_blocks(counts, _CATEGORY_KEY).withColumns(presence_flags)
    ranked = prefix_scan(blocks, ["feature"], ["category"], sums=list(presence_flags))

    table_structs = ", ".join(f"""struct(
            '{name}' AS table_name, {name} AS filled_rows, in_{name} AS distinct_values,
            IF(training = 0, {name}, 0) AS unseen_rows,
            IF(training > 0 AND running_in_{name} != running_in_training, {name}, 0) AS shifted_rows
        )""" for name in others)
    keys = [
        {"table_name": name, "feature": feature}
        for name in others
        for feature in CATEGORICAL_FEATURES
    ]
    all_keys_df = create_dataframe(spark, keys, "table_name string, feature string")
    count_cols = ("filled_rows", "distinct_values", "unseen_rows", "shifted_rows")
    return (
        ranked.selectExpr("feature", f"inline(array({table_structs}))")
        .unionByName(all_keys_df, allowMissingColumns=True)
        .groupBy("table_name", "feature")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn(
            "skew_share", F.expr("try_divide(unseen_rows + shifted_rows, filled_rows)")
        )
    )


def top_categories(counted: DataFrame, count: int) -> DataFrame:
    """Return the `count` most frequent training categories for each feature."""
    return top_n_per_group(
        counted, ["feature"], [F.desc("train_rows"), "category"], count
    )


def find_unseen_categories(train: DataFrame, inferences: DataFrame) -> DataFrame:
    """Return logged categories unseen in training, with row counts, caller counts and time ranges.

    Common categories are filtered out map-side. The remaining rows are aggregated before the full
    lookup, which avoids shuffling the entire log.
    """
    known = Lookup.of(count_categories(train))
    common = (
        known
        if known.is_small
        else Lookup.of(top_categories(known.rows, COMMON_CATEGORIES))
    )
    logged_categories = categories(
        inferences, ["inference_id", "caller_id", "logged_at"]
    )
    candidates = (
        common.join(logged_categories, _CATEGORY_KEY, "left_anti", "inference_id")
        .groupBy(*_CATEGORY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("caller_id").alias("caller_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    unseen = known.join(candidates, _CATEGORY_KEY, "left_anti", "category")
    stripped = unseen.withColumns(
        {"as_logged": F.col("category"), "category": strip("category")}
    )
    return known.join(stripped, _CATEGORY_KEY, "left", "as_logged").selectExpr(
        "feature",
        "as_logged AS category",
        "row_count",
        "caller_count",
        "first_seen",
        "last_seen",
        "train_rows IS NOT NULL AS known_when_stripped",
    )
