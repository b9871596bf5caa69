"""Profiling jobs for label distributions, numeric statistics and categorical encodings."""

from pyspark.sql import DataFrame, SparkSession

from driftwatch.functions.labels import is_shadow
from driftwatch.operators import encoding
from driftwatch.operators.profiling import (
    class_shares,
    compute_summary_stats,
    union_tables,
)
from driftwatch.operators.value_counts import shared_features
from driftwatch.schema import LABEL, MODEL_FEATURES, NUMERIC_FEATURES
from driftwatch.sources.inputs import read_input, read_inputs
from driftwatch.sources.workspace import Workspace


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class distribution across the raw, training, test and reference tables."""
    table_names = (
        "census_raw",
        "features_train",
        "features_test",
        "reference_snapshot",
    )
    return class_shares(read_inputs(spark, data_dir, *table_names))


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per numeric feature for the raw, training and inference data."""
    tables = read_inputs(
        spark, data_dir, "census_raw", "features_train", "inference_log"
    ).items()
    return union_tables(
        {
            name: compute_summary_stats(df, shared_features(NUMERIC_FEATURES, df))
            for name, df in tables
        }
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the category-to-integer encoding dictionary on the training table and save it."""
    table = Workspace(spark, output_dir).table(
        "category_dictionary", encoding.DICTIONARY_SCHEMA
    )
    return table.replace(
        encoding.fit_dictionary(read_input(spark, data_dir, "features_train"))
    )


def encode_test_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the test table as numeric features using the dictionary fitted on training data."""
    dictionary_df = category_dictionary(spark, data_dir, output_dir)
    encoded_df = encoding.encode(
        read_input(spark, data_dir, "features_test"), dictionary_df, "row_id"
    )
    return encoded_df.select("row_id", *MODEL_FEATURES, LABEL, "unseen_features")


def category_code_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test and inference rows whose encoding would differ if fitted per table."""
    comparison_dfs = read_inputs(spark, data_dir, "features_test", "inference_log")
    return encoding.compute_encoding_skew(
        read_input(spark, data_dir, "features_train"), comparison_dfs
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that appear in production traffic but not in the training data."""
    production_df = read_input(spark, data_dir, "inference_log").filter(~is_shadow())
    return encoding.find_unseen_categories(
        read_input(spark, data_dir, "features_train"), production_df
    )
