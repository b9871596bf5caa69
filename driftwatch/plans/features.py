"""Jobs that populate, read and sample the feature store."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, DataSettings, Settings
from driftwatch.operators.cleaning import (
    clean_features,
    clip_to_ranges,
    has_valid_label,
)
from driftwatch.operators.inferences import filter_recent_days
from driftwatch.operators.ordered import with_shuffled_row_numbers
from driftwatch.operators.profiling import union_tables
from driftwatch.operators.sampling import (
    is_held_out,
    sample_with_replacement,
    sample_without_replacement,
)
from driftwatch.plans.validation import raise_if_validation_failed
from driftwatch.schema import (
    FEATURE_TABLE_SCHEMA,
    FEATURES,
    LABEL,
    MONITORED_FEATURES,
    MONITORED_NUMERIC,
)
from driftwatch.session import run_concurrently
from driftwatch.sources import files
from driftwatch.sources.feature_store import (
    ID_COLUMNS,
    TEST,
    TRAIN,
    FeatureStore,
    require_feature_table,
)
from driftwatch.sources.inputs import read_as_stored, read_input
from driftwatch.sources.table import Partitioning, Table
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

SPLITS = ("train", "test")


def init_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the three feature store tables and return their row counts and ID ranges.

    Tables that already have data keep it, and only missing input rows are added to the inference
    log, so this job can run before or after any other.
    """
    store = FeatureStore(Workspace(spark, output_dir))

    def load_table(name: str) -> None:
        store.load_if_new(name, read_as_stored(spark, data_dir, name))

    load_tasks = (
        partial(load_table, TRAIN),
        partial(load_table, TEST),
        partial(store.take_over_log, data_dir),
    )
    run_concurrently(spark, *load_tasks)
    store.create()
    return union_tables(
        {
            name: store.read(name).selectExpr(
                "count(*) AS row_count",
                f"min({ID_COLUMNS[name]}) AS min_id",
                f"max({ID_COLUMNS[name]}) AS max_id",
            )
            for name in store.list_tables()
        }
    )


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean the labelled raw records and overwrite both feature tables with a stratified split."""
    workspace = Workspace(spark, output_dir)
    raise_if_validation_failed(workspace)
    build_features(read_input(spark, data_dir, "census_raw"), workspace, settings.data)
    return (
        processed(workspace)
        .read()
        .select("record_id", "split_name", "row_id", *FEATURES, LABEL)
    )


def processed(workspace: Workspace) -> Table:
    """Return the processed table, which is partitioned by split and keeps each raw record ID."""
    schema = f"record_id bigint, {FEATURE_TABLE_SCHEMA}, split_name string"
    partitioning = Partitioning("split_name", "string", "split_name")
    return workspace.table("processed", schema, folders=partitioning)


def build_features(
    raw_df: DataFrame, workspace: Workspace, settings: DataSettings
) -> dict:
    """Write both splits to the processed table, then the feature store, and report row counts."""
    spark = workspace.spark
    store = FeatureStore(workspace)
    processed_table = processed(workspace)
    cleaned_df = clean_features(raw_df.filter(has_valid_label()))
    is_test = is_held_out(
        cleaned_df, "record_id", LABEL, settings.test_size, settings.seed
    )
    split_df = cleaned_df.withColumn(
        "split_name", F.when(is_test, "test").otherwise("train")
    )
    processed_table.replace(
        with_shuffled_row_numbers(split_df, "record_id", "row_id", apart=is_test)
    )
    train_df, test_df = (processed_table.read(parts=[split]) for split in SPLITS)
    counts = run_concurrently(
        spark,
        partial(store.overwrite_features, TRAIN, train_df),
        partial(store.overwrite_features, TEST, test_df),
        raw_df.filter(~has_valid_label()).count,
    )
    report = dict(zip(("train_rows", "test_rows", "records_set_aside"), counts))
    log.info("Built features: %s", report)
    files.write_json(spark, workspace.location("reports/features.json"), report)
    return report


def append_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = TRAIN,
    tag: str = "",
) -> DataFrame:
    """Clean labelled raw records and append them to a feature table, continuing its ID sequence.

    A missing table is first loaded from the input. Pass a batch `tag` to make reruns idempotent.
    """
    require_feature_table(table)
    workspace = Workspace(spark, output_dir)
    raise_if_validation_failed(workspace)
    store = FeatureStore(workspace)
    store.load_if_new(table, read_input(spark, data_dir, table))
    cleaned_df = clean_features(
        read_input(spark, data_dir, "census_raw").filter(has_valid_label())
    )
    row_count = store.append_features(table, cleaned_df, "record_id", tag)
    log.info("%s now has %d rows", table, row_count)
    return store.read(table)


def read_inference_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the monitored features logged since the start of the lookback window."""
    monitoring = settings.monitoring
    inferences_df = read_input(spark, data_dir, "inference_log")
    current_df = filter_recent_days(
        inferences_df, monitoring.as_of, monitoring.window_days
    )
    return current_df.select(
        "inference_id", "logged_at", *MONITORED_FEATURES, "model_version"
    )


def clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the numeric features of raw records to their valid ranges."""
    clipped_df = clip_to_ranges(read_input(spark, data_dir, "census_raw"))
    return clipped_df.select("record_id", *MONITORED_NUMERIC, "clipped_count")


def sample_reference_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the drift reference snapshot with a reproducible random sample of training rows."""
    train_df = read_input(spark, data_dir, TRAIN)
    return save_snapshot(train_df, Workspace(spark, output_dir), settings.data)


def save_snapshot(
    train: DataFrame, workspace: Workspace, settings: DataSettings
) -> DataFrame:
    """Sample the training rows and save them as the drift reference snapshot."""
    sample_size = settings.reference_sample_size
    seed = settings.seed
    sample_df = sample_without_replacement(train, "row_id", sample_size, seed)
    return workspace.reference_snapshot.replace(sample_df.hint("rebalance"))


def bootstrap_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    draws: int | None = None,
) -> DataFrame:
    """Reproducibly sample the test table with replacement; `draws` defaults to its row count."""
    test_df = read_input(spark, data_dir, TEST)
    return sample_with_replacement(test_df, "row_id", draws, settings.data.seed)
