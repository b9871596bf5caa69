"""Jobs that check, parse and ingest census source files."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.cleaning import clean_features
from driftwatch.operators.deliveries import (
    describe_headers,
    source_field_columns,
    normalize_columns,
    parse_records,
    cast_records,
)
from driftwatch.schema import CENSUS_SOURCE_SCHEMA, FEATURES, LABEL
from driftwatch.session import checkpoint, run_concurrently
from driftwatch.sources import files
from driftwatch.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv_files
from driftwatch.sources.inputs import read_input
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)


def check_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's header with the expected columns and the monitored features."""
    return describe_headers(read_input(spark, data_dir, "census_source"))


def clean_source_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast source fields directly to model features, filling unparseable values with defaults."""
    parsed_df, _ = parse_records(read_input(spark, data_dir, "census_source"))
    return clean_features(parsed_df).select("record_id", *FEATURES)


def ingest_census(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table with typed source records and quarantine malformed lines."""
    workspace = Workspace(spark, output_dir)
    ingest(read_input(spark, data_dir, "census_source"), workspace)
    return workspace.raw.read()


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table with records from a directory of CSV files with the same header."""
    workspace = Workspace(spark, output_dir)
    # Spark validates only the CSV columns a query uses, so checkpoint to prevent column pruning.
    csv_df = normalize_columns(checkpoint(read_csv_files(spark, data_dir)))
    header = ",".join(
        csv_df.drop("record_id", "batch_id", CORRUPT_RECORD_COLUMN).columns
    )
    valid_df = csv_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull())
    rejected_df = csv_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNotNull()).select(
        "record_id",
        "batch_id",
        F.lit(header).alias("header_line"),
        F.col(CORRUPT_RECORD_COLUMN).alias("record_line"),
        F.lit("field_count").alias("reason"),
    )
    _write_ingestion_outputs(
        valid_df.select("record_id", "batch_id", *source_field_columns(csv_df)),
        rejected_df,
        workspace,
    )
    return workspace.raw.read()


def rejected_lines_table(workspace: Workspace) -> Table:
    """Return the quarantine table of lines rejected by the latest ingestion, with reasons."""
    return workspace.table("quarantine/lines", f"{CENSUS_SOURCE_SCHEMA}, reason string")


def ingest(source_df: DataFrame, workspace: Workspace) -> dict:
    """Write the raw and quarantine tables and a report of row counts and class proportions."""
    return _write_ingestion_outputs(*parse_records(source_df), workspace)


def _write_ingestion_outputs(
    parsed_df: DataFrame, rejected_df: DataFrame, workspace: Workspace
) -> dict:
    ingested_obs = Observation()
    rejected_obs = Observation()
    row_count_col = F.count("*").alias("rows")
    typed_df = cast_records(parsed_df).observe(
        ingested_obs, row_count_col, F.avg(LABEL).alias("high_share")
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.raw.replace(typed_df),
        lambda: rejected_lines_table(workspace).replace(
            rejected_df.observe(rejected_obs, row_count_col)
        ),
    )
    row_count = ingested_obs.get["rows"]
    positive_rate = ingested_obs.get["high_share"]
    class_shares = (
        {"0": round(1 - positive_rate, 3), "1": round(positive_rate, 3)}
        if row_count
        else {}
    )
    report = {
        "ingested_rows": row_count,
        "rejected_rows": rejected_obs.get["rows"],
        "class_shares": class_shares,
    }
    log.info("Ingested: %s", report)
    files.write_json(
        workspace.spark, workspace.location("reports/ingestion.json"), report
    )
    return report
