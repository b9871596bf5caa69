"""Data quality jobs that validate raw records before they are used for training."""

import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.expectations import (
    RAW_TABLE_SUITE,
    RECORD_RULES,
    RESULT_SCHEMA,
    top_invalid_values,
    validate_groups,
    split_invalid_rows,
    suite_report,
)
from driftwatch.operators.lookup import Lookup
from driftwatch.schema import CENSUS_RAW_SCHEMA
from driftwatch.session import collect_bounded, create_dataframe, run_concurrently
from driftwatch.sources import files
from driftwatch.sources.inputs import read_as_stored, read_input
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

REPORT_FILE = "reports/validation.json"
BATCH_VALIDATION_SCHEMA = (
    "batch_id bigint, row_count bigint, passed_checks int, failed_checks array<string>, "
    "passed boolean"
)


class ValidationError(RuntimeError):
    """Raised when a table has failed validation and must not be used."""


def validate_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 21 checks on the raw table in one pass and report per-check and overall results.

    A missing table fails every check. Once a failure is recorded in an output directory, building
    feature tables there from the full raw table is blocked until a later validation passes.
    """
    try:
        report_df = suite_report(
            read_as_stored(spark, data_dir, "census_raw"), RAW_TABLE_SUITE
        )
        results = [
            row.asDict()
            for row in collect_bounded(report_df, len(RAW_TABLE_SUITE), "checks")
        ]
    except FileNotFoundError as error:
        log.error("Nothing to validate: %s", error)
        failure = {"success": False, "suite_passed": False}
        results = [
            {"check_name": check.kind, "column_name": check.column, **failure}
            for check in RAW_TABLE_SUITE
        ]
    failed_checks = [
        f"{r['check_name']}:{r['column_name']}" for r in results if not r["success"]
    ]
    summary = {
        "suite_passed": not failed_checks,
        "passed_checks": len(results) - len(failed_checks),
        "total_checks": len(results),
        "failed_checks": failed_checks,
    }
    log.log(
        logging.WARNING if failed_checks else logging.INFO, "Validation: %s", summary
    )
    try:
        path = Workspace(spark, output_dir).location(REPORT_FILE)
        files.write_json(spark, path, {**summary, "results": results})
    except (Py4JError, PySparkException, OSError) as error:
        log.warning("The validation report could not be written: %s", error)
    return create_dataframe(spark, results, f"{RESULT_SCHEMA}, suite_passed boolean")


def raise_if_validation_failed(workspace: Workspace) -> None:
    """Raise `ValidationError` if the latest validation of the raw table failed."""
    path = workspace.location(REPORT_FILE)
    if files.exists(workspace.spark, path):
        report = files.read_json(workspace.spark, path)
        if not report["suite_passed"]:
            raise ValidationError(
                f"the raw table failed {report['failed_checks']}; see {path}"
            )


def validate_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 21 checks on each ingested batch and publish the batches that pass them all."""
    workspace = Workspace(spark, output_dir)
    publish_valid_batches(read_as_stored(spark, data_dir, "census_raw"), workspace)
    return batch_verdicts(workspace).read()


def batch_verdicts(workspace: Workspace) -> Table:
    """Return the table of per-batch results from the latest validation."""
    return workspace.table("batch_verdicts", BATCH_VALIDATION_SCHEMA)


def publish_valid_batches(raw_df: DataFrame, workspace: Workspace) -> dict:
    """Write the validation results and valid batches; return the passed and failed batch counts."""
    results_df = batch_verdicts(workspace).replace(
        validate_groups(raw_df, RAW_TABLE_SUITE, "batch_id")
    )
    num_passed, num_failed = results_df.agg(
        F.count_if("passed"), F.count_if(~F.col("passed"))
    ).first()
    if num_passed:
        valid_batches = Lookup.of_stored(results_df.filter("passed").select("batch_id"))
        workspace.released.replace(
            valid_batches.join(raw_df, ["batch_id"], "left_semi", "record_id")
        )
    else:
        workspace.released.replace(
            create_dataframe(workspace.spark, [], CENSUS_RAW_SCHEMA)
        )
    log.info("Released %d batches and blocked %d", num_passed, num_failed)
    return {"passed_batches": num_passed, "blocked_batches": num_failed}


def quarantine_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split records into clean and quarantine tables; return each invalid record's violations."""
    workspace = Workspace(spark, output_dir)
    valid_df, invalid_df = split_invalid_rows(
        read_input(spark, data_dir, "census_raw"), RECORD_RULES
    )
    _, quarantined_df = run_concurrently(
        spark,
        lambda: clean_records(workspace).replace(valid_df),
        lambda: quarantine_table(workspace).replace(invalid_df),
    )
    return quarantined_df.select("record_id", "batch_id", "violations", "is_strict")


def clean_records(workspace: Workspace) -> Table:
    """Return the table of raw records that satisfy every rule."""
    return workspace.table("clean_records", CENSUS_RAW_SCHEMA)


def quarantine_table(workspace: Workspace) -> Table:
    """Return the table of raw records that violate a rule, with all original columns."""
    schema = f"{CENSUS_RAW_SCHEMA}, violations array<string>, is_strict boolean"
    return workspace.table("quarantine/records", schema)


def unexpected_values(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """List each column's most frequent invalid values to help diagnose validation failures."""
    return top_invalid_values(
        read_input(spark, data_dir, "census_raw"), RECORD_RULES, count
    )
