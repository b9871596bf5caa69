"""Jobs that validate and profile prediction request bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.requests import (
    ACCEPTED_SCHEMA,
    REJECTED_SCHEMA,
    check_bodies,
    default_usage,
    split_rejected_requests,
)
from driftwatch.schema import FEATURES
from driftwatch.session import run_concurrently
from driftwatch.sources.inputs import read_input
from driftwatch.sources.workspace import Workspace


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate request bodies, apply defaults, and write accepted and rejected rows separately."""
    workspace = Workspace(spark, output_dir)
    valid_df, invalid_df = split_rejected_requests(
        read_input(spark, data_dir, "predict_requests").distinct()
    )
    accepted_df, rejected_df = run_concurrently(
        spark,
        lambda: workspace.table("requests/accepted", ACCEPTED_SCHEMA).replace(valid_df),
        lambda: workspace.table("requests/rejected", REJECTED_SCHEMA).replace(
            invalid_df
        ),
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "request_id",
        F.expr("violations IS NULL AS accepted"),
        F.expr("coalesce(violations, array()) AS violations"),
        *FEATURES,
    )


def request_default_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields each caller omits, since applied defaults can be mistaken for drift."""
    requests_df = read_input(spark, data_dir, "predict_requests")
    return default_usage(
        check_bodies(requests_df.select("request_id", "caller_id", "body"))
    )
