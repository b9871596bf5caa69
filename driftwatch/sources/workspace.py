"""The output directory where jobs store their tables and artifacts."""

import logging
import uuid
from typing import Any

from pyspark.sql import SparkSession

from driftwatch.schema import (
    CENSUS_RAW_SCHEMA,
    FEATURE_TABLE_SCHEMA,
    INFERENCE_LOG_SCHEMA,
    MODEL_NODES_SCHEMA,
    SERVED_REQUESTS_SCHEMA,
    STAGE_EVENTS_SCHEMA,
)
from driftwatch.session import get_shared_dir
from driftwatch.sources.table import Table, partition_by_day

log = logging.getLogger(__name__)

# Workspace table definitions for the input tables that jobs write newer versions of.
WORKSPACE_TABLES: dict[str, dict[str, Any]] = {
    "census_raw": {"name": "raw", "layout": CENSUS_RAW_SCHEMA},
    "features_train": {"name": "store/features_train", "layout": FEATURE_TABLE_SCHEMA},
    "features_test": {"name": "store/features_test", "layout": FEATURE_TABLE_SCHEMA},
    "inference_log": {
        "name": "store/features_inference",
        "layout": f"{INFERENCE_LOG_SCHEMA}, scored_here boolean, event_date date",
        "folders": partition_by_day("logged_at"),
    },
    "served_requests": {
        "name": "serving/telemetry",
        "layout": SERVED_REQUESTS_SCHEMA,
        "folders": partition_by_day("finished_at"),
    },
    "reference_snapshot": {
        "name": "reference_snapshot",
        "layout": FEATURE_TABLE_SCHEMA,
    },
    "stage_events": {"name": "registry/stage_events", "layout": STAGE_EVENTS_SCHEMA},
    "model_nodes": {
        "name": "registry/model_nodes",
        "layout": MODEL_NODES_SCHEMA,
        "key": ["version_no"],
    },
}


class Workspace:
    """An output directory. Defaults to a new directory under the cluster's shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        if path is None:
            path = f"{get_shared_dir(spark)}/driftwatch-{uuid.uuid4().hex}"
            log.info("Writing to %s", path)
        self.path = str(path).rstrip("/")

    def location(self, name: str) -> str:
        """Return the path of a file or directory in the workspace."""
        return f"{self.path}/{name}"

    def table(self, name: str, layout: str, **options: Any) -> Table:
        """Return the named table, passing `options` through to `Table`."""
        return Table(self.spark, self.location(name), layout, **options)

    def own(self, input_name: str) -> Table:
        """Return the workspace's version of an input table."""
        return self.table(**WORKSPACE_TABLES[input_name])

    @property
    def raw(self) -> Table:
        """Ingested records, typed but not yet validated."""
        return self.own("census_raw")

    @property
    def released(self) -> Table:
        """Records from batches that passed validation."""
        return self.table("released", CENSUS_RAW_SCHEMA)

    @property
    def reference_snapshot(self) -> Table:
        """The drift baseline of the most recently trained model."""
        return self.own("reference_snapshot")
