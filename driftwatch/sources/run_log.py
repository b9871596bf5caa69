"""Tracking for training runs: parameters, metrics and artifacts."""

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.session import create_dataframe
from driftwatch.sources import files
from driftwatch.sources.workspace import Workspace

RUN_LOG_SCHEMA = "run_id string, kind string, key string, value string, number double"


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


class RunLog:
    """Training run log with one row per run and key. Logging a run again replaces its rows."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self._table = workspace.table("run_log", RUN_LOG_SCHEMA, key=["run_id"])

    def read(self) -> DataFrame:
        """Return all rows. `value` is always a string; numeric values are also stored in `number`."""
        return self._table.read()

    def by_run(self) -> DataFrame:
        """Return one row per run, with maps of string `parameters` and numeric `metrics`."""

        def collect_map(kind: str, value_column: str) -> Column:
            entry = F.when(F.col("kind") == kind, F.struct("key", value_column))
            return F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(
                f"{kind}s"
            )

        runs = self.read().groupBy("run_id")
        return runs.agg(
            collect_map("parameter", "value"), collect_map("metric", "number")
        )

    def log(
        self, run_id: str, parameters: Mapping[str, Any], metrics: Mapping[str, Any]
    ) -> None:
        """Log a run's parameters and metrics."""
        rows = (
            {
                "run_id": run_id,
                "kind": kind,
                "key": key,
                "value": None if value is None else str(value),
                "number": float(value) if isinstance(value, int | float) else None,
            }
            for kind, entries in (("parameter", parameters), ("metric", metrics))
            for key, value in entries.items()
        )
        self._table.append(create_dataframe(self.workspace.spark, rows, RUN_LOG_SCHEMA))

    def location(self, run_id: str, artifact_name: str) -> str:
        """Return the path of a run artifact."""
        return self.workspace.location(f"runs/{run_id}/{artifact_name}")

    def save(self, run_id: str, artifact_name: str, document: Any) -> None:
        """Save a JSON document as a run artifact."""
        files.write_json(
            self.workspace.spark,
            self.location(run_id, f"{artifact_name}.json"),
            document,
        )
