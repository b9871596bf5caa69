"""End-to-end training pipeline, from input files or a drift alert to the promotion decision."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.functions.times import to_naive_utc
from driftwatch.operators.profiling import fingerprint
from driftwatch.plans.evaluation import evaluate
from driftwatch.plans.features import build_features
from driftwatch.plans.ingestion import ingest
from driftwatch.plans.monitoring import (
    check_and_alert,
    count_window_values,
    measure_drift,
)
from driftwatch.plans.promotion import apply_evaluation_record
from driftwatch.plans.training import train_and_register
from driftwatch.plans.validation import publish_valid_batches
from driftwatch.schema import NO_VERSION
from driftwatch.session import create_dataframe
from driftwatch.sources import files
from driftwatch.sources.alerts import AlertLog, collect_by_check_time
from driftwatch.sources.feature_store import TEST, TRAIN, FeatureStore
from driftwatch.sources.inputs import get_input_fingerprint, read_as_stored, read_inputs
from driftwatch.sources.registry import WritableRegistry
from driftwatch.sources.run_log import new_run_id
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

RAN, REUSED, BLOCKED = "ran", "reused", "blocked"

END_TO_END_SCHEMA = (
    "ingested_rows bigint, passed_batches bigint, blocked_batches bigint, train_rows bigint, "
    "test_rows bigint, staging_version string, production_before string, staging_auc double, "
    "production_auc double, promoted boolean, production_after string"
)
STAGES_SCHEMA = (
    "stage_no int, stage string, action string, changed array<string>, outputs string"
)
OUTCOME_SCHEMA = (
    "retrained boolean, train_rows bigint, test_rows bigint, staging_version string, "
    "staging_auc double, production_auc double, promoted boolean, drift_score_after double"
)
REQUESTED_RUN_FILE = "stages/requested_run.json"


class StageResult(NamedTuple):
    """A stage's execution status, changed dependencies and outputs."""

    stage: str
    action: str
    changed: list[str]
    outputs: dict[str, Any]


class TrainingJob:
    """A six-stage pipeline in which each stage reads the previous stage's workspace output.

    Each stage checkpoints the parameters and input it ran with. It reruns only if those changed,
    its output tables were overwritten or it never completed, so an interrupted job can resume.
    Input tables are compared by content fingerprint: new data that fails validation leaves the
    features and the model unchanged.
    """

    stages = ("ingest", "validate", "build_features", "train", "evaluate", "promote")

    def __init__(
        self, workspace: Workspace, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = workspace.spark
        self.workspace = workspace
        self.data_dir = data_dir
        self.settings = settings
        self.store = FeatureStore(workspace)
        self.registry = WritableRegistry(workspace, data_dir)

    def run(self) -> list[StageResult]:
        """Run all stale stages. Downstream stages are blocked if no batch passes validation."""
        results, blocked = [], False
        for stage in self.stages:
            result = (
                StageResult(stage, BLOCKED, [], {})
                if blocked
                else self.run_stage(stage)
            )
            blocked = blocked or result.outputs.get("passed_batches") == 0
            results.append(result)
        return results

    def run_and_sum_up(self) -> dict[str, Any]:
        """Call `run` and return the stage outputs, model versions and promotion decision."""
        results = self.run()
        outputs = {
            key: value for result in results for key, value in result.outputs.items()
        }
        if retrained := results[-1].action != BLOCKED:
            previous_version = outputs["production_version"]
        else:
            champion = self.registry.contenders(self.settings.model.name).champion
            previous_version = NO_VERSION if champion is None else str(champion)
            outputs |= {"train_rows": 0, "test_rows": 0, "should_promote": False}
        return outputs | {
            "retrained": retrained,
            "promoted": outputs["should_promote"],
            "production_before": previous_version,
            "production_after": (
                outputs["staging_version"]
                if outputs["should_promote"]
                else previous_version
            ),
        }

    def run_stage(self, stage: str) -> StageResult:
        """Run one stage unless it is up to date. The upstream stage must have completed."""
        dependencies = self._depends_on(stage)
        checkpoint = self._record(stage)
        tables = self._tables_written_by(stage)
        previous_dependencies = checkpoint.get("depends_on", {})
        changed = sorted(
            key
            for key, value in dependencies.items()
            if previous_dependencies.get(key) != value
        )
        if "outputs" in checkpoint:
            if checkpoint["revisions"] != [table.revision() for table in tables]:
                changed.append("outputs")
            if not changed:
                return StageResult(stage, REUSED, [], checkpoint["outputs"])
        # Reuse an interrupted attempt's run ID so training can find any version it registered.
        checkpoint = {
            "depends_on": dependencies,
            "run_id": new_run_id() if changed else checkpoint["run_id"],
        }
        files.write_json(self.spark, self._record_path(stage), checkpoint)
        log.info("Running %s", stage)
        checkpoint["outputs"] = self._carry_out(stage, checkpoint["run_id"])
        checkpoint["revisions"] = [table.revision() for table in tables]
        checkpoint["produced"] = [
            fingerprint(table.read()) for table in tables
        ] or checkpoint["run_id"]
        files.write_json(self.spark, self._record_path(stage), checkpoint)
        return StageResult(stage, RAN, changed, checkpoint["outputs"])

    def _carry_out(self, stage: str, run_id: str) -> dict[str, Any]:
        workspace = self.workspace
        settings = self.settings
        match stage:
            case "ingest":
                input_dfs = read_inputs(
                    self.spark, self.data_dir, *settings.data.deliveries
                )
                return ingest(reduce(DataFrame.union, input_dfs.values()), workspace)
            case "validate":
                return publish_valid_batches(self._raw_records(), workspace)
            case "build_features":
                return build_features(
                    workspace.released.read(), workspace, settings.data
                )
            case "train":
                train_df = self.store.read(TRAIN)
                test_df = self.store.read(TEST)
                return {
                    "version": train_and_register(
                        train_df, test_df, self.registry, settings, run_id
                    )
                }
            case "evaluate":
                evaluation = evaluate(
                    self.store.read(TEST), self.registry, workspace, settings
                )
                if evaluation is None:
                    raise LookupError(
                        f"{settings.model.name} has no challenger to evaluate"
                    )
                return evaluation
            case _:
                return {"moved_versions": apply_evaluation_record(self.registry)}

    def _tables_written_by(self, stage: str) -> list[Table]:
        return {
            "ingest": [self.workspace.raw],
            "validate": [self.workspace.released],
            "build_features": [self.store.table(TRAIN), self.store.table(TEST)],
        }.get(stage, [])

    def _depends_on(self, stage: str) -> dict[str, Any]:
        if stage not in self.stages:
            raise ValueError(f"there is no stage {stage!r}, only {self.stages}")
        data_settings = self.settings.data
        sampling_params = {
            "seed": data_settings.seed,
            "reference_sample_size": data_settings.reference_sample_size,
        }
        stage_params = {
            "build_features": {
                "test_size": data_settings.test_size,
                "seed": data_settings.seed,
            },
            "train": asdict(self.settings.model) | sampling_params,
            "evaluate": asdict(self.settings.promotion),
        }.get(stage, {})
        stage_index = self.stages.index(stage)
        if stage_index == 0:
            return stage_params | self._occasion()
        upstream_stage = self.stages[stage_index - 1]
        checkpoint = self._record(upstream_stage)
        if "outputs" not in checkpoint:
            raise RuntimeError(
                f"{stage} can't run before {upstream_stage} has finished"
            )
        return stage_params | {upstream_stage: checkpoint["produced"]}

    def _occasion(self) -> dict[str, Any]:
        input_names = self.settings.data.deliveries
        return {
            "deliveries": [
                get_input_fingerprint(self.spark, self.data_dir, name)
                for name in input_names
            ]
        }

    def _raw_records(self) -> DataFrame:
        return self.workspace.raw.read()

    def _record(self, stage: str) -> dict[str, Any]:
        path = self._record_path(stage)
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def _record_path(self, stage: str) -> str:
        return self.workspace.location(f"stages/{stage}.json")


class RequestedTraining(TrainingJob):
    """A run triggered by retraining requests. It trains a new version even on unchanged data.

    Input is ingested once per run. A resumed run therefore leaves newly arrived data for the next
    run and never registers a second version.
    """

    def __init__(
        self, workspace: Workspace, data_dir: str, settings: Settings, run_id: str
    ) -> None:
        super().__init__(workspace, data_dir, settings)
        self.run_id = run_id

    def _occasion(self) -> dict[str, Any]:
        return {"run": self.run_id}

    def _depends_on(self, stage: str) -> dict[str, Any]:
        return super()._depends_on(stage) | (
            self._occasion() if stage == "train" else {}
        )

    def _carry_out(self, stage: str, run_id: str) -> dict[str, Any]:
        return super()._carry_out(stage, self.run_id)


class TrainingFromRawRecords(RequestedTraining):
    """A requested run that starts from the typed raw records and ends with another drift check.

    The check reads the inference log only if `counted` (the window's value counts) is not provided.
    """

    stages = TrainingJob.stages[1:]

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        settings: Settings,
        run_id: str,
        counted: DataFrame | None = None,
    ) -> None:
        super().__init__(workspace, data_dir, settings, run_id)
        self.counted = counted

    def run_and_sum_up(self) -> dict[str, Any]:
        """Run the pipeline and, if it retrained, add `drift_score_after` for the new baseline."""
        summary = super().run_and_sum_up()
        if summary["retrained"]:
            baseline_df = self.workspace.reference_snapshot.read()
            inferences_df = read_as_stored(self.spark, self.data_dir, "inference_log")
            drift_df = measure_drift(
                baseline_df, inferences_df, self.settings.monitoring, self.counted
            )
            summary["drift_score_after"] = drift_df.select("drift_score").first()[0]
        return summary

    def _raw_records(self) -> DataFrame:
        return read_as_stored(self.spark, self.data_dir, "census_raw")


def retrainings(workspace: Workspace) -> Table:
    """Return the table that stores the run ID and summary for each processed retraining request."""
    summary_schema = f"retrained boolean, {END_TO_END_SCHEMA}, drift_score_after double"
    return workspace.table(
        "retrainings", f"triggered_at timestamp_ntz, run_id string, {summary_schema}"
    )


def answer_requests(
    workspace: Workspace, training: Callable[[str], RequestedTraining]
) -> dict[str, Any] | None:
    """Process all pending requests, regardless of age, and return the last run's summary, if any.

    Each run handles all requests pending when it starts. These are checkpointed first, so an
    interrupted run resumes with only those requests, and any added since go to the next run.
    """
    spark = workspace.spark
    path = workspace.location(REQUESTED_RUN_FILE)
    requests, processed, summary = (
        AlertLog(workspace).requests,
        retrainings(workspace),
        None,
    )
    while (
        pending := collect_by_check_time(requests).keys()
        - collect_by_check_time(processed).keys()
    ):
        checkpoint = (
            files.read_json(spark, path)
            if files.exists(spark, path)
            else {"requests": []}
        )
        request_times = pending.intersection(
            map(datetime.fromisoformat, checkpoint["requests"])
        )
        if not request_times:
            request_times, checkpoint = pending, {
                "run_id": new_run_id(),
                "requests": sorted(pending),
            }
            files.write_json(spark, path, checkpoint)
        summary = training(checkpoint["run_id"]).run_and_sum_up() | {
            "run_id": checkpoint["run_id"]
        }
        rows = (
            summary | {"triggered_at": triggered_at}
            for triggered_at in sorted(request_times)
        )
        processed.append(create_dataframe(spark, rows, processed.layout).coalesce(1))
    return summary


def retrain_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the training pipeline from ingestion to promotion and return a one-row summary."""
    job = TrainingJob(Workspace(spark, output_dir), data_dir, settings)
    return create_dataframe(spark, [job.run_and_sum_up()], END_TO_END_SCHEMA)


def rerun_changed_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    stage: str | None = None,
) -> DataFrame:
    """Rerun the training stages whose input or parameters changed, limited to `stage` if given.

    Return one row per stage: whether it ran or was reused, what changed, and its outputs.
    """
    job = TrainingJob(Workspace(spark, output_dir), data_dir, settings)
    rows = (
        {
            **result._asdict(),
            "stage_no": job.stages.index(result.stage) + 1,
            "outputs": json.dumps(result.outputs),
        }
        for result in ([job.run_stage(stage)] if stage else job.run())
    )
    return create_dataframe(spark, rows, STAGES_SCHEMA)


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check for drift and, once per alert, retrain, apply the promotion gate and recheck drift.

    Retraining is triggered by persisted requests, so the job also processes requests from earlier
    checks and resumes a run that was interrupted after replacing the baseline. It reports the run
    it executed or, on a rerun, the one that already processed this check's request.
    """
    workspace = Workspace(spark, output_dir)
    monitoring = settings.monitoring
    inferences_df = read_as_stored(spark, data_dir, "inference_log")
    reference_df = read_as_stored(spark, data_dir, "reference_snapshot")
    window_counts_df = count_window_values(inferences_df, monitoring)
    drift_check = check_and_alert(
        reference_df, inferences_df, workspace, monitoring, window_counts_df
    )
    job_factory = partial(
        TrainingFromRawRecords, workspace, data_dir, settings, counted=window_counts_df
    )
    summary = answer_requests(workspace, job_factory)
    if summary is None:
        previous_run = collect_by_check_time(retrainings(workspace)).get(
            to_naive_utc(monitoring.as_of)
        )
        summary = previous_run.asDict() if previous_run else {}
    if not summary.get("retrained"):
        summary = {"retrained": False, "promoted": False}
    schema = f"drift_score double, drift_detected boolean, {OUTCOME_SCHEMA}"
    return create_dataframe(spark, [drift_check | summary], schema)
