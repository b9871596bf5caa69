"""The model registry: stage transition history and the saved trees of each model version."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.times import utc_now
from driftwatch.operators import stages
from driftwatch.operators.encoding import DICTIONARY_SCHEMA
from driftwatch.operators.trees import Model
from driftwatch.schema import (
    MODEL_NODES_SCHEMA,
    SERVED_MODEL,
    STAGE_EVENTS_SCHEMA,
    STAGING,
    UNSTAGED,
)
from driftwatch.session import collect_bounded, create_dataframe
from driftwatch.sources.inputs import read_input
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

# Bounded because models are shipped with every scoring task and transitions are numbered on the driver.
MAX_MODEL_NODES = 1_000_000
MAX_STAGE_TRANSITIONS = 1_000_000


class ChampionChallenger(NamedTuple):
    """A model's champion and challenger versions; either may be None."""

    champion: int | None = None
    challenger: int | None = None


class Registry:
    """Read-only model registry backed by the input tables."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.workspace = Workspace(spark, data_dir)

    def events(self) -> DataFrame:
        """Return all stage transition events."""
        return self._read("stage_events")

    def contenders(self, model_name: str) -> ChampionChallenger:
        """Return the model's current champion and challenger versions."""
        row = stages.contenders(self._events_of(model_name)).first()
        return (
            ChampionChallenger(row.production_version, row.staging_version)
            if row
            else ChampionChallenger()
        )

    def load(self, model_name: str, version: int) -> Model:
        """Load a model version from its saved trees."""
        return self.load_each(model_name, {"model": version})["model"]

    def load_each(
        self, model_name: str, versions: Mapping[str, int | None]
    ) -> dict[str, Model]:
        """Load several model versions, keyed as in `versions`, skipping any that are None."""
        requested_versions = {
            key: version for key, version in versions.items() if version is not None
        }
        nodes_df = self._nodes(model_name).filter(
            F.col("version_no").isin(list(requested_versions.values()))
        )
        nodes = collect_bounded(nodes_df, MAX_MODEL_NODES, "tree nodes to load")
        missing_versions = set(requested_versions.values()) - {
            node.version_no for node in nodes
        }
        if missing_versions:
            raise LookupError(
                f"{model_name} has no saved trees for version {min(missing_versions)}"
            )

        def build_model(version: int) -> Model:
            model = Model.from_nodes(
                node for node in nodes if node.version_no == version
            )
            if not model.coded_features():
                return model
            return replace(
                model, dictionary=self._dictionary(model_name, version).read()
            )

        return {
            key: build_model(version) for key, version in requested_versions.items()
        }

    def _nodes(self, model_name: str) -> DataFrame:
        if model_name == SERVED_MODEL:
            return self._read("model_nodes")
        table = self._other_nodes(model_name)
        return (
            table.read()
            if table.exists()
            else create_dataframe(self.spark, [], MODEL_NODES_SCHEMA)
        )

    def _other_nodes(self, model_name: str) -> Table:
        return self.workspace.table(
            f"{_folder(model_name)}/nodes", MODEL_NODES_SCHEMA, key=["version_no"]
        )

    def _dictionary(self, model_name: str, version: int) -> Table:
        return self.workspace.table(
            f"{_folder(model_name)}/codes_{version}", DICTIONARY_SCHEMA
        )

    def _events_of(self, model_name: str) -> DataFrame:
        return self.events().filter(F.col("model_name") == model_name)

    def _read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.workspace.path, name)


class WritableRegistry(Registry):
    """A workspace's writable registry, seeded from `data_dir` if given and otherwise empty."""

    def __init__(self, workspace: Workspace, data_dir: str | None = None) -> None:
        super().__init__(workspace.spark, workspace.path)
        self.data_dir = data_dir

    def move(self, transitions_df: DataFrame) -> int:
        """Record stage transitions atomically and return their count."""
        transitions = collect_bounded(
            transitions_df, MAX_STAGE_TRANSITIONS, "stage changes"
        )
        transitions.sort(
            key=lambda transition: (transition.model_name, transition.version_no)
        )
        if transitions:
            self._record([transition.asDict() for transition in transitions])
        return len(transitions)

    def version_of_run(self, model_name: str, run_id: str) -> int | None:
        """Return the version registered by a training run, if any."""
        event = self._events_of(model_name).filter(F.col("run_id") == run_id).first()
        return event.version_no if event else None

    def register(self, model_name: str, model: Model, run_id: str) -> int:
        """Save a model as the next version and transition it to Staging, leaving others unchanged.

        The trees are written first and overwrite any left by an interrupted attempt.
        """
        version = (
            self._events_of(model_name).agg(F.max("version_no")).first()[0] or 0
        ) + 1
        if model.coded_features():
            self._dictionary(model_name, version).replace(model.dictionary)
        is_served = model_name == SERVED_MODEL
        nodes_table = (
            self._table("model_nodes")
            if is_served
            else self._other_nodes(model_name).create()
        )
        first_id = (nodes_table.read().agg(F.max("node_id")).first()[0] or 0) + 1
        rows = (
            {**node, "node_id": node_id, "version_no": version}
            for node_id, node in enumerate(model.nodes(), start=first_id)
        )
        nodes_table.append(create_dataframe(self.spark, rows, MODEL_NODES_SCHEMA))
        event_fields = {
            "model_name": model_name,
            "version_no": version,
            "run_id": run_id,
        }
        self._record(
            [{**event_fields, "stage": stage} for stage in (UNSTAGED, STAGING)]
        )
        return version

    def _record(self, transitions: Sequence[Mapping[str, Any]]) -> None:
        last_id, last_changed_at = (
            self.events().agg(F.max("event_id"), F.max("changed_at")).first()
        )
        changed_at = max(
            utc_now(), (last_changed_at or datetime.min) + timedelta(seconds=1)
        )
        rows = (
            {**transition, "event_id": event_id, "changed_at": changed_at}
            for event_id, transition in enumerate(transitions, start=(last_id or 0) + 1)
        )
        self._table("stage_events").append(
            create_dataframe(self.spark, rows, STAGE_EVENTS_SCHEMA)
        )

    def _read(self, name: str) -> DataFrame:
        return self._table(name).read()

    def _table(self, name: str) -> Table:
        table = self.workspace.own(name)
        if not table.exists() and self.data_dir is not None:
            table.replace(read_input(self.spark, self.data_dir, name))
        return table.create()


def _folder(model_name: str) -> str:
    """Return a model's directory, escaping characters outside `[a-z0-9_]` as their code points."""
    return "registry/models/" + re.sub(
        "[^a-z0-9_]", lambda match: f"-{ord(match[0])}-", model_name
    )
