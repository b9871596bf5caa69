"""The feature store: a training table, a test table and the inference log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.times import timestamp_literal
from driftwatch.operators.inferences import filter_recent_days
from driftwatch.operators.ordered import with_row_numbers
from driftwatch.schema import FEATURES, LABEL, MONITORED_FEATURES
from driftwatch.sources.history import unseen_rows
from driftwatch.sources.inputs import input_path, get_input_fingerprint, input_exists
from driftwatch.sources.manifest import WriteTag
from driftwatch.sources.table import Table, require_columns
from driftwatch.sources.workspace import Workspace

TRAIN = "features_train"
TEST = "features_test"
INFERENCES = "features_inference"
ID_COLUMNS = {TRAIN: "row_id", TEST: "row_id", INFERENCES: "inference_id"}
INPUT_NAMES = {TRAIN: TRAIN, TEST: TEST, INFERENCES: "inference_log"}

# IDs for served requests start here to avoid collisions with late-arriving IDs from other servers.
SERVED_ID_OFFSET = 2**62

_TASK_BITS = 16
_ROW_IN_TASK_BITS = 33


def require_feature_table(name: str) -> None:
    """Raise `ValueError` unless `name` is the training or test table."""
    if name not in (TRAIN, TEST):
        raise ValueError(f"features go to {TRAIN} or {TEST}, not to {name!r}")


class FeatureStore:
    """Feature store tables in a workspace. Missing tables are created empty."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._tables = {
            name: workspace.own(source) for name, source in INPUT_NAMES.items()
        }
        # Cache the max inference ID by log revision to avoid a scan in every micro-batch.
        self._highest_ids: dict[int, int] = {}
        self.create()

    def create(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for table in self._tables.values():
            table.create()

    def list_tables(self) -> list[str]:
        """Return the names of the existing tables."""
        return sorted(name for name, table in self._tables.items() if table.exists())

    def table(self, name: str) -> Table:
        """Return the named table, raising `ValueError` if the name is unknown."""
        if name not in self._tables:
            raise ValueError(
                f"the store has no table {name!r}, only {sorted(self._tables)}"
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read all rows of the named table."""
        return self.table(name).read()

    def inference_window(self, as_of: datetime, days: int) -> DataFrame:
        """Read the last `days` days of inferences, using date partition pruning."""
        return filter_recent_days(self.read(INFERENCES), as_of, days)

    def inference_count(self) -> int:
        """Return the row count of the inference log."""
        return self.read(INFERENCES).count()

    def load(self, name: str, df: DataFrame) -> None:
        """Overwrite the training or test table with rows that already have IDs."""
        self._feature_table(name).replace(df)

    def load_if_new(self, name: str, df: DataFrame) -> None:
        """Load the training or test table if it has never been written."""
        if not self.table(name).was_written():
            self.load(name, df)

    def take_over_log(self, data_dir: str) -> None:
        """Ingest new rows from the `inference_log` input in `data_dir`, if it exists."""
        spark = self._workspace.spark
        source = INPUT_NAMES[INFERENCES]
        if input_exists(spark, data_dir, source):
            tag = f"{source} {get_input_fingerprint(spark, data_dir, source)}"
            if not self._tables[INFERENCES].has(tag):
                source_df = spark.read.parquet(input_path(data_dir, source))
                self.append_logged(source_df, tag)

    def overwrite_features(self, name: str, df: DataFrame) -> int:
        """Overwrite the training or test table and return its row count."""
        return self._feature_table(name).replace(df).count()

    def append_features(
        self, name: str, df: DataFrame, order_col: str, tag: str = ""
    ) -> int:
        """Append rows to the training or test table and return its new row count.

        New rows get consecutive IDs after the current maximum, sorted by the ID column `order_col`.
        """
        table = self._feature_table(name)
        require_columns(df, [order_col, *FEATURES, LABEL])
        start_id = _get_max_value(table.read(), "row_id", -1) + 1
        table.append(with_row_numbers(df, [order_col], "row_id", start_id), tag)
        return table.read().count()

    def append_logged(self, df: DataFrame, tag: WriteTag | str = "") -> None:
        """Append inferences that already have IDs, skipping those already in the log."""
        table = self._tables[INFERENCES]
        dedup_keys = ["inference_id", "logged_at", "model_version"]
        require_columns(df, dedup_keys)
        new_df = unseen_rows(df, dedup_keys, tag, table).withColumn(
            "scored_here", F.lit(False)
        )
        # Rows keep their input partitioning unless they are deduplicated against earlier writes.
        table.append(
            table.gathered(new_df, as_read=not table.was_written(without=tag)), tag
        )

    def log_inferences(
        self,
        scored_df: DataFrame,
        order_cols: Sequence[str],
        default_ts: datetime,
        tag: str = "",
    ) -> DataFrame:
        """Append scored rows to the log with new consecutive IDs and return the written rows.

        A missing or null `logged_at` is set to `default_ts`. Request and caller IDs are optional.
        """
        require_columns(
            scored_df,
            [*MONITORED_FEATURES, "prediction", "prediction_proba", "model_version"],
        )
        missing_cols = {"logged_at", "request_id", "caller_id"} - set(scored_df.columns)
        filled_df = scored_df.withColumns(
            dict.fromkeys(sorted(missing_cols), F.lit(None))
        ).withColumn(
            "logged_at", F.coalesce("logged_at", timestamp_literal(default_ts))
        )
        max_id = self._highest_inference_id()
        numbered_df = with_row_numbers(
            filled_df, order_cols, "inference_id", max_id + 1
        )
        constants = (
            {"logged_at": timestamp_literal(default_ts)}
            if "logged_at" in missing_cols
            else {}
        )
        partitioned_df = self._tables[INFERENCES].gathered(
            numbered_df, one_part=bool(constants)
        )
        return self._log_own(partitioned_df, max_id, tag, **constants)

    def log_served(self, scored_df: DataFrame, tag: WriteTag) -> None:
        """Append streaming predictions with new non-consecutive IDs, avoiding a count and a sort.

        Each ID encodes the row's partition and its offset within it. The input must be read
        directly from files so that IDs are stable across task retries.
        """
        max_id = self._highest_inference_id()
        row_offset = F.monotonically_increasing_id() % 2**_ROW_IN_TASK_BITS
        id_offset = F.shiftleft(row_offset, _TASK_BITS) + F.spark_partition_id()
        start_id = max(max_id + 1, SERVED_ID_OFFSET)
        numbered_df = scored_df.coalesce(2**_TASK_BITS).withColumn(
            "inference_id", start_id + id_offset
        )
        self._log_own(numbered_df, max_id, tag)

    def _highest_inference_id(self) -> int:
        """Return the max ID, first ingesting workspace input files so the log won't shadow them."""
        table = self._tables[INFERENCES]
        if (cached_id := self._highest_ids.get(table.revision())) is not None:
            return cached_id
        self.take_over_log(self._workspace.path)
        return (
            _get_max_value(table.read(), "inference_id", 0)
            if table.was_written()
            else 0
        )

    def _log_own(
        self,
        numbered_df: DataFrame,
        max_id: int,
        tag: WriteTag | str,
        **constants: Column,
    ) -> DataFrame:
        table = self._tables[INFERENCES]
        flagged_df = numbered_df.withColumn("scored_here", F.lit(True))
        max_id_expr = F.greatest(F.max("inference_id"), F.lit(max_id))
        written_df, (max_id,) = table.append_measured(
            flagged_df, tag, max_id_expr, **constants
        )
        self._highest_ids = {table.revision(): max_id}
        return written_df

    def _feature_table(self, name: str) -> Table:
        require_feature_table(name)
        return self._tables[name]


def _get_max_value(df: DataFrame, column: str, default: int) -> int:
    max_value = df.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value
