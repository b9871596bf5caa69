"""Streaming job that keeps the daily drift checks up to date and raises alerts."""

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.config import Settings
from driftwatch.functions.times import start_of_day
from driftwatch.operators import drift
from driftwatch.operators.value_counts import (
    COUNTS_SCHEMA,
    VALUE_COLUMNS,
    daily_counts,
    reference_counts,
)
from driftwatch.schema import MONITORED_FEATURES
from driftwatch.session import collect_bounded
from driftwatch.sources.alerts import AlertLog
from driftwatch.sources.inputs import stream_input
from driftwatch.sources.manifest import WriteTag
from driftwatch.sources.table import partition_by_day
from driftwatch.sources.workspace import Workspace
from driftwatch.streaming.batches import increment_counters, for_each_batch

# Values are keyed by their hash, which is never null. Values whose hashes collide are updated together.
DAILY_COUNTS_SCHEMA = f"value_hash bigint, {COUNTS_SCHEMA}, event_date date"

MAX_DATES = 100_000


class DriftMonitor:
    """Merges each micro-batch into daily value counts and recomputes the affected drift checks.

    Checks use these counts rather than the inference log. A check that detects drift raises an
    alert once event time reaches its check date, or the stream catches up and terminates. Late
    data updates the check, but never repeats or retracts the alert.
    """

    def __init__(
        self, workspace: Workspace, reference_df: DataFrame, settings: Settings
    ) -> None:
        self.workspace = workspace
        self.reference = reference_df
        self.settings = settings
        key_columns = ["event_date", "value_hash"]
        partitioning = partition_by_day("event_date")
        counts_table = workspace.table(
            "daily_value_counts",
            DAILY_COUNTS_SCHEMA,
            key=key_columns,
            folders=partitioning,
        )
        checks_schema = f"check_date date, {drift.SUMMARY_SCHEMA}"
        self.counts = counts_table.create()
        self.checks = workspace.table(
            "drift_scores", checks_schema, key=["check_date"]
        ).create()
        self._drifted: dict[date, dict] = {}
        self._alerted: set[date] = set()
        self._unchecked = set(settings.monitoring.check_dates)
        self._note(self.checks.read())

    def run(
        self, data_dir: str, after_alerts: Callable[[], object] = lambda: None
    ) -> None:
        """Process the inference log in `data_dir`, calling `after_alerts` whenever alerts are raised."""

        def raise_due_alerts(cutoff_date: date) -> None:
            due_dates = {
                check_date for check_date in self._drifted if check_date <= cutoff_date
            } - self._alerted
            if due_dates:
                AlertLog(self.workspace).raise_alerts(
                    {start_of_day(d): self._drifted[d] for d in due_dates}
                )
                after_alerts()
                self._alerted |= due_dates

        def process_batch(batch_df: DataFrame, tag: WriteTag) -> None:
            batch_counts_df = daily_counts(batch_df, MONITORED_FEATURES)
            batch_counts_df = batch_counts_df.withColumn(
                "value_hash", F.xxhash64(*VALUE_COLUMNS)
            )
            changed_dates_df = (
                increment_counters(self.counts, batch_counts_df, ["rows"], tag)
                .select("event_date")
                .distinct()
            )
            self._revise(
                day for (day,) in collect_bounded(changed_dates_df, MAX_DATES, "dates")
            )
            raise_due_alerts(
                max(map(date.fromisoformat, self.counts.parts()), default=date.min)
            )

        stream_settings = self.settings.stream
        inferences_df = stream_input(
            self.workspace.spark, data_dir, "inference_log", stream_settings
        )
        monitored_df = inferences_df.select("logged_at", *MONITORED_FEATURES).dropna(
            subset="logged_at"
        )
        for_each_batch(
            monitored_df,
            "drift_monitor",
            self.workspace,
            stream_settings,
            process_batch,
        )
        self._revise([])
        if stream_settings.interval_seconds is None:
            raise_due_alerts(date.max)

    def _revise(self, changed_dates: Iterable[date]) -> None:
        monitoring = self.settings.monitoring
        window_offsets = [
            timedelta(days=days) for days in range(1, monitoring.window_days + 1)
        ]
        affected_dates = {
            day + offset for day in changed_dates for offset in window_offsets
        }
        check_dates = sorted(
            self._unchecked | affected_dates.intersection(monitoring.check_dates)
        )
        if not check_dates:
            return
        feature_drift_df = drift.compute_daily_drift(
            reference_counts(self.reference, MONITORED_FEATURES),
            self.counts.read(
                parts={
                    str(day - offset)
                    for day in check_dates
                    for offset in window_offsets
                }
            ),
            check_dates,
            monitoring.window_days,
            monitoring.small_sample_tests,
        )
        checks_df = drift.summarize_drift(
            feature_drift_df, monitoring.drift_threshold, ["check_date"]
        )
        self._note(self.checks.append(checks_df))

    def _note(self, checks_df: DataFrame) -> None:
        for check in collect_bounded(checks_df, MAX_DATES, "checks"):
            self._unchecked.discard(check.check_date)
            self._drifted.pop(check.check_date, None)
            if check.drift_detected:
                self._drifted[check.check_date] = check.asDict(recursive=True)
