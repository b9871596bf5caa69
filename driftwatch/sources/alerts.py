"""Drift check outputs: dated reports, alerts, a flag file and retraining requests."""

import logging
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row

from driftwatch.session import collect_bounded, create_dataframe
from driftwatch.sources import files
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

ALERT_SCHEMA = "triggered_at timestamp_ntz, drift_score double, event_type string, report_path string"
DRIFT_EVENT = "drift-detected"
FLAG_FILE = "drift_flag.txt"

# Each check raises at most one alert, so this limit covers a century of hourly checks.
MAX_ALERTS = 1_000_000

DriftCheckResult = Mapping[str, Any]


def write_report(
    workspace: Workspace, checked_at: datetime, result: DriftCheckResult
) -> str:
    """Write a check's summary and results to the JSON report for its date and return the path."""
    return _write(
        workspace, f"reports/drift_{checked_at.date()}.json", checked_at, result
    )


def collect_by_check_time(table: Table) -> dict[datetime, Row]:
    """Collect a table's alert rows keyed by `triggered_at`; empty if it was never written."""
    rows = (
        collect_bounded(table.read(), MAX_ALERTS, "alerts")
        if table.was_written()
        else []
    )
    return {row.triggered_at: row for row in rows}


class AlertLog:
    """Drift alerts, deduplicated by check time, each with its own report and retraining request.

    No notifications are sent: consumers poll the retraining requests or the flag file.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.alerts = workspace.table("drift_alerts", ALERT_SCHEMA)
        self.requests = workspace.table("retraining_requests", ALERT_SCHEMA)

    def read(self) -> DataFrame:
        """Return all recorded alerts."""
        return self.alerts.create().read()

    def raise_alerts(self, drifted: Mapping[datetime, DriftCheckResult]) -> None:
        """Record missing alerts for the drifted checks and write the latest alert to the flag file.

        Each report is written before its alert and is never rewritten once the alert is stored.
        """
        if not drifted:
            return
        alerts = {
            ts: row.asDict() for ts, row in collect_by_check_time(self.alerts).items()
        }
        new_alerts = {
            ts: self._alert(ts, drifted[ts])
            for ts in sorted(drifted.keys() - alerts.keys())
        }
        self._add(self.alerts, new_alerts)
        alerts |= new_alerts
        requests = collect_by_check_time(self.requests)
        self._add(
            self.requests,
            {ts: alert for ts, alert in alerts.items() if ts not in requests},
        )
        latest = alerts[max(alerts)] | {"triggered_at": max(alerts).isoformat()}
        lines = (
            f"{key}={latest[key]}\n"
            for key in ("drift_score", "triggered_at", "report_path")
        )
        files.write_text(
            self.workspace.spark, self.workspace.location(FLAG_FILE), "".join(lines)
        )

    def _alert(self, checked_at: datetime, result: DriftCheckResult) -> dict[str, Any]:
        log.warning("Drift score %s at %s", result["drift_score"], checked_at)
        name = f"reports/alerts/drift_{checked_at.isoformat().replace(':', '')}.json"
        return {
            "triggered_at": checked_at,
            "drift_score": result["drift_score"],
            "event_type": DRIFT_EVENT,
            "report_path": _write(self.workspace, name, checked_at, result),
        }

    def _add(self, table: Table, alerts: Mapping[datetime, Mapping[str, Any]]) -> None:
        if alerts:
            table.append(
                create_dataframe(table.spark, alerts.values(), ALERT_SCHEMA).coalesce(1)
            )


def _write(
    workspace: Workspace, name: str, checked_at: datetime, result: DriftCheckResult
) -> str:
    files.write_json(
        workspace.spark, workspace.location(name), {"checked_at": checked_at, **result}
    )
    return workspace.location(name)
