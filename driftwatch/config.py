"""Configuration shared by all jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date, datetime, timedelta
from typing import Any

from driftwatch.schema import SERVED_MODEL


@dataclass(frozen=True)
class DataSettings:
    """Source tables for training, and the train/test split and sampling parameters."""

    deliveries: Sequence[str] = ("census_source",)
    test_size: float = 0.2
    seed: int = 42
    reference_sample_size: int = 5000

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise ValueError(
                f"test_size must lie between 0 and 1, not {self.test_size}"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Name of the served model and its gradient boosting hyperparameters.

    `row_share` is the fraction of rows sampled per tree, and `feature_share` the fraction of
    features sampled per split. Splits consider `max_bins` bins per feature, with categorical values
    ordered by label rate.
    """

    name: str = SERVED_MODEL
    n_estimators: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    max_bins: int = 64
    min_leaf_rows: int = 20


@dataclass(frozen=True)
class PromotionSettings:
    """Minimum improvement over the champion required to promote a challenger."""

    min_auc_improvement: float = 0.005


@dataclass(frozen=True)
class ScoringSettings:
    """Run time (UTC) logged for scored rows that have no timestamp of their own."""

    run_at: datetime = datetime(2025, 5, 2)


@dataclass(frozen=True)
class MonitoringSettings:
    """Schedule, lookback window and alert threshold for drift checks.

    Jobs select rows by the run time `as_of` (UTC), never the system clock, so any run can be
    replayed. Backfills run one check at each midnight of the `history_days` up to `as_of`.
    """

    as_of: datetime = datetime(2025, 5, 1)
    window_days: int = 7
    history_days: int = 30
    drift_threshold: float = 0.15
    small_sample_tests: bool = False
    segment_by: str = "education"

    def __post_init__(self) -> None:
        if self.window_days < 1 or self.history_days < 0:
            raise ValueError(
                "window_days must be positive and history_days not negative"
            )

    @property
    def check_dates(self) -> list[date]:
        """The dates of the daily checks, oldest first."""
        end_date = self.as_of.date()
        return [
            end_date - timedelta(days=offset)
            for offset in range(self.history_days, -1, -1)
        ]


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size and trigger settings for streaming jobs.

    If `interval_seconds` is unset, a stream processes the available data and stops; otherwise it
    keeps running. `shadow_mode` enables shadow scoring with the challenger.
    """

    max_files_per_batch: int = 10_000
    interval_seconds: int | None = None
    shadow_mode: bool = True


@dataclass(frozen=True)
class Settings:
    """Top-level settings, with one field per TOML section."""

    data: DataSettings = DataSettings()
    model: ModelSettings = ModelSettings()
    promotion: PromotionSettings = PromotionSettings()
    scoring: ScoringSettings = ScoringSettings()
    monitoring: MonitoringSettings = MonitoringSettings()
    stream: StreamSettings = StreamSettings()

    def changed(self, **sections: Mapping[str, Any]) -> Settings:
        """Return a copy with per-section overrides, e.g. `changed(model={"max_depth": 4})`."""
        unknown = sections.keys() - {field.name for field in fields(self)}
        if unknown:
            raise ValueError(f"unknown settings sections: {sorted(unknown)}")
        return replace(
            self,
            **{
                name: replace(getattr(self, name), **new)
                for name, new in sections.items()
            },
        )

    @classmethod
    def load(cls, path: str) -> Settings:
        """Load settings from a TOML file, using defaults for any values it omits."""
        with open(path, "rb") as file:
            return cls().changed(**tomllib.load(file))


DEFAULT_SETTINGS = Settings()
