"""Data quality, training, scoring and drift monitoring for an income classifier, on Spark."""

from driftwatch.config import Settings

__all__ = ["Settings"]
