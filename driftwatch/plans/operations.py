"""Jobs that aggregate request telemetry and scraped metrics for the operations dashboard."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.operators import dashboard, scrapes, telemetry
from driftwatch.sources.inputs import read_input


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the seven dashboard panels at the `monitoring.as_of` timestamp."""
    as_of = settings.monitoring.as_of
    requests_df = _read_served_requests(spark, data_dir)
    panel_dfs = (
        dashboard.gauge_panels(_read_metric_samples(spark, data_dir), as_of),
        dashboard.traffic_panels(requests_df, as_of),
        dashboard.total_panels(requests_df, as_of),
        dashboard.version_panel(
            read_input(spark, data_dir, "stage_events"), settings.model.name
        ),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs)


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by endpoint and status, with endpoint subtotals and a grand total."""
    return telemetry.count_requests(_read_served_requests(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution and running counts of predicted classes."""
    return telemetry.daily_predictions(_read_served_requests(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each endpoint's cumulative latency histogram, with its sum and count."""
    return telemetry.cumulative_histogram(_read_served_requests(spark, data_dir))


def latency_percentiles_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per endpoint, more accurately than histogram buckets."""
    return telemetry.daily_percentiles(_read_served_requests(spark, data_dir))


def scraped_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute request rates from scraped counters, handling resets on server restart."""
    deltas_df = scrapes.counter_deltas(
        _read_metric_samples(spark, data_dir), scrapes.REQUEST_COUNTER
    )
    return scrapes.counter_rates(deltas_df).selectExpr(
        "scrape_target",
        "endpoint",
        "tag AS status_code",
        "window_end",
        "increase",
        "per_second",
    )


def scraped_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide p95 latency per minute from scraped bucket counters."""
    deltas_df = scrapes.counter_deltas(
        _read_metric_samples(spark, data_dir), scrapes.LATENCY_COUNTER
    )
    return scrapes.fleet_p95(deltas_df)


def scraped_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fleet-wide request and prediction counters, with and without adjusting for resets."""
    counters = (scrapes.REQUEST_COUNTER, scrapes.PREDICTION_COUNTER)
    return scrapes.counter_totals(
        scrapes.counter_deltas(_read_metric_samples(spark, data_dir), *counters)
    )


def gauge_last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's latest drift score and divergence rate, with their severity colours."""
    return scrapes.latest_gauge_readings(_read_metric_samples(spark, data_dir))


def _read_served_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "served_requests")


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_samples")
