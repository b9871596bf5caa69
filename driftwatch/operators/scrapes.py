"""Aggregate counters and gauges scraped from servers. Counters reset to 0 on server restart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.labels import RED_THRESHOLDS, severity
from driftwatch.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_seconds,
)
from driftwatch.operators.ordered import BLOCK, prefix_scan, cumulative_window
from driftwatch.operators.telemetry import STEP_SECONDS, WINDOW_SECONDS

REQUEST_COUNTER = "request_count_total"
PREDICTION_COUNTER = "prediction_total"
LATENCY_COUNTER = "request_latency_seconds_bucket"

SERIES_KEY = ("scrape_target", "metric", "endpoint", "tag")

# Sort each series in time blocks of this length so no single task processes a long history.
BLOCK_SECONDS = 600

_HAS_READING = "reading IS NOT NULL AND NOT isnan(reading)"


def counter_deltas(samples: DataFrame, *metrics: str) -> DataFrame:
    """Deduplicate the metrics' samples and add the previous sample and the delta (`step`).

    After a counter `reset`, the delta equals the new reading. `at` is in epoch microseconds.
    """
    readings = (
        samples.filter(F.col("metric").isin(*metrics))
        .filter(_HAS_READING)
        .select(*SERIES_KEY, "scraped_at", "reading")
        .distinct()
        .select(*SERIES_KEY, epoch_micros("scraped_at").alias("at"), "reading")
        .withColumn(BLOCK, F.expr(f"at DIV {BLOCK_SECONDS * MICROS_PER_SECOND}"))
    )
    return prefix_scan(
        readings, SERIES_KEY, ["at"], previous=["at", "reading"]
    ).selectExpr(
        "*",
        "reading < previous_reading AS reset",
        "IF(reading < previous_reading, reading, reading - previous_reading) AS step",
    )


def counter_totals(deltas: DataFrame) -> DataFrame:
    """Return each counter's latest total and reset-adjusted lifetime total across servers."""
    series_totals = deltas.groupBy(*SERIES_KEY).agg(
        F.expr("count_if(reset) AS resets"),
        F.expr("max_by(reading, at) AS last_reading"),
        F.expr("sum(IF(reset, previous_reading, 0)) AS wiped"),
    )
    return series_totals.groupBy("metric", "endpoint", "tag").agg(
        F.count("*").alias("target_count"),
        F.sum("resets").alias("reset_count"),
        F.sum("last_reading").alias("last_total"),
        F.expr("sum(last_reading + wiped) AS lifetime_total"),
    )


def counter_rates(deltas: DataFrame) -> DataFrame:
    """Compute the increase and rate per series over one-minute windows sliding every 15 seconds.

    Windows are start-exclusive and end-inclusive. A delta contributes to every window that contains
    both of its samples.
    """
    slide_micros = STEP_SECONDS * MICROS_PER_SECOND
    ticks_per_window = WINDOW_SECONDS // STEP_SECONDS
    first_tick = f"(at + {slide_micros - 1}) DIV {slide_micros}"
    last_tick = f"(previous_at - 1) DIV {slide_micros} + {ticks_per_window}"
    return (
        deltas.filter(f"{first_tick} <= {last_tick}")
        .selectExpr("*", f"explode(sequence({first_tick}, {last_tick})) AS tick")
        .groupBy(*SERIES_KEY, "tick")
        .agg(
            F.sum("step").alias("increase"),
            F.expr(
                f"sum(step) / (sum(at - previous_at) / {MICROS_PER_SECOND}) AS per_second"
            ),
        )
        .withColumn("window_end", from_epoch_seconds(F.col("tick") * STEP_SECONDS))
    )


def fleet_p95(deltas: DataFrame) -> DataFrame:
    """Estimate p95 latency per minute and endpoint from cumulative histogram bucket deltas."""
    minute = F.expr(f"at DIV {60 * MICROS_PER_SECOND} AS minute")
    bucket_totals = (
        deltas.filter("step IS NOT NULL")
        .groupBy(minute, "endpoint", F.expr("try_cast(tag AS DOUBLE) AS bound"))
        .agg(F.sum("step").alias("count"))
        .filter("bound IS NOT NULL")
    )
    bucket_window = Window.partitionBy("minute", "endpoint").orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Missed scrapes can make cumulative bucket counts non-monotonic; a running max corrects this.
    buckets = bucket_totals.withColumn(
        "count", F.max("count").over(cumulative_window(bucket_window))
    ).withColumns(
        {
            "lower": F.lag("bound").over(bucket_window),
            "below": F.lag("count", 1, 0.0).over(bucket_window),
            "total": F.expr("max(IF(bound = double('Infinity'), count, NULL))").over(
                full_window
            ),
        }
    )
    interpolated_p95 = """IF(bound = double('Infinity'), lower, coalesce(lower, 0)
        + (bound - coalesce(lower, 0)) * (19 * total / 20 - below) / (count - below))"""
    is_p95_bucket = "total > 0 AND 20 * count >= 19 * total AND 20 * below < 19 * total"
    return buckets.filter(is_p95_bucket).select(
        from_epoch_seconds(F.col("minute") * 60).alias("minute_start"),
        "endpoint",
        F.col("total").alias("request_count"),
        F.expr(interpolated_p95).alias("p95_seconds"),
    )


def latest_gauge_readings(samples: DataFrame) -> DataFrame:
    """Return each server's latest valid drift score and divergence rate, with their severity."""
    red_thresholds = F.create_map(
        *(F.lit(item) for entry in RED_THRESHOLDS.items() for item in entry)
    )
    return (
        samples.filter(F.col("metric").isin(*RED_THRESHOLDS))
        .filter(_HAS_READING)
        .groupBy("scrape_target", "metric")
        .agg(F.expr("max(struct(scraped_at, reading)) AS last"))
        .select("scrape_target", "metric", "last.reading", "last.scraped_at")
        .withColumn(
            "severity", severity(F.col("reading"), red_thresholds[F.col("metric")])
        )
    )
