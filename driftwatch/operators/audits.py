"""Reconcile the inference log with served requests and the model registry."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from driftwatch.functions.labels import is_shadow, format_version
from driftwatch.functions.literals import array_literal
from driftwatch.functions.times import to_event_date, epoch_micros, period_start
from driftwatch.operators.ordered import with_bins
from driftwatch.schema import PRODUCTION, SHADOW_ENDPOINT
from driftwatch.session import collect_bounded

MAX_EVENTS_PER_MODEL = 1_000_000


def audit_log_completeness(served_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Count, per hour, successful requests with missing or duplicate log rows or a missing shadow row.

    Requests are matched to log rows in one aggregation by request id, which also deduplicates
    redeliveries.
    """
    successful_df = served_df.filter("status_code = 200").selectExpr(
        "request_id", "finished_at", f"endpoint = '{SHADOW_ENDPOINT}' AS shadowed"
    )
    logged_df = log_df.filter("request_id IS NOT NULL").select(
        "request_id", is_shadow().alias("shadow")
    )
    requests_df = (
        successful_df.unionByName(logged_df, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            F.max("finished_at").alias("finished_at"),
            F.expr("count_if(NOT shadow) AS production_rows"),
            F.expr("max(shadowed) AND count_if(shadow) = 0 AS shadow_lost"),
        )
        .filter("finished_at IS NOT NULL")
    )
    return requests_df.groupBy(
        period_start("finished_at", 3600).alias("hour_start")
    ).agg(
        F.count("*").alias("served"),
        F.expr("count_if(production_rows = 0) AS lost"),
        F.expr("count_if(production_rows > 1) AS logged_twice"),
        F.expr("count_if(shadow_lost) AS shadow_lost"),
        F.expr("count_if(production_rows = 0) / count(*) AS lost_share"),
    )


def audit_serving_versions(
    log_df: DataFrame, events_df: DataFrame, model_name: str
) -> DataFrame:
    """Count production log rows by day, serving version and the champion as of logging time.

    Champion changes are few, so their timestamps are used as bin edges for a binary search. This
    avoids joining or sorting the log.
    """
    history_df = events_df.filter(F.col("model_name") == model_name).select(
        epoch_micros("changed_at").alias("at"), "event_id", "version_no", "stage"
    )
    sorted_events = sorted(
        collect_bounded(history_df, MAX_EVENTS_PER_MODEL, "events of one model")
    )
    champions = dict(_iter_champion_history(sorted_events)) or {0: None}
    production_df = log_df.filter(~is_shadow()).withColumn(
        "at", epoch_micros("logged_at")
    )
    champion = array_literal([None, *champions.values()], "bigint")[F.col("at_bin")]
    return (
        with_bins(production_df, {"at": list(champions)})
        .groupBy(
            to_event_date("logged_at"),
            "model_version",
            champion.alias("champion_version"),
        )
        .agg(F.count("*").alias("row_count"), F.max("logged_at").alias("last_at"))
        .withColumn("champion_version", format_version(F.col("champion_version")))
        .withColumn("stale", F.expr("model_version != champion_version"))
    )


def _iter_champion_history(events: Sequence[Row]) -> Iterator[tuple[int, int | None]]:
    production_versions: set[int] = set()
    for event in events:
        if event.stage == PRODUCTION:
            production_versions.add(event.version_no)
        else:
            production_versions.discard(event.version_no)
        yield event.at, max(production_versions, default=None)
