"""Streaming jobs that serve prediction requests."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.functions.labels import DIVERGENCE_GAUGE
from driftwatch.functions.times import utc_now
from driftwatch.operators.answers import (
    SCORED_REQUEST_SCHEMA,
    OK,
    RESPONSE_SCHEMA,
    SHADOW_TOTAL_COLUMNS,
    UNPROCESSABLE,
    RequestOutcome,
    LoadedModel,
    score_requests,
    to_inference_log,
    build_responses,
    with_telemetry,
    with_shadow_totals,
)
from driftwatch.operators.inferences import with_divergence_rate
from driftwatch.operators.profiling import union_tables
from driftwatch.operators.requests import (
    ACCEPTED_SCHEMA,
    MALFORMED,
    REJECTED_SCHEMA,
    check_bodies,
    split_rejected_requests,
)
from driftwatch.operators.scrapes import (
    LATENCY_COUNTER,
    PREDICTION_COUNTER,
    REQUEST_COUNTER,
)
from driftwatch.operators.telemetry import cumulative_histogram
from driftwatch.schema import (
    NO_VERSION,
    PREDICT_ENDPOINT,
    PREDICT_REQUESTS_SCHEMA,
    SHADOW_ENDPOINT,
    SHADOW_VERSION_PREFIX,
)
from driftwatch.session import (
    SizeLimitExceededError,
    checkpoint,
    collect_bounded,
    create_dataframe,
    run_concurrently,
)
from driftwatch.sources.feature_store import FeatureStore
from driftwatch.sources.inputs import stream_files, stream_input
from driftwatch.sources.manifest import WriteTag
from driftwatch.sources.registry import Registry
from driftwatch.sources.table import Table, partition_by_day
from driftwatch.sources.workspace import Workspace
from driftwatch.streaming.batches import for_each_batch, deduplicate_requests

log = logging.getLogger(__name__)

ENDPOINTS = (PREDICT_ENDPOINT, SHADOW_ENDPOINT)
VERSION_GAUGE = "model_version_info"

_COUNTS_SCHEMA = (
    "endpoint string, status_code int, prediction int, diverged boolean, count bigint"
)


class RequestStream:
    """Serves requests to the given endpoints using the model versions resolved at startup.

    Each micro-batch is scored once and persisted to `answers`. All other outputs derive from that
    table, so they stay consistent even if a batch is replayed after another version is promoted.
    Streams in a workspace share these tables, so no request is served by more than one stream.
    """

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        settings: Settings,
        endpoints: Sequence[str],
    ) -> None:
        self.workspace = workspace
        self.data_dir = data_dir
        self.settings = settings
        self.endpoints = endpoints
        self.name = "_".join(
            ["serve", *(endpoint.strip("/") for endpoint in endpoints)]
        )
        self.store = FeatureStore(workspace)
        self.answers = _create_daily_table(
            workspace, "serving/answers", SCORED_REQUEST_SCHEMA
        )
        self.responses = _create_daily_table(
            workspace, "serving/responses", RESPONSE_SCHEMA
        )
        self.rejected = _create_daily_table(
            workspace, "serving/rejected", REJECTED_SCHEMA
        )
        self.telemetry = workspace.own("served_requests").create()
        self.counts = workspace.table(
            "serving/counts", _COUNTS_SCHEMA, key=["endpoint"]
        ).create()
        # Cache the counts by table revision to avoid rereading them in every batch.
        self._totals: dict[int, Counter[RequestOutcome]] = {}

    def run(self, registry: Registry | None = None) -> str:
        """Load the models, process the requests, and return the version that served them."""
        spark = self.workspace.spark
        champion, challenger = self._load(registry or Registry(spark, self.data_dir))
        requests = stream_input(
            spark, self.data_dir, "predict_requests", self.settings.stream
        )
        write_batch = partial(self._write, champion, challenger)
        for_each_batch(
            self.ours(requests),
            self.name,
            self.workspace,
            self.settings.stream,
            write_batch,
        )
        return champion.name if champion else NO_VERSION

    def ours(self, df: DataFrame) -> DataFrame:
        """Filter rows to this stream's endpoints."""
        return df.filter(F.col("endpoint").isin(*self.endpoints))

    def request_counts(self) -> DataFrame:
        """Return cumulative request counts by endpoint and status code."""
        by_status = self.ours(self.counts.read()).groupBy("endpoint", "status_code")
        return by_status.agg(F.sum("count").alias("request_count"))

    def prediction_counts(self) -> DataFrame:
        """Return cumulative prediction counts by class."""
        counts_df = self.ours(self.counts.read()).filter("prediction IS NOT NULL")
        return counts_df.groupBy("prediction").agg(
            F.sum("count").alias("request_count")
        )

    def divergence(self) -> DataFrame:
        """Return one row of cumulative champion/challenger comparison and divergence metrics."""
        counts_df = self.ours(self.counts.read()).filter("diverged IS NOT NULL")
        return with_divergence_rate(
            counts_df.selectExpr(
                "coalesce(sum(count), 0) AS pair_count",
                "coalesce(sum(IF(diverged, count, 0)), 0) AS diverged",
            )
        )

    def _load(
        self, registry: Registry
    ) -> tuple[LoadedModel | None, LoadedModel | None]:
        model_name = self.settings.model.name
        champion, challenger = registry.contenders(model_name)
        if champion is None:
            log.error("%s has no champion: valid requests get 503", model_name)
            return None, None
        shadow_enabled = (
            self.settings.stream.shadow_mode and SHADOW_ENDPOINT in self.endpoints
        )
        if shadow_enabled and challenger is not None:
            versions = {
                str(champion): champion,
                f"{SHADOW_VERSION_PREFIX}{challenger}": challenger,
            }
            try:
                serving_model, shadow_model = starmap(
                    LoadedModel, registry.load_each(model_name, versions).items()
                )
                return serving_model, shadow_model
            except (
                FileNotFoundError,
                LookupError,
                ValueError,
                SizeLimitExceededError,
            ) as error:
                log.warning("Loading the champion without the challenger: %s", error)
        return LoadedModel(str(champion), registry.load(model_name, champion)), None

    def _write(
        self,
        champion: LoadedModel | None,
        challenger: LoadedModel | None,
        batch_df: DataFrame,
        tag: WriteTag,
    ) -> None:
        validated_df = check_bodies(deduplicate_requests(batch_df, tag, self.answers))
        scored_df = self.answers.gathered(
            score_requests(validated_df, champion, challenger)
        )
        outcomes = RequestOutcome.all_for(self.endpoints)
        counters = (outcome.counter() for outcome in outcomes)
        results_df, counts = self.answers.append_measured(scored_df, tag, *counters)
        totals = self._totals_before(tag) + Counter(
            dict(zip(outcomes, counts, strict=True))
        )
        # Request latency is only meaningful when the stream processes requests as they arrive.
        is_live = self.settings.stream.interval_seconds is not None

        def write_responses_and_telemetry() -> None:
            self.responses.append(
                with_shadow_totals(build_responses(results_df), totals), tag
            )
            self.telemetry.append(
                with_telemetry(results_df, utc_now() if is_live else None), tag
            )

        run_concurrently(
            self.workspace.spark,
            write_responses_and_telemetry,
            lambda: self.rejected.append(
                results_df.filter(f"status_code = {UNPROCESSABLE}"), tag
            ),
            lambda: self.store.log_served(to_inference_log(results_df), tag),
            lambda: self._store_totals(totals, tag),
        )

    def _totals_before(self, tag: WriteTag) -> Counter[RequestOutcome]:
        if not self.counts.was_written(without=tag):
            return Counter()
        if (
            cached_totals := self._totals.get(self.counts.revision())
        ) and not self.counts.has(tag):
            return cached_totals
        max_rows = len(RequestOutcome.all_for(ENDPOINTS))
        rows = collect_bounded(
            self.counts.read(without=tag), max_rows, "kinds of outcome"
        )
        return Counter({RequestOutcome(*outcome): count for *outcome, count in rows})

    def _store_totals(
        self, totals: Mapping[RequestOutcome, int], tag: WriteTag
    ) -> None:
        rows = (
            {**outcome._asdict(), "count": count} for outcome, count in totals.items()
        )
        self.counts.append(
            create_dataframe(self.workspace.spark, rows, _COUNTS_SCHEMA).coalesce(1),
            tag,
        )
        self._totals = {self.counts.revision(): Counter(totals)}


def serve_predictions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate each prediction request, score it with the champion, and log the inference."""
    stream = RequestStream(
        Workspace(spark, output_dir), data_dir, settings, [PREDICT_ENDPOINT]
    )
    stream.run()
    return stream.ours(stream.responses.read()).drop(
        "endpoint", "event_date", *SHADOW_TOTAL_COLUMNS
    )


def serve_shadow_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Serve shadow requests with the champion, and log and compare the challenger's scores."""
    stream = RequestStream(
        Workspace(spark, output_dir), data_dir, settings, [SHADOW_ENDPOINT]
    )
    stream.run()
    return build_responses(
        stream.ours(stream.answers.read()).filter(f"status_code = {OK}")
    ).selectExpr(
        "request_id",
        "prediction",
        "prediction_proba",
        "model_version",
        "shadow_prediction",
        "shadow_proba",
        "shadow_version",
        "prediction != shadow_prediction AS diverged",
    )


def serving_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Serve both endpoints with one stream and one inference log, and return the serving metrics.

    Metric names and labels match those scraped from other servers. Latency buckets only include
    requests served by a stream with a trigger interval, since other streams do not record latency.
    """
    stream = RequestStream(Workspace(spark, output_dir), data_dir, settings, ENDPOINTS)
    version_row = {"endpoint": "", "tag": stream.run(), "reading": 1.0}
    metrics = {
        REQUEST_COUNTER: stream.request_counts().selectExpr(
            "endpoint", "string(status_code) AS tag", "double(request_count) AS reading"
        ),
        PREDICTION_COUNTER: stream.prediction_counts().selectExpr(
            "'' AS endpoint",
            "string(prediction) AS tag",
            "double(request_count) AS reading",
        ),
        DIVERGENCE_GAUGE: stream.divergence().selectExpr(
            "'' AS endpoint", "'' AS tag", "divergence_rate AS reading"
        ),
        LATENCY_COUNTER: cumulative_histogram(stream.telemetry.read()).selectExpr(
            "endpoint", "upper_bound AS tag", "double(bucket_count) AS reading"
        ),
        VERSION_GAUGE: create_dataframe(
            spark, [version_row], "endpoint string, tag string, reading double"
        ),
    }
    return union_tables(metrics, "metric")


def split_request_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split requests from a directory of JSON Lines files into accepted and rejected tables.

    Returns both counts by day and endpoint. Corrupt records, which lack a parseable ID, timestamp
    or endpoint, are quarantined with their raw text and source file path.
    """
    workspace = Workspace(spark, output_dir)
    accepted_table, rejected_table = get_accepted_and_rejected_tables(workspace)
    quarantine_table = get_corrupt_records_table(workspace)

    def write_batch(batch_df: DataFrame, tag: WriteTag) -> None:
        parsed_df = checkpoint(_parse_envelopes(batch_df))
        requests = parsed_df.filter("line IS NULL").select("request.*")
        valid_df, invalid_df = split_rejected_requests(
            deduplicate_requests(requests, tag, accepted_table, rejected_table)
        )
        run_concurrently(
            spark,
            lambda: accepted_table.append(accepted_table.gathered(valid_df), tag),
            lambda: rejected_table.append(rejected_table.gathered(invalid_df), tag),
            lambda: quarantine_table.append(parsed_df.filter("line IS NOT NULL"), tag),
        )

    lines = stream_files(spark, data_dir, "value string", settings.stream, "text")
    lines = lines.filter(F.col("value").rlike(r"\S")).selectExpr(
        "value", "_metadata.file_path"
    )
    for_each_batch(lines, "split_requests", workspace, settings.stream, write_batch)
    return (
        accepted_table.read()
        .unionByName(rejected_table.read(), allowMissingColumns=True)
        .groupBy("event_date", "endpoint")
        .agg(
            F.expr("count_if(violations IS NULL) AS accepted"),
            F.expr("count(violations) AS rejected"),
            F.expr(f"count_if(array_contains(violations, '{MALFORMED}')) AS malformed"),
            F.expr("count(violations) / count(*) AS reject_share"),
        )
    )


def get_accepted_and_rejected_tables(workspace: Workspace) -> list[Table]:
    """Return the request tables: accepted (with defaults) and rejected (with body and violations)."""
    schemas = {"accepted": ACCEPTED_SCHEMA, "rejected": REJECTED_SCHEMA}
    return [
        _create_daily_table(workspace, f"split_requests/{name}", schemas[name])
        for name in schemas
    ]


def get_corrupt_records_table(workspace: Workspace) -> Table:
    """Return the quarantine table for lines that cannot be parsed as requests."""
    return workspace.table(
        "split_requests/unreadable", "file_path string, line string"
    ).create()


def _parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse each line into a `request` struct, keeping `line` and `file_path` for corrupt records."""
    options = {"columnNameOfCorruptRecord": "corrupt"}
    request = F.from_json(
        "value", f"{PREDICT_REQUESTS_SCHEMA}, corrupt string", options
    )
    is_valid = F.expr("""request.corrupt IS NULL AND request.request_id IS NOT NULL
        AND request.received_at IS NOT NULL AND request.endpoint IS NOT NULL""")
    return lines.withColumn("request", request).select(
        F.col("request").dropFields("corrupt").alias("request"),
        F.when(~is_valid, F.col("file_path")).alias("file_path"),
        F.when(~is_valid, F.col("value")).alias("line"),
    )


def _create_daily_table(workspace: Workspace, name: str, schema: str) -> Table:
    schema_with_date = f"{schema}, event_date date"
    return workspace.table(
        name, schema_with_date, folders=partition_by_day("received_at")
    ).create()
