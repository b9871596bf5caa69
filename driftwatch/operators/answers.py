"""Score validated requests and build their responses, telemetry and inference log rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.labels import income_label, predicted_class
from driftwatch.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    timestamp_literal,
)
from driftwatch.operators.requests import ACCEPTED_SCHEMA
from driftwatch.operators.trees import Model, score
from driftwatch.schema import MONITORED_FEATURES, SHADOW_ENDPOINT

OK, UNPROCESSABLE, UNAVAILABLE = 200, 422, 503

SCORED_REQUEST_SCHEMA = (
    f"{ACCEPTED_SCHEMA}, status_code int, body string, violations array<string>, prediction int, "
    "proba double, model_version string, shadow_prediction int, shadow_proba double, "
    "shadow_version string"
)
RESPONSE_SCHEMA = (
    "request_id bigint, status_code int, prediction int, prediction_proba double, "
    "income_label string, model_version string, endpoint string, shadow_divergence_rate double, "
    "shadow_total_requests bigint"
)
SHADOW_TOTAL_COLUMNS = ("shadow_divergence_rate", "shadow_total_requests")

# Sentinel instance id that identifies the serving streams in telemetry.
STREAM_INSTANCE_ID = -1

_CHAMPION_COLUMNS = ("proba", "prediction", "model_version")
_CHALLENGER_COLUMNS = ("shadow_proba", "shadow_prediction", "shadow_version")


class LoadedModel(NamedTuple):
    """A loaded model, and the name under which its scores are logged."""

    name: str
    model: Model


class RequestOutcome(NamedTuple):
    """A request's endpoint, status code, prediction and shadow divergence flag."""

    endpoint: str
    status_code: int
    prediction: int | None = None
    diverged: bool | None = None

    @classmethod
    def all_for(cls, endpoints: Sequence[str]) -> list[Self]:
        """Return every possible outcome for the given endpoints."""
        successes = [
            (OK, predicted, diverged)
            for predicted in (0, 1)
            for diverged in (None, False, True)
        ]
        outcomes = [(UNPROCESSABLE,), (UNAVAILABLE,), *successes]
        return [
            cls(endpoint, *outcome) for endpoint in endpoints for outcome in outcomes
        ]

    def counter(self) -> Column:
        """Return an aggregate expression that counts the requests with this outcome."""
        exprs = (
            "endpoint",
            "status_code",
            "prediction",
            "prediction != shadow_prediction",
        )
        conditions = (
            F.expr(expr).eqNullSafe(value)
            for expr, value in zip(exprs, self, strict=True)
        )
        return F.count_if(reduce(and_, conditions))


def score_requests(
    requests_df: DataFrame, champion: LoadedModel | None, challenger: LoadedModel | None
) -> DataFrame:
    """Add a status code and model scores to each request.

    Only shadow requests get a challenger score, which is null if the challenger fails to score.
    """
    loaded_models = {_CHAMPION_COLUMNS[0]: champion, _CHALLENGER_COLUMNS[0]: challenger}
    models = {
        column: loaded.model for column, loaded in loaded_models.items() if loaded
    }
    is_accepted = F.col("accepted")
    is_shadow = F.col("endpoint") == SHADOW_ENDPOINT
    status = F.when(is_accepted, OK if champion else UNAVAILABLE).otherwise(
        UNPROCESSABLE
    )
    scored_df = (
        score(requests_df, models, may_fail=_CHALLENGER_COLUMNS[:1])
        if models
        else requests_df
    )
    return scored_df.withColumns(
        {
            "status_code": status,
            "body": F.when(~is_accepted, F.col("body")),
            **_build_score_columns(_CHAMPION_COLUMNS, champion, is_accepted),
            **_build_score_columns(
                _CHALLENGER_COLUMNS, challenger, is_accepted & is_shadow
            ),
        }
    )


def build_responses(scored_df: DataFrame) -> DataFrame:
    """Add the response columns: the champion's rounded probability and predicted income label."""
    return scored_df.withColumns(
        {
            "prediction_proba": F.round("proba", 4),
            "income_label": income_label(F.col("prediction")),
        }
    )


def with_shadow_totals(
    responses_df: DataFrame, totals: Mapping[RequestOutcome, int]
) -> DataFrame:
    """Add the running divergence rate and request count, including this batch, to shadow responses."""
    compared = sum(
        count for outcome, count in totals.items() if outcome.diverged is not None
    )
    diverged = sum(count for outcome, count in totals.items() if outcome.diverged)
    is_shadow_ok = (F.col("endpoint") == SHADOW_ENDPOINT) & (F.col("status_code") == OK)
    values = (
        F.when(is_shadow_ok, value)
        for value in (round(diverged / max(compared, 1), 4), compared)
    )
    return responses_df.withColumns(
        dict(zip(SHADOW_TOTAL_COLUMNS, values, strict=True))
    )


def with_telemetry(scored_df: DataFrame, responded_at: datetime | None) -> DataFrame:
    """Add the `served_requests` columns. Untimed requests finish at `received_at` with null latency."""
    finished_at = (
        timestamp_literal(responded_at) if responded_at else F.col("received_at")
    )
    elapsed = (
        epoch_micros("finished_at") - epoch_micros("received_at")
    ) / MICROS_PER_SECOND
    latency = F.when(F.lit(responded_at is not None) & (elapsed >= 0), elapsed)
    return scored_df.withColumn("finished_at", finished_at).withColumns(
        {"instance_id": F.lit(STREAM_INSTANCE_ID), "latency_seconds": latency}
    )


def to_inference_log(scored_df: DataFrame) -> DataFrame:
    """Unpivot to one log row per score, so a shadow-scored request produces two rows."""
    score_columns = ", ".join(_CHAMPION_COLUMNS + _CHALLENGER_COLUMNS)
    return scored_df.selectExpr(
        "received_at AS logged_at",
        "request_id",
        "caller_id",
        *MONITORED_FEATURES,
        f"stack(2, {score_columns}) AS (prediction_proba, prediction, model_version)",
    ).filter("model_version IS NOT NULL")


def _build_score_columns(
    columns: Sequence[str], model: LoadedModel | None, condition: Column
) -> dict[str, Column]:
    if model is None:
        return dict.fromkeys(columns, F.lit(None))
    proba = F.when(condition, F.col(columns[0]))
    model_version = F.when(proba.isNotNull(), model.name)
    return dict(zip(columns, (proba, predicted_class(proba), model_version)))
