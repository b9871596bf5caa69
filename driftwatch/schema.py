"""Column definitions, valid values and input table schemas for the income model."""

from collections.abc import Iterable

LABEL = "income"

# Model input features, in table column order.
FEATURES = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
)
NUMERIC_FEATURES = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# `fnlwgt` is a census sampling weight, not a personal attribute, so it is not logged or monitored.
MONITORED_FEATURES = tuple(name for name in FEATURES if name != "fnlwgt")
MONITORED_NUMERIC = tuple(
    name for name in MONITORED_FEATURES if name in NUMERIC_FEATURES
)

# Allowed census categories per column. Occupation and country are free text.
ALLOWED_VALUES = {
    "workclass": (
        "Private",
        "Self-emp-not-inc",
        "Self-emp-inc",
        "Federal-gov",
        "Local-gov",
        "State-gov",
        "Without-pay",
        "Never-worked",
    ),
    "education": (
        "Preschool",
        "1st-4th",
        "5th-6th",
        "7th-8th",
        "9th",
        "10th",
        "11th",
        "12th",
        "HS-grad",
        "Some-college",
        "Assoc-voc",
        "Assoc-acdm",
        "Bachelors",
        "Masters",
        "Prof-school",
        "Doctorate",
    ),
    "marital_status": (
        "Married-civ-spouse",
        "Divorced",
        "Never-married",
        "Separated",
        "Widowed",
        "Married-spouse-absent",
        "Married-AF-spouse",
    ),
    "relationship": (
        "Wife",
        "Own-child",
        "Husband",
        "Not-in-family",
        "Other-relative",
        "Unmarried",
    ),
    "race": ("White", "Asian-Pac-Islander", "Amer-Indian-Eskimo", "Other", "Black"),
    "sex": ("Male", "Female"),
    LABEL: (0, 1),
}

INT_MAX = 2**31 - 1

# Inclusive range of each numeric feature.
VALID_RANGES = {
    "age": (17, 90),
    "fnlwgt": (0, INT_MAX),
    "education_num": (1, 16),
    "capital_gain": (0, INT_MAX),
    "capital_loss": (0, INT_MAX),
    "hours_per_week": (1, 99),
}

# Name of the model whose trees are stored in the `model_nodes` input table.
SERVED_MODEL = "income_model"

MISSING_CATEGORY = "Unknown"
HIGH_INCOME, LOW_INCOME = ">50K", "<=50K"
SHADOW_VERSION_PREFIX = "shadow-v"
NO_VERSION = "none"
PREDICT_ENDPOINT = "/predict"
SHADOW_ENDPOINT = "/shadow"

# The stages of a model version in the registry.
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"


def build_feature_ddl(names: Iterable[str]) -> str:
    """Build the DDL schema string for the given feature columns."""
    return ", ".join(
        f"{name} {'int' if name in NUMERIC_FEATURES else 'string'}" for name in names
    )


CENSUS_SOURCE_SCHEMA = (
    "record_id bigint, batch_id bigint, header_line string, record_line string"
)
CENSUS_RAW_SCHEMA = (
    f"record_id bigint, batch_id bigint, {build_feature_ddl(FEATURES)}, {LABEL} int"
)
FEATURE_TABLE_SCHEMA = f"row_id bigint, {build_feature_ddl(FEATURES)}, {LABEL} int"
STAGE_EVENTS_SCHEMA = (
    "event_id bigint, model_name string, version_no bigint, stage string, "
    "changed_at timestamp_ntz, run_id string"
)
MODEL_NODES_SCHEMA = (
    "node_id bigint, version_no bigint, tree_no bigint, node_no bigint, feature string, "
    "threshold double, categories array<string>, leaf_value double"
)
HOLDOUT_SCORES_SCHEMA = f"example_id bigint, model_name string, version_no bigint, {LABEL} int, score double"
PREDICT_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp_ntz, caller_id bigint, endpoint string, body string"
SERVED_REQUESTS_SCHEMA = (
    "request_id bigint, finished_at timestamp_ntz, instance_id bigint, caller_id bigint, "
    "endpoint string, status_code int, latency_seconds double, prediction int"
)
INFERENCE_LOG_SCHEMA = (
    "inference_id bigint, logged_at timestamp_ntz, request_id bigint, caller_id bigint, "
    f"{build_feature_ddl(MONITORED_FEATURES)}, prediction int, prediction_proba float, "
    "model_version string"
)
METRIC_SAMPLES_SCHEMA = (
    "scrape_target string, metric string, endpoint string, tag string, "
    "scraped_at timestamp_ntz, reading double"
)

INPUT_SCHEMAS = {
    "census_source": CENSUS_SOURCE_SCHEMA,
    "census_update": CENSUS_SOURCE_SCHEMA,
    "census_raw": CENSUS_RAW_SCHEMA,
    "features_train": FEATURE_TABLE_SCHEMA,
    "features_test": FEATURE_TABLE_SCHEMA,
    "reference_snapshot": FEATURE_TABLE_SCHEMA,
    "stage_events": STAGE_EVENTS_SCHEMA,
    "model_nodes": MODEL_NODES_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "predict_requests": PREDICT_REQUESTS_SCHEMA,
    "served_requests": SERVED_REQUESTS_SCHEMA,
    "inference_log": INFERENCE_LOG_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
}
