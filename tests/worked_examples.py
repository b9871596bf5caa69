"""Small synthetic job inputs with hand-computed expected rows.

All values are derived independently of the library and its SQL.
"""

import math
from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import NamedTuple

from driftwatch.plans import (
    audits,
    diagnosis,
    evaluation,
    features,
    ingestion,
    monitoring,
    operations,
    profiles,
    promotion,
    requests,
    scoring,
    segments,
    validation,
)
from driftwatch.streaming import serving, traffic
from tests.support import make_stage_events, make_person_rows

MAY = datetime(2025, 5, 1)

# The Jensen-Shannon distance between two distributions with disjoint support.
DISJOINT_JS_DISTANCE = math.sqrt(math.log(2))


class Example(NamedTuple):
    """A job, its input tables, and the expected output rows after the SQL filter `where`."""

    job: Callable
    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def at(seconds):
    return MAY + timedelta(seconds=seconds)


def rows(columns, *values, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def lookup_by_index(*values):
    return values.__getitem__


def series(metric, target, tag, *readings):
    endpoint = "/predict" if tag else ""
    samples = ((at(seconds), reading) for seconds, reading in readings)
    labels = {
        "metric": metric,
        "scrape_target": target,
        "endpoint": endpoint,
        "tag": tag,
    }
    return rows("scraped_at reading", *samples, **labels)


def make_decision_stump(version, feature, threshold, left, right):
    nodes = [
        (0, feature, threshold, 0.0),
        (1, "leaf", 0.0, left),
        (2, "leaf", 0.0, right),
    ]
    defaults = {"version_no": version, "tree_no": 0, "categories": []}
    return rows("node_no feature threshold leaf_value", *nodes, **defaults)


def telemetry_examples():
    request_tables = {
        "served_requests": rows(
            "request_id finished_at endpoint status_code latency_seconds prediction",
            (1, at(-61), "/predict", 200, 9.0, 0),
            (2, at(-60), "/predict", 200, 0.01, 1),
            (2, at(-60), "/predict", 200, 0.01, 1),
            (3, at(-1), "/predict", 422, None, None),
            (4, at(0), "/shadow", 200, None, 1),
            instance_id=1,
        )
    }
    gauge_tables = {
        "metric_samples": [
            *series(
                "drift_score", "a", "", (-3600, 0.15), (-20, math.nan), (-10, None)
            ),
            *series("drift_score", "b", "", (-3601, 0.05)),
            *series("shadow_divergence_rate", "a", "", (-5, 0.1), (0, 0.25)),
        ]
    }
    registry_tables = {
        "stage_events": make_stage_events(
            (9, "Production"), (10, "Production"), (11, "Staging")
        )
    }
    yield Example(
        operations.dashboard_snapshot,
        request_tables | gauge_tables | registry_tables,
        [
            ("request_rate", "/predict 200", 1 / 60, None),
            ("request_rate", "/predict 422", 1 / 60, None),
            ("latency_p95", "/predict", 0.00975, None),
            ("prediction_distribution", "0", 1.0, None),
            ("prediction_distribution", "1", 1.0, None),
            ("total_requests", "total", 3.0, None),
            ("drift_score", "a", 0.15, "red"),
            ("shadow_divergence_rate", "a", 0.1, "yellow"),
            ("model_version", "10", 1.0, None),
        ],
    )
    yield Example(
        operations.gauge_last_readings,
        gauge_tables,
        [
            ("a", "drift_score", 0.15, at(-3600), "red"),
            ("b", "drift_score", 0.05, at(-3601), "green"),
            ("a", "shadow_divergence_rate", 0.25, at(0), "red"),
        ],
    )
    bounds = [
        "0.005",
        "0.01",
        "0.025",
        "0.05",
        "0.1",
        "0.25",
        "0.5",
        "1.0",
        "2.5",
        "+Inf",
    ]
    buckets = zip(bounds, [0, 1, 1, 1, 1, 1, 1, 1, 1, 2], strict=True)
    histogram = [("/predict", *bucket, 2, 9.01) for bucket in buckets]
    yield Example(operations.latency_histogram, request_tables, histogram)
    yield Example(
        operations.request_counts,
        request_tables,
        [
            ("status", "/predict", 200, 2),
            ("status", "/predict", 422, 1),
            ("status", "/shadow", 200, 1),
            ("endpoint", "/predict", None, 3),
            ("endpoint", "/shadow", None, 1),
            ("total", None, None, 4),
        ],
    )
    yield Example(
        operations.prediction_distribution,
        request_tables,
        [
            (date(2025, 4, 30), 0, "<=50K", 1, 0.5, 1),
            (date(2025, 4, 30), 1, ">50K", 1, 0.5, 1),
            (date(2025, 5, 1), 1, ">50K", 1, 1.0, 2),
        ],
    )
    window_counts = {-60: 1, -45: 2, -30: 2, -15: 2, 0: 1}
    yield Example(
        traffic.request_rate_stream,
        request_tables,
        [
            (at(end), "/predict", 200, count, count / 60)
            for end, count in window_counts.items()
        ],
        "endpoint = '/predict' AND status_code = 200",
    )
    yield Example(
        traffic.latency_p95_stream,
        request_tables,
        [
            (at(end), "/predict", count, 2.5 if end else 0.00975)
            for end, count in window_counts.items()
        ],
    )


def scrape_examples():
    readings_with_reset = [(0, 10.0), (20, 14.0), (20, 14.0), (30, math.nan), (60, 3.0)]
    counter_tables = {
        "metric_samples": series(
            "request_count_total", "a", "200", *readings_with_reset
        )
        + series("request_count_total", "b", "200", (0, 5.0), (15, None))
    }
    rates = [(30, 4.0, 4 / 20), (45, 4.0, 4 / 20), (60, 3.0, 3 / 40), (75, 3.0, 3 / 40)]
    yield Example(
        operations.scraped_request_rate,
        counter_tables,
        [("a", "/predict", "200", at(end), *stats) for end, *stats in rates],
    )
    totals = ("request_count_total", "/predict", "200", 2, 1, 8.0, 22.0)
    yield Example(operations.scraped_counter_totals, counter_tables, [totals])
    # Cumulative counts must be monotonic, so the 0.5 bucket is raised to the 0.1 bucket's count.
    counts = {"0.1": 10.0, "0.5": 4.0, "2.5": 20.0, "+Inf": 20.0}
    metric = "request_latency_seconds_bucket"
    samples = [
        row
        for tag in counts
        for row in series(metric, "a", tag, (-5, 0.0), (5, counts[tag]))
    ]
    p95 = (MAY, "/predict", 20.0, 0.5 + 2.0 * 9 / 10)
    yield Example(operations.scraped_latency_p95, {"metric_samples": samples}, [p95])


def audit_examples():
    inference_log = rows(
        "inference_id request_id model_version prediction logged_at",
        (1, 1, "9", None, datetime(2025, 3, 1, 0, 59)),
        (2, 1, "9", 1, datetime(2025, 3, 1, 1)),
        (3, 1, "9", 0, datetime(2025, 3, 1, 2)),
        (4, 1, "shadow-v10", 0, MAY),
        (5, 2, "9", 0, datetime(2025, 2, 1)),
        (6, 2, "shadow-v10", 0, MAY),
        (7, 3, "shadow-v10", 0, MAY),
    )
    served_requests = rows(
        "request_id finished_at status_code",
        *[
            (1, at(5), 200),
            (1, at(5), 200),
            (2, at(1), 200),
            (3, at(2), 200),
            (4, at(3), 200),
        ],
        (5, at(4), 500),
        endpoint="/shadow",
        instance_id=7,
    )
    events = make_stage_events((9, "Production"), (10, "Production"))
    tables = {
        "inference_log": inference_log,
        "served_requests": served_requests,
        "stage_events": events,
    }
    yield Example(
        audits.shadow_divergence,
        tables,
        [("9", "shadow-v10", 2, 1, 0.5, "red"), ("*", "*", 2, 1, 0.5, "red")],
    )
    yield Example(
        audits.shadow_divergence_running,
        tables,
        [(2, 7, at(1), False, 1, 0, 0.0), (1, 7, at(5), True, 2, 1, 0.5)],
    )
    yield Example(audits.lost_inference_logs, tables, [(MAY, 4, 2, 1, 1, 0.5)])
    yield Example(
        audits.served_version_audit,
        tables,
        [
            (date(2025, 2, 1), "9", "none", 1, datetime(2025, 2, 1), True),
            (date(2025, 3, 1), "9", "9", 1, datetime(2025, 3, 1, 0, 59), False),
            (date(2025, 3, 1), "9", "10", 2, datetime(2025, 3, 1, 2), True),
        ],
    )


def registry_examples():
    registry_tables = {
        "stage_events": make_stage_events(
            (1, "None"), (2, "None"), (10, "Staging"), model_name="m"
        )
    }
    yield Example(
        promotion.register_challengers,
        registry_tables,
        [
            ("m", 1, "None", "None", False),
            ("m", 2, "None", "Staging", False),
            ("m", 10, "Staging", "Staging", True),
        ],
    )
    yield Example(
        promotion.model_info,
        registry_tables,
        [
            ("m", "Production", "none", "none", False, 0),
            ("m", "Staging", "10", "run-10", True, 1),
        ],
    )
    scores = {1: (0.5, None), 2: (0.5, 0.5), 3: (0.9, 0.1), 4: (0.5, 0.6)}
    score_rows = (
        (version, label, label, pair[label])
        for version, pair in scores.items()
        for label in (0, 1)
    )
    columns = "version_no example_id income score"
    holdout_tables = {"holdout_scores": rows(columns, *score_rows, model_name="m")}
    yield Example(
        evaluation.promotion_replay,
        holdout_tables,
        [
            ("m", 1, None, None, 0.0, False, None),
            ("m", 2, 0.5, None, 0.0, True, 2),
            ("m", 3, 0.0, 2, 0.5, False, 2),
            ("m", 4, 1.0, 2, 0.5, True, 4),
        ],
    )
    yield Example(
        evaluation.confusion_matrix,
        holdout_tables,
        [
            ("m", 1, 1, 0, 0, 0, 1.0),
            ("m", 2, 1, 0, 1, 0, 0.5),
            ("m", 3, 0, 1, 1, 0, 0.0),
        ],
        "version_no < 4",
    )


def scoring_examples():
    # Both versions predict a probability of 0.25 below their age threshold and 0.75 at or above it.
    low_logit, high_logit = -math.log(3), math.log(3)
    bodies = [
        '{"age": 20}',
        '{"age": "35", "sex": "Male"}',
        '{"age": 35, "Sex": "Male"}',
        "[]",
    ]
    endpoints = ["/shadow", "/shadow", "/predict", "/predict"]
    request_rows = rows(
        "request_id endpoint body", *zip(range(4), endpoints, bodies), received_at=MAY
    )
    tables = {
        "stage_events": make_stage_events((1, "Production"), (2, "Staging")),
        "model_nodes": make_decision_stump(1, "age", 40.0, low_logit, high_logit)
        + make_decision_stump(2, "age", 30.0, low_logit, high_logit),
        "features_test": make_person_rows(
            3, age=lookup_by_index(20, 30, 40), income=lookup_by_index(0, 1, 1)
        ),
        "inference_log": make_person_rows(2, age=lookup_by_index(None, 35))
        + make_person_rows(1, model_version="shadow-v2"),
        "predict_requests": request_rows + request_rows[:1],
    }
    yield Example(
        evaluation.evaluate_by_segment,
        tables,
        [("sex", "Female", 3, 2, 0.75, 1.0, 0.25, True)],
        "feature = 'sex'",
    )
    correct_loss = math.log(4 / 3)
    incorrect_loss = math.log(4)
    yield Example(
        evaluation.logloss_by_round,
        tables,
        [
            ("Production", 1, 0, (2 * correct_loss + incorrect_loss) / 3, 2 / 3),
            ("Staging", 2, 0, correct_loss, 1.0),
        ],
    )
    yield Example(
        scoring.replay_challenger, tables, [(date(2025, 4, 28), 2, 0, 1, 1, 0.5, 0.25)]
    )
    yield Example(
        serving.serving_metrics_stream,
        tables,
        [
            ("request_count_total", "/shadow", "200", 2.0),
            ("request_count_total", "/predict", "200", 1.0),
            ("request_count_total", "/predict", "422", 1.0),
            ("prediction_total", "", "0", 3.0),
            ("shadow_divergence_rate", "", "", 0.5),
            ("model_version_info", "", "1", 1.0),
        ],
    )
    usage = [(None, "sex", 3, 2, 2 / 3), (None, "race", 3, 3, 1.0)]
    yield Example(
        requests.request_default_usage, tables, usage, "feature IN ('sex', 'race')"
    )


def drift_examples():
    timestamps = lookup_by_index(datetime(2025, 4, 3), datetime(2025, 4, 29, 23))
    yield Example(
        monitoring.drift_episodes,
        {
            "reference_snapshot": make_person_rows(2),
            "inference_log": make_person_rows(2, sex="", logged_at=timestamps),
        },
        [
            (
                "sex",
                date(2025, 4, 4),
                date(2025, 4, 10),
                7,
                DISJOINT_JS_DISTANCE,
                False,
            ),
            ("sex", date(2025, 4, 30), date(2025, 5, 1), 2, DISJOINT_JS_DISTANCE, True),
        ],
    )
    tables = {
        "reference_snapshot": make_person_rows(
            4, race=lookup_by_index(*"aabc"), age=lookup_by_index(20, 21, 22, 23)
        ),
        "inference_log": make_person_rows(
            5,
            race=lookup_by_index(*"bbcc", None),
            age=lookup_by_index(22, 23, 24, 25, None),
            sex=lookup_by_index(*["Male"] * 4, None),
            caller_id=lookup_by_index(1, 1, 1, 1, None),
            request_id=lookup_by_index(1, 1, 1, None, None),
            model_version=lookup_by_index("1", "1", "shadow-v2", "1", "1"),
        ),
        "census_raw": make_person_rows(
            2, batch_id=lookup_by_index(1, 2), sex=lookup_by_index(" Female ", None)
        ),
    }
    changes = [
        (1, "a", 0.5, 0.0, -0.5),
        (2, "b", 0.25, 0.5, 0.25),
        (3, "c", 0.25, 0.5, 0.25),
    ]
    race_filter = "feature = 'race'"
    sex_filter = "feature = 'sex'"
    yield Example(
        diagnosis.drift_top_values, tables, [("race", *c) for c in changes], race_filter
    )
    yield Example(
        diagnosis.drift_value_profile,
        tables,
        [("sex", "Female", 4, 0, 1.0, 0.0), ("sex", "Male", 0, 4, 0.0, 1.0)],
        sex_filter,
    )
    yield Example(
        diagnosis.drift_by_caller,
        tables,
        [(1, 4, ["age", "race", "sex"], 3 / 13, True), (None, 1, [], 0.0, False)],
    )
    yield Example(
        diagnosis.drift_by_batch,
        tables,
        [
            (1, 1, ["age", "race"], 2 / 13, True),
            (2, 1, ["age", "race", "sex"], 3 / 13, True),
        ],
    )
    yield Example(
        diagnosis.drift_production_only,
        tables,
        [
            (*prefix, DISJOINT_JS_DISTANCE, True, 3 / 13)
            for prefix in [("all", "sex", 5), ("production", "sex", 3)]
        ],
        sex_filter,
    )
    scaled_ks = (math.sqrt(2) + 0.12 + 0.11 / math.sqrt(2)) / 2
    ks_pvalue = 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * (k * scaled_ks) ** 2) for k in range(1, 20)
    )
    chi2_pvalue, z_pvalue = math.exp(-2), math.erfc(2)
    yield Example(
        segments.drift_ks,
        tables,
        [("Masters", "age", 4, 4, 0.5, ks_pvalue, False)],
        "feature = 'age'",
    )
    yield Example(
        segments.drift_chi_square,
        tables,
        [("Masters", "race", 4.0, 2, 0, chi2_pvalue, False)],
    )
    z_test_row = ("Masters", "sex", 0.0, 1.0, -math.sqrt(8), z_pvalue, True)
    yield Example(segments.drift_proportion_z, tables, [z_test_row], sex_filter)
    drift_results = [
        ("age", "ks", ks_pvalue, False),
        ("race", "chi_square", chi2_pvalue, False),
    ]
    drift_results += [("sex", "z", z_pvalue, True), ("workclass", "z", 1.0, False)]
    yield Example(
        segments.drift_segment_report,
        tables,
        [("Masters", *result, 1 / 12, False) for result in drift_results],
        "feature IN ('age', 'race', 'sex', 'workclass')",
    )
    selections = [
        ("age", 4, 4, 6, "ks"),
        ("race", 4, 4, 3, "chi_square"),
        ("sex", 4, 4, 2, "z"),
    ]
    yield Example(
        segments.drift_test_selection,
        tables,
        [("Masters", *selection, 0.05) for selection in selections],
        "distinct_values > 1",
    )


def record_examples():
    parse_cases = {
        " 12.9 ": 12,
        "-2.9": -2,
        "1e3": 1000,
        ".5": 0,
        "5.": 5,
        "12d": 0,
        "nan": 0,
        "?": 0,
        "2147483648": 0,
        "12.99999999999999999": 12,
        "2147483647.99999999": 2147483647,
        "-0.99999999999999999999": 0,
        "1299999999999999999e-17": 12,
        "13.00000000000000000001": 13,
        "-2147483648.9999999999": -2147483648,
        "12.500000009999999999": 12,
    }
    lines = enumerate(f"{text}, ? " for text in parse_cases)
    source = rows("record_id record_line", *lines, batch_id=1, header_line="AGE,Sex")
    unknown = "Unknown"
    other_features = (
        unknown,
        0,
        unknown,
        0,
        unknown,
        unknown,
        unknown,
        unknown,
        "?",
        0,
        0,
        0,
        unknown,
    )
    cleaned = [
        (record_id, age, *other_features)
        for record_id, age in enumerate(parse_cases.values())
    ]
    yield Example(ingestion.clean_source_features, {"census_source": source}, cleaned)

    raw_rows = make_person_rows(
        3,
        age=lookup_by_index(16, 91, None),
        sex=lookup_by_index("male", "male", None),
        income=lookup_by_index(1, 2, None),
    )
    tables = {
        "census_raw": raw_rows,
        "features_train": make_person_rows(3, race=lookup_by_index("b", "B", "c")),
        "features_test": make_person_rows(3, race=lookup_by_index("B", "c", "d")),
        "inference_log": make_person_rows(
            3,
            race=lookup_by_index(" b", " b", None),
            caller_id=lookup_by_index(5, None, 6),
        ),
    }
    yield Example(
        features.clip_features,
        tables,
        [
            (0, 17, 14, 0, 0, 38, 1),
            (1, 90, 14, 0, 0, 38, 1),
            (2, None, 14, 0, 0, 38, 0),
        ],
    )
    violations = [("age", 1, "16", 1), ("age", 2, "91", 1)]
    violations += [("sex", 1, "male", 2), ("income", 1, "2", 1)]
    yield Example(
        validation.unexpected_values, tables, [(*row, 1) for row in violations]
    )
    raw_filter = "table_name = 'census_raw'"
    race_filter = "feature = 'race'"
    class_shares = [("census_raw", 1, 1, 0.5, 1.5), ("census_raw", 2, 1, 0.5, 1.5)]
    yield Example(profiles.class_distribution, tables, class_shares, raw_filter)
    moments = ("census_raw", "age", 2, 1, 53.5, 75 / math.sqrt(2), 16, 91)
    yield Example(
        profiles.column_moments, tables, [moments], f"{raw_filter} AND feature = 'age'"
    )
    category_codes = [("race", "B", 0, 1), ("race", "b", 1, 1), ("race", "c", 2, 1)]
    yield Example(profiles.category_dictionary, tables, category_codes, race_filter)
    unseen_category_row = (2, 41, 150_000, 14, 0, 0, 38, 0, 0, 0, 0, 0, 3, 0, 0, 0, 1)
    yield Example(
        profiles.encode_test_features, tables, [unseen_category_row], "row_id = 2"
    )
    yield Example(
        profiles.category_code_skew,
        tables,
        [
            ("features_test", "race", 3, 3, 1, 1, 2 / 3),
            ("inference_log", "race", 2, 1, 2, 0, 1.0),
        ],
        race_filter,
    )
    logged_at = datetime(2025, 4, 28)
    yield Example(
        profiles.unseen_categories,
        tables,
        [("race", " b", 2, 1, logged_at, logged_at, True)],
    )


EXAMPLES = [
    *telemetry_examples(),
    *scrape_examples(),
    *audit_examples(),
    *registry_examples(),
    *scoring_examples(),
    *drift_examples(),
    *record_examples(),
]
