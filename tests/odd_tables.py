"""Small input tables covering edge cases. All data, including the corrupt text, is synthetic.

Each table is skewed so that about a third of its rows share one key, and some rows fall exactly
on window, bucket and threshold boundaries.
"""

import json
import math
import unicodedata
from datetime import datetime, timedelta
from random import Random

from driftwatch.operators.telemetry import LATENCY_BOUNDS
from driftwatch.schema import (
    ALLOWED_VALUES,
    FEATURES,
    INT_MAX,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
)

NOW = datetime(2025, 5, 1)
EDGE_CASE_STRINGS = (
    "",
    "?",
    "Unknown",
    "private",
    " Private",
    "Male\t",
    "\N{NO-BREAK SPACE}White\N{EM SPACE}",
    "Café",
    unicodedata.normalize("NFD", "Café"),
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "it's",
    "back\\slash",
    "x" * 2100,
)
EDGE_CASE_NUMBERS = (0, -3, 16, 91, 100, INT_MAX, -INT_MAX - 1)
EDGE_CASE_NUMERIC_STRINGS = (
    " 12.9 ",
    "-2.9",
    "nan",
    "inf",
    "12d",
    "1e3",
    "99999999999",
    "?",
    "",
    "+7",
    "007",
    ".5",
    "5.",
    "0x10",
    "1_0",
    "2147483647.5",
    "-2147483648",
    "2147483648",
    "1e999",
    "\N{EM SPACE}8",
    "\N{ARABIC-INDIC DIGIT FOUR}",
)
EDGE_CASE_BODIES = (
    None,
    "",
    "null",
    "41",
    '"text"',
    "[]",
    '[{"age": 41}]',
    "{}",
    "{'age': 41}",
    '{"age": 41',
    '{"age": 41} x',
    '{"age": 41}{"age": 42}',
    '{"age": 41}, {"age": 42}',
    '{"age": 41,}',
    '{"age": 041}',
    '{"age": NaN}',
    '{"age": 41, "x": Infinity}',
    '{"age": [1 2], "sex": "x"}',
    '{"age": 41, null: 1}',
    '{"age": 41, "sex": "a\nb"}',
    r'{"age": 41, "sex": "\q"}',
    '{"age": 41},{"closed":true}]}',
    '{"age": 41}],"x":[1',
    '{"age": 41, "sex": "cut',
    '\n {"age"\t:\r41.0 }\n',
    '{"age": "41", "fnlwgt": 2e3}',
    '{"age": "41.0"}',
    '{"age": "41\\n"}',
    '{"age": "-41"}',
    '{"age": ""}',
    '{"age": 41.5}',
    '{"age": true}',
    '{"age": null}',
    '{"Age": 41}',
    '{"age": 5, "age": 90}',
    '{"age": 17, "age": null}',
    '{"age": null, "age": 17}',
    '{"age": 16, "education_num": 17, "education": 9, "hours_per_week": 0}',
    '{"age": 41, "capital_gain": 2147483647, "capital_loss": -0.0}',
    '{"age": 41, "capital_gain": 2147483648, "fnlwgt": "99999999999999999999999"}',
    '{"age": 41, "sex": null, "race": ["White"], "workclass": {"a": 1, "a": 2}}',
    '{"age": 41, "sex": "null", "race": "null:", "workclass": ":", "occupation": ""}',
    '{"age": 41, "x": {"sex": "Female", "age": null}, "closed": true, ":sex": "Female"}',
    json.dumps(
        {"age": 41, "occupation": 'Café "\\" \N{GRINNING FACE}', "race": " White "}
    ),
)


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all twelve input tables."""
    rng = Random(7)
    served_requests = _make_served_requests(rng)
    tables = {
        "census_source": _make_source_batches(rng),
        "census_raw": _raw_records(rng),
        "features_train": _make_feature_rows(rng, 240),
        "features_test": _make_feature_rows(rng, 90),
        "reference_snapshot": _make_feature_rows(rng, 150),
        "stage_events": _make_stage_events(rng),
        "model_nodes": _make_model_nodes(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "predict_requests": _make_requests(rng),
        "served_requests": served_requests
        + [served_requests[0]] * 100
        + served_requests[5:25],
        "inference_log": _make_inferences(rng, served_requests),
        "metric_samples": _make_metric_samples(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_person(rng: Random, edge_case_rate: float, null_rate: float = 0.0) -> dict:
    person = {
        "age": rng.randint(17, 90),
        "fnlwgt": rng.randint(0, 900_000),
        "education_num": rng.choice((9, 10, 13)),
        "capital_gain": rng.choice((0, 0, rng.randint(1, 400_000))),
        "capital_loss": rng.choice((0, 0, 0, 1900)),
        "hours_per_week": rng.choice((40, rng.randint(1, 99))),
    }
    for name in CATEGORICAL_FEATURES:
        person[name] = rng.choice(
            ALLOWED_VALUES.get(name, ("North", "South", "East"))[:3]
        )
    for name in FEATURES:
        if rng.random() < edge_case_rate and name not in (
            "capital_loss",
            "education_num",
        ):
            person[name] = rng.choice(
                EDGE_CASE_NUMBERS if name in NUMERIC_FEATURES else EDGE_CASE_STRINGS
            )
        if rng.random() < null_rate:
            person[name] = None
    return person


def _make_timestamp(rng: Random) -> datetime:
    boundary = rng.choice((NOW, NOW - timedelta(days=7), datetime(2025, 4, 6, 2, 30)))
    return rng.choice(
        (
            boundary + timedelta(microseconds=rng.randint(-1, 1)),
            NOW - timedelta(seconds=15 * rng.randint(0, 5)),
            NOW - timedelta(days=rng.choice((0, 2, 8)), seconds=rng.uniform(0, 7200)),
        )
    )


def _make_source_batches(rng: Random) -> list[dict]:
    columns = [*FEATURES, "class"]
    layouts = (
        columns,
        columns[::-1],
        columns[3:],
        columns[:-1],
        [*columns, "NÖTE", ""],
        [*columns, "age"],
    )
    header_formatters = (
        str,
        str.upper,
        lambda name: name.replace("_", "-"),
        lambda name: name.title().replace("_", " "),
    )
    rows = []
    for i in range(260):
        batch_id = rng.choice((0, 0, 0, *range(8)))
        header = layouts[batch_id % len(layouts)]
        values = {name: str(value) for name, value in _make_person(rng, 0.1).items()}
        values[rng.choice(NUMERIC_FEATURES)] = EDGE_CASE_NUMERIC_STRINGS[
            i % len(EDGE_CASE_NUMERIC_STRINGS)
        ]
        labels = (">50K", " >50K.\t", ">.50K", ">50k", ">50K .", "<=50K", "?")
        values["class"] = rng.choice(labels)
        line = ",".join(values.get(name, "extra") for name in header)
        rows.append(
            {
                "record_id": 7 * i,
                "batch_id": batch_id,
                "header_line": ",".join(
                    map(header_formatters[batch_id % len(header_formatters)], header)
                ),
                "record_line": rng.choice(
                    [line] * 20 + [None, "", line[:20], f"{line},"]
                ),
            }
        )
    return rows


def _raw_records(rng: Random) -> list[dict]:
    batches = {
        1: [_make_person(rng, 0.1, 0.05) for _ in range(150)],
        2: [_make_person(rng, 0) for _ in range(100)],
        3: [_make_person(rng, 0) | {"race": None} for _ in range(50)],
        4: [_make_person(rng, 0)] * 50,
    }
    rows = [
        {**person, "batch_id": batch_id, "income": int(i % 5 == 0)}
        for batch_id, people in batches.items()
        for i, person in enumerate(people)
    ]
    for row, label in zip(rows, (None, 2, -1, None)):
        row["income"] = label
    rows.append({**_make_person(rng, 0), "batch_id": 5, "income": None})
    return [{**row, "record_id": i**3 - 50} for i, row in enumerate(rows)]


def _make_feature_rows(rng: Random, count: int) -> list[dict]:
    people = [_make_person(rng, 0.04) for _ in range(2 * count // 3)]
    return [
        {**person, "row_id": i**2, "income": int(rng.random() < 0.3)}
        for i, person in enumerate(people + people[:1] * (count // 3))
    ]


def _make_stage_events(rng: Random) -> list[dict]:
    served_model_transitions = (
        (9, "Production", 8),
        (2, "Production", 26),
        (9, "Archived", 7),
        (9, "Production", 2),
        (10, "Production", 1),
        (10, "Staging", 1),
        (3, "Staging", 3),
        (11, "None", 1),
    )
    transitions = [
        ("income_model", *transition) for transition in served_model_transitions
    ]
    for model in ("Other", "other", "third", "fourth", "fifth"):
        for _ in range(8):
            stage = rng.choice(("None", "Staging", "Staging", "Production", "Archived"))
            transitions.append((model, rng.randint(1, 4), stage, rng.randint(0, 2)))
    return [
        {
            "event_id": 3 * i,
            "model_name": model,
            "version_no": version,
            "stage": stage,
            "changed_at": NOW - timedelta(days=days_ago),
            "run_id": f"run-{i}",
        }
        for i, (model, version, stage, days_ago) in enumerate(transitions)
    ]


def _make_model_nodes(rng: Random) -> list[dict]:
    rows = []
    for version, depths in {9: (2, 0, 3), 10: (1, 9, 4, 2), 3: (1,)}.items():
        for tree_no, depth in enumerate(depths):
            stack = [(0, depth)]
            while stack:
                node_no, remaining_depth = stack.pop()
                node = {
                    "feature": "leaf",
                    "threshold": 0.0,
                    "categories": [],
                    "leaf_value": 0.0,
                }
                if remaining_depth and (node_no < 3 or rng.random() < 0.8):
                    feature = node["feature"] = rng.choice(FEATURES)
                    value = _make_person(rng, 0)[feature]
                    if feature in NUMERIC_FEATURES:
                        node["threshold"] = float(value)
                    else:
                        node["categories"] = [value, *rng.sample(EDGE_CASE_STRINGS, 3)]
                    stack += [
                        (2 * node_no + 1, remaining_depth - 1),
                        (2 * node_no + 2, remaining_depth - 1),
                    ]
                else:
                    node["leaf_value"] = rng.randint(-4, 4) / 8
                node_key = {
                    "version_no": version,
                    "tree_no": tree_no,
                    "node_no": node_no,
                }
                rows.append({**node, **node_key, "node_id": len(rows)})
    return rows


def _make_holdout_scores(rng: Random) -> list[dict]:
    rows = []
    for model in ("income_model", "Other", "other", "third", "fourth"):
        is_served = model == "income_model"
        for example_id in range(700 if is_served else 40):
            income = int(model != "third" and rng.random() < 0.3)
            for version in (2, 9, 10) if is_served else (1, 2, 3, 4):
                proba = min(1.0, rng.random() + 0.03 * version * income)
                score = rng.choice(
                    (proba, proba, proba, round(proba, 1), 0.5, 0.5, 0.0, None)
                )
                score = None if (model, version) == ("Other", 1) else score
                key = {
                    "example_id": example_id,
                    "model_name": model,
                    "version_no": version,
                }
                rows.append({**key, "income": income, "score": score})
    return rows


def _make_requests(rng: Random) -> list[dict]:
    people = (_make_person(rng, 0.05, 0.2) for _ in range(60))
    well_formed_bodies = [
        json.dumps({k: v for k, v in person.items() if v is not None})
        for person in people
    ]
    rows = [
        {
            "request_id": 5 * i,
            "received_at": _make_timestamp(rng),
            "caller_id": rng.choice((1, 1, 2, 3, None)),
            "endpoint": rng.choice(("/predict", "/shadow")),
            "body": body,
        }
        for i, body in enumerate((*well_formed_bodies, *EDGE_CASE_BODIES))
    ]
    return rows + rows[:1] * 50 + rows[::4]


def _make_served_requests(rng: Random) -> list[dict]:
    rows = []
    for i in range(200):
        status = rng.choice((200, 200, 200, 200, 422, 503))
        latency = rng.choice((*LATENCY_BOUNDS, rng.random(), 0.0, 30.0, None))
        rows.append(
            {
                "request_id": 3 * i,
                "finished_at": _make_timestamp(rng),
                "instance_id": rng.choice((1, 1, 2, 3)),
                "caller_id": rng.choice((1, 1, 2, 3, None, i)),
                "endpoint": rng.choice(("/predict", "/shadow", "/shadow", "/Shadow")),
                "status_code": status,
                "latency_seconds": latency if status == 200 else None,
                "prediction": rng.randint(0, 1) if status == 200 else None,
            }
        )
    return rows


def _make_inferences(rng: Random, served_requests: list[dict]) -> list[dict]:
    batch_request = {"request_id": None, "caller_id": None}
    rows = []
    for request in [
        *served_requests,
        *[served_requests[3]] * 60,
        *[batch_request] * 20,
        {**batch_request, "request_id": -1},
    ]:
        person = _make_person(rng, 0.02, 0.05)
        versions = ("9", "9", "2", "shadow-v10", "shadow-v3")
        for version in rng.choices(versions, k=rng.randint(0, 4)):
            scores = {
                "prediction": rng.choice((0, 0, 0, 1, None)),
                "prediction_proba": rng.choice((rng.random(), rng.random(), 0.5, None)),
                "model_version": version,
            }
            null_overrides = (
                {"race": None, "age": None} if request["caller_id"] == 2 else {}
            )
            rows.append(
                {
                    **request,
                    **person,
                    **scores,
                    **null_overrides,
                    "logged_at": _make_timestamp(rng),
                }
            )
    rng.shuffle(rows)
    return [{**row, "inference_id": 2 * i} for i, row in enumerate(rows)]


def _make_metric_samples(rng: Random) -> list[dict]:
    series = [
        ("request_count_total", "/predict", "200"),
        ("request_count_total", "/shadow", "422"),
        ("prediction_total", "", "1"),
        *(
            ("request_latency_seconds_bucket", "/predict", bound)
            for bound in ("0.05", "0.5", "2.5", "+Inf")
        ),
        ("request_latency_seconds_bucket", "/shadow", "+Inf"),
        ("drift_score", "", ""),
        ("shadow_divergence_rate", "", ""),
    ]
    rows = []
    for target, num_scrapes in {"a": 60, "b": 15, "c": 1}.items():
        scraped_at = NOW - timedelta(minutes=70)
        counters = dict.fromkeys(series, 0.0)
        for _ in range(num_scrapes):
            scraped_at += timedelta(
                seconds=rng.choice((15, 15, 15, 15, 14.5, 15.5, 45, 60, 1500))
            )
            for metric, endpoint, tag in series:
                previous_value = (
                    counters[metric, endpoint, tag] if rng.random() < 0.9 else 0.0
                )
                reading = counters[metric, endpoint, tag] = (
                    previous_value + rng.randint(0, 20)
                )
                if not tag:
                    reading = rng.choice((0.05, 0.1, 0.15, 0.25))
                key = {
                    "scrape_target": target,
                    "metric": metric,
                    "endpoint": endpoint,
                    "tag": tag,
                }
                reading = rng.choice([reading] * 12 + [None, math.nan])
                rows.append({**key, "scraped_at": scraped_at, "reading": reading})
    return rows + rows[::9]
