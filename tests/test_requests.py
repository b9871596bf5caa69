"""Tests that request body validation matches Python's JSON parser and the documented rules."""

import json
import re
from decimal import Decimal
from random import Random

from driftwatch.operators.requests import check_bodies
from driftwatch.session import create_dataframe
from driftwatch.sources.inputs import read_input
from tests.odd_tables import EDGE_CASE_BODIES

# The validation rules are duplicated here so that an incorrect library constant fails the tests.
VALID_RANGES = {
    "age": (17, 90),
    "fnlwgt": (0, 2147483647),
    "education_num": (1, 16),
    "capital_gain": (0, 2147483647),
    "capital_loss": (0, 2147483647),
    "hours_per_week": (1, 99),
}
DEFAULTS_BY_FIELD = {
    "workclass": "Private",
    "fnlwgt": 0,
    "education": "HS-grad",
    "education_num": 9,
    "marital_status": "Never-married",
    "occupation": "Other-service",
    "relationship": "Not-in-family",
    "race": "White",
    "sex": "Male",
    "capital_gain": 0,
    "capital_loss": 0,
    "hours_per_week": 40,
    "native_country": "United-States",
}
FEATURES = ("age", *DEFAULTS_BY_FIELD)


def refuse_constant(name):
    raise ValueError(name)


def expected_validation_result(body):
    try:
        payload = json.loads(
            body or "", parse_float=Decimal, parse_constant=refuse_constant
        )
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return ["body:malformed"], None
    violations = [] if "age" in payload else ["age:missing"]
    values = DEFAULTS_BY_FIELD | {
        name: payload[name] for name in FEATURES if name in payload
    }
    for name, value in values.items():
        if (
            name in VALID_RANGES
            and isinstance(value, str)
            and re.fullmatch("[0-9]+", value)
        ):
            value = values[name] = int(value)
        if name not in VALID_RANGES:
            if isinstance(value, str):
                values[name] = value.encode(errors="replace").decode()
            else:
                violations.append(f"{name}:type")
        elif (
            type(value) not in (int, Decimal)
            or value != Decimal(value).to_integral_value()
        ):
            violations.append(f"{name}:type")
        elif not VALID_RANGES[name][0] <= value <= VALID_RANGES[name][1]:
            violations.append(f"{name}:range")
    return sorted(violations), values


def corrupt_body(body, rng):
    """Return the synthetic request body with a few characters randomly deleted or inserted."""
    tokens = (
        *'{}[],:"\\ \n\t.-e0',
        "null",
        "true",
        "1e400",
        '"age"',
        '"sex":',
        "/*",
        "\x0b",
        "",
    )
    for _ in range(rng.randint(1, 2)):
        position = rng.randint(0, len(body))
        body = (
            body[:position] + rng.choice(tokens) + body[position + rng.randint(0, 2) :]
        )
    return body


def test_validation_matches_reference_on_fuzzed_bodies(spark):
    rng = Random(3)
    bodies = [
        *EDGE_CASE_BODIES,
        '{"age": 1e400}',
        json.dumps({"age": 30, "race": '\\"' * 50_000}),
    ]
    numbers = ("41.0000000000000001", "1e-400", "0e-400", "-0.0", "4100e-2", "0.41E2")
    bodies += [
        f'{{"age": 30, "fnlwgt": {number}}}' for number in (*numbers, "9" * 20 + ".5")
    ]
    bodies += [
        corrupt_body(body, rng) for body in EDGE_CASE_BODIES[1:] for _ in range(150)
    ]
    bodies_df = create_dataframe(
        spark, ({"body": body} for body in bodies), "body string"
    )
    results = check_bodies(bodies_df).collect()
    assert len(results) == len(bodies) and sum(row.accepted for row in results) > 200
    for row in results:
        violations, values = expected_validation_result(row.body)
        assert (row.violations, row.accepted) == (violations, not violations), row.body
        assert all(
            row[name] == (None if violations else values[name]) for name in FEATURES
        ), row.body


def test_filter_on_accepted_does_not_reparse_json(spark, odd_dir):
    accepted_df = check_bodies(read_input(spark, odd_dir, "predict_requests")).filter(
        "accepted"
    )
    assert (
        accepted_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )
