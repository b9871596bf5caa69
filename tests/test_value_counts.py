"""Tests for daily value counts across multiple features."""

import math
from collections import Counter
from datetime import datetime

import pytest

from driftwatch.operators.value_counts import daily_counts
from driftwatch.session import create_dataframe
from tests.support import assert_same_rows, make_person_rows


@pytest.mark.parametrize(
    "features", [("age", "sex", "capital_gain", "race"), ("age",), ("sex",)]
)
def test_daily_counts_uses_single_scan_without_unpivot(spark, features, capsys):
    log_rows = make_person_rows(
        90,
        logged_at=lambda i: datetime(2025, 4, 1 + i % 2),
        age=lambda i: (None, 0, 30)[i % 3],
        capital_gain=lambda i: (0.0, -0.0, 30.0, 0.5, math.nan, -math.inf, None)[i % 7],
        sex=lambda i: (None, "", "30", "Male", "Male")[i % 5],
        race="30",
    )
    expected = Counter()
    for row in log_rows:
        for feature in features:
            value = row[feature]
            text = value if isinstance(value, str) else None
            number = (
                value
                if isinstance(value, int | float) and math.isfinite(value)
                else None
            )
            day = row["logged_at"].date()
            expected[day, feature, None if number is None else float(number), text] += 1

    schema = (
        "logged_at timestamp_ntz, age int, capital_gain double, sex string, race string"
    )
    counts_df = daily_counts(create_dataframe(spark, log_rows, schema), features)
    assert_same_rows(
        counts_df.collect(), [(*key, count) for key, count in expected.items()]
    )
    counts_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("Scan") == 1 and "stack(" not in plan
