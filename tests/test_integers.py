"""Tests for parsing integers from raw text fields."""

from pyspark.sql import functions as F

from driftwatch.functions import text
from driftwatch.session import create_dataframe


def parsed(spark, fields):
    df = create_dataframe(
        spark, ({"field": field} for field in fields), "field string"
    ).repartition(1)
    return dict(df.select("field", text.parse_integer(F.col("field"))).collect())


def test_parses_canonical_integers_without_regex(spark, monkeypatch):
    monkeypatch.setattr(
        text, "_spelled_as", lambda field, _: F.raise_error(field).cast("string")
    )
    fields = ["0", "39", "-7", " 40", "13  ", str(2**31 - 1), str(-(2**31))]
    assert parsed(spark, fields) == {field: int(field) for field in fields}


def test_accepts_only_digits_with_optional_sign_and_whitespace_padding(spark):
    # Synthetic fields, most of them intentionally invalid.
    valid = {"+5": 5, "007": 7, "-0": 0, "\t8\r\n": 8, "\u00a09\u3000": 9}
    invalid = [
        None,
        "",
        " ",
        "?",
        "-",
        "1.0",
        "1e3",
        "12d",
        "1 2",
        "\x001",
        "1\x7f",
        str(2**31),
    ]
    assert parsed(spark, [*valid, *invalid]) == valid | dict.fromkeys(invalid)
