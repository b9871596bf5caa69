"""Helpers for building Column and SQL literals."""

import json
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array from a single JSON literal; `lit` would create an expression per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def sql_value(value: str | int) -> str:
    """Format a value as a SQL literal, quoting and escaping strings."""
    if isinstance(value, str):
        # Also escape opening braces to prevent Spark's `${...}` variable substitution.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    return str(value)
