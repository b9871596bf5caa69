"""Test helpers for building input tables, running SQL in DuckDB, and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from driftwatch.config import DEFAULT_SETTINGS
from driftwatch.schema import FEATURES, INPUT_SCHEMAS

TINY_MODEL_SETTINGS = DEFAULT_SETTINGS.changed(
    model={"n_estimators": 2, "max_depth": 2, "min_leaf_rows": 2}
)

# A synthetic person record that passes every validation rule.
PERSON = {
    "age": 41,
    "workclass": "State-gov",
    "fnlwgt": 150_000,
    "education": "Masters",
    "education_num": 14,
    "marital_status": "Divorced",
    "occupation": "Sales",
    "relationship": "Unmarried",
    "race": "Other",
    "sex": "Female",
    "capital_gain": 0,
    "capital_loss": 0,
    "hours_per_week": 38,
    "native_country": "Canada",
    "income": 0,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "FLOAT": "float",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def make_person_rows(count: int, **overrides: object) -> list[dict]:
    """Build person records, one in four with high income. Callable overrides receive the row ID."""
    rows = []
    for row_id in range(count):
        row = {**PERSON, "income": int(row_id % 4 == 0), "batch_id": 1}
        row |= dict.fromkeys(("record_id", "row_id", "inference_id"), row_id)
        row |= {"logged_at": datetime(2025, 4, 28), "model_version": "1"}
        rows.append(
            row | {k: v(row_id) if callable(v) else v for k, v in overrides.items()}
        )
    return rows


def make_source_batch(batch_id, oldest=79):
    """Build a source batch of 80 people, with the oldest quarter labeled as high income."""
    rows = make_person_rows(80, age=lambda i: oldest - i // 2)
    return [
        {
            "record_id": 100 * batch_id + i,
            "batch_id": batch_id,
            "header_line": ",".join([*FEATURES, "class"]),
            "record_line": ",".join(
                [*(str(row[name]) for name in FEATURES), ">50K" if i < 20 else "<=50K"]
            ),
        }
        for i, row in enumerate(rows)
    ]


def make_stage_events(
    *transitions: tuple[int, str], model_name: str = "income_model"
) -> list[dict]:
    """Build sequential model registry events from (version, stage) transitions."""
    return [
        {
            "event_id": i,
            "model_name": model_name,
            "version_no": version,
            "stage": stage,
            "changed_at": datetime(2025, 3, 1, i),
            "run_id": f"run-{version}",
        }
        for i, (version, stage) in enumerate(transitions)
    ]


def add_file(data_dir: str | Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
    file_index = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"part-{file_index}.parquet")


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write all input tables, distributing each table's rows round-robin across part files."""
    for table_name in INPUT_SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir,
                table_name,
                rows_by_table.get(table_name, [])[file_index::files],
            )
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in `data_dir` with DuckDB and return (column, Spark type) pairs and rows."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = conn.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the reference query."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected)


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding error."""
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict, asserting unique keys. Single-column keys are scalars, not tuples."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_parquet_writes(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Return a list that records every DataFrame subsequently written as Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected
