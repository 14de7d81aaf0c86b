"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobatlas.schemas import TABLE_SCHEMAS

START_TIME = datetime(2024, 1, 1)

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from START_TIME."""
    return START_TIME + timedelta(days=days, **timedelta_kwargs)


def make_arrow_table(schema: StructType, records: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with a named table's schema or a DDL schema. Missing values are null."""
    resolved_schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(resolved_schema, records), resolved_schema
    )


def write_part_file(folder: str, table: str, records: Iterable[dict]) -> None:
    """Add one Parquet file to a table atomically, since a streaming query may be reading it."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / ".draft"
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[table], records), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def make_snapshot_json(
    items: object, ingested_at: object = "2024-01-20T10:00:00+00:00", **envelope: object
) -> str:
    """Build a snapshot JSON document in the provider's format."""
    return json.dumps(
        {"ingested_at_utc": ingested_at, **envelope, "items": items},
        indent=2,
        ensure_ascii=False,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as sorted tuples."""
    return sort_records(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sort records with nulls first, comparing floats last so rounding does not reorder rows."""

    def non_float_key(value: object) -> tuple:
        if value is None or isinstance(value, float):
            return (0,)
        return (1, repr(value) if isinstance(value, list) else value)

    def sort_key(record: tuple) -> tuple:
        return list(map(non_float_key, record)), [
            f"{value:.9e}" if isinstance(value, float) else "" for value in record
        ]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual = sort_records(actual)
    expected = sort_records(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(expected)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each known table in the folder."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    connection = connect_duckdb(folder)
    expected_schema = [
        column[:2] for column in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == expected_schema
    assert_same_rows(rows(df), connection.execute(sql).fetchall())


def read_files_recursively(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@contextmanager
def failing_call(
    module: ModuleType, function_name: str, after: int = 0
) -> Iterator[None]:
    """Simulate a storage failure by patching a function to allow `after` calls and then raise OSError."""
    original = getattr(module, function_name)
    call_counter = count()

    def call_or_fail(*args):
        if next(call_counter) >= after:
            raise OSError("storage is unavailable")
        return original(*args)

    with patch.object(module, function_name, call_or_fail):
        yield


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
