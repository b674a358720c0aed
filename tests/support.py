"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from drivegauge.schema import RAW_SCHEMA, TYPED_SCHEMA
from drivegauge.session import session_settings

START = datetime(2024, 12, 1, tzinfo=UTC)

# Writer options that omit the _SUCCESS marker, so a completed write looks interrupted.
NO_SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Build a DataFrame from dicts. Missing fields are null; ``row_id`` defaults to row index."""
    records = [{"row_id": i, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a DataFrame of unparsed text-feed readings with ``RAW_SCHEMA``."""
    return table(spark, rows, RAW_SCHEMA)


def make_typed_df(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a DataFrame of readings with ``TYPED_SCHEMA``."""
    return table(spark, rows, TYPED_SCHEMA)


def records(df: DataFrame, *order_by: str) -> list[dict[str, Any]]:
    """Collect rows as dicts, with timestamps in UTC regardless of the local time zone."""
    rows = (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def values(df: DataFrame, column_name: str, order_by: str = "row_id") -> list[Any]:
    """Collect one column as a list, sorted by ``order_by``."""
    return [row[column_name] for row in records(df, order_by)]


def to_pandas(df: DataFrame, index: str | Sequence[str] | None = None) -> pd.DataFrame:
    """Convert to a pandas DataFrame, optionally indexed and sorted by the ``index`` columns."""
    pdf = df.toArrow().to_pandas()
    return pdf if index is None else pdf.set_index(index).sort_index()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows_with_column(df: DataFrame, column_name: str) -> int:
    """Execute ``df`` and count the rows written by shuffles that include ``column_name``."""

    def count_shuffled_rows(node: Any) -> int:
        children = node.children()
        row_count = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and column_name in node.schema().fieldNames():
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(df.sparkSession, static_plan_conf):
        replanned_df = df.select("*")
        replanned_df.collect()
        return count_shuffled_rows(replanned_df._jdf.queryExecution().executedPlan())


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not mismatches, f"{mismatches} in the row {actual_row}"


def _sort_rows(arrow_table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors do not change the order."""
    is_float = [pa.types.is_floating(field.type) for field in arrow_table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list[tuple]:
        cells = (row[i] for i in column_order)
        return [(1, str(cell)) if pd.isna(cell) else (0, cell) for cell in cells]

    return sorted(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        ),
        key=sort_key,
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
