"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import TABLES, Schema, ddl


class Stopped(Exception):
    """Raised to simulate a killed job."""


def arrow_table(schema: Schema | str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    fields = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else ddl(schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def table(spark: SparkSession, schema: Schema | str, rows: Iterable) -> DataFrame:
    schema_ddl = schema if isinstance(schema, str) else ddl(schema)
    return spark.createDataFrame(
        arrow_table(schema, rows), StructType.fromDDL(schema_ddl)
    )


def texts(spark: SparkSession, *reviews: str | None) -> DataFrame:
    """Build a DataFrame of reviews with sequential IDs starting at 0."""
    return table(spark, "review_id bigint, review string", enumerate(reviews))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=_sort_key)


def collect_column(df: DataFrame, name: str, by: str = "review_id") -> list:
    """Collect one column's values, ordered by the ``by`` column."""
    return [value for _, value in rows(df, by, name)]


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table registered as a view."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return connection


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(statement).fetchall()


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the SQL result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Run a query and sum a metric over the plan nodes whose names start with ``node_prefix``.

    Adaptive query execution must be disabled.
    """
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        plan = stack.pop()
        stack += [plan.children().apply(n) for n in range(plan.children().size())]
        if plan.nodeName().startswith(node_prefix):
            total += plan.metrics().apply(metric).value()
    return total


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [
        (0,) if v is None else (1, round(v, 7) if isinstance(v, float) else v)
        for v in row
    ]


def _column_types(result: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in result.schema
    ]
