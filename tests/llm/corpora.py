"""Helpers for building document tables and checking corpus queries against reference SQL."""

import hashlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import assert_same_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with null metadata. IDs start at 0 unless ``ids`` is given."""
    return table(
        spark, DOCUMENTS_SCHEMA, zip(range(len(texts)) if ids is None else ids, texts)
    )


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def save_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_table_sql(
    result_df: DataFrame, statement: str, data_dir: str, table_name: str
) -> None:
    """Assert that the columns, types and rows match the SQL run on one table in ``data_dir``."""
    connection = duckdb.connect()
    connection.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
    actual = result_df.toArrow()
    expected = connection.sql(statement).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*arrow_table.to_pydict().values()))
