"""Tests for JDBC publishing, using an embedded in-process database."""

import pytest
from pyspark.sql import DataFrameWriter
from starsift.queries.report import REPORT_INSIGHTS_SQL
from starsift.queries.warehouse import CONFORM_REVIEWS_SQL
from starsift.schemas import BANKS
from starsift.sources.database import Database, embedded_database
from tests.helpers import rows


@pytest.fixture
def database(spark):
    with embedded_database(spark, connections=3) as empty_db:
        yield empty_db


def list_tables(database: Database) -> list[str]:
    tables = database.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    return [name for (name,) in rows(tables)]


def test_fill_table_deduplicates_rows_from_retried_task(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    numbers = spark.range(100)

    def write_with_duplicates(writer, *args, **kwargs):
        monkeypatch.undo()
        original_jdbc(numbers.filter("id < 30").write, *args, **kwargs)
        original_jdbc(writer, *args, **kwargs)

    database.execute(['CREATE TABLE "numbers" ("id" BIGINT)'])
    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    assert database.fill_table(numbers, "numbers", "id") == 100
    assert rows(database.scan_table("numbers", "id")) == rows(numbers)


def test_from_session_reads_jdbc_config_and_hides_password(spark, setting):
    with pytest.raises(RuntimeError, match="spark.starsift.jdbc.url"):
        Database.from_session(spark)
    # The URL and password are dummy test values.
    setting("spark.starsift.jdbc.url", "jdbc:postgresql://db.example/reviews")
    setting("spark.starsift.jdbc.password", "made-up")
    database = Database.from_session(spark)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database)
    assert [database.text_type(50), database.text_type()] == ["VARCHAR(50)", "TEXT"]
