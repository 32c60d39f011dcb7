"""Tests for running a corpus query by name from the command line."""

from starsift.llm.__main__ import main
from tests.helpers import rows
from tests.llm.corpora import documents, save_tables


def test_runs_query_by_name_and_saves_result(spark, tmp_path):
    folder = save_tables(tmp_path, documents=documents(spark, ["a b", "a  b"]))
    main(["exact_dedup", "--tables", folder, "--save", f"{folder}/result"])
    assert rows(spark.read.parquet(f"{folder}/result"), "doc_id", "keep_id") == [
        (0, 0),
        (1, 0),
    ]
