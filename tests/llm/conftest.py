"""Fixtures for small corpora that every operator must handle. All texts are synthetic."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import read_stored_rows
from tests.llm.corpora import documents

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """score keep kept keep_id size content route ticket fingerprint component_id shard row
    copies spans secrets token_ids decoded page good lang_pred start stop blocks target""".split()


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, non-ASCII, duplicate and very long texts."""
    rng = random.Random(0)
    long_text = " ".join(f"w{rng.randrange(3000)}" for _ in range(220_000))
    return [
        None,
        "",
        " \t\n",
        "one",
        "One two  THREE",
        "one two three",
        "one\ttwo\r\nthree",
        " one two three",
        "one\u00a0two\x1cthree\x85",
        "ÉCOLE école 日本語 🙂 e\u0301 \x00 nul",
        "12345 !!!",
        "again " * 45,
        long_text,
        long_text + " end",
        "x" * 30_000,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts) -> DataFrame:
    """Edge-case documents with null metadata and extra columns whose names conflict."""
    return documents(spark, odd_texts).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus(data_dir) -> list[dict]:
    """Documents from the realistic dataset, sorted by ``doc_id``."""
    return sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
