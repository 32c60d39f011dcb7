"""Helpers for embedding small lists and lookup maps in a query as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

# Spark's JSON parser rejects map keys much longer than this many characters.
MAX_KEY_LENGTH = 10_000


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column.

    ``F.lit`` makes one JVM call per list element. A JSON string is sent in a single call and
    parsed once, during query optimization.
    """
    json_text = json.dumps(value, separators=(",", ":"))
    return from_json(lit(json_text), data_type, {"mode": "FAILFAST"})


def sql_string_literal(text: str) -> str:
    """Return a SQL literal for any string, hex-encoded to avoid quoting and escaping."""
    return f"string(X'{text.encode().hex()}')"
