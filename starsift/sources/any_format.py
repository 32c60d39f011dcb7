"""Read inputs whose format is inferred from the file extension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, coalesce, lit, split, transform

from starsift.functions.text import strip
from starsift.schemas import Schema, conform, ddl
from starsift.sources.csv_files import read_reviews_csv

_FORMATS = {"csv": "csv", "json": "json", "jsonl": "json"}


def file_format(spark: SparkSession, path: str) -> str:
    """Infer csv, json or parquet from a file's extensions under ``path`` (``.jsonl.gz`` is json)."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    first_file = files_df.select("path").first()
    extensions = (
        first_file.path.rpartition("/")[2].lower().split(".")[1:] if first_file else []
    )
    return next(
        (_FORMATS[ext] for ext in extensions[-2:] if ext in _FORMATS), "parquet"
    )


def read_any(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read CSV, JSON Lines or Parquet, conforming the result to ``schema`` if given.

    CSV fields declared as ``array<string>`` are split on commas and semicolons.
    """
    input_format = file_format(spark, path)
    if input_format == "csv":
        df = _parse_array_columns(read_reviews_csv(spark, path), schema or {})
    elif input_format == "json":
        df = spark.read.json(
            path, schema=ddl(schema) if schema else None, mode="FAILFAST"
        )
    else:
        df = spark.read.parquet(path)
    return conform(df, schema) if schema else df


def _parse_array_columns(df: DataFrame, schema: Schema) -> DataFrame:
    array_columns = [name for name in df.columns if schema.get(name) == "array<string>"]
    split_exprs = {
        name: split(coalesce(name, lit("")), "[,;]") for name in array_columns
    }
    return df.withColumns(
        {
            name: array_remove(transform(expr, strip), "")
            for name, expr in split_exprs.items()
        }
    )
