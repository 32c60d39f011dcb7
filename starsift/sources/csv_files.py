"""Read and write the CSV files exchanged between pipeline stages and with external tools.

Each output is a directory of part files, each with a header, so executors can read and write in
parallel. Quotes are doubled as in RFC 4180. Commas, line breaks and leading or trailing whitespace
are preserved. Only empty fields are null, since "N/A" and "nan" may be real review text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.records import select_output_columns
from starsift.schemas import (
    CLEAN_HEADER,
    HEADER_TO_COLUMN,
    column_names,
    require_columns,
)
from starsift.sources.filesystem import Folder

# Subdirectory for metrics about the CSV. Readers skip names that start with an underscore.
FIGURES_FOLDER = "_figures"

# Multiline CSV is not splittable, so each part file is read by a single task.
_RECORDS_PER_PART = 500_000
_OUTPUT_FILE_PATTERN = re.compile(
    rf"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc|{FIGURES_FOLDER}"
)
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_reviews_csv(
    spark: SparkSession, paths: str | Sequence[str], null_words: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files that share a header, as strings. Use ``sources.exports`` for mixed schemas.

    ``null_words`` lists values to treat as null, for files that use null placeholders.
    """
    df = spark.read.csv(paths, multiLine=True, enforceSchema=False, **_DIALECT)
    df = df.withColumnsRenamed(HEADER_TO_COLUMN)
    return df.replace(list(null_words), None) if null_words else df


def write_clean_csv(reviews_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the review, rating, date, bank and source columns."""
    columns = column_names(CLEAN_HEADER)
    write_csv(require_columns(reviews_df, columns).select(*columns), path)


def write_enriched_csv(reviews_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the enriched output columns present in ``reviews_df``."""
    write_csv(select_output_columns(reviews_df), path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write all columns under their header names, overwriting any previous CSV output.

    Raises if ``path`` contains anything else, so a mistyped path cannot delete unrelated files.
    """
    unexpected = [
        name
        for name in Folder(df.sparkSession, path).names()
        if not _OUTPUT_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier CSV output: it holds {unexpected[0]}"
        )
    headers = {column: header for header, column in HEADER_TO_COLUMN.items()}
    writer = df.withColumnsRenamed(headers).write.option(
        "maxRecordsPerFile", _RECORDS_PER_PART
    )
    writer.csv(path, mode="overwrite", **_DIALECT)
