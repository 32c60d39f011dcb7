"""Parse CSV exports with mixed schemas, loaded as one row per file with content in ``csv_text``.

Spark's CSV reader maps columns by position, using one header for all files. This module maps each
file's fields using its own header, with regexes that run in the JVM in linear time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from starsift.operators.scaling import compute_once
from starsift.schemas import (
    ENRICHED_HEADER,
    ENTITY_COLUMNS,
    ESSENTIAL_COLUMNS,
    column_names,
)

_EXPORT_HEADER = (*ENRICHED_HEADER, "source")
EXPORT_COLUMNS = column_names(_EXPORT_HEADER)

# Match any quoted segments (a doubled quote ends one and starts the next), then unquoted text.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def read_export_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each file under ``paths`` into a row of ``file_name`` and ``csv_text``.

    Each file must fit in a task's memory. Use ``read_reviews_csv`` for very large files.
    """
    files_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS file_name", "value AS csv_text")


def check_export_layouts(files_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with each file's recognized columns and stage compatibility flags."""
    required_for_load = [
        name for name in ENRICHED_HEADER if name not in ("bank", "date")
    ]
    return _with_header(files_df).select(
        *files_df.drop("csv_text").columns,
        "entity_column",
        array_intersect(lit(list(ENRICHED_HEADER)), "header").alias("output_columns"),
        _header_has_columns(ESSENTIAL_COLUMNS).alias("can_enrich"),
        (
            col("entity_column").isNotNull() & _header_has_columns(required_for_load)
        ).alias("can_load"),
    )


def refused_files(files_df: DataFrame) -> DataFrame:
    """Return the files missing a review, rating or bank column, along with their ``header``."""
    return (
        _with_header(files_df).filter(~_is_readable()).drop("csv_text", "entity_column")
    )


def export_records(files_df: DataFrame) -> DataFrame:
    """Parse files with valid headers into one row per record, with ``EXPORT_COLUMNS`` as strings.

    Short records are padded with nulls. Records with more fields than the header cannot be mapped
    reliably, so their original text is kept in ``raw_record``, which is null for valid records.
    """
    metadata_columns = files_df.drop("csv_text").columns
    names = (
        col("entity_column") if name == "bank" else lit(name) for name in _EXPORT_HEADER
    )
    field_indices = array(
        *((array_position("header", name) - 1).cast("int") for name in names)
    )
    records_df = (
        _with_header(files_df)
        .filter(_is_readable())
        .withColumn("places", field_indices)
        .select(
            *metadata_columns,
            "places",
            size("header").alias("width"),
            posexplode(regexp_extract_all("csv_text", lit(_RECORD_PATTERN))).alias(
                "at", "record"
            ),
        )
        .filter("at > 0")
    )
    return compute_once(records_df, "fields", _parse_fields(col("record"))).select(
        *metadata_columns,
        *(
            nullif(get("fields", col("places")[index]), lit("")).alias(name)
            for index, name in enumerate(EXPORT_COLUMNS)
        ),
        when(size("fields") > col("width"), col("record")).alias("raw_record"),
    )


def _with_header(df: DataFrame) -> DataFrame:
    df = compute_once(
        df, "header", _parse_fields(regexp_extract("csv_text", _RECORD_PATTERN, 1))
    )
    entity_columns = array_intersect(lit(list(ENTITY_COLUMNS)), "header")
    return df.withColumn("entity_column", get(entity_columns, 0))


def _parse_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = substring(field, lit(2), length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return transform(fields, unquote)


def _header_has_columns(columns: Sequence[str]) -> Column:
    return size(array_except(lit(list(columns)), "header")) == 0


def _is_readable() -> Column:
    return col("entity_column").isNotNull() & _header_has_columns(["review", "rating"])
