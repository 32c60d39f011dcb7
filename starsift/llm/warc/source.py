"""A Python data source for WARC files, used through ``read_warc`` and ``write_warc``.

Each row is one record. Any string column beyond those in ``DEFAULT_SCHEMA``, such as
``warc_ip_address``, maps to the header of the same name with underscores replaced by hyphens.
Missing headers are read as null.

Predicates on header columns are pushed down to the reader, which evaluates them before reading a
record's content block. Blocks are only read if the schema includes ``payload`` or ``http_head``, so
pass a narrow schema for header-only queries. Payloads are returned as stored; HTTP transfer and
content encodings are not decoded.
"""

import io
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.storage import open_storage
from starsift.llm.warc.records import pack_record, scan_records, split_block

DEFAULT_SCHEMA = """record_type string, record_id string, target_uri string, date string,
    content_type string, content_length long, payload_digest string, refers_to string,
    headers map<string, string>, http_head string, payload binary, file string"""

_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_BLOCK_COLUMNS = ("http_head", "payload")
_NON_HEADER_COLUMNS = (*_BLOCK_COLUMNS, "headers", "file")

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
}
_NULL_SAFE_FILTERS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)

_FILE_BYTES = 128 << 20
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_RECORD = 1024
_UNPACK_BATCH_SIZE = 256


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = DEFAULT_SCHEMA,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read one archive, or all ``.warc`` and ``.warc.gz`` files under a directory recursively.

    Header predicates in ``where`` are pushed down to the reader. A directory with no archives
    returns no rows; a missing path or a corrupt archive raises an error. Small files are packed
    into partitions up to the ``partition_bytes`` option, and a larger file is streamed by one task.
    """
    _register(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    records = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(**options)
        .load(path)
    )
    # Spark 4.1 reuses one reader per load, so a filter pushed down by one query on the result would
    # also apply to all others. The observe() call blocks pushdown of any later filters.
    return records.where(where).observe(
        f"warc-{uuid.uuid4().hex}", count("*").alias("records")
    )


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append gzipped archives to a directory, rolling files at the ``file_bytes`` option.

    ``record_type``, ``record_id`` and ``date`` are required. Null headers are omitted, and a null
    payload is written as empty. Files are hidden until the job commits, so task retries do not
    duplicate records. Existing files are never overwritten.
    """
    _register(records.sparkSession)
    records.write.format(WarcSource.name()).options(**options).mode("append").save(path)


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    """Spark data source for the WARC format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; use the mode 'append'"
            )
        if missing := [name for name in _REQUIRED_COLUMNS if name not in schema.names]:
            raise ValueError(f"WARC records need the columns {missing}")
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Plans partitions of whole files and reads the records matching the pushed-down predicates."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._path = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", _FILE_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._schema = to_arrow_schema(schema)
        self._header_of = {
            name: _header_name(name).lower()
            for name in schema.names
            if name not in _NON_HEADER_COLUMNS
        }
        self._predicates: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._predicates = [
            predicate for predicate in filters if self._can_test(predicate)
        ]
        return [predicate for predicate in filters if not self._can_test(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        archives = _list_archives(self._path)
        total_bytes = sum(archive.size for archive in archives)
        target_bytes = min(self._partition_bytes, total_bytes // self._min_partitions)
        file_groups: list[list[str]] = [[]]
        group_bytes = 0
        for archive in sorted(
            archives, key=lambda archive: (-archive.size, archive.path)
        ):
            if file_groups[-1] and group_bytes + archive.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(archive.path)
            group_bytes += archive.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._wanted_rows, partition.value)):
            rows.append(row)
            batch_bytes += _BYTES_PER_RECORD + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _can_test(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._can_test(predicate.child)
        is_supported = isinstance(predicate, (*_COMPARISONS, *_NULL_SAFE_FILTERS))
        return is_supported and predicate.attribute[0] in self._header_of

    def _wanted_rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = open_storage(self._path)
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            for headers, read_block in scan_records(file):
                row = {
                    column: headers.get(name)
                    for column, name in self._header_of.items()
                }
                row["content_length"] = int(headers["content-length"])
                if all(
                    _evaluate_predicate(predicate, row)
                    for predicate in self._predicates
                ):
                    if needs_block:
                        row.update(
                            zip(_BLOCK_COLUMNS, split_block(headers, read_block()))
                        )
                    yield row | {"headers": headers, "file": path}


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages output in uniquely named hidden files; commit renames those of successful tasks."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self._level = int(options.get("compression_level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = self._folder()
        records = (
            self._pack(row)
            for batch in iterator
            for start in range(0, len(batch), _UNPACK_BATCH_SIZE)
            for row in batch.slice(start, _UNPACK_BATCH_SIZE).to_pylist()
        )
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/.{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = self._folder()
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def _folder(self) -> tuple[fs.FileSystem, str]:
        filesystem, output_dir = open_storage(self._path)
        filesystem.create_dir(output_dir)
        return filesystem, output_dir

    def _pack(self, row: dict) -> bytes:
        column_headers = [
            (_header_name(column), str(value))
            for column, value in row.items()
            if column not in _NON_HEADER_COLUMNS and value is not None
        ]
        map_headers = [
            (name, value)
            for name, value in row.get("headers") or ()
            if value is not None
        ]
        headers = {
            name.lower(): (name, value)
            for name, value in [*map_headers, *column_headers]
        }
        headers.pop("content-length", None)
        block = row.get("payload") or b""
        if row.get("http_head") is not None:
            block = row["http_head"].encode() + b"\r\n\r\n" + block
        return pack_record(dict(headers.values()), block, self._level)


def _header_name(column: str) -> str:
    return _HEADER_NAMES.get(column) or column.replace("_", "-").title().replace(
        "Warc-", "WARC-"
    )


def _evaluate_predicate(
    predicate: datasource.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a predicate against a row using SQL's three-valued logic."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if compare := _COMPARISONS.get(type(predicate)):
        return None if value is None else compare(value, predicate.value)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    return (value is None) == isinstance(predicate, datasource.IsNull)


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = open_storage(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if entry.is_file
        and entry.base_name.endswith((".warc", ".warc.gz"))
        and not entry.base_name.startswith((".", "_"))
    ]
