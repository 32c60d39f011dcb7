"""Tests for the WARC format, the Spark data source, and page round trips."""

import gzip
import zlib
from pathlib import Path

import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starsift.llm import queries
from starsift.llm.warc.pages import archive_pages, list_archived_pages
from starsift.llm.warc.records import pack_record
from starsift.llm.warc.source import (
    DEFAULT_SCHEMA,
    WarcReader,
    WarcSource,
    WarcWriter,
    read_warc,
    write_warc,
)
from tests.helpers import arrow_table, get_physical_plan, rows, table
from tests.llm.corpora import assert_matches_table_sql, save_tables

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic records as a third-party tool would write them; the second payload mimics a WARC record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Note: folded\r\n\tline\r\nNote: again\r\nContent-Type: application/http; msgtype=response\r\n"
    b"Content-Length: 31\r\n\r\nHTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]


def make_reader(path: Path, schema: str = DEFAULT_SCHEMA, **options) -> WarcReader:
    return WarcReader(StructType.fromDDL(schema), {"path": str(path), **options})


def read_directly(reader: WarcReader) -> list[dict]:
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.fixture
def foreign(spark, tmp_path) -> Path:
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    return tmp_path / "crawl.warc"


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.warc_round_trip(spark, data_dir)
    assert_matches_table_sql(result, queries.WARC_ROUND_TRIP_SQL, data_dir, "pages")


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    htmls = [
        None,
        "",
        "a" * 999,
        "é" * 500,
        "\r\n\r\nWARC/1.1\r\n\x00" * 90,
        "long " * 400_000,
    ] * 3
    urls = [None, "http://a.example/\r\nWARC-Type: forged", "http://ü.example/ x", ""]
    entries = [(n - 5, urls[n % 4], html) for n, html in enumerate(htmls)]
    pages = table(
        spark,
        PAGES_SCHEMA,
        entries + entries[-3:] + entries[3:4] + [(None, None, htmls[3])],
    )
    archive_dir = f"{tmp_path}/with space"
    archive_pages(
        pages.withColumn("original", lit("extra")), archive_dir, file_bytes=1000
    )
    input_dir = save_tables(tmp_path, pages=pages)
    archived_df = list_archived_pages(spark, archive_dir).drop("url")
    assert_matches_table_sql(
        archived_df, queries.WARC_ROUND_TRIP_SQL, input_dir, "pages"
    )

    records = read_directly(make_reader(archive_dir))
    responses = {
        row["record_id"]: row for row in records if row["record_type"] == "response"
    }
    assert {row["payload"].decode() for row in responses.values()} == {
        html or "" for html in htmls
    }
    revisits = [row for row in records if row["record_type"] == "revisit"]
    assert len(revisits) == 7 and {row["payload"] for row in revisits} == {b""}
    assert all(
        responses[r["refers_to"]]["payload_digest"] == r["payload_digest"]
        for r in revisits
    )
    for file in Path(archive_dir).iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one gzip member", "a member per record"],
)
def test_reads_third_party_archives(foreign, content):
    foreign.write_bytes(content)
    records = read_directly(
        make_reader(foreign, "record_type string, note string, payload binary")
    )
    assert [tuple(row.values()) for row in records] == [
        ("warcinfo", None, b"info"),
        ("response", "folded line, again", b"WARC/1.0\r\n\r\n"),
        ("request", None, b""),
    ]
    assert len(read_directly(make_reader(foreign, "record_type string"))) == 3


@pytest.mark.parametrize(
    "condition, kinds",
    [
        ("record_type IN ('warcinfo', 'request') AND content_length > 0", ["warcinfo"]),
        ("NOT startswith(target_uri, 'http://a') AND NOT note <=> 'x'", ["request"]),
        ("contains(note, 'line') AND date IS NULL", ["response"]),
    ],
)
def test_header_predicate_pushdown_uses_sql_null_semantics(
    spark, foreign, condition, kinds
):
    result = read_warc(
        spark, str(foreign), f"{DEFAULT_SCHEMA}, note string", where=condition
    )
    assert "Filter " not in get_physical_plan(result)
    assert [row.record_type for row in result.collect()] == kinds


def test_dataframe_can_be_reused_with_different_filters(spark, foreign):
    records = read_warc(spark, str(foreign))
    union_df = records.filter("record_type = 'request'").union(
        records.filter("length(payload) = 4")
    )
    assert rows(union_df, "record_type") == [("request",), ("warcinfo",)]
    assert records.filter("record_type = 'request'").count() == 1
    assert records.count() == 3


def test_filtered_or_pruned_payloads_are_not_decompressed(foreign):
    block = bytes(pow(7, n, 65537) % 256 for n in range(60_000))
    # The end of the first record is deliberately corrupted.
    corrupt_record = pack_record({"WARC-Type": "resource"}, block, 1)[:-200] + bytes(
        200
    )
    foreign.write_bytes(
        corrupt_record + pack_record({"WARC-Type": "metadata"}, b"sound", 1)
    )
    reader = make_reader(foreign)
    with pytest.raises((ValueError, zlib.error)):
        read_directly(reader)
    payload_filter = datasource.IsNotNull(("payload",))
    header_filter = datasource.EqualTo(("record_type",), "metadata")
    assert reader.pushFilters([header_filter, payload_filter]) == [payload_filter]
    assert [row["payload"] for row in read_directly(reader)] == [b"sound"]
    assert len(read_directly(make_reader(foreign, "record_type string"))) == 2


@pytest.mark.parametrize(
    "content", [b"<html>", THIRD_PARTY_RECORDS[0][:20], THIRD_PARTY_RECORDS[0][:-6]]
)
def test_corrupt_archive_raises(foreign, content):
    foreign.write_bytes(content)
    with pytest.raises(ValueError):
        read_directly(make_reader(foreign))


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[0][:-6],
        gzip.compress(THIRD_PARTY_RECORDS[0][:-6]),
        pack_record({"WARC-Type": "resource"}, bytes(9000), 0)[:-100],
    ],
    ids=["plain", "gzip", "sized member"],
)
def test_archive_truncated_in_skipped_block_raises(foreign, content):
    foreign.write_bytes(content)
    with pytest.raises(ValueError, match="ends inside"):
        read_directly(make_reader(foreign, "record_type string"))


def test_small_files_share_partitions(spark, tmp_path):
    for index, copies in enumerate([9, 1, 1, 1, 1, 1]):
        (tmp_path / f"{index}.warc").write_bytes(THIRD_PARTY_RECORDS[0] * copies)
    partitions = make_reader(
        tmp_path, partition_bytes=3 * len(THIRD_PARTY_RECORDS[0])
    ).partitions()
    assert [len(partition.value) for partition in partitions] == [1, 3, 2]


def test_only_committed_task_attempt_is_visible_and_overwrite_is_rejected(
    spark, tmp_path
):
    record = arrow_table("record_type string, payload binary", [("resource", b"once")])
    writer = WarcWriter({"path": str(tmp_path)})
    attempts = [writer.write(iter(record.to_batches())) for _ in range(2)]
    assert read_directly(make_reader(tmp_path)) == []
    writer.commit(attempts[1:])
    assert [row["payload"] for row in read_directly(make_reader(tmp_path))] == [b"once"]
    with pytest.raises(ValueError, match="append"):
        WarcSource({"path": str(tmp_path)}).writer(StructType(), overwrite=True)


def test_copying_records_preserves_all_headers(spark, foreign, tmp_path):
    write_warc(read_warc(spark, str(foreign)), f"{tmp_path}/copy")
    original, copied = (
        [
            (dict(row["headers"]), row["http_head"], row["payload"])
            for row in read_directly(reader)
        ]
        for reader in (make_reader(foreign), make_reader(tmp_path / "copy"))
    )
    assert original == copied


def test_empty_input_returns_no_records(spark, tmp_path):
    input_dir = save_tables(tmp_path, pages=table(spark, PAGES_SCHEMA, []))
    assert rows(queries.warc_round_trip(spark, input_dir)) == []
