"""Tests for readers and writers, using round trips and Python's json and csv as references."""

import csv
import gzip
import io
import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from starsift.plans import ingest
from starsift.queries import feed, files
from starsift.schemas import FEED_RECORD, MissingColumnsError
from starsift.sources import csv_files, exports, feed_dumps
from starsift.sources.tables import read_table
from tests.awkward_tables import BYTE_ORDER_MARK, EDGE_CASE_TEXTS
from tests.helpers import assert_same_rows, rows, read_stored_rows, texts
from tests.plain_python import is_blank


def parse_line(line: str | None) -> tuple:
    """Parse a dump line and return its status followed by its field values."""
    null_fields = (None,) * len(FEED_RECORD)
    if is_blank(line):
        return "blank", *null_fields
    try:
        record = json.loads(line)
        for name, bits in (("review_id", 63), ("score", 31)):
            value = record.get(name)
            assert value is None or (
                type(value) is int and -(2**bits) <= value < 2**bits
            )
        if record.get("at") is not None:
            record["posted_at"] = datetime.strptime(record["at"], "%Y-%m-%d %H:%M:%S")
            assert str(record["posted_at"]) == record["at"]
    except (AssertionError, AttributeError, TypeError, ValueError):
        return "malformed", *null_fields
    if record.get("review_id") is None or record.get("app_id") is None:
        return "incomplete", *null_fields
    return "ok", *map(record.get, FEED_RECORD)


def classify_export_records(data_dir: str) -> tuple[list, list, list]:
    """Return valid records, file IDs of records with extra fields, and IDs of rejected files."""
    valid, malformed, rejected_files = [], [], []
    for file in read_stored_rows(data_dir, "export_files"):
        content = io.StringIO(
            file["csv_text"].removeprefix(BYTE_ORDER_MARK), newline=""
        )
        header, *records = [record for record in csv.reader(content) if record] or [[]]
        bank_col = next(
            (col for col in ("bank", "app_name", "bank_name") if col in header), None
        )
        if not bank_col or not {"review", "rating"} <= set(header):
            rejected_files.append((file["file_id"],))
            continue
        cols = f"review {bank_col} rating date sentiment_label sentiment_score identified_theme(s)"
        for record in records:
            fields = dict(zip(header, record))
            values = (fields.get(col) or None for col in [*cols.split(), "source"])
            if len(record) > len(header):
                malformed.append((file["file_id"],))
            else:
                valid.append((file["file_id"], *values))
    return valid, malformed, rejected_files


def test_dump_parsing_matches_strict_json_parser(spark, any_dir):
    lines = read_stored_rows(any_dir, "feed_lines")
    expected = [
        (r["line_id"], r["file_name"], *parse_line(r["raw_line"])) for r in lines
    ]
    assert {row[2] for row in expected} == {"ok", "blank", "malformed", "incomplete"}
    assert_same_rows(rows(files.ingest_feed_dumps(spark, any_dir)), expected)


def test_ingest_stores_valid_records_and_quarantines_bad_lines(
    spark, awkward_dir, tmp_path
):
    ingest.ingest_feed_dumps(
        read_table(spark, awkward_dir, "feed_lines"), str(tmp_path)
    )
    parsed = [
        (r, parse_line(r["raw_line"]))
        for r in read_stored_rows(awkward_dir, "feed_lines")
    ]
    valid = [row[1:] for _, row in parsed if row[0] == "ok"]
    rejected = [
        (*r.values(), row[0]) for r, row in parsed if row[0] not in ("ok", "blank")
    ]
    assert_same_rows(rows(spark.read.parquet(f"{tmp_path}/feed")), valid)
    assert_same_rows(rows(spark.read.parquet(f"{tmp_path}/quarantine")), rejected)
    feed_rows = [
        tuple(row.values())[:-1] for row in read_stored_rows(awkward_dir, "review_feed")
    ]
    assert_same_rows(rows(feed.union_feeds(spark, awkward_dir)), feed_rows + valid)


def test_reads_nested_and_compressed_dumps(spark, tmp_path):
    line = json.dumps({"review_id": 1, "app_id": "alpha"})
    (tmp_path / "alpha").mkdir()
    (tmp_path / "alpha" / "2024-01.jsonl").write_text(f"{line}\nnot json\n")
    (tmp_path / "2024-02.jsonl.gz").write_bytes(gzip.compress(line.encode()))
    records = feed_dumps.select_valid_records(
        feed_dumps.parse_dumps(spark, str(tmp_path))
    )
    assert rows(records, "review_id") == [(1,), (1,)]


def test_export_parsing_matches_csv_parser(spark, any_dir):
    valid, _, _ = classify_export_records(any_dir)
    assert_same_rows(rows(files.read_review_exports(spark, any_dir)), valid)


def test_ingest_stores_rejected_files_and_records_with_extra_fields(
    spark, awkward_dir, tmp_path
):
    ingest.ingest_exports(read_table(spark, awkward_dir, "export_files"), str(tmp_path))
    _, malformed, rejected_files = classify_export_records(awkward_dir)
    assert malformed and rejected_files
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine"), "file_id") == malformed
    assert (
        rows(spark.read.parquet(f"{tmp_path}/refused_files"), "file_id")
        == rejected_files
    )


def test_export_parsing_handles_large_field_and_unescaped_quote(spark, tmp_path):
    long_text = 'say "hi",\n' * 50_000
    escaped = long_text.replace('"', '""')
    (tmp_path / "a.csv").write_text(
        f'bank,rating,review\nA,1,"{escaped}"\nB,2,5" screen\nC,3,ok'
    )
    records = exports.export_records(exports.read_export_files(spark, str(tmp_path)))
    assert rows(records, "bank", "review") == [
        ("A", long_text),
        ("B", '5" screen'),
        ("C", "ok"),
    ]


def test_edge_case_texts_round_trip_through_csv(spark, tmp_path):
    reviews = texts(spark, *EDGE_CASE_TEXTS).selectExpr(
        "review",
        "review_id AS rating",
        "'2024-01-05' review_date",
        "' A ' bank",
        "review source",
    )
    path = tmp_path / "clean"
    csv_files.write_clean_csv(reviews.limit(1), str(path))
    csv_files.write_clean_csv(reviews, str(path))
    written = {}
    for part in path.glob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(part.read_bytes().decode(), newline="")
        )
        assert header == ["review", "rating", "date", "bank", "source"]
        written |= {int(record[1]): record[0] for record in records}
    assert written == {i: text or "" for i, text in enumerate(EDGE_CASE_TEXTS)}
    expected_texts = [text or None for text in EDGE_CASE_TEXTS]
    expected = [
        (text, str(i), "2024-01-05", " A ", text)
        for i, text in enumerate(expected_texts)
    ]
    assert_same_rows(rows(csv_files.read_reviews_csv(spark, str(path))), expected)


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    content = f'{BYTE_ORDER_MARK}review,identified_theme(s),date\r\n"a\nb",N/A,\r\n'
    (tmp_path / "theirs.csv").write_bytes(content.encode())
    records = csv_files.read_reviews_csv(spark, str(tmp_path))
    assert rows(records, "review", "identified_themes", "review_date") == [
        ("a\nb", "N/A", None)
    ]
    records = csv_files.read_reviews_csv(spark, str(tmp_path), null_words=["N/A"])
    assert rows(records, "identified_themes") == [(None,)]


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "apps.csv").write_text("kept")
    with pytest.raises(FileExistsError, match="apps.csv"):
        csv_files.write_csv(texts(spark, "fine"), str(tmp_path))
    assert (tmp_path / "apps.csv").read_text() == "kept"


def test_missing_files_and_columns_raise(spark, tmp_path):
    with pytest.raises(AnalysisException):
        csv_files.read_reviews_csv(spark, f"{tmp_path}/absent.csv")
    texts(spark, "no feed").write.parquet(f"{tmp_path}/review_feed.parquet")
    with pytest.raises(MissingColumnsError, match="app_id"):
        read_table(spark, str(tmp_path), "review_feed")
