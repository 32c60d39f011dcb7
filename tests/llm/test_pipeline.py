"""Tests for the raw-documents-to-token-ids pipeline, checking each stage against its input."""

from collections import Counter
from statistics import mean

import pytest

import corpus_pipeline
from starsift.llm.mixing import plan_mix
from starsift.llm.queries import repeating_weights
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_records
from tests.helpers import collect_column, rows, read_stored_rows, table
from tests.llm.corpora import save_tables, sha256, words
from tests.llm.test_simhash import reference_components, plain_fingerprint

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def after(spark, data_dir) -> dict:
    """Return the materialized output of each stage, keyed by stage name."""
    docs = read_records(spark, data_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir), name)
    return results


def test_intermediate_stages_preserve_columns_and_row_values(after, corpus):
    for result in list(after.values())[:-1]:
        assert result.columns == list(corpus[0])
        assert set(rows(result)) < {tuple(row.values()) for row in corpus}


def test_quality_filter_matches_labels(after, data_dir):
    retained_ids = set(
        collect_column(after["quality_classifier"], "doc_id", by="doc_id")
    )
    labels = read_stored_rows(data_dir, "labels")
    assert (
        mean((row["doc_id"] in retained_ids) == row["quality"] for row in labels)
        >= 0.99
    )


def test_exact_and_near_dedup_keep_first_document_per_group(after):
    first_by_text = {}
    for doc_id, text in rows(after["quality_classifier"], "doc_id", "text"):
        first_by_text.setdefault(b" ".join(words(f"<{text}>")), (doc_id, text))
    distinct = sorted(first_by_text.values())
    assert rows(after["exact_dedup"], "doc_id", "text") == distinct
    roots = reference_components([plain_fingerprint(text) for _, text in distinct], 4)
    expected = [distinct[root] for root in sorted(set(roots))]
    assert rows(after["simhash_near_dedup"], "doc_id", "text") == expected


def test_mix_matches_plan_and_every_copy_is_encoded(after):
    copy_counts = Counter(collect_column(after["source_mixing"], "doc_id", by="doc_id"))
    for row in plan_mix(after["simhash_near_dedup"], repeating_weights).collect():
        assert abs(copy_counts[row.doc_id] - row.taken / row.size) <= 0.5
    assert max(copy_counts.values()) > 1
    mixed = rows(after["source_mixing"], "doc_id", "text")
    encoded = rows(after["bpe_round_trip"], "doc_id", "decoded_sha256")
    assert encoded == [(doc_id, sha256(text)) for doc_id, text in mixed]


def test_pipeline_handles_edge_case_and_duplicate_rows(spark, odd_docs, tmp_path):
    docs = odd_docs.union(odd_docs).unionByName(
        odd_docs.drop("doc_id"), allowMissingColumns=True
    )
    input_dir = save_tables(
        tmp_path, documents=docs, labels=table(spark, LABELS_SCHEMA, [])
    )
    doc_ids = collect_column(
        corpus_pipeline.run(spark, input_dir), "doc_id", by="doc_id"
    )
    assert doc_ids == [3, 4, 8, 9, 10, 11, 12, 14]


def test_empty_input_returns_no_tokens(spark, no_docs, tmp_path):
    input_dir = save_tables(
        tmp_path, documents=no_docs, labels=table(spark, LABELS_SCHEMA, [])
    )
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
