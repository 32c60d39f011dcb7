"""Exact deduplication using Patricia tries over full texts.

Texts are partitioned by a hash of their length and content. Each partition inserts the text bytes
into a trie whose terminal nodes store the smallest id. The hash is only a partition key and never
determines equality.

Before the shuffle, each task deduplicates its own rows with the same kind of trie. Only one
representative per text is shuffled with its content. The other duplicates drop their text and are
later joined to the representative's result on ``ticket``, a local group id. This limits skew: even
a text that makes up a third of the corpus is shuffled only once per batch.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, regexp_replace, sha2, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.radix_trie import RadixTrie
from starsift.llm.survivors import select_canonical_rows
from starsift.llm.texts import (
    select_texts_with_id,
    to_record_batch,
    slice_by_size,
    text_or_empty,
)
from starsift.sources.scratch import materialize, scratch_path

# Matches any whitespace run except a single space, which is the most common and needs no change.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_MERGE_BYTES = 8 << 20
_ROWS_PER_BATCH = 10_000

_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ticket": pa.int64(),
        "route": pa.int64(),
        "copies": pa.int64(),
        "content": pa.binary(),
    }
)
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ticket": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
        "text_sha256": pa.string(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    memory_bytes: int = 128 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared and hashed after collapsing each whitespace run to a single space. The row
    with the smallest id in each duplicate group is kept. A partition whose trie exceeds
    ``memory_bytes`` spills subtrees to the shared scratch directory.

    Null text is treated as empty, and texts are compared in full regardless of length. Repeated
    rows all count toward ``group_size``, and only one row per group is ``kept``. Rows with a null
    id are dropped, empty input returns no rows, and other columns are ignored.
    """
    deduplicate = partial(
        _deduplicate_partition,
        scratch_path(docs.sparkSession, "trie-spills"),
        memory_bytes,
    )
    results_df = materialize(
        select_texts_with_id(docs, id_col, text_col)
        .select("doc_id", _normalize_content("text").alias("content"))
        .withColumn("route", xxhash64(length("content"), "content"))
        # Sorting makes duplicates adjacent and ensures that a retried task assigns the same
        # group ids as the first attempt.
        .sortWithinPartitions("route", "doc_id")
        .mapInArrow(_deduplicate_locally, from_arrow_schema(_CANDIDATE_SCHEMA))
        .repartition("route")
        .mapInArrow(deduplicate, from_arrow_schema(_DEDUP_RESULT_SCHEMA)),
        "exact-duplicates",
    )
    representatives_df = results_df.where(col("keep_id").isNotNull())
    duplicates_df = (
        results_df.where(col("keep_id").isNull())
        .select("doc_id", "ticket", "kept")
        .join(
            representatives_df.where(col("group_size") > 1).drop("doc_id", "kept"),
            "ticket",
        )
    )
    return representatives_df.unionByName(duplicates_df).drop("ticket")


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns.

    Rows that share an id are deduplicated by their own text, so each distinct text appears once.
    """
    results_df = find_exact_duplicates(
        docs, id_col=id_col, text_col=text_col, **options
    ).selectExpr("doc_id", "kept", "text_sha256 AS mark", "text_sha256 AS group")
    return select_canonical_rows(
        docs, results_df, sha2(_normalize_content(text_col), 256), id_col
    )


def _normalize_content(text_col: str) -> Column:
    return regexp_replace(
        text_or_empty(text_col), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_ids = count(TaskContext.get().partitionId() << 33)
    for batch in batches:
        for sub_batch in slice_by_size(
            batch, pc.binary_length(batch["content"]), _MERGE_BYTES
        ):
            trie, candidates = RadixTrie(), []
            for doc_id, content, partition_key in zip(*sub_batch.to_pydict().values()):
                trie.insert(content, doc_id, (doc_id, partition_key))
            for (content, _, members), group_id in zip(trie.entries(), group_ids):
                (representative_id, partition_key), *duplicates = sorted(members)
                candidates.append(
                    (representative_id, group_id, partition_key, len(members), content)
                )
                # Partition the remaining duplicates by their own ids to avoid skew.
                candidates += [
                    (doc_id, group_id, doc_id, 0, None) for doc_id, _ in duplicates
                ]
            yield to_record_batch(candidates, _CANDIDATE_SCHEMA)


def _deduplicate_partition(
    spill_folder: str, memory_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with RadixTrie(spill_folder, memory_bytes) as trie:
        for results in batched(_resolve_duplicates(trie, batches), _ROWS_PER_BATCH):
            yield to_record_batch(results, _DEDUP_RESULT_SCHEMA)


def _resolve_duplicates(
    trie: RadixTrie, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for sub_batch in slice_by_size(batch, pc.binary_length(batch["content"])):
            for doc_id, group_id, _, num_copies, content in zip(
                *sub_batch.to_pydict().values()
            ):
                if content is None:
                    yield doc_id, group_id, None, None, False, None
                else:
                    trie.insert(content, doc_id, (doc_id, group_id, num_copies))
    for content, keep_id, representatives in trie.entries():
        group_size = sum(num_copies for _, _, num_copies in representatives)
        digest = hashlib.sha256(content).hexdigest()
        for rank, (doc_id, group_id, _) in enumerate(sorted(representatives)):
            yield doc_id, group_id, keep_id, group_size, rank == 0, digest
