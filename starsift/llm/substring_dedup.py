"""Substring deduplication using relative Lempel-Ziv factorization against earlier corpus text.

1. *Index.* Each window of words selects an anchor (minimizer): its n-gram with the lowest hash.
   Identical windows select identical anchors, and about one position in seven is an anchor. Every
   later occurrence of an anchor is linked to its first occurrence in the corpus.
2. *Fetch.* Each document is joined with the reference blocks around the anchors it links to.
3. *Factorize.* The document is greedily factorized against those blocks, word by word. Factors at
   least one window long are duplicate spans.
4. *Check boundaries.* A window that contains a linked anchor but is not covered by a factor does
   not match at the anchor's first occurrence, but may still match another such window. These
   windows are compared across the corpus by 128-bit digest.

There are no false negatives: a repeated window's first occurrence either contains the anchor's
first occurrence and is in a fetched block, or contains a later one and enters the boundary check.

Tasks resolve duplicates locally before shuffling anchors or digests. This limits skew: a very
common passage sends only one row per slice of texts to its reducer.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.texts import (
    HASH_MULTIPLIER,
    select_texts_with_id,
    index_ranges,
    counts_to_offsets,
    to_record_batch,
    slice_by_size,
    to_utf8,
    hash_words,
)
from starsift.operators.scaling import number_rows
from starsift.sources.scratch import materialize

# A reference block from an earlier text: (document id, start position, words).
Block = tuple[int, int, list[bytes]]

_INDEX_SLICE_BYTES = 4 << 20
_BLOCK_WORDS = 256
_BLOCK_ALIGNMENT = 8

_ANCHOR_SCHEMA = (
    "doc_id long, position int, anchor long, source_id long, source_position int"
)
_SPAN_FIELDS = {"start": pa.int32(), "stop": pa.int32(), "source_id": pa.int64()}
_BLOCK_SCHEMA = pa.schema(
    {
        "source_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "words": pa.binary(),
    }
)
_MATCH_SCHEMA = pa.schema({"doc_id": pa.int64(), **_SPAN_FIELDS, "digest": pa.binary()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "kept_text": pa.string(),
        "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    anchor_words: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that already occur earlier in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``spans`` for each row.

    A word is removed if it is part of ``window`` consecutive words that also start earlier, either
    in a document with a smaller id or in the same document. Windows are matched against the
    original input, so the first occurrence of a passage is kept. ``kept_text`` is the remaining
    words joined by single spaces. Each removed span has word offsets ``start`` and ``stop``, and
    the ``source_id`` of a document with an earlier occurrence of its prefix. ``anchor_words``
    (default: two fifths of ``window``) trades index size against false-positive candidates and
    never affects what is removed.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Duplicate
    rows do not match each other, so every copy gets the same result. Different texts that share an
    id are treated as separate documents, ordered by SHA-256. Rows with a null id are dropped, empty
    input returns no rows, and other columns are ignored.
    """
    anchor_words = anchor_words or max(1, 2 * window // 5)
    if not 1 <= anchor_words <= window:
        raise ValueError("an anchor needs at least one word and at most a window")
    texts = select_texts_with_id(docs, id_col, text_col).withColumn(
        "text", to_utf8("text")
    )
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _remove_spans(texts, _find_repeated_spans(texts, window, anchor_words))

    # (doc_id, position) must be unique, so process each distinct row once under a surrogate key.
    key_cols = ["doc_id", "mark"]
    hashed_texts = texts.withColumn("mark", sha2("text", 256))
    numbered_texts = materialize(
        number_rows(hashed_texts.dropDuplicates(key_cols), "number", order=key_cols),
        "numbered-texts",
    )
    distinct_texts = numbered_texts.selectExpr("number AS doc_id", "text")
    spans = (
        _find_repeated_spans(distinct_texts, window, anchor_words)
        .withColumnRenamed("source_id", "number")
        .join(numbered_texts.selectExpr("number", "doc_id AS source_id"), "number")
    )
    results = _remove_spans(distinct_texts, spans).withColumnRenamed("doc_id", "number")
    key_mapping = hashed_texts.select(key_cols).join(
        numbered_texts.drop("text"), key_cols
    )
    return key_mapping.join(materialize(results, "kept-texts"), "number").select(
        _RESULT_SCHEMA.names
    )


def factorize(
    doc_id: int,
    words: list[bytes],
    starts: Iterable[int],
    blocks: list[Block],
    window: int,
) -> Iterator[tuple[int, int, int | None]]:
    """Factorize a document against reference blocks, testing the windows at ascending ``starts``.

    Yields ``(start, stop, source_id)`` for each factor: the longest match in any block that begins
    earlier in the corpus. Parsing resumes at the first window extending past the factor's end, so
    matches that overlap a boundary are also found. Unmatched windows are yielded with a
    ``source_id`` of ``None``.
    """
    window_index = defaultdict(list)
    for block in blocks:
        for offset, ngram in enumerate(
            zip(*(block[2][shift:] for shift in range(window)))
        ):
            window_index[b" ".join(ngram)].append((block, offset))
    parsed_until = 0
    for start in starts:
        if start + window <= parsed_until:
            continue
        candidates = window_index.get(b" ".join(words[start : start + window]), ())
        matches = [
            (-_match_length(words, start, block_words, offset), source_id)
            for (source_id, block_start, block_words), offset in candidates
            if (source_id, block_start + offset) < (doc_id, start)
        ]
        if matches:
            negated_length, source_id = min(matches)
            parsed_until = start - negated_length
            yield start, parsed_until, source_id
        else:
            yield start, start + window, None


def _find_repeated_spans(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return one row per word span that also occurs earlier. Document ids must be unique."""
    anchors = texts.mapInArrow(
        partial(_index_anchors, window, anchor_words), _ANCHOR_SCHEMA
    )
    links = _link_to_first_occurrence(materialize(anchors, "anchors"))
    requests = materialize(
        _request_blocks(links, window, anchor_words), "block-requests"
    )

    # All three joins with the texts use doc_id as the join key in one plan, so they share a shuffle.
    requested_ranges = requests.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set(array("start", "stop")).alias("ranges")
    )
    blocks = texts.join(requested_ranges, "doc_id").mapInArrow(
        _extract_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    references = (
        requests.join(blocks, ["source_id", "start", "stop"])
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_list(struct("source_id", "start", "words")).alias("blocks"),
            flatten(collect_list("anchors")).alias("anchors"),
        )
    )
    matches = (
        texts.join(references, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_factorize_partition, window, anchor_words),
            from_arrow_schema(_MATCH_SCHEMA),
        )
    )
    return _resolve_boundary_matches(matches)


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    spans_agg = collect_list(struct(*_SPAN_FIELDS)).alias("spans")
    spans_by_doc = spans.repartition("doc_id").groupBy("doc_id").agg(spans_agg)
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


def _match_length(
    words: list[bytes], start: int, reference: list[bytes], offset: int
) -> int:
    doc_words = words[start : start + len(reference) - offset]
    ref_words = reference[offset : offset + len(doc_words)]
    if doc_words == ref_words:
        return len(doc_words)
    return next(
        length for length, (a, b) in enumerate(zip(doc_words, ref_words)) if a != b
    )


def _index_anchors(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each anchor's first occurrence per slice with its hash, and link later ones to it."""
    for batch in batches:
        for batch_slice in slice_by_size(
            batch, pc.binary_length(batch["text"]), _INDEX_SLICE_BYTES
        ):
            batch_slice = batch_slice.sort_by("doc_id")
            word_hashes = [
                hash_words(text.split()) for text in batch_slice["text"].to_pylist()
            ]
            word_counts = np.array(list(map(len, word_hashes)))
            if word_counts.max() < window:
                continue
            text_starts = counts_to_offsets(word_counts)[:-1]
            ngram_hashes = _rolling_hashes(np.concatenate(word_hashes), anchor_words)
            min_offsets = sliding_window_view(
                ngram_hashes, window - anchor_words + 1
            ).argmin(axis=1)
            window_starts = index_ranges(
                text_starts, np.maximum(word_counts - window + 1, 0)
            )
            anchor_offsets = np.flatnonzero(
                np.bincount(window_starts + min_offsets[window_starts])
            )

            text_indices = np.searchsorted(text_starts, anchor_offsets, "right") - 1
            ids = batch_slice["doc_id"].to_numpy()[text_indices]
            positions = (anchor_offsets - text_starts[text_indices]).astype(np.int32)
            _, first_indices, inverse = np.unique(
                ngram_hashes[anchor_offsets], return_index=True, return_inverse=True
            )
            first_indices = first_indices[inverse]
            is_first = first_indices == np.arange(len(anchor_offsets))
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "position": positions,
                    "anchor": pa.array(
                        ngram_hashes[anchor_offsets].view(np.int64), mask=~is_first
                    ),
                    "source_id": pa.array(ids[first_indices], mask=is_first),
                    "source_position": pa.array(
                        positions[first_indices], mask=is_first
                    ),
                }
            )


def _rolling_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes


def _link_to_first_occurrence(anchors: DataFrame) -> DataFrame:
    """Return each repeat occurrence of an anchor, with the first occurrence as its source."""
    location_cols = ("doc_id", "position")
    source_cols = ("source_id", "source_position")
    cross_slice_links = materialize(
        anchors.where(col("anchor").isNotNull())
        .select(
            *location_cols,
            _first(struct(*location_cols), ["anchor"], location_cols).alias("first"),
        )
        .where(col("first") != struct(*location_cols)),
        "anchor-links",
    )
    intra_slice_links = (
        anchors.where(col("anchor").isNull())
        .join(cross_slice_links.toDF(*source_cols, "first"), list(source_cols), "left")
        .select(
            *location_cols,
            *(
                coalesce(f"first.{a}", b).alias(b)
                for a, b in zip(location_cols, source_cols)
            ),
        )
    )
    return intra_slice_links.union(cross_slice_links.select(*location_cols, "first.*"))


def _first(
    value: Column, partition_cols: list[Column | str], order_cols: Iterable[str]
) -> Column:
    window_spec = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return first(value).over(window_spec)


def _request_blocks(links: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Compute, per document, the block ranges covering every window around its anchors' sources."""
    min_start = greatest(F.min("source_position") - (window - anchor_words), lit(0))
    max_stop = F.max("source_position") + window
    block_idx = floor(col("source_position") / _BLOCK_WORDS).alias("stretch")
    return (
        links.repartition("doc_id")
        .groupBy("doc_id", "source_id", block_idx)
        .agg(
            (min_start - min_start % _BLOCK_ALIGNMENT).alias("start"),
            (max_stop + pmod(-max_stop, lit(_BLOCK_ALIGNMENT))).alias("stop"),
            collect_list("position").alias("anchors"),
        )
        .drop("stretch")
    )


def _iter_row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """Yield an iterator of row tuples for each size-bounded slice."""
    for batch in batches:
        for batch_slice in slice_by_size(batch, pc.binary_length(batch["text"])):
            yield zip(*batch_slice.to_pydict().values())


def _extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _iter_row_slices(batches):
        blocks = []
        for doc_id, text, ranges in rows:
            words = text.split()
            for start, stop in ranges:
                blocks.append((doc_id, start, stop, b" ".join(words[start:stop])))
        yield to_record_batch(blocks, _BLOCK_SCHEMA)


def _factorize_partition(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit matched spans with a source id and boundary windows with a digest.

    The input must be sorted by ``doc_id``.
    """
    for rows in _iter_row_slices(batches):
        matches, first_seen = [], {}
        for doc_id, text, blocks, anchors in rows:
            words = text.split()
            blocks = [(b["source_id"], b["start"], b["words"].split()) for b in blocks]
            starts = _candidate_window_starts(
                anchors, window - anchor_words, len(words) - window
            )
            for start, stop, source_id in factorize(
                doc_id, words, starts, blocks, window
            ):
                digest = None
                if source_id is None:
                    digest = xxhash.xxh3_128_digest(b" ".join(words[start:stop]))
                    first_occurrence = first_seen.setdefault(digest, (doc_id, start))
                    if first_occurrence < (doc_id, start):
                        source_id, digest = first_occurrence[0], None
                matches.append((doc_id, start, stop, source_id, digest))
        yield to_record_batch(matches, _MATCH_SCHEMA)


def _candidate_window_starts(
    anchors: list[int], max_offset: int, last_start: int
) -> Iterator[int]:
    """Return the start positions of the windows that contain an anchor, in ascending order."""
    anchors = sorted(anchors)
    return chain.from_iterable(
        range(max(anchor - max_offset, previous + 1), min(anchor, last_start) + 1)
        for previous, anchor in zip([-1, *anchors], anchors)
    )


def _resolve_boundary_matches(matches: DataFrame) -> DataFrame:
    """Keep all factors, plus the boundary windows that duplicate an earlier one."""
    location_cols = ("doc_id", "start")
    is_factor = col("digest").isNull()
    # Factors need no comparison, so they pass through partitioned by their own doc_id.
    partition_cols = ["digest", when(is_factor, col("doc_id"))]
    return (
        matches.withColumn(
            "first", _first(struct(*location_cols), partition_cols, location_cols)
        )
        .where(is_factor | (col("first") != struct(*location_cols)))
        .select(
            *location_cols,
            "stop",
            coalesce("source_id", "first.doc_id").alias("source_id"),
        )
    )


def _remove_spans_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_row_slices(batches):
        results = []
        for doc_id, text, spans in rows:
            words = text.split()
            kept_words = []
            merged_spans = []
            cursor = 0
            for start, stop, source_id in sorted(
                tuple(span.values()) for span in spans or ()
            ):
                if merged_spans and start <= cursor:
                    start, _, source_id = merged_spans.pop()
                kept_words += words[cursor:start]
                cursor = max(cursor, stop)
                merged_spans.append((start, cursor, source_id))
            kept_words += words[cursor:]
            kept_text = b" ".join(kept_words).decode(errors="replace")
            results.append(
                (
                    doc_id,
                    len(words),
                    len(words) - len(kept_words),
                    kept_text,
                    merged_spans,
                )
            )
        yield to_record_batch(results, _RESULT_SCHEMA)
