"""Train the CRF secret tagger, scan a corpus for secrets, and redact the detected spans."""

from collections.abc import Iterator
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.learning import bounded_sample
from starsift.llm.secrets import crf
from starsift.llm.secrets.examples import inject_secrets
from starsift.llm.secrets.patterns import PATTERNS, Span, find_pattern_spans
from starsift.llm.secrets.tokens import TEMPLATE_SIZE, NUM_TEMPLATES, Tokens
from starsift.llm.texts import to_record_batch, sliced_udf, slice_by_size, text_or_empty
from starsift.sources.scratch import materialize

CRF_KIND = "crf"
SECRET_KINDS = (*PATTERNS, CRF_KIND)

_OFFSET_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_SPANS_TYPE = pa.list_(pa.struct({"kind": pa.string(), **_OFFSET_FIELDS}))
_EXAMPLE_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(pa.struct(_OFFSET_FIELDS))}
)
_SEQUENCE_SCHEMA = pa.schema({"features": pa.binary(), "tags": pa.binary()})
_SEQUENCE_TOKENS = 32
_SEQUENCES_PER_TEXT = 5


def generate_synthetic_examples(
    docs: DataFrame, *, count: int = 1200, seed: int = 0, text_col: str = "text"
) -> DataFrame:
    """Generate about ``count`` labelled examples (``text``, ``spans``) from a corpus sample.

    Synthetic credentials and hard negatives are injected into each text. Existing matches of the
    assignment and access key patterns are also labelled. A small corpus is oversampled.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    sample = materialize(bounded_sample(texts, "text", count, seed), "secret-sample")
    replica_ids = sequence(lit(1), lit(count // max(sample.count(), 1)))
    examples = (
        sample.withColumn("use", explode(replica_ids))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(
            partial(_inject_secrets_partition, seed), from_arrow_schema(_EXAMPLE_SCHEMA)
        )
    )
    return materialize(examples, "secret-examples")


def fit_secret_tagger(
    labelled: DataFrame, *, max_texts: int = 1200, seed: int = 0
) -> crf.CrfModel:
    """Train the tagger on at most ``max_texts`` rows of ``text`` and ``spans``.

    Span ``start`` and ``end`` are code point offsets; null ``spans`` is treated as empty. Features
    are extracted from the full text, and each text contributes the five token sequences with the
    most secrets and digit-bearing tokens. A tagger trained on no examples detects nothing.
    """
    examples = labelled.select(text_or_empty("text").alias("text"), "spans")
    sequences = (
        bounded_sample(examples, "text", max_texts, seed)
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(_build_training_sequences, from_arrow_schema(_SEQUENCE_SCHEMA))
        .toArrow()
        .sort_by([("features", "ascending"), ("tags", "ascending")])
    )
    features, tags = (b"".join(column.to_pylist()) for column in sequences.columns)
    return crf.fit_crf(
        np.frombuffer(features, "<u2").reshape(-1, _SEQUENCE_TOKENS, NUM_TEMPLATES),
        np.frombuffer(tags, np.int8).reshape(-1, _SEQUENCE_TOKENS),
        TEMPLATE_SIZE,
        seed,
    )


def find_secrets(
    docs: DataFrame,
    tagger: crf.CrfModel,
    text_col: str = "text",
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column: an array of (``kind``, ``start``, ``end``) structs.

    Offsets are in code points, with ``end`` exclusive. ``kind`` is the name of a fixed pattern, or
    ``crf`` for tagger predictions; pattern matches are always retained. Spans are sorted by start,
    then in ``SECRET_KINDS`` order, and spans of different kinds may overlap. Texts are not
    truncated, and null or empty texts have no spans. All rows, including duplicates, and all other
    columns are preserved. An existing ``secrets`` column is overwritten.

    An ``assign`` span covers only the value, so the name stays readable after redaction. With
    ``whole_matches``, the span starts at the beginning of the match and includes the name.
    """

    def scan_texts(texts: pa.Array) -> pa.Array:
        spans_by_row = find_pattern_spans(texts, whole_matches=whole_matches)
        for row_idx, span in find_tagged_spans(
            tagger, texts.cast(pa.large_binary()).to_pylist()
        ):
            spans_by_row[row_idx].append(span)
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            _SPANS_TYPE,
        )

    scan_udf = sliced_udf(
        scan_texts, "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn("secrets", scan_udf(text_or_empty(text_col)))


def redact_spans(
    text_col: str = "text", spans_col: str = "secrets", mask: str = "[SECRET]"
) -> Column:
    """Replace each span, or group of overlapping spans, with ``mask``. Nulls are preserved."""
    text = col(text_col)

    def make_state(redacted: Column, offset: Column) -> Column:
        return struct(redacted.alias("done"), offset.alias("until"))

    def mask_span(state: Column, span: Column) -> Column:
        gap_text = substring(text, state["until"] + 1, span["start"] - state["until"])
        overlaps = span["start"] < state["until"]
        segment = when(overlaps, "").otherwise(concat(gap_text, lit(mask)))
        return make_state(
            concat(state["done"], segment), greatest(state["until"], span["end"])
        )

    def append_remainder(state: Column) -> Column:
        return concat(state["done"], substr(text, state["until"] + 1))

    return aggregate(
        spans_col, make_state(lit(""), lit(0)), mask_span, append_remainder
    )


def find_tagged_spans(
    tagger: crf.CrfModel, texts: list[bytes]
) -> Iterator[tuple[int, Span]]:
    """Yield the text index and span of each token sequence tagged as a secret."""
    tokens = Tokens(texts)
    tags = tagger.decode(tagger.emissions(tokens.features()), tokens.firsts)
    is_continuation = np.append(
        (tags == crf.INSIDE) & (np.roll(tags, 1) != crf.OUTSIDE), False
    )
    is_continuation[tokens.firsts] = False
    first_tokens = np.flatnonzero((tags != crf.OUTSIDE) & ~is_continuation[:-1])
    last_tokens = np.flatnonzero((tags != crf.OUTSIDE) & ~is_continuation[1:])
    row_indices = np.searchsorted(tokens.firsts, first_tokens, "right") - 1
    byte_spans = np.column_stack(
        [tokens.starts[first_tokens], tokens.stops[last_tokens]]
    )
    for row_idx in np.unique(row_indices):
        spans = byte_spans[row_indices == row_idx] - tokens.text_starts[row_idx]
        for start, end in np.searchsorted(
            _code_point_offsets(texts[row_idx]), spans
        ).tolist():
            yield row_idx, (CRF_KIND, start, end)


def _code_point_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each code point, followed by the text's byte length."""
    return np.flatnonzero(np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80)


def _inject_secrets_partition(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for text, replica_id, matches in zip(
            *batch.to_pydict().values(), find_pattern_spans(batch["text"])
        ):
            # Skip bare hex strings: they are as likely to be checksums or numbers as secrets.
            known_spans = [span for span in matches if span[0] != "hex"]
            examples.append(
                inject_secrets(text, known_spans, Random(f"{seed} {replica_id} {text}"))
            )
        yield to_record_batch(examples, _EXAMPLE_SCHEMA)


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_by_size(batch, pc.binary_length(batch["text"])):
            texts = batch_slice["text"].cast(pa.large_binary()).to_pylist()
            tokens = Tokens(texts)
            features = np.column_stack(list(tokens.features())).astype("<u2")
            tags = _spans_to_tags(tokens, texts, batch_slice["spans"].to_pylist())
            token_scores = np.where(
                tags == crf.BEGIN, _SEQUENCE_TOKENS, tokens.has_digit()
            )
            sequences = []
            for first, stop in zip(tokens.firsts, tokens.firsts[1:]):
                starts = np.arange(0, stop - first, _SEQUENCE_TOKENS)
                order = np.argsort(
                    -np.add.reduceat(token_scores[first:stop], starts), kind="stable"
                )
                for start in first + starts[order[:_SEQUENCES_PER_TEXT]]:
                    indices = np.arange(start, start + _SEQUENCE_TOKENS)
                    clipped_indices = indices.clip(max=stop - 1)
                    padded_tags = np.where(
                        indices < stop, tags[clipped_indices], crf.PADDING
                    )
                    sequences.append(
                        (features[clipped_indices].tobytes(), padded_tags.tobytes())
                    )
            yield to_record_batch(sequences, _SEQUENCE_SCHEMA)


def _spans_to_tags(
    tokens: Tokens, texts: list[bytes], labels: list[list[dict] | None]
) -> np.ndarray:
    tags = np.full(len(tokens), crf.OUTSIDE, np.int8)
    for text, text_start, spans in zip(texts, tokens.text_starts, labels):
        byte_offsets = text_start + _code_point_offsets(text)
        for span in spans or ():
            start, end = byte_offsets.take([span["start"], span["end"]], mode="clip")
            first_token = np.searchsorted(tokens.stops, start, "right")
            span_tags = tags[first_token : np.searchsorted(tokens.starts, end)]
            span_tags[:] = crf.INSIDE
            span_tags[:1] = crf.BEGIN
    return tags
