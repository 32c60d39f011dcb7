"""Byte-level BPE: each partition encodes and decodes with SQL in its own in-process DuckDB.

A task splits its texts into words and expands each distinct word into one row per byte. A recursive
query joins these rows with the merge table and merges each word's leftmost lowest-ranked pair until
no mergeable pair remains. Decoding is an ordered aggregation of the tokens' bytes. Neither encoding
nor decoding requires a shuffle.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.llm.storage import open_storage
from starsift.llm.texts import (
    index_ranges,
    limit_arrow_batch_size,
    counts_to_offsets,
    slice_by_size,
    partition_udf,
    to_utf8,
    with_struct_fields,
)

# The pre-tokenization pattern that the byte-level rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0. The ``regex`` module recognizes them, but
# tiktoken splits them as symbols.
_NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

# Each row is the token spanning bytes start..stop of a word. Merging a pair drops its left row,
# replaces its right row with the merged token, and updates next_token on the preceding row.
CONTRACT_PAIRS_SQL = """
    WITH RECURSIVE tokens AS (
        SELECT word, start, start + 1 AS stop, token, next_token, false AS done FROM word_bytes
        UNION ALL
        SELECT t.word,
               CASE WHEN t.start = best.stop THEN best.start ELSE t.start END,
               t.stop,
               CASE WHEN t.start = best.stop THEN best.rank ELSE t.token END,
               CASE WHEN t.stop = best.start THEN best.rank ELSE t.next_token END,
               best.word IS NULL
        FROM tokens t
        LEFT JOIN (
            SELECT word, (pair >> 32)::INT AS rank, ((pair >> 16) & 65535)::INT AS start,
                   (pair & 65535)::INT AS stop
            FROM (
                SELECT word, min((rank::BIGINT << 32) + (start << 16) + stop) AS pair
                FROM tokens JOIN merges USING (token, next_token)
                GROUP BY word
            )
        ) best ON best.word = t.word
        WHERE NOT t.done AND t.start IS DISTINCT FROM best.start
    )
    SELECT word, token FROM tokens WHERE done ORDER BY word, start"""

JOIN_TOKENS_SQL = """
    SELECT text_no, unhex(array_to_string(list(hex ORDER BY position), '')) AS content,
           count(hex) AS known_tokens
    FROM text_tokens JOIN vocabulary USING (token)
    GROUP BY text_no"""

_SINGLE_WORD_PATTERN = r"\A ?\p{L}+\z"
_TEXT_BATCH_BYTES = 4 << 20
_WORD_BATCH_BYTES = 2 << 20
_TOKEN_BATCH_SIZE = 1 << 18
_WORD_CACHE_BYTES = 32 << 20
# The query rescans the whole word for each merge, so its cost is quadratic in the word length.
_LONGEST_WORD_IN_SQL = 512
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def read_ranks(file_name: str, folder: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    filesystem, path = open_storage(
        f"{folder or os.environ['TOKENIZER_DIR']}/{file_name}"
    )
    with filesystem.open_input_stream(path) as file:
        lines = [line.split() for line in file.read().splitlines() if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column by encoding the full text word by word, without special tokens.

    Null or empty text yields an empty list. Among pairs of equal rank, the leftmost merges first.
    All rows, including duplicates, and all other columns are preserved. An existing ``token_ids``
    column is overwritten.
    """
    encode_udf = partition_udf(
        partial(_encode_partition, _vocabulary(ranks), _merges(ranks)), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(to_utf8(text_col)))


def decode(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column by decoding token ids to bytes, which may not be valid UTF-8.

    A null or empty list yields empty bytes, and a list with a null or unknown id yields null. All
    rows and other columns are preserved. An existing ``decoded`` column is overwritten.
    """
    decode_udf = partition_udf(partial(_decode_partition, _vocabulary(ranks)), "binary")
    return encoded_df.withColumn("decoded", decode_udf(col(ids_col).cast("array<int>")))


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python process per task instead of two."""
    limit_arrow_batch_size(docs.sparkSession)
    encode_and_decode = partial(
        _round_trip_partition, _vocabulary(ranks), _merges(ranks)
    )
    round_trip_udf = partition_udf(
        encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(
        docs, round_trip_udf(to_utf8(text_col)), ["token_ids", "decoded"]
    )


def _vocabulary(ranks: Mapping[bytes, int]) -> pa.Table:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return pa.table(
        {"token": pa.array(ranks.values(), pa.int32()), "content": list(ranks)}
    )


def _merges(ranks: Mapping[bytes, int]) -> pa.Table:
    """Return every token pair that concatenates to another token, with the merged token's rank."""
    rows = [
        (ranks[content[:split_at]], ranks[content[split_at:]], rank)
        for content, rank in ranks.items()
        for split_at in range(1, len(content))
        if content[:split_at] in ranks and content[split_at:] in ranks
    ]
    columns = np.array(rows, np.int32).reshape(-1, 3).T
    return pa.table(list(columns), ["token", "next_token", "rank"])


def _connect() -> duckdb.DuckDBPyConnection:
    """Open an in-memory database limited to the task's single core, with disk spilling disabled."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


def _encode_partition(
    vocabulary: pa.Table, merges: pa.Table, arrays: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    with _connect() as database:
        yield from _Encoder(database, vocabulary, merges).encode(arrays)


class _Encoder:
    """Per-task BPE encoder that caches each word's token ids until the cache is full."""

    def __init__(
        self,
        database: duckdb.DuckDBPyConnection,
        vocabulary: pa.Table,
        merges: pa.Table,
    ):
        self._database, self._merges = database, merges
        database.from_arrow(merges).create("merges")
        byte_indices = pc.index_in(
            [bytes([byte]) for byte in range(256)], vocabulary["content"]
        )
        self._byte_tokens = vocabulary["token"].take(byte_indices).to_numpy()
        self._vocabulary = vocabulary
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._pair_ranks: dict[tuple[int, int], int] = {}

    def encode(self, arrays: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in size-limited batches."""
        for texts in arrays:
            for batch in slice_by_size(
                texts, pc.binary_length(texts), _TEXT_BATCH_BYTES
            ):
                yield self._encode(batch)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch, splitting only distinct chunks and merging only uncached words."""
        chunks, text_offsets = _split_into_chunks(texts.to_pylist())
        chunks = chunks.dictionary_encode()
        # Most chunks are a single word, so they can skip conversion to Python strings for splitting.
        is_word = pc.match_substring_regex(
            chunks.dictionary.view(pa.large_string()), _SINGLE_WORD_PATTERN
        )
        word_indices = pc.indices_nonzero(is_word)
        compound_indices = pc.indices_nonzero(pc.invert(is_word))
        split_chunks = _split_into_words(chunks.dictionary.take(compound_indices))
        split_words = pa.array(
            list(chain.from_iterable(split_chunks)), pa.large_binary()
        )
        words = pa.concat_arrays(
            [chunks.dictionary.take(word_indices), split_words]
        ).dictionary_encode()
        word_ids = self._look_up(words.dictionary).take(words.indices)

        chunk_ids = _concatenate_runs(
            word_ids,
            counts_to_offsets([1] * len(word_indices) + [*map(len, split_chunks)]),
        )
        positions = np.argsort(
            pa.concat_arrays([word_indices, compound_indices]).to_numpy()
        )
        return _concatenate_runs(
            chunk_ids.take(positions[chunks.indices.to_numpy()]), text_offsets
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        positions = np.full(len(words), -1)
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        positions[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_long = pc.binary_length(words).to_numpy() > _LONGEST_WORD_IN_SQL
        short_misses, long_misses = (
            np.flatnonzero((positions < 0) & (is_long == flag))
            for flag in (False, True)
        )
        cache_misses = np.concatenate([short_misses, long_misses])
        positions[cache_misses] = len(self._known_words) + np.arange(len(cache_misses))

        short_misses, long_misses = (
            words.take(short_misses),
            words.take(long_misses).to_pylist(),
        )
        merged_ids = pa.concat_arrays(
            [
                *map(
                    self._merge,
                    slice_by_size(
                        short_misses, pc.binary_length(short_misses), _WORD_BATCH_BYTES
                    ),
                ),
                pa.array(
                    [self._merge_long(word) for word in long_misses],
                    self._known_ids.type,
                ),
            ]
        )
        token_ids = pa.concat_arrays(
            [self._known_ids, self._prefer_whole(words.take(cache_misses), merged_ids)]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _WORD_CACHE_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(cache_misses)]
            )
            self._known_ids = token_ids
        return token_ids.take(positions)

    def _prefer_whole(self, words: pa.Array, merged_ids: pa.ListArray) -> pa.ListArray:
        """Encode an in-vocabulary word as a single token, even if no merge sequence produces it."""
        vocab_indices = pc.index_in(words, self._vocabulary["content"])
        tokens = self._vocabulary["token"].take(vocab_indices).combine_chunks()
        whole_word_ids = pa.ListArray.from_arrays(np.arange(len(words) + 1), tokens)
        return pc.if_else(vocab_indices.is_valid(), whole_word_ids, merged_ids)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        tokens = self._byte_tokens[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": index_ranges(0, lengths).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._database.register("word_bytes", pa.table(columns))
        merged = self._database.sql(CONTRACT_PAIRS_SQL).fetchnumpy()
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(merged["word"])), merged["token"]
        )

    def _merge_long(self, word: bytes) -> list[int]:
        """Apply BPE merges using a min-heap of pairs, for words too long for the SQL query."""
        if not self._pair_ranks:
            left, right, ranks = self._merges.to_pydict().values()
            self._pair_ranks = dict(zip(zip(left, right), ranks))
        tokens = [*self._byte_tokens[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 2))
        pair_heap: list[tuple[int, int]] = []

        def get_pair_rank(start: int) -> int | None:
            return self._pair_ranks.get((tokens[start], tokens[next_index[start]]))

        def push_pairs(*starts: int) -> None:
            for start in starts:
                if start >= 0 and (rank := get_pair_rank(start)) is not None:
                    heapq.heappush(pair_heap, (rank, start))

        push_pairs(*range(len(word)))
        while pair_heap:
            rank, start = heapq.heappop(pair_heap)
            if rank == get_pair_rank(start):
                tokens[start], tokens[next_index[start]] = rank, None
                next_index[start] = next_index[next_index[start]]
                prev_index[next_index[start]] = start
                push_pairs(prev_index[start], start)
        return [token for token in tokens if token is not None]


def _split_into_chunks(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return them with the offset of each text's first chunk.

    Under ``SPLIT_PATTERN``, a space followed by non-whitespace always starts a word, as does an
    ASCII character that ends a run of letters. Splitting the chunks therefore yields the same words
    as splitting the full text.
    """
    joined = b"".join(texts)
    text_starts = counts_to_offsets(list(map(len, texts)))
    data = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[spaces + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    is_boundary[text_starts - 1] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return chunks, np.searchsorted(boundaries, text_starts)


def _split_into_words(chunks: pa.Array) -> list[list[str]]:
    """Split each chunk into words using ``SPLIT_PATTERN``.

    Excluding newer Unicode characters is slow and rarely needed, so it is done only when they occur.
    """
    pattern = SPLIT_PATTERN
    if pc.any(
        pc.match_substring_regex(chunks.view(pa.large_string()), _NEWER_UNICODE_PATTERN)
    ).as_py():
        for char_class in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(
                char_class, f"[{char_class}--{_NEWER_UNICODE_PATTERN}]"
            )
    find_words = regex.compile(pattern, regex.VERSION1).findall
    return [find_words(chunk.decode(errors="replace")) for chunk in chunks.to_pylist()]


def _concatenate_runs(lists: pa.ListArray, run_offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(run_offsets), lists.values)


def _decode_partition(
    vocabulary: pa.Table, arrays: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    with _connect() as database:
        _create_vocabulary_table(database, vocabulary)
        for token_ids in arrays:
            yield from (decoded for _, decoded in _decode(database, token_ids))


def _round_trip_partition(
    vocabulary: pa.Table, merges: pa.Table, arrays: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    with _connect() as database:
        _create_vocabulary_table(database, vocabulary)
        for token_ids in _Encoder(database, vocabulary, merges).encode(arrays):
            for columns in _decode(database, token_ids):
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])


def _create_vocabulary_table(
    database: duckdb.DuckDBPyConnection, vocabulary: pa.Table
) -> None:
    database.from_arrow(vocabulary).select("token, hex(content) AS hex").create(
        "vocabulary"
    )


def _decode(
    database: duckdb.DuckDBPyConnection, token_ids: pa.ListArray
) -> Iterator[tuple[pa.ListArray, pa.Array]]:
    """Yield batches of token id lists, each paired with its decoded bytes."""
    for batch in slice_by_size(
        token_ids, pc.list_value_length(token_ids), _TOKEN_BATCH_SIZE
    ):
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        columns = {
            "text_no": np.repeat(np.arange(len(batch), dtype=np.int32), lengths),
            "position": np.arange(lengths.sum(), dtype=np.int32),
            "token": batch.flatten(),
        }
        database.register("text_tokens", pa.table(columns))
        decoded = [None if length else b"" for length in lengths]
        for text_no, content, known_tokens in database.sql(JOIN_TOKENS_SQL).fetchall():
            if known_tokens == lengths[text_no]:
                decoded[text_no] = content
        yield batch, pa.array(decoded, pa.binary())
