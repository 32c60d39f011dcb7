"""Helpers for Spark text columns and for processing them in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

# Uses the same delimiters as ``bytes.split()``, so Spark and Python tokenize identically.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
# 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTES_PER_ROW = 64
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return text_or_empty(column).cast("binary")


def select_texts_with_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Drop rows with a null id and select only ``doc_id`` and ``text`` to avoid name collisions."""
    return docs.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Expand struct fields into top-level columns, overwriting columns with the same names."""
    temp_col = names[0]
    return df.withColumn(temp_col, struct).withColumns(
        {name: col(temp_col)[name] for name in names}
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Each batch is held twice in JVM off-heap memory and twice in Python. Batch size does not affect
    results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "7m")


def slice_by_size[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, sizes: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split rows into slices of total size at most ``limit``. An oversized row gets its own slice.

    This bounds memory use: Spark sends thousands of rows per batch, and processing them takes many
    times their size.
    """
    cumulative_sizes = np.cumsum(
        sizes.fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    start = consumed_size = 0
    while start < len(rows):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_sizes, consumed_size + limit, "right")),
        )
        yield rows.slice(start, stop - start)
        start = stop
        consumed_size = cumulative_sizes[stop - 1]


def partition_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that iterates over a partition's arrays and is evaluated once per row.

    The UDF is marked nondeterministic so that Spark does not inline it into every filter and
    projection that uses its result.
    """

    def wrapper(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(arrays)

    return arrow_udf(wrapper, return_type).asNondeterministic()


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size_func: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to about one megabyte of text at a time."""
    return partition_udf(
        lambda arrays: (
            func(array_slice)
            for array in arrays
            for array_slice in slice_by_size(array, size_func(array))
        ),
        return_type,
    )


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch to return to Spark."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_prefixes(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the first eight bytes of each token. The high bits are the best distributed.

    ``buffer`` must end with eight bytes of padding.
    """
    prefixes = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))[starts]
    return (prefixes & _PREFIX_MASKS.take(lengths, mode="clip")) * HASH_MULTIPLIER


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def index_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
