"""Map arrays of words to values using a lookup table."""

import zlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    crc32,
    get,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from starsift.functions.literals import MAX_KEY_LENGTH, nested_literal
from starsift.operators.scaling import compute_once
from starsift.sources.scratch import checkpoint

MAX_INLINE_ENTRIES = 100_000

_MAX_INLINE_BYTES = 4 * 1024 * 1024
_ENTRIES_PER_BUCKET = 4


class WordLookup:
    """Lookup table mapping each unique ``word`` to a ``value``, applied to arrays of words.

    Tables up to ``inline_entries`` rows and 4 MB are inlined as a query literal to avoid a
    shuffle. Larger tables are joined to the exploded words, with the same result.
    """

    def __init__(self, entries: DataFrame, inline_entries: int = MAX_INLINE_ENTRIES):
        self._entries = entries.select("word", "value")
        self._inline_entries = inline_entries

    def apply(
        self,
        df: DataFrame,
        words: Column,
        output_col: str,
        each: Callable[[Column, Column], Column] = lambda word, value: value,
        then: Callable[[Column], Column] = lambda results: results,
    ) -> DataFrame:
        """Look up ``words`` and add the result as ``output_col``.

        ``each(word, value)`` is applied to every word, and ``then`` to the resulting array.
        ``value`` is null for words missing from the table.
        """
        if self._buckets is None:
            joined = self._joined(df, words)
            results = then(zip_with("_words", "_values", each))
            return compute_once(joined, output_col, results).drop("_words", "_values")
        buckets, num_buckets = self._buckets

        def look_up(word: Column) -> Column:
            bucket = get(
                buckets, (crc32(word.cast("binary")) % num_buckets).cast("int")
            )
            return each(word, bucket[word])

        return compute_once(df, output_col, then(transform(words, look_up)))

    @cached_property
    def _buckets(self) -> tuple[Column, int] | None:
        """The hash buckets as a literal and their count, or ``None`` if too large to inline.

        Spark map lookups are linear scans, so the entries are split into many small maps.
        """
        table = self._entries.limit(self._inline_entries + 1).toArrow()
        if len(table) > self._inline_entries or table.nbytes > _MAX_INLINE_BYTES:
            return None
        words = table["word"].to_pylist()
        if any(len(word) > MAX_KEY_LENGTH for word in words):
            return None
        buckets = [{} for _ in range(len(table) // _ENTRIES_PER_BUCKET + 1)]
        for word, value in zip(words, table["value"].to_pylist()):
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
        value_type = self._entries.schema["value"].dataType.simpleString()
        return nested_literal(buckets, f"array<map<string,{value_type}>>"), len(buckets)

    def _joined(self, df: DataFrame, words: Column) -> DataFrame:
        # Checkpoint both sides so the join reads directly from shuffles, which lets adaptive
        # query execution split partitions skewed by frequent words.
        with_row_ids = df.withColumn("_row", monotonically_increasing_id())
        checkpointed = checkpoint(with_row_ids.withColumn("_words", words))
        values_by_row = (
            checkpointed.select("_row", posexplode("_words").alias("place", "word"))
            .join(checkpoint(self._entries), "word", "left")
            .groupBy("_row")
            .agg(
                sort_array(collect_list(struct("place", "value")))["value"].alias(
                    "_values"
                )
            )
        )
        return (
            checkpointed.join(values_by_row, "_row", "left")
            .withColumn("_values", coalesce("_values", array()))
            .drop("_row")
        )
