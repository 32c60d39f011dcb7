"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of blocks with a fixed word count. The highest-quotient method allocates blocks to
sources, and then each source's blocks to its shards, which gives every shard an integer quota.
Each shard treats its documents, concatenated in seeded order, as a circular sequence of blocks. It
fills its quota starting from a seeded block and wraps around as needed. Sample counts for the words
in a shard therefore differ by at most one, and at most two documents are split.
"""

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    ceil,
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
)

from starsift.llm.texts import WORD_PATTERN, text_or_empty
from starsift.sources.scratch import materialize

# Weights are specified per source, so the source list is collected to the driver and broadcast.
MAX_SOURCES = 1_000_000

Weights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)

_MIN_BLOCKS_PER_TARGET = 1000
_MIN_DOCUMENTS_PER_SHARD = 256
_SOURCE_PLAN_SCHEMA = pa.schema(
    {
        "planned_source": pa.string(),
        "source_no": pa.int32(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "source_blocks": pa.int64(),
        "shards": pa.int64(),
    }
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1,
    max_repeats: int = 3,
    block_words: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the sampling plan for each row: ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken``, ``source``, ``shard`` and the shard's block ``quota``.

    The mix contains ``total_share`` of all words. A source's ``target`` is its weighted share,
    capped at ``max_repeats`` times its size; any excess is redistributed to the other sources.
    ``taken`` is the number of words sampled from the document, including repeats. ``weights`` is a
    mapping, or a function that builds one from the sources sorted by code point with null last.
    To limit rounding error, the block size is reduced from ``block_words`` until the smallest
    target spans a thousand blocks. The result is deterministic for the given rows and seed,
    regardless of row order or partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Texts that
    are null or have no words have size 0 and are not sampled. Rows with a duplicate or null id are
    treated as separate documents. Tied quotients go to the earlier source or shard. Empty input
    returns no rows, and other columns are ignored.
    """
    doc_sizes_df = materialize(
        docs.select(
            col(id_col).alias("doc_id"),
            col(source_col).cast("string").alias("source"),
            regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        ),
        "document-sizes",
    )
    source_plan_df, block_words = _plan_sources(
        doc_sizes_df, weights, total_share, max_repeats, block_words
    )
    sharded_df = doc_sizes_df.join(
        broadcast(source_plan_df), col("source").eqNullSafe(col("planned_source"))
    ).withColumn("shard", pmod(xxhash64(lit(seed), "doc_id"), "shards"))
    quotas_df = (
        sharded_df.groupBy("source_no", "source_blocks", "shard")
        .agg(F.sum("size").alias("shard_size"))
        .groupBy("source_no")
        .applyInArrow(
            _allocate_shard_quotas,
            "source_no int, shard long, shard_size long, quota long",
        )
    )
    sampled_words = _count_sampled_words(block_words, max_repeats, seed).alias("taken")
    return sharded_df.join(quotas_df, ["source_no", "shard"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "shard",
        "quota",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as ``plan_mix`` samples it.

    Texts are never truncated: a document split by a block boundary is rounded to the nearest number
    of copies. Rows that share an id get the same number of copies, and rows with a null id are
    dropped.
    """
    copy_counts_df = (
        plan_mix(docs, weights, id_col=id_col, **options)
        .groupBy("doc_id")
        .agg(
            F.round(try_divide(F.sum("taken"), F.sum("size")))
            .cast("int")
            .alias("copies")
        )
        .filter("copies > 0")
    )
    rows_df = docs.select(col(id_col).alias("doc_id"), struct("*").alias("row"))
    return rows_df.join(copy_counts_df, "doc_id").select(
        inline(array_repeat("row", col("copies")))
    )


def allocate_capped_targets(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess to targets still below their cap."""
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    nonzero_indices = [index for index, weight in enumerate(weights) if weight]
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total -= targets[index]
        remaining_weight -= weights[index]
    return targets


def sainte_lague(weights: Sequence[int | Fraction], total: int) -> list[int]:
    """Allocate each of ``total`` units to the highest quotient ``weight / (2 * allocated + 1)``.

    Ties go to the lowest index. A common divisor allocates all but the last few units in one step
    without changing the result.
    """
    if not any(weights):
        return [0] * len(weights)
    units_per_weight = Fraction(max(total - len(weights), 0)) / sum(weights)
    allocations = [
        math.floor(weight * units_per_weight + Fraction(1, 2)) for weight in weights
    ]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(weights[index]) / (2 * allocations[index] + 1), index

    heap = sorted(map(make_heap_entry, range(len(weights))))
    for _ in range(total - sum(allocations)):
        _, index = heap[0]
        allocations[index] += 1
        heapq.heapreplace(heap, make_heap_entry(index))
    return allocations


def _plan_sources(
    doc_sizes_df: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    block_words: int,
) -> tuple[DataFrame, int]:
    """Return each source's target, block count and shard count, plus the block size in words."""
    totals = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    totals = totals.limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighting them"
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, row_counts = ([row[field] for row in totals] for field in range(3))

    weights_by_name = weights(names) if callable(weights) else weights
    source_weights = [Fraction(weights_by_name.get(name, 0)) for name in names]
    if min([total_share, max_repeats, *source_weights]) < 0:
        raise ValueError("weights, total_share and max_repeats cannot be negative")
    caps = [max_repeats * size for size in sizes]
    targets = allocate_capped_targets(
        Fraction(total_share) * sum(sizes), source_weights, caps
    )
    max_block_sizes = [target // _MIN_BLOCKS_PER_TARGET for target in targets if target]
    block_words = max(1, min([block_words, *max_block_sizes]))
    block_counts = sainte_lague(targets, round(sum(targets) / block_words))

    # A single task processes all documents in a shard, and likewise all shards in a source. The
    # square root keeps both counts small: below 200,000 for thirty billion documents.
    docs_per_shard = max(_MIN_DOCUMENTS_PER_SHARD, math.isqrt(sum(row_counts)))
    shard_counts = [math.ceil(count / docs_per_shard) for count in row_counts]
    columns = [
        names,
        list(range(len(names))),
        sizes,
        list(map(float, targets)),
        block_counts,
        shard_counts,
    ]
    plan = pa.table(dict(zip(_SOURCE_PLAN_SCHEMA.names, columns)), _SOURCE_PLAN_SCHEMA)
    return doc_sizes_df.sparkSession.createDataFrame(plan), block_words


def _allocate_shard_quotas(shards: pa.Table) -> pa.Table:
    shards = shards.sort_by("shard")
    quotas = sainte_lague(
        shards["shard_size"].to_pylist(), shards["source_blocks"][0].as_py()
    )
    return shards.drop_columns("source_blocks").append_column(
        "quota", pa.array(quotas, pa.int64())
    )


def _count_sampled_words(block_words: int, max_repeats: int, seed: int) -> Column:
    """Count a document's words in its shard's sampled blocks, including wraparound repeats."""
    doc_size = col("size")
    shard_size = greatest("shard_size", lit(1))
    shard_window = (
        Window.partitionBy("source_no", "shard")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.sum(doc_size).over(shard_window) - doc_size
    first_block = pmod(
        xxhash64(lit(seed), "source", "shard"), ceil(shard_size / block_words)
    )
    start = first_block * block_words
    stop = start + least(col("quota") * block_words, shard_size * max_repeats)

    def count_words_before(position: Column) -> Column:
        partial_cycle_words = least(
            greatest(position % shard_size - offset, lit(0)), doc_size
        )
        return (
            call_function("div", position, shard_size) * doc_size + partial_cycle_words
        )

    return count_words_before(stop) - count_words_before(start)
