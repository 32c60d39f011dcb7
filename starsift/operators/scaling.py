"""Ranking, numbering and join operators that are robust to data skew."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from starsift.functions.literals import nested_literal
from starsift.sources.scratch import checkpoint

SALT = "_salt"
CHUNK = "_chunk"

_MIN_SALT_BUCKETS = 64
_MAX_UNSALTED_TOP_N = 100
_MIN_BYTES_PER_TASK = 256 * 1024
_MAX_SINGLE_PARTITION_BYTES = 2 * 1024 * 1024
_TARGET_BYTES_PER_CORE = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, conservative otherwise."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    """Add a broadcast hint to a lookup table if the ``sources`` that bound its size are small.

    Spark overestimates the size of a lookup produced by a join and would shuffle the large side.
    Above the session's broadcast threshold the lookup is checkpointed instead, so both sides of
    the join are plain shuffles and adaptive query execution can split skewed keys.
    """
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        broadcast(df) if sum(map(estimated_bytes, sources)) <= limit else checkpoint(df)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work.

    A small Parquet file is read by one task. A large input has enough splits and is unchanged.
    """
    if df.isStreaming:
        return df
    size = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    is_small = size < cores * _TARGET_BYTES_PER_CORE
    return (
        df.repartition(tasks)
        if is_small and tasks > max(len(df.inputFiles()), 1)
        else df
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a stored table of a few megabytes to one partition to avoid later shuffles."""
    return df.coalesce(1) if estimated_bytes(df) <= _MAX_SINGLE_PARTITION_BYTES else df


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression once per row.

    Predicate pushdown inlines a column's expression into every filter pushed below it. Such filters
    are not pushed below a generator, so exploding a one-element array prevents re-evaluation.
    """
    return df.withColumn(name, explode(array(expr)))


def with_salt(df: DataFrame, varying: Column | str) -> DataFrame:
    """Add a salt that spreads each group across partitions; ``varying`` must vary within groups."""
    buckets = max(
        _MIN_SALT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.withColumn(SALT, pmod(xxhash64(varying), lit(buckets)))


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall if ``keys`` is empty, ranked from 1.

    Spark limits each task to ``n`` rows per group before the shuffle. For a large ``n`` that still
    sends ``n`` rows from every task to one partition, so the remaining rows are first ranked and
    limited within salt buckets.
    """

    def take_top_n(rows: DataFrame, within: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if not keys:
        df = df.orderBy(*order).limit(n)
    elif n > _MAX_UNSALTED_TOP_N:
        df = take_top_n(with_salt(df, spark_partition_id()), [*keys, SALT]).drop(
            SALT, rank_col
        )
    return take_top_n(df, keys)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    varying: str,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Each total pairs a function that can re-aggregate its own results (sum, min or max) with its
    input expression. Groups are salted by ``varying``, so the window over a group sees only one
    partial aggregate per salt bucket. Null keys form a group.
    """
    salted = with_salt(df, varying)
    partials = salted.groupBy(*keys, SALT).agg(
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in totals.items())
    )
    window = Window.partitionBy(*keys)
    key_aliases = {key: f"_slice_{key}" for key in [*keys, SALT]}
    partials = partials.select(
        *(col(key).alias(alias) for key, alias in key_aliases.items()),
        *(
            agg_fn(col(name)).over(window).alias(name)
            for name, (agg_fn, _) in totals.items()
        ),
    )
    join_conditions = (
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return salted.join(partials, reduce(and_, join_conditions)).select(
        *df.columns, *totals
    )


def with_overall_row(
    counts: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add rollup totals over a non-null ``key``, under a null key. Totals are 0 for empty input."""
    measures = [name for name in counts.columns if name not in (key, *within)]
    zeros = counts.sparkSession.range(0, 1, 1, 1).select(
        *(lit(0).alias(m) for m in measures)
    )
    return (
        counts.withColumn(key, explode(array(key, lit(None))))
        .unionByName(zeros, allowMissingColumns=True)
        .groupBy(key, *within)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def number_rows(
    df: DataFrame, name: str, order: Sequence[Column | str] = (), start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in parallel, sorted by ``order`` if given.

    Each partition numbers its own rows, offset by the row count of earlier partitions. The rows are
    checkpointed first, so the numbers are stable across readers and after executor loss.
    """
    indexed = checkpoint(
        (df.orderBy(*order) if order else df).withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        indexed.groupBy("_partition").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 0)
    for partition_id, first_row_id, row_count in partitions:
        offsets[partition_id] = start - first_row_id
        start += row_count
    row_number = col("_place") + get(
        nested_literal(offsets, "array<bigint>"), "_partition"
    )
    return indexed.withColumn(name, row_number).drop("_partition", "_place")


def with_ordered_chunks(df: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``CHUNK``, a range partition ID that splits groups into ordered, task-sized chunks."""
    return checkpoint(
        df.repartitionByRange(key, order).withColumn(CHUNK, spark_partition_id())
    )


def with_neighbours(df: DataFrame, key: str, order: str, value_col: str) -> DataFrame:
    """Add each row's ``position`` in its group, and the ``previous`` and ``following`` value.

    Pass groups that are too large for one task through ``with_ordered_chunks`` first. Rows are then
    sorted per chunk, and only each chunk's size and boundary values are windowed across the group.
    ``value_col`` must not contain nulls.
    """
    if CHUNK not in df.columns:
        window = Window.partitionBy(key).orderBy(order)
        return df.withColumns(
            {
                "position": F.row_number().over(window),
                "previous": lag(value_col).over(window),
                "following": lead(value_col).over(window),
            }
        )
    group_window = Window.partitionBy(key).orderBy(CHUNK)
    boundaries = (
        df.groupBy(key, CHUNK)
        .agg(
            count("*").alias("size"),
            min_by(value_col, order).alias("first"),
            max_by(value_col, order).alias("last"),
        )
        .select(
            key,
            CHUNK,
            (F.sum("size").over(group_window) - col("size")).alias("position"),
            lag("last").over(group_window).alias("previous"),
            lead("first").over(group_window).alias("following"),
        )
    )
    chunk_window = Window.partitionBy(key, CHUNK).orderBy(order)
    return df.join(boundaries, [key, CHUNK]).select(
        *df.columns,
        (col("position") + F.row_number().over(chunk_window)).alias("position"),
        coalesce(lag(value_col).over(chunk_window), "previous").alias("previous"),
        coalesce(lead(value_col).over(chunk_window), "following").alias("following"),
    )


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split a DataFrame into ascending, roughly equal-sized ranges of a non-null column."""
    if num_splits < 2:
        return [df]
    quantiles = [i / num_splits for i in range(1, num_splits)]
    bounds = df.agg(
        percentile_approx(column, quantiles, 1000).cast("array<string>")
    ).first()[0]
    data_type = df.schema[column].dataType
    splits, remaining = [], df
    for bound in bounds or []:
        in_range = col(column) <= lit(bound).cast(data_type)
        splits.append(remaining.filter(in_range))
        remaining = df.filter(~in_range)
    return [*splits, remaining]
