"""Select the canonical rows to keep from deduplication results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from starsift.sources.scratch import materialize


def select_canonical_rows(
    docs: DataFrame, dedup_results: DataFrame, fingerprint: Column, id_col: str
) -> DataFrame:
    """Return one row of ``docs`` per duplicate group, preserving all columns.

    ``dedup_results`` has one row for each row of ``docs`` with a non-null id, with the columns
    ``doc_id``, ``group``, ``kept`` (whether the row is eligible to be kept) and ``mark`` (the text
    fingerprint, as computed by the ``fingerprint`` expression).

    Ids are usually unique and most rows are kept, so ``docs`` is anti-joined with the small set of
    dropped or non-unique ids. No text is shuffled if that set's materialized size is within the
    session's broadcast threshold; otherwise the rows are shuffled once. Fingerprints are only used
    to distinguish rows that share an id. If a group has several eligible rows, the one whose values
    sort first is kept, so the result is deterministic across task retries.
    """
    dropped_or_shared_ids = materialize(
        dedup_results.groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
        .drop("rows"),
        "dropped-or-shared-ids",
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        keys = ids.select(col("doc_id").alias(id_col))
        return docs.filter(docs[id_col].isNotNull()).join(
            keys, docs[id_col] == keys[id_col], how
        )

    unique_id_docs = filter_by_ids(dropped_or_shared_ids, "left_anti")
    shared_ids = dropped_or_shared_ids.filter("kept")
    if shared_ids.isEmpty():
        return unique_id_docs
    return unique_id_docs.union(
        filter_by_ids(shared_ids, "left_semi")
        .select(
            col(id_col).alias("doc_id"),
            fingerprint.alias("mark"),
            struct("*").alias("row"),
        )
        .groupBy("doc_id", "mark")
        .agg(_min_row())
        .join(dedup_results.filter("kept").distinct(), ["doc_id", "mark"])
        .groupBy("group")
        .agg(_min_row())
        .select("row.*")
    )


def _min_row() -> Column:
    """Select the minimum row, comparing as strings because some column types are not orderable."""
    return min_by("row", col("row").cast("string")).alias("row")
