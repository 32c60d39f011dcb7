"""Update a TF-IDF vocabulary incrementally, without reprocessing earlier reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.operators.keywords import (
    MIN_DOC_FREQ,
    document_frequencies,
    merge_frequencies,
    compute_idf_from_stored,
)
from starsift.sources.stored_table import StoredTable

FREQUENCIES = {"term": "string", "doc_freq": "bigint"}
VOCABULARY = {
    **FREQUENCIES,
    "old_doc_freq": "bigint",
    "idf": "double",
    "is_new": "boolean",
}


class StoredVocabulary:
    """Per-batch document frequencies and the ``terms`` fitted across all batches.

    Frequencies below ``min_doc_freq`` are stored too, because a term may reach the threshold in a
    later batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_doc_freq: int = MIN_DOC_FREQ
    ):
        self.frequencies = StoredTable(spark, f"{path}/frequencies", FREQUENCIES)
        self.terms = StoredTable(spark, f"{path}/terms", VOCABULARY)
        self._min_doc_freq = min_doc_freq

    def add(self, cleaned: DataFrame, batch_label: str) -> None:
        """Append a batch's document frequencies, unless ``batch_label`` was already added."""
        self.frequencies.append(document_frequencies(cleaned), label=batch_label)

    def refit(self) -> DataFrame:
        """Refit and overwrite the vocabulary. ``is_new`` flags terms added by the latest batch."""
        commits = self.frequencies.live_commits()
        previous, latest = map(
            self.frequencies.written_by, (commits[:-1], commits[-1:])
        )
        fitted = compute_idf_from_stored(
            merge_frequencies(previous, latest), self._min_doc_freq
        )
        is_new = col("old_doc_freq") < self._min_doc_freq
        return self.terms.replace(fitted.withColumn("is_new", is_new))
