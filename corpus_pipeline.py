"""Build a tokenized training dataset from raw documents using the ``starsift.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is materialized as Parquet in the shared directory and passed to the next stage as ``docs``,
so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import bpe
from starsift.llm.exact_dedup import drop_exact_duplicates
from starsift.llm.mixing import mix_sources
from starsift.llm.quality import drop_low_quality, fit_quality_model
from starsift.llm.queries import RANK_FILE, repeating_weights, compute_token_digests
from starsift.llm.simhash import drop_near_duplicates
from starsift.operators.scaling import repartition_if_small
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_records


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained from the ``labels`` table.

    Documents with null text or no words are always dropped. If either class has no labels, all
    other documents are kept.
    """
    model = fit_quality_model(docs, read_records(spark, sf_dir, "labels"))
    return drop_low_quality(repartition_if_small(docs), model)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Drop null ids."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample whole documents, up to three times each, to match source weights by word count."""
    return mix_sources(docs, repeating_weights, total_share=1, max_repeats=3)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    ranks = bpe.read_ranks(RANK_FILE)
    return compute_token_digests(
        bpe.round_trip(repartition_if_small(docs), ranks), "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_first_copies),
    ("simhash_near_dedup", keep_first_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = read_records(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
