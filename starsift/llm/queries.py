"""Corpus operators exposed as ``(spark, data_dir) -> DataFrame`` queries.

Results contain counts and digests instead of full texts, so they are cheap to store and to compare
across runs. Queries that can be expressed in SQL have a DuckDB equivalent in an adjacent
``<QUERY>_SQL`` constant.
"""

import math
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    sha2,
    size,
    transform,
    when,
)

from starsift.llm import bpe
from starsift.llm.exact_dedup import find_exact_duplicates
from starsift.llm.language_id import fit_language_model, identify_languages
from starsift.llm.mixing import plan_mix
from starsift.llm.quality import fit_quality_model, score_quality
from starsift.llm.secrets.patterns import PATTERNS
from starsift.llm.secrets.scan import (
    SECRET_KINDS,
    find_secrets,
    fit_secret_tagger,
    generate_synthetic_examples,
)
from starsift.llm.simhash import find_near_duplicates
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.llm.vector_search import find_nearest_vectors
from starsift.llm.warc.pages import archive_pages, list_archived_pages
from starsift.operators.scaling import repartition_if_small
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_records

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def repeating_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Assign weights to the sources in order, cycling through ``SOURCE_WEIGHTS``."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantized to 1/256."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(256 * value))

    embeddings = read_records(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return find_nearest_vectors(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


EXACT_TOP_K_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a digest of those matches and all secret spans."""
    docs = _read_documents(spark, data_dir)
    tagger = fit_secret_tagger(generate_synthetic_examples(docs))
    scanned = find_secrets(repartition_if_small(docs), tagger, whole_matches=True)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(*kinds: str) -> Column:
        formatted = transform(
            filter_spans(*kinds), lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(*PATTERNS), 256).alias("base_sha256"),
        format_spans(*SECRET_KINDS).alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    groups = find_near_duplicates(
        repartition_if_small(_read_documents(spark, data_dir)),
        shingle_words=4,
        radius=4,
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words taken per document for a corpus-sized mix, using each at most three times."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(
        repartition_if_small(docs), repeating_weights, total_share=1, max_repeats=3
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, comparing texts after whitespace normalization."""
    return find_exact_duplicates(repartition_if_small(_read_documents(spark, data_dir)))


EXACT_DEDUP_SQL = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = min(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
    FROM (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
        FROM documents
    )
    WINDOW equal AS (PARTITION BY content)"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory and list their records."""
    path = scratch_path(spark, "archives")
    archive_pages(read_records(spark, data_dir, "pages"), path, min_revisit_bytes=1000)
    return list_archived_pages(spark, path).drop("url")


WARC_ROUND_TRIP_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, original, NULL) AS refers_to
    FROM (
        SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
               strlen(payload) >= 1000 AND page_id < original AS is_revisit
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third (``held_out``) is excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(repartition_if_small(docs.drop("lang")), model).drop(
        "text"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = repartition_if_small(_read_documents(spark, data_dir))
    return compute_token_digests(bpe.round_trip(docs, bpe.read_ranks(RANK_FILE)))


def compute_token_digests(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the ``bpe_round_trip`` columns from round-tripped rows and append ``extra_cols``."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word windows; return word counts and a digest of the rest."""
    return remove_repeated_passages(_read_documents(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 20 AS is_whole
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
        )
    ), repeats AS (
        SELECT doc_id, word, place, is_whole AND
               row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS again
        FROM windows
    ), judged AS (
        SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM texts LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id"""


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, ``keep`` flag and per-view scores."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_records(spark, data_dir, "labels"))
    scored = score_quality(repartition_if_small(docs), model)
    return scored.select("doc_id", "score", "keep", "content_score", "metadata_score")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "documents")
