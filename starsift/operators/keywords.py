"""TF-IDF vocabulary and keyword rankings for n-grams of one to three cleaned words.

Input reviews must have the ``words`` column added by cleaning. Terms are counted with built-in
aggregates, so map-side partial aggregation reduces frequent terms before the shuffle.
The vocabulary grows with the corpus and is therefore kept as a DataFrame.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    log,
    size,
    sqrt,
    struct,
    when,
)

from starsift.functions.dates import month_start, format_month
from starsift.functions.numbers import ratio_desc_sort_keys
from starsift.functions.sentiment import NEGATIVE, POSITIVE
from starsift.functions.text import term_length
from starsift.functions.themes import DRIVER, PAIN_POINT, is_high_rating, is_low_rating
from starsift.operators.cleaning import filter_nonempty_text
from starsift.operators.scaling import top_rows
from starsift.operators.terms import (
    CORPUS_SIZE_TERM,
    MAX_TERM_LENGTH,
    drop_short_words,
    explode_terms,
    term_counts,
)
from starsift.operators.themes import KeywordMatcher
from starsift.sources.scratch import checkpoint, materialize

# Minimum number of reviews a term must appear in to be included in the vocabulary.
MIN_DOC_FREQ = 5

_BROADCAST_TERMS = 2_000


def document_frequencies(
    reviews: DataFrame, max_length: int = MAX_TERM_LENGTH
) -> DataFrame:
    """Compute ``doc_freq`` for every term. The ``CORPUS_SIZE_TERM`` row holds the corpus size."""
    terms = explode_terms(_prepare_documents(reviews), max_length=max_length)
    return terms.groupBy("term").agg(_doc_freq_where().alias("doc_freq"))


def compute_idf_from_stored(
    frequencies: DataFrame, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Filter terms by ``min_doc_freq`` and add smoothed ``idf``: ln((1 + N) / (1 + doc_freq)) + 1.

    The corpus size N is looked up in ``frequencies``, which should therefore be cheap to read.
    """
    is_size_row = col("term") == CORPUS_SIZE_TERM
    corpus_size = frequencies.filter(is_size_row).agg(F.max("doc_freq")).scalar()
    idf = log((1 + corpus_size) / (1 + col("doc_freq"))) + 1
    return frequencies.filter(
        ~is_size_row & (col("doc_freq") >= min_doc_freq)
    ).withColumn("idf", idf)


def fit_tfidf(
    reviews: DataFrame,
    min_doc_freq: int = MIN_DOC_FREQ,
    max_length: int = MAX_TERM_LENGTH,
) -> DataFrame:
    """Fit a possibly empty vocabulary of ``term``, ``term_length``, ``doc_freq`` and ``idf``."""
    vocabulary = _compute_idf(document_frequencies(reviews, max_length), min_doc_freq)
    return vocabulary.select(
        "term", term_length("term").alias("term_length"), "doc_freq", "idf"
    )


def vocabulary_size(reviews: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Return a single row with the corpus size, vocabulary size and counts by n-gram length."""
    is_size_row = col("term") == CORPUS_SIZE_TERM
    in_vocabulary = ~is_size_row & (col("doc_freq") >= min_doc_freq)
    return document_frequencies(reviews).agg(
        coalesce(F.max(when(is_size_row, col("doc_freq"))), lit(0)).alias(
            "document_count"
        ),
        count_if(in_vocabulary).alias("vocabulary_size"),
        *(
            count_if(in_vocabulary & (term_length("term") == length)).alias(name)
            for length, name in enumerate(["unigrams", "bigrams", "trigrams"], start=1)
        ),
    )


def merge_frequencies(old_freqs: DataFrame, new_freqs: DataFrame) -> DataFrame:
    """Sum the document frequencies of two corpora, keeping the first's as ``old_doc_freq``."""
    return (
        old_freqs.select("term", "doc_freq", col("doc_freq").alias("old_doc_freq"))
        .unionByName(new_freqs.select("term", "doc_freq", lit(0).alias("old_doc_freq")))
        .groupBy("term")
        .agg(
            F.sum("doc_freq").alias("doc_freq"),
            F.sum("old_doc_freq").alias("old_doc_freq"),
        )
    )


def tfidf_vectors(
    reviews: DataFrame,
    vocabulary: DataFrame,
    max_length: int = MAX_TERM_LENGTH,
    broadcast_terms: int = _BROADCAST_TERMS,
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights, one row per ``review_id`` and vocabulary term.

    Terms are first counted per review. The ``broadcast_terms`` most frequent terms get their IDF
    from a broadcast join, which keeps hot keys out of the join for any remaining terms.
    Both inputs are read more than once and should be materialized.
    """
    counts = term_counts(drop_short_words(reviews), "review_id", max_length=max_length)
    frequent_terms = vocabulary.orderBy(desc("doc_freq"), "term").limit(broadcast_terms)
    frequent_terms = broadcast(frequent_terms.select("term", "idf"))
    matched = counts.join(frequent_terms, "term")
    if vocabulary.count() > broadcast_terms:
        unmatched = counts.join(frequent_terms, "term", "left_anti")
        matched = matched.union(
            unmatched.join(vocabulary.select("term", "idf"), "term")
        )
    raw_weight = col("term_count") * col("idf")
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("review_id")))
    return matched.select(
        "review_id", "term", "term_count", (raw_weight / l2_norm).alias("weight")
    )


def top_keywords_by_bank(
    reviews: DataFrame, top_n: int = 10, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return each bank's top terms by term count times IDF, computing both in a single pass."""
    per_bank = (
        explode_terms(_prepare_documents(reviews), "bank")
        .groupBy("bank", "term")
        .agg(count("*").alias("term_count"), _doc_freq_where().alias("review_count"))
    )
    doc_freq = F.sum("review_count").over(Window.partitionBy("term"))
    scored = (
        _compute_idf(per_bank.withColumn("doc_freq", doc_freq), min_doc_freq)
        .filter("bank IS NOT NULL")
        .withColumn("keyword_score", col("term_count") * col("idf"))
    )
    ranked = top_rows(
        scored, ["bank"], [desc("keyword_score"), "term"], top_n, "term_rank"
    )
    return ranked.select("bank", "term_rank", "term", "term_count", "keyword_score")


def word_cloud_counts(reviews: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most frequent words in positive and negative reviews, ranked per label."""
    labelled = reviews.filter(col("sentiment_label").isin(POSITIVE, NEGATIVE))
    counts = (
        explode_terms(labelled, "sentiment_label", max_length=1)
        .filter(col("term") != CORPUS_SIZE_TERM)
        .groupBy("sentiment_label", col("term").alias("word"))
        .agg(count("*").alias("word_count"), _doc_freq_where().alias("review_count"))
    )
    sort_keys = [desc("word_count"), "word"]
    return top_rows(counts, ["sentiment_label"], sort_keys, top_n, "word_rank").select(
        "sentiment_label", "word_rank", "word", "word_count", "review_count"
    )


def driver_and_pain_terms(
    reviews: DataFrame, top_n: int = 10, min_reviews: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return the words most associated with each bank's high-rated and low-rated reviews.

    ``lift`` is the ratio of the smoothed shares of reviews containing the word in the two groups.
    """
    rating = col("rating")

    def pack_counts(label: str, target_col: str, baseline_col: str) -> Column:
        return struct(
            lit(label).alias("theme_type"),
            col(target_col).alias("own_count"),
            col(baseline_col).alias("other_count"),
        )

    type_counts = array(
        pack_counts(DRIVER, "high", "low"), pack_counts(PAIN_POINT, "low", "high")
    )
    counts = (
        reviews.filter(is_high_rating(rating) | is_low_rating(rating))
        .transform(explode_terms, "bank_id", "rating", max_length=1)
        .groupBy("bank_id", col("term").alias("word"))
        .agg(
            _doc_freq_where(is_high_rating(rating)).alias("high"),
            _doc_freq_where(is_low_rating(rating)).alias("low"),
        )
        .select("bank_id", "word", inline(type_counts))
    )
    keys = ["bank_id", "theme_type"]
    ranked = _rank_by_lift(
        counts, keys, "word", "own_count", "other_count", top_n, min_reviews
    )
    return ranked.select(*keys, "word_rank", "word", "own_count", "other_count", "lift")


def emerging_terms(
    reviews: DataFrame, top_n: int = 10, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return each month's top terms by month-over-month growth in smoothed share of reviews."""
    term_window = Window.partitionBy("term").orderBy("month")
    is_consecutive = lag("month").over(term_window) == add_months("month", -1)
    previous_doc_freq = when(
        is_consecutive, lag("doc_freq").over(term_window)
    ).otherwise(0)
    counts = (
        drop_short_words(reviews.filter("review_date IS NOT NULL"))
        .withColumn("month", month_start(col("review_date")))
        .transform(explode_terms, "month")
        .groupBy("month", "term")
        .agg(_doc_freq_where().alias("doc_freq"))
        .withColumn("previous_doc_freq", previous_doc_freq)
    )
    target_col = "doc_freq"
    baseline_col = "previous_doc_freq"
    return _rank_by_lift(
        counts, ["month"], "term", target_col, baseline_col, top_n, min_doc_freq
    ).select(
        format_month(col("month")).alias("month_year"),
        "term_rank",
        "term",
        target_col,
        baseline_col,
        col("lift").alias("growth"),
    )


def top_untagged_terms(
    reviews: DataFrame,
    matcher: KeywordMatcher,
    top_n: int = 100,
    min_reviews: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Return the most frequent terms in reviews matching no theme rule, as keyword candidates."""
    counts = (
        drop_short_words(matcher.with_themes(reviews))
        .withColumn("untagged", size("themes") == 0)
        .transform(explode_terms, "untagged")
        .groupBy("term")
        .agg(
            _doc_freq_where(col("untagged")).alias("untagged_count"),
            _doc_freq_where().alias("doc_freq"),
        )
        .filter(
            (col("term") != CORPUS_SIZE_TERM) & (col("untagged_count") >= min_reviews)
        )
    )
    ranked = top_rows(counts, [], [desc("untagged_count"), "term"], top_n, "term_rank")
    return ranked.select("term_rank", *counts.columns)


def _prepare_documents(reviews: DataFrame) -> DataFrame:
    """Drop empty reviews, then short words.

    A review containing only short words still counts toward the corpus size.
    """
    return drop_short_words(filter_nonempty_text(reviews))


def _doc_freq_where(condition: Column | None = None) -> Column:
    """Count the reviews containing a term, optionally filtered by ``condition``."""
    return count_if("is_first" if condition is None else col("is_first") & condition)


def _compute_idf(frequencies: DataFrame, min_doc_freq: int) -> DataFrame:
    # CORPUS_SIZE_TERM has the highest frequency, so it passes the filter whenever any term does.
    frequent_terms = materialize(
        frequencies.filter(col("doc_freq") >= min_doc_freq), "vocabulary"
    )
    return compute_idf_from_stored(frequent_terms, min_doc_freq)


def _rank_by_lift(
    counts: DataFrame,
    keys: list[str],
    term_col: str,
    target_col: str,
    baseline_col: str,
    top_n: int,
    min_count: int,
) -> DataFrame:
    """Rank each group's terms by lift: smoothed target share divided by smoothed baseline share.

    Each group's ``CORPUS_SIZE_TERM`` row holds the target and baseline review totals.
    """
    is_size_row = col(term_col) == CORPUS_SIZE_TERM
    counts = checkpoint(counts.filter(is_size_row | (col(target_col) >= min_count)))
    sizes = counts.filter(is_size_row).select(
        *keys, col(target_col).alias("own_size"), col(baseline_col).alias("other_size")
    )
    sort_keys = [
        *ratio_desc_sort_keys(col(target_col) + 1, col(baseline_col) + 1),
        term_col,
    ]
    target_share = (col(target_col) + 1) / (col("own_size") + 2)
    baseline_share = (col(baseline_col) + 1) / (col("other_size") + 2)
    ranked = top_rows(
        counts.filter(~is_size_row), keys, sort_keys, top_n, f"{term_col}_rank"
    )
    return ranked.join(sizes, keys).withColumn("lift", target_share / baseline_share)
