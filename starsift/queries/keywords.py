"""Queries that build the keyword vocabulary and rank words and phrases."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import keywords, terms, word_graphs
from starsift.operators.cleaning import LexiconCleaner, clean_text
from starsift.operators.themes import KeywordMatcher
from starsift.plans.vocabulary import StoredVocabulary
from starsift.queries.inputs import (
    cleaned_collected,
    cleaned_stored,
    collected_texts,
    stored_texts,
)
from starsift.queries.sql_parts import (
    COLLECTED_TEXT_CTES,
    STORED_TEXT_CTES,
    THEME_TYPE,
    text_ctes,
    theme_ctes,
    top,
)
from starsift.sources.scratch import materialize, scratch_path
from starsift.sources.tables import read_table


def extract_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each collected review's unigrams, bigrams and trigrams, in that order."""
    return terms.extract_ngrams(cleaned_collected(spark, data_dir)).select(
        "review_id", "terms"
    )


EXTRACT_NGRAMS_SQL = f"""
    WITH {COLLECTED_TEXT_CTES}
    SELECT review_id,
           coalesce(list(term ORDER BY term_length, place) FILTER (term IS NOT NULL), []) AS terms
    FROM collected_reviews LEFT JOIN terms USING (review_id) GROUP BY review_id"""


def fit_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IDF of terms that appear in at least five collected reviews."""
    return keywords.fit_tfidf(cleaned_collected(spark, data_dir))


FIT_TFIDF_SQL = f"WITH {COLLECTED_TEXT_CTES} SELECT * FROM vocabulary"


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vocabulary's terms and the reviews it is fitted on."""
    return keywords.vocabulary_size(cleaned_collected(spark, data_dir))


VOCABULARY_SIZE_SQL = f"""
    WITH {COLLECTED_TEXT_CTES}
    SELECT (SELECT count(DISTINCT review_id) FROM words) AS document_count,
           count(*) AS vocabulary_size, count(*) FILTER (term_length = 1) AS unigrams,
           count(*) FILTER (term_length = 2) AS bigrams,
           count(*) FILTER (term_length = 3) AS trigrams
    FROM vocabulary"""


def update_tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored vocabulary from warehouse reviews, then update it with collected reviews."""
    cleaner = LexiconCleaner(read_table(spark, data_dir, "lexicon"))
    vocabulary = StoredVocabulary(spark, scratch_path(spark, "stored-vocabulary"))
    vocabulary.add(
        clean_text(stored_texts(spark, data_dir), cleaner, "review_text"), "warehouse"
    )
    vocabulary.add(clean_text(collected_texts(spark, data_dir), cleaner), "collected")
    return vocabulary.refit()


UPDATE_TFIDF_VOCABULARY_SQL = f"""
    WITH texts AS (
        SELECT 'old' || review_id AS review_id, review_text FROM reviews
        UNION ALL SELECT 'new' || review_id, review FROM collected_reviews),
    {text_ctes("texts", "review_text")}
    SELECT term, doc_freq, count(DISTINCT review_id) FILTER (review_id LIKE 'old%') AS old_doc_freq,
           idf, old_doc_freq < 5 AS is_new
    FROM vocabulary JOIN terms USING (term) GROUP BY term, doc_freq, idf"""


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each collected review."""
    cleaned = materialize(
        cleaned_collected(spark, data_dir).select("review_id", "words"), "words"
    )
    return keywords.tfidf_vectors(
        cleaned, materialize(keywords.fit_tfidf(cleaned), "vocabulary")
    )


TFIDF_VECTORS_SQL = f"""
    WITH {COLLECTED_TEXT_CTES}
    SELECT review_id, term, count(*) AS term_count,
           count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
    FROM terms JOIN vocabulary USING (term) GROUP BY review_id, term, idf"""


def top_keywords_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top 10 terms by TF-IDF score in the collected reviews."""
    return keywords.top_keywords_by_bank(cleaned_collected(spark, data_dir))


TOP_KEYWORDS_BY_BANK_SQL = f"""
    WITH {COLLECTED_TEXT_CTES},
    weighed AS (
        SELECT bank, term, count(*) AS term_count, count(*) * idf AS keyword_score
        FROM terms JOIN vocabulary USING (term) JOIN collected_reviews USING (review_id)
        WHERE bank IS NOT NULL GROUP BY bank, term, idf)
    SELECT bank, term_rank, term, term_count, keyword_score
    FROM {top("weighed", "bank", "keyword_score DESC, term", 10, "term_rank")}"""


def word_cloud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words each for positive and negative stored reviews."""
    return keywords.word_cloud_counts(cleaned_stored(spark, data_dir))


WORD_CLOUD_COUNTS_SQL = f"""
    WITH {STORED_TEXT_CTES},
    counted AS (
        SELECT sentiment_label, word, count(*) AS word_count,
               count(DISTINCT review_id) AS review_count
        FROM words JOIN reviews USING (review_id)
        WHERE sentiment_label IN ('POSITIVE', 'NEGATIVE') GROUP BY ALL)
    SELECT sentiment_label, word_rank, word, word_count, review_count
    FROM {top("counted", "sentiment_label", "word_count DESC, word", 100, "word_rank")}"""


def driver_and_pain_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that best distinguish each bank's high- and low-rated reviews, by lift."""
    return keywords.driver_and_pain_terms(cleaned_stored(spark, data_dir))


DRIVER_AND_PAIN_TERMS_SQL = f"""
    WITH {STORED_TEXT_CTES},
    sides AS (
        SELECT review_id, bank_id, {THEME_TYPE} AS own_type,
               unnest(['Driver', 'Pain Point']) AS theme_type
        FROM reviews WHERE rating != 3),
    sizes AS (
        SELECT bank_id, theme_type, count(*) FILTER (own_type = theme_type) AS own_size,
               count(*) FILTER (own_type != theme_type) AS other_size
        FROM sides GROUP BY 1, 2),
    counted AS (
        SELECT bank_id, theme_type, word,
               count(DISTINCT review_id) FILTER (own_type = theme_type) AS own_count,
               count(DISTINCT review_id) FILTER (own_type != theme_type) AS other_count,
               (own_count + 1) / (other_count + 1) AS ratio
        FROM sides JOIN words USING (review_id) GROUP BY 1, 2, 3 HAVING own_count >= 5)
    SELECT bank_id, theme_type, word_rank, word, own_count, other_count,
           ratio * (other_size + 2) / (own_size + 2) AS lift
    FROM {top("counted", "bank_id, theme_type", "ratio DESC, word", 10, "word_rank")}
    JOIN sizes USING (bank_id, theme_type)"""


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's fastest-growing terms, which may reveal issues no rule covers yet."""
    return keywords.emerging_terms(cleaned_stored(spark, data_dir))


EMERGING_TERMS_SQL = f"""
    WITH {STORED_TEXT_CTES},
    sides AS (
        SELECT review_id, lapse, strftime(review_date + to_months(lapse), '%Y-%m') AS month_year
        FROM (SELECT *, unnest([0, 1]) AS lapse FROM reviews WHERE review_date IS NOT NULL)),
    sizes AS (
        SELECT month_year, count(*) FILTER (lapse = 0) AS own_size,
               count(*) FILTER (lapse = 1) AS previous_size
        FROM sides GROUP BY 1),
    counted AS (
        SELECT month_year, term, count(DISTINCT review_id) FILTER (lapse = 0) AS doc_freq,
               count(DISTINCT review_id) FILTER (lapse = 1) AS previous_doc_freq,
               (doc_freq + 1) / (previous_doc_freq + 1) AS ratio
        FROM sides JOIN terms USING (review_id) GROUP BY 1, 2 HAVING doc_freq >= 5)
    SELECT month_year, term_rank, term, doc_freq, previous_doc_freq,
           ratio * (previous_size + 2) / (own_size + 2) AS growth
    FROM {top("counted", "month_year", "ratio DESC, term", 10, "term_rank")}
    JOIN sizes USING (month_year)"""


def untagged_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms in collected reviews that match no theme rule."""
    matcher = KeywordMatcher(read_table(spark, data_dir, "theme_rules"))
    return keywords.top_untagged_terms(cleaned_collected(spark, data_dir), matcher)


UNTAGGED_FREQUENT_TERMS_SQL = f"""
    WITH {COLLECTED_TEXT_CTES}, {theme_ctes()},
    counted AS (
        SELECT term, count(DISTINCT review_id) AS doc_freq, count(DISTINCT review_id)
               FILTER (review_id NOT IN (SELECT review_id FROM hits)) AS untagged_count
        FROM terms GROUP BY term HAVING untagged_count >= 5)
    SELECT term_rank, term, untagged_count, doc_freq
    FROM {top("counted", "", "untagged_count DESC, term", 100, "term_rank")}"""


def rank_keywords_by_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TextRank centrality over the word adjacency graph of the stored reviews."""
    return word_graphs.rank_keywords_by_graph(cleaned_stored(spark, data_dir))


_CENTRALITY_STEPS = ",".join(
    f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT neighbour AS word, sum(weight)::BIGINT AS link_weight,
               0.15 + 0.85 * sum(p.centrality * weight / p.link_weight) AS centrality
        FROM links JOIN step_{step} p USING (word) GROUP BY neighbour)"""
    for step in range(10)
)

RANK_KEYWORDS_BY_GRAPH_SQL = f"""
    WITH {STORED_TEXT_CTES},
    links AS MATERIALIZED (
        SELECT word, neighbour, count(*) AS weight
        FROM (SELECT unnest([a, b]) AS word, unnest([b, a]) AS neighbour
              FROM (SELECT word AS a, lead(word) OVER (PARTITION BY review_id ORDER BY place) AS b
                    FROM words)
              WHERE a != b)
        GROUP BY ALL),
    step_0 AS (
        SELECT word, sum(weight) AS link_weight, 1::DOUBLE AS centrality FROM links GROUP BY word),
    {_CENTRALITY_STEPS}
    SELECT * FROM step_10"""


def expand_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each frequent word's positivity by label propagation from lexicon seed words."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return word_graphs.expand_sentiment_lexicon(stored_texts(spark, data_dir), lexicon)


_POSITIVITY_STEPS = ",".join(f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT word, count(*) AS review_count, is_known,
               avg(CASE WHEN is_known THEN positivity ELSE review_value END) AS positivity
        FROM (SELECT *, avg(positivity) OVER (PARTITION BY review_id) AS review_value
              FROM held JOIN step_{step} USING (word))
        GROUP BY word, is_known)""" for step in range(5))

EXPAND_SENTIMENT_LEXICON_SQL = f"""
    WITH {STORED_TEXT_CTES},
    held AS MATERIALIZED (
        SELECT DISTINCT review_id, word, coalesce(sign(polarity), 0) AS side FROM tokens
        WHERE (is_stop AND polarity = 0) IS NOT TRUE),
    step_0 AS (
        SELECT word, side != 0 AS is_known, (side + 1) / 2 AS positivity
        FROM held GROUP BY word, side HAVING count(*) >= 5),
    {_POSITIVITY_STEPS}
    SELECT * FROM step_5"""
