"""Suggest synonyms and misspellings of theme keywords that the keyword rules miss.

Each word is represented by a vector of its context words, weighted by positive pointwise mutual
information (Levy, Goldberg and Dagan, 2015). Unlike trained embeddings this needs only counts, so
the model is a table and the results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    concat,
    desc,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    length,
    levenshtein,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    when,
    xxhash64,
)

from starsift.functions.text import contains_phrase, term_length
from starsift.operators.scaling import broadcast_if_small, top_rows, with_group_totals
from starsift.operators.terms import MAX_TERM_LENGTH
from starsift.operators.themes import rule_keywords
from starsift.sources.scratch import materialize

_CONTEXT_RADIUS = 2
_WORDS_PER_SLICE = 1000
_PAIR_COLUMNS = ("keyword", "keyword_uses", "keyword_weight", "word", "uses", "weight")
_MIN_TYPO_KEYWORD_LENGTH = 4


def learn_keyword_synonyms(
    cleaned: DataFrame, rules: DataFrame, count: int = 5, min_occurrences: int = 10
) -> DataFrame:
    """Return up to ``count`` suggestions of each ``kind`` for every keyword found in the reviews.

    A misspelling is rarer than the keyword, one edit or letter swap away, and shares a context with
    it. A synonym is any other word seen at least ``min_occurrences`` times. Both are ranked by the
    cosine ``similarity`` of their contexts. Words the theme's rule already matches are excluded.
    """
    keywords = rule_keywords(rules).select("theme", "keyword")
    keyword_terms = broadcast_if_small(
        keywords.selectExpr("keyword AS word").distinct(), [rules]
    )
    vectors = materialize(
        _build_context_vectors(cleaned, keyword_terms), "context-vectors"
    )
    renames = {"word": "keyword", "uses": "keyword_uses", "weight": "keyword_weight"}
    keyword_vectors = vectors.join(keyword_terms, "word").withColumnsRenamed(renames)
    keyword_vectors = materialize(keyword_vectors, "keyword-contexts")
    vectors = vectors.filter(term_length("word") == 1)
    is_common = col("uses") >= min_occurrences
    similarities = (
        _join_shared_contexts(vectors.filter(is_common), keyword_vectors)
        .unionByName(_join_typo_contexts(vectors.filter(~is_common), keyword_vectors))
        .groupBy("keyword", "keyword_uses", "word", "uses")
        .agg(
            F.round(F.sum(col("weight") * col("keyword_weight")), 6).alias("similarity")
        )
    )
    word, keyword = col("word"), col("keyword")
    kind = when(_is_typo(), "misspelling").otherwise("synonym")
    suggestions = (
        similarities.join(
            keywords.join(rules.select("theme", "keywords"), "theme"), "keyword"
        )
        .filter(
            ~exists(array_compact("keywords"), lambda existing: word.contains(existing))
        )
        .filter(~contains_phrase(keyword, word))
        .withColumn("kind", kind)
    )
    keys = ["theme", "keyword", "kind"]
    return top_rows(
        suggestions, keys, [desc("similarity"), word], count, "rank"
    ).selectExpr(
        *keys,
        "rank AS suggestion_rank",
        "word AS suggestion",
        "similarity",
        "uses AS word_count",
    )


def _is_typo() -> Column:
    word, keyword = col("word"), col("keyword")
    distance = levenshtein(word, keyword, 2)
    is_anagram = sort_array(split(word, "")) == sort_array(split(keyword, ""))
    return (
        (length(keyword) >= _MIN_TYPO_KEYWORD_LENGTH)
        & (col("uses") * 10 <= col("keyword_uses"))
        & ((distance == 1) | ((distance == 2) & is_anagram))
    )


def _join_shared_contexts(vectors: DataFrame, keyword_vectors: DataFrame) -> DataFrame:
    """Join words to keywords on shared contexts, salting common contexts to avoid skew."""
    buckets = ceil(col("context_words") / _WORDS_PER_SLICE)
    salted = vectors.withColumn("slice", pmod(xxhash64("word"), buckets))
    replicated = keyword_vectors.withColumn(
        "slice", explode(sequence(lit(0), buckets - 1))
    )
    return salted.join(replicated, ["context", "slice"]).select(*_PAIR_COLUMNS)


def _join_typo_contexts(vectors: DataFrame, keyword_vectors: DataFrame) -> DataFrame:
    """Join rare words only to the keywords they may misspell, as they cannot be synonyms.

    The blocking key is a word's sorted letters with at most one deleted: a typo and its keyword
    always share such a key.
    """
    max_length = keyword_vectors.agg(F.max(length("keyword"))).first()[0] or 0

    def build_blocking_keys(df: DataFrame, name: str, count_col: str) -> DataFrame:
        letters = f"array_join(sort_array(split({name}, '')), '')"
        keys = f"transform(sequence(1, length({name}) + 1), at -> overlay({letters}, '', at, 1))"
        terms = (
            df.filter(length(name) <= max_length + 1).select(name, count_col).distinct()
        )
        return terms.withColumn("letters", explode(array_distinct(expr(keys))))

    typos = (
        build_blocking_keys(vectors, "word", "uses")
        .join(
            build_blocking_keys(keyword_vectors, "keyword", "keyword_uses"), "letters"
        )
        .filter(_is_typo())
    )
    typos = materialize(typos.select("word", "keyword").distinct(), "slips")
    joined = vectors.join(typos, "word").join(keyword_vectors, ["keyword", "context"])
    return joined.select(*_PAIR_COLUMNS)


def _build_context_vectors(cleaned: DataFrame, phrases: DataFrame) -> DataFrame:
    """Build L2-normalized context vectors as rows of ``word``, ``uses``, ``context``, ``weight``.

    ``context_words`` is the number of distinct words seen in the context.
    """
    offsets = range(1, _CONTEXT_RADIUS + 1)
    before = (concat(get("words", col("first") - n), lit(" _" * n)) for n in offsets)
    after = (concat(lit("_ " * n), get("words", col("last") + n)) for n in offsets)
    # Emit one empty context per occurrence to count word frequencies in the same pass.
    contexts = array(lit(""), *before, *after)
    counts = materialize(
        cleaned.select("words", posexplode("words").alias("first", "word"))
        .withColumn("length", explode(sequence(lit(1), lit(MAX_TERM_LENGTH))))
        .withColumn("last", col("first") + col("length") - 1)
        .filter("last < size(words)")
        .withColumn(
            "word", array_join(F.slice("words", col("first") + 1, "length"), " ")
        )
        .select("word", "length", contexts.alias("contexts"))
        .join(phrases.withColumn("is_keyword", lit(True)), "word", "left")
        .filter("length = 1 OR is_keyword")
        .select("word", explode_outer("contexts").alias("context"))
        .filter("context IS NOT NULL")
        .groupBy("word", "context")
        .count(),
        "contexts",
    )
    count = col("count")
    is_total = col("context") == ""
    total_count = counts.filter(is_total).agg(F.sum(count)).first()[0]
    counts = with_group_totals(
        counts, ["word"], "context", uses=(F.sum, when(is_total, count))
    )
    totals = {"overall": (F.sum, count), "context_words": (F.sum, lit(1))}
    counts = with_group_totals(counts.filter(~is_total), ["context"], "word", **totals)
    pmi = log(count / col("uses") * lit(total_count) / col("overall"))
    # Discount low counts, or chance co-occurrences of rare words would get the highest weights.
    weights = counts.withColumn("raw", pmi * count / (count + 1)).drop(
        "count", "overall"
    )
    weights = materialize(weights.filter("raw > 0"), "context-weights")
    weights = with_group_totals(
        weights, ["word"], "context", squares=(F.sum, F.pow("raw", 2))
    )
    return weights.withColumn("weight", expr("raw / sqrt(squares)")).drop(
        "raw", "squares"
    )
