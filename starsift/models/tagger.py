"""Text cleaning with a trained part-of-speech (POS) tagger for context-aware lemmatization.

"Charges" and "saving" have different lemmas as nouns and as verbs. The model is three tables and
runs in the JVM: small tables are inlined as query literals, and larger ones are joined.
"""

import logging
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    left,
    lit,
    right,
    substr,
    transform,
    when,
    zip_with,
)

from starsift.functions.text import tokenize_with_punctuation
from starsift.operators.cleaning import mark_as_failed
from starsift.operators.lookup import MAX_INLINE_ENTRIES, WordLookup
from starsift.operators.scaling import compute_once

log = logging.getLogger(__name__)

_FEATURES_PER_WORD = 5


class TaggerCleaner:
    """Keeps alphabetic tokens that are not in ``stop_words`` and lemmatizes them by POS tag.

    ``weights`` holds the weight of each ``feature`` for each ``tag``. The features are ``bias``,
    ``word=`` (the word), ``end=`` (its last three characters), and ``prev=`` and ``next=`` (the
    adjacent tokens). The highest-scoring tag is chosen, with ties broken by tag name. Of that tag's
    ``rules``, the first match by ``rule_no`` replaces the word's ``ending``; the remaining stem
    must be non-empty unless the rule sets ``whole_word``. Empty weights mean the model failed to
    load, and ``words`` is null for every row.
    """

    def __init__(
        self,
        weights: DataFrame,
        rules: DataFrame,
        stop_words: DataFrame,
        inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self._weights, self._rules = weights, rules
        self._lookup = partial(WordLookup, inline_entries=inline_entries)
        self._stop_words = self._lookup(stop_words.withColumn("value", lit(True)))

    def with_words(self, reviews: DataFrame, text: str) -> DataFrame:
        if not self._tags:
            log.error("the tagger has no weights, so every row is marked")
            return mark_as_failed(reviews)
        return (
            compute_once(reviews, "_tokens", tokenize_with_punctuation(text))
            .transform(self._with_places)
            .transform(self._with_tags)
            .transform(self._with_lemmas)
            .drop("_tokens", "_places", "_totals", "_tags", "_rules")
        )

    @cached_property
    def _tags(self) -> list[str]:
        return sorted(self._weights.agg(collect_set("tag")).first()[0])

    def _with_places(self, reviews: DataFrame) -> DataFrame:
        """Add ``_places``: the token indices of the words to keep."""
        return self._stop_words.apply(
            reviews,
            col("_tokens"),
            "_places",
            each=lambda token, is_stop: is_stop.isNull() & token.rlike(r"\A\p{L}++\z"),
            then=lambda mask: array_compact(
                transform(mask, lambda keep, i: when(keep, i))
            ),
        )

    def _with_tags(self, reviews: DataFrame) -> DataFrame:
        """Add ``_tags``: the POS tag of each word to keep."""

        def extract_features(token_idx: Column) -> Column:
            word, before, after = (
                get("_tokens", token_idx + offset) for offset in (0, -1, 1)
            )
            values = {
                "word": word,
                "end": right(word, lit(3)),
                "prev": before,
                "next": after,
            }
            features = (
                concat_ws("", lit(f"{name}="), value) for name, value in values.items()
            )
            return array(lit("bias"), *features)

        def predict_tag(_: Column, word_idx: Column) -> Column:
            word_weights = F.slice(
                "_totals", word_idx * _FEATURES_PER_WORD + 1, _FEATURES_PER_WORD
            )
            return aggregate(
                array_compact(word_weights),
                array_repeat(lit(0).cast("long"), len(self._tags)),
                lambda acc, weights: zip_with(acc, weights, lambda a, b: a + b),
                lambda scores: element_at(
                    lit(self._tags),
                    array_position(scores, array_max(scores)).cast("int"),
                ),
            )

        by_tag = (
            when(col("tag") == tag, col("weight")).otherwise(0) for tag in self._tags
        )
        entries = self._weights.groupBy(col("feature").alias("word")).agg(
            array(*map(F.sum, by_tag)).alias("value")
        )
        lookup_keys = flatten(transform("_places", extract_features))
        with_weights = self._lookup(entries).apply(reviews, lookup_keys, "_totals")
        return compute_once(with_weights, "_tags", transform("_places", predict_tag))

    def _with_lemmas(self, reviews: DataFrame) -> DataFrame:
        """Add ``words`` by looking up lemma rules for each whole word and each of its suffixes."""
        rules, is_whole = self._rules, col("whole_word")
        lengths = (
            rules.filter(~is_whole).agg(collect_set(F.length("ending"))).first()[0]
        )
        keys_per_word = len(lengths) + 1

        def build_keys(token_idx: Column, tag: Column) -> Column:
            word = get("_tokens", token_idx)
            suffixes = (right(substr(word, lit(2)), lit(length)) for length in lengths)
            return array(
                _lemma_lookup_key(tag, True, word),
                *(_lemma_lookup_key(tag, False, suffix) for suffix in suffixes),
            )

        def lemmatize(token_idx: Column, word_idx: Column) -> Column:
            word = get("_tokens", token_idx)
            rule = array_min(
                F.slice("_rules", word_idx * keys_per_word + 1, keys_per_word)
            )
            return coalesce(
                concat(left(word, F.length(word) - rule.cut), rule.added), word
            )

        rule = expr("struct(rule_no, length(ending) AS cut, replacement AS added)")
        entries = rules.groupBy(
            _lemma_lookup_key(col("tag"), is_whole, col("ending")).alias("word")
        ).agg(F.min(rule).alias("value"))
        lookup_keys = flatten(zip_with("_places", "_tags", build_keys))
        with_rules = self._lookup(entries).apply(reviews, lookup_keys, "_rules")
        return compute_once(with_rules, "words", transform("_places", lemmatize))


def _lemma_lookup_key(tag: Column, whole_word: Column | bool, suffix: Column) -> Column:
    return concat(tag, when(lit(whole_word), " =").otherwise(" -"), suffix)
