"""A theme classifier trained on tagged reviews, as an alternative to hand-written keyword rules.

The model is a decision list (Yarowsky, 1994): a table of the words and phrases that predict a theme
with high precision. One counting pass trains all themes, and the table can be read and hand-edited.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    lit,
    size,
    sort_array,
)

from starsift.functions.text import is_blank, ngrams, tokenize
from starsift.functions.themes import NO_THEME, PLACEHOLDERS, theme_set
from starsift.operators.lookup import WordLookup
from starsift.operators.scaling import compute_once
from starsift.operators.terms import CORPUS_SIZE_TERM, explode_terms
from starsift.sources.scratch import checkpoint


def learn_theme_cues(
    reviews: DataFrame,
    text: str = "review_text",
    min_theme_percent: float = 1,
    min_precision: float = 0.6,
    smoothing: int = 5,
) -> DataFrame:
    """Return ``term``, ``theme`` and ``precision``, the share of the term's reviews with the theme.

    Only themes found in at least ``min_theme_percent`` of the tagged reviews are learned.
    ``smoothing`` is a pseudocount of negative examples added to every term, so that a rare term
    cannot become a cue by chance.
    """
    tagged = (
        compute_once(reviews, "tags", theme_set(col("identified_themes"), PLACEHOLDERS))
        .filter((size("tags") > 0) & ~is_blank(text))
        .withColumn("tags", array_union("tags", array(lit(NO_THEME))))
    )
    # Every review now has the fallback tag, so its count is the term's document frequency.
    doc_freq = F.max("tagged").over(Window.partitionBy("term"))
    is_total = col("term") == CORPUS_SIZE_TERM
    counts = checkpoint(
        compute_once(tagged, "words", tokenize(text))
        .transform(explode_terms, "tags", max_length=2)
        .filter("is_first")
        .select("term", explode("tags").alias("theme"))
        .groupBy("term", "theme")
        .agg(count("*").alias("tagged"))
        .withColumn("holders", doc_freq)
        .withColumn("precision", col("tagged") / (col("holders") + smoothing))
        .filter(
            (col("theme") != NO_THEME)
            & (is_total | (col("precision") >= min_precision))
        )
    )
    is_common = col("tagged") * 100 >= col("holders") * min_theme_percent
    common_themes = counts.filter(is_total & is_common).select("theme")
    cues = counts.filter(~is_total).join(common_themes, "theme", "left_semi")
    return cues.select("term", "theme", "precision")


def predict_themes(
    records: DataFrame, cues: DataFrame, text: str = "review"
) -> DataFrame:
    """Add ``predicted_themes``: the sorted themes that have a cue in the text."""
    themes = cues.groupBy(col("term").alias("word")).agg(
        collect_set("theme").alias("value")
    )
    tagged = WordLookup(themes).apply(
        compute_once(records, "_tokens", tokenize(text)),
        _terms(),
        "predicted_themes",
        then=lambda matches: sort_array(
            array_distinct(flatten(array_compact(matches)))
        ),
    )
    return tagged.drop("_tokens")


def _terms() -> Column:
    return array_distinct(concat("_tokens", ngrams(col("_tokens"), 2)))
