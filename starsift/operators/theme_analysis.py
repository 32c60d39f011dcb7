"""Analysis of stored themes: bank benchmarks, theme co-occurrence and example reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    rank,
    sort_array,
    struct,
    try_divide,
    when,
)

from starsift.functions.text import is_blank
from starsift.functions.themes import DRIVER, NEUTRAL, THEME_SEPARATOR, theme_set
from starsift.operators.insights import (
    classify_rating,
    mean_rating,
    aggregate_by_theme_string,
    sum_by_bank_name,
    summed_totals,
)
from starsift.operators.lookup import WordLookup
from starsift.operators.scaling import top_rows
from starsift.operators.sentiment import filter_scored
from starsift.sources.scratch import checkpoint, materialize


def bank_theme_benchmark(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Compare each bank's mean rating per theme with its peers and with its own other reviews.

    Both baselines subtract the bank's own contribution from a total, which avoids a self-join.
    """
    # Each review also counts under a null theme, which gives the bank's total in the same pass.
    themes = array_append(theme_set(col("identified_themes")), lit(None).cast("string"))
    totals = (
        aggregate_by_theme_string(reviews, "bank_id")
        .withColumn("theme", explode(themes))
        .groupBy("bank_id", "theme")
        .agg(*summed_totals())
    )
    bank_window = Window.partitionBy("bank_name")
    theme_window = Window.partitionBy("theme")

    def sum_other_reviews(name: str) -> Column:
        return F.max(when(col("theme").isNull(), col(name))).over(bank_window) - col(
            name
        )

    def sum_peers(name: str) -> Column:
        return F.sum(name).over(theme_window) - col(name)

    rest_avg = try_divide(
        sum_other_reviews("rating_sum"), sum_other_reviews("review_count")
    )
    return (
        sum_by_bank_name(totals, banks, "theme")
        .select("*", mean_rating(), rest_avg.alias("rest_avg_rating"))
        .filter("theme IS NOT NULL")
        .select(
            "bank_name",
            "theme",
            "review_count",
            "avg_rating",
            try_divide(sum_peers("rating_sum"), sum_peers("review_count")).alias(
                "peer_avg_rating"
            ),
            "rest_avg_rating",
            rank().over(theme_window.orderBy(desc("avg_rating"))).alias("bank_rank"),
        )
    )


def theme_baskets(reviews: DataFrame) -> DataFrame:
    """Return rating totals per distinct sorted set of ``themes``, including the empty set."""
    themes = sort_array(theme_set(col("identified_themes"))).alias("themes")
    return aggregate_by_theme_string(reviews).groupBy(themes).agg(*summed_totals())


def frequent_theme_sets(
    reviews: DataFrame, min_reviews: int = 5, max_size: int = 3
) -> DataFrame:
    """Find sets of two to ``max_size`` themes that co-occur in at least ``min_reviews`` reviews.

    Reviews with identical themes are aggregated first. Candidates are then extended one theme at a
    time, using only frequent sets and themes (Agrawal and Srikant, "Apriori", 1994).
    """
    baskets = checkpoint(theme_baskets(reviews))
    total = baskets.agg(F.sum("review_count")).first()[0]
    support_lookup = WordLookup(
        baskets.select(explode("themes").alias("word"), "review_count")
        .groupBy("word")
        .agg(F.sum("review_count").alias("review_count"))
        .filter(col("review_count") >= min_reviews)
        .withColumn("value", col("review_count") / lit(total))
    )
    candidates = support_lookup.apply(
        baskets,
        col("themes"),
        "later",
        each=lambda theme, support: struct(
            theme.alias("theme"), support.alias("share")
        ),
        then=lambda themes: F.filter(themes, lambda theme: theme["share"].isNotNull()),
    ).withColumns({"theme_set": lit(None).cast("string"), "expected": lit(total)})
    candidates = _extend_theme_sets(candidates)
    itemsets = None
    for size in range(2, max_size + 1):
        candidates = _extend_theme_sets(candidates)
        frequent = (
            candidates.groupBy("theme_set")
            .agg(*summed_totals(), F.max("expected").alias("expected"))
            .filter(col("review_count") >= min_reviews)
            .withColumn("set_size", lit(size))
        )
        itemsets = frequent if itemsets is None else itemsets.unionByName(frequent)
        candidates = candidates.join(
            frequent.select("theme_set"), "theme_set", "left_semi"
        )
    lift = (col("review_count") / col("expected")).alias("lift")
    return itemsets.select("theme_set", "set_size", "review_count", mean_rating(), lift)


def theme_example_reviews(reviews: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` distinct texts with the strongest sentiment per bank driver or pain point.

    Texts in different hash buckets are distinct, so the best scores of a few buckets bound the
    score needed to reach the top ``n``. Only reviews within that bound are shuffled.
    """
    keys = ["bank_id", "theme", "theme_type"]
    score = col("sentiment_score")
    candidates = (
        classify_rating(filter_scored(reviews))
        .filter((col("theme_type") != NEUTRAL) & ~is_blank("review_text"))
        .withColumn("theme", explode(theme_set(col("identified_themes"))))
        .withColumn(
            "mildness", when(col("theme_type") == DRIVER, -score).otherwise(score)
        )
    )
    bounds = (
        candidates.groupBy(*keys, pmod(F.hash("review_text"), lit(4 * n)))
        .agg(F.min("mildness").alias("mildness"))
        .groupBy(*keys)
        .agg(get(sort_array(collect_list("mildness")), n - 1).alias("bound"))
    )
    distinct_texts = (
        candidates.join(materialize(bounds, "quote-bounds"), keys)
        .filter("bound IS NULL OR mildness <= bound")
        .groupBy("review_text", *keys)
        .agg(F.min(struct("mildness", "review_id", score)).alias("best"))
        .select(*keys, "review_text", "best.*")
    )
    return top_rows(
        distinct_texts, keys, ["mildness", "review_id"], n, "example_rank"
    ).select(*keys, "example_rank", "review_id", "review_text", "sentiment_score")


def _extend_theme_sets(candidates: DataFrame) -> DataFrame:
    """Extend each basket's ``theme_set`` with each remaining theme in ``later``."""
    return candidates.select("*", posexplode("later").alias("place", "added")).select(
        concat_ws(THEME_SEPARATOR, "theme_set", "added.theme").alias("theme_set"),
        (col("expected") * col("added.share")).alias("expected"),
        F.slice("later", col("place") + 2, F.size("later")).alias("later"),
        "review_count",
        "rating_sum",
    )
