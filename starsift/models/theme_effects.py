"""Estimate each theme's effect on the star rating, controlling for the other themes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)

from starsift.functions.literals import nested_literal
from starsift.functions.themes import is_star_rating
from starsift.operators.lookup import WordLookup
from starsift.operators.theme_analysis import theme_baskets
from starsift.sources.scratch import checkpoint

# The intercept is fitted as a theme that every review has. No real theme has this name.
_INTERCEPT = ""
_MAX_DIRECT_SOLVE_THEMES = 500
_TOLERANCE = 1e-13


def theme_rating_regression(
    reviews: DataFrame,
    penalty: float = 1.0,
    direct_themes: int = _MAX_DIRECT_SOLVE_THEMES,
    max_steps: int = 1000,
) -> DataFrame:
    """Fit a ridge regression of ratings on themes; return each ``effect`` and the ``intercept``.

    ``penalty`` is the L2 regularization strength on the effects. Reviews with the same themes are
    aggregated first. For up to ``direct_themes`` themes, the normal equations are accumulated per
    partition and solved directly. Larger systems use a distributed conjugate gradient solver,
    which raises if it does not converge within ``max_steps``.
    """
    baskets = theme_baskets(reviews.filter(is_star_rating(col("rating"))))
    baskets = checkpoint(
        baskets.withColumn("themes", array_append("themes", _INTERCEPT))
    )
    is_intercept = col("theme") == _INTERCEPT
    themes = checkpoint(
        baskets.select(explode("themes").alias("theme"), "review_count", "rating_sum")
        .groupBy("theme")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .withColumn("penalty", when(is_intercept, 0.0).otherwise(penalty))
    )
    rows = themes.limit(direct_themes + 1).collect()
    if len(rows) <= direct_themes:
        names = nested_literal([row.theme for row in rows], "array<string>")
        effects = map_from_arrays(
            names, nested_literal(_solve_directly(baskets, rows), "array<double>")
        )
        solution = themes.withColumn("effect", effects[col("theme")])
    else:
        solution = _solve_iteratively(baskets, themes, max_steps)
    intercept = (
        solution.filter(is_intercept).agg(F.max("effect")).scalar().alias("intercept")
    )
    return solution.filter(~is_intercept).select(
        "theme", "review_count", "effect", intercept
    )


def _solve_directly(baskets: DataFrame, themes: list[Row]) -> list[float]:
    theme_index = {row.theme: i for i, row in enumerate(themes)}

    def compute_partial_gram_matrix(batches):
        gram_matrix = np.zeros((len(theme_index), len(theme_index)))
        for batch in batches:
            design_matrix = np.zeros((len(batch), len(theme_index)))
            columns = [
                theme_index[theme] for theme in batch["themes"].flatten().to_pylist()
            ]
            design_matrix[
                batch["themes"].value_parent_indices().to_numpy(), columns
            ] = 1
            gram_matrix += (
                design_matrix.T * batch["review_count"].to_numpy()
            ) @ design_matrix
        cells = np.flatnonzero(gram_matrix)
        yield pa.record_batch({"cell": cells, "reviews": gram_matrix.flat[cells]})

    cells = (
        baskets.mapInArrow(compute_partial_gram_matrix, "cell bigint, reviews double")
        .groupBy("cell")
        .sum("reviews")
    )
    normal_matrix = np.diag([row.penalty for row in themes])
    for cell, review_count in cells.collect():
        normal_matrix.flat[cell] += review_count
    return np.linalg.solve(normal_matrix, [row.rating_sum for row in themes]).tolist()


def _solve_iteratively(
    baskets: DataFrame, themes: DataFrame, max_steps: int
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients (Hestenes and Stiefel, 1952)."""
    preconditioned = col("residual") / (col("review_count") + col("penalty"))
    norm_sq_expr = F.sum(col("residual") * preconditioned)
    state = themes.withColumns(
        {"effect": lit(0.0), "residual": col("rating_sum") * 1.0}
    )
    state = state.withColumn("direction", preconditioned)
    norm_sq = state.agg(norm_sq_expr).first()[0]
    threshold = norm_sq * _TOLERANCE**2
    for _ in range(max_steps):
        if norm_sq <= threshold:
            return state
        state = checkpoint(_with_matrix_vector_product(state, baskets))
        step_size = (
            norm_sq / state.agg(F.sum(col("direction") * col("image"))).first()[0]
        )
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("image"),
            }
        ).drop("image")
        prev_norm_sq = norm_sq
        norm_sq = state.agg(norm_sq_expr).first()[0]
        state = state.withColumn(
            "direction", preconditioned + norm_sq / prev_norm_sq * col("direction")
        )
    raise RuntimeError(f"the theme effects did not converge in {max_steps} steps")


def _with_matrix_vector_product(state: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``image``: the normal matrix times ``direction``, without materializing the matrix."""
    predicted = WordLookup(
        state.selectExpr("theme AS word", "direction AS value")
    ).apply(
        baskets,
        col("themes"),
        "predicted",
        then=lambda values: aggregate(values, lit(0.0), lambda acc, x: acc + x),
    )
    products = (
        predicted.select(explode("themes").alias("theme"), "predicted", "review_count")
        .groupBy("theme")
        .agg(F.sum(col("predicted") * col("review_count")).alias("image"))
    )
    regularized_product = col("image") + col("penalty") * col("direction")
    return state.join(products, "theme").withColumn("image", regularized_product)
