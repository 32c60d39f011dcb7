"""Lightweight review tone models, trained on the warehouse's sentiment labels or star ratings."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, when

from starsift.functions.numbers import to_truncated_int
from starsift.functions.sentiment import NEGATIVE, POSITIVE
from starsift.functions.text import is_blank, ngrams, words_and_symbols
from starsift.functions.themes import is_star_rating
from starsift.operators.records import as_text
from starsift.operators.scaling import compute_once
from starsift.schemas import single_row
from starsift.sources.scratch import scratch_path

NUM_FEATURES = 2**17


class ToneModel:
    """Logistic regression that scores a text from 0 to 1 using its unigrams, bigrams and emoji.

    Features are hashed, so the model size is independent of the corpus size and scoring needs no
    shuffle. The model also implements the sentiment backend interface.
    """

    def __init__(self, model: LogisticRegressionModel):
        self._model = model

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        text: str,
        tone: Column,
        features: int = NUM_FEATURES,
        iterations: int = 15,
        penalty: float = 1e-4,
    ) -> "ToneModel":
        """Fit on all reviews with non-blank text, using ``tone`` as a soft label from 0 to 1."""
        examples = reviews.filter(~is_blank(text)).select(text, tone.alias("tone"))
        # One neutral example keeps the fit well-defined when the data is empty or single-class.
        examples = examples.union(single_row(reviews.sparkSession, text="", tone=0.5))
        label_expr = (
            "stack(2, 1D, double(tone), 0D, double(1 - tone)) AS (label, weight)"
        )
        weighted = _featurize(examples, text, features).selectExpr(
            "_features", label_expr
        )
        estimator = LogisticRegression(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol="_probability",
            rawPredictionCol="",
            predictionCol="",
            maxIter=iterations,
            regParam=penalty,
            standardization=False,
        )
        # Save and reload to keep only the coefficients. The training summary references the
        # session, which Spark 4.1 cannot serialize once any job has observed metrics in it.
        path = scratch_path(reviews.sparkSession, "tone-model")
        estimator.fit(weighted.filter("weight > 0")).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "ToneModel":
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already exist."""
        self._model.save(path)

    def with_tone(self, reviews: DataFrame, text: str, output_col: str) -> DataFrame:
        """Add the predicted tone as ``output_col``; null for blank text."""
        scored = self._model.transform(
            _featurize(reviews, text, self._model.numFeatures)
        )
        tone = when(~is_blank(text), vector_to_array("_probability")[1])
        return scored.withColumn(output_col, tone).drop("_features", "_probability")

    def with_sentiment(self, reviews: DataFrame, text: str) -> DataFrame:
        label = when(col("sentiment_score") >= 0.5, POSITIVE).otherwise(NEGATIVE)
        return self.with_tone(reviews, text, "sentiment_score").withColumn(
            "sentiment_label", label
        )


def fit_sentiment_model(
    reviews: DataFrame, text: str = "review_text", **options
) -> ToneModel:
    """Distill an earlier, more expensive sentiment model by training on its labels."""
    label = col("sentiment_label")
    labelled = reviews.filter(label.isin(POSITIVE, NEGATIVE))
    return ToneModel.fit(labelled, text, (label == POSITIVE).cast("double"), **options)


def fit_rating_model(
    reviews: DataFrame, text: str = "review_text", **options
) -> ToneModel:
    """Fit a model on star ratings, scaled from 1-5 stars to a tone of 0-1."""
    rating = col("rating")
    return ToneModel.fit(
        reviews.filter(is_star_rating(rating)), text, (rating - 1) / 4, **options
    )


def fill_missing_ratings(
    reviews: DataFrame, model: ToneModel, text: str = "review"
) -> DataFrame:
    """Add ``given_rating`` (if 1 to 5) and ``predicted_rating``, coalesced as ``filled_rating``."""
    rated = compute_once(reviews, "given_rating", to_truncated_int(as_text("rating")))
    given_rating = col("given_rating")
    return (
        model.with_tone(rated, text, "predicted_rating")
        .withColumn("given_rating", when(is_star_rating(given_rating), given_rating))
        .withColumn("predicted_rating", 1 + 4 * col("predicted_rating"))
        .withColumn(
            "filled_rating", coalesce(given_rating.cast("double"), "predicted_rating")
        )
    )


def _featurize(reviews: DataFrame, text: str, features: int) -> DataFrame:
    tokens = col("_tokens")
    terms = compute_once(reviews, "_tokens", words_and_symbols(text))
    terms = terms.withColumn("_terms", concat(tokens, ngrams(tokens, 2)))
    hasher = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=features, binary=True
    )
    return hasher.transform(terms).drop("_tokens", "_terms")
