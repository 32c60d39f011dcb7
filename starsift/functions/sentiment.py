"""Sentiment labels and the polarity scale from 0 (negative) to 1 (positive)."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

# Sentiment labels. UNCERTAIN means no prediction for a row; FAILED means the model did not load.
POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
UNCERTAIN = "UNCERTAIN"
FAILED = "FAILED"

# Sentinel score used when there is no prediction.
FALLBACK_SCORE = 0.5

# Placeholder that legacy loads wrote to string columns instead of null.
NAN_TEXT = "nan"


def polarity(label: Column, confidence: Column) -> Column:
    """Convert a predicted label and its confidence to a polarity score."""
    return when(label == NEGATIVE, 1 - confidence).otherwise(confidence)


def is_answer(score: Column) -> Column:
    """Check that a score is a valid prediction: not null, NaN or the fallback score."""
    return score.isNotNull() & ~isnan(score) & (score != FALLBACK_SCORE)


def is_labelled(label: Column) -> Column:
    """Check whether a model processed the review. True for ``UNCERTAIN``, false for ``FAILED``."""
    return label.isNotNull() & ~label.isin(NAN_TEXT, FAILED)
