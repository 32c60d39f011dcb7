"""Document quality classifier, co-trained on a few labels and many unlabelled documents.

Two logistic regressions use separate feature views. The *content* view uses word features. The
*metadata* view uses only metadata columns (source, language) and text statistics: size, line
length, compressibility and the ratios of uppercase letters, digits and symbols. In each co-training
round, each view pseudo-labels its most confident documents for the other view to train on (Blum and
Mitchell, 1998). Finally, both are calibrated on held-out labels and their log odds are combined.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, concat_ws, floor, lit, struct

from starsift.llm import learning
from starsift.llm.learning import Features
from starsift.llm.texts import (
    counts_to_offsets,
    hash_prefixes,
    sliced_udf,
    to_utf8,
    with_struct_fields,
    hash_words,
)
from starsift.sources.scratch import materialize

VIEWS = ("content", "metadata")

_HOLDOUT_INTERVAL = 4
_HALF_EVIDENCE_BYTES = 200
_BINS_PER_METRIC = 20
_REPEATED_WORD_FEATURE = 1 << 20
_BYTE_CLASSES = np.array(
    [
        [b < 128 and predicate(chr(b)) for b in range(256)]
        for predicate in (
            "\n".__eq__,
            str.isspace,
            str.isupper,
            str.isdigit,
            lambda char: not (char.isalnum() or char.isspace() or char in ".,'"),
        )
    ],
    float,
)


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression for one view, with the slope and intercept that calibrate it."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    pseudo_labels: int = 0

    def log_odds(self, features: Sequence[Features]) -> np.ndarray:
        """Return the log odds that each document is high quality."""
        return (
            self.slope * learning.compute_margins(self.weights, features)[:, 0]
            + self.intercept
        )


@dataclass(frozen=True)
class QualityModel:
    """Classifiers keyed by view name, and the prior log odds that each already includes."""

    views: dict[str, ViewClassifier]
    prior: float
    metadata_cols: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 4000,
    exchanges: int = 3,
    labels_per_exchange: int = 400,
    min_confidence: float = 0.9,
    seed: int = 0,
    metadata_cols: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Co-train both views, starting from at most ``max_labelled`` labelled documents.

    ``labels`` maps document ids to 1 (good) or 0 (bad). A quarter of the sample is held out for
    calibration. ``exchanges`` is the number of co-training rounds, and each document outside the
    sample is a candidate in exactly one. Per round, each view emits at most ``labels_per_exchange``
    pseudo-labels with confidence of at least ``min_confidence``, split by the sample's class ratio.

    Null labels, null ids and blank texts are ignored. If a document has several labels, the lowest
    is used. If either class has fewer than two examples, the model scores every non-blank text 0.5.
    """
    metadata_cols = tuple(metadata_cols)
    pages = docs.select(
        col(id_col).alias("doc_id"), _page_struct(text_col, metadata_cols).alias("page")
    )
    valid_labels = labels.select(
        col(id_col).alias("doc_id"), col(label_col).cast("boolean").alias("good")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    sample = learning.bounded_sample(
        valid_labels, "doc_id", max_labelled, seed
    ).toArrow()
    labelled = _collect_features(pages, sample)

    is_good = labelled["good"].to_numpy()
    if min(is_good.sum(), (~is_good).sum()) < 2:
        untrained = ViewClassifier(learning.fit_logistic([], np.empty((0, 1)), seed))
        return QualityModel(dict.fromkeys(VIEWS, untrained), 0.0, metadata_cols)
    rank_in_class = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
    is_held_out = rank_in_class % _HOLDOUT_INTERVAL == 2
    train_sets = dict.fromkeys(VIEWS, labelled.filter(~is_held_out))
    views = {name: _fit_view(train_sets[name], name, seed) for name in VIEWS}

    sample_df = broadcast(docs.sparkSession.createDataFrame(sample))
    unlabelled = pages.join(sample_df, "doc_id", "left_anti")
    for round_idx in range(exchanges):
        candidates = unlabelled.filter(
            floor(learning.lot(seed + 1, "doc_id") * exchanges) == round_idx
        )
        pseudo_labels = _select_confident_labels(
            candidates, views, labels_per_exchange, is_good.mean(), min_confidence
        )
        pseudo_labelled = _collect_features(pages, pseudo_labels)
        for name in VIEWS:
            from_other_view = pseudo_labelled.filter(
                pc.field("teacher") != name
            ).drop_columns("teacher")
            train_sets[name] = pa.concat_tables(
                [train_sets[name], from_other_view], promote_options="default"
            )
            views[name] = _fit_view(train_sets[name], name, seed)

    held_out = labelled.filter(is_held_out)
    num_true_labels = int((~is_held_out).sum())
    for name, view in views.items():
        log_odds = view.log_odds(learning.features_from_arrow(held_out[name]))
        slope, intercept = fit_platt_scaling(log_odds, is_good[is_held_out])
        num_pseudo_labels = len(train_sets[name]) - num_true_labels
        views[name] = replace(
            view, slope=slope, intercept=intercept, pseudo_labels=num_pseudo_labels
        )
    return QualityModel(
        views, math.log(is_good.sum() / (~is_good).sum()), metadata_cols
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of high quality), ``keep`` and a score for each view.

    ``keep`` is true when the score is at least ``threshold``. Texts are not truncated, and null or
    blank texts score 0. Null metadata is its own category. No rows are dropped, and existing
    ``score``, ``keep``, ``content_score`` or ``metadata_score`` columns are overwritten.
    """
    score_cols = ["score", *(f"{name}_score" for name in VIEWS)]
    scored = with_struct_fields(
        docs,
        _scoring_udf(model)(_page_struct(text_col, model.metadata_cols)),
        score_cols,
    )
    return scored.withColumn("keep", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``keep``, preserving the input schema."""
    return docs.filter(
        _scoring_udf(model)(_page_struct(text_col, model.metadata_cols))["score"]
        >= threshold
    )


def fit_platt_scaling(
    log_odds: np.ndarray, is_good: np.ndarray, steps: int = 500
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate a classifier's log odds (Platt, 1999).

    Targets are smoothed away from 0 and 1 so that separable data still gives a finite slope.
    """
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    inputs = np.column_stack([log_odds, np.ones(len(is_good))])
    # Use an upper bound on the Hessian so that no step can increase the loss.
    update_matrix = np.linalg.pinv(inputs.T @ inputs / 4) @ inputs.T
    coefs = np.zeros(2)
    for _ in range(steps):
        coefs -= update_matrix @ (learning.sigmoid(inputs @ coefs) - targets)
    return float(coefs[0]), float(coefs[1])


def extract_content_features(texts: Sequence[bytes]) -> list[Features]:
    """Hash each text's words, two-byte suffixes and consecutive word repeats into features.

    A word's hash covers its first eight bytes, its last two bytes and its length.
    """
    joined = b" %b%b" % (b" ".join(texts), b" " * 8)
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    suffixes = data[stops - 2].astype(np.uint32) << 8 | data[stops - 1]
    prefix_hashes = (hash_prefixes(joined, starts, stops - starts) >> 32).astype(
        np.uint32
    )
    word_hashes = prefix_hashes + (suffixes << 8) + (stops - starts).astype(np.uint32)

    word_offsets = np.searchsorted(
        starts, counts_to_offsets([len(text) + 1 for text in texts])
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    repeat_rows = rows[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
    ]
    repeat_features = np.full(len(repeat_rows), _REPEATED_WORD_FEATURE, np.uint32)
    feature_ids = np.concatenate([word_hashes, suffixes, repeat_features])
    return learning.hash_features_batch(
        np.concatenate([rows, rows, repeat_rows]), feature_ids, len(texts)
    )


def extract_metadata_features(
    texts: Sequence[bytes], metadata: Sequence[list[bytes]]
) -> list[Features]:
    """Hash each page's metadata entries and cumulatively binned text statistics into features."""
    sizes = np.array([len(text) for text in texts]).clip(1)
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    newlines, spaces, uppercase, digits, symbols = _BYTE_CLASSES @ np.transpose(
        byte_counts
    )
    compress = pa.Codec("lz4_raw").compress
    metrics = np.column_stack(
        [
            np.log2(sizes) / 24,
            np.log2(sizes / (newlines + 1)) / 16,
            sizes / (spaces + 1) / 16,
            1 - np.array([compress(text).size for text in texts]) / sizes,
            uppercase / sizes,
            np.sqrt(digits / sizes),
            np.sqrt(symbols / sizes),
        ]
    )
    bin_edges = np.arange(1, _BINS_PER_METRIC + 1) / _BINS_PER_METRIC
    rows, bin_ids = np.nonzero(
        (metrics[:, :, None] >= bin_edges).reshape(len(texts), -1)
    )
    entry_hashes = hash_words([entry for entries in metadata for entry in entries])
    rows = np.concatenate(
        [rows, np.repeat(np.arange(len(texts)), list(map(len, metadata)))]
    )
    return learning.hash_features_batch(
        rows, np.concatenate([bin_ids, entry_hashes.view(np.int64)]), len(texts)
    )


def _page_struct(text_col: str, metadata_cols: Sequence[str]) -> Column:
    entries = (
        concat_ws("=", lit(name), col(name).cast("string")) for name in metadata_cols
    )
    metadata = array(*entries).cast("array<binary>")
    return struct(to_utf8(text_col).alias("text"), metadata.alias("catalogue"))


def _page_udf(
    compute_fields: Callable[[dict[str, list[Features]], np.ndarray], dict],
    return_type: str,
) -> Callable[[Column], Column]:
    """Build a UDF that calls ``compute_fields`` on per-view features and stripped text sizes."""

    def process_batch(pages: pa.StructArray) -> pa.StructArray:
        texts, metadata = (field.to_pylist() for field in pages.flatten())
        features = {
            "content": extract_content_features(texts),
            "metadata": extract_metadata_features(texts, metadata),
        }
        fields = compute_fields(
            features, np.array([len(text.strip()) for text in texts])
        )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return sliced_udf(
        process_batch, return_type, lambda pages: pc.binary_length(pages.field("text"))
    )


def _scoring_udf(model: QualityModel) -> Callable[[Column], Column]:
    def compute_scores(features: dict[str, list[Features]], sizes: np.ndarray) -> dict:
        log_odds = {
            f"{name}_score": model.views[name].log_odds(features[name])
            for name in VIEWS
        }
        # Combine the views with Bayes' rule, assuming independence given the class. The features
        # are ratios, which are noisy for short texts, so shrink those scores toward the prior.
        evidence = sum(
            view_log_odds - model.prior for view_log_odds in log_odds.values()
        )
        log_odds["score"] = model.prior + evidence * sizes / (
            sizes + _HALF_EVIDENCE_BYTES
        )
        return {
            name: learning.sigmoid(values) * (sizes > 0)
            for name, values in log_odds.items()
        }

    return _page_udf(
        compute_scores, "content_score double, metadata_score double, score double"
    )


def _collect_features(pages: DataFrame, labels: pa.Table) -> pa.Table:
    """Collect both views' features for a bounded table of labels, in deterministic order."""

    def serialize_features(
        features: dict[str, list[Features]], sizes: np.ndarray
    ) -> dict:
        serialized = {
            name: learning.features_to_arrow(features[name]) for name in VIEWS
        }
        return {**serialized, "has_words": sizes > 0}

    schema = (
        "".join(f"{name} {learning.FEATURES_TYPE}, " for name in VIEWS)
        + "has_words boolean"
    )
    spark = pages.sparkSession
    return (
        pages.join(broadcast(spark.createDataFrame(labels)), "doc_id")
        .groupBy(*labels.column_names)
        .agg(F.min("page").alias("page"))
        .withColumn("page", _page_udf(serialize_features, schema)(col("page")))
        .filter("page.has_words")
        .select(*labels.column_names, *(f"page.{name}" for name in VIEWS))
        .toArrow()
        .sort_by([(name, "ascending") for name in labels.column_names])
    )


def _fit_view(train_set: pa.Table, view_name: str, seed: int) -> ViewClassifier:
    features = learning.features_from_arrow(train_set[view_name])
    return ViewClassifier(
        learning.fit_logistic(features, train_set["good"].to_numpy()[:, None], seed)
    )


def _select_confident_labels(
    candidates: DataFrame,
    views: dict[str, ViewClassifier],
    max_labels: int,
    good_ratio: float,
    min_confidence: float,
) -> pa.Table:
    """Return each view's most confident pseudo-labels as ``doc_id``, ``good`` and ``teacher``."""
    scores = _scoring_udf(QualityModel(views, 0.0, ()))(col("page")).alias("scores")
    scored = materialize(candidates.select("doc_id", scores), "view-scores")

    def select_most_confident(teacher: str, is_good: bool) -> DataFrame:
        prob = col(f"scores.{teacher}_score")
        confidence, class_ratio = (
            (prob, good_ratio) if is_good else (1 - prob, 1 - good_ratio)
        )
        return (
            scored.filter((confidence >= min_confidence) & (prob > 0))
            .orderBy(confidence.desc(), "doc_id")
            .limit(int(class_ratio * max_labels))
            .select("doc_id", lit(is_good).alias("good"), lit(teacher).alias("teacher"))
        )

    label_dfs = (
        select_most_confident(teacher, is_good)
        for teacher in VIEWS
        for is_good in (False, True)
    )
    return reduce(DataFrame.union, label_dfs).toArrow()
