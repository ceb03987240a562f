"""A quality classifier trained on trusted documents and the unlabelled corpus, with no negative labels.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017), with the positive class prior estimated as in Garg et al., "Mixture
Proportion Estimation and PU Learning" (2021).

Each feature measures how far a signal falls below or above its inlier range. Spark groups the
corpus into at most 3 ** 10 cells by which signals are outliers, and the risk is computed from
per-cell counts and mean features. This lets every document contribute in a single pass.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    percentile,
    when,
    xxhash64,
)

from tillstar.llm.documents import is_sampled
from tillstar.llm.quality_signals import SIGNALS, with_signals, word_weights
from tillstar.storage.scratch import materialize

_PERCENTILES = [0.01, 0.25, 0.75, 0.99]
_IQR_MULTIPLIER = 3
_MIN_SPREAD = 0.1

# Probability that the class prior estimate falls outside its error bounds.
_PRIOR_RISK = 0.1

_TRAINING_STEPS = 3000
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class InlierRange:
    """The typical range of a signal. `far` is the scale used to normalise distances from that range."""

    low: float
    high: float
    far: float

    def departures(self, signal: Column) -> list[Column]:
        """Return the normalised distances of `signal` below and above the range, each clipped to [0, 1]."""
        distances = (self.low - signal, signal - self.high)
        return [
            least(greatest(distance / self.far, lit(0.0)), lit(1.0))
            for distance in distances
        ]


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted classifier, with the materialized `signals` of its corpus and the estimated class `prior`."""

    signals: DataFrame
    word_weights: np.ndarray
    ranges: tuple[InlierRange, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = 0.0
    prior: float = 0.5

    def corpus_scores(self) -> DataFrame:
        """Return `doc_id` and `score` for each row of the training corpus without rereading its text."""
        return self.signals.select("doc_id", self._probability().alias("score"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `signals` and a quality `score` from 0 (lowest) to 1 (highest) to `docs`.

        Null text is treated as empty, and identical texts get the same score. Null and duplicate ids
        are allowed, other columns are preserved, and empty input returns an empty DataFrame.
        """
        return with_signals(docs, self.word_weights).withColumn(
            "score", self._probability()
        )

    def _probability(self) -> Column:
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _build_features(self.ranges))
        )
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_trusted: int = 10_000
) -> QualityModel:
    """Fit a model using all of `docs` as unlabelled data and the `trusted` subset as positives.

    `trusted` needs a `doc_id` column; null, duplicate and unmatched ids are ignored. At most `max_trusted`
    trusted documents are used, sampled by a hash of the id. If there are none, every text scores 0.5.
    """
    doc_id = col("doc_id").cast("long")
    matched = trusted.select(doc_id).intersect(docs.select(doc_id)).dropna()
    sample = (
        matched.where(is_sampled(matched.count(), max_trusted))
        .orderBy(xxhash64("doc_id"))
        .limit(max_trusted)
    )
    labels = broadcast(
        docs.sparkSession.createDataFrame(sample.toArrow()).withColumn(
            "is_trusted", lit(True)
        )
    )
    texts = (
        docs.select("doc_id", "text")
        .join(labels, "doc_id", "left")
        .fillna({"is_trusted": False})
    )

    vocab_weights = word_weights(texts)
    signals_df = materialize(with_signals(texts, vocab_weights).drop("text"), "signals")
    ranges = _fit_inlier_ranges(signals_df)
    if not ranges:
        return QualityModel(signals_df, vocab_weights)
    positive = _Cells.of(signals_df.where("is_trusted"), ranges)
    unlabelled = _Cells.of(signals_df, ranges)
    prior = _estimate_prior(positive, unlabelled)
    bias, *weights = minimise_pu_risk(
        positive.points, positive.shares, unlabelled.points, unlabelled.shares, prior
    )
    return QualityModel(signals_df, vocab_weights, ranges, tuple(weights), bias, prior)


def minimise_pu_risk(
    positive: np.ndarray,
    positive_freqs: np.ndarray,
    unlabelled: np.ndarray,
    unlabelled_freqs: np.ndarray,
    prior: float,
) -> list[float]:
    """Fit linear weights that minimise the non-negative PU risk under the sigmoid loss.

    The negative-class risk is estimated as the unlabelled risk minus the contribution of the positives.
    An estimate below zero indicates overfitting, so that step uses gradient ascent instead.
    """

    def mean_score_and_gradient(
        features: np.ndarray, freqs: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = (1 + np.tanh(features @ weights / 2)) / 2
        return freqs @ scores, (freqs * scores * (1 - scores)) @ features

    weights = np.zeros(positive.shape[1])
    for step in range(1, _TRAINING_STEPS + 1):
        positive_score, positive_grad = mean_score_and_gradient(
            positive, positive_freqs
        )
        unlabelled_score, unlabelled_grad = mean_score_and_gradient(
            unlabelled, unlabelled_freqs
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        grad = (
            negative_grad - prior * positive_grad
            if unlabelled_score >= prior * positive_score
            else -negative_grad
        )
        grad += _WEIGHT_DECAY * weights
        weights -= _LEARNING_RATE / math.sqrt(step) * grad / (np.linalg.norm(grad) or 1)
    return weights.tolist()


@dataclass(frozen=True)
class _Cells:
    """Per-cell document counts and mean feature vectors. Each vector starts with a 1 for the bias term."""

    counts: dict[int, int]
    points: np.ndarray

    @classmethod
    def of(cls, signals_df: DataFrame, ranges: tuple[InlierRange, ...]) -> "_Cells":
        features = _build_features(ranges)
        cell_id = sum(
            when(feature > 0.5, 1 << bit).otherwise(0)
            for bit, feature in enumerate(features)
        )
        rows = sorted(
            signals_df.groupBy(cell_id).agg(count("*"), *map(avg, features)).collect()
        )
        return cls(
            {row[0]: row[1] for row in rows},
            np.array([(1, *row[2:]) for row in rows]).round(6),
        )

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    @property
    def shares(self) -> np.ndarray:
        return np.array(list(self.counts.values())) / self.size


def _fit_inlier_ranges(signals_df: DataFrame) -> tuple[InlierRange, ...]:
    """Fit per-signal ranges that cover nearly all trusted documents and exclude corpus outliers.

    Return an empty tuple if there are no trusted documents. Signals are rounded, so exact
    percentiles only need to count a few thousand distinct values.
    """
    signals = [col("signals")[index] for index in range(len(SIGNALS))]
    paired_cols = (
        value
        for signal in signals
        for value in (when(col("is_trusted"), signal), signal)
    )
    percentiles = signals_df.agg(
        *(percentile(value, _PERCENTILES) for value in paired_cols)
    ).first()
    if not percentiles[0]:
        return ()
    ranges = []
    for (low, *trusted_quartiles, high), (_, corpus_q1, corpus_q3, _) in zip(
        percentiles[::2], percentiles[1::2]
    ):
        margin = _IQR_MULTIPLIER * max(corpus_q3 - corpus_q1, _MIN_SPREAD)
        spread = max(
            min(trusted_quartiles[1] - trusted_quartiles[0], corpus_q3 - corpus_q1),
            _MIN_SPREAD,
        )
        ranges.append(
            InlierRange(
                max(low, corpus_q1 - margin), min(high, corpus_q3 + margin), 2 * spread
            )
        )
    return tuple(ranges)


def _build_features(ranges: tuple[InlierRange, ...]) -> list[Column]:
    signals = (col("signals")[index] for index in range(len(SIGNALS)))
    return [
        feature
        for inlier_range, signal in zip(ranges, signals)
        for feature in inlier_range.departures(signal)
    ]


def _estimate_prior(positive: _Cells, unlabelled: _Cells) -> float:
    """Estimate the class prior as the unlabelled-to-positive frequency ratio in the top positive cells.

    The ratio equals the prior if those cells contain no negatives, and overestimates it otherwise.
    The set of cells with the lowest upper confidence bound is used.
    """
    ranked_cells = sorted(
        positive.counts, key=lambda cell: (-positive.counts[cell], cell)
    )
    positive_cdf = (
        np.cumsum([positive.counts[cell] for cell in ranked_cells]) / positive.size
    )
    unlabelled_cdf = (
        np.cumsum([unlabelled.counts.get(cell, 0) for cell in ranked_cells])
        / unlabelled.size
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _PRIOR_RISK) / (2 * cells.size))
        for cells in (positive, unlabelled)
    )
    best_index = np.argmin((unlabelled_cdf + error_bound) / positive_cdf)
    return min(float(unlabelled_cdf[best_index] / positive_cdf[best_index]), 1.0)
