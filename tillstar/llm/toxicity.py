"""A toxicity classifier based on compression distance.

Each window of a text is compressed with two dictionaries, one of toxic text and one of non-toxic text.
Windows that compress better with the toxic dictionary are flagged at two calibrated thresholds, one
high and one low, and logistic regression maps the flagged counts and proportions to a score. Because
compression works on spelling, it also flags inflections and misspellings of toxic words, with
occasional false positives on similarly spelled words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    length,
    lit,
    when,
    xxhash64,
)

from tillstar.llm.documents import is_sampled
from tillstar.llm.toxicity_dictionaries import (
    CompressionScorer,
    Windows,
    train_dictionaries,
)
from tillstar.llm.words import iter_text_batches
from tillstar.operators.literals import literal_rows

_THRESHOLDS = range(12, 0, -1)
_FOLDS = 4
_NEWTON_STEPS = 30
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: two compression dictionaries, compression gain thresholds in bytes, and regression weights."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    thresholds: tuple[int, ...]
    weights: tuple[float, ...]

    def probability(self, text: Column) -> Column:
        """Return the toxicity score of the full text, from 0 to 1."""

        @arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = CompressionScorer(self.toxic, self.ordinary)
            for texts in batches:
                scores = np.empty(len(texts))
                for rows, text_batch in iter_text_batches(texts):
                    totals, *flagged = scorer.window_counts(
                        Windows.of(text_batch, self.window_words), self.thresholds
                    )
                    scores[rows] = _sigmoid(
                        _build_features(totals, flagged) @ self.weights
                    )
                yield pa.array(scores)

        return predict(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column without a shuffle.

        Null or empty text scores the same as any text with no flagged windows, and identical texts
        get identical scores. Ids may be null or duplicated, other columns pass through, and empty
        input gives empty output.
        """
        return docs.withColumn("score", self.probability(col("text")))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = 1,
    max_examples: int = 4000,
    max_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Full texts are sampled by a hash of the id, up to about `max_examples` texts and at most
    `max_bytes` per class, and at most 2 * `max_examples` texts overall. Wider windows capture phrases
    but need many more examples. The thresholds and regression weights are calibrated out of fold,
    on examples held out from dictionary training.

    Null labels and null or unknown ids are ignored, and an id with conflicting labels is treated as
    toxic. If only one class has examples, all texts score close to its label; with no examples,
    they score 0.5.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts, is_toxic = _collect_training_examples(docs, labels, max_examples, max_bytes)
    windows, folds, counts = (
        Windows.of(texts, window_words),
        np.arange(len(texts)) % _FOLDS,
        0,
    )
    for fold in range(_FOLDS):
        scorer = CompressionScorer(
            *train_dictionaries(windows.within(folds != fold), is_toxic)
        )
        counts += scorer.window_counts(windows.within(folds == fold), _THRESHOLDS)
    flagged = dict(zip(_THRESHOLDS, counts[1:]))
    fits = {
        pair: _fit_logistic_regression(
            _build_features(counts[0], [flagged[threshold] for threshold in pair]),
            is_toxic,
        )
        for pair in combinations(_THRESHOLDS, 2)
    }
    best_pair = min(fits, key=lambda pair: fits[pair][0])
    return ToxicityModel(
        *train_dictionaries(windows, is_toxic),
        window_words,
        best_pair,
        fits[best_pair][1]
    )


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[Sequence[bytes], np.ndarray]:
    """Collect distinct labelled texts. Sampling runs on size metadata first, so only selected texts are transferred."""
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    text = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64(text).alias("variant"), text.alias("text")
    )
    metadata = texts.select("doc_id", "variant", length("text").alias("size")).join(
        doc_labels, "doc_id"
    )
    num_pos, num_neg = metadata.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    in_sample = when(col("toxic"), is_sampled(num_pos, max_examples)).otherwise(
        is_sampled(num_neg, max_examples)
    )
    selected = {}
    remaining_bytes = {True: max_bytes, False: max_bytes}
    for row in (
        metadata.where(in_sample)
        .orderBy(xxhash64("doc_id"), "variant")
        .limit(2 * max_examples)
        .collect()
    ):
        if row.variant not in selected and row["size"] <= remaining_bytes[row.toxic]:
            remaining_bytes[row.toxic] -= row["size"]
            selected[row.variant] = row.asDict()
    sample_keys = literal_rows(
        docs.sparkSession,
        list(selected.values()),
        "doc_id long, variant long, toxic boolean",
    )
    examples = (
        texts.join(broadcast(sample_keys), ["doc_id", "variant"]).distinct().collect()
    )
    examples.sort(key=lambda row: (row.toxic, row.variant))
    return [bytes(row.text) for row in examples], np.array(
        [row.toxic for row in examples], bool
    )


def _build_features(
    window_counts: np.ndarray, flagged_counts: Sequence[np.ndarray]
) -> np.ndarray:
    """Build the feature matrix: an intercept, then log1p of each flagged window count and proportion.

    Proportions are in units of 0.5% and are smoothed for short texts.
    """
    features = (
        np.log1p(value)
        for count in flagged_counts
        for value in (count, 200 * count / (window_counts + 20))
    )
    return np.column_stack([np.ones(len(window_counts)), *features])


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression with Newton's method and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - is_toxic) + _L2_PENALTY * weights
        )
    margins = np.where(is_toxic, 1, -1) * (features @ weights)
    return float(np.logaddexp(0, -margins).sum()), tuple(weights.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
