"""Text signals for the quality classifier: style statistics and vocabulary similarity to trusted text."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillstar.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    hash_ngrams,
    iter_text_batches,
)

_CHARACTER_GROUPS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "sentence_marks": ".!?",
}
_RATE_SIGNALS = (*_CHARACTER_GROUPS, "short_words", "stutter", "repeated_phrases")

SIGNALS = ("length", "word_length", *_RATE_SIGNALS, "wording")

_WORD_BINS = 1 << 18
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3

# Added to the word count in rate denominators so that one unusual word cannot skew a short text.
_SMOOTHING_WORDS = 10

# Absolute z-score that a word's frequency in trusted text must exceed to get a non-zero weight.
_MIN_DEVIATIONS = 4


def word_weights(texts: DataFrame) -> np.ndarray:
    """Return each hashed word's log ratio of document frequency in `is_trusted` rows to that in all rows.

    Each task aggregates into fixed-size arrays, so neither the corpus nor its vocabulary is shuffled.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _WORD_BINS + 1), np.int64)
        for batch in batches:
            for rows, chunk in iter_text_batches(batch["text"]):
                words = TokenizedTexts(chunk, LOWER_CASE)
                is_trusted = batch["is_trusted"][rows].to_numpy(False)
                doc_idx, bins = _distinct_word_bins(words.owners(), words.hashes())
                counts[0] += np.append(
                    np.bincount(bins, minlength=_WORD_BINS), len(chunk)
                )
                counts[1] += np.append(
                    np.bincount(bins[is_trusted[doc_idx]], minlength=_WORD_BINS),
                    is_trusted.sum(),
                )
        nonzero_bins = np.flatnonzero(counts[0])
        yield pa.record_batch(
            [nonzero_bins, *counts[:, nonzero_bins]], ["bin", "texts", "trusted"]
        )

    freqs = (
        texts.mapInArrow(count_doc_freqs, "bin long, texts long, trusted long")
        .groupBy("bin")
        .sum("texts", "trusted")
    )
    bins, *totals = (column.to_numpy() for column in freqs.toArrow().columns)
    corpus_counts, trusted_counts = np.zeros((2, _WORD_BINS + 1))
    corpus_counts[bins], trusted_counts[bins] = totals
    # The last bin holds the total document count.
    trusted_fraction = trusted_counts[-1] / max(corpus_counts[-1], 1)
    expected = corpus_counts * trusted_fraction
    variance = (
        expected
        * (1 - trusted_fraction)
        * (1 - corpus_counts / max(corpus_counts[-1], 1))
    )
    is_significant = (trusted_counts - expected) ** 2 > _MIN_DEVIATIONS**2 * (
        variance + 1
    )
    return np.where(is_significant, np.log((trusted_counts + 1) / (expected + 1)), 0)[
        :-1
    ]


def with_signals(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a `signals` array in `SIGNALS` order, computed from the full text. Null text is treated as empty."""
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("array<double>")
    def extract_signals(texts: pa.Array) -> pa.Array:
        rows = (
            _compute_signals(chunk, weights_broadcast.value).ravel()
            for _, chunk in iter_text_batches(texts)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(SIGNALS),
            np.concatenate([np.empty(0), *rows]),
        )

    return docs.withColumn("signals", extract_signals("text"))


def _compute_signals(texts: Sequence[bytes], weights: np.ndarray) -> np.ndarray:
    """Compute one row of signals per text. A square root stabilises variance across low and high rates."""
    words = TokenizedTexts(texts, LOWER_CASE)
    doc_idx, hashes = words.owners(), words.hashes()
    lengths = np.diff(words.offsets) - 1

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx[selection], minlength=len(texts))

    bigram_starts = words.window_starts(2)
    ngrams = hash_ngrams(hashes, _PHRASE_WORDS)
    spans = zip(
        words.bounds.tolist(), np.maximum(words.counts - _PHRASE_WORDS + 1, 0).tolist()
    )
    counts = {
        **{
            name: [
                len(text) - len(text.translate(None, group.encode())) for text in texts
            ]
            for name, group in _CHARACTER_GROUPS.items()
        },
        "short_words": count_per_text(lengths <= _SHORT_WORD_BYTES),
        "stutter": count_per_text(
            bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
        ),
        "repeated_phrases": [
            np.sum(np.diff(np.sort(ngrams[start : start + count])) == 0)
            for start, count in spans
        ],
    }
    bin_doc_idx, bins = _distinct_word_bins(doc_idx, hashes)
    signals = {
        "length": np.log1p(words.counts),
        "word_length": np.log1p(
            np.bincount(doc_idx, lengths, len(texts)) / np.maximum(words.counts, 1)
        ),
        **{
            name: np.sqrt(np.array(counts[name]) / (words.counts + _SMOOTHING_WORDS))
            for name in _RATE_SIGNALS
        },
        "wording": np.arcsinh(np.bincount(bin_doc_idx, weights[bins], len(texts))),
    }
    return np.column_stack([signals[name] for name in SIGNALS]).round(3)


def _distinct_word_bins(
    doc_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, word bin) pairs as two parallel arrays."""
    pairs = np.sort(doc_idx * np.int64(_WORD_BINS) + hashes.view(np.int64) % _WORD_BINS)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], _WORD_BINS)
