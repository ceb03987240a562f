"""Zstandard dictionaries for toxic and non-toxic text, and compression-based scoring of word windows (n-grams).

Toxic text is mostly ordinary words, so dictionaries trained on the full text differ only by noise.
Each is trained on discriminative windows instead: the toxic dictionary on those far more frequent in
toxic documents, the non-toxic one on common windows and on the toxic dictionary's false positives.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tillstar.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_ngrams,
    iter_text_batches,
)

# The lowest level that uses a binary tree to find the longest match, regardless of dictionary size.
_COMPRESSION_LEVEL = 13

# Each window is repeated to fill this many bytes. A dictionary containing the whole window then encodes
# it as a single match, which clearly separates exact from partial matches even for short windows.
_FRAME_BYTES = 32

# zstandard skips match search in the last bytes of its input, and stores poorly compressible data raw.
_TAIL_PADDING = bytes(16)

_MIN_RATE_RATIO = 8
_EXPECTED_FALSE_POSITIVES = 8
_STEM_BYTES = range(4, 10)
_COMMON_WINDOWS = 1000
_MAX_WINDOWS = 4000
_MAX_CACHE_ENTRIES = 170_000


class Windows(NamedTuple):
    """Dictionary-encoded word windows for a collection of texts.

    `texts` is the number of texts. For each window, `owners` holds the index of its text and `codes`
    its index into `distinct`.
    """

    texts: int
    owners: np.ndarray
    codes: np.ndarray
    distinct: list[bytes]

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> "Windows":
        vocabulary = {}
        text_indices = [np.empty(0, np.int32)]
        codes = [np.empty(0, np.int32)]
        for row_slice, text_batch in iter_text_batches(
            pa.array(texts, pa.large_binary())
        ):
            words = TokenizedTexts(text_batch, ALPHANUMERIC)
            starts = words.window_starts(width)
            word_ids = words.encoded().indices.to_numpy().astype(np.uint64)
            encoded = pa.array(hash_ngrams(word_ids, width)[starts]).dictionary_encode()
            batch_codes = encoded.indices.to_numpy()
            sample_starts = np.empty(len(encoded.dictionary), np.int64)
            sample_starts[batch_codes] = starts
            phrases = words.phrases(sample_starts, sample_starts + width)
            codes.append(
                np.array(
                    [vocabulary.setdefault(p, len(vocabulary)) for p in phrases],
                    np.int32,
                )[batch_codes]
            )
            text_indices.append(words.owners()[starts] + row_slice.start)
        return cls(
            len(texts),
            np.concatenate(text_indices),
            np.concatenate(codes),
            list(vocabulary),
        )

    def within(self, text_mask: np.ndarray) -> "Windows":
        """Filter to the windows of the texts selected by `text_mask`, preserving indices and codes."""
        window_mask = text_mask[self.owners]
        return self._replace(
            owners=self.owners[window_mask], codes=self.codes[window_mask]
        )


class CompressionScorer:
    """Scores a window by the bytes saved when compressing with the toxic rather than the non-toxic dictionary."""

    def __init__(self, toxic_dict: bytes, nontoxic_dict: bytes):
        self._toxic = _build_compressor(toxic_dict)
        self._ordinary = _build_compressor(nontoxic_dict)
        self._remembered: dict[bytes, int] = {}

    def gain(self, window: bytes) -> int:
        """Return the compression gain in bytes. The first windows seen, which include the common ones, are cached."""
        gain = self._remembered.get(window)
        if gain is None:
            frame = _repeat_to_frame_size(window) + _TAIL_PADDING
            gain = len(self._ordinary.compress(frame)) - len(
                self._toxic.compress(frame)
            )
            if (
                len(self._remembered) < _MAX_CACHE_ENTRIES
                and len(window) <= _FRAME_BYTES
            ):
                self._remembered[window] = gain
        return gain

    def window_counts(self, windows: Windows, thresholds: Sequence[int]) -> np.ndarray:
        """Count windows per text: one row of totals, then one row per threshold for windows whose gain reaches it."""
        gains = np.zeros(len(windows.distinct), np.int32)
        present_codes = np.flatnonzero(np.bincount(windows.codes))
        gains[present_codes] = [
            self.gain(windows.distinct[code]) for code in present_codes.tolist()
        ]
        flagged = (
            windows.owners[(gains >= threshold)[windows.codes]]
            for threshold in thresholds
        )
        return np.array(
            [
                np.bincount(indices, minlength=windows.texts)
                for indices in (windows.owners, *flagged)
            ]
        )


def train_dictionaries(windows: Windows, is_toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Train the toxic and non-toxic dictionaries on the windows of labeled texts from both classes."""
    vocabulary = windows.distinct
    toxic_counts = _count_independent_occurrences(windows.within(is_toxic))
    nontoxic_counts = _count_independent_occurrences(windows.within(~is_toxic))
    toxic_codes = _select_discriminative_windows(
        vocabulary, toxic_counts, nontoxic_counts
    )[:_MAX_WINDOWS]
    nontoxic_counts[toxic_codes] = 0
    by_frequency = np.argsort(-nontoxic_counts, kind="stable")[
        : np.count_nonzero(nontoxic_counts > 1)
    ]
    common = [vocabulary[code] for code in by_frequency[:_COMMON_WINDOWS]]
    candidates = [vocabulary[code] for code in by_frequency[_COMMON_WINDOWS:]]

    toxic_dict = _train_dictionary([vocabulary[code] for code in toxic_codes])
    gains = np.fromiter(
        map(CompressionScorer(toxic_dict, _train_dictionary(common)).gain, candidates),
        np.int32,
    )
    hard_negatives = np.argsort(-gains, kind="stable")[
        : min(np.count_nonzero(gains > 1), len(toxic_codes))
    ]
    return toxic_dict, _train_dictionary(
        common + [candidates[index] for index in hard_negatives]
    )


def _count_independent_occurrences(windows: Windows) -> np.ndarray:
    """Count the occurrences of each distinct window, discounting duplicated text.

    The count is the minimum of its distinct text, left neighbour and right neighbour counts.
    Otherwise every word of a toxic text with many near-duplicates would look toxic.
    """
    vocab_size = max(len(windows.distinct), 1)
    codes = windows.codes

    def count_distinct(context: np.ndarray) -> np.ndarray:
        pairs = np.sort(context * np.int64(vocab_size) + codes)
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] % vocab_size, minlength=vocab_size
        )

    contexts = (windows.owners, np.roll(codes, 1), np.roll(codes, -1))
    return np.min([count_distinct(context) for context in contexts], axis=0)


def _select_discriminative_windows(
    vocabulary: Sequence[bytes], toxic_counts: np.ndarray, nontoxic_counts: np.ndarray
) -> np.ndarray:
    """Return the codes of windows strongly and significantly overrepresented in toxic text, best first.

    A single inflection of a toxic word may be too rare to reach significance, so counts are also
    pooled by stem (word prefix), and each word takes the highest score of any of its stems.
    Multi-word windows have no stem.
    """
    toxic_prior = (toxic_counts.sum() + 1) / (
        np.maximum(toxic_counts + nontoxic_counts, 1).sum() + 2
    )
    window_llr = _log_likelihood_ratio(toxic_counts, nontoxic_counts, toxic_prior)
    scores = np.where(toxic_counts > 1, window_llr, 0)
    prefixes = np.array(
        [
            ngram[: _STEM_BYTES[-1]] if ngram.count(b" ") == 1 else b""
            for ngram in vocabulary
        ]
        or [b""]
    )
    for length in _STEM_BYTES:
        _, stem_ids = np.unique(prefixes.astype(f"S{length}"), return_inverse=True)
        pooled = np.bincount(stem_ids, toxic_counts), np.bincount(
            stem_ids, nontoxic_counts
        )
        scores = np.maximum(
            scores,
            np.where(pooled[0] > 1, _log_likelihood_ratio(*pooled, toxic_prior), 0)[
                stem_ids
            ],
        )
    selected = np.flatnonzero(
        (window_llr > 0)
        & (scores > max(np.log(len(window_llr) / _EXPECTED_FALSE_POSITIVES), 0))
    )
    return selected[np.lexsort((-scores[selected], -window_llr[selected]))]


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, nontoxic_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio against the null hypothesis that the toxic share is `toxic_prior`.

    The result is 0 where the toxic to non-toxic rate ratio is below `_MIN_RATE_RATIO`.
    """
    totals = np.maximum(toxic_counts + nontoxic_counts, 1)
    llr = sum(
        counts * np.log(np.maximum(counts, 1) / (totals * prior))
        for counts, prior in (
            (toxic_counts, toxic_prior),
            (nontoxic_counts, 1 - toxic_prior),
        )
    )
    return np.where(
        toxic_counts * (1 - toxic_prior)
        >= _MIN_RATE_RATIO * nontoxic_counts * toxic_prior,
        llr,
        0,
    )


def _train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary on `windows`.

    The trainer requires multiple samples. Each holds all windows as one segment, so that none is split.
    """
    sample = b"".join(map(_repeat_to_frame_size, windows)) + _TAIL_PADDING * 16
    size = len(sample)
    return zstandard.train_dictionary(
        size + 1024, [sample] * 8, k=size, d=8, split_point=1.0
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that loads `dictionary` as raw content, since its entropy tables would add noise to scores."""
    content = zstandard.ZstdCompressionDict(
        dictionary + _TAIL_PADDING * 4, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, min_match=4, write_dict_id=False
    )
    return zstandard.ZstdCompressor(dict_data=content, compression_params=params)


def _repeat_to_frame_size(window: bytes) -> bytes:
    return (b" " + window) * (_FRAME_BYTES // (len(window) + 1) + 1)
