"""Executor-side logic for substring deduplication: anchor selection and suffix subtrees.

The suffix tree is sparse. Each window of words selects its minimizer, the n-gram with the smallest
hash, as its *anchor*, and only suffixes that start at an anchor are indexed. Identical windows select
the same anchor at the same offset, so no repeat is missed, while about 20 windows share one suffix.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillstar.llm.words import PRESERVE_CASE, TokenizedTexts, hash_ngrams

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's hash, word position and the word range of the windows that select it."""

    fingerprint: np.ndarray
    position: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def find_anchors(words: TokenizedTexts, window: int, anchor_words: int) -> Anchors:
    """Return the anchors of all windows in text order, breaking hash ties by leftmost position."""
    hashes = hash_ngrams(words.hashes(), anchor_words)
    rolling_min = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_compared = 1
    num_candidates = window - anchor_words + 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        num_compared += step
    starts = words.window_starts(window)
    positions = (rolling_min[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    first = np.flatnonzero(np.diff(positions, prepend=-1))
    last = np.flatnonzero(np.diff(positions, append=-1))
    return Anchors(
        hashes[positions[first]], positions[first], starts[first], starts[last] + window
    )


class SuffixTree:
    """A compacted trie over rows of symbols, stored as sorted leaves and a longest common prefix (LCP) array.

    An internal node of depth d is a maximal run of adjacent leaves with an LCP of at least d
    (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
    """

    def __init__(self, paths: np.ndarray):
        self._leaves = np.argsort(paths.view(f"S{paths.strides[0]}").ravel())
        sorted_paths = paths[self._leaves]
        common_prefix_mask = np.logical_and.accumulate(
            sorted_paths[1:] == sorted_paths[:-1], axis=1
        )
        self._branching_depths = np.append(0, common_prefix_mask.sum(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each row, the id of the shallowest node on its path at `depth` or deeper."""
        nodes = np.empty(len(self._leaves), np.int64)
        nodes[self._leaves] = np.cumsum(self._branching_depths < depth)
        return nodes


def find_repeated_ranges(
    left_contexts: Sequence[bytes],
    suffixes: Sequence[bytes],
    doc_ids: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each leaf of a subtree, the word range that also occurs in an earlier document.

    A leaf consists of a suffix, its left context and the first document that contains them. Leaves
    share the window starting j words before the anchor if they are under the same node at depth
    `window` - j and their last j words of left context match. All such windows contain the anchor, so
    they merge into one range, the leaf's part of a maximal repeat. The range is empty if nothing repeats.
    """
    num_leaves = len(doc_ids)
    words = TokenizedTexts([*left_contexts, *suffixes], PRESERVE_CASE)
    symbols = words.encoded().indices.to_numpy() + 1
    left_lengths = words.counts[:num_leaves]
    right_lengths = words.counts[num_leaves:]
    forward = SuffixTree(
        _build_path_matrix(symbols, words.bounds[num_leaves:-1], right_lengths, 1)
    )
    backward = SuffixTree(
        _build_path_matrix(
            symbols, words.bounds[1 : num_leaves + 1] - 1, left_lengths, -1
        )
    )

    starts = np.zeros(num_leaves, np.int64)
    stops = np.zeros(num_leaves, np.int64)
    doc_order = np.argsort(doc_ids)
    for offset in range(left_lengths.max() + 1):
        leaves = doc_order[
            ((left_lengths >= offset) & (right_lengths >= window - offset))[doc_order]
        ]
        nodes = (
            forward.nodes_at(window - offset)[leaves] * (num_leaves + 1)
            + backward.nodes_at(offset)[leaves]
        )
        _, first_indices, node_indices = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        duplicates = leaves[
            doc_ids[leaves] > doc_ids[leaves[first_indices]][node_indices]
        ]
        starts[duplicates] = left_lengths[duplicates] - offset
        stops[duplicates] = np.maximum(stops[duplicates], starts[duplicates] + window)
    return starts, stops


def _build_path_matrix(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> np.ndarray:
    """Build a zero-padded matrix with one row of symbols per start position, read in `direction`."""
    steps = np.arange(max(lengths.max(), 1))
    paths = symbols.take(starts[:, None] + direction * steps, mode="clip")
    paths[steps >= lengths[:, None]] = 0
    return paths
