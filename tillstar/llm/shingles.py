"""Executor-side logic for the Jaccard similarity join: shingling, candidate filtering and verification."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tillstar.llm.words import LOWER_CASE, TokenizedTexts, hash_ngrams

# Multiplying by an odd constant permutes the 64-bit hashes, so each gives another global ordering.
_PERMUTATION_MULTIPLIERS = (
    np.uint64(0xD6E8FEB86659FD93),
    np.uint64(0xA0761D6478BD642F),
)


def iter_shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. Fewer than `width` words form a single shingle."""
    words = TokenizedTexts(texts, LOWER_CASE)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, width)
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            sorted_hashes = np.sort(ngram_hashes[start : start + count - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            yield hash_ngrams(word_hashes[start : start + count], max(count, 1))


def prefix_length(size, threshold: Fraction):
    """Return the prefix filter length: any subset of this many shingles overlaps every similar set."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


class Tile:
    """The shingle sets compared in one task.

    A pair is verified only if its prefixes overlap under every ordering. `shared_shingles` holds
    each set's shingles that also occur in another set, rarest first. The remaining shingles counted
    in `sizes` are unique to their set: they sort first in every ordering and never match.
    """

    def __init__(
        self,
        shared_shingles: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes, self._threshold = sizes, threshold
        self._lengths = np.array([len(shingles) for shingles in shared_shingles])
        vocabulary, codes = np.unique(
            np.concatenate(shared_shingles), return_inverse=True
        )
        self._sets = np.split(codes, np.cumsum(self._lengths)[:-1])
        prefix_specs = list(
            zip(self._sets, prefix_length(sizes, threshold) - (sizes - self._lengths))
        )
        self._orders = [[members[:length] for members, length in prefix_specs]]
        for multiplier in _PERMUTATION_MULTIPLIERS:
            rank = vocabulary.view(np.uint64) * multiplier
            self._orders.append(
                [
                    members[np.argsort(rank[members])[:length]]
                    for members, length in prefix_specs
                ]
            )
        self._marks = np.zeros(len(vocabulary), bool)

    def spanning_links(
        self, components: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield verified edges (i, j, similarity) that give the same connected components as all similar pairs.

        Sets with the same label in `components` are already connected and are not compared again.
        Other members of the first set's component are skipped as probes, since any similar set will
        find them. A cluster of near-duplicates therefore takes linear time if it includes the first set.
        """
        components, probed = components.copy(), np.zeros(len(components), bool)
        for probe in range(len(components)):
            if probe and components[probe] == components[0]:
                continue
            probed[probe] = True
            matches, overlaps = self._verified(
                probe, np.flatnonzero(~probed & (components != components[probe]))
            )
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            for match, overlap in zip(
                matches[first_indices].tolist(), overlaps[first_indices].tolist()
            ):
                yield probe, match, overlap / int(
                    self._sizes[probe] + self._sizes[match] - overlap
                )
            components[np.isin(components, matched_components)] = components[probe]

    def partner_counts(
        self, blocks: np.ndarray, copies: np.ndarray, positions: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return, for each set, the sum of `copies` over the sets similar to it.

        A pair may appear in several tiles but is counted only in the one where its first common
        shingle is at one of the sets' `positions` and `blocks` contains only the pair's own blocks.
        """
        counts = np.zeros(len(blocks), np.int64)
        is_single_block = blocks.min() == blocks.max()
        join_sides = np.arange(len(blocks)) if is_single_block else blocks
        for probe in range(len(blocks)):
            matches, _ = self._verified(
                probe, np.flatnonzero(join_sides > join_sides[probe])
            )
            if len(matches):
                shingles, in_probe, offsets = self._meet(self._sets, probe, matches)
                hits = np.flatnonzero(in_probe)
                first_common = shingles[hits[np.searchsorted(hits, offsets)]]
                matches = matches[
                    np.isin(first_common, self._sets[probe][positions[probe]])
                ]
                counts[probe] += copies[matches].sum()
                counts[matches] += copies[probe]
        return counts

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` similar to `probe` and the number of shingles each shares with it."""
        candidates = candidates[
            self._similar(
                probe,
                candidates,
                np.minimum(self._lengths[probe], self._lengths[candidates]),
            )
        ]
        for prefixes in self._orders:
            candidates = candidates[self._overlaps(prefixes, probe, candidates) > 0]
        overlaps = self._overlaps(self._sets, probe, candidates)
        is_similar = self._similar(probe, candidates, overlaps)
        return candidates[is_similar], overlaps[is_similar]

    def _similar(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[probe] + self._sizes[candidates] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _overlaps(
        self, sets: Sequence[np.ndarray], probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        if not len(candidates):
            return candidates
        _, in_probe, offsets = self._meet(sets, probe, candidates)
        return np.add.reduceat(in_probe, offsets, dtype=np.int64)

    def _meet(
        self, sets: Sequence[np.ndarray], probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidates' concatenated shingles, a mask of those in `probe`, and each set's offset."""
        candidate_sets = [sets[candidate] for candidate in candidates.tolist()]
        shingles = np.concatenate(candidate_sets)
        self._marks[sets[probe]] = True
        in_probe = self._marks[shingles]
        self._marks[sets[probe]] = False
        return shingles, in_probe, np.cumsum([0, *map(len, candidate_sets[:-1])])
