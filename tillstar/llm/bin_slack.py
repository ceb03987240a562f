"""Minimum bin slack packing (Gupta and Ho, 1999): fill one context window at a time, minimizing unused capacity."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence


def generate_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack all items, given their `counts` by length, yielding (lengths in one window, window count).

    Each window is seeded with the longest remaining item. Otherwise the short items, which are best
    for filling gaps, would be packed together and run out first.
    """
    remaining = Counter(counts)
    lengths = sorted(remaining)
    while lengths:
        seed_length = lengths[-1]
        remaining[seed_length] -= 1
        pattern = [
            seed_length,
            *solve_subset_sum(lengths, remaining, capacity - seed_length),
        ]
        remaining[seed_length] += 1
        pattern_counts = Counter(pattern)
        window_count = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= count * window_count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, window_count


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the multiset of `lengths` (which must be ascending) with the largest sum within `capacity`.

    Bit s of `reachable` is set if some subset of the items so far sums to s. Binary splitting groups
    the copies of each length into bundles of 1, 2, 4 and so on, which can form any count. Backtracking
    through the saved bitsets then recovers the bundles in the best sum.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for index in range(bisect_right(lengths, capacity) - 1, -1, -1):
        length, bundle_size = lengths[index], 1
        available = min(counts[length], capacity // length)
        while available:
            bundle_size = min(bundle_size, available)
            steps.append((reachable, length, bundle_size))
            reachable = (reachable | reachable << length * bundle_size) & mask
            available = available - bundle_size
            bundle_size = bundle_size * 2
        if reachable >> capacity:
            break

    total, selected = reachable.bit_length() - 1, []
    while total:
        previous_reachable, length, bundle_size = steps.pop()
        if not previous_reachable >> total & 1:
            selected += [length] * bundle_size
            total -= length * bundle_size
    return selected
