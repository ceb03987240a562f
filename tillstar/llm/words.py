"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BATCH_BYTES = 2 << 20
_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    """A byte translation that turns `separators` into spaces, and optionally A-Z into a-z."""
    table = bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower else table


# What counts as a word: anything between white space, or only letters, digits and non-ASCII.
PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), lower=True
)


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of whole texts of a few megabytes: their rows, and the texts in UTF-8, null as empty."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = [
        *np.flatnonzero(np.diff(ends // _BATCH_BYTES, prepend=-1)).tolist(),
        len(texts),
    ]
    for start, stop in zip(cuts, cuts[1:]):
        yield slice(start, stop), texts[start:stop].cast(pa.large_binary()).fill_null(
            b""
        ).to_pylist()
        # Workers outlive their tasks, and Arrow would keep what it has freed.
        pa.default_memory_pool().release_unused()


class TokenizedTexts:
    """The words of several texts, numbered through from 0.

    `spelled` holds them after folding, each followed by one space, and `offsets` says where each
    begins in it. Text i has the words `bounds[i]` to `bounds[i + 1]`.
    """

    def __init__(self, texts: Sequence[bytes], folding: bytes):
        data = np.frombuffer(b" ".join([*texts, b""]).translate(folding), np.uint8)
        inside = data != _SPACE
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self._starts = edges[0::2]
        self._ends = edges[1::2]
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        inside[self._ends] = True
        self.spelled = data[inside].tobytes()
        self.offsets = np.concatenate(([0], np.cumsum(self._ends - self._starts + 1)))
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which `width` words of the same text begin."""
        owners = self.owners()
        last = owners[width - 1 :]
        return np.flatnonzero(owners[: len(last)] == last)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The folded words of each range, each followed by one space."""
        ranges = zip(self.offsets[starts].tolist(), self.offsets[stops].tolist())
        return [self.spelled[start:stop] for start, stop in ranges]

    def byte_ranges(self, text: int, starts, stops) -> tuple:
        """Where a range of one text's words, or an array of them, begins and ends in its original."""
        first = self.bounds[text]
        origin = self._text_starts[text]
        return (
            self._starts[first + starts] - origin,
            self._ends[first + stops - 1] - origin,
        )

    def encoded(self) -> pa.DictionaryArray:
        """The words as numbers, which are equal exactly where the words are."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.spelled)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        encoded = self.encoded()
        distinct = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct, np.uint64, len(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    grams = np.zeros(count, np.uint64)
    for shift in range(width):
        grams += hashes[shift : shift + count]
        grams *= _ODD_MULTIPLIER
        grams ^= grams >> np.uint64(29)
    return grams


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of one or more ranges, as ranges in order that neither overlap nor touch."""
    starts, stops = np.sort(starts), np.sort(stops)
    gap = starts[1:] > stops[:-1]
    return starts[np.append(True, gap)], stops[np.append(gap, True)]
