"""A Bloom filter of word n-grams that rules out most of a corpus and is small enough to broadcast."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, least, lit, size

from tillstar.llm import columns
from tillstar.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_ngrams,
    iter_text_batches,
)

# At one filter byte per byte of text, eight probes give about one false positive per million n-grams.
_PROBES = 8


def may_share_window(
    text: Column, reference_df: DataFrame, window: int, filter_bytes: int
) -> Column:
    """Return whether `text` may share an n-gram of `window` words with the `text` column of `reference_df`.

    Shorter reference texts must appear in full. There are no false negatives, and the false positive
    rate rises as the filter shrinks. The filter is built in Spark, so at most `filter_bytes` are
    collected and broadcast, regardless of the size of `reference_df`. Nulls and texts with no words
    never match.
    """
    width = least(size(columns.extract_alphanumeric_words(col("text"))), lit(window))
    widths = [
        row[0] for row in reference_df.select(width).distinct().collect() if row[0]
    ]
    broadcast_filter = reference_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(reference_df, window, max(filter_bytes // 8, 1))
    )

    @arrow_udf("boolean")
    def might_match(texts: pa.Array) -> pa.Array:
        has_match = np.zeros(len(texts), bool)
        for row_slice, text_batch in iter_text_batches(texts):
            has_match[row_slice] = _probe_bloom_filter(
                TokenizedTexts(text_batch, ALPHANUMERIC), widths, broadcast_filter.value
            )
        return pa.array(has_match)

    return might_match(text)


def _build_bloom_filter(
    reference_df: DataFrame, window: int, num_cells: int
) -> np.ndarray:
    """Build the filter as a byte array, using partial aggregation to combine bits into `num_cells` 64-bit masks."""

    def emit_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_batch in iter_text_batches(batch["text"]):
                words = TokenizedTexts(text_batch, ALPHANUMERIC)
                hashes = words.hashes()
                widths = np.minimum(words.counts, window)[words.owners()]
                for width in np.unique(widths).tolist():
                    starts = words.window_starts(width)
                    ngram_hashes = hash_ngrams(hashes, width)[
                        starts[widths[starts] == width]
                    ]
                    for probe in range(_PROBES):
                        yield pa.record_batch(
                            {"bit": _bit_positions(ngram_hashes, probe, 64 * num_cells)}
                        )

    masks = (
        reference_df.select("text")
        .mapInArrow(emit_bit_positions, "bit long")
        .groupBy(expr("int(bit div 64)").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("mask"))
        .toArrow()
    )
    table = np.zeros(num_cells, "<i8")
    table[masks["cell"].to_numpy()] = masks["mask"].to_numpy()
    return table.view(np.uint8)


def _probe_bloom_filter(
    words: TokenizedTexts, widths: Sequence[int], table: np.ndarray
) -> np.ndarray:
    """Return whether each text has an n-gram with all its bits set. Most n-grams fail the first probe."""
    hashes = words.hashes()
    text_indices = words.owners()
    has_match = np.zeros(len(words.counts), bool)
    for width in widths:
        starts = words.window_starts(width)
        ngram_hashes = hash_ngrams(hashes, width)
        for probe in range(_PROBES):
            bits = _bit_positions(ngram_hashes[starts], probe, 8 * len(table))
            starts = starts[table[bits >> 3] >> (bits & 7) & 1 == 1]
        has_match[text_indices[starts]] = True
    return has_match


def _bit_positions(ngram_hashes: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    """Compute bit positions by double hashing (Kirsch and Mitzenmacher, 2006), with the upper 32 bits as stride."""
    strides = ngram_hashes >> np.uint64(32) | np.uint64(1)
    return ((ngram_hashes + np.uint64(probe) * strides) % np.uint64(num_bits)).view(
        np.int64
    )
