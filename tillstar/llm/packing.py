"""Pack documents into fixed-length training sequences while minimising padding and splits.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
shards of bounded size, which also mixes the sources, and each shard is packed by minimum bin slack.
Packing shuffles only the lengths; the token ids stay in a materialized table.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillstar.llm.bin_slack import generate_packing_patterns
from tillstar.llm.tokens import Encoder
from tillstar.llm.words import iter_text_batches
from tillstar.storage.scratch import materialize

_TOKEN_ID_BYTES = 4


@dataclass(frozen=True)
class PackingResult:
    """The result of `pack_documents`: two DataFrames with one row per `piece`.

    `pieces` has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32). `layout` has each piece's `sequence_id` and its `offset` in that sequence.
    """

    pieces: DataFrame
    layout: DataFrame
    sequence_length: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per `sequence_id` with padded `ids`, `n_tokens`, `doc_ids` and their `offsets`.

        Sequences whose length is a power of two are not padded, since they can be batched by length.
        """
        members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
            "members"
        )
        by_sequence = self.pieces.join(self.layout, "piece").groupBy("sequence_id")
        pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
            self.sequence_length - col("n_tokens")
        )
        padding = unhex(
            repeat(
                lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little").hex()),
                pad_length.cast("int"),
            )
        )
        token_ids = aggregate(
            "members.ids", lit(b""), lambda acc, ids: concat(acc, ids)
        )
        return by_sequence.agg(members, F.sum("length").alias("n_tokens")).select(
            "sequence_id",
            concat(token_ids, padding).alias("ids"),
            "n_tokens",
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = 2048,
    shard_pieces: int = 50_000,
) -> PackingResult:
    """Tokenize each text, append `eos_id`, and assign every token to exactly one sequence.

    `tokenizer_file` is read on the driver and broadcast to the executors. Each task packs about
    `shard_pieces` pieces. The layout depends only on the documents, not on their partitioning.

    A null or empty text yields one piece containing only `eos_id`. Every row is packed, including
    duplicates and rows with a null id, and pieces of equal length are ordered by hash. Other
    columns are dropped, and empty input produces no pieces.
    """
    if sequence_length < 1 or shard_pieces < 1:
        raise ValueError("sequence_length and shard_pieces must be positive")
    split = _pieces(
        docs, Path(tokenizer_file).read_text("utf-8"), eos_id, sequence_length
    )
    keyed = split.withColumns(
        {
            "piece": monotonically_increasing_id(),
            "lot": xxhash64("doc_id", "start", "ids"),
        }
    )
    pieces = materialize(keyed, "pieces")
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        bin_ids, offsets = _assign_bin_positions(
            shard["length"].to_pylist(), sequence_length
        )
        sequence_ids = bin_ids * n_shards + key[0].as_py()
        return pa.table(
            {"piece": shard["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = pieces.select(
        "piece", "length", "lot", pmod("lot", lit(n_shards)).alias("shard")
    )
    by_shard = sharded.repartition(n_shards, "shard").groupBy("shard")
    layout = by_shard.applyInArrow(
        pack_shard, "piece long, sequence_id long, offset long"
    )
    return PackingResult(pieces.drop("lot"), layout, sequence_length)


def _pieces(
    docs: DataFrame, tokenizer_json: str, eos_id: int, sequence_length: int
) -> DataFrame:
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_documents(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    sequence_length,
                )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    """Split each document into pieces of `sequence_length` tokens plus any remainder."""
    n_pieces = -(-doc_tokens // sequence_length)
    doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
    starts = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    ) * sequence_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
    byte_offsets = np.append(0, np.cumsum(lengths)) * _TOKEN_ID_BYTES
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    encoded = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers).cast(
        pa.binary()
    )
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    return pa.record_batch(
        [doc_ids.take(doc_indices), starts, lengths, doc_tokens[doc_indices], encoded],
        names,
    )


def _assign_bin_positions(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and its offset within that bin."""
    items_by_length = defaultdict(list)
    for item, length in enumerate(lengths):
        items_by_length[length].append(item)
    counts = {length: len(items) for length, items in items_by_length.items()}
    bin_patterns = (
        pattern
        for pattern, n_bins in generate_packing_patterns(counts, capacity)
        for _ in range(n_bins)
    )
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_id, pattern in enumerate(bin_patterns):
        offset = 0
        for length in pattern:
            item = items_by_length[length].pop()
            bin_ids[item], offsets[item] = bin_id, offset
            offset += length
    return bin_ids, offsets
