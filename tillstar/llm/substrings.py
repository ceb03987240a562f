"""Exact substring deduplication across documents, using a partitioned suffix tree.

Following Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011),
variable-length prefixes partition the corpus suffix tree into subtrees that each fit in one task:

1. Use fingerprints to prune suffixes whose leading words occur in no other document.
2. Extract the words of the remaining suffixes, deduplicating identical ones into a single leaf.
3. Extend hot prefixes (those shared by too many leaves) until every group is small.
4. Build the subtrees in each task and read the repeats from their deep nodes.

Hashes are used only to prune and partition suffixes. Subtrees verify their matches word for word.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillstar.llm import columns
from tillstar.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
    expand_struct,
)
from tillstar.llm.suffix_tree import find_anchors, find_repeated_ranges
from tillstar.llm.words import PRESERVE_CASE, TokenizedTexts, iter_text_batches
from tillstar.operators.sizes import shuffle_partitions
from tillstar.storage.scratch import Workspace, materialize

_GROUPS_PER_PARTITION = 4
_MIN_HOT_PREFIX_LEAVES = 64
_MAX_BROADCAST_PREFIXES = 1_000_000
_LEAVES_PER_BATCH = 20_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, group_leaves: int = 20_000
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Adds `n_words` (before removal), `n_removed` and `repeats`, the maximal removed word ranges as
    zero-based, end-exclusive (start, end) pairs. `group_leaves` is the target number of leaves in
    one task's subtrees; each leaf takes about 5 KB of memory.

    Null text stays null and has zero words; texts shorter than the window are unchanged. Repeats
    within one document, or between rows with the same id, are kept. Rows with a null id rank last.
    Duplicate rows get identical results, other columns pass through, and empty input gives empty output.
    """
    if window < 1 or group_leaves < 1:
        raise ValueError("window and group_leaves must be positive")
    anchor_words = max(window // 3, 1)
    with Workspace(docs.sparkSession, "substrings", release_shuffles=True) as workspace:
        occurrences = workspace.store(
            _find_shared_suffixes(select_keyed_texts(docs), window, anchor_words)
        )
        distinct_leaves = occurrences.groupBy("leaf", "before", "suffix").agg(
            F.min("doc").alias("first_doc")
        )
        leaves, num_leaves = workspace.store_counted(distinct_leaves)

        num_groups = max(
            math.ceil(num_leaves / group_leaves),
            shuffle_partitions(docs) * _GROUPS_PER_PARTITION,
        )
        hot_threshold = min(
            max(num_leaves // num_groups // 2, _MIN_HOT_PREFIX_LEAVES), group_leaves
        )
        prefixed = _with_partition_prefix(
            leaves, anchor_words, hot_threshold, workspace
        )
        grouped = prefixed.where("prefix IS NOT NULL").withColumn(
            "group", pmod("prefix", lit(num_groups))
        )
        leaf_repeats = _search_subtrees(grouped, window).unionByName(
            _search_by_whole_window(prefixed.where("prefix IS NULL"), window, workspace)
        )
        repeats = materialize(
            _merge_repeats_by_document(occurrences, leaf_repeats), "repeats"
        )

    annotated = join_findings(
        docs,
        repeats,
        lambda findings: {"repeats": coalesce(findings["repeats"], array())},
    )
    deduplicated = expand_struct(
        annotated, _remove_word_ranges(col("text"), col("repeats"))
    )
    return deduplicated.withColumn(
        "n_removed", columns.total_span_length(col("repeats"))
    )


def _find_shared_suffixes(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return a row per anchor shared with another document, with the words of the windows that select it."""

    def extract_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in iter_text_batches(batch["text"]):
                words = TokenizedTexts(text_batch, PRESERVE_CASE)
                anchors = find_anchors(words, window, anchor_words)
                keys = (
                    batch[rows]
                    .select(KEY_COLUMNS)
                    .take(words.owners()[anchors.position])
                )
                yield keys.append_column(
                    "anchor", pa.array(anchors.fingerprint.view(np.int64))
                )

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in iter_text_batches(batch["text"]):
                words = TokenizedTexts(text_batch, PRESERVE_CASE)
                anchors = find_anchors(words, window, anchor_words)
                unshared_hashes = batch["private"][rows].flatten().to_numpy()
                shared_indices = np.flatnonzero(
                    ~np.isin(anchors.fingerprint.view(np.int64), unshared_hashes)
                )
                for offset in range(0, len(shared_indices), _LEAVES_PER_BATCH):
                    _, *ranges = (
                        field[shared_indices[offset : offset + _LEAVES_PER_BATCH]]
                        for field in anchors
                    )
                    yield _build_suffix_batch(
                        batch[rows].select(KEY_COLUMNS), words, *ranges
                    )

    unshared_anchors = (
        texts.mapInArrow(extract_fingerprints, f"{KEY_SCHEMA}, anchor long")
        .groupBy("anchor")
        .agg(
            F.min("doc").alias("doc"),
            F.max("doc").alias("last_doc"),
            F.min("variant").alias("variant"),
        )
        .where("doc = last_doc")
        .groupBy(KEY_COLUMNS)
        .agg(collect_list("anchor").alias("private"))
    )
    schema = f"{KEY_SCHEMA}, start long, stop long, leaf binary, before binary, suffix binary"
    return texts.join(
        unshared_anchors.hint("shuffle_hash"), KEY_COLUMNS, "left"
    ).mapInArrow(extract_suffixes, schema)


def _build_suffix_batch(
    keys: pa.RecordBatch,
    words: TokenizedTexts,
    positions: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    left_contexts = words.phrases(starts, positions)
    suffixes = words.phrases(positions, stops)
    leaf_ids = [
        xxhash.xxh3_128_digest(b"%s\n%s" % parts)
        for parts in zip(left_contexts, suffixes)
    ]
    return pa.record_batch(
        {name: keys[name].take(doc_indices) for name in KEY_COLUMNS}
        | {
            "start": starts - words.bounds[doc_indices],
            "stop": stops - words.bounds[doc_indices],
        }
        | {"leaf": leaf_ids, "before": left_contexts, "suffix": suffixes}
    )


def _with_partition_prefix(
    leaves: DataFrame, max_length: int, hot_threshold: int, workspace: Workspace
) -> DataFrame:
    """Add `prefix`: the hash of the shortest prefix shared by at most `hot_threshold` leaves, or null.

    Prefix lengths double from one word up to the anchor length. Longer prefixes could send
    identical windows to different groups.
    """
    lengths = sorted(
        {min(1 << power, max_length) for power in range(max_length.bit_length() + 1)}
    )
    suffix = col("suffix").cast("string")
    prefixes = [xxhash64(substring_index(suffix, " ", length)) for length in lengths]
    counts = (
        leaves.select(explode(array(*prefixes)).alias("crowded"))
        .groupBy("crowded")
        .count()
    )
    hot_prefixes, num_hot = workspace.store_counted(
        counts.where(col("count") > hot_threshold).select("crowded")
    )
    if num_hot <= _MAX_BROADCAST_PREFIXES:
        hot_prefixes = broadcast(hot_prefixes)
    leaves = leaves.withColumn("prefix", prefixes[0])
    for next_prefix in [*prefixes[1:], lit(None)]:
        leaves = leaves.join(hot_prefixes, col("prefix") == col("crowded"), "left")
        updated_prefix = when(col("crowded").isNull(), col("prefix")).otherwise(
            next_prefix
        )
        leaves = leaves.withColumn("prefix", updated_prefix).drop("crowded")
    return leaves


def _search_subtrees(leaves: DataFrame, window: int) -> DataFrame:
    """Return, for each leaf, the word range that also occurs in a document earlier than its `first_doc`."""

    def search_group(group: pa.Table) -> pa.Table:
        parts = (group[name].to_pylist() for name in ("before", "suffix"))
        starts, stops = find_repeated_ranges(
            *parts, group["first_doc"].to_numpy(), window
        )
        names = ["leaf", "first_doc", "repeat_start", "repeat_stop"]
        return pa.table([group["leaf"], group["first_doc"], starts, stops], names)

    schema = "leaf binary, first_doc long, repeat_start long, repeat_stop long"
    return leaves.groupBy("group").applyInArrow(search_group, schema)


def _search_by_whole_window(
    leaves: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Find each leaf's repeated range for skewed anchors whose subtree is too large for one task.

    The prefix is extended to the whole window. Each deep node then becomes its own group, and
    Spark finds its earliest document by partial aggregation.
    """

    def hash_windows(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - window + 1)
        return transform(
            starts,
            lambda start: unhex(md5(array_join(F.slice(words, start, window), " "))),
        )

    leaf_text = concat("before", "suffix").cast("string")
    exploded_nodes = posexplode(
        columns.let(columns.extract_words(leaf_text), hash_windows)
    ).alias("at", "node")
    windows = workspace.store(leaves.select("leaf", "first_doc", exploded_nodes))
    earliest_docs = workspace.store(
        windows.groupBy("node").agg(F.min("first_doc").alias("oldest"))
    )
    repeat_offset = when(col("oldest") < col("first_doc"), col("at").cast("long"))
    return (
        windows.join(earliest_docs, "node")
        .groupBy("leaf", "first_doc")
        .agg(
            F.min(repeat_offset).alias("repeat_start"),
            (F.max(repeat_offset) + window).alias("repeat_stop"),
        )
    )


def _merge_repeats_by_document(
    occurrences: DataFrame, leaf_repeats: DataFrame
) -> DataFrame:
    """Merge leaf ranges into maximal repeats. In documents after `first_doc`, the entire leaf is a repeat."""
    ranges = occurrences.join(leaf_repeats, "leaf").selectExpr(
        *KEY_COLUMNS,
        "if(doc > first_doc, start, start + repeat_start) AS start",
        "if(doc > first_doc, stop, start + repeat_stop) AS stop",
    )
    spans = collect_set(struct("start", "stop")).alias("ranges")
    merged = columns.merge_spans(col("ranges.start"), col("ranges.stop"))
    return (
        ranges.where("start < stop")
        .groupBy(KEY_COLUMNS)
        .agg(spans)
        .select(*KEY_COLUMNS, merged.alias("repeats"))
    )


def _remove_word_ranges(text: Column, repeats: Column) -> Column:
    """Return a struct of `text` with the given word ranges removed and `n_words`, its original word count."""

    @arrow_udf("text string, n_words long")
    def remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        cleaned, word_counts = [], []
        for rows, text_batch in iter_text_batches(texts):
            words = TokenizedTexts(text_batch, PRESERVE_CASE)
            word_counts += words.counts.tolist()
            for index, (original, spans) in enumerate(
                zip(text_batch, ranges[rows].to_pylist())
            ):
                byte_ranges = (
                    words.byte_ranges(index, span["start"], span["end"])
                    for span in spans
                )
                offsets = [
                    0,
                    *(offset for byte_range in byte_ranges for offset in byte_range),
                    len(original),
                ]
                cleaned.append(
                    b"".join(
                        original[start:stop]
                        for start, stop in zip(offsets[::2], offsets[1::2])
                    )
                )
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        fields = [
            pa.array(cleaned, pa.binary(), mask=null_mask).view(pa.string()),
            pa.array(word_counts, pa.int64()),
        ]
        return pa.StructArray.from_arrays(fields, ["text", "n_words"])

    return remove_ranges(text, repeats)
