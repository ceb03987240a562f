"""Detect benchmark contamination using an Aho-Corasick automaton over normalised text."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillstar.llm import columns
from tillstar.llm.documents import (
    KEY_COLUMNS,
    join_findings,
    select_keyed_texts,
    expand_struct,
)
from tillstar.llm.window_filter import may_share_window
from tillstar.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    merge_ranges,
    iter_text_batches,
)
from tillstar.storage.scratch import Workspace, materialize

_HIT_ARRAY_FIELDS = ("hit_words", "hit_spans", "item_ids")
_SPAN_ARRAY_DDL = "array<struct<start: long, end: long>>"
_SPAN_ARRAY_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_HIT_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": _SPAN_ARRAY_ARROW_TYPE,
        "hit_spans": _SPAN_ARRAY_ARROW_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 1 << 20,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Find spans matching `window` consecutive words of a benchmark item, or an entire shorter item.

    `benchmark` has an `item_id` and the text columns in `fields`, such as a question and its answer.
    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Adds
    `n_words`, `hit_words` (word ranges), `hit_spans` (code point ranges in the original text) and
    `item_ids` (distinct, sorted as strings). Ranges are zero-based and end-exclusive.

    A single automaton scans each text once, without a shuffle. It needs about 400 bytes of task
    memory per benchmark byte, so a benchmark larger than `automaton_bytes` is sharded. In that case
    a Bloom filter of at most `filter_bytes` rules out most texts first: the corpus is read twice
    regardless of the shard count, and only candidates are scanned per shard and shuffled. Both
    paths return the same rows.

    Texts that are null or have no words never match, on either side. An n-gram shared by several
    items counts for each; an item with a null id produces hits but is omitted from `item_ids`.
    Document ids may be null or duplicated, and other columns pass through. An empty benchmark
    produces no hits, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = explode(array(*fields)).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).where("text != ''")
    benchmark_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = math.ceil(benchmark_bytes / automaton_bytes)
    if n_shards <= 1:
        return expand_struct(docs, _build_hits_column(items, window))

    is_candidate = may_share_window(
        col("text"), items, window, min(benchmark_bytes, filter_bytes)
    )
    scanned_docs = _scan_in_shards(
        materialize(docs.where(is_candidate), "suspects"), items, window, n_shards
    )
    n_words = size(columns.extract_alphanumeric_words(col("text"))).cast("long")
    clean_docs = docs.where(~is_candidate).withColumns(
        {"n_words": n_words, **dict.fromkeys(_HIT_ARRAY_FIELDS, array())}
    )
    return scanned_docs.union(clean_docs)


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_benchmark_passages` finds no hits."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        find_benchmark_passages(wrapped, benchmark, **options)
        .where("size(hit_words) = 0")
        .select("row.*")
    )


def _scan_in_shards(
    docs: DataFrame, items: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Scan `docs` with one automaton per shard of `items`, sequentially, and add the merged hits."""
    with Workspace(docs.sparkSession, "benchmark") as workspace:
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        shard_hits = (
            expand_struct(
                select_keyed_texts(docs),
                _build_hits_column(items.where(shard_id == shard), window),
            ).drop("text")
            for shard in range(n_shards)
        )
        hits = reduce(DataFrame.union, map(workspace.store, shard_hits))
        aggregations = (
            flatten(collect_set(name)).alias(name) for name in _HIT_ARRAY_FIELDS
        )
        findings = materialize(
            hits.groupBy(*KEY_COLUMNS, "n_words").agg(*aggregations), "benchmark"
        )

    def build_columns(finding_cols: Mapping[str, Column]) -> dict[str, Column]:
        return {
            "n_words": finding_cols["n_words"],
            **{
                name: columns.merge_spans(
                    finding_cols[name]["start"], finding_cols[name]["end"]
                )
                for name in _HIT_ARRAY_FIELDS[:2]
            },
            "item_ids": sort_array(array_distinct(finding_cols["item_ids"])),
        }

    return join_findings(docs, findings, build_columns)


def _build_hits_column(items: DataFrame, window: int) -> Column:
    rows = items.select("item_id", col("text").cast("binary")).distinct().collect()
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [(item_id, bytes(text)) for item_id, text in rows]
    )

    @arrow_udf(
        f"n_words long, hit_words {_SPAN_ARRAY_DDL}, hit_spans {_SPAN_ARRAY_DDL}, item_ids array<string>"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(broadcast_items.value, window)
        for texts in batches:
            yield pa.array(
                [
                    hit
                    for _, chunk in iter_text_batches(texts)
                    for hit in _scan_texts(chunk, automaton)
                ],
                _HIT_ARROW_TYPE,
            )

    return scan("text")


def _build_automaton(
    items: Sequence[tuple[str | None, bytes]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and item ids.

    Patterns are padded with spaces so that only whole words match.
    """
    words = TokenizedTexts([text for _, text in items], ALPHANUMERIC)
    item_ids_by_phrase = defaultdict(set)
    for (item_id, _), first_word, n_words in zip(
        items, words.bounds.tolist(), words.counts.tolist()
    ):
        if ngram_size := min(window, n_words):
            starts = np.arange(first_word, first_word + n_words - ngram_size + 1)
            for phrase in words.phrases(starts, starts + ngram_size):
                item_ids_by_phrase[phrase].add(item_id)
    automaton = ahocorasick.Automaton()
    for phrase, item_ids in item_ids_by_phrase.items():
        automaton.add_word(
            _to_search_string(phrase), (phrase.count(b" "), item_ids - {None})
        )
    automaton.make_automaton()
    return automaton


def _scan_texts(
    texts: Sequence[bytes], automaton: ahocorasick.Automaton
) -> Iterator[dict]:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    for index, normalised_text in enumerate(
        words.phrases(words.bounds[:-1], words.bounds[1:])
    ):
        result = {
            "n_words": words.counts[index],
            "hit_words": [],
            "hit_spans": [],
            "item_ids": [],
        }
        if len(automaton) and (
            matches := list(automaton.iter(_to_search_string(normalised_text)))
        ):
            offsets = words.offsets[words.bounds[index] : words.bounds[index + 1] + 1]
            ends = np.searchsorted(offsets - offsets[0], [end for end, _ in matches])
            starts = ends - [ngram_size for _, (ngram_size, _) in matches]
            raw_bytes = np.frombuffer(texts[index], np.uint8)
            code_point_offsets = np.append(0, np.cumsum((raw_bytes & 0xC0) != 0x80))
            code_point_ranges = (
                code_point_offsets[bounds]
                for bounds in words.byte_ranges(index, starts, ends)
            )
            result["hit_words"] = list(zip(*merge_ranges(starts, ends)))
            result["hit_spans"] = list(zip(*merge_ranges(*code_point_ranges)))
            result["item_ids"] = sorted(
                set().union(*(item_ids for _, (_, item_ids) in matches))
            )
        yield result


def _to_search_string(normalised_text: bytes) -> str:
    """Decode one character per byte and add a leading space to match the existing trailing space."""
    return " " + normalised_text.decode("latin-1")
