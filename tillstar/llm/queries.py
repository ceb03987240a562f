"""Queries that run each corpus operator on a folder of tables and return a compact result for auditing.

The folder contains `documents` (doc_id, text, source), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, quality, toxic), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillstar.llm import columns
from tillstar.llm.decontamination import find_benchmark_passages
from tillstar.llm.documents import expand_struct
from tillstar.llm.jaccard import jaccard_join
from tillstar.llm.license_templates import BASE_PHRASES
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.line_rules import remove_common_lines, text_statistics
from tillstar.llm.main_text import extract_main_text
from tillstar.llm.packing import PackingResult, pack_documents
from tillstar.llm.quality_model import fit_quality_model
from tillstar.llm.secret_scan import SECRET_PATTERNS, find_secret_spans
from tillstar.llm.substrings import remove_repeated_passages
from tillstar.llm.toxicity import ToxicityModel, fit_toxicity_model

QUALITY_CUTOFF = 0.3
TOXICITY_CUTOFF = 0.7

_TOKENIZER_FILENAME = "byte_bpe_50k.json"
_EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    text_hash = sha2(array_join(columns.extract_words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def ngram_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 on three-word shingles."""
    near_duplicates = jaccard_join(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )
    return near_duplicates.labelled().select("doc_id", "n_shingles", "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's symbol and repetition counts, and whether it passes per-host common line removal."""
    stats = expand_struct(
        read_table(spark, folder, "documents"), text_statistics(col("text"))
    )
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return remove_common_lines(stats, host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~col("depleted")).alias("kept"),
        "n_lines_removed",
        "n_words_left",
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    n_hit = columns.total_span_length(col("hit_words"))
    return find_benchmark_passages(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, both by the three base phrases and by all templates."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    notices, base = col("notices"), col("base")
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "base", F.filter(notices, lambda notice: notice["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base["start"]).cast("long").alias("first_word"),
        array_max(base["start"]).cast("long").alias("last_word"),
        format_labels(base).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["similarity"]), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained on the positive labels from four of five folds."""
    is_held_out = _assign_fold(5) == 0
    trusted = read_table(spark, folder, "labels").where(
        ~is_held_out & (col("quality") == 1)
    )
    model = fit_quality_model(read_table(spark, folder, "documents"), trusted)
    return _select_predictions(model.corpus_scores(), is_held_out, QUALITY_CUTOFF)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per known pattern, and all spans including entropy-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanned = read_table(spark, folder, "documents").withColumn(
        "secrets", find_secret_spans(col("text"))
    )
    return scanned.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    return piece_report(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity with a model trained on the labels from two of three folds."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(
        train_toxicity_model(docs, folder).score(docs),
        _assign_fold(3) == 1,
        TOXICITY_CUTOFF,
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> PackingResult:
    """Pack `docs` into 2048-token sequences. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILENAME
    )
    return pack_documents(docs, tokenizer_file, _EOS_TOKEN_ID, sequence_length=2048)


def piece_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` and return each piece's position and checksum."""
    packing = pack_corpus(docs, tokenizer_dir)
    with_checksums = packing.pieces.withColumn("ids_crc32", crc32("ids"))
    return with_checksums.join(packing.layout, "piece").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on `docs` using the labels in `folder`, holding out a third for evaluation."""
    return fit_toxicity_model(
        docs,
        read_table(docs.sparkSession, folder, "labels").where(_assign_fold(3) != 1),
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _select_predictions(
    scored: DataFrame, is_held_out: Column, cutoff: float
) -> DataFrame:
    predicted = (col("score") >= cutoff).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
