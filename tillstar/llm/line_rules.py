"""Quality rules for within-document repetition and per-host boilerplate, using native Spark expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.llm import columns
from tillstar.llm.columns import let
from tillstar.llm.documents import KEY_COLUMNS, join_findings, select_keyed_texts
from tillstar.storage.scratch import Workspace, materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents with too little text remaining.

    A line is removed if it appears in more than `max_documents` of its host's documents and in more
    than `max_share` of them. A document must retain at least `min_words` words and `min_share_left`
    of its original word count.
    """

    max_documents: int = 3
    max_share: float = 0.005
    min_words: int = 10
    min_share_left: float = 0.3


def remove_common_lines(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove lines from `text` that appear in many documents from the same `host`.

    Lines are compared by hash, ignoring case, whitespace and numeric values. Exact duplicate
    documents count once, so duplication alone does not make a text boilerplate. Adds
    `n_lines_removed`, `n_words_left` and `depleted`, which flags the documents to reject. Texts
    are shuffled only if the cleaned `text` is selected.

    A null text stays null; null and empty texts are flagged as `depleted`. Blank lines are kept.
    Null hosts form their own group, a count exactly at a limit passes, and ids may be null or
    duplicated. Other columns pass through, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession, "lines", release_shuffles=True) as workspace:
        texts = select_keyed_texts(docs, xxhash64(host).alias("host"))
        fingerprints = workspace.store(
            texts.select(
                *KEY_COLUMNS, "host", _fingerprint_lines(col("text")).alias("lines")
            )
        )
        lines = fingerprints.withColumn(
            "n_words", columns.total(col("lines.words"))
        ).select(*KEY_COLUMNS, "host", "n_words", inline("lines"))
        common_lines = workspace.store(
            _find_frequent_lines(fingerprints, lines, limits, workspace)
        )
        removals = (
            lines.join(
                common_lines.withColumn("is_common", lit(True)),
                ["host", "line"],
                "left",
            )
            .groupBy(*KEY_COLUMNS, "host", "n_words")
            .agg(
                collect_set(when(col("is_common"), struct("number", "words"))).alias(
                    "lost"
                )
            )
        )
        findings = materialize(removals, "lines")

    def build_columns(finding_cols: Mapping[str, Column]) -> dict[str, Column]:
        removed_lines = coalesce(finding_cols["lost"], array())
        n_words = coalesce(finding_cols["n_words"], lit(0))
        n_words_left = n_words - columns.total(removed_lines["words"])
        return {
            "text": _remove_lines(col("text"), removed_lines["number"]),
            "n_lines_removed": size(removed_lines).cast("long"),
            "n_words_left": n_words_left,
            "depleted": (n_words_left < limits.min_words)
            | (n_words_left < n_words * limits.min_share_left),
        }

    return join_findings(docs, findings, build_columns, host=xxhash64(host))


def text_statistics(text: Column, window: int = 5) -> Column:
    """Return a struct of counts for a text. All counts are 0 if the text is null.

    The fields are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier line) and `n_repeat_words` (words covered by a repeated n-gram of `window` words).
    """
    text = columns.empty_if_null(text)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN)
    )

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": let(
                columns.hash_ngrams(words, window),
                lambda ngrams: _count_repeated_ngram_words(ngrams, window),
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(columns.extract_words(text), compute_counts)


def _fingerprint_lines(text: Column) -> Column:
    """Return the index (`number`), normalised hash (`line`) and word count (`words`) of each non-blank line."""

    def fingerprint_line(line: Column, line_number: Column) -> Column:
        return let(
            columns.extract_words(line),
            lambda words: struct(
                line_number.alias("number"),
                xxhash64(words).alias("line"),
                size(words).alias("words"),
            ),
        )

    normalised = regexp_replace(lower(columns.empty_if_null(text)), "[0-9]+", "0")
    return F.filter(
        transform(split(normalised, "\n"), fingerprint_line),
        lambda line: line["words"] > 0,
    )


def _find_frequent_lines(
    fingerprints: DataFrame,
    lines: DataFrame,
    limits: BoilerplateThresholds,
    workspace: Workspace,
) -> DataFrame:
    """Return the (`host`, `line`) pairs that exceed both document frequency thresholds."""
    doc_count = count_distinct("variant")
    host_counts = workspace.store(
        fingerprints.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    frequent = line_counts.where(col("documents") > limits.max_documents).join(
        host_counts, "host"
    )
    return frequent.where(
        col("documents") > col("host_documents") * limits.max_share
    ).select("host", "line")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining)
    ).otherwise(text)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_ngram_words(ngrams: Column, window: int) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once in `ngrams`."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return item["gram"].isin(
                get(sorted_ngrams, i - 1)["gram"], get(sorted_ngrams, i + 1)["gram"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return columns.total(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), lit(window))
            )
        )

    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("gram"), start.alias("start"))
    )
    count = let(
        let(sort_array(indexed_ngrams), find_repeat_starts), count_covered_words
    )
    return when(_count_duplicates(ngrams) > 0, count).otherwise(0)
