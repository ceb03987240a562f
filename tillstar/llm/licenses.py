"""Detect license notices by diagonal voting, using native Spark operations.

Each word trigram in a document is joined to its positions in the templates. Hits from the same
notice share a *diagonal*, the document position minus the template position; an inserted or deleted
word shifts later hits to an adjacent diagonal. Bands of diagonals with enough votes are then
verified against the document's words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    flatten,
    greatest,
    lag,
    length,
    levenshtein,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillstar.llm import columns
from tillstar.llm.columns import let
from tillstar.llm.documents import (
    KEY_COLUMNS,
    join_findings,
    select_keyed_texts,
    unused_column_prefix,
)
from tillstar.llm.license_templates import TEMPLATES, LicenseTemplate
from tillstar.operators.literals import literal_rows

_NGRAM_SIZE = 3
_MAX_BROADCAST_CHARS = 4 << 20

# For fuzzy matching: the fraction of a template's n-grams that must match, and the number of
# template words per unit of gap allowed between neighbouring diagonals in a band.
_MIN_VOTE_RATIO = 0.4
_WORDS_PER_SHIFT = 4


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add `n_words` and `notices`, which lists every match of the `templates` in each text.

    A notice has `start` and `end` word offsets (zero-based, end-exclusive), a `template` index, a
    `label` and a `similarity` (one minus the normalised edit distance). Notices are sorted by those
    fields, and overlapping or tied matches are all reported. Words are runs of letters, digits and
    non-ASCII characters. Only texts containing a word from a key phrase are shuffled for verification.

    A null or empty text has no notices. Ids may be null or duplicated, other columns pass through,
    and empty input returns no rows.
    """
    template_tokens = [columns.tokenize_phrase(template.text) for template in templates]
    if not template_tokens or min(map(len, template_tokens)) < _NGRAM_SIZE:
        raise ValueError(
            f"Give one or more templates of at least {_NGRAM_SIZE} words each"
        )
    key_phrases = (
        columns.tokenize_phrase(template.key or template.text) for template in templates
    )
    keywords = lit(sorted({max(phrase, key=len) for phrase in key_phrases}))

    catalog = _build_template_catalog(docs.sparkSession, templates)
    can_broadcast = (
        sum(len(template.text) for template in templates) <= _MAX_BROADCAST_CHARS
    )
    join_hint = "broadcast" if can_broadcast else "merge"
    bands = _merge_diagonals(
        _compute_diagonal_votes(select_keyed_texts(docs), catalog, join_hint)
    ).join(catalog.hint(join_hint), "template")
    candidate = struct("start", "end", "template", "label", "wording", "key")
    candidates = (
        bands.where("votes >= least_votes")
        .groupBy(KEY_COLUMNS)
        .agg(collect_list(candidate).alias("spans"))
    )

    def summarise_words(words: Column) -> Column:
        normalised_text = when(arrays_overlap(words, keywords), array_join(words, " "))
        return struct(
            size(words).cast("long").alias("count"), normalised_text.alias("spelled")
        )

    temp_col = unused_column_prefix(docs, "words")

    def build_columns(finding_cols: Mapping[str, Column]) -> dict[str, Column]:
        words = split(col(temp_col)["spelled"], " ")
        notices = let(
            words,
            lambda doc_words: _verified(
                finding_cols["spans"], doc_words, min_similarity
            ),
        )
        return {
            "n_words": col(temp_col)["count"],
            "notices": coalesce(notices, array()),
        }

    prepared = docs.withColumn(
        temp_col, let(columns.extract_alphanumeric_words(col("text")), summarise_words)
    )
    return join_findings(prepared, candidates, build_columns).drop(temp_col)


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        {"template": index, **asdict(template)}
        for index, template in enumerate(templates)
    ]
    words = columns.extract_alphanumeric_words(col("text"))
    is_exact = col("key").isNull()
    ngram_count = size(words) - _NGRAM_SIZE + 1
    return literal_rows(
        spark, rows, "template int, label string, text string, key string"
    ).select(
        "template",
        "label",
        array_join(words, " ").alias("wording"),
        array_join(
            columns.extract_alphanumeric_words(coalesce("key", "text")), " "
        ).alias("key"),
        when(is_exact, ngram_count)
        .otherwise(ceil(ngram_count * _MIN_VOTE_RATIO))
        .alias("least_votes"),
        when(is_exact, 0)
        .otherwise(ceil(size(words) / _WORDS_PER_SHIFT))
        .alias("reach"),
    )


def _compute_diagonal_votes(
    texts: DataFrame, catalog: DataFrame, join_hint: str
) -> DataFrame:
    """Collect the matched template positions and their word span per document, template and diagonal."""

    def explode_ngrams(words: Column) -> Column:
        return posexplode(columns.hash_ngrams(words, _NGRAM_SIZE))

    template_ngrams = catalog.select(
        "template",
        "reach",
        explode_ngrams(split("wording", " ")).alias("place", "gram"),
    )
    doc_ngrams = texts.select(
        *KEY_COLUMNS,
        explode_ngrams(columns.extract_alphanumeric_words(col("text"))).alias(
            "position", "gram"
        ),
    )
    return (
        doc_ngrams.join(template_ngrams.hint(join_hint), "gram")
        .repartition(*KEY_COLUMNS)
        .groupBy(
            *KEY_COLUMNS,
            "template",
            "reach",
            (col("position") - col("place")).alias("diagonal"),
        )
        .agg(
            collect_set("place").alias("places"),
            F.min("position").alias("start"),
            (F.max("position") + _NGRAM_SIZE).alias("end"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most `reach` apart into bands, counting each template position once."""
    window_spec = Window.partitionBy(*KEY_COLUMNS, "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window_spec) > col("reach")
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(window_spec))
        .groupBy(*KEY_COLUMNS, "template", "band")
        .agg(
            size(array_distinct(flatten(collect_list("places")))).alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def _verified(spans: Column, words: Column, min_similarity: float) -> Column:
    """Return the spans that contain their template's key phrase and score at least `min_similarity`."""

    def pad(phrase: Column) -> Column:
        return concat(lit(" "), phrase, lit(" "))

    def score_span(span: Column) -> Column:
        def compute_similarity(text: Column) -> Column:
            max_length = greatest(length(text), length(span["wording"]))
            has_key = pad(text).contains(pad(span["key"]))
            return when(has_key, 1 - levenshtein(text, span["wording"]) / max_length)

        span_text = array_join(columns.between(words, span["start"], span["end"]), " ")
        output_fields = (
            span[field].alias(field) for field in ("start", "end", "template", "label")
        )
        return struct(
            *output_fields, let(span_text, compute_similarity).alias("similarity")
        )

    return sort_array(
        F.filter(
            transform(spans, score_span),
            lambda span: span["similarity"] >= min_similarity,
        )
    )
