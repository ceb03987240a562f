import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    alphanumeric_words,
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, collect_dicts
from tillstar.llm import queries, queries_sql
from tillstar.llm.decontamination import filter_uncontaminated, find_benchmark_passages
from tillstar.llm.window_filter import may_share_window

ITEM_SCHEMA = "item_id long, text string"

parametrize_size_limits = pytest.mark.parametrize(
    "sizes",
    [{}, {"automaton_bytes": 400}, {"automaton_bytes": 400, "filter_bytes": 8}],
    ids=["one_automaton", "several", "overfull_filter"],
)


def brute_force(text, items, window):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, alphanumeric_words(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        item_ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + width]) in item_ngrams
        ):
            hit_positions.update(range(start, start + width))
            item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@parametrize_size_limits
def test_hits_match_brute_force_across_size_limits(spark, sizes):
    items = [(n, " ".join(generate_words(3 + n, n, 4))) for n in range(14)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "no id"),
        (22, "Shared."),
        (23, "shared"),
        (23, "shared"),
    ]
    rows = [(n, ", ".join(generate_words(n, -n, 4)).title()) for n in range(70)]
    rows += [
        (None, "no ID"),
        (80, None),
        (81, "unshared sharedness"),
        (82, "(shared)"),
        (82, "(shared)"),
    ]
    rows += [(83, " ".join([*generate_words(60_000, "long"), "shared"]))]
    docs = with_conflicting_columns(table(spark, rows))
    annotated_df = find_benchmark_passages(
        docs, table(spark, items, ITEM_SCHEMA), window=5, **sizes
    )
    results = collect_dicts(annotated_df)
    assert len(results) == len(rows)
    for row in results:
        hit_positions = [
            pos
            for span in row["hit_words"]
            for pos in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["item_ids"]) == brute_force(
            row["text"], items, 5
        )
    assert_conflicting_columns_preserved(results)


def test_question_and_answer_spans_index_into_original_text(spark):
    text = "😀 Été:  WHAT is\n2+2?? Surely four-ish, née five."
    benchmark = table(
        spark,
        [("q", "What is 2 + 2?", "née five")],
        "item_id string, question string, answer string",
    )
    [row] = collect_dicts(
        find_benchmark_passages(
            table(spark, [(1, text)]), benchmark, ["question", "answer"]
        )
    )
    assert [text[span["start"] : span["end"]] for span in row["hit_spans"]] == [
        "WHAT is\n2+2",
        "née five",
    ]


@parametrize_size_limits
def test_uncontaminated_rows_are_unchanged(spark, sizes):
    docs = with_conflicting_columns(
        table(spark, [(1, "the answer"), (2, "clean"), (3, None)])
    )
    clean_df = filter_uncontaminated(
        docs,
        table(
            spark,
            [(1, "answer"), (2, " ".join(generate_words(100, "item")))],
            ITEM_SCHEMA,
        ),
        **sizes,
    )
    assert collect_dicts(clean_df.orderBy("doc_id")) == collect_dicts(
        docs.where("doc_id > 1").orderBy("doc_id")
    )


@parametrize_size_limits
def test_handles_empty_corpus_or_benchmark(spark, sizes):
    assert (
        filter_uncontaminated(
            table(spark, [(1, "text")]), table(spark, [], ITEM_SCHEMA), **sizes
        ).count()
        == 1
    )
    assert (
        collect_dicts(
            find_benchmark_passages(
                table(spark, []),
                table(spark, [(1, "text " * 99)], ITEM_SCHEMA),
                **sizes,
            )
        )
        == []
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    items = [generate_words(3 + n % 40, f"item {n}") for n in range(200)]
    contaminated_rows = [
        (n, " ".join([*generate_words(50, n), *item[-10:], "end"]))
        for n, item in enumerate(items)
    ]
    clean_rows = [(-n, " ".join(generate_words(500, -n))) for n in range(1, 300)]
    benchmark = table(
        spark, [*enumerate(map(" ".join, items)), (None, None)], ITEM_SCHEMA
    )
    is_candidate = may_share_window(
        col("text"), benchmark, window=10, filter_bytes=24_000
    )
    candidate_ids = {
        row["doc_id"]
        for row in collect_dicts(
            table(spark, [*contaminated_rows, *clean_rows, (None, None)]).where(
                is_candidate
            )
        )
    }
    assert (
        candidate_ids >= set(range(200))
        and len(candidate_ids) < 210
        and None not in candidate_ids
    )


def test_corpus_is_scanned_twice_regardless_of_benchmark_shard_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = table(spark, [(n, " ".join(generate_words(80, n))) for n in range(100)])
    benchmark = table(
        spark,
        [(n, " ".join(generate_words(30, n))) for n in range(90, 110)],
        ITEM_SCHEMA,
    )
    clean_df = filter_uncontaminated(
        docs.mapInArrow(count_rows, docs.schema), benchmark, automaton_bytes=600
    )
    assert sorted(row["doc_id"] for row in collect_dicts(clean_df)) == list(range(90))
    assert rows_read.value == 200


def test_query_matches_reference_sql(spark, sample_export):
    result_df = queries.benchmark_overlap(spark, sample_export)
    assert_matches_sql(result_df, sample_export, queries_sql.BENCHMARK_OVERLAP_SQL)
