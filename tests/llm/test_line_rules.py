import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    split_words,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tillstar.llm import queries
from tillstar.llm.line_rules import (
    BoilerplateThresholds,
    remove_common_lines,
    text_statistics,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_unique_line(seed, n_words=12):
    return " ".join(generate_words(n_words, seed))


def test_statistics_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a\na\n a\n\n\na",
        "😀 <b>#1</b>\x0b|",
        "x " * 6,
        "a b c d e f a b c d e",
    ]
    texts += [" ".join(generate_words(count, count, 3)) for count in range(40)] + [
        generate_unique_line("long", 60_000) * 2
    ]
    result_df = table(spark, enumerate(texts)).select(
        text_statistics(col("text")).alias("counts")
    )
    assert_same_rows(result_df.select("counts.*"), map(statistics, texts))


def test_removes_line_only_on_hosts_where_it_exceeds_threshold(shuffling):
    hosts = ["big"] * 4 + ["at the limit"] * 3 + [None] * 4
    footers = [f"Page {n} of  20\r" if n % 2 else f"PAGE {n} OF 7" for n in range(11)]
    rows = [
        (n, f"{generate_unique_line(n)}\n\n{footers[n]}\n{footers[n]}", host)
        for n, host in enumerate(hosts)
    ]
    result_df = remove_common_lines(table(shuffling, rows, SOURCE_DOCUMENT_SCHEMA))
    expected = [
        (
            (n, text, 0, 20)
            if host == "at the limit"
            else (n, f"{generate_unique_line(n)}\n", 2, 12)
        )
        for n, text, host in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines_removed", "n_words_left"), expected
    )


def test_removes_line_only_above_max_share_of_host_documents(spark):
    rows = [
        (n, f"{generate_unique_line(n)}\n{'rare' if n < 5 else 'usual'}", "host")
        for n in range(20)
    ]
    result_df = remove_common_lines(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        limits=BoilerplateThresholds(max_share=0.25),
    )
    assert_same_rows(
        result_df.select("doc_id", "n_lines_removed"),
        [(n, int(n >= 5)) for n in range(20)],
    )


def test_flags_depleted_documents_and_handles_edge_case_rows(spark):
    menu_line = generate_unique_line("menu", 40)
    duplicate_line = generate_unique_line("copied")
    rows = [
        (n, f"{menu_line}\n{generate_unique_line(n, count)}", "h")
        for n, count in [(1, 0), (2, 9), (3, 17), (4, 18)]
    ]
    rows += [
        (5, None, "h"),
        (6, "", "h"),
        (None, duplicate_line, "h"),
        (7, duplicate_line, "h"),
        (7, duplicate_line, "h"),
    ]
    rows += [
        (7, duplicate_line, "other"),
        (8, duplicate_line, "h"),
        (9, duplicate_line, "h"),
    ]
    result_df = remove_common_lines(
        with_conflicting_columns(table(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    )
    assert_same_rows(
        result_df.select("doc_id", "depleted"),
        [(row[0], row[0] in (1, 2, 3, 5, 6)) for row in rows],
    )
    assert result_df.where("text IS NULL").count() == 1
    assert_conflicting_columns_preserved(collect_dicts(result_df))


def test_handles_empty_input(spark):
    assert (
        collect_dicts(remove_common_lines(table(spark, [], SOURCE_DOCUMENT_SCHEMA)))
        == []
    )


def test_query_keeps_good_documents_and_matches_brute_force(spark, sample_export):
    text_by_id = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(queries.read_table(spark, sample_export, "documents"))
    }
    results = collect_dicts(queries.quality_rules(spark, sample_export))
    assert len(results) == len(text_by_id)
    for row in results:
        counts = statistics(text_by_id[row["doc_id"]])
        assert tuple(row.values())[1:7] == (
            *counts,
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0],
        )
    assert not any(row["kept"] and row["base_failed"] for row in results)
    assert sum(row["kept"] for row in results) > 0.97 * sum(
        not row["base_failed"] for row in results
    )
