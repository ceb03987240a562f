"""Tests for the end-to-end pipeline and the operators' query plans. The credential is fake."""

import os
import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, length, udf
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tillstar.llm import queries
from tillstar.llm.documents import diff_documents
from tillstar.llm.jaccard import jaccard_join
from tillstar.llm.line_rules import remove_common_lines
from tillstar.llm.substrings import remove_repeated_passages
from tillstar.storage.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ids(docs):
    return {row["doc_id"] for row in collect_dicts(docs.select("doc_id"))}


def test_stages_filter_and_redact_documents_before_packing(spark, sample_export):
    stage_dfs = [queries.read_table(spark, sample_export, "documents")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_export), name))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    all_ids, detoxified_ids, deduplicated_ids, decontaminated_ids, redacted_ids = map(
        ids, stage_dfs
    )

    labels = queries.read_table(spark, sample_export, "labels")
    toxic = ids(labels.where("toxic = 1"))
    benign = ids(labels.where("toxic = 0"))
    assert len(toxic & detoxified_ids) < 0.4 * len(toxic) and len(
        benign - detoxified_ids
    ) < 0.02 * len(benign)
    assert stage_dfs[2].groupBy("text").count().where("count > 1").isEmpty() and len(
        deduplicated_ids
    ) > 0.75 * len(detoxified_ids)
    assert decontaminated_ids == deduplicated_ids - ids(
        queries.benchmark_overlap(spark, sample_export).where("contaminated")
    )
    assert (
        redacted_ids == decontaminated_ids < deduplicated_ids < detoxified_ids < all_ids
    )
    assert [
        df.where("text RLIKE '[0-9a-f]{32}'").isEmpty() for df in stage_dfs[3:]
    ] == [False, True]
    assert stage_dfs[4].where(length("text") != col("n_chars")).isEmpty()
    assert ids(corpus_pipeline.run_pipeline(spark, sample_export)) == redacted_ids


def test_cli_writes_retained_documents_tokens_and_decisions(
    spark, sample_export, tmp_path
):
    output = tmp_path / "training"
    corpus_pipeline.main([sample_export, str(output)], spark)
    names = ("documents", "decisions", "sequences")
    retained_df, decisions_df, sequences_df = (
        spark.read.parquet(str(output / name)) for name in names
    )

    dropped_ids = [
        row["doc_id"] for row in collect_dicts(decisions_df.where("action = 'dropped'"))
    ]
    assert sorted([*dropped_ids, *ids(retained_df)]) == sorted(
        ids(queries.read_table(spark, sample_export, "documents"))
    )
    redacted_df = decisions_df.where("action = 'changed' AND stage = 'secrets'")
    assert (
        ids(redacted_df)
        == ids(retained_df.where(col("text").contains("[SECRET]")))
        != set()
    )

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected_tokens = [
        [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for row in collect_dicts(retained_df)
    ]
    actual_tokens = [
        np.frombuffer(row["ids"], "<u4")[: row["n_tokens"]]
        for row in collect_dicts(sequences_df)
    ]
    assert np.array_equal(
        np.sort(np.concatenate(actual_tokens)), np.sort(np.concatenate(expected_tokens))
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([sample_export, str(output)], spark)


def test_diff_reports_dropped_and_changed_documents(spark):
    unchanged = [(1, "same"), (2, None), (3, "twice"), (3, "twice")]
    before = with_conflicting_columns(
        table(
            spark,
            [*unchanged, (4, "longer"), (5, None), (None, "no id"), *[(6, "ab")] * 2],
        )
    )
    after = table(spark, [*unchanged, (4, "long"), (6, "ab")])
    expected = [
        (4, "changed", 2),
        (5, "dropped", 0),
        (None, "dropped", 5),
        (6, "changed", 2),
    ]
    assert_same_rows(diff_documents(before, after), expected)
    assert collect_dicts(diff_documents(table(spark, []), table(spark, []))) == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_and_accepts_empty_input(
    spark, sample_export, name, stage
):
    texts = [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        (-4, "password=made-up-value"),
    ]
    rows = [
        (*row, None, None, None)
        for row in [*texts, (-5, " ".join(generate_words(100_000, "long")))]
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    result = stage(spark, docs, sample_export)
    assert ids(result) == ids(docs)
    if name != "packing":
        assert result.dtypes == docs.dtypes and result.count() == len(rows)
        assert_conflicting_columns_preserved(collect_dicts(result))
    assert (
        collect_dicts(stage(spark, table(spark, [], DOCUMENT_SCHEMA), sample_export))
        == []
    )


@pytest.mark.parametrize(
    ("query", "absent"),
    [
        (queries.quality_rules, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (queries.license_scan, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (queries.secret_scan, "Python|Arrow|Pandas|Exchange"),
        (queries.html_main_text, "Exchange|ArrowEvalPython.*ArrowEvalPython"),
        (queries.benchmark_overlap, "Exchange|ArrowEvalPython.*ArrowEvalPython"),
        (queries.toxicity_scores, "Exchange|ArrowEvalPython.*ArrowEvalPython"),
    ],
)
def test_physical_plan_avoids_expensive_operators(
    spark, sample_export, capsys, query, absent
):
    query(spark, sample_export).explain()
    assert not re.search(absent, capsys.readouterr().out, re.DOTALL)


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: remove_repeated_passages(docs).drop("repeats"),
        lambda docs: jaccard_join(docs).labelled(),
        remove_common_lines,
        queries.piece_report,
    ],
    ids=["passages", "near_duplicates", "lines", "packing"],
)
def test_task_retries_do_not_change_results(spark, sample_export, operator):
    @udf("bigint")
    def fail_on_first_attempt(doc_id):
        if doc_id == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return doc_id

    docs = queries.read_table(spark, sample_export, "documents")
    assert_same_rows(
        operator(docs.withColumn("doc_id", fail_on_first_attempt("doc_id"))),
        operator(docs),
    )
