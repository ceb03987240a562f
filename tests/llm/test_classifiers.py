"""Tests for the quality and toxicity classifiers. The low-quality text and insults are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tillstar.llm import queries
from tillstar.llm.quality_model import fit_quality_model, minimise_pu_risk
from tillstar.llm.toxicity import fit_toxicity_model
from tillstar.llm.toxicity_dictionaries import (
    CompressionScorer,
    Windows,
    train_dictionaries,
)

INSULTS = ("grubwit", "oaf", "fopdoodle", "clodpate", "lickspittle")
LABEL_SCHEMA = "doc_id long, toxic int"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "same"),
    (3, "same"),
    (3, "same"),
    (4, " ".join(generate_words(200_000, "long"))),
]


def generate_sentences(seed):
    words = generate_words(random.Random(seed).randint(60, 300), seed, 400)
    return " ".join(
        f"{word}." if i % 11 == 10 else word for i, word in enumerate(words)
    )


def junk(seed):
    text = generate_sentences(seed)
    return [text.upper(), text.replace(" ", " | "), f"{text[:5]} " * 90][seed % 3]


def generate_toxic_text(seed):
    words = generate_sentences(seed).split()
    rng = random.Random(seed)
    for _ in range(len(words) // 30):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def assert_edge_cases_are_scored(spark, score_fn):
    scored_rows = collect_dicts(
        score_fn(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert len({(row["text"] or "", row["score"]) for row in scored_rows}) == 3
    assert_conflicting_columns_preserved(scored_rows)
    assert collect_dicts(score_fn(table(spark, []))) == []


def spam(seed):
    words = generate_sentences(seed).split()
    rng = random.Random(seed)
    words[5::11] = rng.choices(["bets", "pill", "loan", "cash"], k=len(words[5::11]))
    return " ".join(words)


@pytest.mark.parametrize(("good", "unwanted"), [(240, junk), (510, junk), (450, spam)])
def test_quality_model_learns_without_negative_labels(spark, good, unwanted):
    docs = table(
        spark,
        [(n, generate_sentences(n) if n < good else unwanted(n)) for n in range(600)],
    )
    trusted_df = table(
        spark,
        [(None,), (0,), (10**6,), *((n,) for n in range(0, good, 3))],
        "doc_id long",
    )
    model = fit_quality_model(with_conflicting_columns(docs), trusted_df)
    assert model.prior == pytest.approx(good / 600, abs=0.04)
    assert (
        sum(
            (row["score"] >= 0.5) != (row["doc_id"] < good)
            for row in collect_dicts(model.corpus_scores())
        )
        < 10
    )
    assert_edge_cases_are_scored(spark, model.score)


def test_trusted_documents_define_the_positive_class(spark):
    docs = table(
        spark, [(n, junk(n) if n < 120 else generate_sentences(n)) for n in range(600)]
    )
    scores_df = fit_quality_model(
        docs, docs.where("doc_id < 100"), max_trusted=70
    ).corpus_scores()
    assert (
        sum(
            (row["score"] >= 0.5) != (row["doc_id"] < 120)
            for row in collect_dicts(scores_df)
        )
        < 10
    )


def test_negative_class_risk_stays_non_negative():
    # Each sample has a unique feature, so a model could overfit by accepting only the trusted samples.
    features = np.column_stack([np.ones(40), np.eye(40)])
    sample_weights = np.full(20, 1 / 20)
    coefficients = minimise_pu_risk(
        features[:20], sample_weights, features[20:], sample_weights, prior=0.8
    )
    assert np.mean(1 / (1 + np.exp(-features[20:] @ coefficients))) == pytest.approx(
        0.8, abs=0.05
    )


def test_quality_scores_are_neutral_without_trusted_documents(spark):
    docs = table(spark, EDGE_CASE_ROWS[:5])
    empty_df = table(spark, [])
    assert [
        row["score"]
        for row in collect_dicts(fit_quality_model(docs, empty_df).corpus_scores())
    ] == [0.5] * 5
    assert collect_dicts(fit_quality_model(empty_df, docs).corpus_scores()) == []


def test_toxicity_model_learns_without_overfitting_to_near_duplicates(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_sentences(n))
        for n in range(600)
    ]
    rows += [
        (1000 + n, f"{generate_toxic_text(7)} with harmless yellow daffodils {n}")
        for n in range(40)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1000 + n, 1) for n in range(40)
    ]
    labels += [(None, 1), (1, None), (0, 0), (10**6, 1)]
    model = fit_toxicity_model(table(spark, rows), table(spark, labels, LABEL_SCHEMA))
    test_df = table(
        spark, [*rows[400:600], (601, "harmless yellow daffodils " * 3), (602, None)]
    )
    assert (
        sum(
            (row["score"] >= 0.7) != (row["doc_id"] % 5 == 0)
            for row in collect_dicts(model.score(test_df))
        )
        == 0
    )
    assert_edge_cases_are_scored(spark, model.score)


def test_inflections_seen_once_are_flagged_by_shared_stem():
    inflections = sorted({f"grubw{suffix}" for suffix in generate_words(40, "endings")})
    texts = [
        f"{generate_sentences(n)} {word} {generate_sentences(-n)}"
        for n, word in enumerate(inflections + ["daffodil"] * 160)
    ]
    windows = Windows.of([text.encode() for text in texts], 1)
    scorer = CompressionScorer(
        *train_dictionaries(windows, np.arange(len(texts)) < len(inflections))
    )
    flagged = [
        window.decode().strip()
        for window in windows.distinct
        if scorer.gain(window) >= 5
    ]
    assert sorted(flagged) == inflections


def test_multi_word_windows_detect_toxic_phrases_of_benign_words(spark):
    def generate_text(doc_id):
        phrase = ["rot in mud", "mud in rot"][doc_id % 2]
        return " ".join(
            f"{word} {phrase}" if i % 40 == 0 else word
            for i, word in enumerate(generate_words(150, doc_id))
        )

    docs = table(spark, [(n, generate_text(n)) for n in range(200)])
    model = fit_toxicity_model(
        docs,
        table(spark, [(n, 1 - n % 2) for n in range(150)], LABEL_SCHEMA),
        window_words=3,
    )
    assert all(
        (row["score"] >= 0.7) == (row["doc_id"] % 2 == 0)
        for row in collect_dicts(model.score(docs))
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 0), (3, 0)], 0, 0.3), ([(3, 1)], 0.7, 1)],
)
def test_toxicity_model_handles_empty_or_single_class_labels(spark, labels, low, high):
    docs = table(spark, EDGE_CASE_ROWS[:5])
    model = fit_toxicity_model(
        with_conflicting_columns(docs), table(spark, labels, LABEL_SCHEMA)
    )
    assert all(low <= row["score"] <= high for row in collect_dicts(model.score(docs)))


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_recall_meets_thresholds(
    spark, large_export, query, label, least_recall
):
    labels_df = queries.read_table(spark, large_export, "labels")
    eval_df = query(spark, large_export).where("held_out").join(labels_df, "doc_id")
    recall = dict(
        eval_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert recall[1] >= least_recall and recall[0] >= 0.97


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, sample_export, tmp_path, query):
    scores_df = query(spark, sample_export)
    held_out_ids = {row["doc_id"] for row in collect_dicts(scores_df.where("held_out"))}
    labels = pq.read_table(f"{sample_export}/labels.parquet").to_pandas()
    labels.loc[labels.doc_id.isin(held_out_ids), ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_export}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), scores_df)
