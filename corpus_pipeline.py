"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the other input tables.
Results are materialized between stages, so losing an executor only recomputes part of one stage.
"""

import argparse
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, size, when

from tillstar.llm.decontamination import filter_uncontaminated
from tillstar.llm.documents import diff_documents, unused_column_prefix
from tillstar.llm.jaccard import jaccard_join
from tillstar.llm.queries import (
    TOXICITY_CUTOFF,
    pack_corpus,
    piece_report,
    read_table,
    train_toxicity_model,
)
from tillstar.llm.secret_scan import redact_spans, find_secret_spans
from tillstar.session import build_session
from tillstar.storage.filesystem import Location
from tillstar.storage.scratch import Workspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept; with no labels, nothing is dropped."""
    return docs.where(
        train_toxicity_model(docs, sf_dir).probability(col("text")) < TOXICITY_CUTOFF
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on five-word shingles, keeping the lowest ID per component.

    Rows with a null ID, null text or no words are never treated as duplicates.
    """
    return jaccard_join(docs, shingle_words=5, threshold=0.8).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return filter_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. Rows without secrets are unchanged."""
    spans_col = unused_column_prefix(docs, "secrets")
    redacted_df = docs.withColumn(spans_col, find_secret_spans(col("text")))
    redacted_df = redacted_df.withColumn(
        "text", redact_spans(col("text"), col(spans_col))
    )
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(spans_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row per piece. Null or empty text yields only an EOS token."""
    return piece_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Intermediate results are cleaned up afterwards."""
    stage_name, final_stage = STAGES[-1]
    with Workspace(spark, "pipeline", release_shuffles=True) as workspace:
        *_, docs = _iter_stage_inputs(spark, sf_dir, workspace)
        return materialize(final_stage(spark, docs, sf_dir), stage_name)


def write_training_set(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Run the pipeline, write three tables to the new directory `output_dir`, and return a per-stage summary.

    `documents` holds the retained documents, `decisions` those that a stage dropped or modified, and
    `sequences` the padded token IDs for training. `sequences` is written last, so it marks a completed run.
    """
    target = Location(spark, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already; name a new folder")
    with Workspace(spark, "pipeline", release_shuffles=True) as workspace:
        stage_inputs = list(_iter_stage_inputs(spark, input_dir, workspace))
        transitions = zip(STAGES, pairwise(stage_inputs))
        stage_diffs = (
            diff_documents(*dfs).withColumn("stage", lit(name))
            for (name, _), dfs in transitions
        )
        reduce(DataFrame.union, stage_diffs).write.parquet(str(target / "decisions"))
        stage_inputs[-1].write.parquet(str(target / "documents"))
        pack_corpus(stage_inputs[-1]).sequences().write.parquet(
            str(target / "sequences")
        )
    by_stage = spark.read.parquet(str(target / "decisions")).groupBy("stage", "action")
    return by_stage.agg(
        count("*").alias("n_documents"), F.sum("n_chars_lost").alias("n_chars_lost")
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the documents, decisions and sequences"
    )
    args = parser.parse_args(argv)
    write_training_set(spark or build_session(), args.folder, args.output).show()


def _iter_stage_inputs(
    spark: SparkSession, input_dir: str, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield the input DataFrame of each stage in order."""
    docs = read_table(spark, input_dir, "documents")
    yield docs
    for _, stage in STAGES[:-1]:
        docs = workspace.store(stage(spark, docs, input_dir))
        yield docs


if __name__ == "__main__":
    main()
