"""Predict a customer's industry from its CRM description with multinomial naive Bayes.

The model is a table of word counts per industry, so there is no limit on vocabulary size or class count.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    md5,
    min_by,
    regexp_extract_all,
    size,
    struct,
    upper,
    when,
)

from tillstar.functions.text import blank_to_null
from tillstar.operators.joins import balanced_join
from tillstar.plans.layers import open_layers
from tillstar.storage.scratch import materialize

TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

_SMOOTHING = 0.5

# Logarithms are summed as fixed-point integers, so the result is independent of summation order.
_FIXED_POINT_SCALE = 1_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def industry_from_description(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on customers created before `cutoff`, and predict for all other customers with a description."""
    return predict_industries(open_layers(spark, folder).gold("dim_customer"), cutoff)


def predict_industries(customers_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the `predicted_industry` of each customer that has a description and is outside the training set.

    The prediction is the most likely industry among those sharing a word with the description, falling
    back to the most frequent industry. Ties are broken by industry name, ascending.
    """
    # Uppercase first so that forms such as sharp s (U+00DF) and SS normalize to the same text.
    text = lower(upper("description"))
    tokenized_df = customers_df.where(
        blank_to_null("description").isNotNull()
    ).withColumns(
        {"words": regexp_extract_all(text, lit(_WORD_PATTERN), 0), "text_id": md5(text)}
    )
    is_training = (isnotnull("industry") & (col("created_date") < cutoff)).eqNullSafe(
        True
    )
    train_df = tokenized_df.where(is_training)
    inference_df = tokenized_df.where(~is_training)

    totals_df = train_df.groupBy("industry").agg(
        count("*").alias("rows"), F.sum(size("words")).alias("length")
    )
    industries_df = materialize(totals_df, "industries")
    counts_df = (
        train_df.select("industry", explode("words").alias("word"))
        .groupBy("industry", "word")
        .count()
    )
    classified_df = _classify_texts(
        inference_df.select("text_id", "words").distinct(),
        materialize(counts_df, "words"),
        industries_df,
    )
    most_frequent = lit(industries_df.agg(_argmax_industry(col("rows"))).first()[0])
    predicted_df = balanced_join(
        inference_df.drop("words"),
        classified_df,
        "text_id",
        "left",
        ["customer_id"],
        unique="right",
    )
    return predicted_df.select(
        "customer_id",
        "industry",
        coalesce("best", most_frequent).alias("predicted_industry"),
    )


def _classify_texts(
    texts_df: DataFrame, counts_df: DataFrame, industries_df: DataFrame
) -> DataFrame:
    """Return the highest-scoring industry per `text_id`, in the column `best`.

    Each in-vocabulary word is first scored as if unseen for the industry, and a join adds the correction
    for observed (word, industry) pairs. A row with a null industry counts the in-vocabulary words.
    """
    vocabulary_df = counts_df.select("word").distinct()
    corrections_df = counts_df.select(
        "word",
        "industry",
        _fixed_point_log(1 + col("count") / _SMOOTHING).alias("credit"),
    )
    weights_df = corrections_df.union(vocabulary_df.select("word", lit(None), lit(1)))
    term_freq_df = (
        texts_df.select("text_id", explode("words").alias("word"))
        .groupBy("text_id", "word")
        .count()
    )
    partial_scores_df = (
        balanced_join(
            term_freq_df, weights_df, "word", "inner", ["text_id"], unique="right"
        )
        .groupBy("text_id", "industry")
        .agg(F.sum(col("count") * col("credit")).alias("credit"))
        .withColumn(
            "known",
            F.max(when(isnull("industry"), col("credit"))).over(
                Window.partitionBy("text_id")
            ),
        )
    )
    unseen_prob = _SMOOTHING / (col("length") + _SMOOTHING * vocabulary_df.count())
    score = (
        _fixed_point_log(col("rows"))
        + col("known") * _fixed_point_log(unseen_prob)
        + col("credit")
    )
    candidates_df = balanced_join(
        partial_scores_df,
        industries_df,
        "industry",
        "inner",
        ["text_id"],
        unique="right",
    )
    return candidates_df.groupBy("text_id").agg(_argmax_industry(score))


def _argmax_industry(score: Column) -> Column:
    return min_by("industry", struct(-score, "industry")).alias("best")


def _fixed_point_log(value: Column) -> Column:
    return F.round(log(value) * _FIXED_POINT_SCALE).cast("bigint")
