"""Predict deal win probability with logistic regression on features available when the deal opens."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, log2, when

from tillstar.operators.joins import balanced_join
from tillstar.operators.ranking import greatest_per_key
from tillstar.plans.layers import open_layers
from tillstar.storage.scratch import materialize, new_scratch_path

TRAINING_CUTOFF = date(2026, 7, 1)

# Stage, probability and forecast category are excluded to avoid target leakage.
_CATEGORICAL_COLUMNS = ("lead_source", "opportunity_type", "industry")
_FEATURE_COLUMNS = (*_CATEGORICAL_COLUMNS, "has_amount", "amount_doublings")

_HASHED_FEATURES = 1 << 14
_REGULARISATION = 0.01
_ITERATIONS = 25
_TYPICAL_AMOUNT = 50_000
_MAX_AMOUNT = 1e15


def deal_win_model(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on deals closed before `cutoff`, and score all other non-deleted deals."""
    layers = open_layers(spark, folder)
    return score_deals(
        layers.silver("opportunity"), layers.gold("dim_customer"), cutoff
    )


def score_deals(
    deals_df: DataFrame, customers_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return the `win_probability` of each deal outside the training set, with its actual outcome if known."""
    features_df = _with_features(deals_df.where("NOT is_deleted"), customers_df)
    closed_before_cutoff = (
        col("is_closed") & isnotnull("is_won") & (col("close_date") < cutoff)
    )
    is_training = closed_before_cutoff.eqNullSafe(True)
    scored_df = _predict_win_probability(
        features_df.where(is_training), features_df.where(~is_training)
    )
    return scored_df.select(
        col("id").alias("opportunity_id"),
        when(col("is_closed"), col("is_won")).alias("actual_won"),
        # Round because the low-order bits of a distributed floating-point sum are nondeterministic.
        F.round("win_probability", 6).alias("win_probability"),
    )


def _with_features(deals_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    accounts_df = customers_df.selectExpr("customer_id AS account_id", "industry")
    industries_df = greatest_per_key(accounts_df, ["account_id"], ["industry"])
    amount = col("amount")
    has_amount = amount.between(1, _MAX_AMOUNT).eqNullSafe(True)
    log2_amount_ratio = when(
        has_amount, F.round(log2(amount / _TYPICAL_AMOUNT), 1)
    ).otherwise(0.0)
    return balanced_join(
        deals_df, industries_df, "account_id", "left", ["id"], unique="right"
    ).select(
        "id",
        "is_closed",
        "is_won",
        "close_date",
        *_CATEGORICAL_COLUMNS,
        has_amount.alias("has_amount"),
        log2_amount_ratio.alias("amount_doublings"),
    )


def _predict_win_probability(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Fit on `train_df` and add `win_probability` to `inference_df`.

    Deals with identical features and label are aggregated into one weighted example, so the cost of
    fitting doesn't grow with the number of deals.
    """
    grouped = train_df.groupBy(
        *_FEATURE_COLUMNS, col("is_won").cast("double").alias("label")
    )
    examples_df = materialize(grouped.agg(count("*").alias("deals")), "deal-examples")
    win_rate = examples_df.selectExpr("sum(label * deals) / sum(deals)").first()[0]
    if win_rate in (None, 0, 1):
        return inference_df.withColumn(
            "win_probability", lit(0.5 if win_rate is None else win_rate)
        )

    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=_FEATURE_COLUMNS, outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="deals", regParam=_REGULARISATION, maxIter=_ITERATIONS
    )
    # Save and reload: a freshly fitted model references the session, which cannot always be serialized to executors.
    model_path = new_scratch_path(train_df.sparkSession, "deal-model")
    regression.fit(hasher.transform(examples_df)).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(inference_df)
    )
    return scored_df.withColumn(
        "win_probability", vector_to_array(col("probability"))[1]
    )
