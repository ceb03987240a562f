"""Tests that the ML models beat simple baselines on held-out data and handle small or empty training sets."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit, upper

from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tillstar.models import deal_win, forecast, industry, segments
from tillstar.periods import REPORTING_YEAR, Period
from tillstar.plans.gold_sql import with_layer_ctes
from tillstar.plans.layers import open_layers
from tillstar.plans.sales import daily_category_revenue, revenue_trend
from tillstar.plans.sales_model import sales_view
from tillstar.plans.sales_sql import DAILY_CATEGORY_REVENUE_SQL

IS_TRAINING_DEAL = (
    "(is_closed AND is_won IS NOT NULL AND close_date < DATE '2026-07-01') IS TRUE"
)
IS_TRAINING_CUSTOMER = "(industry IS NOT NULL AND created_date < '2025-01-01') IS TRUE"

parametrize_small_exports = pytest.mark.parametrize(
    "export", ["awkward_export", "empty_export"]
)


def table(folder, sql):
    return run_sql(folder, with_layer_ctes(sql)).to_pandas()


def roc_auc(labels, scores):
    labels = labels.astype(bool).to_numpy()
    ranks = scores.rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_deal_win_model_beats_lead_source_baseline(spark, large_export):
    deals = table(
        large_export, f"SELECT *, {IS_TRAINING_DEAL} AS trains FROM silver_opportunity"
    )
    deals = deals[deals.is_deleted.eq(False)].fillna({"lead_source": "none given"})
    training = deals[deals.trains].astype({"is_won": float})
    holdout = deals[~deals.trains & deals.is_closed.eq(True) & deals.is_won.notna()]
    win_rates = holdout.lead_source.map(training.groupby("lead_source").is_won.mean())
    baseline_auc = roc_auc(holdout.is_won, win_rates.fillna(training.is_won.mean()))

    scored = (
        deal_win.deal_win_model(spark, large_export)
        .toPandas()
        .dropna(subset="actual_won")
    )
    assert len(scored) == len(holdout) > 1000
    assert roc_auc(scored.actual_won, scored.win_probability) > baseline_auc


@parametrize_small_exports
def test_scores_all_non_training_deals_without_target_leakage(request, spark, export):
    folder = request.getfixturevalue(export)
    scored_df = deal_win.deal_win_model(spark, folder)
    sql = f"""
        SELECT id AS opportunity_id, if(is_closed, is_won, NULL) AS actual_won
        FROM silver_opportunity WHERE NOT is_deleted AND NOT ({IS_TRAINING_DEAL})
    """
    valid_df = scored_df.where("win_probability BETWEEN 0 AND 1")
    assert_matches_sql(valid_df.drop("win_probability"), folder, with_layer_ctes(sql))

    layers = open_layers(spark, folder)
    altered_outcomes_df = layers.silver("opportunity").withColumns(
        {
            "is_won": expr(f"if({IS_TRAINING_DEAL}, is_won, NOT is_won)"),
            "stage_name": lit("Closed Won"),
            "probability": lit(100.0),
        }
    )
    rescored_df = deal_win.score_deals(
        altered_outcomes_df, layers.gold("dim_customer"), deal_win.TRAINING_CUTOFF
    )
    assert_same_rows(rescored_df.drop("actual_won"), scored_df.drop("actual_won"))


def test_industry_model_beats_majority_class_baseline(spark, large_export):
    sql = (
        f"SELECT mode(industry) AS most FROM dim_customer WHERE {IS_TRAINING_CUSTOMER}"
    )
    majority_class = table(large_export, sql).most[0]
    labelled = (
        industry.industry_from_description(spark, large_export).toPandas().dropna()
    )
    assert len(labelled) > 200
    accuracy = (labelled.predicted_industry == labelled.industry).mean()
    assert accuracy > (labelled.industry == majority_class).mean() + 0.15


@parametrize_small_exports
def test_classifies_all_non_training_descriptions_case_insensitively(
    request, spark, export
):
    folder = request.getfixturevalue(export)
    predictions_df = industry.industry_from_description(spark, folder)
    sql = f"""
        SELECT customer_id, industry FROM dim_customer
        WHERE trim(description, ' ') <> '' AND NOT ({IS_TRAINING_CUSTOMER})
    """
    valid_df = predictions_df.where("predicted_industry IN ('Retail', 'Hotels')")
    assert_matches_sql(
        valid_df.drop("predicted_industry"), folder, with_layer_ctes(sql)
    )

    customers_df = open_layers(spark, folder).gold("dim_customer")
    uppercase_df = customers_df.withColumn("description", upper("description"))
    assert_same_rows(
        industry.predict_industries(uppercase_df, industry.TRAINING_CUTOFF),
        predictions_df,
    )


def test_industry_model_supports_many_classes(shuffling):
    customers_df = shuffling.range(1801).selectExpr(
        "string(id) AS customer_id",
        "concat('Industry ', id % 600) AS industry",
        "if(id = 1800, 'unheard of', concat('makers of item', id % 600)) AS description",
        "timestamp(if(id < 1200, '2020-01-01', '2026-01-01')) AS created_date",
    )
    predictions_df = industry.predict_industries(customers_df, industry.TRAINING_CUTOFF)
    assert predictions_df.where("predicted_industry = industry").count() == 601


def test_trend_and_forecast_support_dates_outside_reporting_calendar(
    spark, sample_export
):
    new_year_period = Period(date(2025, 12, 26), date(2026, 1, 5))
    daily_df = (
        revenue_trend(spark, sample_export, new_year_period)
        .groupBy("full_date")
        .sum("revenue")
    )
    sql = """
        SELECT transaction_date, sum(net_sales_amount) FROM fact_sales LEFT JOIN dim_product USING (product_id)
        WHERE transaction_date BETWEEN '2025-12-26' AND '2026-01-05' GROUP BY 1
    """
    assert_same_rows(
        daily_df,
        [
            tuple(row.values())
            for row in run_sql(sample_export, with_layer_ctes(sql)).to_pylist()
        ],
    )
    year_end_df = forecast.revenue_forecast(
        spark, sample_export, Period(date(2025, 12, 30), date(2025, 12, 31))
    )
    assert not year_end_df.where(
        "actual_revenue > 0 AND forecast_revenue IS NOT NULL"
    ).isEmpty()


def test_forecast_beats_daily_mean_baseline(spark, large_export):
    predictions = forecast.revenue_forecast(spark, large_export).toPandas()
    actual = predictions.actual_revenue.astype(float)
    assert (predictions.forecast_revenue - actual).abs().sum() < (
        predictions.baseline_revenue - actual
    ).abs().sum()


@parametrize_small_exports
def test_forecast_covers_all_categories_and_ignores_future_sales(
    request, spark, export
):
    folder = request.getfixturevalue(export)
    forecast_df = forecast.revenue_forecast(spark, folder)
    sql = f"""
        SELECT category, full_date AS forecast_date, revenue AS actual_revenue,
               avg(revenue) FILTER (full_date < '2026-11-01') OVER (PARTITION BY category)
                   AS baseline_revenue
        FROM ({DAILY_CATEGORY_REVENUE_SQL}) QUALIFY full_date BETWEEN '2026-11-01' AND '2026-11-28'
    """
    finite_df = forecast_df.where("abs(forecast_revenue) < 1e300")
    assert_matches_sql(finite_df.drop("forecast_revenue"), folder, sql)

    daily_df = daily_category_revenue(sales_view(spark, folder), REPORTING_YEAR)
    altered_df = daily_df.withColumn(
        "revenue", expr("if(full_date < '2026-11-01', revenue, 7)")
    )
    reforecast_df = forecast.forecast_from(altered_df, date(2026, 11, 1)).where(
        "forecast_date <= '2026-11-28'"
    )
    assert_same_rows(
        reforecast_df.drop("actual_revenue"), forecast_df.drop("actual_revenue")
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, large_export):
    customers = segments.customer_segments(spark, large_export).toPandas()
    features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = pd.DataFrame(
        {
            k: ((features - centroid) ** 2).sum(axis=1)
            for k, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.idxmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        (features - centroids.loc[customers.segment].to_numpy()) ** 2
    ).sum().sum() <= features.size / 2


@parametrize_small_exports
def test_assigns_rfm_features_and_segment_to_every_customer(request, spark, export):
    folder = request.getfixturevalue(export)
    sql = """
        SELECT customer_id, CAST(DATE '2026-12-01' - max(transaction_date) AS INTEGER) AS recency_days,
               count(*) AS frequency,
               CAST(coalesce(sum(net_sales_amount), 0) AS DECIMAL(22, 2)) AS monetary
        FROM fact_sales
        WHERE customer_id IS NOT NULL AND transaction_date BETWEEN '2026-01-01' AND '2026-11-30'
        GROUP BY ALL
    """
    segmented_df = segments.customer_segments(spark, folder).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(segmented_df.drop("segment"), folder, with_layer_ctes(sql))


def test_single_customer_forms_one_segment(spark):
    rfm_df = spark.sql(
        "SELECT 'A' AS customer_id, 1 AS recency_days, 2 AS frequency, -3 AS monetary"
    )
    assert_same_rows(segments.with_segments(rfm_df, 5), [("A", 1, 2, -3, 0)])
