"""Forecast daily revenue per category with a linear trend and multiplicative day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    lit,
    regr_intercept,
    regr_slope,
    signum,
    try_divide,
    weekday,
    when,
)

from tillstar.periods import Period
from tillstar.plans.sales import daily_category_revenue
from tillstar.plans.sales_model import sales_view

FORECAST_PERIOD = Period.days_from(date(2026, 11, 1), 28)

# Training values are clipped to within this many median absolute deviations (MAD) of the median.
_OUTLIER_DEVIATIONS = 8


def revenue_forecast(
    spark: SparkSession, folder: str, period: Period = FORECAST_PERIOD
) -> DataFrame:
    """Return forecast and actual daily revenue for `period`, training on the year's earlier days."""
    training_period = Period.year_until(period.first)
    daily_df = daily_category_revenue(
        sales_view(spark, folder), Period(training_period.first, period.last)
    )
    return forecast_from(daily_df, period.first)


def forecast_from(daily_df: DataFrame, start_date: date) -> DataFrame:
    """Fit each category's gap-free series before `start_date`, and forecast from that date onward.

    The baseline is the mean daily training revenue. Categories with no training sales are excluded.
    Each window partition holds one row per day, regardless of sales volume.
    """
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", weekday("full_date"))
    is_training = col("full_date") < start_date
    observed = col("known")
    clipped = col("tamed")
    day = col("day")
    median = col("middle")
    max_deviation = col("reach")

    series_df = (
        daily_df.withColumns(
            {
                "known": when(is_training, col("revenue").cast("double")),
                "day": datediff("full_date", lit(start_date)),
                "training_sales": F.sum(when(is_training, col("sales"))).over(
                    category_window
                ),
            }
        )
        .withColumn("middle", F.median(observed).over(category_window))
        .withColumn(
            "reach",
            F.median(F.abs(observed - median)).over(category_window)
            * _OUTLIER_DEVIATIONS,
        )
        .withColumn("tamed", _clip_outliers(observed, median, max_deviation))
    )
    # Sum in date order to make the floating-point results deterministic.
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    category_frame = category_window.orderBy("full_date").rowsBetween(*unbounded)
    weekday_frame = weekday_window.orderBy("full_date").rowsBetween(*unbounded)
    level = avg(clipped).over(category_frame)
    trend = (
        regr_intercept(clipped, day).over(category_frame)
        + regr_slope(clipped, day).over(category_frame) * day
    )
    seasonality = coalesce(
        try_divide(avg(clipped).over(weekday_frame), level), lit(1.0)
    )
    fitted_df = series_df.select(
        "category",
        col("full_date").alias("forecast_date"),
        col("revenue").alias("actual_revenue"),
        avg(observed).over(category_frame).alias("baseline_revenue"),
        (coalesce(trend, level) * seasonality).alias("forecast_revenue"),
        (~is_training & (col("training_sales") > 0)).alias("is_wanted"),
    )
    return fitted_df.where("is_wanted").drop("is_wanted")


def _clip_outliers(value: Column, median: Column, max_deviation: Column) -> Column:
    """Clip `value` to within `max_deviation` of `median`. A mostly constant series (zero MAD) is not clipped."""
    is_outlier = (max_deviation > 0) & (F.abs(value - median) > max_deviation)
    return when(is_outlier, median + signum(value - median) * max_deviation).otherwise(
        value
    )
