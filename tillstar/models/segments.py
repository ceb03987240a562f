"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, greatest, lit, log1p

from tillstar.functions.money import sum_or_zero
from tillstar.operators.calendar import during
from tillstar.periods import RUN_DATE, Period
from tillstar.plans.layers import open_layers
from tillstar.storage.scratch import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")

_MAX_ITERATIONS = 50
# Convergence tolerance in standard deviations: k-means stops when no centroid moves further than this.
_TOLERANCE = 0.01
_SEED = 7


def customer_segments(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE, segments: int = 5
) -> DataFrame:
    """Cluster customers by their year-to-date RFM features."""
    fact_df = open_layers(spark, folder).gold("fact_sales")
    return with_segments(compute_rfm_features(fact_df, run_date), segments)


def compute_rfm_features(fact_df: DataFrame, run_date: date) -> DataFrame:
    """Compute each customer's `recency_days`, `frequency` and `monetary` value for the year to `run_date`."""
    sales_df = during(fact_df, "transaction_date", Period.year_until(run_date))
    return (
        sales_df.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            datediff(lit(run_date), F.max("transaction_date")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_or_zero("net_sales_amount").alias("monetary"),
        )
    )


def with_segments(rfm_df: DataFrame, segments: int) -> DataFrame:
    """Add a zero-based `segment` by clustering the log-transformed, standardized RFM features."""
    customers_df = materialize(rfm_df, "buying-habits")
    if customers_df.isEmpty():
        return customers_df.withColumn("segment", lit(0))
    log_features = (
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    )
    vectors_df = customers_df.withColumn("point", array_to_vector(array(*log_features)))
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    scaled_df = scaler.fit(vectors_df).transform(vectors_df)
    # The default block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, seed=_SEED, solver="row"
    )
    clustered_df = kmeans.fit(scaled_df).transform(scaled_df)
    return clustered_df.select(*rfm_df.columns, col("prediction").alias("segment"))
