"""Read-only data quality reports that evaluate the silver rules against the bronze tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillstar.operators.quality import build_rule_report, find_violations
from tillstar.plans.layers import open_layers
from tillstar.plans.silver import (
    ACCOUNT,
    INVENTORY,
    OPPORTUNITY,
    PRODUCT_CATALOG,
    TRANSACTIONS,
    SilverTable,
    clean_transactions,
)


def quality_report_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return passed and failed row counts per rule for point-of-sale transactions."""
    return _build_quality_report(spark, folder, TRANSACTIONS)


def quality_report_database(spark: SparkSession, folder: str) -> DataFrame:
    """Return passed and failed row counts per rule for products and inventory."""
    return _build_quality_report(spark, folder, PRODUCT_CATALOG, INVENTORY)


def quality_report_crm(spark: SparkSession, folder: str) -> DataFrame:
    """Return passed and failed row counts per rule for accounts and deals."""
    return _build_quality_report(spark, folder, ACCOUNT, OPPORTUNITY)


def find_sales_violations(bronze: DataFrame) -> DataFrame:
    """Return the raw sales records that violate any rule, along with the rules they fail."""
    raw_df = bronze.drop("_rescued_data", "_ingestion_timestamp")
    cleaned_df = clean_transactions(
        raw_df.withColumn("received", struct("*")), keep=["received"]
    )
    return find_violations(cleaned_df, TRANSACTIONS.rules).select(
        "received.*", "failed_rules", "action"
    )


def _build_quality_report(
    spark: SparkSession, folder: str, *tables: SilverTable
) -> DataFrame:
    layers = open_layers(spark, folder)
    reports = (
        build_rule_report(
            table.clean(layers.bronze(table.name)), table.rules, table.name
        )
        for table in tables
    )
    return reduce(DataFrame.unionByName, reports)
