"""Publish the sales model to the catalog so that every consumer uses the same definitions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.gold import build_star_schema_lakehouse
from tillstar.operators.literals import quoted
from tillstar.operators.metric_model import Join, MetricModel
from tillstar.operators.metrics import MetricView
from tillstar.plans.sales_model import ALL_MEASURES, SALES_MODEL
from tillstar.storage import catalog
from tillstar.storage.lakehouse import GOLD, SEMANTIC, Lakehouse

# The model's eight measures, as an analyst would write them against the published views.
_MEASURES_IN_PLAIN_SQL = """
    count(*) AS transaction_count,
    sum(net_sales_amount) AS total_revenue,
    sum(gross_amount) AS total_gross_amount,
    sum(quantity) AS total_quantity_sold,
    CAST(sum(discount_amount) AS decimal(22,2)) AS total_discount,
    CAST(round(sum(net_sales_amount) / count(*), 2) AS decimal(22,2)) AS average_transaction_value,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products
"""


def publish_model(
    lakehouse: Lakehouse, model: MetricModel = SALES_MODEL, name: str = "sales"
) -> str:
    """Create or replace the views of `model` over the gold tables, and return the main view's name.

    The view `name` keeps the fact's grain and only joins dimensions that cannot fan out, so plain SQL
    totals match the model's. Every other join gets its own view, `<join>_<name>`. The single-row
    view `<name>_model` holds the JSON model definition that `load_metric_view` reads.
    """
    fact_columns, *_ = [lakehouse.gold(table).columns for table in model.tables]
    joins = (
        replace(join, table=lakehouse.qualified(GOLD, join.table))
        for join in model.joins
    )
    bound_model = replace(
        model, fact=lakehouse.qualified(GOLD, model.fact), joins=tuple(joins)
    )
    existing_columns = {*fact_columns, *(column.name for column in model.derived)}

    def publish_view(view: str, query: str, comment: str) -> str:
        catalog.publish_view(
            lakehouse.spark, lakehouse.qualified(SEMANTIC, view), query, comment
        )
        return lakehouse.qualified(SEMANTIC, view)

    lakehouse.create_schema(SEMANTIC)
    extra_columns = [
        f"{column.expression} AS {column.name}" for column in model.derived
    ]
    extra_columns += [
        f"{d.column} AS `{d.output}`"
        for d in model.groupable
        if not d.join and d.output not in existing_columns
    ]
    fact_sql = f"(SELECT {', '.join(['*', *extra_columns])} FROM {bound_model.fact})"
    fixed_size_joins = [join for join in bound_model.joins if join.fixed_size]
    main_view = publish_view(
        name,
        _join_dimensions_sql(fact_sql, fixed_size_joins, bound_model, existing_columns),
        "One row per row of the fact",
    )
    for join in (join for join in bound_model.joins if not join.fixed_size):
        comment = f"The rows of {main_view}, once for each {join.name} that they match"
        publish_view(
            f"{join.name}_{name}",
            _join_dimensions_sql(main_view, [join], bound_model, existing_columns),
            comment,
        )
    # Escape $ to prevent ${...} substitution. Use a view because Spark redacts table properties containing "url".
    model_literal = quoted(bound_model.to_json().replace("$", "\\u0024"))
    publish_view(
        f"{name}_model",
        f"SELECT {model_literal} AS declaration",
        "Measures, dimensions, synonyms and formats",
    )
    return main_view


def load_metric_view(spark: SparkSession, view: str) -> MetricView:
    """Load the model published as `view` and bind it to the tables it references."""
    return MetricView.over(
        MetricModel.from_json(spark.table(f"{view}_model").first()[0]), spark.table
    )


def publish_metric_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model, and ask it for every measure by quarter, price segment and customer type."""
    view = publish_model(build_star_schema_lakehouse(spark, folder))
    dimensions = ["Quarter", "Product Segment", "Customer Type"]
    return load_metric_view(spark, view).query(ALL_MEASURES, dimensions)


def publish_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model and query every measure from each of its three views in plain SQL."""
    lakehouse = build_star_schema_lakehouse(spark, folder)
    publish_model(lakehouse)
    group_column_by_view = {
        "sales": "sales_channel",
        "product_sales": "product_category",
        "customer_sales": "state",
    }
    statements = (
        f"SELECT '{view}' AS view_name, quarter, {column} AS group_value, {_MEASURES_IN_PLAIN_SQL} "
        f"FROM {lakehouse.qualified(SEMANTIC, view)} GROUP BY quarter, {column}"
        for view, column in group_column_by_view.items()
    )
    return spark.sql(" UNION ALL ".join(statements))


def _join_dimensions_sql(
    relation: str, joins: Sequence[Join], model: MetricModel, existing_columns: set[str]
) -> str:
    """Build SQL that left-joins dimensions to `relation`, using the source column name on an alias collision."""
    dimensions = (d for d in model.groupable if d.join in {join.name for join in joins})
    columns = (
        f"{d.join}.{d.column} AS `{d.column if d.output in existing_columns else d.output}`"
        for d in dimensions
    )
    join_clauses = (
        f"LEFT JOIN {join.table} AS {join.name} ON fact.{join.key} = {join.name}.{join.key}"
        for join in joins
    )
    return f"SELECT {', '.join(['fact.*', *columns])} FROM {relation} AS fact {' '.join(join_clauses)}"
