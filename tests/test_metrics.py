"""Tests for the sales metric model: field lookup, queries and publishing."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.exports import write_export
from tillstar.jobs.gold import (
    refresh_gold,
    build_gold_lakehouse,
    build_star_schema_lakehouse,
)
from tillstar.jobs.semantic import load_metric_view, publish_model
from tillstar.operators.conditions import Above, Below, Between, Not
from tillstar.operators.metric_model import (
    DerivedColumn,
    Dimension,
    Measure,
    MetricModel,
    UnknownTermError,
)
from tillstar.plans.layers import open_layers
from tillstar.plans.sales import sales_detail, sales_detail_preview
from tillstar.plans.sales_model import (
    ALL_MEASURES,
    PRICING_MODEL,
    RETURNS_MODEL,
    SALES_MODEL,
    sales_view,
)
from tillstar.storage.scratch import materialize


@pytest.fixture(scope="module")
def three_sales(spark, tmp_path_factory):
    base_sale = {"transaction_id": "T", "product_id": "P", "sales_channel": "Store"}
    sales = [
        {**base_sale, "quantity": 3, "selling_price": 19.995, "discount_amount": 5.0},
        {**base_sale, "quantity": 2, "selling_price": 10.0, "sales_channel": None},
        {
            **base_sale,
            "quantity": -1,
            "selling_price": 10.0,
            "discount_amount": 1.0,
            "product_id": "p",
        },
    ]
    return sales_view(
        spark,
        write_export(tmp_path_factory.mktemp("three"), transactions=sales),
        PRICING_MODEL,
    )


def test_model_definition_and_json_round_trip():
    assert [len(SALES_MODEL.joins), len(SALES_MODEL.dimensions), len(ALL_MEASURES)] == [
        3,
        17,
        8,
    ]
    assert MetricModel.from_json(SALES_MODEL.to_json()) == SALES_MODEL


@pytest.mark.parametrize(
    "term, name",
    [
        ("customer SEGMENT", "Customer Type"),
        ("segment", "Product Segment"),
        ("customer", "Customer Name"),
        ("Avg Transaction Value", "Average Transaction Value"),
        ("total_revenue", "Total Revenue"),
    ],
)
def test_field_lookup_matches_whole_term_case_insensitively(term, name):
    assert SALES_MODEL.field(term).name == name


@pytest.mark.parametrize("term", ["profit", "net", "channel"])
def test_unknown_measure_error_includes_term(three_sales, term):
    with pytest.raises(UnknownTermError, match=f"'{term}'"):
        three_sales.query([term])


def test_rejects_invalid_model_definitions():
    with pytest.raises(ValueError, match="'revenue' names both"):
        replace(SALES_MODEL, details=(Dimension(name="Revenue", column="store_id"),))
    with pytest.raises(ValueError, match="median"):
        Measure(name="Typical", aggregate="median", column="quantity")


def test_average_counts_sales_with_null_amount(three_sales):
    assert collect_dicts(three_sales.query(ALL_MEASURES)) == [
        {
            "transaction_count": 3,
            "total_revenue": Decimal("44.00"),
            "total_gross_amount": Decimal("70.00"),
            "total_quantity_sold": 4,
            "total_discount": Decimal("6.00"),
            "average_transaction_value": Decimal("14.67"),
            "unique_customers": 0,
            "unique_products": 2,
        }
    ]


@pytest.mark.parametrize(
    "values, count", [(["Store"], 2), ([None], 1), (["Store", None], 3), ([], 0)]
)
def test_filters_on_dimensions(three_sales, values, count):
    assert collect_tuples(three_sales.query(["count"], where={"channel": values})) == [
        (count,)
    ]


@pytest.mark.parametrize(
    "where, count",
    [
        ({"price": Between(10, "19.99")}, 2),
        ({"price": Between(10, 20), "sale quantity": Above(2)}, 1),
        ({"sale quantity": Below(2.5)}, 2),
        ({"channel": Not(["Online"])}, 2),
        ({"channel": Not([None])}, 2),
        ({"customer type": Not(["Prospect"])}, 0),
        ({"customer type": [None], "year": [None]}, 3),
        ({"customer id": Not(Above("A"))}, 0),
    ],
)
def test_range_and_negated_filters_exclude_nulls(three_sales, where, count):
    assert collect_tuples(three_sales.query(["count"], where=where)) == [(count,)]


def test_null_accepting_filter_does_not_treat_excluded_values_as_null(
    spark, awkward_export
):
    view = sales_view(spark, awkward_export)
    expected = view.query(["count"], ["segment"]).where(
        "product_segment IS NULL OR product_segment = 'BUDGET'"
    )
    assert_same_rows(
        view.query(["count"], ["segment"], {"segment": ["BUDGET", None]}), expected
    )


def test_by_each_dimension_applies_filters(shuffling, awkward_export):
    view = sales_view(shuffling, awkward_export).where(
        {"segment": Not(["PREMIUM"]), "quarter": [1, 4, None]}
    )
    profile_df = materialize(view.by_each_dimension(ALL_MEASURES), "profile")
    for dimension in ("Product Brand", "State", "Month Name", "Sales Channel"):
        expected = collect_tuples(view.query(ALL_MEASURES, [dimension]))
        assert expected
        assert_same_rows(
            profile_df.where(profile_df.dimension == dimension).drop("dimension"),
            expected,
        )


def test_expression_subtotals_are_computed_from_fact_rows(three_sales):
    rollup_df = three_sales.rollup(
        ["discount rate", "smallest sale", "largest sale", "product count"], ["channel"]
    )
    min_max = Decimal("-11.00"), Decimal("55.00")
    assert_same_rows(
        rollup_df,
        [
            (0, None, 6 / 70, *min_max, 2),
            (1, "Store", 6 / 50, *min_max, 2),
            (1, None, None, None, None, 1),
        ],
    )
    with pytest.raises(ValueError, match="own rows"):
        three_sales.summarised(["discount rate"], [])


def test_summed_column_can_be_grouping_key(shuffling, awkward_export):
    view = sales_view(shuffling, awkward_export)
    expected = view.fact.table().groupBy("quantity").sum("quantity")
    assert_same_rows(
        view.query(["units sold"], ["sale quantity"]), collect_tuples(expected)
    )


def test_sql_views_match_model_after_refresh(spark, awkward_export, empty_export):
    lakehouse = build_star_schema_lakehouse(spark, empty_export)
    view_name = publish_model(lakehouse)
    refresh_gold(
        lakehouse, SALES_MODEL.tables, source=open_layers(spark, awkward_export)
    )
    expected = collect_tuples(
        sales_view(spark, awkward_export).query(["revenue", "count"])
    )
    assert (
        collect_tuples(
            spark.sql(f"SELECT sum(net_sales_amount), count(*) FROM {view_name}")
        )
        == expected
    )

    schema = view_name.rpartition(".")[0]
    view_columns = {
        *spark.table(f"{schema}.product_sales").columns,
        *spark.table(f"{schema}.customer_sales").columns,
    }
    assert {
        "full_date",
        *(dimension.output for dimension in SALES_MODEL.dimensions),
    } <= view_columns


def test_query_deduplicates_requested_fields(three_sales):
    result_df = three_sales.query(["revenue", "sales"], ["channel", "Sales Channel"])
    assert result_df.columns == ["sales_channel", "total_revenue"]


def test_summary_query_matches_fact_query(spark, awkward_export):
    view = sales_view(spark, awkward_export)
    group_by = ["category", "quarter", "channel"]
    summary = view.summarised(ALL_MEASURES, group_by)
    assert_same_rows(
        summary.query(ALL_MEASURES, group_by[:2]),
        view.query(ALL_MEASURES, group_by[:2]),
    )


def test_republishing_replaces_model(spark, awkward_export):
    lakehouse = build_gold_lakehouse(spark, awkward_export, SALES_MODEL.tables)
    view_name = publish_model(lakehouse)
    measure = Measure(
        name="Hourly Takings",
        synonyms=("takings", "it's ${x}"),
        aggregate="sum",
        column="gross_amount",
    )
    assert (
        publish_model(lakehouse, replace(SALES_MODEL, measures=(measure,))) == view_name
    )
    published_view = load_metric_view(spark.newSession(), view_name)
    expected = collect_tuples(
        sales_view(spark, awkward_export).query(["gross sales"], ["brand"])
    )
    assert_same_rows(published_view.query(["takings"], ["brand"]), expected)
    with pytest.raises(UnknownTermError):
        published_view.query(["revenue"])


def test_derived_columns_match_across_stored_computed_and_sql_views(
    spark, awkward_export
):
    model = replace(
        RETURNS_MODEL,
        derived=(
            *RETURNS_MODEL.derived,
            DerivedColumn("is_anonymous", "CUSTOMER_ID IS NULL"),
        ),
        details=(Dimension(name="Is Anonymous", column="is_anonymous"),),
    )
    view_name = publish_model(build_star_schema_lakehouse(spark, awkward_export), model)
    group_by = ["is_anonymous", "is_return"]
    expected = collect_tuples(
        sales_view(spark, awkward_export, model).query(["returns"], group_by)
    )
    assert len(expected) == 6
    assert_same_rows(
        load_metric_view(spark, view_name).query(["returns"], group_by), expected
    )
    assert_same_rows(
        spark.table(view_name).select(*group_by).distinct(),
        [row[:2] for row in expected],
    )


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_preview_returns_twenty_detail_rows_and_fact_row_count(
    request, awkward_export, session
):
    spark = request.getfixturevalue(session)
    preview = collect_tuples(sales_detail_preview(spark, awkward_export))
    detail_rows = collect_tuples(sales_detail(spark, awkward_export))
    sample_rows = [row[:-1] for row in preview]
    assert len(sample_rows) == 20 and all(
        sample_rows.count(row) <= detail_rows.count(row) for row in sample_rows
    )
    assert {row[-1] for row in preview} == {
        sales_view(spark, awkward_export).fact.table().count()
    }
