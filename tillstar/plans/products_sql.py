"""Reference SQL for the product reports."""

from tillstar.plans.gold_sql import with_layer_ctes
from tillstar.plans.requests_sql import PRODUCT_JOIN, REVENUE_AND_COUNT
from tillstar.plans.sqltext import sum_amount_or_zero

TOP_PRODUCTS_PER_CATEGORY_SQL = with_layer_ctes(f"""
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id)
            AS INTEGER) AS revenue_rank,
       product_id, total_revenue, transaction_count,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM (SELECT category, product_id, {REVENUE_AND_COUNT} FROM fact_sales {PRODUCT_JOIN} GROUP BY ALL)
QUALIFY revenue_rank <= 10
""")

RETURNS_BY_PRODUCT_SQL = with_layer_ctes(f"""
SELECT product_id,
       count(*) FILTER (quantity > 0) AS sale_count,
       count(*) FILTER (quantity < 0) AS return_count,
       CAST(sum(greatest(quantity, 0)) AS BIGINT) AS units_sold,
       CAST(-sum(least(quantity, 0)) AS BIGINT) AS units_returned,
       {sum_amount_or_zero("net_sales_amount", "quantity > 0")} AS sales_revenue,
       {sum_amount_or_zero("net_sales_amount", "quantity < 0")} AS returns_revenue,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM silver_transactions WHERE quantity <> 0 GROUP BY product_id
""")

PRODUCT_PRICE_CHANGES_SQL = with_layer_ctes("""
SELECT *, (new_price - old_price) / old_price AS change_ratio
FROM (
    SELECT product_id, start_at AS changed_at,
           lag(max(unit_price)) OVER (PARTITION BY product_id ORDER BY start_at) AS old_price,
           max(unit_price) AS new_price
    FROM silver_product_catalog GROUP BY product_id, start_at
) WHERE old_price <> new_price
""")

PRODUCT_NAME_OVERRIDES_SQL = with_layer_ctes("""
SELECT product_id, product_name, display_name, words_changed
FROM dim_product JOIN (
    SELECT product_name,
           string_agg(coalesce(spelling, written), ' ' ORDER BY place) AS display_name,
           CAST(count(*) FILTER (spelling <> written) AS INTEGER) AS words_changed
    FROM (
        SELECT product_name, unnest(words) AS written, generate_subscripts(words, 1) AS place
        FROM (SELECT DISTINCT product_name, string_split(product_name, ' ') AS words FROM dim_product)
    ) LEFT JOIN name_spellings ON word = nullif(lower(written), '')
    GROUP BY product_name
) USING (product_name)
""")
