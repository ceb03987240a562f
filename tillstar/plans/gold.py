"""The gold layer: a sales star schema, with inventory as a second fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, min_by, struct

from tillstar.functions.dates import date_key, month_key
from tillstar.functions.text import match_key
from tillstar.operators.calendar import MONTH_KEY
from tillstar.operators.joins import (
    among,
    balanced_join,
    materialize_if_large,
    split_by_bloom_filter,
)
from tillstar.operators.quality import drop_failing
from tillstar.operators.ranking import greatest_per_key
from tillstar.operators.sizes import fills_tasks
from tillstar.operators.skew import Sampler, planning_sample, find_duplicate_keys
from tillstar.operators.versions import current_versions
from tillstar.plans.silver import SALE_COLUMNS, TRANSACTIONS, clean_transactions
from tillstar.storage.scratch import materialize

DEAL_KEY = "deal_key"

# Columns used to salt a skewed deal key, distributing its sales across tasks.
_SALT_COLUMNS = ("net_sales_amount",)

# Maximum number of files per month partition that may be written without rebalancing.
_MAX_FILES_PER_MONTH = 1000

_FACT_KEYS = ("transaction_id", "product_id", "store_id", "customer_id", "date_key")
FACT_COLUMNS = (*_FACT_KEYS, *(name for name in SALE_COLUMNS if name not in _FACT_KEYS))


@dataclass(frozen=True)
class GoldTable:
    """A gold table that `build` computes from the silver tables in `inputs`. `key` is not enforced."""

    name: str
    comment: str
    key: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    is_stamped: bool = False


def customers(accounts: DataFrame) -> DataFrame:
    """Build the customer dimension from current, non-deleted accounts, using their billing address."""
    return current_versions(accounts, "is_deleted").selectExpr(
        "id AS customer_id",
        "customer_name",
        "customer_type",
        *(f"billing_{field} AS {field}" for field in ("city", "state", "country")),
        "billing_state_code",
        "billing_country_code",
        "industry",
        "annual_revenue",
        "number_of_employees",
        "description",
        "phone",
        "website",
        "created_date",
    )


def products(catalog: DataFrame) -> DataFrame:
    """Return current product versions, with no fallback to an older version if silver dropped one."""
    return current_versions(catalog).select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "product_segment",
        "unit_price",
        "supplier_name",
        "launch_date",
        "updated_at",
    )


def stock(inventory: DataFrame) -> DataFrame:
    """Return current stock positions, including those whose product is not in the catalog."""
    return inventory.drop("processed_at")


def sales(
    transactions: DataFrame,
    deals: DataFrame,
    keep: Sequence[str] = (),
    sampler: Sampler | None = None,
    details: Sequence[DataFrame] = (),
) -> DataFrame:
    """Build the sales fact by joining transactions to deals on the deal key and adding the date key.

    A sale appears once per matching deal, or once with a null customer if none matches. `keep` lists
    extra columns to retain from `transactions`, and `sampler` provides a sample of their deal keys.
    The `details` tables are left-joined on `customer_id` to the deals first, since there are far fewer
    deals than sales.
    """
    keyed_sales, links = with_deal_key(transactions), get_deal_links(deals)
    for table in details:
        links = materialize_if_large(
            balanced_join(links, table, "customer_id", "left", [DEAL_KEY]),
            "deal-customers",
        )
    detail_columns = [
        name for name in links.columns if name not in (DEAL_KEY, "customer_id")
    ]
    return select_fact_columns(
        balanced_join(
            keyed_sales, links, DEAL_KEY, "left", _SALT_COLUMNS, sampler=sampler
        ),
        [*keep, *detail_columns],
    )


def build_deduplicated_fact(bronze: DataFrame, deals: DataFrame) -> DataFrame:
    """Build a sales fact with the latest ingested row per transaction id, each with one customer.

    Ingestion time ties are broken by the greatest column values. If deals share a name, the one with
    the lowest id is used. Duplicate ids are found first to avoid shuffling the other sales for
    deduplication. This reads `bronze` several times, so it must not change between reads.
    """
    ingestion_column = "_ingestion_timestamp"
    valid_sales = drop_failing(
        clean_transactions(bronze, keep=[ingestion_column]), TRANSACTIONS.rules
    )
    value_columns = [name for name in SALE_COLUMNS if name != "transaction_id"]
    latest_record = F.max(struct(ingestion_column, *value_columns)).alias("copy")
    duplicate_ids = materialize(
        find_duplicate_keys(valid_sales, "transaction_id"), "resent-sales"
    )
    possible_duplicates, unique_sales = split_by_bloom_filter(
        valid_sales, duplicate_ids, ["transaction_id"]
    )
    deduplicated = (
        possible_duplicates.groupBy("transaction_id")
        .agg(latest_record)
        .select("transaction_id", "copy.*")
        .unionByName(unique_sales)
    )
    joined = balanced_join(
        with_deal_key(deduplicated),
        get_first_deal_links(deals),
        DEAL_KEY,
        "left",
        _SALT_COLUMNS,
        unique="right",
        sampler=lambda columns: with_deal_key(planning_sample(valid_sales)),
    )
    return select_fact_columns(joined)


def select_fact_columns(joined_sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add `date_key` to sales that already have `customer_id`, and select the fact columns plus `keep`."""
    return joined_sales.withColumn("date_key", date_key("transaction_date")).select(
        *FACT_COLUMNS, *keep
    )


def with_month_key(sales: DataFrame) -> DataFrame:
    """Add the partition column for stored sales."""
    return sales.withColumn(MONTH_KEY, month_key("transaction_date"))


def repartition_for_write(
    sales: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Prepare sales for a write partitioned by month.

    Every task holds sales from every month, so a large cluster would write millions of small files.
    Rebalancing by transaction date produces full-size files instead. The shuffle is skipped when
    the upstream table `source` yields a small number of full-size tasks.
    """
    if source is not None and fills_tasks(source, _MAX_FILES_PER_MONTH):
        return with_month_key(sales)
    return with_month_key(sales).hint("rebalance", "transaction_date")


def with_deal_key(df: DataFrame, name_column: str = "opportunity_name") -> DataFrame:
    """Add the normalized deal name used as the join key between sales and deals."""
    return df.withColumn(DEAL_KEY, match_key(name_column))


def get_deal_links(deals: DataFrame) -> DataFrame:
    """Return one (`deal_key`, `customer_id`) row per named deal, including deleted, lost and open deals."""
    keyed_deals = with_deal_key(deals.where("name IS NOT NULL"), "name")
    return keyed_deals.selectExpr(DEAL_KEY, "account_id AS customer_id")


def find_changed_deal_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deal keys whose customers, or number of deals per customer, have changed."""
    retractions = get_deal_links(before).withColumn("change", lit(-1))
    changes = retractions.union(get_deal_links(after).withColumn("change", lit(1)))
    net_changes = changes.groupBy(DEAL_KEY, "customer_id").agg(
        F.sum("change").alias("change")
    )
    return net_changes.where("change != 0").select(DEAL_KEY).distinct()


def filter_sales_by_deal_keys(
    transactions: DataFrame, deal_keys: DataFrame
) -> DataFrame:
    """Return the sales whose deal key is in `deal_keys`."""
    matched_sales = among(
        with_deal_key(transactions), deal_keys, [DEAL_KEY], _SALT_COLUMNS
    )
    return matched_sales.select(*SALE_COLUMNS)


def get_first_deal_links(deals: DataFrame) -> DataFrame:
    """Return the first `customer_id` per `deal_key`, ordered by deal id, then account id (nulls last)."""
    keyed_deals = with_deal_key(deals.where("name IS NOT NULL"), "name")
    sort_key = struct("id", isnull("account_id"), "account_id")
    return keyed_deals.groupBy(DEAL_KEY).agg(
        min_by("account_id", sort_key).alias("customer_id")
    )


def get_latest_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return `id` and `columns` of each account's current, non-deleted version with the latest start."""
    current = current_versions(accounts, "is_deleted").select(
        "id", "start_at", *columns
    )
    return greatest_per_key(current, ["id"], ["start_at"]).drop("start_at")


DIM_CUSTOMER = GoldTable(
    "dim_customer",
    "Customers as the CRM describes them now",
    "customer_id",
    ("account",),
    customers,
    is_stamped=True,
)
DIM_PRODUCT = GoldTable(
    "dim_product",
    "Products as the catalog describes them now",
    "product_id",
    ("product_catalog",),
    products,
    is_stamped=True,
)
FACT_SALES = GoldTable(
    "fact_sales",
    "Each sale, once for every deal that bears its deal name",
    "transaction_id",
    ("transactions", "opportunity"),
    sales,
)
FACT_INVENTORY = GoldTable(
    "fact_inventory",
    "The current stock of each product in each store",
    "inventory_id",
    ("inventory",),
    stock,
)

GOLD_TABLES = {
    table.name: table
    for table in (DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, FACT_INVENTORY)
}

# The fifth gold table is generated from a period and has no input.
DIM_CALENDAR = "dim_calendar"
