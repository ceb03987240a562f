"""Generate a small export of edge-case rows. All values, including corrupt ones, are synthetic.

Values are sampled from short lists, so nulls, ties, duplicates and near matches often occur together.
To simulate skew, one deal name, product, account and stock position each cover about a third of their table.
"""

import math
import random
from datetime import date
from pathlib import Path

from tests.support.exports import timestamp_at_day, write_export

_DEAL_NAMES = [
    "Deal A",
    " deal a ",
    "DEAL B",
    "deal b",
    "Deal  B",
    "Déal C",
    "Deal\tD",
    "",
    "  ",
    None,
]
_DEAL_NAMES += [f"Deal {number}" for number in range(14)]
_PRODUCTS = [
    "P1",
    "p1",
    " P1",
    "P2",
    "p3 ",
    "",
    " ",
    None,
    *(f"P{n}" for n in range(4, 18)),
]
_ACCOUNTS = ["", None, "a1", "Á1", *(f"A{number}" for number in range(1, 21))]
_STORES = ["S1", "S2", "s2", "", None]
_FLAGS = [False, False, False, False, True, None]

_PRICES = [
    10.0,
    19.995,
    1.005,
    0.004,
    0.0,
    -2.675,
    250.5,
    99_999_999.99,
    1e8,
    math.nan,
    None,
]
_LIST_PRICES = [
    10_000.0,
    10_000.01,
    50_000.0,
    50_000.004,
    80_000.0,
    75.0,
    120.0,
    0.004,
    -1.0,
    None,
]
_MALFORMED_TIMESTAMPS = [
    "31-Feb-2026 01.05.09 PM",
    "7-Feb-2026 1.05.09 PM",
    "07-Feb-2026 00.05.09 AM",
    "07-Feb-2026 13.05.09 PM",
    "07-Fub-2026 01.05.09 PM",
    "07-Feb-2026 01.05.09 PM ",
    "2026-02-07 13:05:09",
    "",
    None,
]
_RESCUED_LINES = [
    "a,made-up,line",
    'T,"Deal, A",P,S,two,"1,299.00",,t,m,c',
    "T,D,P,S,1,2,n/a,t,m,c,more",
]
_SALE_DAYS = [
    -9497,
    -1,
    0,
    1,
    30,
    31,
    58,
    89,
    90,
    180,
    303,
    304,
    310,
    318,
    333,
    334,
    364,
    365,
]


def write_edge_case_export(folder: Path, seed: int = 1) -> str:
    generator = _RowGenerator(seed)
    return write_export(
        folder,
        transactions=generator.repeated(generator.sale, 700),
        product_catalog=generator.history(generator.product, "product_id", 220),
        account=generator.history(generator.account, "Id", 220),
        opportunity=generator.repeated(generator.deal, 40),
        inventory=generator.repeated(generator.position, 200),
        product_changes=generator.feed(
            generator.product, "product_id", "updated_at", deletes=True
        ),
        inventory_changes=generator.feed(
            generator.position, "inventory_id", "last_stock_update", True
        ),
        account_changes=generator.feed(generator.account, "Id", "LastModifiedDate"),
        opportunity_changes=generator.feed(generator.deal, "Id", "LastModifiedDate"),
        transaction_customers=generator.repeated(generator.link, 200),
        name_spellings=[
            {"word": word.lower(), "spelling": word} for word in ("USB", "TV", "Hub")
        ],
    )


class _RowGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def mostly(self, hot_key, other_keys):
        return hot_key if self._random.random() < 1 / 3 else self.pick(other_keys)

    def repeated(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + self._random.choices(rows, k=count // 8)

    def history(self, row_factory, key, count):
        """Generate SCD Type 2 rows with gaps, overlaps, empty intervals, and multiple or no open versions."""
        versions = {}
        for _ in range(count):
            row = row_factory()
            start = self._random.randrange(-30, 360, 3)
            duration_days = self.pick([None, None, 0, 3, 3, 6, 30, 200, -3])
            if row[key] in ("P2", "A2") and duration_days is None and start % 30:
                duration_days = 3
            end = (
                None
                if duration_days is None
                else timestamp_at_day(start + duration_days)
            )
            versions[row[key], start] = {
                **row,
                "__START_AT": timestamp_at_day(start),
                "__END_AT": end,
            }
        return list(versions.values())

    def feed(self, row_factory, key, timestamp_col, deletes=False):
        """Generate a CDC feed with late events, tied timestamps, no-op updates and duplicates."""
        changes = []
        for change_id in range(240):
            row = (
                self.pick(changes)
                if changes and self._random.random() < 0.3
                else row_factory()
            )
            metadata = {
                "change_id": change_id,
                "received_at": timestamp_at_day(334 + change_id / 10),
            }
            is_delete = deletes and self._random.random() < 0.15
            values = {key: row[key]} if is_delete else row
            changed_at = timestamp_at_day(self._random.randrange(270, 366, 3))
            changes.append(
                {
                    **values,
                    **metadata,
                    timestamp_col: changed_at,
                    "is_delete": is_delete,
                }
            )
        changes += self._random.choices(changes, k=30)
        self._random.shuffle(changes)
        return changes

    def transaction_id(self):
        return self.mostly(
            "T1", [None, "", "t1", *(f"T{number}" for number in range(2, 300))]
        )

    def sale(self):
        day = self.pick(_SALE_DAYS)
        sold_at = timestamp_at_day(day + self.pick([0, 0.01, 0.5, 0.99]))
        timestamp_str = self.pick([str, str.upper, str.lower])(
            f"{sold_at:%d-%b-%Y %I.%M.%S %p}"
        )
        return {
            "transaction_id": self.transaction_id(),
            "opportunity_name": self.mostly("Deal A", _DEAL_NAMES),
            "product_id": self.mostly("P2", _PRODUCTS),
            "store_id": self.pick(_STORES),
            "quantity": self.pick(
                [1, 1, 2, 3, 7, 0, -1, 100, 2**31 - 1, -(2**31), None]
            ),
            "selling_price": self.pick(_PRICES),
            "discount_amount": self.pick(
                [0.0, 0.0, 0.0, 5.0, 0.125, -1.0, math.inf, None]
            ),
            "transaction_timestamp": self.pick(
                [timestamp_str] * 40 + _MALFORMED_TIMESTAMPS
            ),
            "payment_mode": self.pick(
                ["UPI", "upi", "Card", "Cash ", "Net Banking", None]
            ),
            "sales_channel": self.pick(
                ["Store", "Store", "Online", "ONLINE", "", None]
            ),
            "_rescued_data": self.pick([None] * 7 + _RESCUED_LINES),
            "_ingestion_timestamp": timestamp_at_day(
                day + self.pick([1.1, 1.1, 1.99, 2, 40])
            ),
            "_source_file": self.pick(["/in/a.csv", "/in/A.csv", "/in/b.csv"]),
        }

    def link(self):
        return {
            "transaction_id": self.transaction_id(),
            "customer_id": self.pick(_ACCOUNTS),
            "linked_at": timestamp_at_day(self.pick([1, 2, 3])),
        }

    def product(self):
        names = [
            "usb  hub",
            " USB tv usb",
            "aB-cD 4K",
            "usb, usb-c",
            "élan tv",
            "kettle",
            " ",
            None,
        ]
        return {
            "product_id": self.mostly("P2", _PRODUCTS),
            "product_name": self.pick(names),
            "category": self.pick(["home", " HOME ", "toys", "", None]),
            "subcategory": self.pick(["small", "large", None]),
            "brand": self.pick(["one", "two", None]),
            "unit_price": self.pick([*_LIST_PRICES, math.nan]),
            "supplier_name": self.pick(["a supplier", "  ", None]),
            "launch_date": self.pick([date(2025, 5, 1)] * 9 + [None]),
            "is_active": self.pick(_FLAGS),
            "updated_at": self.pick([timestamp_at_day(0), None]),
        }

    def account(self):
        phones = ["+999 100 2000", "999-100-2000", "123456", "n/a", None, None, None]
        sites = [" One.example", "one.example", "9991002000", "", None, None, None]
        return {
            "Id": self.mostly("A2", _ACCOUNTS),
            "IsDeleted": self.pick(_FLAGS),
            "Name": self.pick(
                [" aB-cD mart", "Ab-cd Mart", "zed  stores", "व्यापार", " ", None]
            ),
            "Type": self.pick(["Direct", "direct", "Partner", None]),
            "ParentId": self.mostly(
                "A3", [*_ACCOUNTS, "unknown", None, None, None, None]
            ),
            "Industry": self.pick(["Retail", "Hotels", None]),
            "AnnualRevenue": self.pick([1e6, math.nan, None]),
            "Description": self.pick(
                ["shelves\nand aisles", "rooms and suites", " ", None]
            ),
            "BillingCity": self.pick(["Northby", "northby", "", None]),
            "BillingState": self.pick(["East", "West", None]),
            "BillingCountry": self.pick(["Examplia", None]),
            "ShippingCity": self.pick(["Southby", None]),
            "Phone": self.pick(
                [*phones, *(f"999 555 000{number}" for number in range(9))]
            ),
            "Website": self.pick(
                [*sites, *(f"site{number}.example" for number in range(9))]
            ),
            "CreatedDate": self.pick(
                [timestamp_at_day(-900), timestamp_at_day(-100), None]
            ),
            "LastModifiedDate": self.pick([timestamp_at_day(0), None]),
        }

    def deal(self):
        return {
            "Id": self.mostly(
                "D1", [None, "", *(f"D{number}" for number in range(2, 30))]
            ),
            "AccountId": self.mostly("A2", [*_ACCOUNTS, "unknown"]),
            "IsDeleted": self.pick(_FLAGS),
            "IsClosed": self.pick([True, True, False, None]),
            "IsWon": self.pick([True, True, False, None]),
            "Name": self.pick(_DEAL_NAMES),
            "StageName": self.pick(
                ["Closed Won", "closed won", "Prospecting", "On Hold", None]
            ),
            "Type": self.pick(["Upsell", None]),
            "LeadSource": self.pick(["Web", "Referral", None]),
            "Amount": self.pick(
                [25_000.0, 25_000.01, 100_000.0, 2e5, 0.0, -1.0, math.nan, None]
            ),
            "Probability": self.pick([0.0, 50.0, 100.0, 100.5, -1.0, math.nan, None]),
            "CloseDate": self.pick([date(2026, 3, 1), date(2026, 7, 1), None]),
            "LastModifiedDate": self.pick(
                [
                    timestamp_at_day(0),
                    timestamp_at_day(300),
                    timestamp_at_day(363),
                    timestamp_at_day(400),
                    None,
                ]
            ),
        }

    def position(self):
        return {
            "inventory_id": self.mostly(
                "I1", [None, "", *(f"I{number}" for number in range(2, 90))]
            ),
            "product_id": self.mostly("P2", _PRODUCTS),
            "store_id": self.pick(_STORES),
            "stock_quantity": self.pick([0, 4, 5, 6, -1, 2**31 - 1, None]),
            "reorder_level": self.pick([5, 5, 0, None]),
            "warehouse_location": self.pick([" Bay 1 ", "\tbay 2", "  ", None]),
            "last_stock_update": self.pick(
                [
                    timestamp_at_day(0),
                    timestamp_at_day(300),
                    timestamp_at_day(363),
                    None,
                ]
            ),
        }
