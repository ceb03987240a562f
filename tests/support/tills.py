"""Helpers for writing till (point-of-sale) CSV files with synthetic sales."""

from pathlib import Path

HEADER = (
    "transaction_id,opportunity_name,product_id,store_id,quantity,selling_price,discount_amount,"
    "transaction_timestamp,payment_mode,sales_channel"
)


def make_sale_line(
    transaction_id: str, opportunity_name: str = "Deal A", day: str = "01-Dec-2026"
) -> str:
    return f"{transaction_id},{opportunity_name},P2,S1,2,10.5,1,{day} 01.05.09 PM,UPI,Store"


def write_till_file(folder: Path, name: str, *lines: str) -> Path:
    """Write the header and `lines` to a CSV file and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    file = folder / name
    file.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return file
