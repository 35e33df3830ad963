"""Column expressions shared by the batch and streaming loaders."""

from starhouse.functions.parsing import (
    date_status,
    order_date_part,
    parse_id,
    parse_order_date,
    parse_price,
    sales_amount,
    with_order_date,
)

__all__ = [
    "date_status",
    "order_date_part",
    "parse_id",
    "parse_order_date",
    "parse_price",
    "sales_amount",
    "with_order_date",
]
