"""Money arithmetic: exact decimal products and sums, rounded once at the end.

Prices are ``decimal(18,2)`` and quantities integers, so ``price * qty`` and
its sums stay exact.  Rounding is Spark's ``round`` (halves away from zero),
never ``bround``; reports then publish the rounded value as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column | str = "ProductUnitPrice",
                quantity: Column | str = "QuantityOrdered") -> Column:
    """Exact amount of an order line; null when the quantity is null."""
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price * quantity.cast("decimal(20,0)")


def round_money(value: Column | str, scale: int = 2) -> Column:
    """Round an exact amount with halves away from zero and publish it as a double."""
    value = F.col(value) if isinstance(value, str) else value
    return F.round(value, scale).cast("double")
