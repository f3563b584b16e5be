"""Building blocks shared by the reports: de-duplicated, priced order lines.

Reports start from the order lines with repeated OrderIDs counted once and
inner-join their parents, so lines missing a parent drop out.  Products are
bounded by the catalog (not by order volume), so Catalyst broadcasts them by
their measured file size; customers grow with volume, so reports aggregate
to one row per customer *before* joining customers and places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import line_amount
from ledgerline.functions.text import full_name
from ledgerline.sources.store import ShopStore


def priced_lines(store: ShopStore, extra_product_cols: tuple[str, ...] = (),
                 customers: DataFrame | None = None) -> DataFrame:
    """Order lines joined to their product, with the exact line ``Amount``.

    ``customers`` (a frame with CustomerID) keeps only their lines, applied
    before the de-duplication: copies are exact, so filtering first gives the
    same lines and shuffles only the selected customers' rows.
    """
    products = store.products.select("ProductID", "ProductUnitPrice", *extra_product_cols)
    lines = store.order_details
    if customers is not None:
        lines = lines.join(customers.select("CustomerID"), "CustomerID", "left_semi")
    return (
        lines.dropDuplicates(["OrderID"]).join(products, "ProductID")
        .withColumn("Amount", line_amount("ProductUnitPrice", "QuantityOrdered"))
    )


def customer_places(store: ShopStore) -> DataFrame:
    """CustomerID with Name, Country and Region along inner joins of the key path."""
    return (
        store.customers.select("CustomerID", "FirstName", "LastName", "CountryID")
        .join(store.countries.select("CountryID", "Country", "RegionID"), "CountryID")
        .join(store.regions.select("RegionID", "Region"), "RegionID")
        .withColumn("Name", full_name())
    )


def customer_countries(store: ShopStore) -> DataFrame:
    """CustomerID with its Country name (inner join: customers without a country drop out)."""
    return (
        store.customers.select("CustomerID", "CountryID")
        .join(store.countries.select("CountryID", "Country"), "CountryID")
        .select("CustomerID", "Country")
    )


def default_customer_name(store: ShopStore) -> str | None:
    """Full name of CustomerID 1, the default subject of the per-customer reports."""
    row = (store.customers.where(F.col("CustomerID") == 1)
           .select(full_name().alias("Name")).first())
    return None if row is None else row["Name"]
