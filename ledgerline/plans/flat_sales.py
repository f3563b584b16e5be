"""The stored database as one flat table for analysts, one folder per year of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import line_amount
from ledgerline.functions.text import full_name
from ledgerline.sources.store import ShopStore


def flat_sales(store: ShopStore) -> DataFrame:
    """Every order line with its customer's and product's values; what a missing parent would give is null."""
    products = store.products.join(
        store.categories.select("ProductCategoryID", "ProductCategory"), "ProductCategoryID", "left")
    places = store.countries.join(store.regions, "RegionID", "left").select("CountryID", "Country", "Region")
    customers = store.customers.select("CustomerID", full_name().alias("Name"), "City", "CountryID").join(
        places, "CountryID", "left")
    return store.order_lines().join(products, "ProductID", "left").join(customers, "CustomerID", "left").select(
        "OrderID", "OrderDate", "CustomerID", "Name", "City", "Country", "Region", "ProductID", "ProductName",
        "ProductCategory", "ProductUnitPrice", "QuantityOrdered",
        line_amount().cast("decimal(38,2)").alias("Amount"))


def write_flat_sales(store: ShopStore, path: str) -> DataFrame:
    """Write ``flat_sales`` to a new folder, each year of OrderDate apart, and read it back.

    The rebalancing gives every year files of even size, also where one year holds most orders.
    """
    flat = flat_sales(store)
    (flat.withColumn("OrderYear", F.year("OrderDate")).hint("rebalance", "OrderYear")
     .write.partitionBy("OrderYear").parquet(path))
    return flat.sparkSession.read.parquet(path).select(flat.columns)


FLAT_SALES_TABLE_SQL = """
SELECT o.OrderID, o.OrderDate, o.CustomerID, c.FirstName || ' ' || c.LastName AS Name, c.City, n.Country,
       r.Region, o.ProductID, p.ProductName, g.ProductCategory, p.ProductUnitPrice, o.QuantityOrdered,
       p.ProductUnitPrice * o.QuantityOrdered AS Amount
FROM (SELECT DISTINCT * FROM shop_order_details) o
LEFT JOIN shop_products p ON o.ProductID = p.ProductID
LEFT JOIN shop_categories g ON p.ProductCategoryID = g.ProductCategoryID
LEFT JOIN shop_customers c ON o.CustomerID = c.CustomerID
LEFT JOIN shop_countries n ON c.CountryID = n.CountryID
LEFT JOIN shop_regions r ON n.RegionID = r.RegionID
ORDER BY o.OrderID
"""
