"""Fixed schemas of the export and of the six normalized tables.

Every normalized column is required (not null) and the first column of each
table is its primary key.  ``FOREIGN_KEYS`` is the key graph:

    Region <- Country <- Customer <- OrderDetail -> Product -> ProductCategory
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven export fields in header order; "QuantityOrderded" is the
# source's own spelling and is kept so files bind by their real header.
EXPORT_FIELDS = (
    "Name", "Address", "City", "Country", "Region", "ProductName", "ProductCategory",
    "ProductCategoryDescription", "ProductUnitPrice", "QuantityOrderded", "OrderDate",
)
LIST_FIELDS = (
    "ProductName", "ProductCategory", "ProductCategoryDescription", "ProductUnitPrice",
    "QuantityOrderded", "OrderDate",
)

EXPORT_LINES = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType()),
     T.StructField("received_at", T.TimestampType())]
    + [T.StructField(name, T.StringType()) for name in EXPORT_FIELDS]
)

MONEY = T.DecimalType(18, 2)

REGIONS = T.StructType([
    T.StructField("RegionID", T.LongType()), T.StructField("Region", T.StringType())])
COUNTRIES = T.StructType([
    T.StructField("CountryID", T.LongType()), T.StructField("Country", T.StringType()),
    T.StructField("RegionID", T.LongType())])
CUSTOMERS = T.StructType([
    T.StructField("CustomerID", T.LongType()), T.StructField("FirstName", T.StringType()),
    T.StructField("LastName", T.StringType()), T.StructField("Address", T.StringType()),
    T.StructField("City", T.StringType()), T.StructField("CountryID", T.LongType())])
CATEGORIES = T.StructType([
    T.StructField("ProductCategoryID", T.LongType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ProductCategoryDescription", T.StringType())])
PRODUCTS = T.StructType([
    T.StructField("ProductID", T.LongType()), T.StructField("ProductName", T.StringType()),
    T.StructField("ProductUnitPrice", MONEY), T.StructField("ProductCategoryID", T.LongType())])
ORDER_DETAILS = T.StructType([
    T.StructField("OrderID", T.LongType()), T.StructField("CustomerID", T.LongType()),
    T.StructField("ProductID", T.LongType()), T.StructField("OrderDate", T.DateType()),
    T.StructField("QuantityOrdered", T.LongType())])

# Stored table name -> schema, in parent-before-child order.
SHOP_SCHEMAS = {
    "shop_regions": REGIONS,
    "shop_countries": COUNTRIES,
    "shop_customers": CUSTOMERS,
    "shop_categories": CATEGORIES,
    "shop_products": PRODUCTS,
    "shop_order_details": ORDER_DETAILS,
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS = (
    ("shop_countries", "RegionID", "shop_regions", "RegionID"),
    ("shop_customers", "CountryID", "shop_countries", "CountryID"),
    ("shop_products", "ProductCategoryID", "shop_categories", "ProductCategoryID"),
    ("shop_order_details", "CustomerID", "shop_customers", "CustomerID"),
    ("shop_order_details", "ProductID", "shop_products", "ProductID"),
)


def primary_key(table: str) -> str:
    """The first column of a stored table, which is its key."""
    return SHOP_SCHEMAS[table].fields[0].name
