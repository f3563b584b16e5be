"""Sales and buyers by place, category and year, with all subtotals in one table.

Distinct buyers cannot be added up over categories or years, so these are
counted for all four combinations of the two.  A customer has one country, so
over places they can: countries are counted once, and regions and the whole
add up their few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import year_of
from ledgerline.plans.common import priced_lines
from ledgerline.sources.store import ShopStore

SPLITS = ("Region", "Country", "ProductCategory", "Year")


def sales_cube(store: ShopStore) -> DataFrame:
    """Lines, Customers, Units and Total for twelve ways to split sales; null stands for all."""
    categories = store.categories.select("ProductCategoryID", "ProductCategory")
    countries = store.countries.join(store.regions, "RegionID").select("CountryID", "Country", "Region")
    customers = store.customers.select("CustomerID", "CountryID").join(countries, "CountryID")
    # A row per buyer, category and year first: customers then join far fewer rows than lines.
    bought = priced_lines(store, ("ProductCategoryID",)).join(categories, "ProductCategoryID").groupBy(
        "CustomerID", "ProductCategory", year_of("OrderDate").alias("Year")).agg(
        F.count("*").alias("Lines"), F.sum("QuantityOrdered").alias("Units"), F.sum("Amount").alias("Total")
    ).join(customers, "CustomerID")
    place = [F.col("Region"), F.col("Country")]
    category, year = F.col("ProductCategory"), F.col("Year")
    sums = [F.sum("Lines").alias("Lines"), F.sum("Units").alias("Units"), F.sum("Total").alias("Total")]
    by_country = bought.groupingSets(
        [[*place, category, year], [*place, category], [*place, year], place], *place, category, year
    ).agg(F.count_distinct("CustomerID").alias("Customers"), *sums)
    everywhere = by_country.groupingSets(
        [[*place, category, year], [place[0], category, year], [category, year]], *place, category, year
    ).agg(F.sum("Customers").alias("Customers"), *sums)
    return everywhere.select(*SPLITS, "Lines", "Customers", "Units", F.col("Total").cast("decimal(38,2)")) \
        .orderBy(*SPLITS)


SALES_CUBE_SQL = """
SELECT r.Region, n.Country, g.ProductCategory, year(l.OrderDate) AS Year, count(*) AS Lines,
       count(DISTINCT l.CustomerID) AS Customers, CAST(sum(l.QuantityOrdered) AS BIGINT) AS Units,
       CAST(sum(p.ProductUnitPrice * l.QuantityOrdered) AS DECIMAL(38,2)) AS Total
FROM (SELECT DISTINCT * FROM shop_order_details) l
JOIN shop_products p ON l.ProductID = p.ProductID
JOIN shop_categories g ON p.ProductCategoryID = g.ProductCategoryID
JOIN shop_customers c ON l.CustomerID = c.CustomerID
JOIN shop_countries n ON c.CountryID = n.CountryID
JOIN shop_regions r ON n.RegionID = r.RegionID
GROUP BY GROUPING SETS (
  (r.Region, n.Country, g.ProductCategory, year(l.OrderDate)), (r.Region, n.Country, g.ProductCategory),
  (r.Region, n.Country, year(l.OrderDate)), (r.Region, n.Country),
  (r.Region, g.ProductCategory, year(l.OrderDate)), (r.Region, g.ProductCategory),
  (r.Region, year(l.OrderDate)), (r.Region),
  (g.ProductCategory, year(l.OrderDate)), (g.ProductCategory), (year(l.OrderDate)), ())
HAVING count(*) > 0
ORDER BY Region NULLS FIRST, Country NULLS FIRST, ProductCategory NULLS FIRST, Year NULLS FIRST
"""
