"""The eleven sales reports over the stored shop database.

Every report starts from order lines with repeated OrderIDs counted once,
inner-joined to their parents.  Sums are exact decimals rounded once with
halves away from zero, published as doubles.  Each ``*_SQL`` constant states
the same report in plain SQL over the six tables, for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import month_name, quarter_label, year_of
from ledgerline.functions.money import round_money
from ledgerline.functions.text import full_name
from ledgerline.plans.common import customer_countries, customer_places, priced_lines
from ledgerline.sources.store import ShopStore


def customer_order_lines(store: ShopStore, name: str | None) -> DataFrame:
    """Every order line of customers whose full name equals ``name`` exactly."""
    customers = (store.customers.select("CustomerID", full_name().alias("Name"))
                 .where(F.col("Name") == F.lit(name)))
    lines = priced_lines(store, ("ProductName",), customers).join(customers, "CustomerID")
    return lines.orderBy("OrderID").select(
        "Name", "ProductName", "OrderDate",
        F.col("ProductUnitPrice").cast("double").alias("ProductUnitPrice"),
        "QuantityOrdered", round_money("Amount", 2).alias("Total"),
    )


def customer_total(store: ShopStore, name: str | None) -> DataFrame:
    """Exactly one row: the name and its rounded total (both null when nothing matches)."""
    customers = (store.customers.select("CustomerID", full_name().alias("Name"))
                 .where(F.col("Name") == F.lit(name)))
    lines = priced_lines(store, customers=customers).join(customers, "CustomerID")
    return lines.agg(F.max("Name").alias("Name"), round_money(F.sum("Amount"), 2).alias("Total"))


def _sales_per_customer(store: ShopStore) -> DataFrame:
    return priced_lines(store).groupBy("CustomerID").agg(F.sum("Amount").alias("Exact"))


def sales_by_customer(store: ShopStore) -> DataFrame:
    """Revenue per CustomerID shown by full name, largest first."""
    names = store.customers.select("CustomerID", full_name().alias("Name"))
    totals = _sales_per_customer(store).join(names, "CustomerID")
    return (
        totals.select("CustomerID", "Name", round_money("Exact", 2).alias("Total"))
        .orderBy(F.col("Total").desc_nulls_last(), "CustomerID")
        .select("Name", "Total")
    )


def sales_by_region(store: ShopStore) -> DataFrame:
    """Revenue per region name, largest first."""
    per_region = (
        _sales_per_customer(store).join(customer_places(store).select("CustomerID", "Region"),
                                        "CustomerID")
        .groupBy("Region").agg(round_money(F.sum("Exact"), 2).alias("Total"))
    )
    return per_region.orderBy(F.col("Total").desc_nulls_last(), "Region")


def sales_by_country(store: ShopStore) -> DataFrame:
    """Revenue per country rounded to whole units, largest first."""
    per_country = (
        _sales_per_customer(store).join(customer_countries(store), "CustomerID")
        .groupBy("Country").agg(round_money(F.sum("Exact"), 0).alias("CountryTotal"))
    )
    return per_country.orderBy(F.col("CountryTotal").desc_nulls_last(), "Country")


def country_rank_in_region(store: ShopStore) -> DataFrame:
    """Countries ranked inside their region by rounded revenue; ties share a rank."""
    per_country = (
        _sales_per_customer(store)
        .join(customer_places(store).select("CustomerID", "Country", "Region"), "CustomerID")
        .groupBy("Region", "Country")
        .agg(round_money(F.sum("Exact"), 0).alias("CountryTotal"))
    )
    # Countries per region are a handful, so a per-region window is small.
    by_region = Window.partitionBy("Region").orderBy(F.col("CountryTotal").desc_nulls_last())
    return (
        per_country.withColumn("CountryRegionalRank", F.rank().over(by_region).cast("bigint"))
        .orderBy("Region", "CountryRegionalRank", "Country")
    )


def top_country_per_region(store: ShopStore) -> DataFrame:
    """The rank-1 rows of the regional ranking, tied leaders kept."""
    return (country_rank_in_region(store).where(F.col("CountryRegionalRank") == 1)
            .orderBy("Region", "Country"))


def _quarterly(store: ShopStore) -> DataFrame:
    lines = priced_lines(store)
    return lines.groupBy(
        quarter_label("OrderDate").alias("Quarter"), year_of("OrderDate").alias("Year"),
        "CustomerID",
    ).agg(round_money(F.sum("Amount"), 0).alias("Total"))


def quarterly_customer_sales(store: ShopStore) -> DataFrame:
    """Revenue per customer per calendar quarter of each year, whole units."""
    return _quarterly(store).orderBy("Year", "Quarter", "CustomerID").select(
        "Quarter", "Year", "CustomerID", "Total")


def top_customers_per_quarter(store: ShopStore, top: int = 5) -> DataFrame:
    """The ``top`` best customers of every quarter of every year, ties kept.

    The rank filter sits right on the window, so Spark applies a per-task
    group limit before the exchange and only a few rows per quarter move.
    """
    in_quarter = Window.partitionBy("Year", "Quarter").orderBy(F.col("Total").desc_nulls_last())
    ranked = _quarterly(store).withColumn("CustomerRank", F.rank().over(in_quarter))
    return (
        ranked.where(F.col("CustomerRank") <= top)
        .withColumn("CustomerRank", F.col("CustomerRank").cast("bigint"))
        .orderBy("Year", "Quarter", "CustomerRank", "CustomerID")
        .select("Quarter", "Year", "CustomerID", "Total", "CustomerRank")
    )


def monthly_sales_rank(store: ShopStore) -> DataFrame:
    """Revenue per calendar month over all years, each line rounded before summing."""
    lines = priced_lines(store)
    per_month = lines.groupBy(month_name("OrderDate").alias("Month")).agg(
        F.sum(F.round("Amount", 0)).cast("double").alias("Total"))
    # At most twelve rows, so an unpartitioned window is cheap.
    ranked = per_month.withColumn(
        "TotalRank", F.rank().over(Window.orderBy(F.col("Total").desc_nulls_last())).cast("bigint"))
    return ranked.orderBy("TotalRank", "Month")


def daily_activity(lines: DataFrame) -> DataFrame:
    """Per (CustomerID, OrderDate): line count, and the gap to the previous order day.

    A customer's rows here are bounded by the number of calendar days in the
    data, however many lines it has, so the per-customer window stays small
    even for a customer holding a large share of all lines.
    """
    days = lines.groupBy("CustomerID", "OrderDate").agg(F.count(F.lit(1)).alias("DayLines"))
    previous = F.lag("OrderDate").over(Window.partitionBy("CustomerID").orderBy("OrderDate"))
    days = days.withColumn("PrevDay", previous)
    gap = F.datediff("OrderDate", "PrevDay")
    # Two lines on one day give a gap of 0 bounded by that day.
    return days.select(
        "CustomerID", "OrderDate", "DayLines",
        F.when(F.col("PrevDay").isNotNull(), gap)
        .when(F.col("DayLines") >= 2, F.lit(0)).alias("CandidateGap"),
        F.when(F.col("PrevDay").isNotNull(), F.col("PrevDay"))
        .when(F.col("DayLines") >= 2, F.col("OrderDate")).alias("CandidatePrev"),
    )


def longest_gaps(lines: DataFrame) -> DataFrame:
    """Per customer: the longest gap between consecutive lines and its two dates.

    Ties keep the earliest OrderDate; a one-line customer keeps its date with
    null gap and previous date.
    """
    days = daily_activity(lines)
    best = F.max_by(
        F.struct("OrderDate", "CandidatePrev", "CandidateGap"),
        F.struct(F.coalesce("CandidateGap", F.lit(-1)).alias("g"),
                 (-F.unix_date("OrderDate")).alias("d")),
    )
    return days.groupBy("CustomerID").agg(best.alias("b")).select(
        "CustomerID",
        F.col("b.OrderDate").alias("OrderDate"),
        F.col("b.CandidatePrev").alias("PreviousOrderDate"),
        F.col("b.CandidateGap").cast("double").alias("MaxDaysWithoutOrder"),
    )


def longest_order_gap(store: ShopStore) -> DataFrame:
    """Each customer's longest stretch without orders, with the dates around it."""
    customers = (
        store.customers.select("CustomerID", "FirstName", "LastName", "CountryID")
        .join(store.countries.select("CountryID", "Country"), "CountryID")
    )
    # Gaps are per customer, so the inner join afterwards drops customers
    # without a row (or country) exactly as filtering the lines would.
    gaps = longest_gaps(store.order_lines().select("CustomerID", "OrderDate")).join(
        customers, "CustomerID")
    return gaps.orderBy(
        F.col("MaxDaysWithoutOrder").desc_nulls_last(), F.col("FirstName").desc(), "CustomerID"
    ).select("CustomerID", "FirstName", "LastName", "Country", "OrderDate",
             "PreviousOrderDate", "MaxDaysWithoutOrder")


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the six stored tables (DuckDB dialect).

_LINES = "lines AS (SELECT DISTINCT * FROM shop_order_details)"
_TARGET = ("target AS (SELECT FirstName || ' ' || LastName AS name FROM shop_customers "
           "WHERE CustomerID = 1)")

CUSTOMER_ORDER_LINES_SQL = f"""
WITH {_LINES}, {_TARGET}
SELECT c.FirstName || ' ' || c.LastName AS Name, p.ProductName, l.OrderDate,
       CAST(p.ProductUnitPrice AS DOUBLE) AS ProductUnitPrice, l.QuantityOrdered,
       CAST(round(p.ProductUnitPrice * l.QuantityOrdered, 2) AS DOUBLE) AS Total
FROM lines l JOIN shop_customers c ON l.CustomerID = c.CustomerID
JOIN shop_products p ON l.ProductID = p.ProductID
WHERE c.FirstName || ' ' || c.LastName = (SELECT name FROM target)
ORDER BY l.OrderID
"""

CUSTOMER_TOTAL_SQL = f"""
WITH {_LINES}, {_TARGET}
SELECT max(c.FirstName || ' ' || c.LastName) AS Name,
       CAST(round(sum(p.ProductUnitPrice * l.QuantityOrdered), 2) AS DOUBLE) AS Total
FROM lines l JOIN shop_customers c ON l.CustomerID = c.CustomerID
JOIN shop_products p ON l.ProductID = p.ProductID
WHERE c.FirstName || ' ' || c.LastName = (SELECT name FROM target)
"""

SALES_BY_CUSTOMER_SQL = f"""
WITH {_LINES}
SELECT Name, Total FROM (
  SELECT c.CustomerID, max(c.FirstName || ' ' || c.LastName) AS Name,
         CAST(round(sum(p.ProductUnitPrice * l.QuantityOrdered), 2) AS DOUBLE) AS Total
  FROM lines l JOIN shop_customers c ON l.CustomerID = c.CustomerID
  JOIN shop_products p ON l.ProductID = p.ProductID
  GROUP BY c.CustomerID)
ORDER BY Total DESC NULLS LAST, CustomerID
"""

SALES_BY_REGION_SQL = f"""
WITH {_LINES}
SELECT r.Region, CAST(round(sum(p.ProductUnitPrice * l.QuantityOrdered), 2) AS DOUBLE) AS Total
FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID
JOIN shop_customers c ON l.CustomerID = c.CustomerID
JOIN shop_countries n ON c.CountryID = n.CountryID
JOIN shop_regions r ON n.RegionID = r.RegionID
GROUP BY r.Region ORDER BY Total DESC NULLS LAST, r.Region
"""

SALES_BY_COUNTRY_SQL = f"""
WITH {_LINES}
SELECT n.Country,
       CAST(round(sum(p.ProductUnitPrice * l.QuantityOrdered), 0) AS DOUBLE) AS CountryTotal
FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID
JOIN shop_customers c ON l.CustomerID = c.CustomerID
JOIN shop_countries n ON c.CountryID = n.CountryID
GROUP BY n.Country ORDER BY CountryTotal DESC NULLS LAST, n.Country
"""

COUNTRY_RANK_IN_REGION_SQL = f"""
WITH {_LINES}, t AS (
  SELECT r.Region, n.Country,
         CAST(round(sum(p.ProductUnitPrice * l.QuantityOrdered), 0) AS DOUBLE) AS CountryTotal
  FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID
  JOIN shop_customers c ON l.CustomerID = c.CustomerID
  JOIN shop_countries n ON c.CountryID = n.CountryID
  JOIN shop_regions r ON n.RegionID = r.RegionID
  GROUP BY r.Region, n.Country)
SELECT Region, Country, CountryTotal,
       CAST(rank() OVER (PARTITION BY Region ORDER BY CountryTotal DESC NULLS LAST) AS BIGINT)
         AS CountryRegionalRank
FROM t ORDER BY Region, CountryRegionalRank, Country
"""

TOP_COUNTRY_PER_REGION_SQL = f"""
SELECT * FROM ({COUNTRY_RANK_IN_REGION_SQL}) WHERE CountryRegionalRank = 1
ORDER BY Region, Country
"""

QUARTERLY_CUSTOMER_SALES_SQL = f"""
WITH {_LINES}
SELECT 'Q' || CAST(quarter(l.OrderDate) AS VARCHAR) AS Quarter,
       CAST(year(l.OrderDate) AS BIGINT) AS Year, l.CustomerID,
       CAST(round(sum(p.ProductUnitPrice * l.QuantityOrdered), 0) AS DOUBLE) AS Total
FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID
GROUP BY 1, 2, 3 ORDER BY Year, Quarter, CustomerID
"""

TOP_CUSTOMERS_PER_QUARTER_SQL = f"""
WITH q AS ({QUARTERLY_CUSTOMER_SALES_SQL}),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY Year, Quarter ORDER BY Total DESC NULLS LAST)
                     AS BIGINT) AS CustomerRank FROM q)
SELECT Quarter, Year, CustomerID, Total, CustomerRank FROM r WHERE CustomerRank <= 5
ORDER BY Year, Quarter, CustomerRank, CustomerID
"""

MONTHLY_SALES_RANK_SQL = f"""
WITH {_LINES}, m AS (
  SELECT strftime(l.OrderDate, '%B') AS Month,
         CAST(sum(round(p.ProductUnitPrice * l.QuantityOrdered, 0)) AS DOUBLE) AS Total
  FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID GROUP BY 1)
SELECT Month, Total,
       CAST(rank() OVER (ORDER BY Total DESC NULLS LAST) AS BIGINT) AS TotalRank
FROM m ORDER BY TotalRank, Month
"""

LONGEST_ORDER_GAP_SQL = f"""
WITH {_LINES}, cl AS (
  SELECT l.CustomerID, l.OrderDate,
         lag(l.OrderDate) OVER (PARTITION BY l.CustomerID ORDER BY l.OrderDate) AS Prev
  FROM lines l JOIN shop_customers c ON l.CustomerID = c.CustomerID
  JOIN shop_countries n ON c.CountryID = n.CountryID),
g AS (SELECT CustomerID, OrderDate, Prev, datediff('day', Prev, OrderDate) AS Gap,
             row_number() OVER (PARTITION BY CustomerID
                                ORDER BY datediff('day', Prev, OrderDate) DESC NULLS LAST,
                                         OrderDate) AS k FROM cl)
SELECT g.CustomerID, c.FirstName, c.LastName, n.Country, g.OrderDate,
       g.Prev AS PreviousOrderDate, CAST(g.Gap AS DOUBLE) AS MaxDaysWithoutOrder
FROM g JOIN shop_customers c ON g.CustomerID = c.CustomerID
JOIN shop_countries n ON c.CountryID = n.CountryID
WHERE k = 1
ORDER BY MaxDaysWithoutOrder DESC NULLS LAST, c.FirstName DESC, g.CustomerID
"""
