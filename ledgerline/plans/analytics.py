"""Customer, product and region analytics over the stored shop database.

Same conventions as the sales reports: order lines with repeated OrderIDs
counted once, inner joins to parents, exact decimal sums rounded once.
Work is pre-aggregated to one row per (customer, day) or per customer before
any per-customer window, so a customer holding a large share of all lines
costs at most one row per calendar day there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import quarter_label, year_of
from ledgerline.functions.money import round_money
from ledgerline.functions.text import full_name
from ledgerline.operators.ordering import rank_within
from ledgerline.plans.common import customer_countries, customer_places, priced_lines
from ledgerline.sources.store import ShopStore


def _known_customers(df: DataFrame, store: ShopStore) -> DataFrame:
    """Keep rows whose customer row exists.

    Applied to per-customer (or per-customer-day) aggregates rather than to
    the order lines: each customer's result depends only on its own lines,
    so filtering afterwards is equivalent and joins far fewer rows.
    """
    return df.join(store.customers.select("CustomerID"), "CustomerID", "left_semi")


def customer_sales_profile(store: ShopStore) -> DataFrame:
    """One row per customer: lines, units, revenue, first/last order and longest gap."""
    # The final inner join with customers drops customers without a row.
    days = priced_lines(store).groupBy("CustomerID", "OrderDate").agg(
        F.count(F.lit(1)).alias("n"), F.sum("QuantityOrdered").alias("units"),
        F.sum("Amount").alias("amount"))
    previous = F.lag("OrderDate").over(Window.partitionBy("CustomerID").orderBy("OrderDate"))
    days = days.withColumn("gap", F.when(F.col("n") >= 2, F.lit(0)))
    days = days.withColumn("gap", F.greatest(F.datediff("OrderDate", previous), F.col("gap")))
    per_customer = days.groupBy("CustomerID").agg(
        F.sum("n").alias("Lines"), F.sum("units").alias("Units"),
        round_money(F.sum("amount"), 2).alias("Total"),
        F.min("OrderDate").alias("FirstOrderDate"), F.max("OrderDate").alias("LastOrderDate"),
        F.max("gap").cast("double").alias("MaxDaysWithoutOrder"))
    customers = store.customers.select("CustomerID", full_name().alias("Name"), "CountryID").join(
        store.countries.select("CountryID", "Country"), "CountryID", "left")
    return per_customer.join(customers, "CustomerID").select(
        "CustomerID", "Name", "Country", F.col("Lines").cast("bigint").alias("Lines"),
        F.col("Units").cast("bigint").alias("Units"), "Total", "FirstOrderDate",
        "LastOrderDate", "MaxDaysWithoutOrder").orderBy("CustomerID")


def region_quarter_sales(store: ShopStore) -> DataFrame:
    """Revenue and order lines per region per calendar quarter of each year."""
    per_customer = priced_lines(store).groupBy(
        "CustomerID", year_of("OrderDate").alias("Year"), quarter_label("OrderDate").alias("Quarter")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount"))
    return (
        per_customer.join(customer_places(store).select("CustomerID", "Region"), "CustomerID")
        .groupBy("Region", "Year", "Quarter")
        .agg(F.sum("n").cast("bigint").alias("Lines"), round_money(F.sum("amount"), 2).alias("Total"))
        .orderBy("Region", "Year", "Quarter")
    )


def category_product_rank(store: ShopStore, top: int = 10) -> DataFrame:
    """Products ranked inside their category by revenue; ranks 1..``top`` kept, ties too."""
    per_product = priced_lines(store).groupBy("ProductID").agg(F.sum("Amount").alias("amount"))
    products = store.products.select("ProductID", "ProductName", "ProductCategoryID").join(
        store.categories.select("ProductCategoryID", "ProductCategory"), "ProductCategoryID")
    totals = per_product.join(products, "ProductID").withColumn(
        "Total", round_money("amount", 2))
    # Products per category are bounded by the catalog, not by order volume.
    in_category = Window.partitionBy("ProductCategoryID").orderBy(F.col("Total").desc_nulls_last())
    ranked = totals.withColumn("ProductRank", F.rank().over(in_category))
    return (
        ranked.where(F.col("ProductRank") <= top)
        .select("ProductCategory", "ProductID", "ProductName", "Total",
                F.col("ProductRank").cast("bigint").alias("ProductRank"))
        .orderBy("ProductCategory", "ProductRank", "ProductID")
    )


def customer_rank_in_country(store: ShopStore) -> DataFrame:
    """Every customer ranked inside its country by revenue (rounded to cents)."""
    per_customer = (
        priced_lines(store).groupBy("CustomerID").agg(F.sum("Amount").alias("amount"))
        .join(customer_countries(store), "CustomerID")
        .select("Country", "CustomerID", round_money("amount", 2).alias("Total"))
    )
    # Customers per country grow with volume, so the rank is computed over
    # range partitions instead of one window task per country.
    ranked = rank_within(per_customer, ["Country"], ["Total"], "CountryRank")
    return ranked.select("Country", "CustomerID", "Total", "CountryRank").orderBy(
        "Country", "CountryRank", "CustomerID")


def _region_year(store: ShopStore) -> DataFrame:
    per_customer = priced_lines(store).groupBy("CustomerID", year_of("OrderDate").alias("Year")).agg(
        F.sum("Amount").alias("amount"))
    return (
        per_customer.join(customer_places(store).select("CustomerID", "Region"), "CustomerID")
        .groupBy("Region", "Year").agg(round_money(F.sum("amount"), 2).alias("Total"))
    )


def region_year_growth(store: ShopStore) -> DataFrame:
    """Revenue per region and year next to the previous year's and the growth between them."""
    current = _region_year(store)
    previous = current.select("Region", (F.col("Year") + 1).alias("Year"),
                              F.col("Total").alias("PreviousTotal"))
    joined = current.join(previous, ["Region", "Year"], "left")
    growth = F.when(F.col("PreviousTotal") != 0, F.col("Total") / F.col("PreviousTotal") - 1)
    return joined.select("Region", "Year", "Total", "PreviousTotal",
                         growth.alias("Growth")).orderBy("Region", "Year")


def customer_running_total(store: ShopStore) -> DataFrame:
    """Each customer's revenue per order day and cumulative revenue up to that day."""
    days = _known_customers(
        priced_lines(store).groupBy("CustomerID", "OrderDate").agg(F.sum("Amount").alias("day")),
        store)
    upto = (Window.partitionBy("CustomerID").orderBy("OrderDate")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(
        "CustomerID", "OrderDate", round_money("day", 2).alias("DayTotal"),
        round_money(F.sum("day").over(upto), 2).alias("RunningTotal"),
    ).orderBy("CustomerID", "OrderDate")


def top_products_per_month(store: ShopStore, top: int = 3) -> DataFrame:
    """The ``top`` best-selling products by units in every month of every year, ties kept."""
    lines = store.order_lines().join(store.products.select("ProductID", "ProductName"), "ProductID")
    units = lines.groupBy(
        year_of("OrderDate").alias("Year"), F.month("OrderDate").cast("bigint").alias("Month"),
        "ProductID",
    ).agg(F.sum("QuantityOrdered").alias("Units"), F.max("ProductName").alias("ProductName"))
    units = units.where(F.col("Units").isNotNull())
    in_month = Window.partitionBy("Year", "Month").orderBy(F.col("Units").desc())
    ranked = units.withColumn("UnitsRank", F.rank().over(in_month))
    return (
        ranked.where(F.col("UnitsRank") <= top)
        .select("Year", "Month", "ProductID", "ProductName", F.col("Units").cast("bigint"),
                F.col("UnitsRank").cast("bigint"))
        .orderBy("Year", "Month", "UnitsRank", "ProductID")
    )


def _score(strictly_worse: str, total: str) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(strictly_worse) / F.col(total))).cast("bigint")


def rfm_scores(store: ShopStore) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every customer with lines.

    A score is ``1 + floor(5 * S / N)`` with S the customers holding a
    strictly worse value.  Recency and frequency take few distinct values
    (days), so S comes from a small histogram; monetary values are nearly
    all distinct, so S comes from a distributed ascending rank.
    """
    per_customer = _known_customers(priced_lines(store).groupBy("CustomerID").agg(
        F.max("OrderDate").alias("Last"), F.countDistinct("OrderDate").alias("Frequency"),
        F.coalesce(F.sum("Amount"), F.lit(0).cast("decimal(38,2)")).alias("Exact")), store)
    latest = per_customer.select(F.max("Last")).scalar()
    per_customer = per_customer.withColumn(
        "RecencyDays", F.datediff(latest, F.col("Last")).cast("bigint"))
    n_customers = per_customer.select(F.count(F.lit(1))).scalar()

    def worse_counts(column: str, worse_is_larger: bool, out: str) -> DataFrame:
        hist = per_customer.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
        order = F.col(column).desc() if worse_is_larger else F.col(column).asc()
        # Bounded by the number of calendar days in the data.
        before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return hist.select(column, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias(out))

    scored = (
        per_customer.join(worse_counts("RecencyDays", True, "_sr"), "RecencyDays")
        .join(worse_counts("Frequency", False, "_sf"), "Frequency")
    )
    scored = rank_within(scored, [], ["Exact"], "_mrank", descending=False)
    scored = scored.withColumn("_n", F.lit(n_customers)).withColumn("_sm", F.col("_mrank") - 1)
    return scored.select(
        "CustomerID", "RecencyDays", F.col("Frequency").cast("bigint").alias("Frequency"),
        round_money("Exact", 2).alias("Monetary"),
        _score("_sr", "_n").alias("RScore"), _score("_sf", "_n").alias("FScore"),
        _score("_sm", "_n").alias("MScore"),
    ).orderBy("CustomerID")


def category_sales_by_region(store: ShopStore) -> DataFrame:
    """Revenue and lines per (Region, ProductCategory)."""
    per_customer = priced_lines(store, ("ProductCategoryID",)).groupBy(
        "CustomerID", "ProductCategoryID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount"))
    return (
        per_customer.join(store.categories.select("ProductCategoryID", "ProductCategory"),
                          "ProductCategoryID")
        .join(customer_places(store).select("CustomerID", "Region"), "CustomerID")
        .groupBy("Region", "ProductCategory")
        .agg(F.sum("n").cast("bigint").alias("Lines"), round_money(F.sum("amount"), 2).alias("Total"))
        .orderBy("Region", "ProductCategory")
    )


def customer_cohort_retention(store: ShopStore) -> DataFrame:
    """Customers by the year of their first order, and how many still order each later year."""
    active = _known_customers(
        store.order_lines().select("CustomerID", year_of("OrderDate").alias("Year")).distinct(),
        store)
    # One row per customer and active year: bounded by the years in the data.
    cohort = F.min("Year").over(Window.partitionBy("CustomerID"))
    active = active.withColumn("CohortYear", cohort)
    counts = active.groupBy("CohortYear", "Year").agg(F.count(F.lit(1)).alias("Customers"))
    sizes = active.where(F.col("Year") == F.col("CohortYear")).groupBy("CohortYear").agg(
        F.count(F.lit(1)).alias("CohortSize"))
    return counts.join(sizes, "CohortYear").select(
        "CohortYear", "Year", "Customers", "CohortSize",
        (F.col("Customers") / F.col("CohortSize")).cast("double").alias("Retention"),
    ).orderBy("CohortYear", "Year")


# ---------------------------------------------------------------------------
# The same analytics in plain SQL over the six stored tables (DuckDB dialect).

_LINES = "lines AS (SELECT DISTINCT * FROM shop_order_details)"
_PLACED = """placed AS (
  SELECT l.*, p.ProductUnitPrice * l.QuantityOrdered AS Amount, p.ProductCategoryID, r.Region
  FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID
  JOIN shop_customers c ON l.CustomerID = c.CustomerID
  JOIN shop_countries n ON c.CountryID = n.CountryID
  JOIN shop_regions r ON n.RegionID = r.RegionID)"""
_KNOWN = """known AS (
  SELECT l.*, p.ProductUnitPrice * l.QuantityOrdered AS Amount
  FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID
  JOIN shop_customers c ON l.CustomerID = c.CustomerID)"""

CUSTOMER_SALES_PROFILE_SQL = f"""
WITH {_LINES}, {_KNOWN},
g AS (SELECT CustomerID, OrderDate,
             datediff('day', lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate),
                      OrderDate) AS gap FROM known)
SELECT k.CustomerID, max(c.FirstName || ' ' || c.LastName) AS Name, max(n.Country) AS Country,
       count(*) AS Lines, CAST(sum(k.QuantityOrdered) AS BIGINT) AS Units,
       CAST(round(sum(k.Amount), 2) AS DOUBLE) AS Total,
       min(k.OrderDate) AS FirstOrderDate, max(k.OrderDate) AS LastOrderDate,
       CAST((SELECT max(gap) FROM g WHERE g.CustomerID = k.CustomerID) AS DOUBLE)
         AS MaxDaysWithoutOrder
FROM known k JOIN shop_customers c ON k.CustomerID = c.CustomerID
LEFT JOIN shop_countries n ON c.CountryID = n.CountryID
GROUP BY k.CustomerID ORDER BY k.CustomerID
"""

REGION_QUARTER_SALES_SQL = f"""
WITH {_LINES}, {_PLACED}
SELECT Region, CAST(year(OrderDate) AS BIGINT) AS Year,
       'Q' || CAST(quarter(OrderDate) AS VARCHAR) AS Quarter, count(*) AS Lines,
       CAST(round(sum(Amount), 2) AS DOUBLE) AS Total
FROM placed GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

CATEGORY_PRODUCT_RANK_SQL = f"""
WITH {_LINES}, t AS (
  SELECT g.ProductCategory, p.ProductID, p.ProductName,
         CAST(round(sum(p.ProductUnitPrice * l.QuantityOrdered), 2) AS DOUBLE) AS Total,
         p.ProductCategoryID
  FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID
  JOIN shop_categories g ON p.ProductCategoryID = g.ProductCategoryID
  GROUP BY g.ProductCategory, p.ProductID, p.ProductName, p.ProductCategoryID),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY ProductCategoryID
                                  ORDER BY Total DESC NULLS LAST) AS BIGINT) AS ProductRank
      FROM t)
SELECT ProductCategory, ProductID, ProductName, Total, ProductRank FROM r
WHERE ProductRank <= 10 ORDER BY ProductCategory, ProductRank, ProductID
"""

CUSTOMER_RANK_IN_COUNTRY_SQL = f"""
WITH {_LINES}, {_KNOWN}, t AS (
  SELECT n.Country, k.CustomerID, CAST(round(sum(k.Amount), 2) AS DOUBLE) AS Total
  FROM known k JOIN shop_customers c ON k.CustomerID = c.CustomerID
  JOIN shop_countries n ON c.CountryID = n.CountryID GROUP BY n.Country, k.CustomerID)
SELECT Country, CustomerID, Total,
       CAST(rank() OVER (PARTITION BY Country ORDER BY Total DESC NULLS LAST) AS BIGINT)
         AS CountryRank
FROM t ORDER BY Country, CountryRank, CustomerID
"""

REGION_YEAR_GROWTH_SQL = f"""
WITH {_LINES}, {_PLACED}, t AS (
  SELECT Region, CAST(year(OrderDate) AS BIGINT) AS Year,
         CAST(round(sum(Amount), 2) AS DOUBLE) AS Total FROM placed GROUP BY 1, 2)
SELECT a.Region, a.Year, a.Total, b.Total AS PreviousTotal,
       CASE WHEN b.Total <> 0 THEN a.Total / b.Total - 1 END AS Growth
FROM t a LEFT JOIN t b ON a.Region = b.Region AND b.Year = a.Year - 1
ORDER BY a.Region, a.Year
"""

CUSTOMER_RUNNING_TOTAL_SQL = f"""
WITH {_LINES}, {_KNOWN}, d AS (
  SELECT CustomerID, OrderDate, sum(Amount) AS day FROM known GROUP BY 1, 2)
SELECT CustomerID, OrderDate, CAST(round(day, 2) AS DOUBLE) AS DayTotal,
       CAST(round(sum(day) OVER (PARTITION BY CustomerID ORDER BY OrderDate
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE)
         AS RunningTotal
FROM d ORDER BY CustomerID, OrderDate
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
WITH {_LINES}, u AS (
  SELECT CAST(year(l.OrderDate) AS BIGINT) AS Year, CAST(month(l.OrderDate) AS BIGINT) AS Month,
         l.ProductID, max(p.ProductName) AS ProductName,
         CAST(sum(l.QuantityOrdered) AS BIGINT) AS Units
  FROM lines l JOIN shop_products p ON l.ProductID = p.ProductID GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY Year, Month ORDER BY Units DESC) AS BIGINT)
                  AS UnitsRank FROM u WHERE Units IS NOT NULL)
SELECT Year, Month, ProductID, ProductName, Units, UnitsRank FROM r WHERE UnitsRank <= 3
ORDER BY Year, Month, UnitsRank, ProductID
"""

RFM_SCORES_SQL = f"""
WITH {_LINES}, {_KNOWN}, c AS (
  SELECT CustomerID, max(OrderDate) AS Last, count(DISTINCT OrderDate) AS Frequency,
         coalesce(sum(Amount), 0) AS Exact FROM known GROUP BY CustomerID),
v AS (SELECT *, datediff('day', Last, (SELECT max(Last) FROM c)) AS RecencyDays,
             (SELECT count(*) FROM c) AS N FROM c)
SELECT CustomerID, CAST(RecencyDays AS BIGINT) AS RecencyDays,
       CAST(Frequency AS BIGINT) AS Frequency, CAST(round(Exact, 2) AS DOUBLE) AS Monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM v w WHERE w.RecencyDays > v.RecencyDays) / N)
            AS BIGINT) AS RScore,
       CAST(1 + floor(5 * (SELECT count(*) FROM v w WHERE w.Frequency < v.Frequency) / N)
            AS BIGINT) AS FScore,
       CAST(1 + floor(5 * (SELECT count(*) FROM v w WHERE w.Exact < v.Exact) / N)
            AS BIGINT) AS MScore
FROM v ORDER BY CustomerID
"""

CATEGORY_SALES_BY_REGION_SQL = f"""
WITH {_LINES}, {_PLACED}
SELECT Region, g.ProductCategory, count(*) AS Lines, CAST(round(sum(Amount), 2) AS DOUBLE) AS Total
FROM placed JOIN shop_categories g ON placed.ProductCategoryID = g.ProductCategoryID
GROUP BY 1, 2 ORDER BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_LINES}, a AS (
  SELECT DISTINCT l.CustomerID, CAST(year(l.OrderDate) AS BIGINT) AS Year
  FROM lines l JOIN shop_customers c ON l.CustomerID = c.CustomerID),
h AS (SELECT CustomerID, min(Year) AS CohortYear FROM a GROUP BY CustomerID),
s AS (SELECT CohortYear, count(*) AS CohortSize FROM h GROUP BY CohortYear)
SELECT h.CohortYear, a.Year, count(*) AS Customers, max(s.CohortSize) AS CohortSize,
       CAST(count(*) AS DOUBLE) / max(s.CohortSize) AS Retention
FROM a JOIN h ON a.CustomerID = h.CustomerID JOIN s ON h.CohortYear = s.CohortYear
GROUP BY h.CohortYear, a.Year ORDER BY 1, 2
"""
