"""Audits of the export feed: is it complete, when are its figures final, what do loaded prices hide.

``reconcile_landings`` compares the landing log with the stored lines.
``revenue_by_arrival_month`` shows how an order month fills up as batches
arrive.  ``quoted_price_gap`` compares revenue at the loaded product price,
which the reports use, with revenue at the prices on the lines.
``customer_moves_confirmed`` measures the reading of arrival order as moves
against addresses that clerks have reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import parse_compact_date, utc_date
from ledgerline.functions.money import line_amount, round_money
from ledgerline.operators.reshape import unnest_linked_lists
from ledgerline.plans.normalize import (
    _CATEGORIES, _CATEGORY_LOOKUP, _PRODUCTS, _VALID, _positions_sql, dim_product,
    dim_product_category, lookup_product_category,
)
from ledgerline.schema import LIST_FIELDS

PRICED_LISTS = ("ProductName", "ProductUnitPrice", "QuantityOrderded", "OrderDate")


def reconcile_landings(landings: DataFrame, stored: DataFrame) -> DataFrame:
    """Batches whose logged line count differs from the lines stored, copies counted in both.

    A batch missing on either side counts as 0 lines there.
    """
    logged = landings.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("Landings"), F.sum("line_count").alias("LoggedLines"),
        F.min("landed_at").alias("FirstLandedAt"), F.max("landed_at").alias("LastLandedAt"))
    lines = stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("StoredLines"))
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
              for name in ("Landings", "LoggedLines", "StoredLines")]
    return (logged.join(lines, "batch_id", "full")
            .select("batch_id", *counts, "FirstLandedAt", "LastLandedAt")
            .where(F.col("LoggedLines") != F.col("StoredLines")).orderBy("batch_id"))


def revenue_by_arrival_month(valid: DataFrame) -> DataFrame:
    """Revenue at quoted prices per order month and month of arrival (UTC), with the share arrived so far."""
    positions = unnest_linked_lists(valid, PRICED_LISTS, keep=("received_at",))
    amount = line_amount(F.col("ProductUnitPrice").cast("decimal(18,2)"),
                         F.col("QuantityOrderded").cast("bigint"))
    months = positions.groupBy(
        F.trunc(parse_compact_date("OrderDate"), "month").alias("OrderMonth"),
        F.trunc(utc_date("received_at"), "month").alias("ArrivalMonth"),
    ).agg(F.count(F.lit(1)).alias("Lines"), F.sum(amount).alias("Exact"))
    whole = Window.partitionBy("OrderMonth")
    so_far = whole.orderBy("ArrivalMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("Exact").over(whole).cast("double")
    return months.select(
        "OrderMonth", "ArrivalMonth", "Lines", round_money("Exact").alias("Total"),
        F.when(total != 0, F.sum("Exact").over(so_far).cast("double") / total).alias("ArrivedShare"),
    ).orderBy("OrderMonth", "ArrivalMonth")


def quoted_price_gap(valid: DataFrame) -> DataFrame:
    """Per product and year: units, revenue at quoted and at loaded prices, and the difference."""
    positions = unnest_linked_lists(valid, LIST_FIELDS)
    units = F.col("QuantityOrderded").cast("bigint")
    quoted = positions.groupBy(
        "ProductName", F.year(parse_compact_date("OrderDate")).cast("bigint").alias("Year"),
    ).agg(F.sum(units).alias("Units"),
          F.sum(line_amount(F.col("ProductUnitPrice").cast("decimal(18,2)"), units)).alias("QuotedTotal"))
    products = dim_product(valid, lookup_product_category(dim_product_category(valid)))
    loaded = products.groupBy("ProductName").agg(
        F.max_by("ProductUnitPrice", "ProductID").alias("_price"))
    money = "decimal(38,2)"
    totals = quoted.join(loaded, "ProductName").select(
        "ProductName", "Year", "Units", F.col("QuotedTotal").cast(money).alias("QuotedTotal"),
        line_amount("_price", "Units").cast(money).alias("LoadedTotal"))
    return totals.withColumn(
        "Gap", (F.col("QuotedTotal") - F.col("LoadedTotal")).cast(money)).orderBy("ProductName", "Year")


def customer_moves_confirmed(valid: DataFrame, reviews: DataFrame) -> DataFrame:
    """How arrival order marks the reviewed addresses, counted by the clerks' verdict.

    An address is the Name's ``first``, a ``move`` when all lines of the addresses before it
    arrived before its own first line, else ``concurrent``; ``unseen`` without a valid line.
    """
    place = ["Name", "Address", "City", "Country"]
    arrival = F.struct("received_at", "batch_id", "line_no")
    addresses = (valid.join(reviews.select("Name").distinct(), "Name", "left_semi")
                 .groupBy(*place).agg(F.min(arrival).alias("_first"), F.max(arrival).alias("_last")))
    earlier = Window.partitionBy("Name").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("_last").over(earlier)
    marked = addresses.select(*place, F.when(before.isNull(), "first").when(
        before < F.col("_first"), "move").otherwise("concurrent").alias("Mark"))
    counts = reviews.join(marked, place, "left").groupBy(
        "Moved", F.coalesce("Mark", F.lit("unseen")).alias("Mark")).agg(F.count(F.lit(1)).alias("Reviews"))
    return counts.withColumn(
        "Share", F.col("Reviews") / F.sum("Reviews").over(Window.partitionBy("Moved"))
    ).orderBy("Moved", "Mark")


# The same audits in plain SQL over the landed tables (DuckDB dialect).

RECONCILE_LANDINGS_SQL = """
WITH l AS (SELECT batch_id, count(*) AS Landings, sum(line_count) AS LoggedLines,
                  min(landed_at) AS FirstLandedAt, max(landed_at) AS LastLandedAt
           FROM export_landings GROUP BY batch_id),
s AS (SELECT batch_id, count(*) AS StoredLines FROM export_lines GROUP BY batch_id)
SELECT batch_id, coalesce(Landings, 0) AS Landings, CAST(coalesce(LoggedLines, 0) AS BIGINT) AS LoggedLines,
       coalesce(StoredLines, 0) AS StoredLines, FirstLandedAt, LastLandedAt
FROM l FULL JOIN s USING (batch_id)
WHERE coalesce(LoggedLines, 0) <> coalesce(StoredLines, 0) ORDER BY batch_id
"""

REVENUE_BY_ARRIVAL_MONTH_SQL = f"""
WITH {_VALID}, {_positions_sql(PRICED_LISTS, 'p', ', received_at')},
m AS (SELECT CAST(date_trunc('month', strptime(OrderDate, '%Y%m%d')) AS DATE) AS OrderMonth,
             CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS ArrivalMonth,
             count(*) AS Lines,
             sum(CAST(ProductUnitPrice AS DECIMAL(18,2)) * CAST(QuantityOrderded AS BIGINT)) AS Exact
      FROM p GROUP BY 1, 2)
SELECT OrderMonth, ArrivalMonth, Lines, CAST(round(Exact, 2) AS DOUBLE) AS Total,
       CAST(sum(Exact) OVER (PARTITION BY OrderMonth ORDER BY ArrivalMonth) AS DOUBLE)
         / nullif(CAST(sum(Exact) OVER (PARTITION BY OrderMonth) AS DOUBLE), 0) AS ArrivedShare
FROM m ORDER BY OrderMonth, ArrivalMonth
"""

QUOTED_PRICE_GAP_SQL = f"""
WITH {_VALID}, {_CATEGORIES}, {_CATEGORY_LOOKUP}, {_PRODUCTS},
{_positions_sql(LIST_FIELDS, 'ap')},
q AS (SELECT ProductName, year(strptime(OrderDate, '%Y%m%d')) AS Year,
             CAST(sum(CAST(QuantityOrderded AS BIGINT)) AS BIGINT) AS Units,
             sum(CAST(ProductUnitPrice AS DECIMAL(18,2)) * CAST(QuantityOrderded AS BIGINT)) AS QuotedTotal
      FROM ap GROUP BY 1, 2),
k AS (SELECT ProductName, arg_max(CAST(ProductUnitPrice AS DECIMAL(18,2)), ProductID) AS Price
      FROM products GROUP BY ProductName)
SELECT ProductName, Year, Units, QuotedTotal, Price * Units AS LoadedTotal,
       QuotedTotal - Price * Units AS Gap
FROM q JOIN k USING (ProductName) ORDER BY ProductName, Year
"""

CUSTOMER_MOVES_CONFIRMED_SQL = f"""
WITH {_VALID}, a AS (
  SELECT Name, Address, City, Country, min((received_at, batch_id, line_no)) AS first,
         max((received_at, batch_id, line_no)) AS last
  FROM v GROUP BY Name, Address, City, Country),
b AS (SELECT *, max(last) OVER (PARTITION BY Name ORDER BY first
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM a),
m AS (SELECT r.Moved, CASE WHEN b.Name IS NULL THEN 'unseen' WHEN before IS NULL THEN 'first'
                           WHEN before < first THEN 'move' ELSE 'concurrent' END AS Mark
      FROM address_reviews r LEFT JOIN b
      ON r.Name = b.Name AND r.Address = b.Address AND r.City = b.City AND r.Country = b.Country)
SELECT Moved, Mark, count(*) AS Reviews, count(*) / sum(count(*)) OVER (PARTITION BY Moved) AS Share
FROM m GROUP BY Moved, Mark ORDER BY Moved, Mark
"""
