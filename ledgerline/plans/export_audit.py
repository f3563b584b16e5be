"""Audits of the export that the load's resolution rules would otherwise hide.

The load keeps each product's price from the earliest line that lists it and
sends every order of a full name to one customer row.  These reports show
what those rules smooth over: every quoted price of a product over time, and
every address a customer name was seen at, telling moves from namesakes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.reshape import unnest_linked_lists
from ledgerline.plans.normalize import _VALID, _positions_sql, PRODUCT_LISTS

def _arrival() -> F.Column:
    """Arrival order of a line: (received_at, batch_id)."""
    return F.struct("received_at", "batch_id")


def product_price_history(valid: DataFrame) -> DataFrame:
    """Per product and quoted price text: when it was first and last quoted, and how often.

    Arrival order is (received_at, batch_id).  Columns: ProductName,
    PriceText, Price (decimal), FirstReceivedAt, FirstBatchID, LastReceivedAt,
    Batches, Positions.
    """
    positions = unnest_linked_lists(valid, PRODUCT_LISTS,
                                    keep=("batch_id", "line_no", "received_at"))
    # A row per batch first: its times are plain numbers, which a hash aggregate
    # handles, so only these rows, not the positions, are sorted for the earliest.
    batches = positions.groupBy(
        "ProductName", F.col("ProductUnitPrice").alias("PriceText"), "batch_id").agg(
        F.min("received_at").alias("received_at"), F.max("received_at").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    grouped = batches.groupBy("ProductName", "PriceText").agg(
        F.min(_arrival()).alias("first"), F.max("_last").alias("LastReceivedAt"),
        F.count(F.lit(1)).alias("Batches"), F.sum("_n").alias("Positions"))
    return grouped.select(
        "ProductName", "PriceText", F.col("PriceText").cast("decimal(18,2)").alias("Price"),
        F.col("first.received_at").alias("FirstReceivedAt"),
        F.col("first.batch_id").alias("FirstBatchID"), "LastReceivedAt",
        F.col("Batches").cast("bigint"), F.col("Positions").cast("bigint"),
    ).orderBy("ProductName", "FirstReceivedAt", "FirstBatchID", "PriceText")


def customer_address_changes(valid: DataFrame) -> DataFrame:
    """Every address of every customer name seen at two or more addresses, in arrival order.

    Kind is 'first' for the name's earliest address, 'move' when an address
    first appears after every earlier address of the name was last seen
    (the customer moved), and 'concurrent' when it overlaps an earlier one
    (namesakes, or two sites).  Rows per name are bounded by its addresses.
    """
    per_address = valid.groupBy("Name", "Address", "City", "Country").agg(
        F.min(_arrival()).alias("first"), F.max(_arrival()).alias("last"),
        F.count(F.lit(1)).alias("Lines"))
    addresses = F.count(F.lit(1)).over(Window.partitionBy("Name"))
    ordered = Window.partitionBy("Name").orderBy("first", "Address", "City", "Country")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    with_prev = (per_address.withColumn("_n", addresses).where(F.col("_n") >= 2)
                 .withColumn("_prev_last", F.max("last").over(earlier)))
    kind = (F.when(F.col("_prev_last").isNull(), F.lit("first"))
            .when(F.col("first") > F.col("_prev_last"), F.lit("move"))
            .otherwise(F.lit("concurrent")))
    return with_prev.select(
        "Name", "Address", "City", "Country",
        F.col("first.received_at").alias("FirstReceivedAt"),
        F.col("first.batch_id").alias("FirstBatchID"),
        F.col("last.received_at").alias("LastReceivedAt"),
        F.col("Lines").cast("bigint"), kind.alias("Kind"),
    ).orderBy("Name", "FirstReceivedAt", "FirstBatchID", "Address", "City", "Country")


# The same audits in plain SQL over the landed export (DuckDB dialect).

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {_VALID}, {_positions_sql(PRODUCT_LISTS, 'pp', ', received_at')}
SELECT ProductName, ProductUnitPrice AS PriceText,
       CAST(ProductUnitPrice AS DECIMAL(18,2)) AS Price,
       min(received_at) AS FirstReceivedAt, arg_min(batch_id, (received_at, batch_id)) AS FirstBatchID,
       max(received_at) AS LastReceivedAt, count(DISTINCT batch_id) AS Batches,
       count(*) AS Positions
FROM pp GROUP BY ProductName, ProductUnitPrice
ORDER BY ProductName, FirstReceivedAt, FirstBatchID, PriceText
"""

CUSTOMER_ADDRESS_CHANGES_SQL = f"""
WITH {_VALID}, a AS (
  SELECT Name, Address, City, Country, min((received_at, batch_id)) AS first,
         max((received_at, batch_id)) AS last, count(*) AS Lines
  FROM v GROUP BY Name, Address, City, Country),
b AS (SELECT *, count(*) OVER (PARTITION BY Name) AS n,
             max(last) OVER (PARTITION BY Name ORDER BY first, Address, City, Country
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_last
      FROM a)
SELECT Name, Address, City, Country, first[1] AS FirstReceivedAt, first[2] AS FirstBatchID,
       last[1] AS LastReceivedAt, Lines,
       CASE WHEN prev_last IS NULL THEN 'first' WHEN first > prev_last THEN 'move'
            ELSE 'concurrent' END AS Kind
FROM b WHERE n >= 2
ORDER BY Name, FirstReceivedAt, FirstBatchID, Address, City, Country
"""
