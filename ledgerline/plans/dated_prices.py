"""Order lines valued at the price last quoted for their product by the order date.

The reports value all years at one stored price.  Here each line takes the
latest quote dated on or before it.  Quotes and order lines first shrink to one
row per product and day, so the search for the latest quote handles at most the
calendar's days for any product, however well it sells; the lines then look up
their (product, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import parse_compact_date
from ledgerline.functions.money import line_amount
from ledgerline.operators.reshape import unnest_linked_lists
from ledgerline.plans.normalize import _VALID, _positions_sql
from ledgerline.schema import LIST_FIELDS, MONEY
from ledgerline.sources.export import LINE_KEY
from ledgerline.sources.store import ShopStore


def daily_quotes(valid: DataFrame) -> DataFrame:
    """(ProductName, QuotedOn, Quoted): the last price quoted for each product and order date."""
    positions = unnest_linked_lists(valid, ("ProductName", "ProductUnitPrice", "OrderDate"),
                                    cut_columns=LIST_FIELDS, keep=LINE_KEY)
    return positions.groupBy("ProductName", parse_compact_date("OrderDate").alias("QuotedOn")).agg(
        F.max_by(F.col("ProductUnitPrice").cast(MONEY), F.struct(*LINE_KEY, "Position")).alias("Quoted"))


def latest_quotes(days: DataFrame, quotes: DataFrame) -> DataFrame:
    """``days`` (ProductName, OrderDate) with the latest quote dated on or before each, or nulls."""
    quoted = quotes.select("ProductName", F.col("QuotedOn").alias("OrderDate"),
                           F.struct("QuotedOn", "Quoted").alias("quote"))
    asked = days.select("ProductName", "OrderDate", F.lit(None).cast(quoted.schema["quote"].dataType).alias("quote"))
    so_far = Window.partitionBy("ProductName").orderBy("OrderDate").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = F.last("quote", ignorenulls=True).over(so_far)
    return asked.withColumn("asked", F.lit(True)).unionByName(quoted.withColumn("asked", F.lit(False))) \
        .withColumn("latest", latest).where("asked").select("ProductName", "OrderDate", "latest.*")


def order_lines_at_dated_prices(store: ShopStore, valid: DataFrame) -> DataFrame:
    """Every order line with the UnitPrice of its day, the date it was quoted on and its Amount.

    Products without a quote by then keep their stored price, with a null QuotedOn.
    """
    products = store.products.select("ProductID", "ProductName", "ProductUnitPrice")
    lines = store.order_lines().join(products, "ProductID")
    days = store.order_details.select("ProductID", "OrderDate").distinct().join(products, "ProductID") \
        .select("ProductName", "OrderDate").distinct()
    priced = lines.join(latest_quotes(days, daily_quotes(valid)), ["ProductName", "OrderDate"], "left") \
        .withColumn("UnitPrice", F.coalesce("Quoted", "ProductUnitPrice"))
    return priced.select(
        "OrderID", "ProductID", "OrderDate", "UnitPrice", "QuotedOn",
        line_amount("UnitPrice", "QuantityOrdered").cast("decimal(38,2)").alias("Amount")).orderBy("OrderID")


ORDER_LINES_AT_DATED_PRICES_SQL = f"""
WITH {_VALID}, {_positions_sql(LIST_FIELDS, 'u')},
q AS (SELECT ProductName, CAST(strptime(OrderDate, '%Y%m%d') AS DATE) AS QuotedOn,
             arg_max(CAST(ProductUnitPrice AS DECIMAL(18,2)), (batch_id, line_no, Position)) AS Quoted
      FROM u GROUP BY 1, 2),
l AS (SELECT o.*, p.ProductName, p.ProductUnitPrice
      FROM (SELECT DISTINCT * FROM shop_order_details) o JOIN shop_products p ON o.ProductID = p.ProductID)
SELECT l.OrderID, l.ProductID, l.OrderDate, coalesce(q.Quoted, l.ProductUnitPrice) AS UnitPrice, q.QuotedOn,
       CAST(coalesce(q.Quoted, l.ProductUnitPrice) * l.QuantityOrdered AS DECIMAL(38,2)) AS Amount
FROM l ASOF LEFT JOIN q ON l.ProductName = q.ProductName AND l.OrderDate >= q.QuotedOn
ORDER BY l.OrderID
"""
