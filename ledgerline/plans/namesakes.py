"""Give orders that the load sent to a namesake back to the customer they came from.

The load resolves a customer by full name, so all orders of a name go to its
highest CustomerID, even if an export line states another address.  The lines
that the load recorded tell which customer row was made from each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import full_name
from ledgerline.operators.keys import resolve_foreign_key
from ledgerline.operators.ordering import ordered_offsets
from ledgerline.operators.reshape import list_length, split_person_name
from ledgerline.plans.load import WITHDRAWN, assert_integrity, recorded_lines
from ledgerline.plans.normalize import _ALL, _FIRST, _REST, FACT_LISTS, lookup_country
from ledgerline.schema import ORDER_DETAILS, SHOP_SCHEMAS
from ledgerline.session import checkpointed
from ledgerline.sources.export import LINE_KEY
from ledgerline.sources.tablestore import TableStore

_OWNER = ("FirstName", "LastName", "Address", "City", "CountryID")


def _own_customers(out: TableStore) -> DataFrame:
    """(OrderID, NewCustomerID) of all order lines whose full name several customers share."""
    recorded = recorded_lines(out)
    numbered = recorded.where(F.col("Reason").isNull() | (F.col("Reason") == WITHDRAWN))
    sizes = numbered.select(*LINE_KEY, list_length(FACT_LISTS).alias("n"))
    starts = ordered_offsets(sizes, LINE_KEY, "n", "start")  # as the load numbered them
    customers = out.read("shop_customers", SHOP_SCHEMAS["shop_customers"])
    shared = customers.groupBy(full_name().alias("Name")).count().where("count > 1").select("Name")
    lines = recorded.where(F.col("Reason").isNull()).select(*LINE_KEY, "Name", "Address", "City", "Country") \
        .join(shared, "Name", "left_semi")
    countries = lookup_country(out.read("shop_countries", SHOP_SCHEMAS["shop_countries"]))
    placed = resolve_foreign_key(split_person_name(lines), countries, "Country", "CountryID", "country")
    return placed.join(customers, list(_OWNER)).select(*LINE_KEY, "CustomerID").join(starts, list(LINE_KEY)) \
        .where("n > 0").select(F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("n"))).alias("OrderID"),
                               F.col("CustomerID").alias("NewCustomerID"))


def reassign_namesake_orders(out: TableStore) -> DataFrame:
    """Correct the customers of the order lines in a store that an export was loaded into.

    Returns the order lines that changed, with the customer before and after.
    The corrected table is checked, then replaces the earlier one.  Nothing is
    published where no line changes, so a second run does nothing.
    """
    details = out.read("shop_order_details", ORDER_DETAILS)
    moved = checkpointed(
        details.select("OrderID", F.col("CustomerID").alias("OldCustomerID")).join(_own_customers(out), "OrderID")
        .where(F.col("OldCustomerID") != F.col("NewCustomerID")))
    if not moved.isEmpty():
        corrected = details.join(moved.select("OrderID", "NewCustomerID"), "OrderID", "left") \
            .withColumn("CustomerID", F.coalesce("NewCustomerID", "CustomerID")).select(*ORDER_DETAILS.names)
        staged = out.stage({"shop_order_details": corrected}, SHOP_SCHEMAS)
        tables = {name: out.read(name, schema) for name, schema in SHOP_SCHEMAS.items()}
        tables["shop_order_details"] = out.read_staged(staged["shop_order_details"], ORDER_DETAILS)
        assert_integrity(tables)
        out.publish(replaced=staged)
    return moved.select("OrderID", "OldCustomerID", "NewCustomerID").orderBy("OrderID")


REASSIGN_NAMESAKE_ORDERS_SQL = f"""
WITH {_ALL}, numbered AS (
  SELECT row_number() OVER (ORDER BY f.batch_id, f.line_no, f.Position) AS OrderID, v.*
  FROM fp f JOIN v ON f.batch_id = v.batch_id AND f.line_no = v.line_no),
own AS (SELECT n.OrderID, c.CustomerID FROM numbered n
  JOIN country_lookup l ON n.Country = l.Country
  JOIN customers c ON c.FirstName = {_FIRST.replace('Name', 'n.Name')} AND c.LastName = {_REST.replace('Name', 'n.Name')}
    AND c.Address = n.Address AND c.City = n.City AND c.CountryID = l.CountryID)
SELECT f.OrderID, f.CustomerID AS OldCustomerID, own.CustomerID AS NewCustomerID
FROM facts f JOIN own ON f.OrderID = own.OrderID WHERE f.CustomerID != own.CustomerID ORDER BY f.OrderID
"""
