"""Monthly totals per customer, kept current from what changed in the store.

Totals live in a store of their own, as sums that add up: a refresh reads only
order lines in folders that later versions added or removed, and appends the
difference.  The OrderIDs counted so far are kept beside them, so a line that is
appended again, or a refresh that runs again after a failure, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import line_amount
from ledgerline.schema import ORDER_DETAILS, PRODUCTS, SHOP_SCHEMAS
from ledgerline.session import checkpointed
from ledgerline.sources.tablestore import TableChange, TableStore

TOTALS, COUNTED, INCLUDED = "customer_months", "counted_orders", "included_versions"
_SUMS = ("Lines", "Known", "Units", "Total")  # Known: lines with a quantity


def _differences(lines: DataFrame, products: DataFrame, sign: int) -> DataFrame:
    """What order lines add to (or with -1 take from) the sums of each customer and month."""
    priced = lines.join(products.select("ProductID", "ProductUnitPrice"), "ProductID")
    sums = [F.count("*"), F.count("QuantityOrdered"), F.coalesce(F.sum("QuantityOrdered"), F.lit(0)),
            F.coalesce(F.sum(line_amount()), F.lit(0))]
    kinds = ["bigint", "bigint", "bigint", "decimal(38,2)"]
    return priced.groupBy("CustomerID", F.trunc("OrderDate", "MM").alias("Month")).agg(
        *[(total * sign).cast(kind).alias(name) for name, total, kind in zip(_SUMS, sums, kinds)])


def _counted_among(lines: DataFrame, totals: TableStore) -> DataFrame:
    """The counted OrderIDs within the range of ``lines``, so that files of other ranges are skipped."""
    low, high = lines.agg(F.min("OrderID"), F.max("OrderID")).first()
    return totals.read(COUNTED).where(F.col("OrderID").between(F.lit(low), F.lit(high)))


def _apply(change: TableChange, store: TableStore, totals: TableStore, products: DataFrame, included: DataFrame) -> None:
    """Take removed lines off the totals, then add new ones, each in one commit."""
    for folders, sign in ((change.removed, -1), (change.added, 1)):
        if not folders:
            continue
        lines = checkpointed(store.spark.read.schema(ORDER_DETAILS).parquet(*folders).dropDuplicates(["OrderID"]))
        counted = _counted_among(lines, totals)
        if sign > 0:
            lines = lines.join(counted, "OrderID", "left_anti")
            totals.commit(append={TOTALS: _differences(lines, products, sign),
                                  COUNTED: lines.select("OrderID").sortWithinPartitions("OrderID")})
        else:
            left = totals.read(COUNTED).join(lines, "OrderID", "left_anti")
            totals.commit(append={TOTALS: _differences(lines.join(counted, "OrderID", "left_semi"), products, sign)},
                          replace={COUNTED: left})
    totals.commit(replace={INCLUDED: included})


def refresh_customer_totals(store: TableStore, totals: TableStore) -> DataFrame:
    """Bring ``totals`` up to the latest version of ``store`` and return them.

    One row per CustomerID and Month with order lines of known products, for
    customers that the store still has: Lines, Units and Total, the last two null
    where no line has a quantity.  If the product table was replaced, prices may
    have changed, and all lines are counted anew.
    """
    latest = store.latest_version()
    products = store.read("shop_products", PRODUCTS, latest)
    priced_by = ",".join(store.manifest(latest)["shop_products"])

    def included(version: int) -> DataFrame:
        return store.spark.createDataFrame([(version, priced_by)], "version bigint, products string")

    done = totals.read(INCLUDED).first() if INCLUDED in totals.tables() else None
    if done is None or done["products"] != priced_by:
        lines = store.read("shop_order_details", ORDER_DETAILS, latest).dropDuplicates(["OrderID"])
        totals.commit(replace={TOTALS: _differences(lines, products, 1), COUNTED: lines.select("OrderID"),
                               INCLUDED: included(latest)})
    else:
        for change in store.changes("shop_order_details", since=done["version"]):
            _apply(change, store, totals, products, included(change.version))
    customers = store.read("shop_customers", SHOP_SCHEMAS["shop_customers"], latest).select("CustomerID")
    sums = totals.read(TOTALS).groupBy("CustomerID", "Month").agg(*[F.sum(name).alias(name) for name in _SUMS])
    return sums.where(F.col("Lines") > 0).join(customers, "CustomerID", "left_semi").select(
        "CustomerID", "Month", "Lines", F.when(F.col("Known") > 0, F.col("Units")).alias("Units"),
        F.when(F.col("Known") > 0, F.col("Total")).cast("decimal(38,2)").alias("Total")
    ).orderBy("CustomerID", "Month")
