"""Distinct buyers of any span of days, from stored sketches instead of order lines.

Distinct counts of days do not add up to those of a month, but sketches merge.
One sketch is stored per region and day and one per region and month, so a long
span merges whole months and only the days at its ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.common import customer_places
from ledgerline.sources.store import ShopStore
from ledgerline.sources.tablestore import TableStore

SKETCHES = "buyer_sketches"
SIZE_BITS = 12  # 4,096 registers: a standard error of about 1.6 percent


def add_buyers(store: ShopStore, sketches: TableStore) -> None:
    """Append sketches of all order lines in ``store``, which may hold only those of the latest load.

    A sketch knows a customer that it has seen, so lines that come again change no count.
    """
    places = customer_places(store).select("CustomerID", "Region")
    daily = store.order_details.join(places, "CustomerID").groupBy("Region", F.col("OrderDate").alias("Start")).agg(
        F.hll_sketch_agg("CustomerID", SIZE_BITS).alias("Buyers"))
    days = sketches.read_staged(sketches.stage({SKETCHES: daily.select(F.lit("day").alias("Span"), "*")})[SKETCHES])
    months = days.groupBy("Region", F.trunc("Start", "MM").alias("Start")).agg(
        F.hll_union_agg("Buyers").alias("Buyers")).select(F.lit("month").alias("Span"), "*")
    sketches.commit(append={SKETCHES: days.unionByName(months)})


def distinct_buyers(sketches: TableStore, periods: DataFrame) -> DataFrame:
    """Estimated distinct buyers per region for each row (FirstDay, LastDay) of ``periods``.

    Regions without a buyer in a period have no row for it; nor have periods
    that end before they start or lack an end.
    """
    whole = (F.trunc("Day", "MM") >= F.col("FirstDay")) & (F.last_day("Day") <= F.col("LastDay"))
    pieces = periods.where("FirstDay <= LastDay").select("FirstDay", "LastDay").distinct().withColumn(
        "Day", F.explode(F.sequence("FirstDay", "LastDay"))).select(
        "FirstDay", "LastDay", F.when(whole, "month").otherwise("day").alias("Span"),
        F.when(whole, F.trunc("Day", "MM")).otherwise(F.col("Day")).alias("Start")).distinct()
    return pieces.join(sketches.read(SKETCHES), ["Span", "Start"]).groupBy("Region", "FirstDay", "LastDay").agg(
        F.hll_sketch_estimate(F.hll_union_agg("Buyers")).alias("Customers")).orderBy("Region", "LastDay", "FirstDay")


def years_up_to_each_month(sketches: TableStore) -> DataFrame:
    """(FirstDay, LastDay) of the twelve months that end with each month of sales."""
    ends = sketches.read(SKETCHES).where("Span = 'month'").select(F.last_day("Start").alias("LastDay")).distinct()
    return ends.select(F.add_months(F.date_add("LastDay", 1), -12).alias("FirstDay"), "LastDay")
