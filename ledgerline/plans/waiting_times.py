"""How long customers take to order again, counting those who have not done so yet.

Leaving out unfinished waits would make customers look faster than they are.
The product-limit estimate uses them as long as they lasted.  Waits shrink to
counts per region and number of days, so all running sums cover a calendar's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.common import customer_places
from ledgerline.sources.store import ShopStore


def time_to_next_order(store: ShopStore) -> DataFrame:
    """Per region and number of days: waits finished after it, at risk, and the share still waiting."""
    end = store.order_details.agg(F.max("OrderDate").alias("end"))  # one row
    days = store.order_details.select("CustomerID", "OrderDate").distinct()
    following = F.lead("OrderDate").over(Window.partitionBy("CustomerID").orderBy("OrderDate"))
    waits = days.withColumn("next", following).join(F.broadcast(end)).select(
        "CustomerID", F.datediff(F.coalesce("next", "end"), "OrderDate").cast("bigint").alias("Days"),
        F.col("next").isNotNull().cast("bigint").alias("finished"))
    per_customer = waits.groupBy("CustomerID", "Days").agg(
        F.sum("finished").alias("finished"), F.count("*").alias("waits"))
    lasted = per_customer.join(customer_places(store).select("CustomerID", "Region"), "CustomerID") \
        .groupBy("Region", "Days").agg(F.sum("finished").alias("Finished"), F.sum("waits").alias("waits"))
    longer = Window.partitionBy("Region").orderBy(F.desc("Days"))
    shorter = Window.partitionBy("Region").orderBy("Days")
    return lasted.withColumn("AtRisk", F.sum("waits").over(longer)).where(F.col("Finished") > 0).select(
        "Region", "Days", "Finished", "AtRisk",
        F.product(1 - F.col("Finished") / F.col("AtRisk")).over(shorter).alias("StillWaiting"),
    ).orderBy("Region", "Days")


TIME_TO_NEXT_ORDER_SQL = """
WITH d AS (SELECT DISTINCT CustomerID, OrderDate FROM shop_order_details),
w AS (SELECT CustomerID, OrderDate,
             lead(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate) AS next FROM d),
t AS (SELECT r.Region, next IS NOT NULL AS done,
             coalesce(next, (SELECT max(OrderDate) FROM shop_order_details)) - OrderDate AS Days
      FROM w JOIN shop_customers c ON w.CustomerID = c.CustomerID
      JOIN shop_countries n ON c.CountryID = n.CountryID JOIN shop_regions r ON n.RegionID = r.RegionID),
f AS (SELECT Region, Days, count(*) AS Finished FROM t WHERE done GROUP BY Region, Days),
a AS (SELECT f.Region, f.Days, f.Finished, count(*) AS AtRisk
      FROM f JOIN t ON f.Region = t.Region AND t.Days >= f.Days GROUP BY f.Region, f.Days, f.Finished)
SELECT Region, Days, Finished, AtRisk,
       product(1 - Finished / AtRisk) OVER (PARTITION BY Region ORDER BY Days) AS StillWaiting
FROM a ORDER BY Region, Days
"""
