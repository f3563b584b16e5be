"""What a reload would change in the stored tables, for review before it is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import full_name
from ledgerline.schema import primary_key
from ledgerline.sources.store import ShopStore


def _by_names(store: ShopStore) -> dict[str, DataFrame]:
    """Each table with its own ID and, for each foreign key, the parent's name (null: no such parent)."""
    regions = store.regions.select("RegionID", "Region")
    countries = store.countries.join(regions, "RegionID", "left").drop("RegionID")
    customers = store.customers.join(store.countries.select("CountryID", "Country"), "CountryID", "left")
    categories = store.categories.select("ProductCategoryID", "ProductCategory")
    products = store.products.join(categories, "ProductCategoryID", "left")
    lines = (store.order_lines()
             .join(store.customers.select("CustomerID", full_name().alias("Name")), "CustomerID", "left")
             .join(store.products.select("ProductID", "ProductName"), "ProductID", "left"))
    return {
        "shop_regions": regions, "shop_countries": countries, "shop_customers": customers.drop("CountryID"),
        "shop_categories": store.categories, "shop_products": products.drop("ProductCategoryID"),
        "shop_order_details": lines.drop("CustomerID", "ProductID"),
    }


def _differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(Change, OldID, NewID) of rows whose ID or values differ.

    Rows with equal values pair up in ID order.  Only changed rows meet in the
    window, and only those with the same values.
    """
    values = [c for c in old.columns if c != key]
    both = old.select(F.col(key).alias("_id"), *values, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(F.col(key).alias("_id"), *values, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    changed = both.groupBy("_id", *values).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")).where(F.col("_old") != F.col("_new"))
    so_far = Window.partitionBy(*values).orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = changed.withColumn("_place", F.when(F.col("_old") == 1, F.sum("_old").over(so_far))
                                .otherwise(F.sum("_new").over(so_far)))
    paired = placed.groupBy(*values, "_place").agg(
        F.max(F.when(F.col("_old") == 1, F.col("_id"))).alias("OldID"),
        F.max(F.when(F.col("_new") == 1, F.col("_id"))).alias("NewID"))
    change = (F.when(F.col("OldID").isNull(), "added").when(F.col("NewID").isNull(), "removed")
              .otherwise("renumbered"))
    return paired.select(change.alias("Change"), "OldID", "NewID")


def reload_diff(old: ShopStore, new: ShopStore) -> DataFrame:
    """One row per row that ``new`` adds, removes or renumbers; a store against itself gives none."""
    before, after = _by_names(old), _by_names(new)
    return reduce(DataFrame.unionByName, (
        _differences(before[name], after[name], primary_key(name)).select(
            F.lit(name).alias("TableName"), "Change", "OldID", "NewID") for name in before))
