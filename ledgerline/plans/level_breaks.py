"""Months in which a category's sales moved to another level and stayed there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.common import priced_lines
from ledgerline.sources.store import ShopStore

SHORTEST_LEVEL = 3  # months


def level_starts(values: np.ndarray, shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Where each level of a series starts, 0 first: the split with the least cost of all.

    A split costs the squared distances of its values to their level's mean, and
    for each level three times the noise variance times the logarithm of the
    series' length.  The noise is taken from the mean step between neighbours.
    """
    n = len(values)
    noise = np.abs(np.diff(values)).mean() * np.sqrt(np.pi) / 2 if n > 1 else 0.0
    price = 3 * noise ** 2 * np.log(n)
    sums, squares = (np.append(0.0, np.cumsum(part)) for part in (values, values ** 2))
    best, start_of = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(min(shortest, n), n + 1):
        starts = np.arange(0, max(end - shortest, 0) + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + np.maximum(spread, 0) + price
        start_of[end] = np.argmin(costs)
        best[end] = costs[start_of[end]]
    found, end = [], n
    while end > 0:
        end = int(start_of[end])
        found.append(end)
    return found[::-1]


def _breaks(series: pd.DataFrame) -> pd.DataFrame:
    first, last = int(series["t"].min()), int(series["last"].max())
    values = np.zeros(last - first + 1)  # months without sales count as 0
    values[series["t"].to_numpy() - first] = series["Revenue"]
    starts = level_starts(values)
    levels = [values[low:high].mean() for low, high in zip(starts, [*starts[1:], len(values)])]
    return pd.DataFrame({"ProductCategory": series["ProductCategory"].iloc[0], "t": [first + s for s in starts[1:]],
                         "LevelBefore": levels[:-1], "LevelAfter": levels[1:]})


def category_level_breaks(store: ShopStore) -> DataFrame:
    """(ProductCategory, Month, LevelBefore, LevelAfter): mean monthly revenue before and from ``Month`` on.

    Sales are summed per category and month first, so a task gets one short
    series.  Categories of equal name count as one.  A category whose sales keep
    their level has no row.
    """
    categories = store.categories.select("ProductCategoryID", "ProductCategory")
    month = (F.year("OrderDate") * 12 + F.month("OrderDate") - 1).cast("bigint").alias("t")
    monthly = priced_lines(store, ("ProductCategoryID",)).groupBy("ProductCategoryID", month).agg(
        F.sum("Amount").alias("Amount")).join(categories, "ProductCategoryID").groupBy("ProductCategory", "t").agg(
        F.coalesce(F.sum("Amount"), F.lit(0)).cast("double").alias("Revenue"))
    # One row per category and month: small enough for an unpartitioned maximum.
    series = monthly.where("t IS NOT NULL").withColumn("last", F.max("t").over(Window.partitionBy()))
    found = series.groupBy("ProductCategory").applyInPandas(
        _breaks, "ProductCategory string, t bigint, LevelBefore double, LevelAfter double")
    return found.select(
        "ProductCategory", F.make_date(F.floor(F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1))
        .alias("Month"), F.round("LevelBefore", 2).alias("LevelBefore"), F.round("LevelAfter", 2).alias("LevelAfter")
    ).orderBy("ProductCategory", "Month")
