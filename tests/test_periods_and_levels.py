"""Distinct buyers from sketches against plain sets, and level breaks against all ways to split a series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import numpy as np
from helpers import new_store, store_frames

from ledgerline import jobs
from ledgerline.plans.buyer_sketches import add_buyers, distinct_buyers
from ledgerline.plans.level_breaks import category_level_breaks, level_starts
from ledgerline.sources.store import ShopStore


def test_buyers_of_any_period_match_plain_sets(spark, data_dir):
    shop = ShopStore.from_folder(spark, f"{data_dir}/sf0.001")
    sketches = new_store(spark)
    add_buyers(shop, sketches)
    add_buyers(shop, sketches)  # lines that come again
    region_of = {r["CustomerID"]: r["Region"] for r in
                 shop.customers.join(shop.countries, "CountryID").join(shop.regions, "RegionID").collect()}
    bought = {(region_of[r["CustomerID"]], r["OrderDate"], r["CustomerID"])
              for r in shop.order_details.collect() if r["CustomerID"] in region_of}
    days = sorted({day for _, day, _ in bought})
    spans = [(days[0], days[-1]), (days[3], days[3]), (days[40], days[40] + dt.timedelta(200)),
             (dt.date(2015, 2, 1), dt.date(2015, 2, 28)), (days[9], days[5]), (None, days[5])]
    expected = {}
    for low, high in spans[:4]:
        for region, day, customer in bought:
            if low <= day <= high:
                expected.setdefault((region, low, high), set()).add(customer)
    periods = spark.createDataFrame([*spans, spans[0]], "FirstDay date, LastDay date")
    found = {(r["Region"], r["FirstDay"], r["LastDay"]): r["Customers"] for r in distinct_buyers(sketches, periods).collect()}
    assert found == {key: len(customers) for key, customers in expected.items()}


def test_each_month_has_the_buyers_of_its_year(spark, data_dir):
    rows = jobs.distinct_customers_any_period(spark, f"{data_dir}/odd").collect()
    assert rows and all(row["Customers"] > 0 and (row["LastDay"] - row["FirstDay"]).days in (364, 365) for row in rows)


def cost_of(values, starts, price) -> float:
    return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(values, starts[1:]))


def test_levels_cost_the_least_of_all_splits():
    pick = np.random.default_rng(4)
    for length in (1, 2, 3, 5, 9, 12):
        for jump in (0, 3, 30):
            values = pick.normal(10, 1, length) + jump * (np.arange(length) >= length // 2)
            noise = np.abs(np.diff(values)).mean() * np.sqrt(np.pi) / 2 if length > 1 else 0
            price = 3 * noise ** 2 * np.log(length)
            splits = [[0, *cuts] for k in range(length) for cuts in combinations(range(1, length), k)
                      if k == 0 or min(np.diff([0, *cuts, length])) >= 3]
            assert np.isclose(cost_of(values, level_starts(values), price),
                              min(cost_of(values, split, price) for split in splits))


def test_a_category_that_rises_and_one_that_ends_are_found(spark):
    months = [dt.date(2019 + m // 12, m % 12 + 1, 5) for m in range(36)]
    sold = [(1, 10 if m < 20 else 30) for m in range(36)] + [(2, 7) for _ in range(12)] + [(3, 5) for _ in range(36)]
    dates = [*months, *months[:12], *months]
    store = store_frames(
        spark, shop_categories=[(1, "Tea", "x"), (2, "Fax", "x"), (3, "Jam", "x")],
        shop_products=[(k, f"p{k}", Decimal("2.00"), k) for k in (1, 2, 3)],
        shop_order_details=[(i, 1, product, day, units) for i, ((product, units), day) in enumerate(zip(sold, dates))]
        + [(999, 1, 1, dates[0], None)])
    assert [tuple(row) for row in category_level_breaks(store).collect()] == [
        ("Fax", dt.date(2020, 1, 1), 14.0, 0.0), ("Tea", dt.date(2020, 9, 1), 20.0, 60.0)]
    assert category_level_breaks(store_frames(spark)).collect() == []
