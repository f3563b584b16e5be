"""Basket mining, components, estimates and sampling against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from helpers import store_frames
from ledgerline.plans import mining

DAY = dt.date(2021, 3, 1)


@pytest.fixture(scope="module")
def shop(spark):
    rng = random.Random(3)
    details, oid = [], 1
    # Made-up order lines: customer 1 buys a large basket every day, the rest
    # small ones; some lines repeat under one OrderID, one has no quantity.
    for day in range(20):
        date = DAY + dt.timedelta(days=day)
        for product in rng.sample(range(1, 41), 25):
            details.append((oid, 1, product, date, rng.randint(1, 9)))
            oid += 1
        for customer in range(2, 12):
            for product in rng.sample(range(1, 41), rng.randint(1, 4)):
                details.append((oid, customer, product, date, rng.randint(1, 9)))
                oid += 1
    details += details[:5]
    details.append((oid, 3, 7, DAY, None))
    products = [(p, f"P{p}", None, 1) for p in range(1, 41)]
    customers = [(c, f"F{c}", f"L{c}", "A", "C", 1) for c in range(1, 12)]
    return store_frames(spark, shop_order_details=details, shop_products=products,
                        shop_customers=customers, shop_countries=[(1, "X", 1)],
                        shop_regions=[(1, "R")], shop_categories=[(1, "Cat", "D")]), details


def baskets_of(details):
    baskets = {}
    for oid, customer, product, date, _ in set(details):
        baskets.setdefault((customer, date), set()).add(product)
    return baskets


@pytest.mark.parametrize("seed_products", [512, 12, 1])
def test_pairs_match_brute_force(shop, seed_products):
    store, details = shop
    counts = Counter()
    for items in baskets_of(details).values():
        counts.update(itertools.combinations(sorted(items), 2))
    top = 50
    got = mining.bought_together_pairs(store, top=top, seed_products=seed_products).collect()
    ordered = sorted(counts.values(), reverse=True)
    cutoff = ordered[top - 1]
    expected = {pair: n for pair, n in counts.items() if n >= cutoff}
    assert {(r["ProductA"], r["ProductB"]): r["Baskets"] for r in got} == expected
    for r in got:
        assert r["PairRank"] == 1 + sum(1 for n in counts.values() if n > r["Baskets"])


@pytest.mark.parametrize("support", [0.05, 0.2, 0.9])
def test_frequent_sets_match_brute_force(shop, support):
    store, details = shop
    baskets = list(baskets_of(details).values())
    need = support * len(baskets)
    expected = {}
    for size in (1, 2, 3):
        c = Counter()
        for items in baskets:
            c.update(itertools.combinations(sorted(items), size))
        expected.update({k: v for k, v in c.items() if v >= need})
    got = mining.frequent_product_sets(store, min_support=support).collect()
    assert {tuple(r["Items"]): r["Baskets"] for r in got} == expected


def test_identity_groups_match_union_find(spark):
    # Made-up customers: a chain of name and address links, and a null address.
    rows = [(1, "A", "B", "x", "c", 1), (2, "A", "B", "y", "c", 1), (3, "Q", "R", "y", "c", 1),
            (4, "S", "T", "z", "c", 1), (5, "S", "U", None, "c", 1), (6, "V", "W", None, "c", 1),
            (7, "V", "W", "k", "c", 2), (8, "M", "N", "k", "c", 2)]
    store = store_frames(spark, shop_customers=rows)
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        same_name = a[1] == b[1] and a[2] == b[2]
        same_place = None not in (a[3], a[4], a[5]) and (a[3], a[4], a[5]) == (b[3], b[4], b[5])
        if same_name or same_place:
            parent[find(a[0])] = find(b[0])
    groups = {}
    for cid, *_ in rows:
        groups.setdefault(find(cid), []).append(cid)
    expected = {cid: (min(g), len(g)) for g in groups.values() for cid in g}
    got = {r["CustomerID"]: (r["GroupID"], r["GroupSize"])
           for r in mining.customer_identity_groups(store).collect()}
    assert got == expected


def test_distinct_estimate_and_sample(spark, data_dir):
    from ledgerline.sources.store import ShopStore
    store = ShopStore.from_folder(spark, f"{data_dir}/sf0.01")
    from pyspark.sql import functions as F
    exact = {r["Region"]: r["n"] for r in
             mining.priced_lines(store).join(mining.customer_places(store), "CustomerID")
             .groupBy("Region").agg(F.countDistinct("CustomerID").alias("n")).collect()}
    estimate = {r["Region"]: r["Customers"]
                for r in mining.approx_distinct_customers_per_region(store).collect()}
    assert set(estimate) == set(exact)
    for region, n in exact.items():
        assert abs(estimate[region] - n) <= 0.05 * n
    lines = (mining.priced_lines(store).join(mining.customer_places(store), "CustomerID")
             .groupBy("Region").count().collect())
    sample = mining.sample_order_lines_by_region(store, seed=9)
    again = mining.sample_order_lines_by_region(store, seed=9)
    assert sorted(sample.collect()) == sorted(again.collect())
    per_region = dict(sample.groupBy("Region").count().collect())
    for region, n in lines:
        k = per_region.get(region, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.select("OrderID").distinct().count() == sample.count()


def test_quantiles_on_real_amounts(spark, data_dir):
    from pyspark.sql import functions as F
    from ledgerline.functions.money import line_amount
    from ledgerline.sources.store import ShopStore
    store = ShopStore.from_folder(spark, f"{data_dir}/odd")
    got = {r["Country"]: r for r in mining.approx_amount_quantiles(store).collect()}
    lines = (store.order_lines().where(F.col("QuantityOrdered").isNotNull())
             .join(store.products, "ProductID").join(store.customers, "CustomerID")
             .join(store.countries, "CountryID")
             .select("Country", line_amount().cast("double").alias("a")))
    by_country = {}
    for r in lines.collect():
        by_country.setdefault(r["Country"], []).append(r["a"])
    assert set(got) == set(by_country)
    for country, values in by_country.items():
        values = np.sort(np.array(values))
        n = len(values)
        for q, column in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            positions = np.nonzero(values == got[country][column])[0] + 1
            target = math.ceil(q * n)
            assert positions.size and np.min(np.abs(positions - target)) <= 0.01 * n + 1e-9


def test_identity_groups_follow_a_long_chain(spark):
    # Made-up chain: row i shares a name with i+1 when i is even, an address when odd.
    rows = []
    for i in range(40):
        name = f"N{i // 2}" if i % 2 == 0 else f"N{(i - 1) // 2}"
        address = f"A{(i + 1) // 2}"
        rows.append((100 - i, name, "X", address, "C", 1))
    rows.append((500, "Lone", "Row", None, "C", 1))
    store = store_frames(spark, shop_customers=rows)
    got = {r["CustomerID"]: (r["GroupID"], r["GroupSize"])
           for r in mining.customer_identity_groups(store).collect()}
    assert got[500] == (500, 1)
    assert {got[100 - i] for i in range(40)} == {(61, 40)}
