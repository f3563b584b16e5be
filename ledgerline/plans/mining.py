"""Product mining and estimates: co-bought pairs, frequent sets, sketches, sampling.

All of them start from order lines with repeated OrderIDs counted once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import line_amount
from ledgerline.operators.baskets import basket_items, count_linked_triples, count_pairs
from ledgerline.operators.components import connected_components
from ledgerline.plans.common import customer_places, priced_lines
from ledgerline.session import checkpointed
from ledgerline.sources.store import ShopStore

def _rank_by_histogram(df: DataFrame, value: str, out: str) -> DataFrame:
    """Competition rank by descending ``value`` through a histogram of its distinct values.

    The histogram has one row per distinct count, far fewer than the rows.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.lit(1) + F.coalesce(F.sum("_c").over(before), F.lit(0)))
                        .cast("bigint").alias(out))
    return df.join(ranks, value)


def bought_together_pairs(store: ShopStore, top: int = 1000, seed_products: int = 512) -> DataFrame:
    """Product pairs by the number of baskets holding both; ranks 1..``top`` with ties.

    A pair can sit in at most as many baskets as its rarer product.  Pairs
    among the ``seed_products`` most-bought products give a lower bound on the
    count at rank ``top``; only products in at least that many baskets can reach
    the answer, so only they are paired over all baskets.  Any number of seed
    products gives the same answer.
    """
    lines = store.order_lines()
    items = lines.select("CustomerID", "OrderDate", "ProductID").distinct()
    item_counts = checkpointed(items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n")))

    def count_at_top(pairs: DataFrame) -> int:
        last = (pairs.orderBy(F.col("Baskets").desc()).limit(top)
                .agg(F.min("Baskets").alias("m"), F.count(F.lit(1)).alias("k")).first())
        return last["m"] if last["k"] >= top else 1

    head = item_counts.orderBy(F.col("n").desc(), "ProductID").limit(seed_products)
    floor = count_at_top(count_pairs(basket_items(lines, head)))
    allowed = item_counts.where(F.col("n") >= floor)
    pairs = checkpointed(count_pairs(basket_items(lines, allowed)).where(F.col("Baskets") >= floor))
    kept = pairs.where(F.col("Baskets") >= count_at_top(pairs))
    return _rank_by_histogram(kept, "Baskets", "PairRank").where(F.col("PairRank") <= top).select(
        "ProductA", "ProductB", "Baskets", "PairRank").orderBy("PairRank", "ProductA", "ProductB")


def frequent_product_sets(store: ShopStore, min_support: float = 0.005) -> DataFrame:
    """Sets of 1 to 3 products in at least ``min_support`` of all baskets (Apriori).

    Items below support are dropped before pairing, and triples are formed only
    where all three pairs are frequent.  The frequent pairs go to every task:
    each is in ``min_support`` of the baskets, so there are at most the mean
    number of pairs in a basket divided by ``min_support``, however many orders.
    """
    lines = store.order_lines()
    items = lines.select("CustomerID", "OrderDate", "ProductID").distinct()
    n_baskets = items.select("CustomerID", "OrderDate").distinct().count()
    if n_baskets == 0:
        return store.order_details.sparkSession.createDataFrame(
            [], "Items array<bigint>, Size bigint, Baskets bigint, Support double")
    frequent = F.col("Baskets") * F.lit(1.0) >= F.lit(min_support * n_baskets)
    singles = checkpointed(items.groupBy("ProductID").agg(
        F.count(F.lit(1)).cast("bigint").alias("Baskets")).where(frequent))
    baskets = checkpointed(basket_items(lines, singles))
    pairs = checkpointed(count_pairs(baskets).where(frequent))
    linked = np.array([tuple(pair) for pair in pairs.select("ProductA", "ProductB").collect()],
                      dtype=np.int64).reshape(-1, 2)
    triples = count_linked_triples(baskets, linked).where(frequent)
    out = (
        singles.select(F.array("ProductID").alias("Items"), "Baskets")
        .unionByName(pairs.select(F.array("ProductA", "ProductB").alias("Items"), "Baskets"))
        .unionByName(triples.select(F.array("ProductA", "ProductB", "ProductC").alias("Items"),
                                    "Baskets"))
    )
    return out.select(
        "Items", F.size("Items").cast("bigint").alias("Size"), "Baskets",
        (F.col("Baskets") / F.lit(float(n_baskets))).alias("Support"),
    ).orderBy("Size", "Items")


def approx_distinct_customers_per_region(store: ShopStore, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per region (relative std. error ``rsd``)."""
    customers = priced_lines(store).select("CustomerID").distinct()
    return (
        customers.join(customer_places(store).select("CustomerID", "Region"), "CustomerID")
        .groupBy("Region").agg(F.approx_count_distinct("CustomerID", rsd).cast("double")
                               .alias("Customers"))
        .orderBy("Region")
    )


def approx_amount_quantiles(store: ShopStore, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per country.

    ``percentile_approx`` keeps a mergeable summary per group whose rank
    error is at most 1/``accuracy`` of the group size.
    """
    products = store.products.select("ProductID", "ProductUnitPrice")
    lines = (store.order_lines().where(F.col("QuantityOrdered").isNotNull())
             .join(products, "ProductID")
             .join(store.customers.select("CustomerID", "CountryID"), "CustomerID")
             .join(store.countries.select("CountryID", "Country"), "CountryID"))
    amount = line_amount("ProductUnitPrice", "QuantityOrdered").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("Country").agg(q.alias("q")).select(
        "Country", F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"),
        F.col("q")[2].alias("P99")).orderBy("Country")


def approx_top_products(store: ShopStore, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their units.

    Units per product are summed exactly: products are bounded by the catalog,
    so the partial aggregate is small, and exact counts meet any error bound.
    """
    lines = store.order_lines().join(store.products.select("ProductID"), "ProductID", "left_semi")
    per_product = lines.groupBy("ProductID").agg(F.sum("QuantityOrdered").alias("EstimatedUnits"))
    total = lines.select(F.sum("QuantityOrdered")).scalar()
    return (
        per_product.where(F.col("EstimatedUnits") >= F.lit(share) * total)
        .select("ProductID", F.col("EstimatedUnits").cast("bigint"),
                (F.col("EstimatedUnits") / total).cast("double").alias("Share"))
        .orderBy(F.col("EstimatedUnits").desc(), "ProductID")
    )


def sample_order_lines_by_region(store: ShopStore, fraction: float = 0.01,
                                 seed: int = 42) -> DataFrame:
    """A Bernoulli sample of order lines, the same ``fraction`` in every region.

    Each line is kept when a 64-bit hash of (OrderID, seed) falls below the
    fraction, so the draw is independent per line, reproducible for a seed,
    and unaffected by how the data is partitioned.
    """
    places = customer_places(store).select("CustomerID", "Region")
    lines = (store.order_lines().join(store.products.select("ProductID"), "ProductID", "left_semi")
             .join(places, "CustomerID"))
    buckets = 1 << 20
    draw = F.pmod(F.xxhash64("OrderID", F.lit(seed)), F.lit(buckets))
    return lines.where(draw < F.lit(int(round(fraction * buckets)))).select(
        "OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered", "Region"
    ).orderBy("OrderID")


def customer_identity_groups(store: ShopStore) -> DataFrame:
    """Customer rows probably of one party: linked by equal names or equal full addresses.

    Two rows are linked by the same (FirstName, LastName), or by the same
    (Address, City, CountryID) with none of them null; groups follow any
    chain of links.  GroupID is the smallest CustomerID in the group.
    """
    customers = store.customers
    by_name = customers.where(F.col("FirstName").isNotNull() & F.col("LastName").isNotNull()).select(
        "CustomerID", F.to_json(F.struct(F.lit("name").alias("k"), "FirstName", "LastName"))
        .alias("key"))
    by_address = customers.where(
        F.col("Address").isNotNull() & F.col("City").isNotNull() & F.col("CountryID").isNotNull()
    ).select("CustomerID", F.to_json(F.struct(F.lit("address").alias("k"), "Address", "City",
                                              "CountryID")).alias("key"))
    itself = customers.select("CustomerID", F.to_json(
        F.struct(F.lit("self").alias("k"), "CustomerID")).alias("key"))
    membership = by_name.unionByName(by_address).unionByName(itself)
    groups = connected_components(membership, "CustomerID", "key").withColumnRenamed(
        "component", "GroupID")
    sizes = groups.groupBy("GroupID").agg(F.count(F.lit(1)).alias("GroupSize"))
    return groups.join(sizes, "GroupID").select("CustomerID", "GroupID", "GroupSize").orderBy(
        "CustomerID")


# ---------------------------------------------------------------------------
# Brute-force statements of the same results (DuckDB dialect), for
# cross-checking on small tables: they enumerate pairs and paths directly.

_BASKET_ITEMS = """bi AS (SELECT DISTINCT CustomerID, OrderDate, ProductID
  FROM (SELECT DISTINCT * FROM shop_order_details))"""

BOUGHT_TOGETHER_PAIRS_SQL = f"""
WITH {_BASKET_ITEMS}, p AS (
  SELECT x.ProductID AS ProductA, y.ProductID AS ProductB, count(*) AS Baskets
  FROM bi x JOIN bi y ON x.CustomerID = y.CustomerID AND x.OrderDate = y.OrderDate
   AND x.ProductID < y.ProductID GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (ORDER BY Baskets DESC) AS BIGINT) AS PairRank FROM p)
SELECT ProductA, ProductB, Baskets, PairRank FROM r WHERE PairRank <= 1000
ORDER BY PairRank, ProductA, ProductB
"""

FREQUENT_PRODUCT_SETS_SQL = f"""
WITH {_BASKET_ITEMS}, nb AS (SELECT count(*) AS B FROM (SELECT DISTINCT CustomerID, OrderDate FROM bi)),
s1 AS (SELECT [ProductID] AS Items, count(*) AS Baskets FROM bi GROUP BY ProductID),
s2 AS (SELECT [x.ProductID, y.ProductID] AS Items, count(*) AS Baskets
  FROM bi x JOIN bi y ON x.CustomerID = y.CustomerID AND x.OrderDate = y.OrderDate
   AND x.ProductID < y.ProductID GROUP BY x.ProductID, y.ProductID),
f1 AS (SELECT * FROM s1 WHERE Baskets >= 0.005 * (SELECT B FROM nb)),
f2 AS (SELECT * FROM s2 WHERE Baskets >= 0.005 * (SELECT B FROM nb)),
s3 AS (SELECT [x.ProductID, y.ProductID, z.ProductID] AS Items, count(*) AS Baskets
  FROM bi x JOIN bi y ON x.CustomerID = y.CustomerID AND x.OrderDate = y.OrderDate
   AND x.ProductID < y.ProductID
  JOIN bi z ON z.CustomerID = x.CustomerID AND z.OrderDate = x.OrderDate
   AND y.ProductID < z.ProductID
  WHERE x.ProductID IN (SELECT Items[1] FROM f1) AND y.ProductID IN (SELECT Items[1] FROM f1)
    AND z.ProductID IN (SELECT Items[1] FROM f1)
  GROUP BY x.ProductID, y.ProductID, z.ProductID),
f3 AS (SELECT * FROM s3 WHERE Baskets >= 0.005 * (SELECT B FROM nb)),
a AS (SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3)
SELECT Items, CAST(len(Items) AS BIGINT) AS Size, Baskets,
       CAST(Baskets AS DOUBLE) / (SELECT B FROM nb) AS Support
FROM a ORDER BY Size, Items
"""

CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT a.CustomerID AS x, b.CustomerID AS y FROM shop_customers a JOIN shop_customers b
    ON a.FirstName = b.FirstName AND a.LastName = b.LastName
  UNION
  SELECT a.CustomerID, b.CustomerID FROM shop_customers a JOIN shop_customers b
    ON a.Address = b.Address AND a.City = b.City AND a.CountryID = b.CountryID
  UNION
  SELECT CustomerID, CustomerID FROM shop_customers),
reach(x, y) AS (SELECT x, y FROM links
  UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x),
g AS (SELECT x AS CustomerID, min(y) AS GroupID FROM reach GROUP BY x)
SELECT CustomerID, GroupID, count(*) OVER (PARTITION BY GroupID) AS GroupSize
FROM g ORDER BY CustomerID
"""

APPROX_TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_details WHERE ProductID IN
           (SELECT ProductID FROM shop_products)),
t AS (SELECT sum(QuantityOrdered) AS U FROM l),
p AS (SELECT ProductID, sum(QuantityOrdered) AS Units FROM l GROUP BY ProductID)
SELECT ProductID, CAST(Units AS BIGINT) AS EstimatedUnits,
       CAST(Units AS DOUBLE) / (SELECT U FROM t) AS Share
FROM p WHERE Units >= 0.01 * (SELECT U FROM t) ORDER BY EstimatedUnits DESC, ProductID
"""


def basket_size_distribution(store: ShopStore) -> DataFrame:
    """How many baskets hold 1, 2, 3, ... distinct products, per region and year.

    A basket is one (CustomerID, OrderDate) of lines whose product and
    customer place exist.  Sizes come from one count per basket (map-side
    partial aggregation, so a customer's large daily basket is one row), and
    the distribution is then a small aggregation over baskets.
    """
    lines = store.order_lines().join(store.products.select("ProductID"), "ProductID", "left_semi")
    baskets = lines.groupBy("CustomerID", "OrderDate").agg(
        F.countDistinct("ProductID").alias("Size"))
    placed = baskets.join(customer_places(store).select("CustomerID", "Region"), "CustomerID")
    return placed.groupBy("Region", F.year("OrderDate").cast("bigint").alias("Year"),
                          F.col("Size").cast("bigint").alias("Size")).agg(
        F.count(F.lit(1)).alias("Baskets")).orderBy("Region", "Year", "Size")


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_details
           WHERE ProductID IN (SELECT ProductID FROM shop_products)),
b AS (SELECT CustomerID, OrderDate, count(DISTINCT ProductID) AS Size FROM l GROUP BY 1, 2)
SELECT r.Region, CAST(year(b.OrderDate) AS BIGINT) AS Year, CAST(b.Size AS BIGINT) AS Size,
       count(*) AS Baskets
FROM b JOIN shop_customers c ON b.CustomerID = c.CustomerID
JOIN shop_countries n ON c.CountryID = n.CountryID
JOIN shop_regions r ON n.RegionID = r.RegionID
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
