"""Normalizing the wide export into six keyed tables.

Input is the landed export, counted once per (batch_id, line_no), with
malformed lines set aside (see ``operators.validate``).  Then:

* regions: distinct Region texts, numbered by name;
* countries: distinct (Country, RegionID), numbered in that order;
* customers: distinct (FirstName, LastName, Address, City, CountryID),
  numbered by FirstName+LastName (no space), then the other fields;
* categories and products: from every line, each name keeping the variants
  seen on the earliest line that lists it, numbered by their fields;
* order lines: one row per aligned list position, OrderID numbered in
  (batch_id, line_no, position) order.

Natural keys resolve through lookups (highest ID per key); an unknown key
fails the job instead of dropping rows.  All numbering goes through
``operators.ordering`` and is independent of how the data is split.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import parse_compact_date, utc_date
from ledgerline.functions.text import full_name
from ledgerline.operators.keys import build_lookup, resolve_foreign_key
from ledgerline.operators.ordering import assign_ordered_ids, ordered_offsets
from ledgerline.operators.reshape import (
    list_length, split_person_name, unnest_linked_lists,
)
from ledgerline.operators.validate import accepted_lines, rejected_lines
from ledgerline.schema import (
    CATEGORIES, COUNTRIES, CUSTOMERS, LIST_FIELDS, ORDER_DETAILS, PRODUCTS, REGIONS,
)
from ledgerline.session import checkpoint_dir, together
from ledgerline.sources.export import LINE_KEY, dedup_export_lines

# Lists that define an order position, and the lists each dimension reads.
FACT_LISTS = ("ProductName", "QuantityOrderded", "OrderDate")
PRODUCT_LISTS = ("ProductName", "ProductUnitPrice", "ProductCategory")
CATEGORY_LISTS = ("ProductCategory", "ProductCategoryDescription")


def valid_export_lines(export: DataFrame) -> DataFrame:
    """Distinct export lines that pass validation."""
    return accepted_lines(dedup_export_lines(export))


def quarantined_export_lines(export: DataFrame) -> DataFrame:
    """Distinct malformed export lines, whole and unchanged, with their Reason."""
    return rejected_lines(dedup_export_lines(export))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# -- regions and countries -----------------------------------------------------

def dim_region(valid: DataFrame) -> DataFrame:
    regions = valid.select("Region").distinct()
    return _conform(assign_ordered_ids(regions, ["Region"], "RegionID"), REGIONS)


def lookup_region(regions: DataFrame) -> DataFrame:
    return build_lookup(regions, "Region", "Region", "RegionID")


def dim_country(valid: DataFrame, region_lookup: DataFrame) -> DataFrame:
    pairs = resolve_foreign_key(valid.select("Country", "Region").distinct(), region_lookup,
                                "Region", "RegionID", "region")
    pairs = pairs.select("Country", "RegionID").distinct()
    return _conform(assign_ordered_ids(pairs, ["Country", "RegionID"], "CountryID"), COUNTRIES)


def lookup_country(countries: DataFrame) -> DataFrame:
    return build_lookup(countries, "Country", "Country", "CountryID")


# -- customers -------------------------------------------------------------------

def customer_tuples(valid: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Distinct (FirstName, LastName, Address, City, CountryID) of the valid lines."""
    named = split_person_name(valid.select("Name", "Address", "City", "Country").distinct())
    resolved = resolve_foreign_key(named, country_lookup, "Country", "CountryID", "country")
    return resolved.select("FirstName", "LastName", "Address", "City", "CountryID").distinct()


def dim_customer(valid: DataFrame, country_lookup: DataFrame) -> DataFrame:
    tuples = customer_tuples(valid, country_lookup)
    order = [F.concat("FirstName", "LastName"), "FirstName", "Address", "City", "CountryID"]
    return _conform(assign_ordered_ids(tuples, order, "CustomerID"), CUSTOMERS)


def lookup_customer(customers: DataFrame) -> DataFrame:
    return build_lookup(customers, full_name(), "Name", "CustomerID")


# -- categories and products -----------------------------------------------------

def _line_order() -> Column:
    """(batch_id, line_no) as one number in the same order.

    Hash aggregates can keep the minimum of a number; for that of a struct, Spark sorts all rows.
    """
    return F.col("batch_id").cast("decimal(19,0)") * F.lit(Decimal(10 ** 19)) + F.col("line_no")


def _earliest_variants(positions: DataFrame, name: str, variant_cols: list[str]) -> DataFrame:
    """Per ``name``, the distinct variants seen on the earliest line that lists it.

    Variants are first reduced to their earliest line (a combinable min, so
    popular names cost one row per task before the shuffle); the per-name
    window then runs over a handful of variants, not over all positions.
    """
    variants = positions.groupBy(name, *variant_cols).agg(F.min(_line_order()).alias("_first"))
    earliest = F.min("_first").over(Window.partitionBy(name))
    return (variants.withColumn("_earliest", earliest)
            .where(F.col("_first") == F.col("_earliest")).drop("_first", "_earliest"))


def dim_product_category(valid: DataFrame) -> DataFrame:
    positions = unnest_linked_lists(valid, CATEGORY_LISTS, keep=LINE_KEY)
    kept = _earliest_variants(positions, "ProductCategory", ["ProductCategoryDescription"])
    numbered = assign_ordered_ids(kept, ["ProductCategory", "ProductCategoryDescription"],
                                  "ProductCategoryID")
    return _conform(numbered, CATEGORIES)


def lookup_product_category(categories: DataFrame) -> DataFrame:
    return build_lookup(categories, "ProductCategory", "ProductCategory", "ProductCategoryID")


def product_positions(valid: DataFrame) -> DataFrame:
    """(batch_id, line_no, Position, ProductName, ProductUnitPrice, ProductCategory) texts."""
    return unnest_linked_lists(valid, PRODUCT_LISTS, keep=LINE_KEY)


def dim_product(valid: DataFrame, category_lookup: DataFrame) -> DataFrame:
    kept = _earliest_variants(product_positions(valid), "ProductName",
                              ["ProductUnitPrice", "ProductCategory"])
    resolved = resolve_foreign_key(kept, category_lookup, "ProductCategory", "ProductCategoryID",
                                   "product category")
    triples = resolved.select("ProductName", "ProductUnitPrice", "ProductCategoryID").distinct()
    numbered = assign_ordered_ids(
        triples, ["ProductName", "ProductUnitPrice", "ProductCategoryID"], "ProductID")
    return _conform(
        numbered.withColumn("ProductUnitPrice", F.col("ProductUnitPrice").cast("decimal(18,2)")),
        PRODUCTS)


def lookup_product(products: DataFrame) -> DataFrame:
    return build_lookup(products, "ProductName", "ProductName", "ProductID")


# -- order lines -----------------------------------------------------------------

def order_positions(valid: DataFrame) -> DataFrame:
    """One row per order position (cut by name, quantity and date lists), natural values.

    Columns: batch_id, line_no, Position, Name, ProductName, OrderDate (date),
    QuantityOrdered (bigint).
    """
    exploded = unnest_linked_lists(valid, FACT_LISTS, keep=(*LINE_KEY, "Name"))
    return exploded.select(
        *LINE_KEY, "Position", "Name", "ProductName",
        parse_compact_date("OrderDate").alias("OrderDate"),
        F.col("QuantityOrderded").cast("bigint").alias("QuantityOrdered"),
    )


def fact_order_detail(valid: DataFrame, customer_lookup: DataFrame, product_lookup: DataFrame,
                      numbered: DataFrame | None = None) -> DataFrame:
    """The order-line fact with OrderID in (batch_id, line_no, position) order.

    Each line's first OrderID comes from a running count of positions over
    the narrow (batch_id, line_no, count) table, so the exploded positions
    are never range-sorted; the customer is resolved once per line on narrow
    rows, before exploding.  ``numbered`` (default: ``valid``) holds the lines
    that take part in the numbering, so lines taken back later leave gaps.
    """
    counts = (valid if numbered is None else numbered).select(*LINE_KEY, list_length(FACT_LISTS).alias("_n"))
    starts = ordered_offsets(counts, list(LINE_KEY), "_n", "_start")
    owners = resolve_foreign_key(valid.select(*LINE_KEY, "Name"), customer_lookup, "Name",
                                 "CustomerID", "customer name")
    line_ids = owners.join(starts.select(*LINE_KEY, "_start"), list(LINE_KEY)).select(
        *LINE_KEY, "CustomerID", "_start")
    # Only narrow (key, Name) rows meet the customer lookup; the wide lines
    # join their IDs once, on the line key.
    lines = valid.select(*LINE_KEY, *FACT_LISTS).join(line_ids, list(LINE_KEY))
    exploded = unnest_linked_lists(lines, FACT_LISTS, keep=(*LINE_KEY, "CustomerID", "_start"))
    resolved = resolve_foreign_key(exploded, product_lookup, "ProductName", "ProductID", "product")
    return resolved.select(
        (F.col("_start") + F.col("Position")).cast("bigint").alias("OrderID"),
        "CustomerID", "ProductID",
        parse_compact_date("OrderDate").alias("OrderDate"),
        F.col("QuantityOrderded").cast("bigint").alias("QuantityOrdered"),
    )


@dataclass(frozen=True)
class NormalizedExport:
    """The six tables built from one export, plus its quarantined lines."""

    regions: DataFrame
    countries: DataFrame
    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    order_details: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "shop_regions": self.regions, "shop_countries": self.countries,
            "shop_customers": self.customers, "shop_categories": self.categories,
            "shop_products": self.products, "shop_order_details": self.order_details,
        }


def normalize(valid: DataFrame, numbered: DataFrame | None = None) -> NormalizedExport:
    """Build all six tables from valid, distinct export lines (lazy apart from numbering).

    For ``numbered`` see ``fact_order_detail``.
    """
    def places_and_customers() -> tuple[DataFrame, DataFrame, DataFrame]:
        regions = dim_region(valid)
        countries = dim_country(valid, lookup_region(regions))
        return regions, countries, dim_customer(valid, lookup_country(countries))

    def categories_and_products() -> tuple[DataFrame, DataFrame]:
        categories = dim_product_category(valid)
        return categories, dim_product(valid, lookup_product_category(categories))

    checkpoint_dir(valid.sparkSession)
    (regions, countries, customers), (categories, products) = together(
        valid.sparkSession, places_and_customers, categories_and_products)
    facts = fact_order_detail(valid, lookup_customer(customers), lookup_product(products), numbered)
    return NormalizedExport(regions, countries, customers, categories, products,
                            _conform(facts, ORDER_DETAILS))


def price_conflicts(valid: DataFrame) -> DataFrame:
    """Products quoted with two or more distinct price texts across the valid lines."""
    positions = product_positions(valid)
    price = F.col("ProductUnitPrice").cast("decimal(18,2)")
    return (
        positions.groupBy("ProductName").agg(
            F.countDistinct("ProductUnitPrice").alias("PriceTexts"),
            F.min(price).alias("MinPrice"), F.max(price).alias("MaxPrice"),
            F.count(F.lit(1)).alias("Positions"))
        .where(F.col("PriceTexts") >= 2)
        .orderBy("ProductName")
    )


def namesakes(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Full names held by several customer rows, the row their orders go to, and its lines.

    Every position of a line whose Name equals the full name is resolved to
    the kept (highest) CustomerID, so OrderLines is a count over the lines,
    without building the order-line table.
    """
    names = customers.groupBy(full_name().alias("Name")).agg(
        F.count(F.lit(1)).alias("CustomerRows"), F.max("CustomerID").alias("KeptCustomerID"),
        F.countDistinct(F.struct("Address", "City", "CountryID")).alias("Addresses"),
    ).where(F.col("CustomerRows") >= 2)
    lines = valid.groupBy("Name").agg(F.sum(list_length(FACT_LISTS)).alias("OrderLines"))
    return names.join(lines, "Name", "left").select(
        "Name", "CustomerRows", "KeptCustomerID", "Addresses",
        F.coalesce(F.col("OrderLines"), F.lit(0)).cast("bigint").alias("OrderLines"),
    ).orderBy("Name")


def late_batches(valid: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Batches holding order positions dated more than ``late_after_days`` before arrival."""
    positions = unnest_linked_lists(valid, FACT_LISTS, keep=(*LINE_KEY, "received_at"))
    dated = positions.select("batch_id", "received_at",
                             parse_compact_date("OrderDate").alias("OrderDate"),
                             utc_date("received_at").alias("_arrival"))
    late = (F.datediff("_arrival", "OrderDate") > late_after_days).cast("int")
    return (
        dated.groupBy("batch_id").agg(
            F.max("received_at").alias("received_at"),
            F.sum(late).cast("bigint").alias("LatePositions"),
            F.count(F.lit(1)).alias("Positions"), F.min("OrderDate").alias("OldestOrderDate"))
        .where(F.col("LatePositions") > 0)
        .orderBy("batch_id")
    )


# ---------------------------------------------------------------------------
# The same load steps in plain SQL over the landed ``export_lines`` table
# (DuckDB dialect), for cross-checking.

_ANY_ITEM = "list_bool_or(list_transform(string_split({col}, ';'), lambda x: {bad}))"
_BAD_QUANTITY = _ANY_ITEM.format(col="QuantityOrderded",
                                 bad="NOT regexp_full_match(x, '[0-9]+')")
_BAD_DATE = _ANY_ITEM.format(
    col="OrderDate",
    bad="(NOT regexp_full_match(x, '[0-9]{8}') OR try_strptime(x, '%Y%m%d') IS NULL)")
_BAD_PRICE = _ANY_ITEM.format(col="ProductUnitPrice",
                              bad="NOT regexp_full_match(x, '[0-9]+([.][0-9]{1,2})?')")
_FIRST = "split_part(Name, ' ', 1)"
_REST = "substr(Name, strpos(Name, ' ') + 1)"
_REASON = f"""CASE
  WHEN Name IS NULL OR Address IS NULL OR City IS NULL OR Country IS NULL OR Region IS NULL
    OR ProductName IS NULL OR ProductCategory IS NULL OR ProductCategoryDescription IS NULL
    OR ProductUnitPrice IS NULL OR QuantityOrderded IS NULL OR OrderDate IS NULL
    THEN 'short_line'
  WHEN strpos(Name, ' ') = 0 OR {_FIRST} = '' OR {_REST} = ''
    OR regexp_matches({_FIRST}, '^\\s|\\s$') OR regexp_matches({_REST}, '^\\s|\\s$')
    THEN 'bad_name'
  WHEN {_BAD_QUANTITY} THEN 'bad_quantity'
  WHEN {_BAD_DATE} THEN 'bad_date'
  WHEN {_BAD_PRICE} THEN 'bad_price'
END"""

_DISTINCT = "d AS (SELECT DISTINCT * FROM export_lines)"
_VALID = f"{_DISTINCT}, v AS (SELECT * FROM d WHERE ({_REASON}) IS NULL)"


def _positions_sql(lists: tuple[str, ...], name: str, extra: str = "") -> str:
    sizes = [f"len(string_split({c}, ';'))" for c in lists]
    cut = sizes[0] if len(sizes) == 1 else f"least({', '.join(sizes)})"
    items = ", ".join(f"string_split({c}, ';')[i] AS {c}" for c in lists)
    return (f"{name} AS (SELECT batch_id, line_no{extra}, i AS Position, {items} FROM "
            f"(SELECT *, unnest(generate_series(1, {cut})) AS i "
            f"FROM v))")


_REGIONS = """regions AS (SELECT row_number() OVER (ORDER BY Region) AS RegionID, Region
  FROM (SELECT DISTINCT Region FROM v))"""
_COUNTRIES = """countries AS (SELECT row_number() OVER (ORDER BY Country, RegionID) AS CountryID,
  Country, RegionID FROM (SELECT DISTINCT v.Country, r.RegionID FROM v
  JOIN (SELECT Region, max(RegionID) AS RegionID FROM regions GROUP BY Region) r
  ON v.Region = r.Region))"""
_COUNTRY_LOOKUP = ("country_lookup AS (SELECT Country, max(CountryID) AS CountryID "
                   "FROM countries GROUP BY Country)")
_CUSTOMERS = f"""customers AS (SELECT row_number() OVER (
    ORDER BY FirstName || LastName, FirstName, Address, City, CountryID) AS CustomerID,
  FirstName, LastName, Address, City, CountryID FROM (
  SELECT DISTINCT {_FIRST} AS FirstName, {_REST} AS LastName, Address, City, k.CountryID
  FROM v JOIN country_lookup k ON v.Country = k.Country))"""
_CUSTOMER_LOOKUP = ("customer_lookup AS (SELECT FirstName || ' ' || LastName AS Name, "
                    "max(CustomerID) AS CustomerID FROM customers GROUP BY 1)")
_CATEGORIES = f"""{_positions_sql(CATEGORY_LISTS, 'cp')},
cv AS (SELECT ProductCategory, ProductCategoryDescription,
              min((batch_id, line_no)) AS first FROM cp GROUP BY 1, 2),
categories AS (SELECT row_number() OVER (ORDER BY ProductCategory, ProductCategoryDescription)
    AS ProductCategoryID, ProductCategory, ProductCategoryDescription
  FROM cv WHERE first = (SELECT min(first) FROM cv c2
                         WHERE c2.ProductCategory = cv.ProductCategory))"""
_CATEGORY_LOOKUP = ("category_lookup AS (SELECT ProductCategory, max(ProductCategoryID) AS "
                    "ProductCategoryID FROM categories GROUP BY 1)")
_PRODUCTS = f"""{_positions_sql(PRODUCT_LISTS, 'pp')},
pv AS (SELECT ProductName, ProductUnitPrice, ProductCategory,
              min((batch_id, line_no)) AS first FROM pp GROUP BY 1, 2, 3),
pk AS (SELECT DISTINCT pv.ProductName, pv.ProductUnitPrice, k.ProductCategoryID FROM pv
  JOIN category_lookup k ON pv.ProductCategory = k.ProductCategory
  WHERE first = (SELECT min(first) FROM pv p2 WHERE p2.ProductName = pv.ProductName)),
products AS (SELECT row_number() OVER (ORDER BY ProductName, ProductUnitPrice, ProductCategoryID)
    AS ProductID, ProductName, CAST(ProductUnitPrice AS DECIMAL(18,2)) AS ProductUnitPrice,
    ProductCategoryID FROM pk)"""
_PRODUCT_LOOKUP = ("product_lookup AS (SELECT ProductName, max(ProductID) AS ProductID "
                   "FROM products GROUP BY 1)")
_FACT = f"""{_positions_sql(FACT_LISTS, 'fp', ', Name')},
facts AS (SELECT row_number() OVER (ORDER BY fp.batch_id, fp.line_no, fp.Position) AS OrderID,
    c.CustomerID, p.ProductID, CAST(strptime(fp.OrderDate, '%Y%m%d') AS DATE) AS OrderDate,
    CAST(fp.QuantityOrderded AS BIGINT) AS QuantityOrdered
  FROM fp JOIN customer_lookup c ON fp.Name = c.Name
  JOIN product_lookup p ON fp.ProductName = p.ProductName)"""
_TABLES = (f"{_REGIONS}, {_COUNTRIES}, {_COUNTRY_LOOKUP}, {_CUSTOMERS}, "
           f"{_CUSTOMER_LOOKUP}, {_CATEGORIES}, {_CATEGORY_LOOKUP}, {_PRODUCTS}, "
           f"{_PRODUCT_LOOKUP}, {_FACT}")
_ALL = f"{_VALID}, {_TABLES}"

DEDUP_EXPORT_LINES_SQL = f"WITH {_DISTINCT} SELECT * FROM d ORDER BY batch_id, line_no"
READ_WIDE_EXPORT_SQL = f"""WITH {_DISTINCT}
SELECT row_number() OVER (ORDER BY batch_id, line_no) AS LineOrder, * FROM d ORDER BY LineOrder"""
VALIDATE_EXPORT_SQL = f"""WITH {_DISTINCT}
SELECT batch_id, line_no, Reason FROM (SELECT *, {_REASON} AS Reason FROM d)
WHERE Reason IS NOT NULL ORDER BY batch_id, line_no"""
UNNEST_LINKED_LISTS_SQL = (f"WITH {_VALID}, {_positions_sql(LIST_FIELDS, 'u')} "
                           f"SELECT * FROM u ORDER BY batch_id, line_no, Position")
DISTINCT_MEMBERS_SQL = (f"WITH {_VALID} SELECT DISTINCT Country, Region FROM v "
                        f"ORDER BY Country, Region")
SPLIT_PERSON_NAME_SQL = (f"WITH {_VALID} SELECT DISTINCT Name, {_FIRST} AS FirstName, "
                         f"{_REST} AS LastName FROM v ORDER BY Name")
RESOLVE_FOREIGN_KEY_SQL = f"""WITH {_VALID}
SELECT v.batch_id, v.line_no, c.CountryID FROM v JOIN shop_countries c ON v.Country = c.Country
ORDER BY 1, 2"""
DIM_REGION_SQL = f"WITH {_ALL} SELECT RegionID, Region FROM regions ORDER BY RegionID"
LOOKUP_REGION_SQL = (f"WITH {_ALL} SELECT Region, max(RegionID) AS RegionID FROM regions "
                     f"GROUP BY Region ORDER BY Region")
DIM_COUNTRY_SQL = f"WITH {_ALL} SELECT * FROM countries ORDER BY CountryID"
LOOKUP_COUNTRY_SQL = f"WITH {_ALL} SELECT * FROM country_lookup ORDER BY Country"
DIM_CUSTOMER_SQL = f"WITH {_ALL} SELECT * FROM customers ORDER BY CustomerID"
LOOKUP_CUSTOMER_SQL = f"WITH {_ALL} SELECT * FROM customer_lookup ORDER BY Name"
DIM_PRODUCT_CATEGORY_SQL = f"WITH {_ALL} SELECT * FROM categories ORDER BY ProductCategoryID"
LOOKUP_PRODUCT_CATEGORY_SQL = f"WITH {_ALL} SELECT * FROM category_lookup ORDER BY ProductCategory"
DIM_PRODUCT_SQL = f"WITH {_ALL} SELECT * FROM products ORDER BY ProductID"
LOOKUP_PRODUCT_SQL = f"WITH {_ALL} SELECT * FROM product_lookup ORDER BY ProductName"
FACT_ORDER_DETAIL_SQL = f"WITH {_ALL} SELECT * FROM facts ORDER BY OrderID"
NORMALIZE_EXPORT_SQL = FACT_ORDER_DETAIL_SQL
EXPORT_SALES_BY_REGION_SQL = f"""WITH {_ALL}
SELECT r.Region, CAST(round(sum(p.ProductUnitPrice * f.QuantityOrdered), 2) AS DOUBLE) AS Total
FROM facts f JOIN products p ON f.ProductID = p.ProductID
JOIN customers c ON f.CustomerID = c.CustomerID JOIN countries n ON c.CountryID = n.CountryID
JOIN regions r ON n.RegionID = r.RegionID
GROUP BY r.Region ORDER BY Total DESC, r.Region"""
EXPORT_PRICE_CONFLICTS_SQL = f"""WITH {_VALID}, {_positions_sql(PRODUCT_LISTS, 'pp')}
SELECT ProductName, count(DISTINCT ProductUnitPrice) AS PriceTexts,
       min(CAST(ProductUnitPrice AS DECIMAL(18,2))) AS MinPrice,
       max(CAST(ProductUnitPrice AS DECIMAL(18,2))) AS MaxPrice, count(*) AS Positions
FROM pp GROUP BY ProductName HAVING count(DISTINCT ProductUnitPrice) >= 2 ORDER BY ProductName"""
NAMESAKE_CUSTOMERS_SQL = f"""WITH {_ALL}, n AS (
  SELECT FirstName || ' ' || LastName AS Name, count(*) AS CustomerRows,
         max(CustomerID) AS KeptCustomerID,
         count(DISTINCT (Address, City, CountryID)) AS Addresses
  FROM customers GROUP BY 1 HAVING count(*) >= 2)
SELECT n.*, (SELECT count(*) FROM facts f WHERE f.CustomerID = n.KeptCustomerID) AS OrderLines
FROM n ORDER BY Name"""
LATE_EXPORT_BATCHES_SQL = f"""WITH {_VALID}, {_positions_sql(FACT_LISTS, 'fp', ', received_at')},
x AS (SELECT batch_id, received_at, CAST(strptime(OrderDate, '%Y%m%d') AS DATE) AS OrderDate,
             CAST(timezone('UTC', received_at) AS DATE) AS arrival FROM fp)
SELECT batch_id, max(received_at) AS received_at,
       CAST(sum(CASE WHEN datediff('day', OrderDate, arrival) > 30 THEN 1 ELSE 0 END) AS BIGINT)
         AS LatePositions, count(*) AS Positions, min(OrderDate) AS OldestOrderDate
FROM x GROUP BY batch_id
HAVING sum(CASE WHEN datediff('day', OrderDate, arrival) > 30 THEN 1 ELSE 0 END) > 0
ORDER BY batch_id"""
# Without the lowest batch that has a valid line; the others' order lines keep their numbers.
WITHDRAW_EXPORT_BATCH_SQL = f"""WITH {_DISTINCT}, loaded AS (SELECT * FROM d WHERE ({_REASON}) IS NULL),
gone AS (SELECT * FROM loaded WHERE batch_id = (SELECT min(batch_id) FROM loaded)),
v AS (SELECT * FROM loaded WHERE batch_id NOT IN (SELECT batch_id FROM gone)), {_TABLES}
SELECT CAST(f.OrderID + (SELECT sum(least(len(string_split(ProductName, ';')),
         len(string_split(QuantityOrderded, ';')), len(string_split(OrderDate, ';')))) FROM gone)
         AS BIGINT) AS OrderID,
       c.FirstName || ' ' || c.LastName AS Name, p.ProductName, p.ProductUnitPrice, f.OrderDate,
       f.QuantityOrdered
FROM facts f JOIN customers c ON f.CustomerID = c.CustomerID JOIN products p ON f.ProductID = p.ProductID
ORDER BY 1"""

_NAMED_TABLES = [
    ("shop_regions", "RegionID", "Region", "{regions} t"),
    ("shop_countries", "CountryID", "(Country, r.Region)",
     "{countries} t LEFT JOIN {regions} r ON t.RegionID = r.RegionID"),
    ("shop_customers", "CustomerID", "(FirstName, LastName, Address, City, n.Country)",
     "{customers} t LEFT JOIN {countries} n ON t.CountryID = n.CountryID"),
    ("shop_categories", "ProductCategoryID", "(ProductCategory, ProductCategoryDescription)",
     "{categories} t"),
    ("shop_products", "ProductID", "(ProductName, ProductUnitPrice, g.ProductCategory)",
     "{products} t LEFT JOIN {categories} g ON t.ProductCategoryID = g.ProductCategoryID"),
    ("shop_order_details", "OrderID",
     "(c.FirstName || ' ' || c.LastName, p.ProductName, OrderDate, QuantityOrdered)",
     "{facts} t LEFT JOIN {customers} c ON t.CustomerID = c.CustomerID "
     "LEFT JOIN {products} p ON t.ProductID = p.ProductID"),
]
_BUILT = {name: name for name in ("regions", "countries", "customers", "categories", "products", "facts")}
_STORED = {name: f"shop_{name}" for name in _BUILT} | {
    "facts": "(SELECT DISTINCT * FROM shop_order_details)"}


def _differences_sql(table: str, key: str, values: str, source: str) -> str:
    old, new = (f"SELECT t.{key} AS id, CAST({values} AS VARCHAR) AS vals FROM {source.format(**names)}"
                for names in (_STORED, _BUILT))
    place = "*, row_number() OVER (PARTITION BY vals ORDER BY id) AS place"
    return f"""SELECT '{table}' AS TableName, CASE WHEN o.id IS NULL THEN 'added'
         WHEN n.id IS NULL THEN 'removed' ELSE 'renumbered' END AS Change, o.id AS OldID, n.id AS NewID
FROM (SELECT {place} FROM (({old}) EXCEPT ({new}))) o
FULL JOIN (SELECT {place} FROM (({new}) EXCEPT ({old}))) n
  ON o.vals IS NOT DISTINCT FROM n.vals AND o.place = n.place"""


RELOAD_DIFF_SQL = (f"WITH {_ALL} " + " UNION ALL ".join(_differences_sql(*t) for t in _NAMED_TABLES)
                   + " ORDER BY TableName, OldID NULLS FIRST, NewID NULLS FIRST")
