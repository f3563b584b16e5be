"""Merging export lines into a stored database, once, and loading it batch by batch.

Members match by natural key: regions, countries, categories and products
by exact name; customers by (FirstName, LastName, Address, City, CountryID),
where a stored null matches nothing.  Matched members keep their ID and
values; new ones get IDs above the table's current maximum, numbered in a
fixed order of their fields.  Every order position of a merged line becomes
an order line with a new OrderID above the maximum, its customer the highest
CustomerID with that full name and its product the highest ProductID with
that name.

Each merge is one commit of the versioned store: the six tables, the record
of handled lines, rejected ones included (so a rerun adds nothing), and the quarantine of malformed
lines appear together or not at all.  IDs already written never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import full_name
from ledgerline.operators.keys import build_lookup, resolve_foreign_key
from ledgerline.operators.ordering import assign_ordered_ids, ordered_offsets
from ledgerline.operators.reshape import list_length, split_person_name, unnest_linked_lists
from ledgerline.plans.normalize import (
    CATEGORY_LISTS, FACT_LISTS, _earliest_variants, product_positions,
)
from ledgerline.plans.normalize import _VALID as _SQL_VALID
from ledgerline.plans.normalize import _positions_sql as _sql_positions
from ledgerline.functions.calendar import parse_compact_date
from ledgerline.operators.validate import with_reason
from ledgerline.session import checkpointed, together
from ledgerline.schema import EXPORT_LINES, SHOP_SCHEMAS, primary_key
from ledgerline.sources.export import LINE_KEY, dedup_export_lines
from ledgerline.sources.tablestore import TableStore, spooled

MERGED_LINES = "export_merged_lines"
MERGED_POSITIONS = "export_merged_positions"
QUARANTINE = "export_quarantine"

FIRST_COMMIT = 64  # batches

MERGED_LINES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType())])
MERGED_POSITIONS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("Position", T.LongType()), T.StructField("OrderID", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(EXPORT_LINES.fields + [T.StructField("Reason", T.StringType())])

BOOKKEEPING = {MERGED_LINES: MERGED_LINES_SCHEMA, MERGED_POSITIONS: MERGED_POSITIONS_SCHEMA,
               QUARANTINE: QUARANTINE_SCHEMA}


def _empty(spark, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def ensure_tables(out: TableStore, seed: dict[str, DataFrame] | None = None) -> None:
    """Create the six tables (from ``seed`` or empty) and the bookkeeping tables, if absent."""
    have = set(out.tables())
    missing = {}
    for name, schema in {**SHOP_SCHEMAS, **BOOKKEEPING}.items():
        if name not in have:
            frame = (seed or {}).get(name)
            missing[name] = frame if frame is not None else _empty(out.spark, schema)
    if missing:
        out.commit(replace=missing, schemas={**SHOP_SCHEMAS, **BOOKKEEPING})


def _add_members(new: DataFrame, order, id_column: str, start: int,
                 schema: T.StructType, empty: set[str] | None = None,
                 table: str | None = None) -> DataFrame:
    # Few members are new, but finding them reads all lines, so that is done once.
    new = checkpointed(new)
    # Most merges add no regions, countries or categories: skip numbering then.
    if new.isEmpty():
        if empty is not None and table is not None:
            empty.add(table)
        return _empty(new.sparkSession, schema)
    numbered = assign_ordered_ids(new, order, id_column, start=start)
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def merge_lines(export: DataFrame, out: TableStore) -> DataFrame:
    """Merge the not-yet-merged lines of ``export`` into ``out``; return the added order lines.

    Returned columns: batch_id, line_no, Position, OrderID, CustomerID,
    ProductID, OrderDate, QuantityOrdered.
    """
    spark = export.sparkSession
    ensure_tables(out)
    cur = {name: out.read(name, schema) for name, schema in {**SHOP_SCHEMAS, **BOOKKEEPING}.items()}
    # Only keys of the batches arriving now can collide: their range of IDs
    # lets the scan of the record skip what earlier commits wrote.
    low, high = export.agg(F.min("batch_id"), F.max("batch_id")).first()
    merged = cur[MERGED_LINES].where(F.col("batch_id").between(F.lit(low), F.lit(high)))
    fresh = dedup_export_lines(export).join(merged, list(LINE_KEY), "left_anti")
    # Many plans below read the new lines, so they are checked once.
    fresh = spooled(with_reason(fresh), "new-lines")
    quarantine = fresh.where(F.col("Reason").isNotNull())
    valid = fresh.where(F.col("Reason").isNull()).drop("Reason")

    regions, countries = cur["shop_regions"], cur["shop_countries"]
    customers, categories = cur["shop_customers"], cur["shop_categories"]
    products = cur["shop_products"]

    top = out.highest({name: primary_key(name) for name in SHOP_SCHEMAS})
    empty: set[str] = set()

    def places_and_customers() -> tuple[DataFrame, ...]:
        new_regions = (valid.select("Region").distinct()
                       .join(regions.select("Region"), "Region", "left_anti"))
        new_regions = _add_members(new_regions, ["Region"], "RegionID", top["shop_regions"] + 1,
                                   SHOP_SCHEMAS["shop_regions"], empty, "shop_regions")
        region_lookup = build_lookup(regions.unionByName(new_regions), "Region", "Region", "RegionID")

        country_pairs = resolve_foreign_key(valid.select("Country", "Region").distinct(), region_lookup,
                                            "Region", "RegionID", "region")
        new_countries = (country_pairs.join(countries.select("Country"), "Country", "left_anti")
                         .groupBy("Country").agg(F.max("RegionID").alias("RegionID")))
        new_countries = _add_members(new_countries, ["Country"], "CountryID", top["shop_countries"] + 1,
                                     SHOP_SCHEMAS["shop_countries"], empty, "shop_countries")
        country_lookup = build_lookup(countries.unionByName(new_countries), "Country", "Country",
                                      "CountryID")

        tuples = split_person_name(valid.select("Name", "Address", "City", "Country").distinct())
        tuples = resolve_foreign_key(tuples, country_lookup, "Country", "CountryID", "country").select(
            "FirstName", "LastName", "Address", "City", "CountryID").distinct()
        member_key = ["FirstName", "LastName", "Address", "City", "CountryID"]
        new_customers = tuples.join(customers.select(*member_key), member_key, "left_anti")
        new_customers = _add_members(
            new_customers,
            [F.concat("FirstName", "LastName"), "FirstName", "Address", "City", "CountryID"],
            "CustomerID", top["shop_customers"] + 1, SHOP_SCHEMAS["shop_customers"], empty,
            "shop_customers")
        customer_lookup = build_lookup(customers.unionByName(new_customers), full_name(), "Name",
                                       "CustomerID")
        return new_regions, new_countries, new_customers, customer_lookup

    def categories_and_products() -> tuple[DataFrame, ...]:
        category_positions = unnest_linked_lists(valid, CATEGORY_LISTS, keep=LINE_KEY)
        new_categories = _earliest_variants(
            category_positions.join(categories.select("ProductCategory"), "ProductCategory",
                                    "left_anti"),
            "ProductCategory", ["ProductCategoryDescription"])
        new_categories = _add_members(new_categories,
                                      ["ProductCategory", "ProductCategoryDescription"],
                                      "ProductCategoryID", top["shop_categories"] + 1,
                                      SHOP_SCHEMAS["shop_categories"], empty, "shop_categories")
        category_lookup = build_lookup(categories.unionByName(new_categories), "ProductCategory",
                                       "ProductCategory", "ProductCategoryID")

        unseen_products = product_positions(valid).join(products.select("ProductName"), "ProductName",
                                                        "left_anti")
        kept = _earliest_variants(unseen_products, "ProductName", ["ProductUnitPrice", "ProductCategory"])
        kept = resolve_foreign_key(kept, category_lookup, "ProductCategory", "ProductCategoryID",
                                   "product category")
        triples = kept.select("ProductName", "ProductUnitPrice", "ProductCategoryID").distinct()
        new_products = _add_members(triples,
                                    ["ProductName", "ProductUnitPrice", "ProductCategoryID"],
                                    "ProductID", top["shop_products"] + 1, SHOP_SCHEMAS["shop_products"],
                                    empty, "shop_products")
        product_lookup = build_lookup(products.unionByName(new_products), "ProductName",
                                      "ProductName", "ProductID")
        return new_categories, new_products, product_lookup

    def first_positions() -> DataFrame:
        counts = valid.select(*LINE_KEY, list_length(FACT_LISTS).alias("_n"))
        return ordered_offsets(counts, list(LINE_KEY), "_n", "_start").select(*LINE_KEY, "_start")

    # Each of these is a row of small jobs, and none needs what another finds.
    (new_regions, new_countries, new_customers, customer_lookup), (new_categories, new_products, product_lookup), starts = (
        together(spark, places_and_customers, categories_and_products, first_positions))
    first_order_id = top["shop_order_details"] + 1
    # Names repeat heavily, so only narrow rows meet the lookup; the list texts
    # join by line key.
    owners = resolve_foreign_key(valid.select(*LINE_KEY, "Name"), customer_lookup, "Name",
                                 "CustomerID", "customer name").drop("Name")
    lines = valid.select(*LINE_KEY, *FACT_LISTS).join(owners.join(starts, list(LINE_KEY)),
                                                      list(LINE_KEY))
    exploded = unnest_linked_lists(lines, FACT_LISTS,
                                   keep=(*LINE_KEY, "CustomerID", "_start"))
    exploded = resolve_foreign_key(exploded, product_lookup, "ProductName", "ProductID", "product")
    # The stored order lines, the record of their positions and the result all come from these rows.
    added = spooled(exploded.select(
        *LINE_KEY, "Position",
        (F.col("_start") + F.col("Position") - 1 + F.lit(first_order_id)).cast("bigint")
        .alias("OrderID"),
        "CustomerID", "ProductID", parse_compact_date("OrderDate").alias("OrderDate"),
        F.col("QuantityOrderded").cast("bigint").alias("QuantityOrdered"),
    ), "added-order-lines")
    members = {"shop_regions": new_regions, "shop_countries": new_countries,
               "shop_categories": new_categories, "shop_products": new_products,
               "shop_customers": new_customers}
    staged = out.stage({
        # Member tables with nothing new are left as they are (no empty folder).
        **{name: frame for name, frame in members.items() if name not in empty},
        "shop_order_details": added.select(*[f.name for f in SHOP_SCHEMAS["shop_order_details"].fields]),
        MERGED_LINES: fresh.select(*LINE_KEY),
        MERGED_POSITIONS: added.select(*LINE_KEY, "Position", "OrderID"),
        QUARANTINE: quarantine,
    }, {**SHOP_SCHEMAS, **BOOKKEEPING})
    out.publish(appended=staged)
    return added


def loaded_order_lines(out: TableStore) -> DataFrame:
    """Every merged order position with its natural values, read back from the store.

    Columns: batch_id, line_no, Position, Name, ProductName, OrderDate,
    QuantityOrdered.
    """
    positions = out.read(MERGED_POSITIONS, MERGED_POSITIONS_SCHEMA)
    details = out.read("shop_order_details", SHOP_SCHEMAS["shop_order_details"])
    customers = out.read("shop_customers", SHOP_SCHEMAS["shop_customers"]).select(
        "CustomerID", full_name().alias("Name"))
    products = out.read("shop_products", SHOP_SCHEMAS["shop_products"]).select(
        "ProductID", "ProductName")
    return (positions.join(details, "OrderID").join(customers, "CustomerID")
            .join(products, "ProductID")
            .select(*LINE_KEY, "Position", "Name", "ProductName", "OrderDate", "QuantityOrdered"))


def load_in_batches(export: DataFrame, out: TableStore, batches_per_commit: int | None = None,
                    max_commits: int | None = None) -> int:
    """Merge ``export`` into ``out`` in ascending batch_id, a group of batches per commit.

    Progress is the store itself: a commit records every line it has handled,
    so a stopped run goes on with the batches that are not recorded, a batch that
    lands late among them, and a repeated group adds nothing.  By default the
    first commit takes ``FIRST_COMMIT`` batches and each later one as many as
    the run has loaded, so a long backlog takes few commits and a stop costs
    at most about as much work as is already stored.  Returns the number of
    commits made.
    """
    ensure_tables(out)
    commits = done = 0
    handled = out.read(MERGED_LINES, MERGED_LINES_SCHEMA).select("batch_id").distinct()
    pending = export.select("batch_id").distinct().join(handled, "batch_id", "left_anti")
    pending = checkpointed(assign_ordered_ids(pending, ["batch_id"], "_at"))
    while max_commits is None or commits < max_commits:
        size = batches_per_commit or max(done, FIRST_COMMIT)
        group = pending.where(F.col("_at").between(done + 1, done + size)).select("batch_id")
        low, high = group.agg(F.min("batch_id"), F.max("batch_id")).first()
        if low is None:
            break
        # The range of IDs lets the scan of the export skip other batches.
        merge_lines(export.where(F.col("batch_id").between(low, high)).join(group, "batch_id", "left_semi"), out)
        done += size
        commits += 1
    return commits


# The loaded order positions with their natural values, in plain SQL over the
# landed export (DuckDB dialect), for cross-checking the batch-by-batch load.
INCREMENTAL_EXPORT_LOAD_SQL = f"""
WITH {_SQL_VALID}, {_sql_positions(FACT_LISTS, 'fp', ', Name')}
SELECT batch_id, line_no, CAST(Position AS BIGINT) AS Position, Name, ProductName,
       CAST(strptime(OrderDate, '%Y%m%d') AS DATE) AS OrderDate,
       CAST(QuantityOrderded AS BIGINT) AS QuantityOrdered
FROM fp ORDER BY batch_id, line_no, Position
"""
