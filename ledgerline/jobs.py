"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the tables it needs from ``folder`` (``{folder}/{table}.parquet``),
builds its plan from the library's operators and returns a lazy DataFrame;
nothing runs until the caller acts on it.  Jobs that write tables put them
under ``output`` when given, else in a fresh folder inside the session's
checkpoint folder (the shared folder a cluster names in
``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import integrity, keys, reshape
from ledgerline.plans import (
    analytics, buyer_sketches, dated_prices, erasure, export_audit, feed_audit, flat_sales, level_breaks, load, merge,
    misspelled, mining, models, namesakes, normalize, published_reports, reload_audit, reports, store_jobs,
)
from ledgerline.plans import sales_cube as cube
from ledgerline.plans import waiting_times
from ledgerline.plans.common import default_customer_name
from ledgerline.session import checkpointed
from ledgerline.schema import CUSTOMERS, LIST_FIELDS, ORDER_DETAILS
from ledgerline.sources import export as export_source
from ledgerline.sources import tablestore
from ledgerline.sources.export import read_export_table
from ledgerline.sources.export_files import read_export_files
from ledgerline.sources.store import ShopStore, read_shop_table
from ledgerline.sources.tablestore import TableStore, scratch_folder


def _store(spark: SparkSession, folder: str) -> ShopStore:
    return ShopStore.from_folder(spark, folder)


# -- sales reports over the stored database ---------------------------------

def customer_order_lines(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Every order line of one customer name (default: the name of CustomerID 1)."""
    store = _store(spark, folder)
    return reports.customer_order_lines(store, name if name is not None
                                        else default_customer_name(store))


def customer_total(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Total revenue of one customer name, always exactly one row."""
    store = _store(spark, folder)
    return reports.customer_total(store, name if name is not None
                                  else default_customer_name(store))


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per CustomerID shown by full name, largest first."""
    return reports.sales_by_customer(_store(spark, folder))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region, largest first."""
    return reports.sales_by_region(_store(spark, folder))


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per country rounded to whole units, largest first."""
    return reports.sales_by_country(_store(spark, folder))


def country_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked inside their region by rounded revenue."""
    return reports.country_rank_in_region(_store(spark, folder))


def top_country_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The leading country of each region, tied leaders kept."""
    return reports.top_country_per_region(_store(spark, folder))


def quarterly_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer per calendar quarter of each year."""
    return reports.quarterly_customer_sales(_store(spark, folder))


def top_customers_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """The five best customers of every quarter, ties kept."""
    return reports.top_customers_per_quarter(_store(spark, folder))


def monthly_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month over all years, ranked."""
    return reports.monthly_sales_rank(_store(spark, folder))


def longest_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's longest stretch without orders and its two dates."""
    return reports.longest_order_gap(_store(spark, folder))


# -- customer, product and region analytics ---------------------------------

def customer_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per customer: lines, units, revenue, dates, longest gap."""
    return analytics.customer_sales_profile(_store(spark, folder))


def region_quarter_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and order lines per region per quarter of each year."""
    return analytics.region_quarter_sales(_store(spark, folder))


def category_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked inside their category by revenue, top ten ranks."""
    return analytics.category_product_rank(_store(spark, folder))


def customer_rank_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer ranked inside its country by revenue."""
    return analytics.customer_rank_in_country(_store(spark, folder))


def region_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region and year next to the previous year's and the growth."""
    return analytics.region_year_growth(_store(spark, folder))


def customer_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's revenue per order day and running total."""
    return analytics.customer_running_total(_store(spark, folder))


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling products by units per month, ties kept."""
    return analytics.top_products_per_month(_store(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer."""
    return analytics.rfm_scores(_store(spark, folder))


def category_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per region and product category."""
    return analytics.category_sales_by_region(_store(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by first-order year and how many still order later."""
    return analytics.customer_cohort_retention(_store(spark, folder))


# -- integrity, cleaning and table writes on the stored database -------------

def _output_store(spark: SparkSession, purpose: str, output: str | None) -> TableStore:
    return TableStore(spark, output or scratch_folder(spark, purpose))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in the stored tables' required columns."""
    return integrity.store_not_null(_store(spark, folder).tables()).orderBy(
        "TableName", "KeyValue", "ColumnName")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one row in the stored tables."""
    return integrity.store_primary_key(_store(spark, folder).tables()).orderBy(
        "TableName", "KeyValue")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stored child rows whose foreign key has no parent."""
    return integrity.store_foreign_key(_store(spark, folder).tables()).orderBy(
        "ChildTable", "ChildKey", "ColumnName")


def store_integrity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Null, duplicate-key and orphan counts per stored table."""
    return integrity.integrity_summary(_store(spark, folder).tables()).orderBy(
        "TableName", "CheckName")


def cascade_delete(spark: SparkSession, folder: str, region_id: int = 1,
                   output: str | None = None) -> DataFrame:
    """Delete a region and its dependents; report remaining and removed rows."""
    store = _store(spark, folder)
    out = _output_store(spark, "cascade-delete", output)
    return store_jobs.cascade_delete_region(store, out, region_id).orderBy("TableName")


def clean_order_details(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Trusted order lines written as a table, rejects quarantined."""
    out = _output_store(spark, "clean-order-details", output)
    return store_jobs.write_clean_order_lines(_store(spark, folder), out).orderBy("OrderID")


def assign_ordered_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Seq 1..N over distinct OrderIDs in date order."""
    return store_jobs.ordered_order_ids(_store(spark, folder)).orderBy("Seq")


def replace_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the customer table atomically under its fixed schema, read back."""
    out = _output_store(spark, "replace-table", output)
    customers = read_shop_table(spark, folder, "shop_customers")
    return tablestore.replace_table(out, "shop_customers", customers, CUSTOMERS).orderBy("CustomerID")


def append_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the order lines to themselves atomically, read back."""
    out = _output_store(spark, "append-rows", output)
    details = read_shop_table(spark, folder, "shop_order_details")
    tablestore.replace_table(out, "shop_order_details", details, ORDER_DETAILS)
    appended = tablestore.append_rows(out, "shop_order_details", details, ORDER_DETAILS)
    return appended.orderBy(*[f.name for f in ORDER_DETAILS.fields])


def sql_over_tables(spark: SparkSession, folder: str, statement: str | None = None,
                    args: dict | None = None) -> DataFrame:
    """Caller SQL over the stored tables registered under their names."""
    return store_jobs.sql_over_tables(spark, _store(spark, folder),
                                      statement or store_jobs.DEFAULT_STORE_SQL, args)


# -- the export: reading, validating and normalizing -------------------------

def _export(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_table(spark, f"{folder}/export_lines.parquet")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.valid_export_lines(_export(spark, folder))


def read_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct export lines with LineOrder in (batch_id, line_no) order."""
    return export_source.read_wide_export(_export(spark, folder)).orderBy("LineOrder")


def dedup_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (batch_id, line_no) of the landed export."""
    return export_source.dedup_export_lines(_export(spark, folder)).orderBy("batch_id", "line_no")


def validate_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Malformed lines and their reason; the whole lines go to a quarantine table."""
    out = _output_store(spark, "validate-export", output)
    out.commit(replace={"export_quarantine": normalize.quarantined_export_lines(
        _export(spark, folder))})
    return out.read("export_quarantine").select("batch_id", "line_no", "Reason").orderBy(
        "batch_id", "line_no")


def unnest_linked_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One row per aligned list position of each valid export line."""
    return reshape.unnest_linked_lists(
        _valid(spark, folder), LIST_FIELDS, keep=("batch_id", "line_no")
    ).orderBy("batch_id", "line_no", "Position")


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (Country, Region) pairs of the valid export lines."""
    return reshape.distinct_members(_valid(spark, folder), ["Country", "Region"]).orderBy(
        "Country", "Region")


def split_person_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct customer name split into first and last name."""
    names = _valid(spark, folder).select("Name").distinct()
    return reshape.split_person_name(names).orderBy("Name")


def resolve_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid line's country name swapped for the stored CountryID."""
    countries = read_shop_table(spark, folder, "shop_countries")
    lookup = keys.build_lookup(countries, "Country", "Country", "CountryID")
    lines = _valid(spark, folder).select("batch_id", "line_no", "Country")
    return keys.resolve_foreign_key(lines, lookup, "Country", "CountryID", "country").select(
        "batch_id", "line_no", "CountryID").orderBy("batch_id", "line_no")


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region table built from the export, numbered by name."""
    return normalize.dim_region(_valid(spark, folder)).orderBy("RegionID")


def lookup_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region name to RegionID."""
    return normalize.lookup_region(normalize.dim_region(_valid(spark, folder))).orderBy("Region")


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country table built from the export."""
    valid = _valid(spark, folder)
    return normalize.dim_country(valid, normalize.lookup_region(normalize.dim_region(valid))
                                 ).orderBy("CountryID")


def _countries(valid: DataFrame) -> DataFrame:
    return normalize.dim_country(valid, normalize.lookup_region(normalize.dim_region(valid)))


def lookup_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country name to CountryID."""
    return normalize.lookup_country(_countries(_valid(spark, folder))).orderBy("Country")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer table built from the export."""
    valid = _valid(spark, folder)
    return normalize.dim_customer(valid, normalize.lookup_country(_countries(valid))
                                  ).orderBy("CustomerID")


def lookup_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Full customer name to the highest CustomerID holding it."""
    valid = _valid(spark, folder)
    customers = normalize.dim_customer(valid, normalize.lookup_country(_countries(valid)))
    return normalize.lookup_customer(customers).orderBy("Name")


def dim_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category table built from the export, first description kept."""
    return normalize.dim_product_category(_valid(spark, folder)).orderBy("ProductCategoryID")


def lookup_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category name to ProductCategoryID."""
    categories = normalize.dim_product_category(_valid(spark, folder))
    return normalize.lookup_product_category(categories).orderBy("ProductCategory")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product table built from the export, first quoted price kept."""
    valid = _valid(spark, folder)
    lookup = normalize.lookup_product_category(normalize.dim_product_category(valid))
    return normalize.dim_product(valid, lookup).orderBy("ProductID")


def lookup_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product name to ProductID."""
    valid = _valid(spark, folder)
    lookup = normalize.lookup_product_category(normalize.dim_product_category(valid))
    return normalize.lookup_product(normalize.dim_product(valid, lookup)).orderBy("ProductName")


def fact_order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line table built from the export."""
    valid = checkpointed(_valid(spark, folder))
    return normalize.normalize(valid).order_details.orderBy("OrderID")


def normalize_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the export into six checked tables published together."""
    out = _output_store(spark, "normalize-export", output)
    return load.normalize_export(_export(spark, folder), out).order_details.orderBy("OrderID")


def reload_diff(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """What loading the export anew would change in the stored tables, which stay as they are."""
    new = load.normalize_export(_export(spark, folder), _output_store(spark, "reload-diff", output))
    return reload_audit.reload_diff(_store(spark, folder), new).orderBy("TableName", "OldID", "NewID")


def withdraw_export_batch(spark: SparkSession, folder: str, batch_id: int | None = None,
                          output: str | None = None) -> DataFrame:
    """Load the export, take one batch back, and list the order lines that remain."""
    out = _output_store(spark, "withdraw-batch", output)
    load.normalize_export(_export(spark, folder), out)
    return flat_sales.flat_sales(load.withdraw_batch(out, batch_id)).select(
        "OrderID", "Name", "ProductName", "ProductUnitPrice", "OrderDate", "QuantityOrdered").orderBy("OrderID")


def load_text_export(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load tab-separated export files into six checked tables in the store at ``output``."""
    lines = read_export_files(spark, path)
    return load.normalize_export(lines, TableStore(spark, output)).order_details.orderBy("OrderID")


def export_sales_by_region(spark: SparkSession, folder: str, output: str | None = None
                           ) -> DataFrame:
    """Normalize the export, then revenue per region."""
    out = _output_store(spark, "export-sales-by-region", output)
    return reports.sales_by_region(load.normalize_export(_export(spark, folder), out))


def publish_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the export and publish the nine standing reports from it, each as one comma-separated file."""
    out = _output_store(spark, "publish-reports", output)
    loaded = load.normalize_export(_export(spark, folder), out)
    return published_reports.publish_reports(loaded, TableStore(spark, f"{out.root}/reports"))


def export_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products quoted at two or more prices in the export."""
    return normalize.price_conflicts(_valid(spark, folder))


def namesake_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Full names held by several customer rows."""
    valid = _valid(spark, folder)
    customers = normalize.dim_customer(valid, normalize.lookup_country(_countries(valid)))
    return normalize.namesakes(valid, customers)


def late_export_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches with order lines dated long before the batch arrived."""
    return normalize.late_batches(_valid(spark, folder))


def pack_wide_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The store as wide export lines; the text file goes to ``output`` (or a scratch folder)."""
    # Packed once: the same rows feed the text file and the returned frame.
    packed = checkpointed(load.pack_wide_export(_store(spark, folder)))
    target = output or scratch_folder(spark, "pack-wide-export")
    load.write_export_text(packed, target)
    return packed


# -- mining, estimates and sampling ------------------------------------------

def bought_together_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs most often bought in one basket, top 1000 ranks."""
    return mining.bought_together_pairs(_store(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of 1 to 3 products in at least 0.5% of baskets."""
    return mining.frequent_product_sets(_store(spark, folder))


def approx_distinct_customers_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per region."""
    return mining.approx_distinct_customers_per_region(_store(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per country."""
    return mining.approx_amount_quantiles(_store(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of all units sold."""
    return mining.approx_top_products(_store(spark, folder))


def sample_order_lines_by_region(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A reproducible 1% Bernoulli sample of order lines with their region."""
    return mining.sample_order_lines_by_region(_store(spark, folder), seed=seed)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows grouped by chains of equal names or addresses."""
    return mining.customer_identity_groups(_store(spark, folder))


# -- merging the export into a store ------------------------------------------

def upsert_export_into_store(spark: SparkSession, folder: str, output: str | None = None
                             ) -> DataFrame:
    """Copy the stored tables into a versioned store, then merge the export into it."""
    out = _output_store(spark, "upsert-export", output)
    merge.ensure_tables(out, seed=_store(spark, folder).tables())
    return merge.merge_lines(_export(spark, folder), out).orderBy("batch_id", "line_no", "Position")


def incremental_export_load(spark: SparkSession, folder: str, output: str | None = None,
                            batches_per_commit: int | None = None) -> DataFrame:
    """Load the export into an empty store a group of batches per commit; restartable."""
    out = _output_store(spark, "incremental-load", output)
    merge.load_in_batches(_export(spark, folder), out, batches_per_commit)
    return merge.loaded_order_lines(out).orderBy("batch_id", "line_no", "Position")


# -- learned views --------------------------------------------------------------

def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers clustered by recency, frequency and spend."""
    return models.customer_segments(_store(spark, folder))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region for the next twelve months."""
    return models.monthly_sales_forecast(_store(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unbought products per customer from implicit-feedback ALS."""
    return models.product_recommendations(_store(spark, folder))


# -- audits of the export -----------------------------------------------------

def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every quoted price per product with first and last arrival."""
    return export_audit.product_price_history(_valid(spark, folder))


def customer_address_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses per customer name over time: moves and namesakes."""
    return export_audit.customer_address_changes(_valid(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets per region and year by number of distinct products."""
    return mining.basket_size_distribution(_store(spark, folder))


def reconcile_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose landing log and stored lines disagree."""
    landings = spark.read.parquet(f"{folder}/export_landings.parquet")
    return feed_audit.reconcile_landings(landings, _export(spark, folder))


def revenue_by_arrival_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order month by month of arrival, to tell when a month is final."""
    return feed_audit.revenue_by_arrival_month(_valid(spark, folder))


def quoted_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue at quoted prices against revenue at loaded prices, per product and year."""
    return feed_audit.quoted_price_gap(_valid(spark, folder))


def customer_moves_confirmed(spark: SparkSession, folder: str) -> DataFrame:
    """How arrival order marks the addresses that clerks reviewed."""
    reviews = spark.read.parquet(f"{folder}/address_reviews.parquet")
    return feed_audit.customer_moves_confirmed(_valid(spark, folder), reviews)


def flat_sales_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All order lines with every parent's values, written with each year apart."""
    target = output or scratch_folder(spark, "flat-sales")
    return flat_sales.write_flat_sales(_store(spark, folder), target).orderBy("OrderID")


# -- sales in more detail than the standing reports -----------------------------

def order_lines_at_dated_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored order line valued at the price last quoted for its product by its date."""
    return dated_prices.order_lines_at_dated_prices(_store(spark, folder), _valid(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and distinct buyers by place, category and year with all subtotals."""
    return cube.sales_cube(_store(spark, folder))


def time_to_next_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the share of customers still waiting with their next order after so many days."""
    return waiting_times.time_to_next_order(_store(spark, folder))


def distinct_customers_any_period(spark: SparkSession, folder: str, periods: DataFrame | None = None,
                                  output: str | None = None) -> DataFrame:
    """Store buyer sketches, then answer ``periods`` (default: the year up to each month) from them alone."""
    sketches = _output_store(spark, "buyer-sketches", output)
    buyer_sketches.add_buyers(_store(spark, folder), sketches)
    return buyer_sketches.distinct_buyers(
        sketches, buyer_sketches.years_up_to_each_month(sketches) if periods is None else periods)


def category_level_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a category's monthly revenue moved to another level for good."""
    return level_breaks.category_level_breaks(_store(spark, folder))


def reassign_namesake_orders(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the export, then return each order line to the customer row of its own export line."""
    out = _output_store(spark, "reassign-namesakes", output)
    load.normalize_export(_export(spark, folder), out)
    return namesakes.reassign_namesake_orders(out)


def misspelled_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stored customers whose names differ by a slip or two of writing."""
    return misspelled.misspelled_customers(_store(spark, folder))


def erase_customer(spark: SparkSession, folder: str, name: str | None = None, output: str | None = None) -> DataFrame:
    """Store the export, its quarantine and the shop tables, then erase one person (default: CustomerID 1) from all."""
    out, shop, export = _output_store(spark, "erase-customer", output), _store(spark, folder), _export(spark, folder)
    out.commit(replace={**shop.tables(), "export_lines": export,
                        "export_quarantine": normalize.quarantined_export_lines(export)})
    return erasure.erase_customer(out, name if name is not None else default_customer_name(shop))
