"""Jobs on the stored database: integrity, cleaning, cascading deletes, loads and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import integrity
from ledgerline.operators.ordering import assign_ordered_ids
from ledgerline.schema import FOREIGN_KEYS, ORDER_DETAILS, SHOP_SCHEMAS
from ledgerline.sources.store import ShopStore
from ledgerline.sources.tablestore import TableStore


def ordered_order_ids(store: ShopStore) -> DataFrame:
    """Seq 1..N over distinct OrderIDs in (OrderDate, OrderID) order, partition-independent."""
    lines = store.order_lines().select("OrderID", "OrderDate")
    return assign_ordered_ids(lines, ["OrderDate", "OrderID"], "Seq").select("OrderID", "Seq")


def clean_order_lines(store: ShopStore) -> tuple[DataFrame, DataFrame]:
    """Split order lines into trusted rows and rejected rows with a Reason.

    Kept: one row per OrderID with a quantity and both parents present.
    Rejected reasons, first that applies: null_quantity, unknown_customer,
    unknown_product.
    """
    lines = store.order_lines()
    customers = store.customers.select("CustomerID").distinct().withColumn("_c", F.lit(True))
    products = store.products.select("ProductID").distinct().withColumn("_p", F.lit(True))
    tagged = lines.join(customers, "CustomerID", "left").join(products, "ProductID", "left")
    reason = (F.when(F.col("QuantityOrdered").isNull(), F.lit("null_quantity"))
              .when(F.col("_c").isNull(), F.lit("unknown_customer"))
              .when(F.col("_p").isNull(), F.lit("unknown_product")))
    tagged = tagged.withColumn("Reason", reason)
    columns = [f.name for f in ORDER_DETAILS.fields]
    kept = tagged.where(F.col("Reason").isNull()).select(*columns)
    rejected = tagged.where(F.col("Reason").isNotNull()).select(*columns, "Reason")
    return kept, rejected


def write_clean_order_lines(store: ShopStore, out: TableStore) -> DataFrame:
    """Write the trusted order lines and their quarantine together; return the trusted table."""
    kept, rejected = clean_order_lines(store)
    out.commit(replace={"order_details_clean": kept, "order_details_rejected": rejected},
               schemas={"order_details_clean": ORDER_DETAILS})
    return out.read("order_details_clean", ORDER_DETAILS)


def cascade_delete_region(store: ShopStore, out: TableStore, region_id: int = 1) -> DataFrame:
    """Delete a region and its dependents, write all six tables together, report counts."""
    before = store.tables()
    after = integrity.cascade_delete(before, region_id)
    out.commit(replace=after, schemas=SHOP_SCHEMAS)
    counted = [
        df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("TableName"), (F.col("n") * stays).alias("Remaining"),
            (F.col("n") * gone).alias("Removed"))
        for name in before
        for df, stays, gone in ((before[name], 0, 1), (out.read(name, SHOP_SCHEMAS[name]), 1, -1))]
    result = counted[0]
    for frame in counted[1:]:
        result = result.unionByName(frame)
    return result.groupBy("TableName").agg(F.sum("Remaining").alias("Remaining"),
                                           F.sum("Removed").alias("Removed"))


def delete_region(store: TableStore, region_id: int) -> None:
    """Delete a region and its dependents from a versioned store in one commit.

    The removed order lines are kept in a folder of their own, so totals built on
    the store can take them off without reading the rest.
    """
    before = {name: store.read(name, schema) for name, schema in SHOP_SCHEMAS.items()}
    after = integrity.cascade_delete(before, region_id)
    changed = ("shop_regions", "shop_countries", "shop_customers", "shop_order_details")
    gone = before["shop_customers"].join(after["shop_customers"], "CustomerID", "left_anti").select("CustomerID")
    lines = before["shop_order_details"].join(gone, "CustomerID", "left_semi").select(*ORDER_DETAILS.names)
    removed = store.stage({"removed_order_details": lines})
    store.publish(replaced=store.stage({name: after[name] for name in changed}, SHOP_SCHEMAS),
                  removed={"shop_order_details": list(removed.values())})


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register each frame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


# Default statement of sql_over_tables: revenue per category over the store.
DEFAULT_STORE_SQL = """
SELECT g.ProductCategory, count(*) AS Lines,
       CAST(round(sum(p.ProductUnitPrice * l.QuantityOrdered), 2) AS DOUBLE) AS Total
FROM (SELECT DISTINCT * FROM shop_order_details) l
JOIN shop_products p ON l.ProductID = p.ProductID
JOIN shop_categories g ON p.ProductCategoryID = g.ProductCategoryID
GROUP BY g.ProductCategory
ORDER BY Total DESC, g.ProductCategory
"""


def sql_over_tables(spark: SparkSession, store: ShopStore, statement: str,
                    args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the stored tables, registered under their names.

    Parameters are bound with named markers (``:name``), never spliced into
    the text.
    """
    register_tables(spark, store.tables())
    return spark.sql(statement, args=args or None)


ASSIGN_ORDERED_IDS_SQL = """
SELECT OrderID, CAST(row_number() OVER (ORDER BY OrderDate, OrderID) AS BIGINT) AS Seq
FROM (SELECT DISTINCT OrderID, OrderDate FROM shop_order_details) ORDER BY Seq
"""

CLEAN_ORDER_DETAILS_SQL = """
SELECT DISTINCT l.* FROM shop_order_details l
WHERE l.QuantityOrdered IS NOT NULL
  AND l.CustomerID IN (SELECT CustomerID FROM shop_customers)
  AND l.ProductID IN (SELECT ProductID FROM shop_products)
ORDER BY l.OrderID
"""


def _not_null_sql() -> str:
    parts = []
    for table, schema in SHOP_SCHEMAS.items():
        key = schema.fields[0].name
        for field in schema.fields:
            parts.append(
                f"SELECT DISTINCT '{table}' AS TableName, CAST({key} AS BIGINT) AS KeyValue, "
                f"'{field.name}' AS ColumnName FROM {table} WHERE {field.name} IS NULL")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY 1, 2, 3"


def _primary_key_sql() -> str:
    parts = []
    for table, schema in SHOP_SCHEMAS.items():
        key = schema.fields[0].name
        parts.append(f"SELECT '{table}' AS TableName, CAST({key} AS BIGINT) AS KeyValue, "
                     f"count(*) AS Rows FROM {table} GROUP BY {key} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY 1, 2"


def _foreign_key_sql() -> str:
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        key = SHOP_SCHEMAS[child].fields[0].name
        parts.append(
            f"SELECT DISTINCT '{child}' AS ChildTable, CAST({key} AS BIGINT) AS ChildKey, "
            f"'{column}' AS ColumnName, CAST({column} AS BIGINT) AS MissingID FROM {child} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY 1, 2, 3"


def _summary_sql() -> str:
    parts = []
    for table, schema in SHOP_SCHEMAS.items():
        key = schema.fields[0].name
        any_null = " OR ".join(f"{f.name} IS NULL" for f in schema.fields)
        parts.append(f"SELECT '{table}' AS TableName, 'not_null' AS CheckName, "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table} WHERE {any_null}))"
                     f" AS Violations")
        parts.append(f"SELECT '{table}', 'primary_key', (SELECT count(*) FROM (SELECT {key} "
                     f"FROM {table} GROUP BY {key} HAVING count(*) > 1))")
    edges: dict[str, list] = {}
    for child, column, parent, parent_key in FOREIGN_KEYS:
        edges.setdefault(child, []).append(
            f"({column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL))")
    for child, conds in edges.items():
        parts.append(f"SELECT '{child}', 'foreign_key', (SELECT count(*) FROM (SELECT DISTINCT * "
                     f"FROM {child} WHERE {' OR '.join(conds)}))")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY 1, 2"


# Reference statements of the integrity checks, generated from the fixed
# schemas and the key graph so they always cover every column and edge.
CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()
STORE_INTEGRITY_SUMMARY_SQL = _summary_sql()

CASCADE_DELETE_SQL = """
WITH rc AS (SELECT CountryID FROM shop_countries WHERE RegionID = 1),
cu AS (SELECT CustomerID FROM shop_customers WHERE CountryID IN (SELECT CountryID FROM rc))
SELECT 'shop_regions' AS TableName, count(*) FILTER (WHERE RegionID IS DISTINCT FROM 1) AS Remaining,
       count(*) FILTER (WHERE RegionID = 1) AS Removed FROM shop_regions
UNION ALL SELECT 'shop_countries', count(*) FILTER (WHERE RegionID IS DISTINCT FROM 1),
       count(*) FILTER (WHERE RegionID = 1) FROM shop_countries
UNION ALL SELECT 'shop_customers',
       count(*) FILTER (WHERE CountryID IS NULL OR CountryID NOT IN (SELECT CountryID FROM rc)),
       count(*) FILTER (WHERE CountryID IN (SELECT CountryID FROM rc)) FROM shop_customers
UNION ALL SELECT 'shop_categories', count(*), 0 FROM shop_categories
UNION ALL SELECT 'shop_products', count(*), 0 FROM shop_products
UNION ALL SELECT 'shop_order_details',
       count(*) FILTER (WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM cu)),
       count(*) FILTER (WHERE CustomerID IN (SELECT CustomerID FROM cu)) FROM shop_order_details
ORDER BY 1
"""

REPLACE_TABLE_SQL = "SELECT * FROM shop_customers ORDER BY CustomerID"

APPEND_ROWS_SQL = """
SELECT * FROM (SELECT * FROM shop_order_details UNION ALL SELECT * FROM shop_order_details)
ORDER BY OrderID, CustomerID, ProductID, OrderDate, QuantityOrdered
"""

SQL_OVER_TABLES_SQL = DEFAULT_STORE_SQL
