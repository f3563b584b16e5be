"""DuckDB views of the test tables, and rows in a form that compares."""

from __future__ import annotations

import duckdb

SHOP_AND_EXPORT = (
    "shop_regions", "shop_countries", "shop_customers", "shop_categories", "shop_products",
    "shop_order_details", "export_lines", "export_landings", "address_reviews",
)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in SHOP_AND_EXPORT:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def normalize_value(value):
    if isinstance(value, float):
        return round(value, 6)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(rows) -> list[tuple]:
    return [tuple(normalize_value(v) for v in row) for row in rows]
