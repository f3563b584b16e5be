"""Caller SQL over the stored tables, with parameters bound rather than spliced."""

from __future__ import annotations

from helpers import store_frames
from ledgerline.plans.store_jobs import sql_over_tables


def test_named_parameter_with_an_apostrophe(spark):
    # Made-up customers; one name holds an apostrophe that would break spliced SQL.
    store = store_frames(spark, shop_customers=[
        (1, "Liam", "O'Neil", "2 Quay St", "Cork", 1), (2, "Bo", "Lund", None, None, 2)])
    rows = sql_over_tables(
        spark, store,
        "SELECT CustomerID FROM shop_customers WHERE LastName = :last ORDER BY CustomerID",
        {"last": "O'Neil"}).collect()
    assert [r["CustomerID"] for r in rows] == [1]


def test_tables_are_registered_under_their_names(spark):
    store = store_frames(spark, shop_regions=[(1, "North"), (2, "South")])
    rows = sql_over_tables(spark, store, "SELECT count(*) AS n FROM shop_regions").collect()
    assert rows[0]["n"] == 2
