"""Erasing a person: nothing about them is left, and no sales figure moves.  All people here are made up."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import normalize, reports
from ledgerline.plans.common import default_customer_name
from ledgerline.plans.erasure import erase_customer
from ledgerline.schema import SHOP_SCHEMAS
from ledgerline.sources.store import ShopStore
from ledgerline.sources.tablestore import TableStore

FIGURES = (reports.sales_by_region, reports.sales_by_country, reports.quarterly_customer_sales,
           reports.top_customers_per_quarter, reports.monthly_sales_rank)


def figures(tables) -> list:
    shop = ShopStore.from_tables(tables)
    return [report(shop).collect() for report in FIGURES]


def stored(store: TableStore) -> dict:
    return {name: store.read(name, schema) for name, schema in SHOP_SCHEMAS.items()}


def test_erasing_from_the_odd_tables_keeps_their_figures(spark, data_dir, tmp_path):
    shop = ShopStore.from_folder(spark, f"{data_dir}/odd")
    name = default_customer_name(shop)
    assert jobs.erase_customer(spark, f"{data_dir}/odd", output=str(tmp_path)).count() > 0
    store = TableStore(spark, str(tmp_path))
    assert figures(stored(store)) == figures(shop.tables())
    assert store.read("export_lines").where(f"Name = '{name}'").isEmpty()
