"""Small builders for made-up inputs used across the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from ledgerline.schema import EXPORT_FIELDS, EXPORT_LINES, SHOP_SCHEMAS
from ledgerline.sources.store import ShopStore
from ledgerline.sources.tablestore import TableStore

ARRIVAL = dt.datetime(2021, 2, 1, 12, 0, 0)


def export_frame(spark, lines, batch_id: int = 1, received_at=ARRIVAL):
    """An export_lines frame from dicts keyed by export field (missing fields are null)."""
    rows = []
    for line_no, line in enumerate(lines, start=1):
        rows.append((line.get("batch_id", batch_id), line.get("line_no", line_no),
                     line.get("received_at", received_at),
                     *[line.get(field) for field in EXPORT_FIELDS]))
    return spark.createDataFrame(rows, EXPORT_LINES)


def store_frames(spark, **tables) -> ShopStore:
    """A ShopStore from lists of tuples per table (missing tables are empty)."""
    frames = {name: spark.createDataFrame(tables.get(name, []), schema)
              for name, schema in SHOP_SCHEMAS.items()}
    return ShopStore.from_tables(frames)


def new_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="ledgerline-store-"))


# Four made-up customers whose expected tables and reports are worked out by
# hand: a repeated item, a category first seen on a later line, a later
# price for a known product, an apostrophe, quotes in an address, a leap day.
HANDMADE = [
    dict(Name="Anabela Reis", Address='"Quinta" 4, Lote 2', City="Porto", Country="Portugal",
         Region="South", ProductName="Tea;Jam;Tea", ProductCategory="Drinks;Spreads;Drinks",
         ProductCategoryDescription="Hot, cold;Sweet;Hot, cold",
         ProductUnitPrice="2.50;1.25;2.50", QuantityOrderded="1;2;1",
         OrderDate="20200331;20200101;20200331"),
    dict(Name="Ana de Sousa", Address="Calle 1", City="Vigo", Country="Spain", Region="South",
         ProductName="Oil;Tea", ProductCategory="Pantry;Drinks",
         ProductCategoryDescription="Staples;Hot, cold", ProductUnitPrice="5.90;9.99",
         QuantityOrderded="1;1", OrderDate="20201231;20210101"),
    dict(Name="Liam O'Neil", Address="2 Quay St", City="Cork", Country="Ireland", Region="North",
         ProductName="Jam", ProductCategory="Spreads", ProductCategoryDescription="Sweet",
         ProductUnitPrice="1.25", QuantityOrderded="2", OrderDate="20200401"),
    dict(Name="Bo Lund", Address="Gata 3", City="Malmo", Country="Sweden", Region="North",
         ProductName="Tea;Jam", ProductCategory="Drinks;Spreads",
         ProductCategoryDescription="Hot, cold;Sweet", ProductUnitPrice="2.50;1.25",
         QuantityOrderded="2;4", OrderDate="20200229;20200229"),
]
