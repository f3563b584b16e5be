"""Merging an export into a stored database: natural-key matching, new IDs, idempotence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from threading import Barrier

from pyspark.sql import functions as F

from helpers import HANDMADE, export_frame, new_store, store_frames
from ledgerline.plans import merge


def seeded(spark):
    # Made-up stored rows: Liam already exists with the same address; Bo exists
    # with a null City, which must not match the export's Bo.
    store = store_frames(
        spark,
        shop_regions=[(5, "North")],
        shop_countries=[(7, "Ireland", 5), (8, "Sweden", 5)],
        shop_customers=[(20, "Liam", "O'Neil", "2 Quay St", "Cork", 7),
                        (21, "Bo", "Lund", "Gata 3", None, 8)],
        shop_categories=[(3, "Spreads", "Sweet")],
        shop_products=[(9, "Jam", Decimal("1.10"), 3)],
        shop_order_details=[(100, 20, 9, dt.date(2019, 1, 1), 1)],
    )
    out = new_store(spark)
    merge.ensure_tables(out, seed=store.tables())
    return out


def read(out, name):
    return {tuple(r) for r in out.read(name).collect()}


def test_merge_matches_by_natural_key_and_adds_above_the_maximum(spark):
    out = seeded(spark)
    added = merge.merge_lines(export_frame(spark, HANDMADE), out).collect()
    regions = read(out, "shop_regions")
    assert (5, "North") in regions and (6, "South") in regions and len(regions) == 2
    products = {r[1]: (r[0], r[2]) for r in read(out, "shop_products")}
    assert products["Jam"] == (9, Decimal("1.10"))
    assert min(products[p][0] for p in ("Oil", "Tea")) > 9
    customers = {(r[1], r[2], r[4]): r[0] for r in read(out, "shop_customers")}
    assert customers[("Liam", "O'Neil", "Cork")] == 20
    assert customers[("Bo", "Lund", None)] == 21
    new_bo = customers[("Bo", "Lund", "Malmo")]
    assert new_bo > 21
    assert len(added) == 8
    assert min(r["OrderID"] for r in added) == 101
    assert {r["OrderID"] for r in added} == set(range(101, 109))
    bo_lines = [r for r in added if r["line_no"] == 4]
    assert {r["CustomerID"] for r in bo_lines} == {new_bo}
    assert (100, 20, 9, dt.date(2019, 1, 1), 1) in read(out, "shop_order_details")


def test_added_lines_come_back_without_joining_their_tables(spark):
    added = merge.merge_lines(export_frame(spark, HANDMADE), seeded(spark))
    assert "Join" not in added._jdf.queryExecution().toString()
    assert added.columns == ["batch_id", "line_no", "Position", "OrderID", "CustomerID", "ProductID",
                             "OrderDate", "QuantityOrdered"]


def test_second_merge_adds_nothing(spark):
    out = seeded(spark)
    export = export_frame(spark, HANDMADE)
    merge.merge_lines(export, out)
    before = {name: out.read(name).count() for name in out.tables()}
    again = merge.merge_lines(export.unionByName(export), out)
    assert again.count() == 0
    assert {name: out.read(name).count() for name in out.tables()} == before


def test_batch_by_batch_load_resumes_after_a_stop(spark):
    batches = [export_frame(spark, [line], batch_id=b + 1) for b, line in enumerate(HANDMADE)]
    export = batches[0]
    for frame in batches[1:]:
        export = export.unionByName(frame)
    out = new_store(spark)
    assert merge.load_in_batches(export, out, batches_per_commit=1, max_commits=2) == 2
    assert merge.loaded_order_lines(out).select("batch_id").distinct().count() == 2
    assert merge.load_in_batches(export, out, batches_per_commit=1) == 2
    loaded = merge.loaded_order_lines(out)
    assert loaded.count() == 8
    assert loaded.where(F.col("Name") == "Bo Lund").count() == 2
    order_ids = [r["OrderID"] for r in out.read("shop_order_details").collect()]
    assert sorted(order_ids) == list(range(1, 9))


def batch(number: int, *lines):
    return [dict(line, batch_id=number, line_no=k) for k, line in enumerate(lines, 1)]


def test_batches_load_however_late_they_land_and_malformed_ones_end(spark):
    out = new_store(spark)
    broken = dict(HANDMADE[2], Name="Liam")  # a one-word name, broken on purpose
    first = [*batch(1, HANDMADE[0]), *batch(3, HANDMADE[2])]
    merge.load_in_batches(export_frame(spark, first), out)
    everything = export_frame(spark, [*first, *batch(2, HANDMADE[1]), *batch(4, broken)])
    assert merge.load_in_batches(everything, out, batches_per_commit=1, max_commits=5) == 2
    assert merge.load_in_batches(everything, out, max_commits=5) == 0
    assert {r["batch_id"] for r in merge.loaded_order_lines(out).collect()} == {1, 2, 3}
    merge.merge_lines(everything, out)
    assert out.read(merge.QUARANTINE).count() == 1


def test_a_long_backlog_loads_in_few_commits(spark, monkeypatch):
    monkeypatch.setattr(merge, "FIRST_COMMIT", 1)
    out = new_store(spark)
    everything = export_frame(spark, [line for number in range(1, 8) for line in batch(number, HANDMADE[0])])
    assert merge.load_in_batches(everything, out, max_commits=3) == 3  # 1, 1 and 2 batches
    assert {r["batch_id"] for r in merge.loaded_order_lines(out).collect()} == {1, 2, 3, 4}
    assert merge.load_in_batches(everything, out) == 3  # 1, 1 and the last
    assert {r["batch_id"] for r in merge.loaded_order_lines(out).collect()} == set(range(1, 8))


def test_new_products_and_line_numbers_are_worked_out_at_the_same_time(spark, monkeypatch):
    both = Barrier(2, timeout=60)
    for name in ("product_positions", "ordered_offsets"):
        def met(*given, step=getattr(merge, name)):
            both.wait()
            return step(*given)
        monkeypatch.setattr(merge, name, met)
    assert merge.merge_lines(export_frame(spark, HANDMADE), new_store(spark)).count() == 8
