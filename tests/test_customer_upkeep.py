"""Misspelled names, incremental totals and quiet customers, on made-up customers and orders."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from helpers import export_frame, new_store, store_frames

from ledgerline import jobs
from ledgerline.plans.customer_totals import refresh_customer_totals
from ledgerline.plans.misspelled import misspelled_customers, similar_texts
from ledgerline.plans.store_jobs import delete_region
from ledgerline.schema import EXPORT_LINES, ORDER_DETAILS
from ledgerline.sources.tablestore import compact_tables
from ledgerline.streaming.export_stream import read_landed_export
from ledgerline.streaming.quiet_customers import stream_quiet_customers


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def close_pairs(names: list[str]) -> set[tuple[str, str, int]]:
    names = sorted(set(names))
    return {(a, b, edits) for i, a in enumerate(names) for b in names[i + 1:]
            if abs(len(a) - len(b)) <= 2 and (edits := edits_between(a.lower(), b.lower())) <= 2}


def test_no_close_pair_of_texts_is_missed(spark):
    pick = random.Random(5)
    names = ["a b", "b c", "é f", "A B", "x y", "ab cd", "ba dc", "Ana Sousa", "Ana Souza", "ana sousa", "Aan Sousa",
             "Ana  Sousa", "Anna Suosa", "aaaa aaaa", "aaaaa aaa", "aaa aaa", "Zoë O'Neil", "Zoe ONeil", "😀 x", "y x"]
    for _ in range(250):
        name = "".join(pick.choice("ab é") for _ in range(pick.randrange(1, 12)))
        names += [name, name[:2] + pick.choice("abc") + name[3:]]
    frame = spark.createDataFrame([(name,) for name in [*names, None]], "Name string")
    assert {tuple(row) for row in similar_texts(frame, "Name").collect()} == close_pairs(names)


def test_misspelled_customers_of_the_smallest_tables_match_a_full_comparison(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    stored = {r["CustomerID"]: f"{r['FirstName']} {r['LastName']}"
              for r in spark.read.parquet(f"{folder}/shop_customers.parquet").collect()}
    close = {(a, b): edits for a, b, edits in close_pairs(list(stored.values()))}
    expected = {(i, j, close[pair]) for i, a in stored.items() for j, b in stored.items()
                if i < j and (pair := tuple(sorted((a, b)))) in close}
    found = jobs.misspelled_customers(spark, folder).collect()
    assert {(r["CustomerID"], r["OtherCustomerID"], r["Edits"]) for r in found} == expected
    assert all((r["Name"], r["OtherName"]) == (stored[r["CustomerID"]], stored[r["OtherCustomerID"]]) for r in found)


def test_misspelled_customers_compare_known_addresses(spark):
    store = store_frames(spark, shop_customers=[
        (9, "Ana", "Sousa", "Rua 1", "Porto", 1), (3, "Ana", "Souza", "Rua 1", "Porto", 1),
        (5, "Ana", "Sousa", None, "Porto", 1), (7, "Bo", "Lund", "Gata 3", "Malmo", 2)])
    assert [tuple(r) for r in misspelled_customers(store).collect()] == [
        (3, 5, "Ana Souza", "Ana Sousa", 1, False), (3, 9, "Ana Souza", "Ana Sousa", 1, True)]


MAY, JUNE = dt.date(2021, 5, 1), dt.date(2021, 6, 1)
ORDERS = [(1, 1, 1, dt.date(2021, 5, 3), 2), (2, 1, 1, dt.date(2021, 5, 9), None), (3, 2, 1, dt.date(2021, 6, 1), None)]


@pytest.fixture()
def growing(spark):
    store = new_store(spark)
    store.commit(replace=store_frames(
        spark, shop_regions=[(1, "North"), (2, "South")], shop_countries=[(1, "Sweden", 1), (2, "Spain", 2)],
        shop_customers=[(1, "Bo", "Lund", "G", "M", 1), (2, "Ana", "Sousa", "R", "V", 2)],
        shop_products=[(1, "Tea", Decimal("2.50"), 1)], shop_order_details=ORDERS).tables())
    return store


def add(store, *rows) -> None:
    store.commit(append={"shop_order_details": store.spark.createDataFrame(list(rows), ORDER_DETAILS)})


def test_totals_follow_the_store_and_read_only_changes(spark, growing):
    totals = new_store(spark)

    def refreshed() -> list[tuple]:
        return [tuple(r) for r in refresh_customer_totals(growing, totals).collect()]

    first = [(1, MAY, 2, 2, Decimal("5.00")), (2, JUNE, 1, None, None)]
    assert refreshed() == first
    version = totals.latest_version()
    assert refreshed() == first and totals.latest_version() == version
    add(growing, *ORDERS)  # an append that ran twice
    compact_tables(growing)
    assert refreshed() == first
    add(growing, (4, 1, 1, dt.date(2021, 6, 30), 4), (5, 1, 99, dt.date(2021, 6, 30), 4))
    assert growing.changes("shop_order_details", growing.latest_version() - 1)[0].removed == []
    assert refreshed() == [first[0], (1, JUNE, 1, 4, Decimal("10.00")), first[1]]
    delete_region(growing, 1)
    assert refreshed() == [first[1]]
    growing.commit(replace={"shop_products": spark.createDataFrame(
        [(1, "Tea", Decimal("3.00"), 1)], growing.read("shop_products").schema)})
    add(growing, (6, 2, 1, dt.date(2021, 6, 2), 1))
    assert refreshed() == [(2, JUNE, 2, 1, Decimal("3.00"))]


def test_a_refresh_that_stopped_halfway_counts_no_line_twice(spark, growing):
    totals = new_store(spark)
    refresh_customer_totals(growing, totals)
    before = totals.read("included_versions").collect()
    add(growing, (4, 1, 1, dt.date(2021, 6, 30), 4))
    expected = refresh_customer_totals(growing, totals).collect()
    totals.commit(replace={"included_versions": spark.createDataFrame(before)})  # as if it stopped before this commit
    assert refresh_customer_totals(growing, totals).collect() == expected


def test_quiet_customers_are_reported_while_silent_and_only_once(spark, tmp_path):
    line = dict(Address="a", City="c", Country="Spain", Region="South", ProductName="Tea;Jam", ProductCategory="D;S",
                ProductCategoryDescription="x;y", ProductUnitPrice="2.50;1.25", QuantityOrderded="2;1",
                OrderDate="20200101;20200102")
    start = dt.datetime(2020, 1, 1, 12)
    landing = str(tmp_path / "landing")

    def run(batch: int, day: int, *names: str) -> list[tuple]:
        rows = [{**line, "Name": name} for name in names]
        export_frame(spark, rows, batch, start + dt.timedelta(days=day)).coalesce(1).write.mode("append").parquet(landing)
        found = stream_quiet_customers(read_landed_export(spark, landing, schema=EXPORT_LINES),
                                       str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return [(r["Name"], (r["LastReceivedAt"] - start).days, r["Lines"], r["QuotedTotal"]) for r in found.collect()]

    assert run(1, 0, "Ana Sousa", "Bo Lund", "Bo Lund") == []
    assert run(2, 180, "Bo Lund") == []  # exactly 180 days are not yet too long
    assert run(3, 181, "malformed") == [("Ana Sousa", 0, 1, Decimal("6.25"))]
    assert run(4, 200, "Ana Sousa") == [("Ana Sousa", 0, 1, Decimal("6.25"))]
    assert run(5, 500, "Ana Sousa") == [
        ("Ana Sousa", 0, 1, Decimal("6.25")), ("Ana Sousa", 200, 2, Decimal("12.50")), ("Bo Lund", 180, 3, Decimal("18.75"))]
    run(6, 450, "Bo Lund")  # a line that arrived earlier but comes later still counts
    assert run(7, 700, "malformed") == [
        ("Ana Sousa", 0, 1, Decimal("6.25")), ("Ana Sousa", 200, 2, Decimal("12.50")), ("Ana Sousa", 500, 3, Decimal("18.75")),
        ("Bo Lund", 180, 3, Decimal("18.75")), ("Bo Lund", 450, 4, Decimal("25.00"))]
