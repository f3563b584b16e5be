"""Versioned tables: replaces and appends are all-or-nothing and schemas are enforced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import new_store
from ledgerline.schema import CUSTOMERS, ORDER_DETAILS
from ledgerline.sources.tablestore import append_rows, replace_table


def customers(spark, n, offset=0):
    return spark.createDataFrame(
        [(i + offset, f"F{i}", f"L{i}", None if i % 3 else " x ", "C", 1) for i in range(n)],
        CUSTOMERS)


def test_replace_keeps_only_new_rows_and_values(spark):
    store = new_store(spark)
    first = replace_table(store, "customers", customers(spark, 5), CUSTOMERS)
    assert sorted(first.collect()) == sorted(customers(spark, 5).collect())
    second = replace_table(store, "customers", customers(spark, 3, offset=100), CUSTOMERS)
    assert sorted(r[0] for r in second.collect()) == [100, 101, 102]
    assert second.schema == CUSTOMERS


def test_frame_that_does_not_fit_is_refused_and_old_table_stays(spark):
    store = new_store(spark)
    replace_table(store, "customers", customers(spark, 4), CUSTOMERS)
    wrong = customers(spark, 2).drop("City")
    with pytest.raises(Exception):
        replace_table(store, "customers", wrong, CUSTOMERS)
    assert store.read("customers", CUSTOMERS).count() == 4


def test_append_doubles_every_row_nulls_included(spark):
    store = new_store(spark)
    rows = spark.createDataFrame([(1, 1, 1, None, None), (1, 1, 1, None, None), (2, 3, 4, None, 5)],
                                 ORDER_DETAILS)
    replace_table(store, "details", rows, ORDER_DETAILS)
    after = append_rows(store, "details", rows, ORDER_DETAILS)
    counts = {tuple(r[:-1]): r[-1] for r in after.groupBy(*after.columns).count().collect()}
    assert counts == {(1, 1, 1, None, None): 4, (2, 3, 4, None, 5): 2}


def test_staged_tables_are_invisible_until_published_together(spark):
    store = new_store(spark)
    store.commit(replace={"a": customers(spark, 2), "b": customers(spark, 2)})
    staged = store.stage({"a": customers(spark, 7), "b": customers(spark, 7)})
    assert store.read("a").count() == 2 and store.read("b").count() == 2
    store.publish(replaced=staged)
    assert store.read("a").count() == 7 and store.read("b").count() == 7
    assert store.read("a", version=1).count() == 2
    assert store.read("a").where(F.col("CustomerID") == 6).count() == 1
