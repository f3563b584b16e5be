"""Taking a batch back from a loaded store, and what a reload would change."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import  store_frames
from ledgerline.plans.reload_audit import reload_diff


def test_equal_rows_pair_in_id_order(spark):
    day = dt.date(2020, 2, 29)
    old = store_frames(spark, shop_order_details=[(1, 7, 7, day, 2), (2, 7, 7, day, 2), (3, 7, 7, day, None)])
    new = store_frames(spark, shop_order_details=[(2, 7, 7, day, 2), (5, 7, 7, day, 2), (6, 7, 7, day, 2)])
    assert reload_diff(old, old).isEmpty()
    assert sorted(map(tuple, reload_diff(old, new).collect()), key=str) == [
        ("shop_order_details", "added", None, 6), ("shop_order_details", "removed", 3, None),
        ("shop_order_details", "renumbered", 1, 5)]
