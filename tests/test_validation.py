"""Malformed export lines are set aside with the first reason that applies."""

from __future__ import annotations

from helpers import HANDMADE, export_frame
from ledgerline.operators.validate import rejected_lines
from ledgerline.plans.normalize import valid_export_lines

GOOD = HANDMADE[2]

# Each case is made up for the test: one defect in an otherwise good line.
CASES = [
    (dict(GOOD, OrderDate=None), "short_line"),
    (dict(GOOD, Name="Cher"), "bad_name"),
    (dict(GOOD, Name="Liam  O'Neil"), "bad_name"),
    (dict(GOOD, Name="Liam O'Neil "), "bad_name"),
    (dict(GOOD, QuantityOrderded="x"), "bad_quantity"),
    (dict(GOOD, QuantityOrderded="3.0"), "bad_quantity"),
    (dict(GOOD, QuantityOrderded=""), "bad_quantity"),
    (dict(GOOD, OrderDate="20230230"), "bad_date"),
    (dict(GOOD, OrderDate="2023814"), "bad_date"),
    (dict(GOOD, OrderDate="2023-08-14"), "bad_date"),
    (dict(GOOD, ProductUnitPrice="1.005"), "bad_price"),
    (dict(GOOD, ProductUnitPrice="n/a"), "bad_price"),
    (dict(GOOD, ProductUnitPrice=""), "bad_price"),
    (dict(GOOD, QuantityOrderded="x", ProductUnitPrice="n/a"), "bad_quantity"),
]


def test_each_defect_gets_its_reason(spark):
    lines = [case for case, _ in CASES] + [GOOD, dict(GOOD, ProductUnitPrice="12.5")]
    got = {r["line_no"]: r["Reason"] for r in rejected_lines(export_frame(spark, lines)).collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(CASES)}


def test_copies_count_once_and_unequal_lists_are_valid(spark):
    uneven = dict(GOOD, ProductName="Jam;Tea", QuantityOrderded="2")
    frame = export_frame(spark, [GOOD, uneven])
    doubled = frame.unionByName(frame)
    assert valid_export_lines(doubled).count() == 2
