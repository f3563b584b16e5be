"""Export line validation: find malformed lines and the first reason that applies.

Reasons, checked in this order:

* ``short_line``   any of the eleven export fields is null
* ``bad_name``     Name has no space, or a part around the first space is empty
                   or has white space at either end
* ``bad_quantity`` a QuantityOrderded item is not one or more ASCII digits
* ``bad_date``     an OrderDate item is not an eight-digit real ``yyyyMMdd`` date
* ``bad_price``    a ProductUnitPrice item is not digits with an optional point
                   and one or two decimals

Lists split at every ';' and an empty item is malformed.  Lists of unequal
length are not an error; the unnesting cuts them.  All tests are built-in
higher-order functions over the split arrays, so they run in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import parse_compact_date
from ledgerline.functions.text import split_items
from ledgerline.schema import EXPORT_FIELDS

# Whole-item patterns (\A and \z anchor the whole text, not a line).
QUANTITY_PATTERN = r"\A[0-9]+\z"
PRICE_PATTERN = r"\A[0-9]+(\.[0-9]{1,2})?\z"
_EDGE_SPACE = r"(?U)^\s|\s$"

REASONS = ("short_line", "bad_name", "bad_quantity", "bad_date", "bad_price")


def _any_item(column: str, is_bad) -> Column:
    return F.exists(split_items(column), is_bad)


def _bad_name(name: Column) -> Column:
    space = F.instr(name, " ")
    first = F.substring_index(name, " ", 1)
    rest = F.substring(name, space + 1, F.length(name))
    return (
        (space == 0) | (first == "") | (rest == "")
        | first.rlike(_EDGE_SPACE) | rest.rlike(_EDGE_SPACE)
    )


def rejection_reason(name_prefix: str = "") -> Column:
    """The first reason a line is malformed, or null for a well-formed line."""
    def c(field: str) -> Column:
        return F.col(name_prefix + field)

    short = F.lit(False)
    for field in EXPORT_FIELDS:
        short = short | c(field).isNull()
    return (
        F.when(short, F.lit("short_line"))
        .when(_bad_name(c("Name")), F.lit("bad_name"))
        .when(_any_item(name_prefix + "QuantityOrderded", lambda x: ~x.rlike(QUANTITY_PATTERN)),
              F.lit("bad_quantity"))
        .when(_any_item(name_prefix + "OrderDate", lambda x: parse_compact_date(x).isNull()),
              F.lit("bad_date"))
        .when(_any_item(name_prefix + "ProductUnitPrice", lambda x: ~x.rlike(PRICE_PATTERN)),
              F.lit("bad_price"))
    )


def with_reason(lines: DataFrame, column: str = "Reason") -> DataFrame:
    """Tag every line with its rejection reason (null when it is well formed)."""
    return lines.withColumn(column, rejection_reason())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines, whole and unchanged, with their Reason."""
    return with_reason(lines).where(F.col("Reason").isNotNull())


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The well-formed lines, unchanged."""
    return lines.where(rejection_reason().isNull())
