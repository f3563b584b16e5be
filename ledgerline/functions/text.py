"""Text helpers for the export's packed lists and person names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Items of the packed lists are separated by this literal character.
LIST_SEPARATOR = ";"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_items(text: Column | str) -> Column:
    """Split a packed list at every ';', keeping empty items (limit -1)."""
    return F.split(_col(text), LIST_SEPARATOR, -1)


def full_name(first: Column | str = "FirstName", last: Column | str = "LastName") -> Column:
    """FirstName + ' ' + LastName, the natural key that orders are matched on."""
    return F.concat(_col(first), F.lit(" "), _col(last))
