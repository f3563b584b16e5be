"""Reshaping the wide export: parallel packed lists to rows, names to parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import split_items

# Characters stripped from both ends of name parts (Unicode white space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def list_length(columns: Sequence[str]) -> Column:
    """Number of aligned positions: the length of the shortest of the given lists."""
    sizes = [F.size(split_items(c)) for c in columns]
    return sizes[0] if len(sizes) == 1 else F.least(*sizes)


def unnest_linked_lists(df: DataFrame, list_columns: Sequence[str],
                        cut_columns: Sequence[str] | None = None,
                        keep: Sequence[str] = (), position: str = "Position") -> DataFrame:
    """One row per aligned position of parallel ';'-separated lists.

    Every list in ``list_columns`` is split at each ';' (empty items kept) and
    the lists are zipped position by position up to the shortest of
    ``cut_columns`` (default: all of them); longer lists lose their tail.
    ``position`` is 1-based.  Items stay text.
    """
    cut_columns = list(cut_columns or list_columns)
    staged = df.select(
        *keep,
        *[split_items(c).alias(f"_items_{i}") for i, c in enumerate(list_columns)],
        list_length(cut_columns).alias("_n"),
    )
    zipped = F.arrays_zip(*[F.col(f"_items_{i}") for i in range(len(list_columns))])
    exploded = staged.select(
        *keep, F.posexplode(F.slice(zipped, 1, F.col("_n"))).alias("_pos", "_item"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias(position),
        *[F.col("_item").getField(f"_items_{i}").alias(c) for i, c in enumerate(list_columns)],
    )


def first_name(name: Column | str = "Name") -> Column:
    """Text before the first space, white space stripped at both ends."""
    name = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.substring_index(name, " ", 1), _EDGE_SPACE, "")


def last_name(name: Column | str = "Name") -> Column:
    """All text after the first space, white space stripped at both ends."""
    name = F.col(name) if isinstance(name, str) else name
    rest = F.substring(name, F.instr(name, " ") + 1, F.length(name))
    return F.regexp_replace(rest, _EDGE_SPACE, "")


def split_person_name(df: DataFrame, column: str = "Name") -> DataFrame:
    """Add FirstName and LastName split at the first space of ``column``."""
    return df.withColumn("FirstName", first_name(column)).withColumn("LastName", last_name(column))


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns``, compared exactly."""
    return df.select(*columns).distinct()
