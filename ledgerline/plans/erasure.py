"""Erase a person's name and addresses from every stored table, leaving all sales figures as they are.

The name becomes a random pseudonym, the same in all tables, so order lines stay
with their customer, and loading the altered export anew gives the same figures.
Orders of namesakes go to the last of them by address.  Addresses therefore
become numbers in the order of the addresses, as many as there were.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import full_name
from ledgerline.operators.ordering import assign_ordered_ids
from ledgerline.operators.validate import rejection_reason
from ledgerline.schema import EXPORT_FIELDS
from ledgerline.session import checkpointed
from ledgerline.sources.tablestore import TableStore

_PLACE = ("Address", "City")


def _names(columns: list[str]) -> Column | None:
    """The full name in a table with these columns; None if it names no customers."""
    if {"FirstName", "LastName"} <= set(columns):
        return full_name()
    return F.col("Name") if "Name" in columns else None


def _is_person(columns: list[str], name: str) -> Column:
    """Whether a row is about ``name``; malformed export lines may have its white space wrong, or none."""
    found = _names(columns)
    same = found == F.lit(name)
    if set(EXPORT_FIELDS) <= set(columns):
        bare = F.regexp_replace(found, r"(?U)\s", "")
        same = same | ((bare == F.lit("".join(name.split()))) & rejection_reason().isNotNull())
    return F.coalesce(same, F.lit(False))


def _erased(rows: DataFrame, places: DataFrame, name: str, first: str, last: str) -> DataFrame:
    """The person's rows under the pseudonym, each address as its number; nulls and malformed names stay so."""
    numbered = rows.alias("r").join(
        places.alias("p"), reduce(Column.__and__, (F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in _PLACE)), "left")
    new = {"Name": F.when(F.col("Name") == F.lit(name), f"{first} {last}").otherwise(first + last) if "Name" in rows.columns
           else None, "FirstName": F.lit(first), "LastName": F.lit(last),
           "Address": F.when(F.col("r.Address").isNotNull(), F.format_string("Address %012d", F.col("p.Number"))),
           "City": F.when(F.col("r.City").isNotNull(), F.lit("Erased"))}
    return numbered.select(*[new.get(c, F.col(f"r.`{c}`")).alias(c) for c in rows.columns])


def erase_customer(store: TableStore, name: str | None) -> DataFrame:
    """Erase ``name`` from all tables of ``store`` that name customers, in one new version.

    Such tables hold Name, or FirstName and LastName, with Address and City.
    Only data folders with rows of the person are written anew.  Earlier versions
    still list the old ones: the result names them, one row each with its table
    and the number of rows erased, for whoever may delete them.  A name that no
    row holds gives no row and changes nothing.
    """
    spark, manifest = store.spark, store.manifest()
    parts = {}
    for table, folders in manifest.items():
        columns = store.read(table).columns
        if name is not None and _names(columns) is not None and set(_PLACE) <= set(columns):
            parts.update({(table, folder): store.read_staged(folder) for folder in folders})
    found = [part.where(_is_person(part.columns, name)).select(
        F.lit(table).alias("TableName"), F.lit(folder).alias("Folder"), *_PLACE) for (table, folder), part in parts.items()]
    empty = spark.createDataFrame([], "TableName string, Folder string, Address string, City string")
    theirs = checkpointed(reduce(DataFrame.unionByName, found, empty).groupBy("TableName", "Folder", *_PLACE).count())
    erased = theirs.groupBy("TableName", "Folder").agg(F.sum("count").alias("RowsErased")).orderBy("TableName", "Folder")
    touched = [(row["TableName"], row["Folder"]) for row in erased.select("TableName", "Folder").collect()]
    if touched:
        places = assign_ordered_ids(theirs.select(*_PLACE).distinct(), [F.col(c) for c in _PLACE], "Number")
        first, last = "Erased", uuid.uuid4().hex
        for table, folder in touched:
            part = parts[table, folder]
            person = _is_person(part.columns, name)
            written = store.stage({table: part.where(~person).unionByName(
                _erased(part.where(person), places, name, first, last))})[table]
            manifest[table] = [written if path == folder else path for path in manifest[table]]
        changed = {table for table, _ in touched}
        store.publish(replaced={table: manifest[table] for table in changed})
    return erased
