"""Customers whose names differ by a slip or two of writing.

Comparing all names with each other would grow with their square.  Names within
``edits`` single-character changes share most of their two-letter pieces, so they
share at least one of the few rarest ones of each.  Names meet only there, and
only those that do are compared letter by letter.  Rare pieces keep common
surnames from meeting in one place.  No pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import full_name
from ledgerline.session import checkpointed
from ledgerline.sources.store import ShopStore


def _pieces(text: Column) -> Column:
    """Neighbouring letters of a padded text, the k-th use of a piece apart from the others."""
    padded = F.concat(F.lit("\x01"), text, F.lit("\x01"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda at: F.substring(padded, at, F.lit(2)))
    return F.transform(pairs, lambda piece, at: F.struct(
        piece.alias("piece"),
        F.size(F.filter(F.slice(pairs, F.lit(1), at), lambda earlier: earlier == piece)).alias("use")))


def similar_texts(texts: DataFrame, column: str, edits: int = 2) -> DataFrame:
    """(one, other, edits) of all pairs of distinct texts, ``one`` < ``other``, compared in lower case.

    ``edits`` is the number of single code points inserted, deleted or replaced.
    """
    names = texts.select(F.col(column).alias("name")).where(F.col(column).isNotNull()).distinct() \
        .withColumn("low", F.lower("name"))
    pieces = checkpointed(names.select("name", "low", F.explode(_pieces(F.col("low"))).alias("piece")))
    rarity = pieces.groupBy("piece").agg(F.count("*").alias("uses"))
    # An edit touches two pieces, so of the rarest 2 * edits + 1 one is left in both names.
    rarest = Window.partitionBy("name").orderBy("uses", "piece")
    keys = pieces.join(rarity, "piece").withColumn("rank", F.row_number().over(rarest)) \
        .where(F.col("rank") <= 2 * edits + 1).select("name", "low", "piece")
    # So short that edits can touch every piece: these few meet under a piece of their own.
    short = names.where(F.length("low") <= 3 * edits).select(
        "name", "low", F.struct(F.lit("").alias("piece"), F.lit(0).alias("use")).alias("piece"))
    met = checkpointed(keys.unionByName(short).withColumn("size", F.length("low")))
    other = met.select("piece", F.col("name").alias("other"), F.col("low").alias("other_low"),
                       F.col("size").alias("other_size"))
    distance = F.levenshtein("low", "other_low", edits)
    return met.join(other, "piece").where(
        (F.col("name") < F.col("other")) & (F.abs(F.col("size") - F.col("other_size")) <= edits) & (distance >= 0)
    ).select(F.col("name").alias("one"), "other", distance.cast("bigint").alias("edits")).distinct()


def misspelled_customers(store: ShopStore, edits: int = 2) -> DataFrame:
    """Pairs of customers whose full names differ, but by at most ``edits`` single characters.

    SameAddress tells whether address, city and country are equal and known.
    """
    customers = store.customers.select("CustomerID", full_name().alias("Name"), "Address", "City", "CountryID")
    pairs = similar_texts(customers, "Name", edits)
    first = customers.select(*[F.col(name).alias(f"a_{name}") for name in customers.columns])
    second = customers.select(*[F.col(name).alias(f"b_{name}") for name in customers.columns])
    joined = pairs.join(first, F.col("one") == F.col("a_Name")).join(second, F.col("other") == F.col("b_Name"))
    in_order = F.col("a_CustomerID") < F.col("b_CustomerID")
    same = F.lit(True)
    for name in ("Address", "City", "CountryID"):
        same = same & (F.col(f"a_{name}") == F.col(f"b_{name}"))
    return joined.select(
        F.least("a_CustomerID", "b_CustomerID").alias("CustomerID"),
        F.greatest("a_CustomerID", "b_CustomerID").alias("OtherCustomerID"),
        F.when(in_order, F.col("a_Name")).otherwise(F.col("b_Name")).alias("Name"),
        F.when(in_order, F.col("b_Name")).otherwise(F.col("a_Name")).alias("OtherName"),
        F.col("edits").alias("Edits"), F.coalesce(same, F.lit(False)).alias("SameAddress"),
    ).orderBy("CustomerID", "OtherCustomerID")
