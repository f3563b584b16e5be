"""Basket analysis: co-occurrence counts of products bought together.

A basket is one (CustomerID, OrderDate); its items are distinct ProductIDs.
A basket holds at most the whole catalog, so gathering one basket's items
into an array is bounded by the catalog size, not by order volume.

Pairs and triples are counted inside each task with numpy over Arrow
batches (``mapInPandas``) and only the per-batch *counts* leave the task,
so the shuffle carries pre-aggregated rows and never one row per pair
occurrence.  Memory per task is bounded by flushing partial counts once a
buffer reaches ``_FLUSH`` codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLUSH = 4_000_000
_BLOCK = 256

PAIR_COUNTS = T.StructType([
    T.StructField("ProductA", T.LongType()), T.StructField("ProductB", T.LongType()),
    T.StructField("Baskets", T.LongType()),
])
TRIPLE_COUNTS = T.StructType([
    T.StructField("ProductA", T.LongType()), T.StructField("ProductB", T.LongType()),
    T.StructField("ProductC", T.LongType()), T.StructField("Baskets", T.LongType()),
])


def basket_items(lines: DataFrame, allowed: DataFrame | None = None) -> DataFrame:
    """(CustomerID, OrderDate, items): each basket's distinct ProductIDs, ascending.

    ``allowed`` (a frame with a ProductID column) keeps only those products,
    which is how rare items are pruned before any pair is formed.
    """
    items = lines.select("CustomerID", "OrderDate", "ProductID").distinct()
    if allowed is not None:
        items = items.join(allowed.select("ProductID"), "ProductID", "left_semi")
    return items.groupBy("CustomerID", "OrderDate").agg(
        F.array_sort(F.collect_list("ProductID")).alias("items"))


def _pairs_of_block(idx: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    k = len(idx)
    rows = np.arange(start, stop)
    lengths = k - 1 - rows
    total = int(lengths.sum())
    i_pos = np.repeat(rows, lengths)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    j_pos = i_pos + 1 + (np.arange(total) - first)
    return idx[i_pos], idx[j_pos]


def _pair_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        arrays = [np.asarray(a, dtype=np.int64) for a in pdf["items"] if a is not None]
        arrays = [a for a in arrays if len(a) >= 2]
        if not arrays:
            continue
        universe, inverse = np.unique(np.concatenate(arrays), return_inverse=True)
        n = np.int64(len(universe))
        pending: list[np.ndarray] = []
        size = 0
        pos = 0
        for a in arrays:
            idx = inverse[pos:pos + len(a)].astype(np.int64)
            pos += len(a)
            for start in range(0, len(idx) - 1, _BLOCK):
                left, right = _pairs_of_block(idx, start, min(start + _BLOCK, len(idx) - 1))
                codes = left * n + right
                pending.append(codes)
                size += len(codes)
                if size >= _FLUSH:
                    yield _decode_pairs(pending, universe, n)
                    pending, size = [], 0
        if pending:
            yield _decode_pairs(pending, universe, n)


def _decode_pairs(pending: list[np.ndarray], universe: np.ndarray, n: np.int64) -> pd.DataFrame:
    codes, counts = np.unique(np.concatenate(pending), return_counts=True)
    return pd.DataFrame({"ProductA": universe[codes // n], "ProductB": universe[codes % n],
                         "Baskets": counts.astype(np.int64)})


def count_pairs(baskets: DataFrame) -> DataFrame:
    """(ProductA < ProductB, Baskets): baskets holding both products, for every co-bought pair."""
    partial = baskets.select("items").mapInPandas(_pair_partials, PAIR_COUNTS)
    return partial.groupBy("ProductA", "ProductB").agg(F.sum("Baskets").cast("bigint").alias("Baskets"))


def count_linked_triples(baskets: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Baskets holding each triple whose three pairs are all rows of ``pairs`` (ascending IDs)."""
    return (baskets.where(F.size("items") >= 3).select("items")
            .mapInPandas(_triple_counter(pairs), TRIPLE_COUNTS)
            .groupBy("ProductA", "ProductB", "ProductC")
            .agg(F.sum("Baskets").cast("bigint").alias("Baskets")))


def _triple_counter(pairs: np.ndarray):
    universe = np.unique(pairs)
    n = np.int64(len(universe))
    linked = np.unique(np.searchsorted(universe, pairs) @ np.array([n, 1]))

    def decoded(pending: list[np.ndarray]) -> pd.DataFrame:
        codes, counts = np.unique(np.concatenate(pending), return_counts=True)
        return pd.DataFrame({"ProductA": universe[codes // (n * n)], "ProductB": universe[codes // n % n],
                             "ProductC": universe[codes % n], "Baskets": counts.astype(np.int64)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[np.ndarray] = []
        size = 0
        for pdf in batches if len(linked) else ():
            for items in pdf["items"]:
                items = np.intersect1d(items, universe, assume_unique=True)
                if len(items) < 3:
                    continue
                own = np.searchsorted(universe, items)
                first, second = np.triu_indices(len(own), 1)
                codes = own[first] * n + own[second]
                found = linked[np.minimum(np.searchsorted(linked, codes), len(linked) - 1)] == codes
                near = np.zeros((len(own), len(own)), dtype=bool)
                near[first[found], second[found]] = True
                for a in np.flatnonzero(near.sum(1) >= 2):
                    others = np.flatnonzero(near[a])
                    b, c = np.nonzero(near[np.ix_(others, others)])
                    pending.append((own[a] * n + own[others[b]]) * n + own[others[c]])
                    size += len(b)
                if size >= _FLUSH:
                    yield decoded(pending)
                    pending, size = [], 0
        if size:
            yield decoded(pending)

    return count
