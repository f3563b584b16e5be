"""Near-duplicate groups by SimHash fingerprints, searched with vantage-point trees.

A text's fingerprint has a bit set where over half of its word shingles' 64-bit
hashes have it set, so texts that share most shingles differ in few bits.  Two
fingerprints at most ``max_distance`` bits apart are linked, and linked
documents, through any chain, form a group.

The search is exact.  Fingerprints within d bits agree to d // 2 bits on one of
their 32-bit halves, so each half has a vantage-point tree of its own: a node
splits fingerprints by their Hamming distance to a vantage point, and the
triangle inequality says which ones near the boundary must be searched on both
sides.  The upper levels of a tree, built from a bounded sample, deal the
fingerprints into shards; each shard goes on splitting until a block is small
enough to compare outright.  The sample shapes the shards and nothing else.

Equal fingerprints meet before the search, and a shard returns one link for
each member of a local group instead of its pairs, so neither a large group of
copies nor one of near copies multiplies rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hot_keys import join_spread
from ledgerline.operators.components import connected_components
from ledgerline.session import checkpoint_dir

HASH_SEED = 42
CHUNK_SHINGLES = 1 << 16
SHARD_FINGERPRINTS = 20_000
TREE_SAMPLE = 1 << 16
BLOCK_PAIRS = 1 << 20
HALF_SHIFTS = (0, 32)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's lower-cased (A-Z) word shingles; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([b" ".join(words)])
    else:
        grams = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle))))
    counts, total = np.zeros(64, np.int64), 0
    digest = xxhash.xxh64_digest
    while chunk := [digest(gram, HASH_SEED) for gram in islice(grams, CHUNK_SHINGLES)]:
        bits = np.unpackbits(np.frombuffer(b"".join(chunk), np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int64)
        total += len(chunk)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str,
                      shingle: int = 3) -> DataFrame:
    """(id, mark, fingerprint) of every row; ``mark`` is a hash of its text, which stays in the tasks."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else None, shingle)
                      for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(prints, pa.int64())], ["id", "mark", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"),
                         F.xxhash64(text_column).alias("mark"))
    return narrow.mapInArrow(hashed, f"id {kind}, mark bigint, fingerprint bigint")


def _half(prints: np.ndarray, shift: int) -> np.ndarray:
    return (prints >> np.uint64(shift)).astype(np.uint32)


def _vantage(halves: np.ndarray, radius: int) -> tuple[np.uint32, int]:
    """Of a few candidates, the vantage point and middle distance with the fewest values near it."""
    best = None
    for point in halves[:: max(1, len(halves) // 8)][:8]:
        distances = np.bitwise_count(halves ^ point)
        middle = int(np.median(distances))
        near = np.count_nonzero((distances > middle - radius) & (distances <= middle + radius))
        if best is None or near < best[0]:
            best = (near, point, middle)
    return best[1], best[2]


def vantage_tree(halves: np.ndarray, depth: int, radius: int) -> list[tuple[int, int]]:
    """A full binary tree in heap order: (vantage point, largest inner distance) of each node."""
    sets, nodes = [halves], []
    for i in range(2 ** depth - 1):
        own = sets[i]
        point, middle = _vantage(own, radius) if len(own) else (np.uint32(0), 16)
        distances = np.bitwise_count(own ^ point)
        sets += [own[distances <= middle], own[distances > middle]]
        nodes.append((int(point), middle))
    return nodes


def deal(halves: np.ndarray, tree: list[tuple[int, int]], radius: int
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, leaf, whether the leaf is the row's own) for every leaf that a row must visit."""
    row, at = np.arange(len(halves)), np.zeros(len(halves), np.int64)
    home = np.ones(len(halves), bool)
    points = np.array([p for p, _ in tree], np.uint32)
    middles = np.array([m for _, m in tree], np.int64)
    for _ in range(int(math.log2(len(tree) + 1))):
        distance = np.bitwise_count(halves[row] ^ points[at]).astype(np.int64)
        inner, outer = distance <= middles[at] + radius, distance > middles[at] - radius
        own_inner = distance <= middles[at]
        row, at, home = (np.concatenate(x) for x in (
            (row[inner], row[outer]), (2 * at[inner] + 1, 2 * at[outer] + 2),
            ((home & own_inner)[inner], (home & ~own_inner)[outer])))
    return row, at - len(tree), home


class _Groups:
    """Union-find over positions, merging arrays of pairs at once."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while (higher := self.parent[up]).tolist() != up.tolist():
            up = higher
        return up

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.roots(left), self.roots(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def local_links(prints: np.ndarray, home: np.ndarray, shift: int, max_distance: int) -> np.ndarray:
    """The position of each fingerprint's local group: what it is linked to through own members."""
    groups, halves, radius = _Groups(len(prints)), _half(prints, shift), max_distance // 2
    stack = [(np.arange(len(prints)), np.flatnonzero(home))]
    while stack:
        asking, members = stack.pop()
        if not len(asking) or not len(members):
            continue
        if len(asking) * len(members) > BLOCK_PAIRS // 4:
            point, middle = _vantage(halves[members], radius)
            inner = np.bitwise_count(halves[members] ^ point) <= middle
            if 0 < np.count_nonzero(inner) < len(members):
                distance = np.bitwise_count(halves[asking] ^ point).astype(np.int64)
                stack.append((asking[distance <= middle + radius], members[inner]))
                stack.append((asking[distance > middle - radius], members[~inner]))
                continue
        step = max(1, BLOCK_PAIRS // len(members))
        for low in range(0, len(asking), step):
            block = asking[low:low + step]
            close = np.bitwise_count(prints[block][:, None] ^ prints[members]) <= max_distance
            left, right = np.nonzero(close)
            groups.merge(block[left], members[right])
    return groups.roots(np.arange(len(prints)))


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(node, key) rows that tie distinct fingerprints within ``max_distance`` bits together.

    ``prints`` has one row for each distinct fingerprint.
    """
    found = prints.count()
    radius = max_distance // 2
    sample_parts = max(1, found // TREE_SAMPLE)
    depth = max(0, min(math.ceil(math.log2(max(1, found / SHARD_FINGERPRINTS))), 11))
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(sample_parts)) == 0) \
        .select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64) if depth else \
        np.zeros(0, np.int64)
    sample = np.sort(sample).view(np.uint64)
    trees = [vantage_tree(np.unique(_half(sample, s)), depth, radius) for s in HALF_SHIFTS]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, shift in enumerate(HALF_SHIFTS):
                row, leaf, home = deal(_half(own, shift), trees[k], radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * len(HALF_SHIFTS) + k), pa.array(own[row].view(np.int64)),
                     pa.array(home)], ["shard", "fingerprint", "home"])

    def linked(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        own = shard["fingerprint"].to_numpy(np.int64)
        roots = local_links(own.view(np.uint64), shard["home"].to_numpy(bool),
                            HALF_SHIFTS[key[0] % len(HALF_SHIFTS)], max_distance)
        shared = np.bincount(roots, minlength=len(own))[roots] > 1
        return pd.DataFrame({"node": own[shared], "key": own[roots[shared]]})

    shards = prints.select("fingerprint").mapInArrow(
        dealt, "shard bigint, fingerprint bigint, home boolean")
    return shards.groupBy("shard").applyInPandas(linked, "node bigint, key bigint")


def _grouped_rows(docs: DataFrame, id_column: str, text_column: str, shingle: int,
                  max_distance: int) -> DataFrame:
    """(id, mark, fingerprint, component, component_id) of every row; a group alone has its ``component``."""
    checkpoint_dir(docs.sparkSession)
    rows = with_fingerprints(docs, id_column, text_column, shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(fingerprint_links(prints, max_distance))
    grouped = prints.join(groups, F.col("fingerprint") == F.col("node"))
    least = grouped.groupBy("component").agg(F.min("least").alias("group_least"))
    moved = grouped.join(least, "component").select("fingerprint", "component", "group_least")
    labels = prints.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("group_least", "least").alias("component_id"))
    return join_spread(rows, labels, "fingerprint", ["id", "mark"])


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id of all documents that fingerprints
    within ``max_distance`` bits connect to the row's own, itself included.  A
    null or wordless text has fingerprint 0 and links like any other.  Rows with
    a null id take part; a group with no other ids has a null component_id.
    Repeated rows stay, each with the same result.  Other columns are ignored.
    """
    return _grouped_rows(docs, id_column, text_column, shingle, max_distance).select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns stay.  Different texts that share an id are documents of their
    own.  Rows with a null id cannot be told apart, so all of them stay.
    """
    rows = _grouped_rows(docs, id_column, text_column, shingle, max_distance).where(F.col("id").isNotNull())
    first = rows.groupBy("component").agg(F.min(F.struct("id", "mark")).alias("first")).select(
        F.col("first.id").alias(id_column), F.col("first.mark").alias("_mark"))
    named = docs.withColumn("_mark", F.xxhash64(text_column)).join(first, [id_column, "_mark"], "left_semi") \
        .dropDuplicates([id_column, "_mark"]).drop("_mark")
    return named.unionByName(docs.where(F.col(id_column).isNull()))
