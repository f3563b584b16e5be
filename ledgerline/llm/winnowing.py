"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points has a rolling hash; of each window of
``WINDOW`` neighbouring hashes the smallest is kept, the rightmost of equal
ones, with its position (Schleimer, Wilkerson and Aiken, 2003).  Texts that
share ``GRAM + WINDOW - 1`` code points in a row share a kept hash, and one
shared hash needs ``GRAM`` equal code points.  A short text has a smaller
window, so that either half of it, if ``GRAM`` long, is enough for a match with
a text no longer than itself.  A smaller window keeps all that a larger one
does, so texts of any lengths can be compared.

``compare_with_next`` sets each document against its neighbour in the order of
ids.  Texts are dealt once, into ranges of ids; only the first document of
each range is sent twice.  Above some 130 million documents the ranges grow
instead of their number; a task sorts its range outside of memory and holds two
texts at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 48
BASE = 0x100000001B3
RANGE_ROWS = 2000
MOST_RANGES = 1 << 16


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) kept of a text, by position; a text under ``GRAM`` long has one hash."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    hashes, width, power = points + np.uint64(1), 1, BASE
    if len(points) < GRAM:
        hashes = np.append(hashes, np.zeros(GRAM - len(points), np.uint64))
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        width, power = 2 * width, power * power % (1 << 64)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    late = np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    least, width = (hashes & np.uint64(0xFFFFFFFF00000000)) | late, 1
    window = max(1, min(WINDOW, len(points) // 2 - GRAM + 1))
    while width < window:
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    kept = least[np.append(True, least[1:] != least[:-1])]
    return ((np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.uint32),
            (kept >> np.uint64(32)).astype(np.uint32))


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Shared distinct hashes as a share of both fingerprints' (0 to 1); 1 for two empty texts."""
    left, right = np.unique(left), np.unique(right)
    if not len(left) and not len(right):
        return 1.0
    return 2 * len(np.intersect1d(left, right, assume_unique=True)) / (len(left) + len(right))


def encoded(positions: np.ndarray, hashes: np.ndarray) -> str:
    """A fingerprint as text: base64 of (position, hash) pairs of little-endian 32-bit numbers."""
    return base64.b64encode(np.stack([positions, hashes], 1).astype("<u4").tobytes()).decode()


def half_rewritten(text: str, other: str) -> str:
    """The text with its last half replaced by as many first code points of another (or all it has)."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


RESULT = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
RESULT_NAMES = [part.split()[0] for part in RESULT.split(", ")]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (range, guest, id, text) in order; each is compared with the one after it in its range."""
    waiting = None

    def compare(row, after):
        _, _, _, text, (positions, hashes) = row
        other, other_hashes = (after[3], after[4][1]) if after else ("", np.zeros(0, np.uint32))
        edited = half_rewritten(text, other)
        kept = winnow(edited)
        return (len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                encoded(positions, hashes), encoded(*kept), likeness(hashes, kept[1]),
                likeness(hashes, other_hashes))

    def batch_of(ids, rows, kind):
        columns = list(zip(*rows)) or [[]] * len(RESULT_NAMES)
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["id", *RESULT_NAMES])

    kind = pa.int64()
    for batch in batches:
        kind = batch.schema.field("id").type
        for low in range(0, len(batch), 500):
            ids, rows = [], []
            for range_, guest, id_, text in zip(*(c.to_pylist() for c in batch.slice(low, 500).columns)):
                row = (range_, guest, id_, text or "", winnow(text or ""))
                if waiting and not waiting[1]:
                    ids.append(waiting[2])
                    rows.append(compare(waiting, row if waiting[0] == range_ and range_ >= 0 else None))
                waiting = row
            yield batch_of(ids, rows, kind)
    if waiting and not waiting[1]:
        yield batch_of([waiting[2]], [compare(waiting, None)], kind)


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's fingerprint, that of its half-rewritten text, and how near they and the next are.

    The next document is the one with the next smaller id; after the smallest
    comes the largest.  Ids are numbers; of rows that repeat an id the order is
    that of their texts.  A row with a null id has no next document: its half is
    cut off and its ``near_next`` compares with an empty text.  A null text is empty.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ranges = min(MOST_RANGES, rows.count() // RANGE_ROWS + 1)
    shares = [k / ranges for k in range(1, ranges + 1)]
    # Ranges may be off by a tenth of their size, which keeps the percentile summaries small.
    tops = rows.agg(F.percentile_approx("id", shares, max(10_000, 10 * ranges))).first()[0]
    tops = np.unique(tops or [0])

    def place(ids: pa.Array) -> pa.Array:
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        own = np.searchsorted(tops, ids.fill_null(0).to_numpy(zero_copy_only=False))
        top = known & np.isin(ids.fill_null(0).to_numpy(zero_copy_only=False), tops)
        return pa.StructArray.from_arrays(
            [pa.array(np.where(known, own, -1), pa.int32()),
             pa.array(np.where(top, (own + 1) % len(tops), -1), pa.int32())], ["own", "guest"])

    place.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    placed = rows.withColumn("at", F.arrow_udf(place, "own int, guest int")("id"))
    stays = F.array(F.struct(F.col("at.own").alias("range"), F.lit(False).alias("guest")))
    visits = F.array(F.struct(F.col("at.guest").alias("range"), F.lit(True).alias("guest")))
    dealt = placed.select("id", "text", F.explode(
        F.when(F.col("at.guest") >= 0, F.concat(stays, visits)).otherwise(stays)).alias("to"))
    ordered = dealt.select("to.range", "to.guest", "id", "text").repartition("range") \
        .sortWithinPartitions("range", "guest", F.desc("id"), "text")
    kind = docs.schema[id_column].dataType.simpleString()
    return ordered.mapInArrow(_compared, f"id {kind}, {RESULT}").withColumnRenamed("id", id_column)
