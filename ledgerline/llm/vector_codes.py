"""Vectors compressed to one small code per part, with codebooks learned in whole numbers.

Components become integers, so every sum is exact and the result depends on
neither the order nor the partitioning of the rows.  Blocks of vectors are
stored once as dictionaries: for each dimension the distinct integers and a
code per vector.  A round tabulates the squared difference of every distinct
integer to every codebook entry; a part's distances are then gathers from
these tables, added up.  Only sums per codebook entry leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import checkpointed

SCALE = 4096
BLOCK_ROWS = 4096
LARGEST = 1 << 26  # of an integer component: squares of differences then fit 64 bits


@dataclass
class VectorCodes:
    """``rows``: the vectors' other columns with ``code`` and ``error``.

    ``codebooks`` has one array (entries, components) of integers per part.
    """

    rows: DataFrame
    codebooks: list[np.ndarray]


def _integers(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(scale * flat), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dims)


def _blocks(vectors: DataFrame, vector_column: str, dims: int, scale: int) -> DataFrame:
    """Up to ``BLOCK_ROWS`` vectors a row: their other columns, and values and codes by dimension."""
    others = [name for name in vectors.columns if name != vector_column]

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                numbers = _integers(part.column(vector_column), dims, scale)
                found = [np.unique(column, return_inverse=True) for column in numbers.T]
                rows = part.select(others).to_struct_array()
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), rows),
                     pa.array([[values.tobytes() for values, _ in found]], pa.list_(pa.binary())),
                     pa.array([[codes.astype(np.uint16).tobytes() for _, codes in found]],
                              pa.list_(pa.binary()))], ["rows", "values", "codes"])

    kinds = T.StructType([vectors.schema[name] for name in others])
    schema = T.StructType([T.StructField("rows", T.ArrayType(kinds)),
                           T.StructField("values", T.ArrayType(T.BinaryType())),
                           T.StructField("codes", T.ArrayType(T.BinaryType()))])
    return vectors.mapInArrow(tabulate, schema)


def _dictionaries(batch: pa.RecordBatch) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """For each block its (distinct values, code of each vector) by dimension."""
    for values, codes in zip(batch.column("values").to_pylist(), batch.column("codes").to_pylist()):
        yield [(np.frombuffer(v, np.int64), np.frombuffer(c, np.uint16)) for v, c in zip(values, codes)]


def nearest_entries(part: list[tuple[np.ndarray, np.ndarray]], entries: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of each vector's part; ties go to the lower entry."""
    distances = 0
    for (values, codes), component in zip(part, entries.T):
        distances = distances + ((values[:, None] - component) ** 2)[codes]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def _improved(blocks: DataFrame, codebooks: list[np.ndarray], bounds: list[int]) -> list[np.ndarray]:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            for block in _dictionaries(batch):
                for own, book, low, high in zip(sums, codebooks, bounds, bounds[1:]):
                    nearest, _ = nearest_entries(block[low:high], book)
                    own[:, -1] += np.bincount(nearest, minlength=len(book))
                    for at, (values, codes) in enumerate(block[low:high]):
                        uses = np.bincount(nearest * len(values) + codes, minlength=len(book) * len(values))
                        own[:, at] += uses.reshape(len(book), -1) @ values
        for number, own in enumerate(sums):
            entry, at = np.indices(own.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(own.size, number, np.int32)), pa.array(entry.ravel().astype(np.int32)),
                 pa.array(at.ravel().astype(np.int32)), pa.array(own.ravel())],
                ["part", "entry", "at", "total"])

    sums = blocks.select("values", "codes").mapInArrow(
        summed, "part int, entry int, at int, total bigint").groupBy("part", "entry", "at").agg(F.sum("total"))
    totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
    for part, entry, at, total in sums.collect():  # a number per codebook component
        totals[part][entry, at] = total
    return [np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), book)
            for own, book in zip(totals, codebooks)]


def _coded(blocks: DataFrame, codebooks: list[np.ndarray], bounds: list[int]) -> DataFrame:
    """The vectors' other columns with their code and error."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for block in _dictionaries(batch):
                found = [nearest_entries(block[low:high], book)
                         for book, low, high in zip(codebooks, bounds, bounds[1:])]
                digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                codes.append([row.tobytes().hex() for row in digits])
                errors.append(sum(distance for _, distance in found).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("rows"), pa.array(codes, pa.list_(pa.string())),
                 pa.array(errors, pa.list_(pa.int64()))], ["row", "code", "error"])

    schema = T.StructType([T.StructField("row", blocks.schema["rows"].dataType),
                           T.StructField("code", T.ArrayType(T.StringType())),
                           T.StructField("error", T.ArrayType(T.LongType()))])
    zipped = blocks.mapInArrow(code, schema).select(
        F.explode(F.arrays_zip("row", "code", "error")).alias("one"))
    return zipped.select("one.row.*", "one.code", "one.error")


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding"
                     ) -> VectorCodes:
    """Learn a codebook for each of ``parts`` consecutive parts and encode every vector with them.

    The codebooks start as the vectors with the smallest ids and are refined
    ``rounds`` times.  ``code`` has two hex digits per part, ``error`` is the
    squared distance in steps of 1/``scale``; columns of those names are replaced.

    Rows whose vector is null or holds a null or non-finite component are left
    out.  Vectors of another length than the first stay, with a null code and
    error.  Components beyond 16,384 count as that much.  With fewer vectors
    than ``entries`` the codebooks are shorter; an empty table has none.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two hex digits tells up to 256 entries apart")
    size, vector = F.size(vector_column), F.col(vector_column)
    sound = vectors.drop("code", "error").where(F.coalesce(F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    others = [name for name in sound.columns if name != vector_column]
    order = (F.col(id_column).asc_nulls_last(), vector)
    head = sound.orderBy(*order).select(size).first()
    dims = head[0] if head else 0
    bounds = [dims * part // parts for part in range(parts + 1)]
    first = sound.where(size == dims).orderBy(*order).select(vector).limit(entries).collect()
    start = np.array([row[0] for row in first], np.float64).reshape(len(first), dims)
    start = np.clip(np.floor(scale * start), -LARGEST, LARGEST).astype(np.int64)
    codebooks = [start[:, low:high] for low, high in zip(bounds, bounds[1:])] if first else []
    unlike = sound.where(size != dims).select(
        *others, F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"))
    if not dims:
        return VectorCodes(unlike.unionByName(sound.where(size == dims).select(
            *others, F.lit("00" * parts).alias("code"), F.lit(0).cast("bigint").alias("error"))), codebooks)
    blocks = checkpointed(_blocks(sound.where(size == dims), vector_column, dims, scale))
    for _ in range(rounds):
        codebooks = _improved(blocks, codebooks, bounds)
    return VectorCodes(_coded(blocks, codebooks, bounds).unionByName(unlike), codebooks)
