"""Removes every passage of ``LENGTH`` bytes or more that occurs more than once.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere
else, in another text or the same one.  Sorting all suffixes would need a
record for every byte of the corpus.  Here a content-defined cover takes the
place of a difference cover: of each ``LENGTH``-byte string the ``GRAM``-byte
part with the smallest hash is its anchor, so equal strings have equal anchors
at equal places, and strings that start next to each other mostly share one.

All strings with one anchor are a block.  A block whose whole text occurs
twice is repeated; one whose core, the bytes that all its strings share, is
found nowhere else is not; only the others are split into smaller blocks, down
to single strings.  Each step counts hashes with aggregations that combine
before they shuffle, so a passage in most documents makes no large group, and
after the first step only a small part of the text is looked at again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import byte_runs
from ledgerline.llm.sessions import finished_shuffles_removed
from ledgerline.session import checkpoint_dir
from ledgerline.sources.tablestore import scratch_folder

LENGTH = 200
GRAM = 32
WIDTHS = (13, 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)

BLOCK = "start int, strings int, shift int, core bigint, whole bigint"


def _signed(hashed: int) -> int:
    return hashed - (1 << 64) if hashed >> 63 else hashed


def anchored_blocks(data: np.ndarray, bounds: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first string, strings, anchor, anchor's hash) of each block, from the bytes of several rows."""
    size = len(data)
    none = np.zeros(0, np.int64)
    if size < LENGTH:
        return none, none, none, np.zeros(0, np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8)).tobytes()
    words = np.ndarray((size,), np.uint64, buffer=padded, strides=(1,))
    grams = size - GRAM + 1
    hashed = words[:grams] * MIX
    for k in range(8, GRAM, 8):
        hashed ^= hashed >> np.uint64(31)
        hashed += words[k:k + grams]
        hashed *= MIX
    hashed ^= hashed >> np.uint64(32)
    least = (hashed & ~LOW) | np.arange(grams, dtype=np.uint64)
    width, window = 1, LENGTH - GRAM + 1
    while width < window:
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    anchor = (least & LOW).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int64)
    fits = np.diff(bounds) >= LENGTH
    np.add.at(inside, bounds[:-1][fits], 1)
    np.add.at(inside, bounds[1:][fits] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    breaks = np.ones(len(anchor), bool)
    breaks[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    breaks[bounds[:-1][bounds[:-1] < len(anchor)]] = True
    starts = np.flatnonzero(breaks)
    counts = np.diff(np.append(starts, len(anchor)))
    real = inside[starts]
    starts, counts = starts[real], counts[real]
    return starts, counts, anchor[starts], hashed[anchor[starts]]


def _first_blocks(texts: DataFrame) -> DataFrame:
    """(id, print) with the ``BLOCK`` columns of every block of (id, print, text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole_of = xxhash.xxh64_intdigest
        for batch in batches:
            for low, _, data, bounds in byte_runs(batch.column(2)):
                starts, counts, anchors, hashed = anchored_blocks(data, bounds)
                rows = np.searchsorted(bounds, starts, "right") - 1
                raw = data.tobytes()
                whole = np.fromiter((whole_of(raw[s:e]) for s, e in zip(
                    starts.tolist(), (starts + counts + LENGTH - 1).tolist())), np.uint64, len(starts))
                shifts = anchors - starts
                whole ^= shifts.astype(np.uint64) * MIX
                at = pa.array(rows + low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at),
                     pa.array(starts - bounds[rows], pa.int32()), pa.array(counts, pa.int32()),
                     pa.array(shifts, pa.int32()), pa.array(hashed.view(np.int64)),
                     pa.array(whole.view(np.int64))],
                    ["id", "print", "start", "strings", "shift", "core", "whole"])

    return texts.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, print bigint, {BLOCK}")


def _decided(blocks: DataFrame) -> DataFrame:
    """The blocks that are repeated or still open, with ``repeated`` and ``look`` (to be split).

    Of equal blocks one is looked at, for others to be compared with.
    """
    named = blocks.withColumn("name", F.xxhash64("id", "print", "start"))
    wholes = named.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min("name").alias("first"))
    cores = wholes.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")) \
        .where("kinds > 1 or least > 1")
    known = wholes.join(cores, "core").where("n > 1 or kinds > 1").select(
        F.col("core").alias("_core"), F.col("whole").alias("_whole"), "n", "first",
        ((F.col("kinds") > 1) & (F.col("least") == 1)).alias("open"))
    return named.join(known, (F.col("core") == F.col("_core")) & (F.col("whole") == F.col("_whole"))) \
        .where((F.col("n") > 1) | F.col("open")).select(
        *blocks.columns, (F.col("n") > 1).alias("repeated"),
        (F.col("open") & ((F.col("n") == 1) | (F.col("name") == F.col("first")))).alias("look"))


def _with_text(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Blocks to look at, each with its bytes."""
    grouped = blocks.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print")).agg(
        F.collect_set(F.struct("start", "strings", "shift")).alias("blocks"))
    met = F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))
    return texts.join(grouped, met).select("id", "print", "text", F.explode("blocks").alias("b")).select(
        "id", "print", "b.*",
        F.substring("text", F.col("b.start") + 1, F.col("b.strings") + LENGTH - 1).alias("bytes"))


def _split(blocks: DataFrame, width: int) -> DataFrame:
    """Blocks with their bytes cut into blocks of at most ``width`` strings, placed by the anchor.

    ``parent`` is the start of the block that each was cut from.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = xxhash.xxh64_intdigest
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.slice(low, 2000)
                rows, found = [], []
                for row, (start, strings, shift, text) in enumerate(zip(
                        *(part.column(k).to_pylist() for k in (2, 3, 4, 5)))):
                    first = 0
                    while first < strings:
                        own = shift - first  # bytes from a string's start to its anchor
                        last = min(strings - 1, first + own % width)
                        base = first + own % width  # the last string of the untruncated block
                        core = text[base:base - width + 1 + LENGTH]
                        rows.append(row)
                        found.append((start, start + first, last - first + 1, own,
                                      _signed(hashed(core, own // width)),
                                      _signed(hashed(text[first:last + LENGTH], own))))
                        first = last + 1
                at = pa.array(rows, pa.int32())
                columns = list(zip(*found)) or [[]] * 6
                kinds = (*[pa.int32()] * 4, *[pa.int64()] * 2)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), part.column(1).take(at),
                     *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["id", "print", "parent", "start", "strings", "shift", "core", "whole"])

    kind = blocks.schema["id"].dataType.simpleString()
    return blocks.select("id", "print", "start", "strings", "shift", "bytes").mapInArrow(
        cut, f"id {kind}, print bigint, parent int, {BLOCK}")


def _parts(blocks: DataFrame, parts: DataFrame) -> DataFrame:
    """``parts`` of ``blocks``, each with its bytes."""
    own = parts.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print"), "parent").agg(
        F.collect_set(F.struct("start", "strings", "shift")).alias("parts"))
    met = F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")) & (
        F.col("start") == F.col("parent"))
    cut = F.substring("bytes", F.col("part.start") - F.col("parent") + 1, F.col("part.strings") + LENGTH - 1)
    return blocks.join(own, met).select("id", "print", "parent", "bytes", F.explode("parts").alias("part")) \
        .select("id", "print", "part.*", cut.alias("bytes"))


def _without(texts: DataFrame, removed: DataFrame) -> DataFrame:
    """Each text's sizes and the hash of what is left of it."""
    grouped = removed.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print")).agg(
        F.collect_set(F.struct("start", "strings")).alias("blocks"))
    met = F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, blocks in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                gone, spans, at, kept = 0, 0, 0, hashlib.sha256()
                for start, strings in sorted((b["start"], b["strings"]) for b in blocks.as_py() or ()):
                    end = start + strings + LENGTH - 1
                    if start > at or not spans:
                        kept.update(text[at:start])
                        spans += 1
                        at = start
                    gone += max(0, end - at)
                    at = max(at, end)
                kept.update(text[at:])
                found.append((len(text), gone, spans, kept.hexdigest()))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(grouped, met, "left").select("id", "text", "blocks").mapInArrow(
        cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                             ) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) of every row.

    Texts count as UTF-8 bytes; a null text is empty and loses nothing.  Rows
    that repeat an id or have none are texts of their own, so a repeated row of
    ``LENGTH`` bytes or more is removed whole.  Equal rows have equal blocks,
    which are gathered once, so the work grows with the number of such rows.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("print"), text.alias("text"))
    with finished_shuffles_removed(docs.sparkSession):
        decided = _decided(_first_blocks(texts)).checkpoint()
        removed = [decided.where("repeated").select("id", "print", "start", "strings")]
        written = scratch_folder(docs.sparkSession, "open-passages")
        _with_text(texts, decided.where("look")).write.parquet(written)
        blocks = docs.sparkSession.read.parquet(written)
        for width in WIDTHS:
            decided = _decided(_split(blocks, width).checkpoint()).checkpoint()
            removed.append(decided.where("repeated").select("id", "print", "start", "strings"))
            blocks = _parts(blocks, decided.where("look"))
    gone = removed[0]
    for more in removed[1:]:
        gone = gone.unionByName(more)
    return _without(texts, gone).withColumnRenamed("id", id_column)
