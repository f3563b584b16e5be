"""Best-fit packing of tokenized documents into fixed-length training sequences.

A document's tokens end with a separator; only documents longer than a
sequence are cut, into full pieces and a last shorter one.  Full pieces are
sequences of their own.  The rest is packed hierarchically: groups of pieces
are packed best-fit in decreasing length, which leaves at most one bin per group
half full or less.  Only those can still be joined with others, so they go up
as items of their own into a round with far fewer groups, each with one fuller
bin to join.  Each round moves rows of a few numbers,
and a group stays near a fixed number of items.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_cache import WordCache
from ledgerline.session import checkpoint_dir

GROUP_ITEMS = 50_000
CACHED_WORDS = 600_000
PIECES = ("uid bigint, doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary; spaces stay."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in plain)
    letters = {byte: chr(byte) for byte in plain} | {byte: chr(256 + k) for k, byte in enumerate(others)}
    return letters | {32: " "}


class WordTokenizer:
    """Token ids of whole texts through a bounded cache of white-space separated words.

    Holds for tokenizers that never join text across white space.  Spaces and
    line feeds separate the words looked up; what else is white space goes to
    the tokenizer with its word.  Where the tokenizer lower-cases and keeps runs
    of letters apart, a word of letters goes straight to its model.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.lowers = '"Lowercase"' in json.dumps(parts["normalizer"])
        self.ends = np.zeros(0, bool)
        suffix = parts["model"].get("end_of_word_suffix")
        if self.lowers and suffix and r"[\p{L}]+" in str(parts["pre_tokenizer"]).replace("\\\\", "\\"):
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = WhitespaceSplit()
            self.ends = np.zeros(max(parts["model"]["vocab"].values()) + 1, bool)
            self.ends[[i for piece, i in parts["model"]["vocab"].items() if piece.endswith(suffix)]] = True
        self.bytes = _byte_letters()
        self.cache: WordCache[bytes] = WordCache(CACHED_WORDS)

    def _words_of_letters(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, told apart by the ids that end a word."""
        for low in range(0, len(words), 1000):
            text = " ".join(words[low:low + 1000])
            if not text.isascii():
                text = normalize("NFC", text).encode().decode("latin-1").translate(self.bytes)
            ids = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            ids = ids.tobytes()
            yield from map(ids.__getitem__, map(slice, [0, *ends], ends))

    def _learn(self, words: set[str]) -> None:
        """Add the ids of new words to the known ones."""
        known = self.cache.known
        ended, others = [], words
        if len(self.ends):
            letters = {word for word in words if word.isalpha() and word.islower()}
            ended = [word for word in words if word[-1] in ".," and word[:-1].isalpha() and word.islower()]
            others = words.difference(letters, ended).union(".,")
            letters.update(core for word in ended if (core := word[:-1]) not in known)
            letters = list(letters)
            known.update(zip(letters, self._words_of_letters(letters)))
        others = list(others)
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((word, np.array(one.ids, "<u4").tobytes()) for word, one in zip(others, found))
        known.update([(word, known[word[:-1]] + known[word[-1]]) for word in ended])

    def ids(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        if self.lowers:  # but not where a special token or a final sigma depends on the case
            texts = [text if "<|" in text or "\u03a3" in text else text.lower() for text in texts]
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = self.cache.missing(set().union(*split))
        self.cache.known[""] = b""
        self._learn(new - {""})
        return [b"".join(map(self.cache.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(definition)


def pieces(docs: DataFrame, definition: str, capacity: int, id_column: str, text_column: str,
           separator: int = 0) -> DataFrame:
    """One row per piece: uid, doc_id, piece, start, length, ids_crc32 (see ``PIECES``)."""
    end = np.array([separator], "<u4").tobytes()
    size = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            low = 0
            while low < len(batch):
                part = batch.slice(low, 500)
                low += len(part)
                rows, numbers, starts, lengths, sums = [], [], [], [], []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for row, ids in enumerate(tokenizer.ids(texts)):
                    ids += end
                    for k in range(0, len(ids), size):
                        own = ids[k:k + size]
                        rows.append(row)
                        numbers.append(k // size)
                        starts.append(k // 4)
                        lengths.append(len(own) // 4)
                        sums.append(zlib.crc32(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int32())), pa.array(numbers, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = PIECES.format(kind=kind)
    cut_up = narrow.mapInArrow(cut, schema.partition(", ")[2])
    return cut_up.select(F.monotonically_increasing_id().alias("uid"), "*")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of each item and the fill of each bin: longest first, into the tightest gap."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fills: list[int] = []
    rooms: list[int] = []  # distinct gaps, ascending
    waiting: dict[int, list[int]] = {}
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            own = waiting[room].pop()
            if not waiting[room]:
                del waiting[room]
                rooms.pop(at)
        else:
            own, room = len(fills), capacity
            fills.append(0)
        bins[item], offsets[item] = own, fills[own]
        fills[own] += length
        room -= length
        if room:
            if room not in waiting:
                waiting[room] = []
                insort(rooms, room)
            waiting[room].append(own)
    return bins, offsets, np.array(fills, np.int64)


def _packed(items: DataFrame, groups: int, capacity: int) -> DataFrame:
    """items (item, length) with their bin, offset there and the bin's fill; bins are named by an item."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
        bins, offsets, fills = best_fit(group["length"].to_numpy(), capacity)
        names = np.zeros(len(fills), np.int64)
        first = offsets == 0
        names[bins[first]] = group["item"].to_numpy()[first]
        return pd.DataFrame({"item": group["item"], "bin": names[bins], "offset": offsets,
                             "fill": fills[bins]})

    dealt = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack, "item bigint, bin bigint, offset bigint, fill bigint")


def _open_bins(packed: DataFrame, capacity: int) -> DataFrame:
    """Bins as items of the next round: all that are half full or less, and as many of the emptiest others.

    No two fuller bins fit together, so each join takes up one of the former.
    Whatever fits into a bin left out also fits into the emptier ones that go
    up, and there are enough of these: no bin left out could save a sequence.
    """
    bins = packed.where((F.col("offset") == 0) & (F.col("fill") < capacity)) \
        .select(F.col("bin").alias("item"), F.col("fill").alias("length"))
    emptier = bins.where(F.col("length") <= capacity // 2)
    fuller = bins.where(F.col("length") > capacity // 2)
    return emptier.unionByName(fuller.orderBy("length", "item").limit(emptier.count()))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece with its sequence and place there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    ``tokenizer_json`` is the tokenizer's definition (the file's text).  A null
    or empty text is a piece of one separator.  Rows that repeat an id are
    packed each.  An empty table gives no rows; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    cut = pieces(docs, tokenizer_json, capacity, id_column, text_column).checkpoint()
    items = cut.where(F.col("length") < capacity).select(F.col("uid").alias("item"), "length")
    groups = -(-items.count() // GROUP_ITEMS) or 1
    rounds = [_packed(items, groups, capacity).checkpoint()]
    while groups > 1:
        groups = -(-2 * groups // GROUP_ITEMS)  # a group leaves one bin half full or less, and a fuller one goes with it
        items = _open_bins(rounds[-1], capacity)
        rounds.append(_packed(items, groups, capacity).checkpoint())
    placed = rounds.pop().select("item", "bin", "offset")
    while rounds:
        above = placed.select(F.col("item").alias("bin"), F.col("bin").alias("upper"),
                              F.col("offset").alias("shift"))
        placed = rounds.pop().join(above, "bin", "left").select(
            "item", F.coalesce("upper", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
    return cut.join(placed, F.col("uid") == F.col("item"), "left").select(
        F.col("doc_id").alias(id_column), "piece", "start", "length", "ids_crc32",
        F.coalesce("bin", "uid").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("bigint").alias("offset"))
