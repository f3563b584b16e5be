"""How two tokenizers cut the same texts: groups of tokens that line up, and their links.

Both tokenizers' tokens cover the bytes of a space and the text.  Tokens that
overlap are linked.  To find the connected groups, every token points to the
overlapping token that reaches farthest right, and successors are doubled (each
token takes over its successor's) until all point to the last token of their
group.  All texts of a run go through this at once, as arrays.

How common a link is in the whole corpus is counted in documents.  Tasks store
each document's distinct pairs of ids, in blocks of bounded size, with one
summary row for a block.  A block is then sent the corpus counts of its own
pairs only, so no task holds the table of all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.word_cache import WordCache
from ledgerline.session import checkpoint_dir
from ledgerline.sources.tablestore import scratch_folder

CACHED_WORDS = 200_000
JOINED_WORDS = 1000
RUN_BYTES = 1 << 22
BLOCK_PAIRS = 1_000_000
SPACE_MARK = "\u2581"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass
class Alignment:
    """Of tokens A and B over the same bytes; arrays of token numbers.

    ``group_a`` and ``group_b`` name a token's group by its last A token.
    ``first`` and ``last`` are the first and last B token that each A token overlaps.
    """

    group_a: np.ndarray
    group_b: np.ndarray
    first: np.ndarray
    last: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Groups and links of two tokenizations, given the bytes of each token in order."""
    count = len(sizes_a)
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    owner_a = np.repeat(np.arange(count), sizes_a)  # the token that holds each byte
    owner_b = np.repeat(np.arange(len(sizes_b)), sizes_b)
    first, last = owner_b[ends_a - sizes_a], owner_b[ends_a - 1]
    farthest = np.concatenate([np.where(ends_b[last] > ends_a, count + last, np.arange(count)),
                               owner_a[ends_b - 1]])
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            return Alignment(farthest[:count], farthest[count:], first, last)
        farthest = doubled


class Word(NamedTuple):
    """Tokens of a word with the space or line feed before it, or of a whole text.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` and ``pairs`` holds the linked ids as
    64-bit numbers: A's id times B's vocabulary plus B's id.
    """

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: bytes


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class TokenizerPair:
    """Aligns a byte-level tokenizer (A) and a sentence-piece one (B) on a space and a text.

    Neither joins a word with a space or line feed after it, so both end a token
    there.  Most texts are therefore put together from words aligned once, each
    with the one or two spaces before it, as two may share a token.  Texts with
    longer runs of white space are aligned whole.
    """

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for piece, number in vocabulary.items():
            self.bytes_a[number] = bytes(map(letters.__getitem__, piece))
        self.bytes_b = []
        for number in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(number)
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(number)
                                else piece.replace(SPACE_MARK, " ").encode())
        self.sizes_a = np.array([len(piece) for piece in self.bytes_a])
        self.sizes_b = np.array([len(piece) for piece in self.bytes_b])
        self.cache: WordCache[Word | None] = WordCache(CACHED_WORDS)
        self.long_gap = re.compile(r"\s[ \n]\s|\s[ \n]\Z")
        self.first_space = re.compile(r"(?<! ) | (?=\n)")

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """(A ids, B ids) of a text that begins with a space or line feed."""
        ids = self.second.encode(text.removeprefix(" "))
        if text == " ":
            ids = [self.second.piece_to_id(SPACE_MARK)]
        elif text[0] == "\n":
            ids = ids[1:]  # the space that the tokenizer puts before every text
        return self.first.encode(text, add_special_tokens=False).ids, ids

    def words(self, parts: list[str]) -> list[Word] | None:
        """Consecutive parts of a text, at whose ends both tokenizers end a token.

        None if the tokens of either do not give back the text's bytes.
        """
        text = "".join(parts)
        ids_a, ids_b = self.tokens(text)
        data = text.encode()
        if not (b"".join(map(self.bytes_a.__getitem__, ids_a)) == data
                == b"".join(map(self.bytes_b.__getitem__, ids_b))):
            return None
        a, b = np.array(ids_a), np.array(ids_b)
        found = align(self.sizes_a[a], self.sizes_b[b])
        closing = found.group_a == np.arange(len(a))
        ends = np.cumsum([len(part) if len(data) == len(text) else len(part.encode()) for part in parts])
        # How many tokens, groups and links come before the end of each part.
        until_a = np.searchsorted(np.cumsum(self.sizes_a[a]), ends, "right")
        until_b = found.last[until_a - 1] + 1
        until_group = np.cumsum(closing)[until_a - 1]
        links = found.last - found.first + 1
        until_link = np.cumsum(links)[until_a - 1]
        linked = np.arange(links.sum()) + np.repeat(found.first - (np.cumsum(links) - links), links)
        pairs = (np.repeat(a, links) * len(self.sizes_b) + b[linked]).tobytes()
        last_a = np.flatnonzero(closing)
        groups, low_a, low_b = [], 0, 0
        names_a, names_b = list(map(str, ids_a)), list(map(str, ids_b))
        for high_a, high_b in zip((last_a + 1).tolist(), (found.last[last_a] + 1).tolist()):
            groups.append(",".join(names_a[low_a:high_a]) + "|" + ",".join(names_b[low_b:high_b]))
            low_a, low_b = high_a, high_b
        until = np.stack([until_a, until_b, until_group, until_link], axis=1)
        counts = np.diff(until, axis=0, prepend=0).tolist()
        return [Word(*count, ";".join(groups[group - count[2]:group]), pairs[8 * (link - count[3]):8 * link])
                for count, (_, _, group, link) in zip(counts, until.tolist())]

    def _learn(self, new: set[str]) -> None:
        """Align new words, many joined to one text; None stands for what a tokenizer changes."""
        plain = [word for word in new if word and not word[-1].isspace() and len(word.split()) == 1]
        alone = new.difference(plain)
        for low in range(0, len(plain), JOINED_WORDS):
            some = plain[low:low + JOINED_WORDS]
            found = self.words([" .", *[word if word[0] == "\n" else " " + word for word in some]])
            if found:
                self.cache.known.update(zip(some, found[1:]))
            else:
                alone.update(some)
        for word in alone:
            found = self.words([word if word[:1] == "\n" else " " + word])
            self.cache.known[word] = found and found[0]

    def _split(self, text: str) -> list[str] | None:
        """The words of a text without the (first) space before each; None if it must stay whole."""
        if not text or self.long_gap.search(" " + text):
            return None
        if text[0] == " " or "  " in text:
            return self.first_space.split(" " + text.replace("\n", " \n"))[1:]
        return text.replace("\n", " \n").split(" ")

    def align_texts(self, texts: list[str]) -> list[list[Word]]:
        """Each text's words; none for an empty text and one that a tokenizer changes."""
        split = list(map(self._split, texts))
        self._learn(self.cache.missing(set().union(*filter(None, split))))
        aligned = []
        for text, words in zip(texts, split):
            found = list(map(self.cache.known.__getitem__, words)) if words else [None]
            if None in found:
                found = self.words([" " + text]) or [] if text else []
            aligned.append(found)
        return aligned


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    """One pair for all tasks of a Python worker."""
    return TokenizerPair(definition, model)


def _runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """(first, end) of consecutive texts of about ``RUN_BYTES`` characters together."""
    low = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size > RUN_BYTES:
            yield low, at + 1
            low, size = at + 1, 0
    if low < len(texts):
        yield low, len(texts)


def _measures(aligned: list[list[Word]]) -> tuple[np.ndarray, list[str], list[np.ndarray], list[np.ndarray]]:
    """By text: its counts (see ``COUNTS``), digest, distinct id pairs and how often it has each."""
    counts = np.zeros((len(aligned), len(COUNTS)), np.int64)
    digests, pairs, times = [], [], []
    for at, words in enumerate(aligned):
        columns = list(zip(*words)) or [(), (), (), (), (), ()]
        counts[at] = [sum(column) for column in columns[:4]]
        digests.append(hashlib.sha256(";".join(columns[4]).encode()).hexdigest() if words else "")
        distinct, often = np.unique(np.frombuffer(b"".join(columns[5]), np.int64), return_counts=True)
        pairs.append(distinct)
        times.append(often.astype("<u4"))
    return counts, digests, pairs, times


def _stored_pairs(docs: DataFrame, definition: str, model: bytes, id_column: str, text_column: str
                  ) -> DataFrame:
    """A row per text with its measures and pairs, and a summary row per block with those of all its texts."""
    kind = docs.schema[id_column].dataType
    schema = T.StructType(
        [T.StructField("block", T.LongType()), T.StructField("summary", T.BooleanType()),
         T.StructField("id", kind), *[T.StructField(name, T.LongType()) for name in COUNTS],
         T.StructField("groups_sha256", T.StringType()), T.StructField("pairs", T.BinaryType()),
         T.StructField("times", T.BinaryType())])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(definition, model)
        block, waiting, held = TaskContext.get().partitionId() << 32, [], 0

        def rows(ids: pa.Array, summary: bool, counts: np.ndarray, digests: list[str],
                 pairs: list[bytes], times: list[bytes]) -> pa.RecordBatch:
            n = len(pairs)
            return pa.RecordBatch.from_arrays(
                [pa.array([block] * n, pa.int64()), pa.array([summary] * n), ids,
                 *[pa.array(column, pa.int64()) for column in counts.T], pa.array(digests, pa.string()),
                 pa.array(pairs, pa.binary()), pa.array(times, pa.binary())], schema.names)

        def summed() -> pa.RecordBatch:
            pairs, documents = np.unique(np.concatenate(waiting), return_counts=True)
            nobody = pa.nulls(1, id_kind)
            return rows(nobody, True, np.zeros((1, len(COUNTS)), np.int64), [""],
                        [pairs.tobytes()], [documents.astype("<u4").tobytes()])

        for batch in batches:
            id_kind = batch.column(0).type
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for low, high in _runs(texts):
                counts, digests, pairs, times = _measures(tokenizers.align_texts(texts[low:high]))
                yield rows(batch.column(0).slice(low, high - low), False, counts, digests,
                           [own.tobytes() for own in pairs], [own.tobytes() for own in times])
                waiting += pairs
                held += sum(map(len, pairs))
                if held > BLOCK_PAIRS:
                    yield summed()
                    block, waiting, held = block + 1, [], 0
        if waiting:
            yield summed()

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(measured, schema)


def _block_pairs(stored: DataFrame) -> DataFrame:
    """(block, pair, documents): in how many texts of a block a pair is linked."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, documents in zip(*(column.to_pylist() for column in batch.columns)):
                pairs = np.frombuffer(pairs, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), block)), pa.array(pairs),
                     pa.array(np.frombuffer(documents, "<u4").astype(np.int64))],
                    ["block", "pair", "documents"])

    return stored.where("summary").select("block", "pairs", "times").mapInArrow(
        listed, "block bigint, pair bigint, documents bigint")


def align_tokens(docs: DataFrame, byte_level_json: str, sentence_piece_model: bytes,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: how the two tokenizers' tokens of its text line up.

    Returns the id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``
    (overlapping tokens), ``n_best`` (links more common than any other of their A
    id, ties included), ``count_sum`` (documents that hold a link's id pair, summed
    over links) and ``groups_sha256`` of the ids by group.  The tokenizers are
    given by their files' contents.

    A null or empty text, and one whose bytes a tokenizer does not keep, has no
    tokens: zeros and an empty digest.  Rows that repeat an id count each.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    folder = scratch_folder(spark, "token-pairs")
    _stored_pairs(docs, byte_level_json, sentence_piece_model, id_column, text_column).write.parquet(folder)
    stored = spark.read.parquet(folder)
    own = _block_pairs(stored)
    vocabulary = _tokenizers(byte_level_json, sentence_piece_model).second.get_piece_size()
    counts = own.groupBy("pair").agg(F.sum("documents").alias("total")) \
        .withColumn("first", F.floor(F.col("pair") / vocabulary))
    highest = counts.groupBy("first").agg(F.max("total").alias("highest"))  # a row per A id
    rated = counts.join(highest, "first").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    needed = own.select("block", "pair").join(rated, "pair")
    texts = stored.where(~F.col("summary")).drop("summary")
    kind = texts.schema["id"].dataType.simpleString()

    def scored(block: pa.Table, common: pa.Table) -> pa.Table:
        pair = common.column("pair").to_numpy()
        order = np.argsort(pair)
        pair, total = pair[order], common.column("total").to_numpy()[order]
        best = common.column("best").to_numpy()[order]
        pairs, times = block.column("pairs").to_pylist(), block.column("times").to_pylist()
        at = np.searchsorted(pair, np.frombuffer(b"".join(pairs), np.int64))
        times = np.frombuffer(b"".join(times), "<u4").astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(own) // 8 for own in pairs])]).astype(np.int64)
        sums = [np.concatenate([[0], np.cumsum(times * value[at])])[bounds] for value in (best, total)]
        return pa.table({**{name: block.column(name) for name in ("id", *COUNTS)},
                         "n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1]),
                         "groups_sha256": block.column("groups_sha256")})

    columns = ", ".join(f"{name} bigint" for name in (*COUNTS, "n_best", "count_sum"))
    return texts.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        scored, f"id {kind}, {columns}, groups_sha256 string").withColumnRenamed("id", id_column)
