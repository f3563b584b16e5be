"""Vector codes, token alignment and line removal against plain Python, odd rows included.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import line_dedup, token_alignment, vector_codes
from ledgerline.llm.jobs import ALIGNED_TOKENIZERS
from ledgerline.llm.word_cache import WordCache

DOCS = "doc_id bigint, text string, n_lines string, id string, line string"
TEXTS = [
    None, "", " ", "plain words, then more plain words.", "plain words, then more plain words.", "a  b   c",
    "\n\n\nthree line feeds\n \n", "tab\t\tx \n y ", "café 你好 \U0001f600", "holds ▁ a space mark",
    "<|endoftext|> and <s> stay text", "one two " * 3000, "x" * 5000, "\x1c odd separator\r\n",
    "  你好  Σ \n é\n 1", " 你好  1 \x00"]


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    """Codebooks and (code, error) by the definition, one part after another."""
    numbers = [[math.floor(4096 * x) for x in vector] for vector in vectors]
    size = len(numbers[0]) // parts
    books, codes, errors = [], [""] * len(numbers), [0] * len(numbers)
    for part in range(parts):
        own = [vector[part * size:(part + 1) * size] for vector in numbers]
        book = own[:entries]

        def nearest(piece):
            return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

        for _ in range(rounds):
            used = defaultdict(list)
            for piece in own:
                used[nearest(piece)[1]].append(piece)
            book = [[sum(column) // len(used[k]) for column in zip(*used[k])] if k in used else entry
                    for k, entry in enumerate(book)]
        for at, piece in enumerate(own):
            distance, k = nearest(piece)
            codes[at] += f"{k:02x}"
            errors[at] += distance
        books.append(book)
    return books, codes, errors


def test_vector_codes_match_a_plain_search(spark):
    pick = random.Random(3)
    vectors = [[pick.gauss(0, 0.2) for _ in range(16)] for _ in range(300)]
    vectors[7] = vectors[3]
    rows = [(i, [float(x) for x in v], "x", "y") for i, v in enumerate(vectors)]
    unsound = [(1000, None, "x", "y"), (1001, [None] + [0.0] * 15, "x", "y"),
               (1002, [math.nan] + [0.0] * 15, "x", "y"), (-5, [math.inf] + [0.0] * 15, "x", "y")]
    frame = spark.createDataFrame(unsound + rows, "vec_id bigint, embedding array<double>, code string, row string")
    found = vector_codes.compress_vectors(frame.repartition(5), parts=4, entries=16, rounds=3)
    books, codes, errors = plain_codes(vectors, 4, 16, 3)
    assert [book.tolist() for book in found.codebooks] == books
    assert {r["vec_id"]: (r["code"], r["error"], r["row"]) for r in found.rows.collect()} == {
        i: (code, error, "y") for i, (code, error) in enumerate(zip(codes, errors))}


def test_few_odd_or_no_vectors_have_codes_too(spark):
    kind = "vec_id bigint, embedding array<float>"
    none = vector_codes.compress_vectors(spark.createDataFrame([], kind))
    assert none.rows.count() == 0 and none.codebooks == []
    few = spark.createDataFrame([(1, [0.5] * 8), (2, [0.5] * 8), (3, [1e30] * 8), (4, [0.5] * 3)], kind)
    rows = {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.compress_vectors(few).rows.collect()}
    assert rows == {1: ("00" * 8, 0), 2: ("00" * 8, 0), 3: ("02" * 8, 0), 4: (None, None)}


@pytest.fixture(scope="module")
def tokenizer_files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]


def plain_alignment(text: str | None, first: Tokenizer, second: SentencePieceProcessor):
    """(A ids, B ids, groups text, linked id pairs) with the tokenizers' own whole encodings."""
    letters = {c: b for b, c in zip(
        [*range(33, 127), *range(161, 173), *range(174, 256)],
        map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    rest = [b for b in range(256) if b not in letters.values()]
    letters |= {chr(256 + k): b for k, b in enumerate(rest)}
    if not text:
        return [], [], "", []
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    pieces_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    pieces_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(pieces_a) == (" " + text).encode() == b"".join(pieces_b):
        return [], [], "", []
    spans = []
    for pieces in (pieces_a, pieces_b):
        at, own = 0, []
        for piece in pieces:
            own.append((at, at + len(piece)))
            at += len(piece)
        spans.append(own)
    cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
    groups, links, low = [], [], [0, 0]
    for cut in cuts:
        high = [next(k for k, (_, end) in enumerate(own[start:], start) if end == cut) + 1
                for own, start in zip(spans, low)]
        groups.append(",".join(map(str, a[low[0]:high[0]])) + "|" + ",".join(map(str, b[low[1]:high[1]])))
        links += [(a[i], b[j]) for i in range(low[0], high[0]) for j in range(low[1], high[1])
                  if spans[0][i][0] < spans[1][j][1] and spans[1][j][0] < spans[0][i][1]]
        low = high
    return a, b, ";".join(groups), links


def test_alignment_matches_the_tokenizers_on_whole_texts(spark, tokenizer_files):
    first = Tokenizer.from_file(tokenizer_files[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_files[1])
    plain = [plain_alignment(text, first, second) for text in TEXTS]
    common = Counter(pair for *_, links in plain for pair in set(links))
    highest = defaultdict(int)
    for (a, _), count in common.items():
        highest[a] = max(highest[a], count)
    expected = {at: (len(a), len(b), groups.count("|"), len(links), sum(common[p] == highest[p[0]] for p in links),
                     sum(common[p] for p in links), groups and hashlib.sha256(groups.encode()).hexdigest())
                for at, (a, b, groups, links) in enumerate(plain)}
    docs = spark.createDataFrame([(at, text, "x", "y", "z") for at, text in enumerate(TEXTS)], DOCS)
    with open(tokenizer_files[0], encoding="utf-8") as definition, open(tokenizer_files[1], "rb") as model:
        files = definition.read(), model.read()
    found = token_alignment.align_tokens(docs.repartition(3), *files)
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == expected
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_a_full_word_cache_keeps_the_words_in_use():
    cache = WordCache(5)
    for words in ({"a", "b"}, {"a", "c"}, {"a", "d", "e"}, {"a", "f"}):
        cache.known.update(dict.fromkeys(cache.missing(words), 1))
        assert words <= set(cache.known)
    assert "b" not in cache.known


def test_line_removal_matches_a_plain_count(spark):
    menu, footer = "Home | News | Contact us today", "(c) All rights reserved, École"
    texts = {
        1: f"{menu}\nfirst\n{footer}\n", 2: f"  {menu.upper()}\t\nsecond\n{menu}", 3: f"third\n{menu}\r\n\n{footer}",
        4: f"{footer}\nfourth", 5: footer.replace("É", "é"), 6: None, 7: "", 8: "short\nshort", 9: "short",
        10: "short\n\n", 11: f"twice only in this text\n{menu} {footer}", 12: "twice only in this text"}
    spaces = " \t\n\x0b\x0c\r"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = defaultdict(set)
    for at, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(spaces).translate(lower)].add(at)
    expected = {}
    for at, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key := line.strip(spaces).translate(lower)) < 20
                or len(holders[key]) < 3 or at == max(holders[key])]
        expected[at] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(dropped for *_, dropped in expected.values()) == 5
    docs = spark.createDataFrame([(at, text, "x", "y", "z") for at, text in texts.items()], DOCS)
    found = line_dedup.drop_repeated_lines(docs.repartition(3))
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()} == expected
    assert found.select("id", "line").distinct().collect() == [("y", "z")]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_one_document_for_line_removal(spark):
    line = "a line that is long enough"
    rows = [(1, f"{line}\none"), (1, f"{line}\none"), (1, f"two\n{line}"), (None, line), (None, f"x\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r["n_dropped"] for r in line_dedup.drop_repeated_lines(docs).collect()) == [0] * 5
    more = docs.union(spark.createDataFrame([(9, line)], docs.schema))
    found = line_dedup.drop_repeated_lines(more).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in found) == [
        ("1", "one"), ("1", "one"), ("1", "two"), ("9", line), ("None", ""), ("None", "x")]
