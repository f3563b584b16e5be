"""Toxicity scores that depend on the text alone, packed pieces and kept hashes against plain versions.

Texts and insults are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packing, toxicity, winnowing
from ledgerline.llm.jobs import TOKENIZER_FILE

WORDS = ["table", "river", "green", "seven", "walk", "over", "paper", "light", "under", "music", "it", "is"]
LABELLED = "doc_id bigint, text string, toxic int, score string"


def sentence(seed: int, insult: str | None = None) -> str:
    pick = random.Random(seed)
    words = [pick.choice(WORDS) for _ in range(30)]
    if insult:
        words[pick.randrange(30)] = words[pick.randrange(30)] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, sentence(i, ["blorgo", "zunk"][i % 2] if i % 4 < 2 else None), int(i % 4 < 2), "x")
            for i in range(400)]
    labelled = spark.createDataFrame([*rows, (900, None, 1, "x"), (901, "", 0, "x"), (902, "zunk", None, "x")], LABELLED)
    return toxicity.fit_toxicity_model(labelled)


def test_a_learned_lexicon_tells_unseen_texts_apart(spark, model):
    assert set(model.terms) == {"blorgo", "zunk"}
    texts = [sentence(1001, "blorgo"), sentence(1002, "blorggo"), sentence(1003, "zunk"), sentence(1004), "", None]
    frame = spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], LABELLED)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(frame, model).collect()}
    assert min(scores[0], scores[1], scores[2]) > 0.7
    assert max(scores[3], scores[4], scores[5]) < 0.5
    assert toxicity.score_toxicity(frame.limit(0), model).count() == 0


def test_without_labelled_rows_no_text_is_told_apart(spark):
    model = toxicity.fit_toxicity_model(spark.createDataFrame([], LABELLED))
    frame = spark.createDataFrame([(1, "zunk", 0, "x"), (2, None, 0, "x")], LABELLED)
    assert model.terms == []
    assert len({r["score"] for r in toxicity.score_toxicity(frame, model).collect()}) == 1


def test_a_text_measures_the_same_alone_and_beside_any_other():
    automaton = toxicity.build_automaton(["blorgo", "zunk"])
    texts = ["end", "1zunk you", "zunk1", "zunk", "1", "", "end.", "@blorgo", '"zunk', '" zunk "', "b", "lorgo 9"]

    def measured(some: list[str]) -> np.ndarray:
        data = [text.encode() for text in some]
        bounds = np.concatenate([[0], np.cumsum([len(one) for one in data])])
        return toxicity.context_features(np.frombuffer(b"".join(data), np.uint8), bounds, automaton)

    alone = {text: measured([text])[0].tolist() for text in texts}
    for seed in range(50):
        some = random.Random(seed).choices(texts, k=8)
        assert measured(some).tolist() == [alone[text] for text in some]


@pytest.mark.parametrize("known_words", [packing.CACHED_WORDS, 20])
def test_pieces_match_the_plain_tokenizer(spark, known_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "  ", "Some words, and Some More.", "don't stop", "a\tb\nc", "Éa ÇA ΣΑΣ", "x" * 900, "12 3,4",
             *(" ".join(f"{word}{i % 7}" for word in WORDS for i in range(repeats)) for repeats in range(1, 25))]
    expected = set()
    for at, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(at, low // 64, low, len(ids[low:low + 64]), zlib.crc32(ids[low:low + 64].tobytes()))
                     for low in range(0, len(ids), 64)}
    with open(path, encoding="utf-8") as definition:
        words = packing.WordTokenizer(definition.read())
    words.cache.most = known_words
    for _ in range(2):  # the second time most words are known, or were dropped
        for low in range(0, len(texts), 5):
            some = [text or "" for text in texts[low:low + 5]]
            assert [np.frombuffer(ids, "<u4").tolist() for ids in words.ids(some)] == [
                tokenizer.encode(text, add_special_tokens=False).ids for text in some]
    if known_words == packing.CACHED_WORDS:
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        with open(path, encoding="utf-8") as definition:
            found = packing.pieces(frame, definition.read(), 64, "doc_id", "text").drop("uid").collect()
        assert set(map(tuple, found)) == expected


def test_kept_hashes_match_a_plain_scan_of_every_window():
    pick = random.Random(8)
    for length in (1, 5, 16, 31, 32, 63, 64, 126, 300):
        for letters in ("ab", "a", "abcdefgh é😀"):
            text = "".join(pick.choice(letters) for _ in range(length))
            hashes = [0] * max(1, length - winnowing.GRAM + 1)
            for start in range(len(hashes)):
                points = [ord(c) + 1 for c in text[start:start + winnowing.GRAM]]
                value = 0
                for point in points + [0] * (winnowing.GRAM - len(points)):
                    value = (value * winnowing.BASE + point) % (1 << 64)
                hashes[start] = ((value ^ value >> 29) * 0xBF58476D1CE4E5B9) % (1 << 64) >> 32
            window = max(1, min(winnowing.WINDOW, length // 2 - winnowing.GRAM + 1))
            expected = {min(range(start, start + window), key=lambda at: (hashes[at], -at))
                        for start in range(len(hashes) - window + 1)}
            positions, kept = winnowing.winnow(text)
            assert positions.tolist() == sorted(expected)
            assert kept.tolist() == [hashes[at] for at in sorted(expected)]
