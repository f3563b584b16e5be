"""Texts with very many secrets, rows that repeat or share an id, and columns named like internal ones.

All texts and secrets here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import repeated_passages, secret_scan, source_mixing
from ledgerline.llm.hot_keys import join_spread

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
WORDS = ["river", "paper", "notebook", "documentation", "settings", "reference", "configuration", "example"]
PLAIN = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def invented(pick: random.Random, letters: str, size: int) -> str:
    return "".join(pick.choice(letters) for _ in range(size))


def mixed_text(seed: int) -> str:
    pick = random.Random(seed)
    makers = [lambda: pick.choice(WORDS), lambda: invented(pick, "0123456789abcdef", pick.randrange(20, 50)),
              lambda: "AKIA" + invented(pick, ALPHABET[:26], pick.randrange(5, 20)), lambda: "é𝒳\n",
              lambda: f"Api_Key = \"{invented(pick, ALPHABET, pick.randrange(3, 40))}\"", lambda: "token:",
              lambda: "secret=" + invented(pick, "0123456789abcdef", 40), lambda: invented(pick, ALPHABET, 30)]
    return " ".join(pick.choice(makers)() for _ in range(pick.randrange(60)))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), place, m.end(), kind) for place, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text) if len(m[1]) >= LEAST[kind]]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(WORDS, k=40)) + f" token={invented(pick, ALPHABET, 40)}") for i in range(300)]
    return secret_scan.fit_random_string_model(spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_spans_and_redaction_match_plain_expressions(spark, model):
    texts = [mixed_text(seed) for seed in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    extra = 0
    redacted = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(frame, model).collect()}
    for row in secret_scan.find_secrets(frame, model).collect():
        text = texts[row["doc_id"]]
        base = plain_spans(text)
        assert [tuple(s) for s in row["base_spans"]] == base
        spans = [tuple(s) for s in row["spans"]]
        assert [s for s in spans if s[0] != "random"] == base
        for _, start, end in (s for s in spans if s[0] == "random"):
            extra += 1
            assert re.fullmatch(secret_scan.CANDIDATE, text[start:end])
            assert not any(low < end and start < high for _, low, high in base)
        at, clean = 0, ""
        for _, start, end in spans:
            if start >= at:
                clean += text[at:start] + "[secret]"
            at = max(at, end)
        assert redacted[row["doc_id"]] == clean + text[at:]
    assert extra > 50


def test_random_strings_are_told_from_ordinary_names(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = secret_scan.fit_random_string_model(docs)
    pick = random.Random(8)
    strings = [invented(pick, ALPHABET, 32) + "7" for _ in range(40)]
    names = ["https-docs-example-page-12", "configuration_settings_reference_2", "notebook/paper/example-settings-3",
             "documentation-river-example-44", "reference_configuration_notebook_10",
             "2024-01-02-12345678901", "user_profile_image_2048x1024"]
    frame = spark.createDataFrame(list(enumerate(strings + names)), "doc_id bigint, text string")
    found = {r["doc_id"] for r in secret_scan.find_secrets(frame, model).where("size(spans) > 0").collect()}
    assert found == set(range(len(strings)))


def test_a_text_of_a_hundred_thousand_secrets_is_read_in_seconds(spark, model):
    pick = random.Random(2)
    text = " ".join(invented(pick, "0123456789abcdef", 32) for _ in range(100_000))
    frame = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    begun = time.monotonic()
    assert secret_scan.find_secrets(frame, model).select(F.size("spans")).first()[0] == 100_000
    assert secret_scan.redact_secrets(frame, model).first()["text"] == " ".join(["[secret]"] * 100_000)
    assert time.monotonic() - begun < 60


def test_columns_named_like_internal_ones_stay(spark):
    names = ["doc_id", "text", "source", "spans", "base_spans", "row", "_text", "_size", "_rest", "size", "print",
             "words", "taken", "id"]
    row = (1, "one two three", "web", *(f"own {name}" for name in names[3:]))
    frame = spark.createDataFrame([row], names)
    assert [tuple(r) for r in secret_scan.redact_secrets(frame, None).collect()] == [row]
    mixed = source_mixing.mixed_documents(frame)
    assert mixed.columns == names and [tuple(r) for r in mixed.collect()] == [row]


def test_rows_that_share_an_id_are_mixed_apart(spark):
    texts = {n: " ".join(f"w{n}x{i}" for i in range(n)) for n in (485, 20, 7)}
    rows = [(1, texts[485], "a"), (1, texts[20], "a"), (None, texts[7], "a"), (None, texts[20], "a"),
            *[(2, texts[7], "b")] * 3, (3, None, None), (3, "", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    whole = source_mixing.mixed_documents(frame, (1,), 2.0, 1).collect()
    assert collections.Counter(map(tuple, whole)) == collections.Counter(rows)
    for share in (0.4, 1.7):
        taken = source_mixing.mix_by_source(frame, (5, 2), share, 2)
        made = source_mixing.mixed_documents(frame, (5, 2), share, 2)
        assert taken.count() == len(rows)
        words = {r[0]: r[1] for r in made.groupBy("doc_id").agg(
            F.sum(F.size(F.filter(F.split(F.coalesce("text", F.lit("")), " "), lambda w: w != "")))).collect()}
        assert words.get(1, 0) == taken.where("doc_id = 1").agg(F.sum("taken")).first()[0]
        assert words.get(2, 0) == taken.where("doc_id = 2").agg(F.sum("taken")).first()[0]


def test_the_mix_draws_in_the_order_of_its_keys(spark):
    """Documents drawn whole have smaller keys than those left out, and rich texts are drawn more often."""
    rows = [(i, " ".join(f"w{k % (50 if i % 2 else 5)}" for k in range(50)), "a") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    drawn = source_mixing.mix_by_source(frame, (1,), 0.25, 2).collect()
    assert sum(r["taken"] for r in drawn) == 25_000 and sum(0 < r["taken"] < 50 for r in drawn) <= 1
    rich = sum(r["taken"] > 0 for r in drawn if r["doc_id"] % 2)
    assert rich > 400


def test_rows_without_an_id_that_repeat_are_removed_in_proportion(spark):
    pick = random.Random(1)
    shared, own = (" ".join(pick.choices(WORDS, k=150)) for _ in range(2))
    texts = [shared, shared[300:900] + own]
    rows = [(None, texts[0])] * 10_000 + [(5, texts[1])]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    begun = time.monotonic()
    left = repeated_passages.remove_repeated_passages(frame).groupBy(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").count().collect()
    assert time.monotonic() - begun < 120
    found = {r["doc_id"]: tuple(r)[1:] for r in left}
    nothing = hashlib.sha256(b"").hexdigest()
    assert found == {None: (len(shared), len(shared), 1, nothing, 10_000),
                     5: (len(texts[1]), 600, 1, hashlib.sha256(own.encode()).hexdigest(), 1)}


def test_the_rows_of_a_common_key_are_spread_and_all_joined(spark):
    rows = [(i, None if i % 50 == 1 else "rare" if i % 50 == 2 else "common") for i in range(2000)] + [(7, "common")]
    frame = spark.createDataFrame(rows, "id int, kind string")
    facts = spark.createDataFrame([("common", 1), ("rare", 2), (None, 3), ("unused", 4)], "kind string, fact int")
    joined = join_spread(frame, facts, "kind", ["id"])
    assert joined.columns == ["id", "kind", "fact"]
    number = {"common": 1, "rare": 2, None: 3}
    assert collections.Counter(map(tuple, joined.collect())) == collections.Counter(
        (i, kind, number[kind]) for i, kind in rows)
