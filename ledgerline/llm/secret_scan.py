"""Credentials in whole texts: fixed patterns, and strings that look random.

Three patterns find assigned passwords and tokens, access keys and long hex
numbers.  For other strings two first-order Markov models over characters are
compared: one of random strings, trained on the secrets that the patterns find,
one of ordinary identifiers, trained on long words.  A string whose mean
log-likelihood ratio per character pair is high enough is a secret too.

Everything here is built from DataFrame functions and stays within a row, so
texts are neither shuffled nor handed to Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ftrl import bounded_sample

KINDS = ("assign", "access", "hex")
KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"
VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGN = f"{KEYWORDS}[\"']?\\x20*[:=]\\x20*[\"']?"
PATTERNS = {"assign": (ASSIGN + VALUE, 0), "access": ("AKIA[A-Z0-9]+", 16), "hex": ("[0-9a-f]{32,}", 32)}
LEAST_VALUE = 8
RANDOM = "random"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SEPARATORS = "+/_=-"
BLOCK = 1024
PRIOR_PAIRS = 30
TRAINING_TEXTS = 20_000
LEAST_RATIO = 1.0


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, in as many passes as the array's size has bits."""
    def passes(first: Column) -> Column:
        steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda step: step < F.size(first))
        return F.aggregate(steps, first, lambda done, step: F.transform(done, lambda value, i: join(
            value, F.coalesce(F.get(done, i - step), F.lit(0)))))

    return _given(values, passes)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """(kind, start, end, string) of all matches, leftmost first, in code points."""
    lead = f"(?s)(.*?)(?:({pattern})|\\z)"  # the end matches too: else each later start scans to it
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(lead), 1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(lead), 2).alias("hit"))

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.length(part["gap"]) + F.length(part["hit"]))
        return F.zip_with(parts, _running(sizes, Column.__add__), lambda part, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(part["hit"])).alias("start"), end.alias("end"),
            part["hit"].alias("string")))

    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,string:string>>)")
    hits = F.filter(_given(parts, placed), lambda span: span["end"] > span["start"])
    return F.when(text.rlike(pattern), hits).otherwise(none)


def _base_strings(text: Column) -> Column:
    """All base spans with their strings: long enough matches of the fixed patterns."""
    found = []
    for kind, (pattern, least) in PATTERNS.items():
        spans = _spans(text, kind, pattern)
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.length(F.regexp_replace(s["string"], f"^{ASSIGN}", ""))
                             >= LEAST_VALUE)
        else:
            spans = F.filter(spans, _at_least(least))
        found.append(spans)
    return F.concat(*found)


def _at_least(letters: int):
    return lambda span: F.length(span["string"]) >= letters


@dataclass(frozen=True)
class RandomStringModel:
    """``ratios[i * (letters + 1) + j]``: log-likelihood ratio of letter j after i; 0 is any other."""

    ratios: tuple[float, ...]


def _pairs(strings: DataFrame) -> DataFrame:
    """(random, pair, n) counted over (random, string) rows."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1),
                        lambda i: F.substring("string", i, F.lit(2)))
    return strings.where(F.length("string") >= 2).select("random", F.explode(pairs).alias("pair")) \
        .groupBy("random", "pair").count()


def fit_random_string_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            training_texts: int = TRAINING_TEXTS) -> RandomStringModel | None:
    """Both Markov models; None where no text holds a secret to learn from.

    The strings label themselves: values that a fixed pattern marks as secret
    are random, words of eight letters or more outside them are ordinary.  Secrets are rare,
    so those of all texts count; the words are those of about ``training_texts``.
    """
    usable = docs.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = bounded_sample(usable, F.col("id"), training_texts)
    secrets = usable.select(F.explode(_base_strings(F.col("text"))).alias("s")).select(
        F.lit(1).alias("random"), F.regexp_replace("s.string", f"^{ASSIGN}", "").alias("string"))
    plain = F.regexp_replace("text", "|".join(pattern for pattern, _ in PATTERNS.values()), " ")
    words = sample.select(F.explode(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9_-]{8,}"), F.lit(0)))
                         .alias("string")).select(F.lit(0).alias("random"), "string")
    counts = {0: {}, 1: {}}
    for label, pair, n in _pairs(secrets.unionByName(words)).where(
            F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect():
        counts[label][pair] = n
    if not counts[1] or not counts[0]:
        return None
    size = len(LETTERS) + 1
    ratios = [0.0] * (size * size)
    after = [{x: sum(counts[k].get(y + x, 0) for y in LETTERS) for x in LETTERS} for k in (0, 1)]
    alone = [{x: (after[k][x] + 0.5) / (sum(after[k].values()) + 0.5 * len(LETTERS)) for x in LETTERS}
             for k in (0, 1)]
    for i, first in enumerate(LETTERS, 1):
        totals = [sum(counts[k].get(first + x, 0) for x in LETTERS) for k in (0, 1)]
        for j, second in enumerate(LETTERS, 1):
            if {first, second} & set(SEPARATORS) and not any(first + second in counts[k] for k in (0, 1)):
                continue  # a joint between words that neither kind has shown says nothing
            # rare pairs lean on how common the second letter is by itself
            likely = [(counts[k].get(first + second, 0) + PRIOR_PAIRS * alone[k][second])
                      / (totals[k] + PRIOR_PAIRS) for k in (0, 1)]
            ratios[i * size + j] = round(math.log(likely[1] / likely[0]), 4)
    return RandomStringModel(tuple(ratios))


def _randomness(string: Column, model: RandomStringModel) -> Column:
    """Mean log-likelihood ratio per character pair."""
    table = F.expr(f"array({', '.join(f'{ratio}D' for ratio in model.ratios)})")
    letters, size = F.lit(LETTERS), len(LETTERS) + 1

    def place(i: Column) -> Column:
        return F.instr(letters, F.substring(string, i, F.lit(1)))

    total = F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0), lambda sum_, i: sum_ + F.get(
        table, place(i) * size + place(i + 1)))
    return total / (F.length(string) - 1)


def _apart(spans: Column, base: Column) -> Column:
    """Those of ``spans``, which do not overlap each other, that overlap no base span.

    In the order of their starts a span is free if no base span before it
    reaches into it and the next one starts after it.
    """
    def keyed(some: Column, later: int, string: Callable[[Column], Column]) -> Column:
        return F.transform(some, lambda s: F.struct(
            s["start"].alias("start"), F.lit(later).alias("later"), s["end"].alias("end"),
            string(s).alias("string")))

    def free(all_: Column) -> Column:
        reach = _running(F.transform(all_, lambda s: F.when(s["later"] == 0, s["end"]).otherwise(0)), F.greatest)
        reached = F.zip_with(all_, reach, lambda s, end: F.struct(s.alias("span"), end.alias("reach")))
        alone = F.filter(reached, lambda s, i: (s["span"]["later"] == 1) & (s["reach"] <= s["span"]["start"])
                         & F.coalesce(F.get(all_, i + 1)["start"] >= s["span"]["end"], F.lit(True)))
        return F.transform(alone, lambda s: F.struct(
            F.lit(RANDOM).alias("kind"), s["span"]["start"].alias("start"), s["span"]["end"].alias("end"),
            s["span"]["string"].alias("string")))

    return _given(F.sort_array(F.concat(keyed(base, 0, lambda s: F.lit("")), keyed(spans, 1, lambda s: s["string"]))),
                  free)


def find_secrets(docs: DataFrame, model: RandomStringModel | None, text_column: str = "text",
                 least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with ``base_spans`` (by pattern) and ``spans`` (those and random strings).

    A span is (kind, start, end) in code points, the end exclusive, in the order
    of start and kind.  A random string has 20 characters or more, a digit among
    them, and overlaps no base span.  A null or empty text has no spans.  Columns
    of ``docs`` named like the two new ones are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    found = docs.withColumn("base_spans", _in_order(_base_strings(text)))
    if model is None:
        return found.withColumn("spans", F.col("base_spans"))
    base = F.col("base_spans")
    candidates = F.filter(_spans(text, RANDOM, CANDIDATE), lambda s: s["string"].rlike("[0-9]"))
    random = F.filter(_apart(candidates, base), lambda s: _randomness(s["string"], model) >= least_ratio)
    return found.withColumn("spans", _in_order(F.concat(_with_string(base), random)))


def _with_string(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.lit("").alias("string")))


def _in_order(spans: Column) -> Column:
    """Spans without their strings by start, then kind as listed, then end."""
    order = F.array(*map(F.lit, (*KINDS, RANDOM)))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def number_of(spans: str, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _marked(text: Column, spans: Column, mark: str) -> Column:
    """The text with ``mark`` in place of each span; spans that overlap share one."""
    def between(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(at / BLOCK).cast("int") for at in (start, end))
        return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""),
                           start % BLOCK + 1, end - start)

    def joined(blocks: Column, reach: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(span["start"] >= before, F.concat(between(blocks, before, span["start"]), F.lit(mark))) \
                .otherwise("")

        return F.concat(F.array_join(F.transform(spans, piece), ""),
                        between(blocks, F.element_at(reach, -1), F.length(text)))

    # A substring is found by counting from the start, so it is cut from short blocks.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    reach = _running(F.transform(spans, lambda span: span["end"]), F.greatest)
    return _given(blocks, lambda blocks: _given(reach, lambda reach: joined(blocks, reach)))


def redact_secrets(docs: DataFrame, model: RandomStringModel | None, text_column: str = "text",
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; overlapping ones by one mark.

    All other columns stay as they are, whatever their names.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text"))
    clean = F.when(F.size("spans") > 0, _marked(F.col("text"), F.col("spans"), mark)).otherwise(F.col("text"))
    return find_secrets(rows, model).select(*(
        (clean if name == text_column else F.col("row")[name]).alias(name) for name in docs.columns))
